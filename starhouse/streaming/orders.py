"""Continuous loading of the shop's order exports.

Header exports and line exports arrive as CSV files in two landing folders, in any order: lines
can come before their header, after it, or never get one.  One stream reads both folders.  Each
micro-batch

* adds its new order headers to ``dim_order`` and keeps the raw headers and lines in two logs
  (the first header of an order number counts; a number repeated inside one batch fails, as in the
  full build);
* builds the sales of every order that it touches anew, from all headers and lines that have
  arrived so far, by the rules of the full sales build.

A sale row belongs to the batch that built it, and the newest batch of an order replaces the
rows of earlier ones (``current_sales``).  So once all files have arrived, the fact equals the full build
but for ``sales_id``: ids grow with arrival, and an order that changes gets new ones.

Everything that a batch writes goes to its own ``batch_id`` folder, which a replay after a stop
overwrites, and the next id comes from earlier batches only.  Nothing is lost, doubled or
numbered twice.  The logs are sorted by order number within their files, so a batch reads
only the parts whose numbers can match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starhouse.functions import values as V
from starhouse.operators.keys import add_dense_id
from starhouse.plans import warehouse as W
from starhouse.schemas import FACT_REBUY_SALES, ORDER_HEADER_COLUMNS, ORDER_LINE_COLUMNS
from starhouse.session import checkpoint_dir
from starhouse.sources.files import MISSING_TOKENS, missing_to_null
from starhouse.streaming.landing import read_or_empty, run_available, write_batch

_BATCH = StructField("batch_id", LongType())
_HEADERS = StructType([*[StructField(c, StringType()) for c in ORDER_HEADER_COLUMNS], _BATCH])
_LINES = StructType([*[StructField(c, StringType()) for c in ORDER_LINE_COLUMNS], _BATCH])
_SALES = StructType([*FACT_REBUY_SALES.schema.fields, _BATCH])


def export_stream(spark: SparkSession, landing: str, columns: tuple[str, ...], files_per_batch: int) -> DataFrame:
    """Export files as a stream of text rows, oldest files first, with missing-value tokens as NULL."""
    rows = (
        spark.readStream.schema(StructType([StructField(c, StringType()) for c in columns]))
        .option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .csv(landing)
    )
    return missing_to_null(rows, MISSING_TOKENS)


def current_sales(spark: SparkSession, fact_path: str) -> DataFrame:
    """The sales fact: of every order, the rows that the newest batch built."""
    built = read_or_empty(spark, fact_path, _SALES)
    newest = built.groupBy("order_id").agg(F.max("batch_id").alias("batch_id"))
    return built.join(newest, ["order_id", "batch_id"], "left_semi").select(*FACT_REBUY_SALES.columns)


def stream_order_load(
    spark: SparkSession,
    header_landing: str,
    line_landing: str,
    scrapes: DataFrame,
    dim_order_path: str,
    fact_path: str,
    checkpoint: str,
    max_batches: int | None = None,
    files_per_batch: int = 100,
) -> DataFrame:
    """Keep ``dim_order`` and ``fact_rebuy_sales`` current from arriving order exports.

    A batch takes up to ``files_per_batch`` files of each kind.  Books are found by the titles
    that ``scrapes`` holds when the run starts.  Returns the sales fact.
    """
    checkpoint_dir(spark)
    titles = W.title_to_ean(scrapes).checkpoint()
    headers_path, lines_path = (f"{fact_path.rstrip('/')}_{kind}" for kind in ("headers", "lines"))
    number = "Auftragsnummer"

    def apply(batch: DataFrame, batch_id: int) -> None:
        earlier = F.col("batch_id") < batch_id
        known = read_or_empty(spark, headers_path, _HEADERS).where(earlier).select(number)
        headers = batch.where("NOT is_line").select(*ORDER_HEADER_COLUMNS).join(known, number, "left_anti")
        headers = headers.select(*ORDER_HEADER_COLUMNS).checkpoint()
        lines = batch.where("is_line").withColumn(number, V.required(number, f"ordered_books.{number}"))
        lines = lines.select(*ORDER_LINE_COLUMNS).checkpoint()
        write_batch(W.build_dim_order(headers), dim_order_path, batch_id)
        write_batch(headers.repartitionByRange(number).sortWithinPartitions(number), headers_path, batch_id)
        write_batch(lines.repartitionByRange(number).sortWithinPartitions(number), lines_path, batch_id)

        touched = headers.select(number).unionByName(lines.select(number)).distinct().checkpoint()
        low, high = touched.agg(F.min(number), F.max(number)).first()

        def arrived(path: str, schema: StructType) -> DataFrame:
            rows = read_or_empty(spark, path, schema).where(F.col(number).between(low, high))
            return rows.join(touched, number, "left_semi").drop("batch_id")

        sales = W.sales_rows(arrived(lines_path, _LINES), scrapes, arrived(headers_path, _HEADERS), titles=titles)
        last_id = read_or_empty(spark, fact_path, _SALES).where(earlier).agg(F.max("sales_id")).first()[0] or 0
        numbered = add_dense_id(sales, W.SALES_ORDER, "sales_id").withColumn("sales_id", F.col("sales_id") + last_id)
        write_batch(FACT_REBUY_SALES.conform(numbered), fact_path, batch_id)

    headers = export_stream(spark, header_landing, ORDER_HEADER_COLUMNS, files_per_batch).withColumn("is_line", F.lit(False))
    lines = export_stream(spark, line_landing, ORDER_LINE_COLUMNS, files_per_batch).withColumn("is_line", F.lit(True))
    run_available(headers.unionByName(lines, allowMissingColumns=True), apply, checkpoint, max_batches)
    return current_sales(spark, fact_path)
