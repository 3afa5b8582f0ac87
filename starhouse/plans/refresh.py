"""Staging, checks, refresh and publishing of the warehouse.

``full_refresh`` stages the inputs, builds the five tables into a new
snapshot folder, checks them, and only then publishes the snapshot with one
manifest append; a failure at any step leaves the previous snapshot current.
Incremental steps (merging new books, backfilling days, loading the order
landing table) never rewrite rows they do not own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions import values as V
from starhouse.operators.compare import table_differences
from starhouse.operators.quality import CheckFailed, null_count_report, repeated_keys, row_count_report
from starhouse.plans import warehouse as W
from starhouse.schemas import DEC, DIM_BOOK, FACT_SCRAPED_BOOKS, ORDER_OVERVIEWS, WAREHOUSE_TABLES
from starhouse.session import checkpoint_dir
from starhouse.sources.raw import Inputs
from starhouse.sources.tables import (
    cluster_for_partitioned_write,
    commit_snapshot,
    replace_table,
    stage_snapshot,
    table_path,
)

# ------------------------------------------------------------------ staging


def stage_orders(lines: DataFrame, headers: DataFrame, staging_root: str) -> DataFrame:
    """Replace ``staging_ordered_books`` and ``staging_order_overview`` with the exports as delivered.

    Returns (table_name, row_count) of what was written.
    """
    spark = lines.sparkSession
    written = {}
    for name, df in (("staging_ordered_books", lines), ("staging_order_overview", headers)):
        written[name] = replace_table(df, staging_root, name)
    return row_count_report(spark, written).select("table_name", "row_count")


def typed_staging_scrapes(scrapes: DataFrame) -> DataFrame:
    """The scrape history with typed time, prices and years and its ``date`` added.

    Text that is not a time becomes NULL; an empty or blank price or year gives
    NULL and any other non-number fails the job.
    """
    ss = "scraped_books"
    typed = {
        "timestamp": V.try_timestamp("timestamp"),
        "rebuy_price": V.decimal_value(V.blank_to_null("rebuy_price"), f"{ss}.rebuy_price"),
        "momox_price": V.decimal_value(V.blank_to_null("momox_price"), f"{ss}.momox_price"),
        "rebuy_publication_year": V.integer_value(V.blank_to_null("rebuy_publication_year"), f"{ss}.rebuy_publication_year"),
        "momox_publication_year": V.integer_value(V.blank_to_null("momox_publication_year"), f"{ss}.momox_publication_year"),
    }
    cols = [typed.get(c, F.col(c)).alias(c) for c in scrapes.columns]
    return scrapes.select(*cols).withColumn("date", F.to_date("timestamp"))


def stage_scrapes(scrapes: DataFrame, staging_root: str) -> DataFrame:
    """Replace ``staging_scraped_books`` with the typed scrape history; return it read back."""
    return replace_table(typed_staging_scrapes(scrapes), staging_root, "staging_scraped_books")


def as_delivered(staged: DataFrame) -> DataFrame:
    """Staged scrapes with the text columns that the builders convert; typed values are written out again."""
    text = {c: F.col(c).cast("string") for c, kind in staged.dtypes if kind != "string" and c not in ("landed_at", "date")}
    return staged.withColumns(text).drop("date")


# ------------------------------------------------------------------ checks


def check_not_null(i: Inputs) -> DataFrame:
    """NULL counts of every input value feeding a required warehouse column."""
    scrapes = null_count_report(
        "scraped_books",
        i.scrapes,
        {
            "timestamp": V.try_timestamp("timestamp").isNull(),
            "rebuy_ean": F.col("rebuy_ean").isNull(),
            "rebuy_title": F.col("rebuy_title").isNull(),
            "abitrage": F.col("abitrage").isNull(),
        },
    )
    lines = null_count_report("ordered_books", i.lines, {"Auftragsnummer": F.col("Auftragsnummer").isNull()})
    headers = null_count_report(
        "order_overview",
        i.headers,
        {"Auftragsnummer": F.col("Auftragsnummer").isNull(), "Erstellt_am": F.col("Erstellt_am").isNull()},
    )
    return scrapes.unionByName(lines).unionByName(headers)


def lenient_scrape_facts(scrapes: DataFrame, *keep: Column) -> DataFrame:
    """Scrape rows converted like the price fact, with NULL for values that do not convert.

    ``keep`` holds further columns to carry along.
    """
    return scrapes.select(
        V.try_timestamp("timestamp").alias("scraped_timestamp"),
        F.col("rebuy_ean").alias("book_ean"),
        V.try_decimal(V.empty_to_null("rebuy_price")).alias("rebuy_price"),
        V.try_decimal(V.empty_to_null("momox_price")).alias("momox_price"),
        V.try_integer(V.empty_to_null("rebuy_publication_year")).alias("rebuy_publication_year"),
        V.try_integer(V.empty_to_null("momox_publication_year")).alias("momox_publication_year"),
        V.try_decimal(V.empty_to_null("spread")).alias("spread"),
        V.try_integer("abitrage").alias("is_arbitrage"),
        "momox_status",
        V.try_decimal(V.empty_to_null("momox_reference_price")).alias("momox_reference_price"),
        V.try_integer(V.empty_to_null("momox_warehouse_status")).cast(DEC).alias("momox_warehouse_status"),
        V.try_integer(V.empty_to_null("momox_demand_rating")).cast(DEC).alias("momox_demand_rating"),
        "rebuy_condition",
        "rebuy_availability",
        *keep,
    )


def _lenient_book_rows(scrapes: DataFrame) -> DataFrame:
    return scrapes.select(
        V.normalized_ean("rebuy_ean").alias("book_ean"),
        F.col("rebuy_title").alias("title"),
        F.col("rebuy_categories").alias("categories"),
        F.col("rebuy_language").alias("language"),
        F.col("rebuy_link").alias("link"),
        V.try_decimal(V.empty_to_null("rebuy_rating")).alias("rating"),
        V.try_integer("rebuy_number_of_ratings").alias("number_of_ratings"),
        F.col("rebuy_author").alias("author"),
        F.col("rebuy_product_form").alias("product_form"),
        F.col("rebuy_publisher").alias("publisher"),
        F.col("rebuy_description").alias("description"),
        F.col("rebuy_original_title").alias("original_title"),
        V.comma_decimal(V.drop_last_chars("rebuy_width", 3)).try_cast(DEC).alias("width"),
        V.comma_decimal(V.drop_last_chars("rebuy_height", 3)).try_cast(DEC).alias("height"),
    )


def check_primary_keys(i: Inputs) -> DataFrame:
    """Key values whose repeats break a warehouse key or lose rows.

    Any repeated order number fails the load, identical rows included.  The other two keys
    keep one row, so only rows that differ after conversion are listed.
    """
    orders = i.headers.select(
        F.col("Auftragsnummer").alias("order_id"),
        F.col("Auftragsstatus").alias("status"),
        V.try_integer("Anzahl_Pakete").alias("number_of_packages"),
        F.col("Gutschein").alias("voucher_code"),
        F.col("Email").alias("email"),
    )
    facts = lenient_scrape_facts(i.scrapes)
    books = _lenient_book_rows(i.scrapes)
    return (
        repeated_keys("dim_order", orders, ["order_id"], F.col("order_id"), fatal=True)
        .unionByName(
            repeated_keys(
                "fact_scraped_books", facts, ["scraped_timestamp"],
                V.time_text("scraped_timestamp"), fatal=False,
            )
        )
        .unionByName(repeated_keys("dim_book", books, ["book_ean"], F.col("book_ean"), fatal=False))
    )


def build_all(i: Inputs) -> dict[str, DataFrame]:
    """The five warehouse tables, built lazily from the inputs (sales ids are fixed eagerly)."""
    return {
        "dim_time": W.build_dim_time(i.scrapes, i.headers),
        "dim_order": W.build_dim_order(i.headers),
        "dim_book": W.build_dim_book(i.scrapes),
        "fact_rebuy_sales": W.build_fact_rebuy_sales(i.lines, i.scrapes, i.headers),
        "fact_scraped_books": W.build_fact_scraped_books(i.scrapes),
    }


def check_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, passed); raises naming every empty table after counting all."""
    spark = next(iter(tables.values())).sparkSession
    report = row_count_report(spark, tables)
    rows = report.collect()
    empty = [f"{r['table_name']} ({r['row_count']} rows)" for r in rows if not r["passed"]]
    if empty:
        raise CheckFailed("empty warehouse tables: " + ", ".join(empty))
    return spark.createDataFrame(rows, report.schema)


# ------------------------------------------------------------------ validation


def _bad(column: str, failing: Column, value: Column | None = None) -> Column:
    raw = F.col(column) if value is None else value
    return F.when(failing, F.struct(F.lit(column).alias("column_name"), raw.cast("string").alias("bad_value")))


def _not_null_nor_converted(column: str, parsed: Column) -> Column:
    return F.col(column).isNotNull() & parsed.isNull()


def validate_raw_rows(i: Inputs) -> DataFrame:
    """Every raw value that would fail the warehouse load, with its number of rows."""
    def dec_or_empty(c: str) -> Column:
        return _not_null_nor_converted(c, V.try_decimal(V.empty_to_null(c))) & (F.col(c) != "")

    def int_or_empty(c: str) -> Column:
        return _not_null_nor_converted(c, V.try_integer(V.empty_to_null(c))) & (F.col(c) != "")

    def measure(c: str, n: int) -> Column:
        return _not_null_nor_converted(c, V.comma_decimal(V.drop_last_chars(c, n)).try_cast(DEC))

    scrape_rules = [
        _bad("timestamp", V.try_timestamp("timestamp").isNull()),
        _bad("rebuy_ean", F.col("rebuy_ean").isNull()),
        _bad("rebuy_title", F.col("rebuy_title").isNull()),
        _bad("rebuy_price", dec_or_empty("rebuy_price")),
        _bad("momox_price", dec_or_empty("momox_price")),
        _bad("rebuy_publication_year", int_or_empty("rebuy_publication_year")),
        _bad("momox_publication_year", int_or_empty("momox_publication_year")),
        _bad("rebuy_rating", dec_or_empty("rebuy_rating")),
        _bad("rebuy_number_of_ratings", _not_null_nor_converted("rebuy_number_of_ratings", V.try_integer("rebuy_number_of_ratings"))),
        _bad("rebuy_width", measure("rebuy_width", 3)),
        _bad("rebuy_height", measure("rebuy_height", 3)),
        _bad("momox_reference_price", dec_or_empty("momox_reference_price")),
        _bad("momox_warehouse_status", int_or_empty("momox_warehouse_status")),
        _bad("momox_demand_rating", int_or_empty("momox_demand_rating")),
        _bad("spread", dec_or_empty("spread")),
        _bad("abitrage", V.try_integer("abitrage").isNull()),
    ]
    line_rules = [
        _bad("Auftragsnummer", F.col("Auftragsnummer").isNull()),
        _bad("Preis", _not_null_nor_converted("Preis", V.try_decimal("Preis"))),
    ]
    header_rules = [
        _bad("Auftragsnummer", F.col("Auftragsnummer").isNull()),
        _bad("Erstellt_am", V.try_day_first_date("Erstellt_am").isNull()),
        _bad("Anzahl_Pakete", _not_null_nor_converted("Anzahl_Pakete", V.try_integer("Anzahl_Pakete"))),
        _bad("Versandkosten_Preis", measure("Versandkosten_Preis", 2)),
        _bad("Gutschein_Preis", measure("Gutschein_Preis", 2)),
    ]

    def findings(table: str, df: DataFrame, checks: list[Column]) -> DataFrame:
        found = df.select(F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("f"))
        return found.groupBy(F.lit(table).alias("table_name"), "f.column_name", "f.bad_value").agg(
            F.count(F.lit(1)).cast("long").alias("occurrences")
        )

    return (
        findings("scraped_books", i.scrapes, scrape_rules)
        .unionByName(findings("ordered_books", i.lines, line_rules))
        .unionByName(findings("order_overview", i.headers, header_rules))
    )


# ------------------------------------------------------------------ refresh and publish


@dataclass(frozen=True)
class RefreshResult:
    snapshot: str
    version: int
    report: DataFrame


def full_refresh(spark: SparkSession, i: Inputs, root: str) -> RefreshResult:
    """Stage, build, check and atomically publish the warehouse under ``root``.

    The order exports and the typed scrape history are staged under
    ``<root>/staging``; the five tables are built from the staged tables into a new snapshot; NOT NULL and key rules fail the build
    itself (strict conversions, repeated order numbers); the snapshot is
    published only when every table has rows.
    """
    staging = f"{root.rstrip('/')}/staging"
    stage_orders(i.lines, i.headers, staging)
    staged = Inputs(
        scrapes=as_delivered(stage_scrapes(i.scrapes, staging)),
        lines=spark.read.parquet(table_path(staging, "staging_ordered_books")),
        headers=spark.read.parquet(table_path(staging, "staging_order_overview")),
    )
    tables = build_all(staged)
    snapshot = stage_snapshot(root, tables)
    written = {name: spark.read.parquet(table_path(snapshot, name)) for name in tables}
    report = check_row_counts(written)
    version = commit_snapshot(spark, root, snapshot, [t.name for t in WAREHOUSE_TABLES])
    return RefreshResult(snapshot, version, report)


def _fingerprint(table: DataFrame) -> tuple:
    """Number of rows and the sum of their hashes, which is the same for equal tables in any order."""
    columns = [F.col(c) for c in table.columns]
    digest = F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(38,0)")
    return tuple(table.agg(F.count(F.lit(1)), F.sum(digest)).first())


def publish_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Copy built tables to a reporting location and switch readers to them at once.

    Returns (table_name, row_count, content_equal): the row count read back and
    whether the copy holds exactly the built rows, repeats included.  Readers stay on
    the previous copy unless all tables are equal.
    """
    snapshot = stage_snapshot(root, tables)
    rows = []
    for name, built in tables.items():
        copy = _fingerprint(spark.read.parquet(table_path(snapshot, name)))
        rows.append((name, copy[0], copy == _fingerprint(built)))
    if all(same for _, _, same in rows):
        commit_snapshot(spark, root, snapshot, list(tables))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, content_equal boolean")


# ------------------------------------------------------------------ incremental steps


def merge_new_books(spark: SparkSession, target: str, batch: DataFrame) -> DataFrame:
    """Append to the ``dim_book`` table at ``target`` the books of ``batch`` it lacks.

    Rows already there are never updated; merging the same batch twice adds
    nothing.  Returns the table after the merge.
    """
    existing = spark.read.schema(DIM_BOOK.schema).parquet(target)
    candidates = W.build_dim_book(batch)
    additions = candidates.join(existing.select("book_ean"), "book_ean", "left_anti")
    additions = additions.checkpoint(eager=True)
    additions.write.mode("append").parquet(target)
    return spark.read.schema(DIM_BOOK.schema).parquet(target)


def audit_load(facts: DataFrame, books: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Where loaded tables differ from a full build over ``scrapes``, per key and column.

    The incremental load keeps what arrived first, so late scrapes can lose there and win in a full build.
    """
    compared = table_differences(
        "fact_scraped_books", facts, W.build_fact_scraped_books(scrapes), "scraped_timestamp", V.time_text("scraped_timestamp")
    )
    return compared.unionByName(table_differences("dim_book", books, W.build_dim_book(scrapes), "book_ean", F.col("book_ean")))


def backfill_scrape_days(spark: SparkSession, target: str, scrapes: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Rebuild the price fact for scrape dates ``first_day``..``last_day`` from ``scrapes``.

    The target is stored partitioned by ``scrape_date``; dynamic partition
    overwrite replaces exactly the rebuilt dates and leaves all others alone.
    Chosen dates without scrapes end up empty.
    The time key is within one date, so filtering the scrapes by date before
    building gives the same rows as building everything and filtering after.
    """
    checkpoint_dir(spark)
    first, last = (F.lit(d).cast("date") for d in (first_day, last_day))
    chosen = scrapes.where(F.to_date(V.try_timestamp("timestamp")).between(first, last))
    rebuilt = W.build_fact_scraped_books(chosen).withColumn("scrape_date", F.to_date("scraped_timestamp")).checkpoint()
    (
        cluster_for_partitioned_write(rebuilt, ["scrape_date"])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("scrape_date")
        .parquet(target)
    )
    stored = spark.read.parquet(target).where(F.col("scrape_date").between(first, last)).select("scrape_date").distinct()
    for emptied in stored.join(rebuilt.select("scrape_date").distinct(), "scrape_date", "left_anti").collect():
        nothing = spark.createDataFrame([], FACT_SCRAPED_BOOKS.schema)
        nothing.write.mode("overwrite").parquet(f"{target.rstrip('/')}/scrape_date={emptied.scrape_date}")
    return spark.read.parquet(target).select(*FACT_SCRAPED_BOOKS.columns)


def write_partitioned_fact(fact: DataFrame, target: str) -> None:
    """Store a price fact partitioned by its scrape date."""
    dated = fact.withColumn("scrape_date", F.to_date("scraped_timestamp"))
    cluster_for_partitioned_write(dated, ["scrape_date"]).write.mode("overwrite").partitionBy(
        "scrape_date"
    ).parquet(target)


def load_order_landing(spark: SparkSession, target: str, headers: DataFrame) -> DataFrame:
    """Create the ``order_overviews`` landing table at ``target`` if absent and append the export.

    order_id and created are required: when any row lacks one or a value fails to
    convert, nothing is appended and ``CheckFailed`` is raised.  A missing parcel count stays NULL.
    """
    try:
        spark.read.schema(ORDER_OVERVIEWS.schema).parquet(target).limit(0).collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        spark.createDataFrame([], ORDER_OVERVIEWS.schema).write.mode("ignore").parquet(target)
    packages = V.try_integer("Anzahl_Pakete")
    typed = headers.select(
        packages.alias("packages"),
        F.col("Auftragsnummer").alias("order_id"),
        V.try_day_first_date("Erstellt_am").alias("created"),
        F.col("Gutschein").alias("voucher_code"),
        F.col("Gutschein_Preis").alias("voucher_price"),
        F.col("Gesamtpreis").alias("total_order_price"),
        F.col("Versandkosten_Preis").alias("shipping_fee"),
        F.col("Email").alias("email"),
        (F.col("Anzahl_Pakete").isNotNull() & packages.isNull()).alias("unreadable"),
    )
    failing = typed.where(F.col("unreadable") | F.col("order_id").isNull() | F.col("created").isNull()).count()
    if failing:
        raise CheckFailed(f"order_overviews: {failing} rows lack order_id or created, or hold an unreadable parcel count")
    ORDER_OVERVIEWS.conform(typed).write.mode("append").parquet(target)
    return spark.read.schema(ORDER_OVERVIEWS.schema).parquet(target)


def read_order_landing(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(ORDER_OVERVIEWS.schema).parquet(target)
