"""Parquet tables of the warehouse: write, replace, read, create, drop, publish.

Publishing is atomic across tables without a table format: every refresh
writes its tables into a new snapshot folder ``<root>/snapshots/<id>/<table>``
and then appends one row to the manifest ``<root>/_manifest``.  A Spark job
commit makes that row visible all at once, so readers that resolve the
latest manifest row see either the complete previous set or the complete
new one.  A failed refresh never appends a row and leaves readers on the
previous snapshot.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from starhouse.functions import values as V
from starhouse.schemas import TableSpec
from starhouse.session import scratch_dir

#: Long texts repeat from row to row, as each scrape of a book describes it again.  A dictionary of this
#: many bytes holds them once a row group, which the default of 1 MB does not.
COMPACT = {"compression": "zstd", "parquet.dictionary.page.size": 16 << 20}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def cluster_for_partitioned_write(df: DataFrame, by: Iterable[str]) -> DataFrame:
    """Cluster rows by their partition value before a ``partitionBy`` write.

    Adaptive execution sizes the writing tasks by their bytes: a value with many rows is
    split over as many tasks as it needs, and small values share one, so that each of their folders gets one file.
    """
    return df.hint("rebalance", *[F.col(f"`{c}`") for c in by])


def write_table(
    df: DataFrame, root: str, name: str, mode: str = "overwrite", partition_by: Iterable[str] = ()
) -> str:
    """Write ``df`` as Parquet at ``<root>/<name>`` and return the path."""
    path = table_path(root, name)
    writer = df.write.mode(mode).options(**COMPACT)
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    return path


def replace_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace a table, schema included, and return it read back.

    The rows are first written to a scratch folder, so a build that fails leaves the
    previous table as it was.
    """
    spark = df.sparkSession
    built = scratch_dir(spark, name)
    df.write.options(**COMPACT).parquet(built)
    return spark.read.parquet(write_table(spark.read.parquet(built), root, name))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` read back from a scratch folder, so that several steps can use it and it is computed once."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def insert_select(df: DataFrame, spec: TableSpec, root: str, delivery: str | None = None) -> str:
    """Append ``df`` to the table of ``spec`` under ``root``, selecting and casting
    its columns by name in spec order (a positional insert would silently
    mis-assign columns listed in another order).  A NULL in a required column fails
    the whole load, and the table keeps its previous rows.  A catalog table of the same
    name is refreshed so its readers see the new files.

    A named ``delivery`` has a folder of its own in the table, so loading it again after a stop
    replaces its rows and doubles nothing.  A table is filled either with named deliveries or without."""
    checked = {c: V.required(c, f"{spec.name}.{c}") for c in spec.required}
    rows, path = spec.conform(df).withColumns(checked), table_path(root, spec.name)
    if delivery is None:
        write_table(rows, root, spec.name, mode="append")
    else:
        write_table(rows, path, f"delivery={quote(delivery, safe='')}")
    spark = df.sparkSession
    if spark.catalog.tableExists(spec.name):
        spark.catalog.refreshTable(spec.name)
    return path


def bulk_load_csv(spark: SparkSession, path: str, spec: TableSpec, root: str) -> DataFrame:
    """Append comma-delimited files with one header line to a typed table, by position.

    Columns are typed by the spec as they are read; a malformed line or a value
    that does not fit its type fails the write job, and a failed job commits no
    files, so the table keeps its previous rows.  Returns the table after the load.
    """
    rows = (
        spark.read.schema(spec.schema)
        .option("header", "true")
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )
    insert_select(rows, spec, root)
    return read_spec_table(spark, root, spec)


def read_spec_table(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """Read a warehouse table, typed by its spec."""
    return spark.read.schema(spec.schema).parquet(table_path(root, spec.name)).select(*spec.columns)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one with ``schema`` when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


# ------------------------------------------------------------------ catalog


def create_tables(spark: SparkSession, specs: Iterable[TableSpec], root: str | None = None) -> None:
    """``CREATE TABLE IF NOT EXISTS`` for each spec, as Parquet tables of the session catalog."""
    for spec in specs:
        spark.sql(spec.ddl(table_path(root, spec.name) if root else None))


def drop_tables(spark: SparkSession, specs: Iterable[TableSpec]) -> None:
    """``DROP TABLE IF EXISTS`` for each spec."""
    for spec in specs:
        spark.sql(f"DROP TABLE IF EXISTS {spec.name}")


def reset_warehouse(spark: SparkSession, specs: Iterable[TableSpec], root: str) -> DataFrame:
    """Drop the catalog tables of ``specs`` and create them again, empty and typed,
    with their data under ``root``; return the resulting column listing."""
    drop_tables(spark, specs)
    for spec in specs:
        spark.createDataFrame([], spec.schema).write.mode("overwrite").parquet(table_path(root, spec.name))
    create_tables(spark, specs, root)
    return catalog_listing(spark, specs)


def catalog_listing(spark: SparkSession, specs: Iterable[TableSpec]) -> DataFrame:
    """(table_name, column_name, data_type, position) of the given catalog tables."""
    rows = []
    for spec in specs:
        if spark.catalog.tableExists(spec.name):
            for pos, f in enumerate(spark.table(spec.name).schema.fields, start=1):
                rows.append((spec.name, f.name, f.dataType.simpleString(), pos))
    schema = "table_name string, column_name string, data_type string, position int"
    return spark.createDataFrame(rows, schema)


# ------------------------------------------------------------------ publishing

_MANIFEST = StructType(
    [
        StructField("version", LongType()),
        StructField("snapshot", StringType()),
        StructField("tables", StringType()),
        StructField("committed_at", TimestampNTZType()),
    ]
)


def _manifest_path(root: str) -> str:
    return f"{root.rstrip('/')}/_manifest"


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest published snapshot under ``root``, or None."""
    try:
        manifest = spark.read.schema(_MANIFEST).json(_manifest_path(root))
        latest = manifest.orderBy(F.col("version").desc()).select("snapshot").limit(1).collect()
    except Exception as err:  # no manifest yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return latest[0]["snapshot"] if latest else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the latest published snapshot."""
    snap = current_snapshot(spark, root)
    if snap is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(table_path(snap, name))


def stage_snapshot(root: str, tables: Mapping[str, DataFrame]) -> str:
    """Write every table into a new snapshot folder; nothing is visible yet."""
    snap = f"{root.rstrip('/')}/snapshots/{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    for name, df in tables.items():
        write_table(df, snap, name)
    return snap


def commit_snapshot(spark: SparkSession, root: str, snapshot: str, names: Iterable[str]) -> int:
    """Make ``snapshot`` the current one by appending a manifest row; return its version."""
    version = dt.datetime.now(dt.UTC)
    number = int(version.timestamp() * 1_000_000)
    row = [(number, snapshot, ",".join(names), version.replace(tzinfo=None))]
    spark.createDataFrame(row, _MANIFEST).coalesce(1).write.mode("append").json(_manifest_path(root))
    return number
