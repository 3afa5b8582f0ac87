"""Data-quality checks.  Each returns a DataFrame of findings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType


class CheckFailed(RuntimeError):
    """A warehouse check found rows that must stop the load."""


def null_count_report(table: str, df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """One row per checked column: (table_name, column_name, null_count, passed).

    ``checks`` maps a column name to a boolean expression that is true for a
    missing value.  All counts come from one aggregate pass over ``df``.
    """
    names = list(checks)
    counts = df.agg(*[F.count_if(cond).alias(f"_c{i}") for i, cond in enumerate(checks.values())])
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(n).alias("column_name"), F.col(f"_c{i}").cast("long").alias("null_count"))
                for i, n in enumerate(names)
            ]
        )
    )
    return counts.select(stacked).select(
        F.lit(table).alias("table_name"), "column_name", "null_count", (F.col("null_count") == 0).alias("passed")
    )


def repeated_keys(
    table: str, df: DataFrame, keys: Sequence[str], key_text: Column, fatal: bool
) -> DataFrame:
    """Key values whose repeats matter: (table_name, key_value, distinct_rows, fatal).

    With ``fatal``, every repeat counts, identical rows included.  Otherwise a key is listed
    only if its rows differ.  Exact repeats are counted before the rows of a key are brought together.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    grouped = copies.groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("_copies").alias("rows"))
    found = grouped.where(F.col("rows" if fatal else "distinct_rows") > 1)
    return found.select(
        F.lit(table).alias("table_name"),
        key_text.alias("key_value"),
        F.col("distinct_rows").cast("long"),
        F.lit(fatal).alias("fatal"),
    )


def row_count_report(spark, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, passed = row_count > 0) for each table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    if not parts:
        schema = StructType([StructField("table_name", StringType()), StructField("row_count", LongType()),
                             StructField("passed", BooleanType())])
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("row_count").cast("long"), (F.col("row_count") > 0).alias("passed"))
