"""Raw input tables, read from a folder of Parquet files.

The three inputs of the warehouse are ``scraped_books`` (price scrapes),
``ordered_books`` (order lines) and ``order_overview`` (order headers), each
stored as ``<root>/<name>.parquet`` with every column as text except the
landing time.  Reads are lazy; Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCRAPES = "scraped_books"
LINES = "ordered_books"
HEADERS = "order_overview"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The three raw inputs of one warehouse build."""

    scrapes: DataFrame
    lines: DataFrame
    headers: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> Inputs:
        return cls(
            scrapes=read_table(spark, root, SCRAPES),
            lines=read_table(spark, root, LINES),
            headers=read_table(spark, root, HEADERS),
        )
