"""Scraped prices that lie far from a book's usual price.

Medians are exact.  The prices of a book are counted by value first, and the counts are added up in
rising order, split by whole euros, so a book with a third of all scrapes is no task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions import values as V
from starhouse.operators.sequences import running_total
from starhouse.schemas import DEC
from starhouse.session import scratch_dir

KEYS = ["book_ean", "price_column"]
PRICES = ("rebuy_price", "momox_price")


def weighted_medians(counts: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """(keys, alias): the smallest ``value`` with at least half of a key's ``n`` at or below it."""
    split = counts.select(*keys, value, "n").withColumn("_whole", F.floor(value))
    added = running_total(split, keys, "_whole", [value], "n", "_so_far")
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("_all"))
    return added.join(totals, keys).where("2 * _so_far >= _all").groupBy(*keys).agg(F.min(value).alias(alias))


def price_outliers(scrapes: DataFrame) -> DataFrame:
    """Prices more than half the median away from it, and over five times the typical distance.

    Both shops' prices are judged apart.  The typical distance is the median distance of the book's prices from their median.
    """
    both = F.array(*[
        F.struct(F.lit(c).alias("price_column"), V.decimal_value(c, f"scraped_books.{c}", empty_is_null=True).alias("price")) for c in PRICES
    ])
    seen = scrapes.select(
        V.normalized_ean("rebuy_ean").alias("book_ean"),
        V.timestamp_value("timestamp", "scraped_books.timestamp").alias("scraped_timestamp"),
        F.inline(both),
    )
    path = scratch_dir(scrapes.sparkSession, "prices")
    seen.where("price IS NOT NULL").distinct().write.parquet(path)
    prices = scrapes.sparkSession.read.parquet(path)

    counts = prices.groupBy(*KEYS, "price").agg(F.count(F.lit(1)).alias("n"))
    distance = F.abs(F.col("price") - F.col("median_price")).cast(DEC)
    apart = counts.join(weighted_medians(counts, KEYS, "price", "median_price"), KEYS).withColumn("distance", distance)
    distances = apart.groupBy(*KEYS, "distance").agg(F.sum("n").alias("n"))
    typical = weighted_medians(distances, KEYS, "distance", "typical_distance")
    far = apart.join(typical, KEYS).where("distance > 5 * typical_distance AND 2 * distance > median_price")
    found = prices.join(far.select(*KEYS, "price", "median_price", "typical_distance"), [*KEYS, "price"])
    return found.select(*KEYS, "scraped_timestamp", "price", "median_price", "typical_distance")
