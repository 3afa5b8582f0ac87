"""Alerts for books that have not been scraped for a week, from the arriving scrape stream.

The landing time is the clock.  The alert of a scrape is due a week after it, or when it lands, if that is later.  It
is raised unless a later scrape of the book lands until then, even if the book never arrives again, and once raised it stays.

A table holds the latest scrape of every book.  Each batch follows all books at once from there: a window
finds for each scrape the one that succeeded it.  Before they meet there, tasks drop rows that cannot matter, so a book that is
scraped all the time sends few rows.

Files must arrive in landing order, and rows that land at one time together.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions import values as V
from starhouse.sources.tables import read_or_empty
from starhouse.streaming.landing import run_available, scrape_stream, write_batch

WEEK = 7 * 24 * 3600 * 1_000_000
ALERTS = "book_ean string, last_scraped timestamp_ntz, alerted_at timestamp_ntz"
#: What a batch leaves: the latest scrape of every book, and the scrapes that became overdue in it.
FOLLOWED = "book string, scraped timestamp_ntz, landed timestamp_ntz, due timestamp_ntz, alerted boolean, latest boolean, raised boolean"


def _due(scraped: int, landed: int) -> int:
    return max(scraped + WEEK, landed)


def needed_rows(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows (book, scraped, landed) that decide about alerts, times in microseconds.

    A row that is no news, as a later scrape landed before, is dropped.  So is one whose successor lands before the scrape kept
    last is overdue: neither can raise an alert then.
    """
    kept: list[tuple] = []
    books: dict[str, tuple[tuple, tuple]] = {}
    for row in rows.sort_values(["landed", "scraped"]).itertuples(index=False, name=None):
        book, scraped, landed = row
        if book not in books:
            kept.append(row)
            books[book] = (row, row)
            continue
        first, latest = books[book]
        if scraped > latest[1]:
            if landed > _due(*first[1:]) and latest is not first:
                kept.append(latest)
                first = latest
            books[book] = (first, row)
    kept += [latest for first, latest in books.values() if latest is not first]
    # the clock goes on even if the newest rows are dropped
    return pd.DataFrame([*kept, (None, 0, rows["landed"].max())], columns=["book", "scraped", "landed"])


def _micros(times: pd.Series) -> pd.Series:
    return times.astype("datetime64[us]").astype("int64")


def _reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        if len(rows):
            needed = needed_rows(rows.assign(scraped=_micros(rows["scraped"]), landed=_micros(rows["landed"])))
            yield needed.assign(**{c: pd.to_datetime(needed[c], unit="us") for c in ("scraped", "landed")})


def follow_books(rows: DataFrame, clock: Column) -> DataFrame:
    """Raise what has become overdue until ``clock``, among rows (book, scraped, landed, alerted)."""
    arrival = Window.partitionBy("book").orderBy("landed", "scraped")
    known = F.max("scraped").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    news = rows.withColumn("known", known).where("known IS NULL OR scraped > known")
    followed = news.select(
        "book", "scraped", "landed", F.greatest(F.col("scraped") + F.expr("interval 168 hours"), "landed").alias("due"), "alerted", F.lead("landed").over(arrival).alias("next")
    )
    overdue = F.when(F.col("next").isNull(), F.coalesce(F.col("due") <= clock, F.lit(False))).otherwise(F.col("due") < F.col("next"))
    return followed.select(
        "book", "scraped", "landed", "due", (F.col("alerted") | overdue).alias("alerted"),
        F.col("next").isNull().alias("latest"), (~F.col("alerted") & overdue).alias("raised"),
    ).where("latest OR raised")


def overdue_scrape_alerts(
    spark: SparkSession, landing: str, target: str, checkpoint: str, max_batches: int | None = None, files_per_batch: int = 100
) -> DataFrame:
    """Process what has landed and return all alerts raised so far.

    Each batch writes its alerts to its own folder of ``target``, so a batch repeated after a stop raises none twice.  The
    latest scrapes lie beside it in two folders that take turns: a batch reads the one and writes the other.
    """
    turns = f"{target.rstrip('/')}_latest"

    def apply(batch: DataFrame, batch_id: int) -> None:
        # files without rows leave the clock as it is
        last = batch.agg(F.max("landed_at")).first()[0]
        clock = F.lit(last and str(last)).cast("timestamp_ntz")
        rows = batch.select(
            V.normalized_ean("rebuy_ean").alias("book"),
            V.timestamp_value("timestamp", "scraped_books.timestamp").alias("scraped"),
            F.col("landed_at").alias("landed"),
        )
        needed = rows.mapInPandas(_reduced, "book string, scraped timestamp_ntz, landed timestamp_ntz").where("book IS NOT NULL")
        before = read_or_empty(spark, f"{turns}/turn={(batch_id + 1) % 2}", FOLLOWED).where("latest")
        every = needed.withColumn("alerted", F.lit(False)).unionByName(before.select("book", "scraped", "landed", "alerted"))
        now = f"{turns}/turn={batch_id % 2}"
        follow_books(every, clock).write.mode("overwrite").parquet(now)
        raised = read_or_empty(spark, now, FOLLOWED).where("raised")
        alerts = raised.select(F.col("book").alias("book_ean"), F.col("scraped").alias("last_scraped"), F.col("due").alias("alerted_at"))
        write_batch(alerts, target, batch_id)

    run_available(scrape_stream(spark, landing, files_per_batch), apply, checkpoint, max_batches)
    return read_or_empty(spark, target, ALERTS).select("book_ean", "last_scraped", "alerted_at")
