"""Price history of books: observations, changes, runs, windows and lookups.

An *observation* is a distinct (time, book, ask, bid) tuple of the scrape
history: time is the parsed scrape time, book the normalised EAN, ask the
first shop's price and bid the buy-back offer (empty text gives NULL).
Within a book, observations are ordered by time, then ask, then bid, NULLs
last -- a total order, because the tuples are distinct.

Per-book sequence logic (previous observation, run numbering) goes through
``starhouse.operators.sequences``, which splits each book's history by hour;
a book that holds a large share of all scrapes therefore never lands whole in
one task.  Lookups at purchase time go through the day-level as-of operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions import values as V
from starhouse.operators.asof import latest_up_to_day
from starhouse.operators.dedup import nulls_last_fields
from starhouse.operators.sequences import neighbour_in_sequence, running_total
from starhouse.schemas import DEC, SUM_DEC
from starhouse.session import checkpoint_dir

ORDER = ("time", "ask", "bid")
# Spread (bid - ask) at or above which an observation is an arbitrage opportunity.
ARBITRAGE_THRESHOLD = "3.00"


def observations(scrapes: DataFrame) -> DataFrame:
    """Distinct (time, book, ask, bid) observations with their ``day``."""
    obs = scrapes.select(
        V.timestamp_value("timestamp", "scraped_books.timestamp").alias("time"),
        V.normalized_ean("rebuy_ean").alias("book"),
        V.decimal_value("rebuy_price", "scraped_books.rebuy_price", empty_is_null=True).alias("ask"),
        V.decimal_value("momox_price", "scraped_books.momox_price", empty_is_null=True).alias("bid"),
    ).distinct()
    return obs.withColumn("day", F.to_date("time"))


def scrape_times(scrapes: DataFrame) -> DataFrame:
    """(time, book, rows): when each book was scraped, and by how many rows.  Prices are not read."""
    rows = scrapes.select(
        V.timestamp_value("timestamp", "scraped_books.timestamp").alias("time"), V.normalized_ean("rebuy_ean").alias("book")
    )
    return rows.groupBy("time", "book").agg(F.count(F.lit(1)).alias("rows"))


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    Sequence jobs read their observations in several branches (rows, per-day
    edges, per-day sums); materialising them once replaces repeated scans and
    de-duplications of the scrape history with reads of the compact result.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_hour(df: DataFrame) -> DataFrame:
    """Add ``hour``, the sequence bucket: the observation time truncated to the hour.

    Sequence operators split a book's history by this bucket.  One (book,
    hour) holds at most an hour of one book's scrapes, and the cross-bucket
    step holds at most one row per book and hour of history, whatever the
    data volume.
    """
    return df.withColumn("hour", F.date_trunc("hour", "time").cast("timestamp_ntz"))


def spread(bid: str = "bid", ask: str = "ask") -> Column:
    return (F.col(bid) - F.col(ask)).cast(DEC)


def is_flagged(threshold: str = ARBITRAGE_THRESHOLD) -> Column:
    """bid - ask >= threshold; NULL prices are not flagged."""
    return F.coalesce(spread() >= F.lit(threshold).cast(DEC), F.lit(False))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, computed without any time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    secs = F.date_part(F.lit("SECOND"), t)
    return (
        days * F.lit(86_400_000_000)
        + F.hour(t).cast("long") * F.lit(3_600_000_000)
        + F.minute(t).cast("long") * F.lit(60_000_000)
        + (secs * F.lit(1_000_000)).cast("long")
    )


# ------------------------------------------------------------------ per book


def latest_price_per_book(obs: DataFrame, offer_ask: bool = False) -> DataFrame:
    """Each book's last observation and its last observation with an offer.

    ``offer_ask`` adds the asking price of the latter, which later merges need to break ties.
    """
    last = F.max(F.struct(*nulls_last_fields(ORDER), F.struct("time", "ask", "bid").alias("p")))
    last_offer = F.max(
        F.when(F.col("bid").isNotNull(), F.struct(*nulls_last_fields(ORDER), F.struct("time", "ask", "bid").alias("p")))
    )
    agg = obs.groupBy("book").agg(last.alias("_l"), last_offer.alias("_o"))
    return agg.select(
        F.col("book").alias("book_ean"),
        F.col("_l.p.time").alias("last_seen"),
        F.col("_l.p.ask").alias("ask"),
        F.col("_l.p.bid").alias("bid"),
        F.col("_o.p.time").alias("last_offer_at"),
        F.col("_o.p.bid").alias("last_offer"),
        *[F.col("_o.p.ask").alias("last_offer_ask")] * offer_ask,
    )


def daily_price_stats(obs: DataFrame) -> DataFrame:
    """Per book and day: observation count, ask range and mean, offers, best bid and spread."""
    return obs.groupBy(F.col("book").alias("book_ean"), F.col("day").alias("scrape_date")).agg(
        F.count(F.lit(1)).cast("long").alias("observations"),
        F.min("ask").alias("min_ask"),
        F.max("ask").alias("max_ask"),
        F.avg(F.col("ask").cast("double")).alias("avg_ask"),
        F.count("bid").cast("long").alias("offers"),
        F.max("bid").alias("max_bid"),
        F.max(spread()).alias("max_spread"),
    )


def top_spread_books(obs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` books with the largest spread ever observed, and when it was first reached.

    One partial aggregate per book finds the largest spread and its earliest
    time; the top ``k`` are then taken with a bounded top-k, not a global sort.
    """
    priced = obs.where(F.col("ask").isNotNull() & F.col("bid").isNotNull())
    best = priced.groupBy("book").agg(F.min(F.struct((-spread()).alias("neg"), F.col("time"))).alias("_b"))
    per_book = best.select(
        F.col("book").alias("book_ean"), (-F.col("_b.neg")).cast(DEC).alias("max_spread"),
        F.col("_b.time").alias("first_seen_at"),
    )
    top = per_book.orderBy(F.col("max_spread").desc(), F.col("book_ean").asc()).limit(k)
    w = Window.orderBy(F.col("max_spread").desc(), F.col("book_ean").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "book_ean", "max_spread", "first_seen_at")


def price_change_events(obs: DataFrame) -> DataFrame:
    """Every change of a book's ask between consecutive observations with an ask."""
    asks = materialized(with_hour(obs.where(F.col("ask").isNotNull())))
    seq = neighbour_in_sequence(asks, ["book"], "hour", ORDER, ["ask"], "_prev")
    changed = seq.where(F.col("_prev").isNotNull() & (F.col("_prev.ask") != F.col("ask")))
    return changed.select(
        F.col("book").alias("book_ean"), F.col("time").alias("changed_at"),
        F.col("_prev.ask").alias("old_ask"), F.col("ask").alias("new_ask"),
    )


def book_price_history(obs: DataFrame) -> DataFrame:
    """Type-2 history of the ask: one validity interval per run of equal asks."""
    asks = materialized(with_hour(obs.where(F.col("ask").isNotNull())))
    seq = neighbour_in_sequence(asks, ["book"], "hour", ORDER, ["ask"], "_prev")
    seq = neighbour_in_sequence(seq, ["book"], "hour", ORDER, ["time", "ask"], "_next", direction="next")
    seq = seq.withColumn(
        "_starts", F.when(F.col("_prev").isNull() | (F.col("_prev.ask") != F.col("ask")), 1).otherwise(0)
    ).withColumn(
        "_ends_at", F.when(F.col("_next").isNotNull() & (F.col("_next.ask") != F.col("ask")), F.col("_next.time"))
    )
    numbered = running_total(seq, ["book"], "hour", ORDER, "_starts", "_run")
    runs = numbered.groupBy("book", "_run").agg(
        F.min("ask").alias("ask"),
        F.min("time").alias("valid_from"),
        F.max("_ends_at").alias("valid_to"),
        F.count(F.lit(1)).cast("long").alias("observations"),
    )
    return runs.select(
        F.col("book").alias("book_ean"), "valid_from", "valid_to", "ask", "observations",
        F.col("valid_to").isNull().alias("is_current"),
    )


def arbitrage_windows(obs: DataFrame) -> DataFrame:
    """Maximal runs of consecutive flagged observations per book."""
    flagged = materialized(with_hour(obs.withColumn("_flag", is_flagged().cast("int"))))
    seq = neighbour_in_sequence(flagged, ["book"], "hour", ORDER, ["_flag"], "_prev")
    seq = seq.withColumn(
        "_starts",
        F.when((F.col("_flag") == 1) & (F.col("_prev").isNull() | (F.col("_prev._flag") == 0)), 1).otherwise(0),
    )
    numbered = running_total(seq, ["book"], "hour", ORDER, "_starts", "_window")
    runs = numbered.where(F.col("_flag") == 1).groupBy("book", "_window").agg(
        F.min("time").alias("window_start"),
        F.max("time").alias("window_end"),
        F.count(F.lit(1)).cast("long").alias("observations"),
        F.max(spread()).alias("max_spread"),
    )
    return runs.select(F.col("book").alias("book_ean"), "window_start", "window_end", "observations", "max_spread")


def price_moving_average(obs: DataFrame, days: int = 7) -> DataFrame:
    """Per book and observed day: offers and mean bid over the trailing ``days`` days.

    Observations are first reduced to one row per book and day; the trailing
    window then runs over those day rows only.
    """
    daily = obs.groupBy("book", "day").agg(
        F.count("bid").alias("_n"), F.sum("bid").alias("_s")
    ).withColumn("_dn", F.datediff("day", F.lit("1970-01-01").cast("date")))
    w = Window.partitionBy("book").orderBy("_dn").rangeBetween(-(days - 1), 0)
    rolled = daily.select(
        "book", "day", F.sum("_n").over(w).alias("_n7"), F.sum("_s").over(w).alias("_s7")
    )
    return rolled.select(
        F.col("book").alias("book_ean"),
        F.col("day").alias("scrape_date"),
        F.col("_n7").cast("long").alias("offers_7d"),
        F.when(F.col("_n7") > 0, F.col("_s7").cast("double") / F.col("_n7")).alias("avg_bid_7d"),
    )


def scrape_coverage_gaps(times: DataFrame, min_days: int = 7) -> DataFrame:
    """Consecutive distinct scrape times of a book more than ``min_days`` apart."""
    times = materialized(with_hour(times.select("book", "time")))
    seq = neighbour_in_sequence(times, ["book"], "hour", ["time"], ["time"], "_prev")
    gap = (epoch_micros("time") - epoch_micros("_prev.time"))
    found = seq.where(F.col("_prev").isNotNull() & (gap > F.lit(min_days * 86_400_000_000)))
    return found.select(
        F.col("book").alias("book_ean"), F.col("_prev.time").alias("gap_start"), F.col("time").alias("gap_end"),
        (gap / F.lit(3_600_000_000.0)).alias("gap_hours"),
    )


def stale_books(times: DataFrame, days: int = 30) -> DataFrame:
    """Books whose latest scrape is more than ``days`` days before the latest scrape overall."""
    last = times.groupBy("book").agg(F.max("time").alias("last_scraped"))
    newest = last.agg(F.max("last_scraped").alias("_tmax")).withColumn("_one", F.lit(1))
    joined = last.withColumn("_one", F.lit(1)).join(F.broadcast(newest), "_one")
    age = epoch_micros("_tmax") - epoch_micros("last_scraped")
    stale = joined.where(F.col("last_scraped") < F.col("_tmax") - F.expr(f"INTERVAL {days} DAYS"))
    return stale.select(
        F.col("book").alias("book_ean"), "last_scraped", F.floor(age / F.lit(86_400_000_000)).cast("int").alias("days_since")
    )


def scraper_runs(times: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split the history into runs separated by at least ``gap_minutes`` without scrapes.

    Run numbering is a running count over the distinct times, split by day;
    rows and books are pre-aggregated per time before joining to their run.
    """
    seen = materialized(times)
    times = with_hour(seen.groupBy("time").agg(F.sum("rows").alias("_rows")))
    seq = neighbour_in_sequence(times, [], "hour", ["time"], ["time"], "_prev")
    seq = seq.withColumn(
        "_starts",
        F.when(
            F.col("_prev").isNull()
            | ((epoch_micros("time") - epoch_micros("_prev.time")) >= F.lit(gap_minutes * 60_000_000)),
            1,
        ).otherwise(0),
    )
    runs = running_total(seq, [], "hour", ["time"], "_starts", "run_no").select("time", "run_no", "_rows")
    per_run = runs.groupBy("run_no").agg(
        F.min("time").alias("run_start"), F.max("time").alias("run_end"), F.sum("_rows").cast("long").alias("scrapes")
    )
    books = runs.join(seen, "time").groupBy("run_no").agg(F.countDistinct("book").cast("long").alias("books"))
    return per_run.join(books, "run_no").select(
        F.col("run_no").cast("long"), "run_start", "run_end", "scrapes", "books"
    )


# ------------------------------------------------------------------ at purchase time


def price_at_purchase(fact: DataFrame, obs: DataFrame) -> DataFrame:
    """For each dated sale of a known book, its last observation on or before the order day."""
    sales = fact.where(F.col("book_ean").isNotNull() & F.col("order_date").isNotNull()).select(
        "sales_id", "order_id", V.normalized_ean("book_ean").alias("book"), "order_date", "sales_price",
        F.to_date("order_date").alias("_day"),
    )
    looked_up = latest_up_to_day(obs, sales, ["book"], "day", "_day", ORDER, ORDER, "_obs")
    return looked_up.select(
        "sales_id", "order_id", "book", "order_date", "sales_price",
        F.col("_obs.time").alias("observed_at"), F.col("_obs.ask").alias("ask"), F.col("_obs.bid").alias("bid"),
    )


def expected_margin_per_order(priced_sales: DataFrame) -> DataFrame:
    """Per order: rows with and without an offer at purchase time, price paid and offered."""
    has_bid = F.col("bid").isNotNull()
    zero = F.lit(0).cast(SUM_DEC)
    agg = priced_sales.groupBy("order_id").agg(
        F.count_if(has_bid).cast("long").alias("priced_rows"),
        F.count_if(~has_bid).cast("long").alias("unpriced_rows"),
        F.coalesce(F.sum(F.when(has_bid, F.col("sales_price"))), zero).cast(SUM_DEC).alias("paid"),
        F.coalesce(F.sum("bid"), zero).cast(SUM_DEC).alias("offered"),
    )
    return agg.withColumn("margin", (F.col("offered") - F.col("paid")).cast(SUM_DEC))


def arbitrage_conversion(obs: DataFrame, sales: DataFrame, horizon_days: int = 14) -> DataFrame:
    """How often a book's flagged day was followed by a sale of it within ``horizon_days``.

    Each distinct (book, sale day) is expanded into the ``horizon_days + 1``
    flagged days it can convert -- a fixed fan-out -- and matched to the flagged
    days with an equi-join, instead of a range join.
    """
    flagged_days = obs.where(is_flagged()).select("book", "day").distinct()
    sale_days = sales.where(F.col("book_ean").isNotNull() & F.col("order_date").isNotNull()).select(
        V.normalized_ean("book_ean").alias("book"), F.to_date("order_date").alias("_sale_day")
    ).distinct()
    reach = sale_days.select(
        "book", F.explode(F.sequence(F.date_sub("_sale_day", horizon_days), F.col("_sale_day"))).alias("day")
    ).distinct().withColumn("_converted", F.lit(1))
    marked = flagged_days.join(reach, ["book", "day"], "left")
    per_book = marked.groupBy("book").agg(
        F.count(F.lit(1)).cast("long").alias("flagged_days"),
        F.count("_converted").cast("long").alias("converted_days"),
    )
    return per_book.select(
        F.col("book").alias("book_ean"), "flagged_days", "converted_days",
        (F.col("converted_days") / F.col("flagged_days")).cast("double").alias("conversion"),
    )


def arbitrage_margin_by_month(priced_sales: DataFrame) -> DataFrame:
    """Per calendar month of the order: sales with and without a buy-back offer at
    purchase time, price paid and offered for the priced ones, and the margin.

    Rows come from ``price_at_purchase`` (dated sales of known books), so a
    title with several EANs contributes one row per EAN, as in the sales fact.
    """
    has_bid = F.col("bid").isNotNull()
    zero = F.lit(0).cast(SUM_DEC)
    agg = priced_sales.groupBy(
        F.year("order_date").cast("int").alias("year"), F.month("order_date").cast("int").alias("month")
    ).agg(
        F.count_if(has_bid).cast("long").alias("priced_rows"),
        F.count_if(~has_bid).cast("long").alias("unpriced_rows"),
        F.coalesce(F.sum(F.when(has_bid, F.col("sales_price"))), zero).cast(SUM_DEC).alias("paid"),
        F.coalesce(F.sum("bid"), zero).cast(SUM_DEC).alias("offered"),
    )
    return agg.withColumn("margin", (F.col("offered") - F.col("paid")).cast(SUM_DEC))
