"""Replay of the price history: the trades that a buying threshold would have made.

While no copy of a book is held, one is bought at the first observation in stock whose offer is
at least the threshold above the price.  It is sold at the first offer a week or more later, and buying resumes after
the sale.

The history of most books is short: it is gathered in one row and replayed there, observation by observation.

Books with more than ``LONGEST_ROW`` offers are never gathered.  Which purchase follows which depends on the purchase
alone: its sale, then the next chance to buy.  So every chance
gets its successor first, for all these books at once, with each book's history split by day.  The
trades are those chances that the first one of a book leads to.  They are found by pointer doubling: every step doubles
how far each chance sees ahead, so a chain of n trades takes log n joins, and no task replays such a book.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions import values as V
from starhouse.operators.sequences import first_from
from starhouse.schemas import DEC
from starhouse.sources.tables import written

#: Time between purchase and sale.
HELD_FOR = "interval 168 hours"
KEYS = ["threshold", "book"]
#: Offers that one row may gather, about 10 MB.
LONGEST_ROW = 100_000
PLACE = "struct<time: timestamp_ntz, no_ask: boolean, ask: decimal(18,6), no_bid: boolean, bid: decimal(18,6), behind: int>"


def _place(time: Column, ask: Column | str, bid: Column | str, behind: int = 0) -> Column:
    """Where an observation stands in the history of its book; NULL prices last.  ``behind`` is a place just after it."""
    ask, bid = (F.col(c) if isinstance(c, str) else c for c in (ask, bid))
    return F.struct(
        time.alias("time"), ask.isNull().alias("no_ask"), ask.alias("ask"), bid.isNull().alias("no_bid"), bid.alias("bid"),
        F.lit(behind).alias("behind"),
    )


def _day(at: str) -> Column:
    return F.to_date(F.col(f"{at}.time"))


def price_places(scrapes: DataFrame) -> DataFrame:
    """(book, at, in_stock): the distinct observations of every book; in stock if any of its rows is."""
    rows = scrapes.select(
        V.timestamp_value("timestamp", "scraped_books.timestamp").alias("time"),
        V.normalized_ean("rebuy_ean").alias("book"),
        V.decimal_value("rebuy_price", "scraped_books.rebuy_price", empty_is_null=True).alias("ask"),
        V.decimal_value("momox_price", "scraped_books.momox_price", empty_is_null=True).alias("bid"),
        (F.col("rebuy_availability") == "auf Lager").alias("stocked"),
    )
    seen = rows.groupBy("time", "book", "ask", "bid").agg(F.coalesce(F.max("stocked"), F.lit(False)).alias("in_stock"))
    return seen.select("book", _place(F.col("time"), "ask", "bid").alias("at"), "in_stock")


def reached(first: DataFrame, successors: DataFrame) -> DataFrame:
    """All places that following ``successors`` (keys, at, next) from ``first`` (keys, at) leads to, itself included."""
    found, ahead = first.select(*KEYS, "at"), successors.where("next IS NOT NULL").select(*KEYS, "at", "next")
    while True:
        # found holds all places fewer steps away than ahead leaps
        leapt = found.join(ahead, [*KEYS, "at"]).select(*KEYS, F.col("next").alias("at"))
        found, before = written(found.unionByName(leapt), "trades"), found
        if found.count() == before.count():
            return found
        further = ahead.select(*KEYS, F.col("at").alias("next"), F.col("next").alias("next_but_one"))
        ahead = written(ahead.join(further, [*KEYS, "next"]).select(*KEYS, "at", F.col("next_but_one").alias("next")), "leaps")


def trades_in_row(seen: Column, threshold: Column) -> Column:
    """The trades (purchase, sale) in an array of observations of one book that are in order and have a bid."""

    def step(state: Column, now: Column) -> Column:
        held, trades = state["held"], state["trades"]
        sold = F.array(F.struct(held.alias("purchase"), now["at"].alias("sale")))
        bought = held.isNull() & now["in_stock"] & (now["at"]["bid"] - now["at"]["ask"] >= threshold)
        return (
            F.when(now["at"]["time"] >= held["time"] + F.expr(HELD_FOR), F.struct(nothing.alias("held"), F.concat(trades, sold).alias("trades")))
            .when(bought, F.struct(now["at"].alias("held"), trades.alias("trades")))
            .otherwise(state)
        )

    def finish(state: Column) -> Column:
        unsold = F.array(F.struct(state["held"].alias("purchase"), nothing.alias("sale")))
        return F.when(state["held"].isNull(), state["trades"]).otherwise(F.concat(state["trades"], unsold))

    nothing = F.lit(None).cast(PLACE)
    start = F.struct(nothing.alias("held"), F.array().cast(f"array<struct<purchase: {PLACE}, sale: {PLACE}>>").alias("trades"))
    return F.aggregate(seen, start, step, finish)


def replay_in_rows(offered: DataFrame, wanted: Column) -> DataFrame:
    """(threshold, book, purchase, sale) of books that are short enough to be gathered in a row each."""
    books = offered.groupBy("book").agg(F.array_sort(F.collect_list(F.struct("at", "in_stock"))).alias("seen"))
    tried = F.transform(wanted, lambda t: F.struct(t.alias("threshold"), trades_in_row(F.col("seen"), t).alias("trades")))
    trades = books.select("book", F.inline(tried))
    return trades.select("threshold", "book", F.inline("trades"))


def replay_by_doubling(offered: DataFrame, wanted: Column) -> DataFrame:
    """(threshold, book, purchase, sale) of books of any length."""
    margin = F.col("at.bid") - F.col("at.ask")
    chances = offered.where("in_stock").select(F.explode(F.filter(wanted, lambda t: margin >= t)).alias("threshold"), "book", "at")

    # the sale does not depend on the threshold
    bought = chances.select("book", F.col("at").alias("purchase")).distinct()
    nothing = F.lit(None).cast(DEC)
    earliest = F.struct(
        (F.col("purchase.time") + F.expr(HELD_FOR)).alias("time"), F.lit(False).alias("no_ask"), nothing.alias("ask"),
        F.lit(False).alias("no_bid"), nothing.alias("bid"), F.lit(0).alias("behind"),
    )
    offers = offered.select("book", "at")
    sales = written(first_from(bought.withColumn("at", earliest), offers, ["book"], _day, "sale").select("book", "purchase", "sale"), "sales")

    after_sale = chances.withColumnRenamed("at", "purchase").join(sales.where("sale IS NOT NULL"), ["book", "purchase"])
    after_sale = after_sale.withColumn("at", _place(F.col("sale.time"), "sale.ask", "sale.bid", behind=1))
    followed = first_from(after_sale, chances, KEYS, _day, "next").select(*KEYS, F.col("purchase").alias("at"), "next")
    trades = reached(chances.groupBy(*KEYS).agg(F.min("at").alias("at")), written(followed, "successors"))
    return trades.withColumnRenamed("at", "purchase").join(sales, ["book", "purchase"], "left").select(*KEYS, "purchase", "sale")


def arbitrage_backtest(scrapes: DataFrame, thresholds: Sequence[str], longest_row: int = LONGEST_ROW) -> DataFrame:
    """One row per purchase and threshold, with its sale; the last three columns are NULL if it was never sold."""
    # nothing is bought or sold at an observation without a bid
    offered = written(price_places(scrapes).where("at.bid IS NOT NULL"), "price-places")
    wanted = F.array(*[F.lit(t).cast(DEC) for t in thresholds])
    long = written(offered.groupBy("book").count().where(F.col("count") > longest_row).select("book"), "long-histories")
    rows = replay_in_rows(offered.join(F.broadcast(long), "book", "left_anti"), wanted)
    if not long.isEmpty():
        rows = rows.unionByName(replay_by_doubling(offered.join(F.broadcast(long), "book", "left_semi"), wanted))
    return rows.select(
        "threshold",
        F.col("book").alias("book_ean"),
        F.col("purchase.time").alias("bought_at"),
        F.col("purchase.ask").alias("paid"),
        F.col("sale.time").alias("sold_at"),
        F.col("sale.bid").alias("received"),
        (F.col("sale.bid") - F.col("purchase.ask")).cast(DEC).alias("profit"),
    )
