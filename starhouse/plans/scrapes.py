"""Reports over the scrape history and the price-observation fact.

Most of them are one grouped aggregate; Spark computes them with partial
(map-side) aggregation, so a book or instant holding a large share of all
scrapes is reduced before the shuffle.  Distinct counts are pre-aggregated
by the grouping key and the counted value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions import values as V
from starhouse.operators.lookup import spread_lookup
from starhouse.schemas import DEC, SCRAPE_COLUMNS

ARBITRAGE_THRESHOLD = "3.00"


def _parsed(scrapes: DataFrame) -> DataFrame:
    return scrapes.withColumn("_time", V.timestamp_value("timestamp", "scraped_books.timestamp")).withColumn(
        "_book", V.normalized_ean("rebuy_ean")
    )


def _scalar_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast, size 1)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def hourly_scrape_volume(scrapes: DataFrame) -> DataFrame:
    """Scrape rows and distinct books per ISO weekday and hour of day."""
    p = _parsed(scrapes)
    return p.groupBy(
        V.iso_weekday("_time").cast("int").alias("weekday"), F.hour("_time").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).cast("long").alias("scrapes"), F.countDistinct("_book").cast("long").alias("books"))


def late_arrival_report(scrapes: DataFrame, grace_days: int = 2) -> DataFrame:
    """Per scrape date: rows, rows landing after midnight ``grace_days`` later, largest delay."""
    p = _parsed(scrapes).withColumn("_d", F.to_date("_time"))
    deadline = F.date_add("_d", grace_days).cast("timestamp_ntz")
    return p.groupBy(F.col("_d").alias("scrape_date")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("landed_at") > deadline).cast("long").alias("late_rows"),
        F.max(F.datediff(F.to_date("landed_at"), F.col("_d"))).cast("int").alias("max_delay_days"),
    )


def daily_arbitrage_summary(fact: DataFrame, threshold: str = ARBITRAGE_THRESHOLD) -> DataFrame:
    """Per scrape date of the fact: scrapes, offers, copied and recomputed flags, mean spread, books."""
    calc = (F.col("momox_price") - F.col("rebuy_price")) >= F.lit(threshold).cast(DEC)
    return fact.groupBy(F.to_date("scraped_timestamp").alias("scrape_date")).agg(
        F.count(F.lit(1)).cast("long").alias("scrapes"),
        F.count("momox_price").cast("long").alias("offers"),
        F.count_if(F.col("is_arbitrage") == 1).cast("long").alias("flagged"),
        F.count_if(calc).cast("long").alias("flagged_calc"),
        F.avg(F.col("spread").cast("double")).alias("avg_spread"),
        F.countDistinct(V.normalized_ean("book_ean")).cast("long").alias("books"),
    )


def arbitrage_rate_by_category(fact: DataFrame, dim_book: DataFrame) -> DataFrame:
    """Share of flagged scrapes per book category and calendar year.

    Scrapes are counted per book and year before the join, so a book with very many is one row a year there.
    """
    per_book = fact.groupBy(V.normalized_ean("book_ean").alias("_book"), F.year("scraped_timestamp").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("_scrapes"), F.count_if(F.col("is_arbitrage") == 1).alias("_flagged")
    )
    books = dim_book.select(F.col("book_ean").alias("_book"), "categories")
    agg = per_book.join(books, "_book").groupBy("categories", "year").agg(
        F.sum("_scrapes").cast("long").alias("scrapes"), F.sum("_flagged").cast("long").alias("flagged")
    )
    return agg.withColumn("rate", (F.col("flagged") / F.col("scrapes")).cast("double"))


def category_rollup(scrapes: DataFrame) -> DataFrame:
    """Scrapes and distinct books for every prefix level of the category path.

    Rows are first counted per (category text, book); only those pairs are
    expanded into their path prefixes.
    """
    pairs = (
        scrapes.where(F.col("rebuy_categories").isNotNull())
        .groupBy("rebuy_categories", V.normalized_ean("rebuy_ean").alias("_book"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    parts = F.transform(F.split("rebuy_categories", ">"), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    prefixes = F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda i: F.struct(i.alias("level"), F.array_join(F.slice(parts, F.lit(1), i), " > ").alias("path")),
    )
    expanded = pairs.select("_book", "_n", F.inline(prefixes))
    return expanded.groupBy(F.col("level").cast("int").alias("level"), "path").agg(
        F.sum("_n").cast("long").alias("scrapes"), F.countDistinct("_book").cast("long").alias("books")
    )


def _priced_spread(df: DataFrame) -> DataFrame:
    both = (F.col("rebuy_price") != "") & (F.col("momox_price") != "")
    return df.where(both).withColumn(
        "_spread",
        (V.decimal_value("momox_price", "scraped_books.momox_price") - V.decimal_value(
            "rebuy_price", "scraped_books.rebuy_price"
        )).cast(DEC),
    )


def spread_histogram(scrapes: DataFrame) -> DataFrame:
    """Distinct scrape rows with both prices, by calendar year and one-euro spread bucket."""
    rows = _priced_spread(scrapes.distinct())
    return rows.groupBy(
        F.year(V.timestamp_value("timestamp", "scraped_books.timestamp")).cast("int").alias("year"),
        F.floor("_spread").cast("int").alias("bucket"),
    ).agg(F.count(F.lit(1)).cast("long").alias("rows"))


def spread_mismatch(scrapes: DataFrame) -> DataFrame:
    """Offers whose copied spread is missing or differs from momox_price - rebuy_price."""
    rows = _priced_spread(scrapes).withColumn(
        "_copied", V.decimal_value("spread", "scraped_books.spread", empty_is_null=True)
    )
    bad = rows.where(F.col("_copied").isNull() | (F.col("_copied") != F.col("_spread")))
    return bad.select(
        V.timestamp_value("timestamp", "scraped_books.timestamp").alias("scraped_timestamp"),
        V.normalized_ean("rebuy_ean").alias("book_ean"),
        V.decimal_value("rebuy_price", "scraped_books.rebuy_price").alias("rebuy_price"),
        V.decimal_value("momox_price", "scraped_books.momox_price").alias("momox_price"),
        F.col("_copied").alias("spread"),
        F.col("_spread").alias("recomputed"),
        V.integer_value("abitrage", "scraped_books.abitrage").alias("flag"),
    ).distinct()


def book_attribute_conflicts(scrapes: DataFrame) -> DataFrame:
    """Books whose title, author, publisher, category, rating or rating count varies between scrapes."""
    attrs = {
        "titles": "rebuy_title",
        "authors": "rebuy_author",
        "publishers": "rebuy_publisher",
        "categories": "rebuy_categories",
        "ratings": "rebuy_rating",
        "rating_counts": "rebuy_number_of_ratings",
    }
    # each distinct count repeats its input rows, so equal rows are counted first
    seen = scrapes.groupBy(V.normalized_ean("rebuy_ean").alias("book_ean"), *attrs.values()).agg(F.count(F.lit(1)).alias("_rows"))
    agg = seen.groupBy("book_ean").agg(
        F.sum("_rows").cast("long").alias("scrape_rows"),
        *[F.countDistinct(src).cast("long").alias(name) for name, src in attrs.items()],
    )
    conflict = None
    for name in attrs:
        cond = F.col(name) > 1
        conflict = cond if conflict is None else conflict | cond
    return agg.where(conflict)


def scrape_key_collisions(scrapes: DataFrame) -> DataFrame:
    """Scrape instants carried by several distinct raw rows, and the books lost to the time key."""
    rows = scrapes.groupBy(*SCRAPE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_time = rows.groupBy(V.timestamp_value("timestamp", "scraped_books.timestamp").alias("scraped_timestamp")).agg(
        F.sum("_copies").cast("long").alias("raw_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.countDistinct(V.normalized_ean("rebuy_ean")).cast("long").alias("distinct_books"),
    )
    return per_time.where(F.col("distinct_rows") >= 2).withColumn("lost_books", F.col("distinct_books") - 1)


def publication_year_mismatch(scrapes: DataFrame) -> DataFrame:
    """Books whose two shops report different publication years, with the row count per pair."""
    rows = scrapes.select(
        V.normalized_ean("rebuy_ean").alias("book_ean"),
        V.try_integer("rebuy_publication_year").alias("rebuy_year"),
        V.try_integer("momox_publication_year").alias("momox_year"),
    )
    differ = rows.where(
        F.col("rebuy_year").isNotNull() & F.col("momox_year").isNotNull() & (F.col("rebuy_year") != F.col("momox_year"))
    )
    return differ.groupBy("book_ean", "rebuy_year", "momox_year").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def flag_arbitrage(fact: DataFrame, threshold: str = ARBITRAGE_THRESHOLD) -> DataFrame:
    """Recompute spread and flag from the two prices beside the copied values."""
    calc = (F.col("momox_price") - F.col("rebuy_price")).cast(DEC)
    return fact.select(
        "scraped_timestamp", "book_ean", "rebuy_price", "momox_price", "spread", "is_arbitrage",
        calc.alias("spread_calc"),
        F.coalesce(calc >= F.lit(threshold).cast(DEC), F.lit(False)).cast("int").alias("flag_calc"),
    )


def scrape_star_view(fact: DataFrame, dim_book: DataFrame, frequent: Sequence[str] = ()) -> DataFrame:
    """Each price observation with book attributes and calendar parts; one row per fact.

    ``frequent`` names the books that hold a large share of the rows.
    """
    books = dim_book.select(F.col("book_ean").alias("_book"), "title", "categories", "language", "product_form")
    joined = spread_lookup(fact.withColumn("_book", V.normalized_ean("book_ean")), books, "_book", frequent, "scraped_timestamp")
    parts = V.calendar_parts("scraped_timestamp")
    return joined.select(
        "scraped_timestamp", "book_ean", "rebuy_price", "momox_price", "is_arbitrage",
        "title", "categories", "language", "product_form",
        F.to_date("scraped_timestamp").alias("scrape_date"), parts["week"].alias("week"),
        parts["weekday"].alias("weekday"),
    )


# ------------------------------------------------------------------ sketches and samples


def frequent_scraped_books(scrapes: DataFrame, share: float = 0.01) -> DataFrame:
    """Books holding at least ``share`` of all scrape rows, with their row counts.

    Counts per book come from a partial aggregate (exact, so well inside any
    error bound), compared with the total through a one-row broadcast.
    """
    counts = scrapes.groupBy(V.normalized_ean("rebuy_ean").alias("book_ean")).agg(F.count(F.lit(1)).alias("rows"))
    total = scrapes.agg(F.count(F.lit(1)).alias("_total"))
    joined = _scalar_join(counts, total)
    return joined.where(F.col("rows") >= F.lit(share) * F.col("_total")).select(
        "book_ean", F.col("rows").cast("long")
    )


def approx_distinct_books_per_day(scrapes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct books per scrape date."""
    p = _parsed(scrapes)
    return p.groupBy(F.to_date("_time").alias("scrape_date")).agg(
        F.approx_count_distinct("_book", rsd).cast("long").alias("books")
    )


def approx_price_quantiles_by_category(scrapes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Row count and approximate median and 90th percentile of the ask per category."""
    priced = scrapes.where(F.col("rebuy_price") != "").select(
        "rebuy_categories", V.decimal_value("rebuy_price", "scraped_books.rebuy_price").cast("double").alias("_p")
    )
    agg = priced.groupBy(F.col("rebuy_categories").alias("categories")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.percentile_approx("_p", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("categories", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def stratified_scrape_sample(scrapes: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A repeatable sample of scrape rows, the same fraction in every condition stratum.

    A row stays when the seeded hash of all its columns falls below ``fraction``, so the
    sample does not depend on files or tasks.  Repeated copies stay or go together.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in scrapes.columns]), F.lit(1_000_000))
    return scrapes.where(draw < F.lit(round(fraction * 1_000_000)))


def distinct_time_dimension(dim_time: DataFrame) -> DataFrame:
    """The time dimension with each timestamp once, safe for reporting joins."""
    return dim_time.distinct()
