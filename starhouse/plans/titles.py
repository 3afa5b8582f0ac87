"""Ordered titles: suggestions for those that match no scraped book, and titles bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.text import plain_title
from starhouse.operators.similar import most_similar
from starhouse.sources.tables import written

#: Share of common words from which a scraped title is suggested.
SIMILAR_FROM = 0.5


def plain_titles(rows: DataFrame, column: str) -> DataFrame:
    """(title, rows): each title in its plain form, with the number of rows that hold it.

    Repeats are counted first, so Python sees every spelling once.
    """
    spellings = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return spellings.groupBy(plain_title(column).alias("title")).agg(F.sum("n").alias("rows"))


def suggest_title_matches(lines: DataFrame, scrapes: DataFrame) -> DataFrame:
    """The most similar scraped title for each ordered title that equals none.

    Titles without any similar one stay, with NULL.
    """
    scraped = written(plain_titles(scrapes, "rebuy_title").select("title"), "scraped-titles")
    unmatched = written(plain_titles(lines, "Titel").join(scraped, "title", "left_anti"), "unmatched-titles")
    found = most_similar(unmatched, scraped, SIMILAR_FROM).withColumnRenamed("text", "title")
    return unmatched.join(found, "title", "left").select(
        "title", F.col("rows").alias("line_count"), F.col("match").alias("suggested_title"), "similarity"
    )


def books_bought_together(lines: DataFrame, at_least: int = 2) -> DataFrame:
    """Association rules between titles that occur together in ``at_least`` orders.

    Each pair appears in both directions.  An order's titles are paired with each other, so the work grows with
    the square of the titles of one order, not with how often a title is bought; titles in fewer orders than a
    pair needs are left out before.
    """
    ordered = lines.where(F.col("Titel").isNotNull()).select("Auftragsnummer", "Titel").distinct()
    spellings = ordered.select("Titel").distinct().withColumn("title", plain_title("Titel"))
    bought = ordered.join(spellings, "Titel").where("title != ''").select(F.col("Auftragsnummer").alias("order"), "title").distinct()
    all_orders = F.lit(float(bought.select("order").distinct().count()))
    uses = bought.groupBy("title").agg(F.count(F.lit(1)).alias("uses")).where(F.col("uses") >= at_least)
    often = bought.join(uses.select("title"), "title", "left_semi")
    pairs = often.join(often.withColumnRenamed("title", "other_title"), "order").where("title < other_title")
    together = pairs.groupBy("title", "other_title").agg(F.count(F.lit(1)).alias("orders_together")).where(F.col("orders_together") >= at_least)
    both = F.array(F.struct("title", "other_title"), F.struct(F.col("other_title").alias("title"), F.col("title").alias("other_title")))
    rules = together.select("orders_together", F.inline(both)).join(uses, "title")
    rules = rules.join(uses.select(F.col("title").alias("other_title"), F.col("uses").alias("other_uses")), "other_title")
    return rules.select(
        "title",
        "other_title",
        "orders_together",
        (F.col("orders_together") / all_orders).alias("support"),
        (F.col("orders_together") / F.col("uses")).alias("confidence"),
        # confidence over the share of orders that hold the other title, written so that both directions are equal
        (F.col("orders_together") * all_orders / (F.col("uses") * F.col("other_uses"))).alias("lift"),
    )
