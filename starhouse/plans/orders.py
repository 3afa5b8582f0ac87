"""Reports over the order exports: lines, headers, titles, vouchers and customers.

Line-level facts are pre-aggregated per order (a partial aggregate) before
they meet the headers, so every join below is keyed by order and carries one
row per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions import values as V
from starhouse.functions.text import customer_key, title_key
from starhouse.schemas import DEC, SUM_DEC


def _zero() -> Column:
    return F.lit(0).cast(SUM_DEC)


def _price(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_price", V.decimal_value("Preis", "ordered_books.Preis"))


def lines_per_order(lines: DataFrame) -> DataFrame:
    """(order, line count, sum of line prices) per order number."""
    return _price(lines).groupBy(F.col("Auftragsnummer").alias("_order")).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("_price").alias("_items")
    )


def _order_date(headers: DataFrame) -> DataFrame:
    return headers.withColumn("_date", V.day_first_date("Erstellt_am", "order_overview.Erstellt_am"))


def orphan_order_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Order numbers of lines that have no header, with their line count and total."""
    per_order = lines_per_order(lines)
    known = headers.select(F.col("Auftragsnummer").alias("_order"))
    orphans = per_order.join(known, "_order", "left_anti")
    return orphans.select(
        F.col("_order").alias("order_id"), F.col("_lines").cast("long").alias("line_count"),
        F.col("_items").cast(DEC).alias("line_total"),
    )


def unmatched_order_titles(lines: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Ordered titles that match no scraped title exactly, and whether a loose match exists."""
    per_title = lines.where(F.col("Titel").isNotNull()).groupBy(F.col("Titel").alias("title")).agg(
        F.count(F.lit(1)).cast("long").alias("line_count"),
        F.countDistinct("Auftragsnummer").cast("long").alias("order_count"),
    )
    scraped = scrapes.select(F.col("rebuy_title").alias("title")).distinct()
    unmatched = per_title.join(scraped, "title", "left_anti")
    loose = scraped.select(title_key("title").alias("_key")).distinct().withColumn("near_match", F.lit(True))
    return unmatched.withColumn("_key", title_key("title")).join(loose, "_key", "left").select(
        "title", "line_count", "order_count", F.coalesce("near_match", F.lit(False)).alias("near_match")
    )


def ambiguous_titles(scrapes: DataFrame, lines: DataFrame) -> DataFrame:
    """Scraped titles carried by more than one raw EAN, with how often they were ordered."""
    pairs = scrapes.select(F.col("rebuy_title").alias("title"), F.col("rebuy_ean")).distinct()
    per_title = pairs.groupBy("title").agg(
        F.count(F.lit(1)).cast("long").alias("ean_count"),
        F.countDistinct(V.normalized_ean("rebuy_ean")).cast("long").alias("book_count"),
    ).where(F.col("ean_count") >= 2)
    ordered = lines.where(F.col("Titel").isNotNull()).groupBy(F.col("Titel").alias("title")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_title.join(ordered, "title", "left").select(
        "title", "ean_count", "book_count", F.coalesce("_n", F.lit(0)).cast("long").alias("ordered_lines")
    )


def order_total_mismatch(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Orders whose exported total differs from lines + shipping + voucher."""
    per_order = lines_per_order(lines)
    oo = "order_overview"
    h = headers.select(
        F.col("Auftragsnummer").alias("_order"),
        F.coalesce(V.amount_value("Versandkosten_Preis", f"{oo}.Versandkosten_Preis"), F.lit(0).cast(DEC)).alias("_ship"),
        F.coalesce(V.amount_value("Gutschein_Preis", f"{oo}.Gutschein_Preis"), F.lit(0).cast(DEC)).alias("_vouch"),
        V.exported_total("Gesamtpreis").alias("exported"),
    )
    joined = h.join(per_order, "_order", "left").withColumn(
        "expected", (F.coalesce("_items", _zero()) + F.col("_ship") + F.col("_vouch")).cast(DEC)
    )
    return joined.where(F.col("exported") != F.col("expected")).select(
        F.col("_order").alias("order_id"), F.col("exported").cast(DEC), F.col("expected").cast(DEC),
        (F.col("exported") - F.col("expected")).cast(DEC).alias("difference"),
    )


def top_selling_titles(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` titles with the most ordered lines (bounded top-k, then ranked)."""
    per_title = _price(lines).where(F.col("Titel").isNotNull()).groupBy(F.col("Titel").alias("title")).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.countDistinct("Auftragsnummer").cast("long").alias("orders"),
        F.sum("_price").cast(SUM_DEC).alias("revenue"),
    )
    order = [F.col("lines").desc(), F.col("title").asc()]
    top = per_title.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "title", "lines", "orders", "revenue"
    )


def voucher_usage(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders, total discount and line value per voucher code."""
    per_order = lines_per_order(lines)
    used = headers.where(F.col("Gutschein").isNotNull()).select(
        F.col("Auftragsnummer").alias("_order"), F.col("Gutschein").alias("voucher_code"),
        F.coalesce(V.amount_value("Gutschein_Preis", "order_overview.Gutschein_Preis"), F.lit(0).cast(DEC)).alias("_d"),
    )
    joined = used.join(per_order, "_order", "left")
    return joined.groupBy("voucher_code").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("_d").cast(SUM_DEC).alias("discount"),
        F.coalesce(F.sum("_items"), _zero()).cast(SUM_DEC).alias("items_total"),
    )


def customer_order_stats(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer (address trimmed and lower-cased): orders, first and last date, lines, value."""
    per_order = lines_per_order(lines)
    h = _order_date(headers).select(
        F.col("Auftragsnummer").alias("_order"), customer_key("Email").alias("customer"), "_date"
    )
    joined = h.join(per_order, "_order", "left")
    return joined.groupBy("customer").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.min("_date").alias("first_order"),
        F.max("_date").alias("last_order"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("_items"), _zero()).cast(SUM_DEC).alias("items_total"),
    )


def customer_cohort_retention(headers: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many order again k months later.

    Orders without an address belong to no customer.
    """
    active = _order_date(headers).select(
        customer_key("Email").alias("customer"), F.trunc("_date", "month").alias("_month")
    ).distinct()
    active = active.where("customer IS NOT NULL")
    cohorts = active.groupBy("customer").agg(F.min("_month").alias("cohort"))
    months = active.join(cohorts, "customer").withColumn(
        "months_since", F.months_between("_month", "cohort").cast("int")
    )
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    per_k = months.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).cast("long").alias("active"))
    return per_k.join(sizes, "cohort").select(
        "cohort", "months_since", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("share"),
    )


def order_status_summary(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders, share of all orders, lines and line value per order status."""
    per_order = lines_per_order(lines)
    joined = headers.select(F.col("Auftragsnummer").alias("_order"), F.col("Auftragsstatus").alias("status")).join(
        per_order, "_order", "left"
    )
    agg = joined.groupBy("status").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("_items"), _zero()).cast(SUM_DEC).alias("items_total"),
    )
    total = headers.agg(F.count(F.lit(1)).alias("_all")).withColumn("_one", F.lit(1))
    with_total = agg.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return with_total.select(
        "status", "orders", (F.col("orders") / F.col("_all")).cast("double").alias("share"), "lines", "items_total"
    )


def approx_distinct_customers_by_month(headers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact order count and HyperLogLog++ estimate of distinct customers per month."""
    h = _order_date(headers)
    return h.groupBy(F.year("_date").cast("int").alias("year"), F.month("_date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.approx_count_distinct(customer_key("Email"), rsd).cast("long").alias("customers"),
    )
