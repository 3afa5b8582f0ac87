"""Shipping and vouchers of an order, spread over its sales rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.operators.sequences import running_total
from starhouse.schemas import DEC

#: Sales rows with neighbouring numbers that one task adds up.
STRETCH = 4096


def _millionths(amount: Column) -> Column:
    return (amount * 1_000_000).cast("decimal(18,0)")


def _part(amount: Column, weight: Column, whole: Column) -> Column:
    """``amount * weight / whole`` in millionths, rounded half away from zero, without any other rounding."""
    twice = (F.abs(amount) * 2).cast("decimal(19,0)") * F.abs(weight).cast("decimal(18,0)")
    sign = F.signum(amount) * F.signum(weight) * F.signum(whole)
    return sign.cast("long") * F.call_function("div", twice + F.abs(whole), F.abs(whole) * 2)


def allocate_order_costs(sales: DataFrame) -> DataFrame:
    """Each sales row with its shares of the order's shipping cost and voucher.

    The shares are in proportion to the prices, or equal if these sum to zero, and add up exactly
    to the order's amounts: a row gets what rounding leaves between the total up to it and the total before it.
    """
    price = F.coalesce("sales_price", F.lit(0).cast(DEC))
    rows = sales.select("*", _millionths(price).alias("priced"), F.lit(1).alias("one"), F.floor(F.col("sales_id") / STRETCH).alias("stretch"))
    totals = rows.groupBy("order_id").agg(F.sum("priced").alias("prices"), F.count(F.lit(1)).alias("rows"))
    rows = rows.join(totals, "order_id").withColumn("weight", F.when(F.col("prices") == 0, F.col("one")).otherwise(F.col("priced")).cast("decimal(18,0)"))
    rows = running_total(rows, ["order_id"], "stretch", ["sales_id"], "weight", "up_to")
    whole = F.when(F.col("prices") == 0, F.col("rows")).otherwise(F.col("prices")).cast("decimal(18,0)")
    before = F.col("up_to") - F.col("weight")

    def share(column: str) -> Column:
        amount = _millionths(F.coalesce(column, F.lit(0).cast(DEC)))
        return ((_part(amount, F.col("up_to"), whole) - _part(amount, before, whole)).cast("decimal(18,0)") / 1_000_000).cast(DEC)

    shared = rows.select("sales_id", "order_id", "book_ean", "sales_price", share("shipping_cost").alias("shipping_share"), share("voucher_discount").alias("voucher_share"))
    total = F.coalesce("sales_price", F.lit(0).cast(DEC)) + F.col("shipping_share") + F.col("voucher_share")
    return shared.withColumn("total_cost", total.cast(DEC))
