"""Orders without customer addresses: lasting customer numbers, with the register that holds them kept apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.text import customer_key
from starhouse.operators.keys import add_dense_id
from starhouse.plans.warehouse import build_dim_order
from starhouse.schemas import DIM_ORDER
from starhouse.session import scratch_dir
from starhouse.sources.tables import read_or_empty

REGISTER = "customer string, customer_id long"


def register_customers(orders: DataFrame, register: str) -> DataFrame:
    """Give every customer of ``orders`` who has no number yet the next free one; return the whole register.

    A customer is an address without surrounding white space, in lower case.  New ones are numbered in
    random order, so a number says nothing about an address.  Nobody ever leaves the register, so no number is used
    twice.  If a run is stopped, the customers that it registered keep their numbers, and the next run goes on
    behind the highest one.  Only one run may write at a time.
    """
    spark = orders.sparkSession
    known = read_or_empty(spark, register, REGISTER)
    last = known.agg(F.max("customer_id")).first()[0] or 0
    keys = orders.select(customer_key("email").alias("customer")).where("customer != ''").distinct()
    drawn = scratch_dir(spark, "new-customers")
    keys.join(known, "customer", "left_anti").withColumn("drawn", F.expr("uuid()")).write.parquet(drawn)
    numbered = add_dense_id(spark.read.parquet(drawn), ["drawn"], "place")
    if not numbered.isEmpty():
        added = numbered.select("customer", (F.col("place") + last).alias("customer_id"))
        added.write.mode("overwrite").parquet(f"{register.rstrip('/')}/after={last}")
    return read_or_empty(spark, register, REGISTER).select("customer", "customer_id")


def pseudonymize_orders(headers: DataFrame, register: str) -> DataFrame:
    """The order dimension with ``customer_id`` in place of the address; NULL where that is missing or blank."""
    orders = build_dim_order(headers)
    numbers = register_customers(orders, register)
    rows = orders.withColumn("customer", customer_key("email")).join(numbers, "customer", "left")
    return rows.select(*[c for c in DIM_ORDER.columns if c != "email"], "customer_id")
