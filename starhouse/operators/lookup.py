"""Left join of many rows with a lookup table when few keys hold much of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of all rows from which a key counts as frequent, so there are at most a hundred.
FREQUENT_FROM = 0.01
#: Tasks that share the rows of a frequent key.
SPREAD = 64


def frequent_values(rows: DataFrame, value: Column) -> list:
    """The values that hold at least a hundredth of all rows, NULL left out."""
    counts = rows.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    most = counts.orderBy(F.col("n").desc()).limit(round(1 / FREQUENT_FROM)).collect()
    total = rows.count()
    return [r.value for r in most if r.value is not None and r.n >= FREQUENT_FROM * total]


def spread_lookup(rows: DataFrame, lookup: DataFrame, key: str, frequent: Sequence, by: str) -> DataFrame:
    """``rows`` left-joined with ``lookup`` on ``key``; those of ``frequent`` keys are spread over many tasks.

    The column ``by`` deals them out, and the lookup rows of these keys are repeated for each task.
    """
    share = F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int")
    dealt = rows.withColumn("_share", F.when(F.col(key).isin(list(frequent)), share).otherwise(0))
    shares = F.when(F.col(key).isin(list(frequent)), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(lookup.withColumn("_share", F.explode(shares)), [key, "_share"], "left").drop("_share")
