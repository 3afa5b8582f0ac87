"""As-of lookup: for each probe, the latest observation of its key up to its day.

Spark has no as-of join.  Rather than joining each probe to every earlier
observation of its key, observations are first reduced to the last one per
(key, day) with a partial aggregate.  Those day summaries and the distinct
probe days are unioned and a forward fill (``last(..., ignorenulls)``) runs
over them per key -- at most one row per key and day, so even a hot key
stays small.  The probes then pick up their answer with an equi-join on
(key, day).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.operators.dedup import nulls_last_fields


def latest_up_to_day(
    observations: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    obs_day: str,
    probe_day: str,
    order: Sequence[str],
    carry: Sequence[str],
    alias: str,
) -> DataFrame:
    """Add struct ``alias`` to ``probes``: ``carry`` of the key's last observation
    (by ``order``, NULLs last) whose ``obs_day`` is on or before ``probe_day``.
    NULL when there is none.
    """
    payload = F.struct(*[F.col(c).alias(c) for c in carry])
    last_of_day = (
        observations.groupBy(*[F.col(k) for k in keys], F.col(obs_day).alias("_day"))
        .agg(F.max(F.struct(*nulls_last_fields(order), payload.alias("p"))).alias("_last"))
        .select(*keys, "_day", F.col("_last.p").alias("_p"), F.lit(0).alias("_probe"))
    )
    probe_days = (
        probes.select(*keys, F.col(probe_day).alias("_day"))
        .where(F.col("_day").isNotNull())
        .distinct()
        .select(*keys, "_day", F.lit(None).cast(last_of_day.schema["_p"].dataType).alias("_p"), F.lit(1).alias("_probe"))
    )
    fill = (
        Window.partitionBy(*keys)
        .orderBy(F.col("_day").asc(), F.col("_probe").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    answers = (
        last_of_day.unionByName(probe_days)
        .withColumn("_ans", F.last("_p", ignorenulls=True).over(fill))
        .where(F.col("_probe") == 1)
        .select(*keys, F.col("_day").alias(probe_day), F.col("_ans").alias(alias))
    )
    return probes.join(answers, [*keys, probe_day], "left")
