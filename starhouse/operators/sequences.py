"""Sequence operators over ordered rows per key, split by a time bucket.

``lag``/``lead`` and running sums over ``Window.partitionBy(key)`` put all
rows of one key into one task; with a hot key (one book holding a third of
all scrapes) that task does a third of the work.  These operators split the
sequence of a key by a bucket column that rises with the order (typically
the hour of the time) and work on two levels:

* inside a (key, bucket) partition, an ordinary window;
* across buckets, a window over one summary row per (key, bucket) -- at most
  one row per key and bucket -- whose edge rows are joined back.

Windows inside a (key, bucket) and the per-bucket summaries are computed with
partial aggregation, so no task ever sees more than one bucket of one key.
``order`` must be total within a key for the results to be deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.operators.dedup import nulls_last_fields


def _sort_cols(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in order]


def neighbour_in_sequence(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    carry: Sequence[str],
    alias: str,
    direction: str = "previous",
) -> DataFrame:
    """Add struct ``alias`` holding ``carry`` of the previous (or next) row of the key.

    The struct is NULL for the first (or last) row of a key.  ``bucket`` must be
    non-decreasing along ``order`` (for example the hour of the leading time).
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    step = F.lag if direction == "previous" else F.lead
    payload = F.struct(*[F.col(c).alias(c) for c in carry])
    inner = Window.partitionBy(*keys, bucket).orderBy(*_sort_cols(order))
    rows = df.withColumn("_inside", step(payload).over(inner))

    edge_key = F.struct(*nulls_last_fields(order), payload.alias("p"))
    edge = F.max(edge_key) if direction == "previous" else F.min(edge_key)
    edges = df.groupBy(*keys, bucket).agg(edge.alias("_edge"))
    across = Window.partitionBy(*keys).orderBy(F.col(bucket).asc())
    edges = edges.select(*keys, bucket, step(F.col("_edge.p")).over(across).alias("_across"))

    joined = rows.join(edges, [*keys, bucket], "left")
    return joined.withColumn(alias, F.coalesce("_inside", "_across")).drop("_inside", "_across")


def first_from(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], bucket: Callable[[str], Column], alias: str
) -> DataFrame:
    """Add struct ``alias`` to ``probes``: the first event of the key that is not before the probe, or NULL.

    Both inputs hold a comparable struct ``at``, unique among the events of a key.  ``bucket`` turns
    the name of such a struct into a column that never falls as ``at`` rises, for example its day.
    """
    marks = probes.select(*keys, "at", F.lit(None).cast(events.schema["at"].dataType).alias("_event")).distinct()
    rows = marks.unionByName(events.select(*keys, "at", F.col("at").alias("_event"))).withColumn("_bucket", bucket("at"))
    # an event at the very time of a probe comes first when looking back from the end
    later = Window.partitionBy(*keys, "_bucket").orderBy(F.col("at").desc(), F.col("_event").isNull())
    inside = rows.withColumn("_inside", F.last("_event", ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, 0)))
    edges = rows.groupBy(*keys, "_bucket").agg(F.min("_event").alias("_first"))
    across = Window.partitionBy(*keys).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.select(*keys, "_bucket", F.min("_first").over(across).alias("_across"))
    found = inside.where("_event IS NULL").join(edges, [*keys, "_bucket"]).select(*keys, "at", F.coalesce("_inside", "_across").alias(alias))
    return probes.join(found, [*keys, "at"], "left")


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    value: str,
    alias: str,
) -> DataFrame:
    """Add ``alias``: the sum of ``value`` over the key's rows up to and including this one."""
    inner = (
        Window.partitionBy(*keys, bucket)
        .orderBy(*_sort_cols(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = df.withColumn("_inside", F.sum(value).over(inner))
    per_bucket = df.groupBy(*keys, bucket).agg(F.sum(value).alias("_bsum"))
    across = Window.partitionBy(*keys).orderBy(F.col(bucket).asc()).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        *keys, bucket, F.coalesce(F.sum("_bsum").over(across), F.lit(0)).alias("_before")
    )
    joined = rows.join(per_bucket, [*keys, bucket], "left")
    return joined.withColumn(alias, F.col("_before") + F.col("_inside")).drop("_inside", "_before")
