"""Dense surrogate keys 1..N in a defined order, without a single-task sort.

A global ``row_number()`` moves every row into one partition.  Instead:

1. range-partition on the order and sort within partitions;
2. checkpoint, so that both passes below see the same sampled boundaries
   and the same row order (the checkpoint lives in shared storage and
   survives executor loss);
3. count the rows of each partition -- one small row per partition;
4. turn the counts into offsets and broadcast them (their size is the
   partition count, a proven bound);
5. id = offset of the partition + position inside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starhouse.session import checkpoint_dir

# Position bits of monotonically_increasing_id(): the partition index sits above them.
_ROW_BITS = 33


def add_dense_id(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Prepend ``name``: 1..N in ascending ``order`` (NULLs last), dense and stable."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c).asc_nulls_last() for c in order]
    ranged = df.repartitionByRange(partitions, *sort_cols).sortWithinPartitions(*sort_cols)
    ranged = ranged.checkpoint(eager=True)

    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS)
    )
    counts = sorted(
        (r["_pid"], r["_n"]) for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets, total = [], 0
    for pid, n in counts:
        offsets.append((pid, total))
        total += n
    offset_df = spark.createDataFrame(
        [(int(p), int(o)) for p, o in offsets],
        StructType([StructField("_pid", LongType()), StructField("_offset", LongType())]),
    ).withColumn("_pid", F.col("_pid").cast("int"))
    numbered = tagged.join(F.broadcast(offset_df), "_pid", "left").withColumn(
        name, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long")
    )
    return numbered.select(name, *df.columns)
