"""Where two states of one table differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_differences(name: str, left: DataFrame, right: DataFrame, key: str, key_text: Column) -> DataFrame:
    """One row per key and column whose two values differ: (table_name, key_value, column_name).

    ``key`` is unique in each table.  Two NULLs are equal, NULL and a value differ.  A key that
    only one table holds gives one row with NULL as ``column_name``.  Equal tables give no rows.
    """
    others = [c for c in left.columns if c != key]
    sides = [df.select(key, F.struct(*others).alias(side)) for side, df in (("l", left), ("r", right))]
    both = sides[0].join(sides[1], key, "full")
    changed = [F.when(~F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")), F.lit(c)) for c in others]
    alone = F.col("l").isNull() | F.col("r").isNull()
    names = F.when(alone, F.array(F.lit(None).cast("string"))).otherwise(F.array_compact(F.array(*changed)))
    return both.select(F.lit(name).alias("table_name"), key_text.alias("key_value"), F.explode(names).alias("column_name"))
