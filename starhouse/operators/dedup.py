"""Per-key de-duplication and insert-if-absent.

"First row per key wins" is a row number per key, of which only the first is asked for.  Spark
then drops all but the first row of a key in each input partition before the shuffle, so a key that
holds a third of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nulls_last_fields(cols: Sequence[Column | str], prefix: str = "_o") -> list[Column]:
    """Struct fields that sort like ``ORDER BY c1 ASC NULLS LAST, c2 ...``.

    Spark orders NULL struct fields first, so each column is preceded by its
    ``isNull`` flag (false < true).
    """
    fields: list[Column] = []
    for i, c in enumerate(cols):
        col = F.col(c) if isinstance(c, str) else c
        fields.append(col.isNull().alias(f"{prefix}{i}n"))
        fields.append(col.alias(f"{prefix}{i}v"))
    return fields


def keep_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """One row per key: the smallest by ``order``, then by the remaining columns.

    ``order`` sorts ascending with NULLs last; after it, the non-key columns
    in table order (NULLs last, text by code point) break any remaining tie,
    so the result is deterministic.
    """
    others = [c for c in df.columns if c not in keys]
    columns = [F.col(c) if isinstance(c, str) else c for c in (*order, *others)]
    first = Window.partitionBy(*keys).orderBy(*[c.asc_nulls_last() for c in columns])
    return df.withColumn("_place", F.row_number().over(first)).where("_place <= 1").drop("_place")


def insert_if_absent(
    new: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """``existing`` plus the first new row of every key it does not have yet.

    Existing rows are never updated.  Applying the same batch twice changes
    nothing.
    """
    candidates = keep_first_per_key(new.select(*existing.columns), keys, order)
    additions = candidates.join(existing.select(*keys), list(keys), "left_anti")
    return existing.unionByName(additions.select(*existing.columns))
