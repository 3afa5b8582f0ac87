"""Compare result rows from Spark and DuckDB."""

from __future__ import annotations

import decimal
import math


def normalise(value):
    """Comparable form of a cell from Spark or DuckDB."""
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if hasattr(value, "isoformat"):
        return value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    return value


def as_bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)
