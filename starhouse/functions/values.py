"""Column expressions that turn export text into typed warehouse values.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen.  Conversions come in two flavours:

* ``try_*`` helpers give NULL for text that does not convert;
* ``strict(...)`` wraps a converted value so that a non-NULL input that
  failed to convert stops the job with an error naming the column and value.
  It does not depend on ``spark.sql.ansi.enabled``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starhouse.schemas import DEC

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- failures


def fail(message: Column | str) -> Column:
    """An expression that raises ``message`` when evaluated."""
    return F.raise_error(message if isinstance(message, Column) else F.lit(message))


def strict(parsed: Column, raw: ColumnOrName, label: str) -> Column:
    """``parsed``, but fail when ``raw`` is not NULL and ``parsed`` is."""
    raw = _c(raw)
    message = F.format_string("%s: cannot convert '%s'", F.lit(label), raw)
    return F.when(raw.isNotNull() & parsed.isNull(), fail(message)).otherwise(parsed)


def required(value: ColumnOrName, label: str) -> Column:
    """``value``, but fail when it is NULL."""
    value = _c(value)
    return F.when(value.isNull(), fail(f"{label}: required value is NULL")).otherwise(value)


# ---------------------------------------------------------------- text shapes


def empty_to_null(c: ColumnOrName) -> Column:
    """The empty string becomes NULL; white space does not count as empty."""
    return F.nullif(_c(c), F.lit(""))


def blank_to_null(c: ColumnOrName) -> Column:
    """Empty or all-white-space text becomes NULL."""
    c = _c(c)
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def last_chars(c: ColumnOrName, n: int = 13) -> Column:
    """The last ``n`` characters; shorter text passes unchanged (EAN normalisation)."""
    return F.right(_c(c), F.lit(n))


def normalized_ean(c: ColumnOrName) -> Column:
    """A book id: the last 13 characters of the raw EAN text."""
    return last_chars(c, 13)


def drop_last_chars(c: ColumnOrName, n: int) -> Column:
    """Text without its last ``n`` characters, whatever they are ('' when too short)."""
    c = _c(c)
    return F.left(c, F.length(c) - F.lit(n))


def comma_decimal(c: ColumnOrName) -> Column:
    """Every comma replaced by a dot (no thousands handling)."""
    return F.replace(_c(c), F.lit(","), F.lit("."))


def map_columns(mapping: dict[str, str]) -> list[Column]:
    """Projection that renames source columns (``{source: target}``), in mapping order."""
    return [F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()]


# ---------------------------------------------------------------- numbers


def try_decimal(c: ColumnOrName) -> Column:
    """Text as decimal(18,6), rounded half up past six places; NULL if not a number."""
    return F.try_cast(_c(c), DEC) if hasattr(F, "try_cast") else _c(c).try_cast(DEC)


def try_integer(c: ColumnOrName) -> Column:
    """Integer text (or a whole decimal such as ``12.0``) as int; NULL otherwise."""
    c = _c(c)
    as_int = c.try_cast("int")
    as_dec = c.try_cast("decimal(38,6)")
    whole = F.when(as_dec == F.floor(as_dec), as_dec.try_cast("int"))
    return F.coalesce(as_int, whole)


def decimal_value(c: ColumnOrName, label: str, empty_is_null: bool = False) -> Column:
    """Strict decimal(18,6) conversion; optionally the empty string gives NULL."""
    src = empty_to_null(c) if empty_is_null else _c(c)
    return strict(src.try_cast(DEC), src, label)


def integer_value(c: ColumnOrName, label: str, empty_is_null: bool = False) -> Column:
    """Strict integer conversion; optionally the empty string gives NULL."""
    src = empty_to_null(c) if empty_is_null else _c(c)
    return strict(try_integer(src), src, label)


def measure_value(c: ColumnOrName, label: str, unit_chars: int = 3) -> Column:
    """Measures such as ``12,5 cm``: drop the unit, comma to dot, strict decimal."""
    src = _c(c)
    parsed = comma_decimal(drop_last_chars(src, unit_chars)).try_cast(DEC)
    return strict(parsed, src, label)


def amount_value(c: ColumnOrName, label: str, unit_chars: int = 2) -> Column:
    """Amounts such as ``-5,00 €``: drop the currency, comma to dot, strict decimal, sign kept."""
    return measure_value(c, label, unit_chars)


def exported_total(c: ColumnOrName) -> Column:
    """Order totals such as ``1.000,00 €``: drop the currency, thousands dots, comma to dot."""
    body = drop_last_chars(c, 2)
    return comma_decimal(F.replace(body, F.lit("."), F.lit(""))).try_cast(DEC)


# ---------------------------------------------------------------- times

# Day-first order dates: a 1-2 digit day, one non-digit, a 1-2 digit month, one
# non-digit, a 4-digit year, then optionally a non-digit and any further text.
DAY_FIRST_PATTERN = r"(?s)^(\d{1,2})\D(\d{1,2})\D(\d{4})(\D.*)?$"


def try_day_first_date(c: ColumnOrName) -> Column:
    """Day-first date text as a midnight ``timestamp_ntz``; NULL if unparseable or impossible."""
    c = _c(c)
    matched = F.regexp_like(c, F.lit(DAY_FIRST_PATTERN))
    day = F.regexp_extract(c, DAY_FIRST_PATTERN, 1).cast("int")
    month = F.regexp_extract(c, DAY_FIRST_PATTERN, 2).cast("int")
    year = F.regexp_extract(c, DAY_FIRST_PATTERN, 3).cast("int")
    made = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(matched, made)


def day_first_date(c: ColumnOrName, label: str) -> Column:
    """Strict day-first date: NULL stays NULL, anything unparseable fails."""
    return strict(try_day_first_date(c), c, label)


def try_timestamp(c: ColumnOrName) -> Column:
    """Scrape time text (``YYYY-MM-DD HH:MM:SS[.ffffff]``) as ``timestamp_ntz``, microseconds kept."""
    return _c(c).try_cast("timestamp_ntz")


def timestamp_value(c: ColumnOrName, label: str) -> Column:
    """Strict, required scrape time."""
    return required(strict(try_timestamp(c), c, label), label)


def time_text(ts: ColumnOrName) -> Column:
    """A zone-less time as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, whatever the session's zone."""
    text = _c(ts).cast("string")
    return F.rpad(F.when(F.contains(text, F.lit(".")), text).otherwise(F.concat(text, F.lit("."))), 26, "0")


# ---------------------------------------------------------------- calendar


def iso_weekday(ts: ColumnOrName) -> Column:
    """ISO weekday, Monday 1 to Sunday 7."""
    return F.weekday(_c(ts)) + F.lit(1)


def calendar_parts(ts: ColumnOrName) -> dict[str, Column]:
    """hour, day, ISO week, month, calendar year and ISO weekday of a timestamp."""
    ts = _c(ts)
    return {
        "hour": F.hour(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "week": F.weekofyear(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "year": F.year(ts).cast("int"),
        "weekday": iso_weekday(ts).cast("int"),
    }


def iso_week_year(ts: ColumnOrName) -> Column:
    """The ISO week-numbering year (2021-01-03 belongs to 2020)."""
    return F.extract(F.lit("YEAROFWEEK"), _c(ts)).cast("int")
