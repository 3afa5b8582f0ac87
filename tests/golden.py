"""A small hand-checkable warehouse input, made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from starhouse.schemas import ORDER_HEADER_COLUMNS, ORDER_LINE_COLUMNS, SCRAPE_COLUMNS

LINES = [
    ("ORD1", "Nordwind", "7.50"),  # title scraped twice with one EAN
    ("ORD1", "Nordwind", "7.50"),  # the repeat purchase collapses
    ("ORD1", "Gedichte", "4.00"),  # title with two EANs
    ("ORD2", "Unbekannt", "3.25"),  # title never scraped
    ("ORD9", "Nordwind", "8.00"),  # order without header
]

HEADERS = [
    ("ORD1", "Versendet", "1", "SPAR5", "a@example.com", "03-01-2021", "3,99 €", "-5,00 €", "10,49 €"),
    ("ORD2", "Offen", "2", None, "b@example.com", "30.12.2019", None, None, "3,25 €"),
    ("ORD3", "Storniert", None, None, "a@example.com", "3-1-2021", "0,00 €", None, "0,00 €"),
]

_LANDED = dt.datetime(2021, 1, 6, 2, 0, 0)


def _scrape(ts, ean, title, rating, width, price, bid, spread, flag):
    row = dict.fromkeys(SCRAPE_COLUMNS)
    row.update(
        timestamp=ts, rebuy_ean=ean, rebuy_title=title, rebuy_rating=rating, rebuy_width=width,
        rebuy_price=price, momox_price=bid, spread=spread, abitrage=flag,
        rebuy_number_of_ratings="10", landed_at=_LANDED,
    )
    return tuple(row[c] for c in SCRAPE_COLUMNS)


SCRAPES = [
    _scrape("2021-01-03 00:00:00", "9780000000001", "Nordwind", "4.5", "12,5 cm", "7.50", "11.00", "3.5", "1"),
    _scrape("2021-01-04 09:30:00", "9780000000001", "Nordwind", "4.0", "12,5 cm", "7.50", "6.00", "-1.5", "0"),
    _scrape("2021-01-04 09:30:00", "9780000000002", "Gedichte", "", None, "4.00", "9.00", "5.0", "1"),
    _scrape("2021-01-05 23:59:59", "EAN 9780000000003", "Gedichte", "3.0", "14 cm", "4.00", "", None, "0"),
]

SCRAPE_SCHEMA = StructType(
    [StructField(c, TimestampNTZType() if c == "landed_at" else StringType()) for c in SCRAPE_COLUMNS]
)
LINE_SCHEMA = StructType([StructField(c, StringType()) for c in ORDER_LINE_COLUMNS])
HEADER_SCHEMA = StructType([StructField(c, StringType()) for c in ORDER_HEADER_COLUMNS])


def frames(spark: SparkSession, lines=None, headers=None, scrapes=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        spark.createDataFrame(LINES if lines is None else lines, LINE_SCHEMA),
        spark.createDataFrame(HEADERS if headers is None else headers, HEADER_SCHEMA),
        spark.createDataFrame(SCRAPES if scrapes is None else scrapes, SCRAPE_SCHEMA),
    )


def replace_scrape(i: int, **values) -> list[tuple]:
    rows = [list(r) for r in SCRAPES]
    for k, v in values.items():
        rows[i][SCRAPE_COLUMNS.index(k)] = v
    return [tuple(r) for r in rows]
