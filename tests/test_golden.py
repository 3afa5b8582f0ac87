"""The warehouse builders on a hand-checkable input, and inputs that must fail."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

import golden
from starhouse.operators.quality import CheckFailed
from starhouse.plans import refresh as R
from starhouse.plans import warehouse as W
from starhouse.sources.raw import Inputs

D = Decimal
T = dt.datetime


def test_dim_time(spark):
    lines, headers, scrapes = golden.frames(spark)
    got = sorted(tuple(r) for r in W.build_dim_time(scrapes, headers).collect())
    assert got == [
        (T(2019, 12, 30), 0, 30, 1, 12, 2019, 1),
        (T(2021, 1, 3), 0, 3, 53, 1, 2021, 7),
        (T(2021, 1, 3), 0, 3, 53, 1, 2021, 7),
        (T(2021, 1, 4, 9, 30), 9, 4, 1, 1, 2021, 1),
        (T(2021, 1, 4, 9, 30), 9, 4, 1, 1, 2021, 1),
        (T(2021, 1, 5, 23, 59, 59), 23, 5, 1, 1, 2021, 2),
    ]


def test_dim_order(spark):
    _, headers, _ = golden.frames(spark)
    got = sorted(tuple(r) for r in W.build_dim_order(headers).collect())
    assert got == [
        ("ORD1", "Versendet", 1, "SPAR5", "a@example.com"),
        ("ORD2", "Offen", 2, None, "b@example.com"),
        ("ORD3", "Storniert", None, None, "a@example.com"),
    ]


def test_dim_book(spark):
    _, _, scrapes = golden.frames(spark)
    got = sorted((r.book_ean, r.title, r.rating, r.width) for r in W.build_dim_book(scrapes).collect())
    assert got == [
        ("9780000000001", "Nordwind", D("4.5"), D("12.5")),
        ("9780000000002", "Gedichte", None, None),
        ("9780000000003", "Gedichte", D("3.0"), D("14")),
    ]


def test_fact_rebuy_sales(spark):
    lines, headers, scrapes = golden.frames(spark)
    got = sorted(tuple(r) for r in W.build_fact_rebuy_sales(lines, scrapes, headers).collect())
    ord1 = T(2021, 1, 3)
    assert got == [
        (1, "ORD1", ord1, "9780000000001", D("7.50"), D("3.99"), D("-5.00")),
        (2, "ORD1", ord1, "9780000000002", D("4.00"), D("3.99"), D("-5.00")),
        (3, "ORD1", ord1, "EAN 9780000000003", D("4.00"), D("3.99"), D("-5.00")),
        (4, "ORD2", T(2019, 12, 30), None, D("3.25"), D("0"), D("0")),
        (5, "ORD9", None, "9780000000001", D("8.00"), D("0"), D("0")),
    ]


def test_fact_scraped_books(spark):
    _, _, scrapes = golden.frames(spark)
    got = sorted(
        (r.scraped_timestamp, r.book_ean, r.rebuy_price, r.momox_price, r.spread, r.is_arbitrage)
        for r in W.build_fact_scraped_books(scrapes).collect()
    )
    assert got == [
        (T(2021, 1, 3), "9780000000001", D("7.50"), D("11.00"), D("3.5"), 1),
        (T(2021, 1, 4, 9, 30), "9780000000001", D("7.50"), D("6.00"), D("-1.5"), 0),
        (T(2021, 1, 5, 23, 59, 59), "EAN 9780000000003", D("4.00"), None, None, 0),
    ]


def test_sales_ids_do_not_depend_on_partitioning(spark):
    lines, headers, scrapes = golden.frames(spark)
    a = W.build_fact_rebuy_sales(lines.repartition(3), scrapes.repartition(2), headers).collect()
    b = W.build_fact_rebuy_sales(lines.coalesce(1), scrapes, headers.repartition(2)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def _header(**values):
    row = dict(zip(golden.HEADER_SCHEMA.names, golden.HEADERS[0]))
    row.update(values)
    return tuple(row[c] for c in golden.HEADER_SCHEMA.names)


# Each case changes one thing of the golden input; the named build must fail.
FAILING = {
    "repeated order header": ("dim_order", dict(headers=golden.HEADERS + [golden.HEADERS[0]])),
    "missing order date": ("dim_time", dict(headers=[_header(Erstellt_am=None)])),
    "impossible order date": ("dim_time", dict(headers=[_header(Erstellt_am="31-02-2021")])),
    "line without order number": ("sales", dict(lines=golden.LINES + [(None, "Nordwind", "7.50")])),
    "comma line price": ("sales", dict(lines=[("ORD1", "Nordwind", "7,50")])),
    "thousands shipping": ("sales", dict(headers=[_header(Versandkosten_Preis="1.234,56 €")])),
    "blank width": ("dim_book", dict(scrapes=golden.replace_scrape(0, rebuy_width=""))),
    "blank rating count": ("dim_book", dict(scrapes=golden.replace_scrape(0, rebuy_number_of_ratings=""))),
    "missing title on a losing row": ("dim_book", dict(scrapes=golden.replace_scrape(1, rebuy_title=None))),
    "missing flag": ("fact_scraped_books", dict(scrapes=golden.replace_scrape(0, abitrage=None))),
    "text price": ("fact_scraped_books", dict(scrapes=golden.replace_scrape(1, rebuy_price="abc"))),
    "text time": ("fact_scraped_books", dict(scrapes=golden.replace_scrape(3, timestamp="gestern"))),
}


@pytest.mark.parametrize("case", sorted(FAILING))
def test_bad_input_fails_the_build(spark, case):
    table, change = FAILING[case]
    lines, headers, scrapes = golden.frames(spark, **change)
    build = {
        "dim_order": lambda: W.build_dim_order(headers),
        "dim_time": lambda: W.build_dim_time(scrapes, headers),
        "dim_book": lambda: W.build_dim_book(scrapes),
        "fact_scraped_books": lambda: W.build_fact_scraped_books(scrapes),
        "sales": lambda: W.sales_rows(lines, scrapes, headers),
    }[table]
    with pytest.raises(Exception):
        build().collect()


def test_no_order_lines_fails_row_count_check(spark):
    lines, headers, scrapes = golden.frames(spark, lines=[])
    with pytest.raises(CheckFailed, match="fact_rebuy_sales"):
        R.check_row_counts(R.build_all(Inputs(scrapes=scrapes, lines=lines, headers=headers)))


def test_validation_lists_every_bad_value(spark):
    scrapes = golden.replace_scrape(1, rebuy_price="abc")
    lines, headers, scrapes_df = golden.frames(
        spark, lines=golden.LINES + [("ORD1", "Nordwind", "7,50")], scrapes=scrapes
    )
    found = {tuple(r) for r in R.validate_raw_rows(Inputs(scrapes=scrapes_df, lines=lines, headers=headers)).collect()}
    assert found == {("scraped_books", "rebuy_price", "abc", 1), ("ordered_books", "Preis", "7,50", 1)}
