"""Outliers, cost shares, works and table comparison against plain versions, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from compare import as_bag
from starhouse import jobs
from starhouse.operators.compare import table_differences
from starhouse.plans.costs import allocate_order_costs
from starhouse.plans.outliers import price_outliers
from starhouse.plans.warehouse import build_dim_book, build_fact_scraped_books
from starhouse.sources.raw import read_table


def _median(values):
    return sorted(values)[(len(values) - 1) // 2]


def test_outliers_equal_a_plain_computation(spark):
    rng, rows = random.Random(3), []
    for i in range(1200):
        book = f"978000000000{rng.choice([1, 1, 1, 2, 3])}"  # one book has more than half the rows
        price = rng.choice(["5.00", "5.50", "6.00", "6.00", "7.25", "60.00", "0.05", "", None])
        rows.append((f"2021-01-{1 + i % 28:02d} {i % 24:02d}:00:00", book, price, rng.choice(["3", "3.0", "4", "90"])))
    want, prices = [], defaultdict(set)
    for time, book, *both in rows:
        for column, price in zip(("rebuy_price", "momox_price"), both, strict=True):
            if price:
                prices[book, column].add((time, Decimal(price)))
    for (book, column), seen in prices.items():
        median = _median([p for _, p in seen])
        typical = _median([abs(p - median) for _, p in seen])
        want += [(book, column, t, p, median, typical) for t, p in seen if abs(p - median) > max(5 * typical, median / 2)]
    got = price_outliers(spark.createDataFrame(rows + rows[:99], "timestamp string, rebuy_ean string, rebuy_price string, momox_price string"))
    assert {r[1] for r in want} == {"rebuy_price", "momox_price"}
    assert as_bag(got.collect()) == as_bag(want)


def test_cost_shares_add_up_exactly(spark):
    rng, rows = random.Random(4), []
    for order in range(80):
        shipping, voucher = Decimal(rng.choice(["0", "3.99", "0.000001", "1234567.891234"])), Decimal(rng.choice(["0", "-5", "-0.1", "-7.777777"]))
        prices = [rng.choice([None, "0", "1.10", "3.333333", "19.99"]) if order else "0" for _ in range(rng.randint(1, 7))]
        rows += [(len(rows) + k + 1, str(order), None, "1", p and Decimal(p), shipping, voucher) for k, p in enumerate(prices)]
    schema = "sales_id long, order_id string, order_date timestamp_ntz, book_ean string, sales_price decimal(18,6), shipping_cost decimal(18,6), voucher_discount decimal(18,6)"
    want, orders = [], defaultdict(list)
    for row in rows:
        orders[row[1]].append(row)
    for order in orders.values():
        weights = [r[4] or Decimal(0) for r in order]
        weights = weights if sum(weights) else [Decimal(1)] * len(order)
        for k, row in enumerate(order):
            shares = []
            for amount in row[5:]:
                up_to, before = ((amount * sum(weights[:n]) / sum(weights)).quantize(Decimal("0.000001"), ROUND_HALF_UP) for n in (k + 1, k))
                shares.append(up_to - before)
            want.append((row[0], row[1], row[3], row[4], *shares, (row[4] or 0) + sum(shares)))
    assert as_bag(allocate_order_costs(spark.createDataFrame(rows, schema)).collect()) == as_bag(want)


def test_each_planted_difference_is_found_once(spark):
    schema = "id string, a int, b string"
    left = [("1", 1, "x"), ("2", None, None), ("3", 3, "x"), ("4", 4, "x")]
    right = [("1", 1, "X"), ("2", None, "y"), ("3", None, "x"), ("5", 5, "x")]
    one, two = (spark.createDataFrame(rows, schema) for rows in (left, right))
    found = table_differences("t", one, two, "id", F.col("id"))
    assert as_bag(found.collect()) == as_bag([("t", "1", "b"), ("t", "2", "b"), ("t", "3", "a"), ("t", "4", None), ("t", "5", None)])
    assert table_differences("t", one, one, "id", F.col("id")).count() == 0


def test_works_cover_all_books_and_scrapes(spark, data_dir):
    sf = str(data_dir / "sf0.001")
    scrapes = read_table(spark, sf, "scraped_books")
    rows = jobs.book_identity_resolution(spark, sf).collect()
    assert sum(r.eans for r in rows) == build_dim_book(scrapes).count()
    assert sum(r.scrapes for r in rows) == build_fact_scraped_books(scrapes).count()
    works = {r.book_ean: r.component for r in jobs.title_ean_components(spark, sf).collect()}
    sales = jobs.build_fact_rebuy_sales(spark, sf).drop("sales_id").collect()
    distinct = {(*r[:2], works.get((r.book_ean or "")[-13:]), *r[3:]) for r in sales}
    assert {r.canonical_ean: r.sale_rows for r in rows if r.sale_rows} == dict(Counter(r[2] for r in distinct))
