"""Jobs whose results are estimates, samples, models or graph answers, checked
against exact brute-force counts, their stated error bounds, held-out accuracy
or simple laws."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starhouse import jobs
from starhouse.sources.raw import read_table


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def medium(data_dir):
    return str(data_dir / "sf0.01")


def test_approx_distinct_books_per_day(spark, medium):
    scrapes = read_table(spark, medium, "scraped_books")
    exact = {
        r[0]: r[1]
        for r in scrapes.groupBy(F.to_date(F.col("timestamp").try_cast("timestamp_ntz")))
        .agg(F.countDistinct(F.right("rebuy_ean", F.lit(13))))
        .collect()
    }
    got = {r.scrape_date: r.books for r in jobs.approx_distinct_books_per_day(spark, medium).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= (1 if n < 20 else 0.05 * n)


def test_approx_distinct_customers_by_month(spark, medium):
    got = jobs.approx_distinct_customers_by_month(spark, medium).collect()
    headers = read_table(spark, medium, "order_overview").collect()
    exact_orders, exact_customers = Counter(), defaultdict(set)
    for h in headers:
        d, m, y = (int(x) for x in __import__("re").match(r"(\d{1,2})\D(\d{1,2})\D(\d{4})", h.Erstellt_am).groups())
        exact_orders[(y, m)] += 1
        exact_customers[(y, m)].add(h.Email.strip().lower() if h.Email is not None else None)
    assert {(r.year, r.month) for r in got} == set(exact_orders)
    for r in got:
        n = len(exact_customers[(r.year, r.month)])
        assert r.orders == exact_orders[(r.year, r.month)]
        assert abs(r.customers - n) <= (1 if n < 20 else 0.05 * n)


def test_price_quantiles_are_values_of_the_right_rank(spark, medium):
    scrapes = read_table(spark, medium, "scraped_books").where(F.col("rebuy_price") != "")
    groups = defaultdict(list)
    for r in scrapes.select("rebuy_categories", F.col("rebuy_price").cast("double").alias("p")).collect():
        groups[r.rebuy_categories].append(r.p)
    for r in jobs.approx_price_quantiles_by_category(spark, medium).collect():
        values = sorted(groups[r.categories])
        assert r.rows == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            if len(values) < 3:
                continue
            ranks = [i / (len(values) - 1) for i, v in enumerate(values) if v == got]
            assert any(q - 0.01 - 1 / len(values) <= x <= q + 0.01 + 1 / len(values) for x in ranks)


def test_frequent_books(spark, medium):
    scrapes = read_table(spark, medium, "scraped_books")
    counts = Counter(r[0][-13:] for r in scrapes.select("rebuy_ean").collect())
    total = sum(counts.values())
    got = {r.book_ean: r.rows for r in jobs.frequent_scraped_books(spark, medium).collect()}
    assert {b for b, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[b] >= 0.009 * total and abs(n - counts[b]) <= 0.001 * total for b, n in got.items())


def test_stratified_sample_bounds_and_repeatability(spark, medium):
    scrapes = read_table(spark, medium, "scraped_books")
    a = jobs.stratified_scrape_sample(spark, medium)
    b = jobs.stratified_scrape_sample(spark, medium)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    assert a.exceptAll(scrapes).count() == 0
    sizes = Counter(r.rebuy_condition for r in scrapes.select("rebuy_condition").collect())
    drawn = Counter(r.rebuy_condition for r in a.select("rebuy_condition").collect())
    for cond, n in sizes.items():
        assert abs(drawn[cond] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_title_components_match_union_find(spark, small):
    scrapes = read_table(spark, small, "scraped_books").select("rebuy_ean", "rebuy_title").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in scrapes:
        a, b = find(("e", r.rebuy_ean[-13:])), find(("t", r.rebuy_title))
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(set)
    titles = defaultdict(set)
    for r in scrapes:
        root = find(("e", r.rebuy_ean[-13:]))
        members[root].add(r.rebuy_ean[-13:])
        titles[root].add(r.rebuy_title)
    got = {r.book_ean: r for r in jobs.title_ean_components(spark, small).collect()}
    for root, eans in members.items():
        for e in eans:
            assert got[e].component == min(eans)
            assert got[e].component_books == len(eans)
            assert got[e].component_titles == len(titles[root])


def _loose(t):
    return unicodedata.normalize("NFC", t).strip().casefold()


def test_unmatched_titles_and_loose_matches(spark, small):
    lines = read_table(spark, small, "ordered_books").collect()
    scraped = {r[0] for r in read_table(spark, small, "scraped_books").select("rebuy_title").collect()}
    loose = {_loose(t) for t in scraped}
    want = {t: _loose(t) in loose for t in {r.Titel for r in lines if r.Titel is not None} if t not in scraped}
    got = {r.title: r.near_match for r in jobs.unmatched_order_titles(spark, small).collect()}
    assert got == want


def test_normalized_title_sales_keeps_every_exact_match(spark, small):
    exact = jobs.build_fact_rebuy_sales(spark, small)
    loose = jobs.normalized_title_sales(spark, small)
    strip = exact.select("order_id", "order_date", F.right("book_ean", F.lit(13)).alias("book_ean"), "sales_price")
    matched = strip.where(F.col("book_ean").isNotNull()).distinct()
    assert matched.exceptAll(loose.select(*matched.columns).distinct()).count() == 0
    ids = sorted(r.sales_id for r in loose.select("sales_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_offer_model_auc(spark, medium):
    scored = jobs.offer_probability_model(spark, medium)
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double"))
    )
    assert auc >= 0.68
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert scored.where(F.col("scraped_timestamp") < F.lit("2022-07-01").cast("timestamp_ntz")).count() == 0


def test_price_model_halves_the_mean_error(spark, medium):
    scored = jobs.momox_price_model(spark, medium)
    scrapes = read_table(spark, medium, "scraped_books").distinct()
    t = F.col("timestamp").try_cast("timestamp_ntz")
    train = scrapes.where((t < F.lit("2022-07-01").cast("timestamp_ntz")) & (F.col("rebuy_price") != "")
                          & (F.col("momox_price") != ""))
    mean = train.agg(F.avg(F.col("momox_price").cast("double"))).first()[0]
    err = scored.agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual").cast("double"))),
        F.avg(F.abs(F.lit(mean) - F.col("actual").cast("double"))),
    ).first()
    assert err[0] <= 0.5 * err[1]


def test_segments_and_forecast(spark, small):
    seg = jobs.book_segments(spark, small)
    assert seg.count() == seg.select("book_ean").distinct().count()
    assert seg.where(F.col("segment").isNull()).count() == 0
    fc = jobs.monthly_revenue_forecast(spark, small).collect()
    future = [r for r in fc if r.is_forecast]
    assert len(future) == 6 and all(r.forecast_revenue is not None for r in future)
    assert max((r.year, r.month) for r in fc if not r.is_forecast) < min((r.year, r.month) for r in future)


def test_segments_differ(spark, small):
    """Books lie closer to the mean price and offer rate of their segment than to those of all books."""
    rows = jobs.book_segments(spark, small).toPandas()
    for column in ("avg_ask", "offer_rate"):
        within = (rows[column] - rows.groupby("segment")[column].transform("mean")).pow(2).sum()
        assert within < 0.8 * (rows[column] - rows[column].mean()).pow(2).sum(), column
