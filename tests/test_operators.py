"""Operators against brute-force versions on random rows with a hot key, NULLs and ties."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from compare import as_bag
from starhouse.operators.asof import latest_up_to_day
from starhouse.operators.dedup import insert_if_absent, keep_first_per_key
from starhouse.operators.graph import bipartite_components, connected_components
from starhouse.operators.keys import add_dense_id
from starhouse.operators.sequences import neighbour_in_sequence, running_total

SCHEMA = "k string, t timestamp_ntz, a int, b string"


def _rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    base = dt.datetime(2021, 1, 1)
    rows = []
    for _ in range(n):
        k = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(12)}"
        t = base + dt.timedelta(hours=rnd.randrange(24 * 20), minutes=rnd.choice([0, 30]))
        a = rnd.choice([None, 1, 2, 3, 5, 8])
        b = rnd.choice([None, "x", "y", "Ä", "z "])
        rows.append((k, t, a, b))
    return rows + rows[:20]  # exact repeats


def _asc_nulls_last(v):
    return (v is None, v)


@pytest.mark.parametrize("seed", [1, 2])
def test_keep_first_per_key(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted(map(tuple, keep_first_per_key(df, ["k"], order=["t"]).collect()))
    want = []
    for k, grp in groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0]):
        want.append(min(grp, key=lambda r: (r[1], _asc_nulls_last(r[2]), _asc_nulls_last(r[3]))))
    assert got == sorted(want)


def test_insert_if_absent_keeps_existing_rows(spark):
    existing = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    new = spark.createDataFrame([("a", 9), ("c", 3), ("c", 1)], "k string, v int")
    once = insert_if_absent(new, existing, ["k"], ["v"])
    twice = insert_if_absent(new, once, ["k"], ["v"])
    assert sorted(map(tuple, once.collect())) == [("a", 1), ("b", 2), ("c", 1)]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_dense_id_matches_a_global_sort(spark):
    rows = list({r for r in _rows(3)})
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = [tuple(r) for r in add_dense_id(df, ["k", "t", "a", "b"], "id", partitions=5).orderBy("id").collect()]
    want = sorted(rows, key=lambda r: (r[0], r[1], _asc_nulls_last(r[2]), _asc_nulls_last(r[3])))
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [g[1:] for g in got] == want


def _distinct_sorted(rows):
    uniq = sorted({(r[0], r[1], r[2]) for r in rows if r[2] is not None}, key=lambda r: (r[0], r[1], r[2]))
    return uniq


def test_neighbours_and_running_totals(spark):
    rows = _distinct_sorted(_rows(4))
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, a int").withColumn("d", F.to_date("t"))
    df = df.withColumn("one", F.lit(1))
    prev = neighbour_in_sequence(df, ["k"], "d", ["t", "a"], ["a"], "p")
    both = neighbour_in_sequence(prev, ["k"], "d", ["t", "a"], ["t"], "n", direction="next")
    numbered = running_total(both, ["k"], "d", ["t", "a"], "one", "pos")
    got = {(r.k, r.t, r.a): (r.p.a if r.p else None, r.n.t if r.n else None, r.pos) for r in numbered.collect()}
    want = {}
    for k, grp in groupby(rows, key=lambda r: r[0]):
        seq = list(grp)
        for i, r in enumerate(seq):
            want[r] = (seq[i - 1][2] if i else None, seq[i + 1][1] if i + 1 < len(seq) else None, i + 1)
    assert got == want


def test_latest_up_to_day(spark):
    obs_rows = _distinct_sorted(_rows(5))
    obs = spark.createDataFrame(obs_rows, "k string, t timestamp_ntz, a int").withColumn("d", F.to_date("t"))
    probes_rows = [(f"p{i}", k, dt.date(2021, 1, 1) + dt.timedelta(days=i % 25)) for i, k in
                   enumerate(["hot", "k1", "k3", "none"] * 10)]
    probes = spark.createDataFrame(probes_rows, "id string, k string, pd date")
    got = {r.id: (r.x.t, r.x.a) if r.x else None
           for r in latest_up_to_day(obs, probes, ["k"], "d", "pd", ["t", "a"], ["t", "a"], "x").collect()}
    for pid, k, day in probes_rows:
        cands = [r for r in obs_rows if r[0] == k and r[1].date() <= day]
        want = max(cands, key=lambda r: (r[1], r[2]))[1:] if cands else None
        assert got[pid] == want


def test_bipartite_components(spark):
    edges = [("e1", "t1"), ("e2", "t1"), ("e2", "t2"), ("e3", "t2"), ("e4", "t3"), ("e5", "t4"), ("e5", "t3"),
             ("e6", "t5"), ("e7", None)]
    df = spark.createDataFrame(edges, "ean string, title string")
    got = {r.ean: r.component for r in bipartite_components(df, "ean", "title").collect()}
    assert got == {"e1": "e1", "e2": "e1", "e3": "e1", "e4": "e4", "e5": "e4", "e6": "e6"}


def test_connected_components_follow_a_long_chain(spark):
    chain = [(i + 1, i) for i in range(200)]
    rows = chain + [(500, 501), (501, 500), (600, 600), (None, 3), (700, None)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def test_connected_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_lookup_of_frequent_keys_keeps_every_row_once(spark):
    from starhouse.operators.lookup import frequent_values, spread_lookup

    rows = spark.range(4000).selectExpr("id", "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 = 0 THEN NULL ELSE 'k' || id % 900 END AS k")
    books = spark.createDataFrame([("hot", "A"), ("k1", "B"), (None, "C")], "k string, title string")
    frequent = frequent_values(rows, F.col("k"))
    assert frequent == ["hot"]
    got = spread_lookup(rows, books, "k", frequent, "id")
    assert as_bag(got.select("id", "k", "title").collect()) == as_bag(rows.join(books, "k", "left").select("id", "k", "title").collect())
