"""Title suggestions, baskets, customer numbers and the trade replay, each against a plain version."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import golden
import pytest
from pyspark.sql import functions as F

from compare import as_bag
from starhouse.operators.similar import most_similar
from starhouse.plans.customers import pseudonymize_orders
from starhouse.plans.titles import books_bought_together, suggest_title_matches
from starhouse.plans.trading import arbitrage_backtest
from starhouse.sources.raw import read_table


def _plain(title):
    return unicodedata.normalize("NFC", title).strip().lower()


def _best(title, scraped):
    words, best = set(re.findall(r"[^\W_]+", title)), (0, None)
    for other, others in scraped.items():
        share = len(words & others) / (len(words | others) or 1)
        if share >= 0.5 and (-share, other) < (-best[0], best[1] or ""):
            best = (share, other)
    return (best[1], best[0]) if best[1] else (None, None)


def _suggestions(lines, scrapes):
    scraped = {t: set(re.findall(r"[^\W_]+", t)) for t in {_plain(t) for t in scrapes}}
    counts = Counter(_plain(t) for t in lines if t is not None)
    return [(t, n, *_best(t, scraped)) for t, n in counts.items() if t not in scraped]


def test_suggestions_equal_comparing_all_titles(spark, data_dir):
    sf = str(data_dir / "sf0.001")
    lines, scrapes = read_table(spark, sf, "ordered_books"), read_table(spark, sf, "scraped_books")
    rng = random.Random(1)
    words = ["Der", "Wind", "Meer", "und", "Nacht", "Stern", "42", "Gärten", "im"]
    # made-up titles: ties, repeated words, none at all, and other Unicode forms
    made = [" ".join(rng.choices(words, k=rng.randint(1, 6))) for _ in range(400)] + ["???", "", "  ", "Gärten im Wind!"]
    lines = lines.select("Titel").unionByName(spark.createDataFrame([(t,) for t in made[200:]] + [(None,)], "Titel string"))
    scrapes = scrapes.select("rebuy_title").unionByName(spark.createDataFrame([(t,) for t in made[:200]], "rebuy_title string"))
    got = suggest_title_matches(lines, scrapes)
    want = _suggestions([r[0] for r in lines.collect()], [r[0] for r in scrapes.distinct().collect()])
    assert sum(r[2] is not None for r in want) > 20
    assert as_bag(got.collect()) == as_bag(want)


def test_rules_equal_counting_all_pairs(spark, data_dir):
    lines = read_table(spark, str(data_dir / "sf0.001"), "ordered_books")
    odd = spark.createDataFrame([("X", "Eins "), ("X", "eins"), ("X", "zwei"), ("Y", "ZWEI"), ("Y", "Eins"), ("Z", None), ("Z", " ")], "Auftragsnummer string, Titel string")
    lines = lines.select(*odd.columns).unionByName(odd)
    orders = defaultdict(set)
    for order, title in lines.collect():
        if title and _plain(title):
            orders[order].add(_plain(title))
    uses = Counter(t for titles in orders.values() for t in titles)
    pairs = Counter(p for titles in orders.values() for p in itertools.permutations(titles, 2))
    n = len(orders)
    want = [(a, b, k, k / n, k / uses[a], k / uses[a] / (uses[b] / n)) for (a, b), k in pairs.items() if k >= 2]
    assert ("eins", "zwei") in {r[:2] for r in want}
    assert as_bag(books_bought_together(lines).collect()) == as_bag(want)


def test_customers_keep_their_numbers(spark, tmp_path):
    _, headers, _ = golden.frames(spark)
    addresses = ["a@x", " A@X", "b@x", None, "  ", "c@x"]
    header = headers.first().asDict()

    def run(numbered):
        rows = [header | {"Auftragsnummer": str(i), "Email": e} for i, e in numbered]
        got = pseudonymize_orders(spark.createDataFrame(rows, headers.schema), str(tmp_path / "register"))
        assert "email" not in got.columns
        return {int(r.order_id): r.customer_id for r in got.collect()}

    first = run(enumerate(addresses))
    assert first[0] == first[1] and first[3] is None and first[4] is None
    assert len({first[0], first[2], first[5]}) == 3
    # b is gone, d and e are new, then all come back
    second = run([(0, "a@x"), (5, "c@x "), (6, "d@x"), (7, "e@x")])
    assert (second[0], second[5]) == (first[0], first[5])
    assert not {second[6], second[7]} & set(first.values())
    third = run([(2, "b@x"), (6, "d@x"), (0, "A@x")])
    assert third == {2: first[2], 6: second[6], 0: first[0]}


THRESHOLDS = ["1.00", "2.00", "3.00", "5.00"]


def _replay(rows):
    books = defaultdict(dict)
    for time, book, ask, bid, stock in rows:
        at = (time, ask is None, ask or 0, bid is None, bid or 0)
        books[book][at] = books[book].get(at, False) or stock == "auf Lager"
    trades = []
    for threshold, (book, seen) in itertools.product(map(Decimal, THRESHOLDS), books.items()):
        held = None
        for at in sorted(seen):
            time, no_ask, ask, no_bid, bid = at
            if held:
                if not no_bid and time >= held[0] + dt.timedelta(days=7):
                    trades.append((threshold, book, *held, time, bid, bid - held[1]))
                    held = None
            elif seen[at] and not no_ask and not no_bid and bid - ask >= threshold:
                held = (time, ask)
        if held:
            trades.append((threshold, book, *held, None, None, None))
    return trades


@pytest.mark.parametrize("seed", [1, 2])
def test_trades_equal_a_plain_replay(spark, seed):
    rng = random.Random(seed)
    start, rows = dt.datetime(2021, 1, 1), []
    for _ in range(1500):
        time = start + dt.timedelta(hours=rng.randrange(24 * 200))
        book = f"97800000000{rng.choice([1, 1, 1, 2, 3, 4]):02d}"  # one book has half the rows
        ask, bid = (rng.choice([None, *map(Decimal, range(1, 9))]) for _ in range(2))
        rows.append((time, book, ask, bid, rng.choice(["auf Lager", "ausverkauft", None])))
    rows += rows[:50]
    raw = [(str(t), f"EAN {b}", "" if a is None else str(a), None if o is None else str(o), s) for t, b, a, o, s in rows]
    names = ["timestamp", "rebuy_ean", "rebuy_price", "momox_price", "rebuy_availability"]
    scrapes = spark.createDataFrame(raw, ", ".join(f"{n} string" for n in names))
    want = _replay(rows)
    assert max(Counter(t[:2] for t in want).values()) > 8
    assert as_bag(arbitrage_backtest(scrapes, THRESHOLDS).collect()) == as_bag(want)
    # the same with the frequent book too long for a row
    assert as_bag(arbitrage_backtest(scrapes, THRESHOLDS, longest_row=400).collect()) == as_bag(want)
    assert arbitrage_backtest(scrapes.where(F.lit(False)), THRESHOLDS).count() == 0


def test_sets_of_words_meet_only_if_they_share_as_many_as_they_must(spark):
    """Thousands of texts share single words, but hardly any two of them share three."""
    from starhouse.operators import similar

    texts = [(f"a{i % 20} b{i // 20 % 20} c{i // 400} d{i} e{i} f{i}",) for i in range(2000)]
    sets = spark.createDataFrame(texts, "text string").withColumn("words", similar.words_of("text"))
    joined = similar._signatures(sets, 0.5)
    pairs = joined.join(joined.select("signature", F.col("text").alias("other")), "signature").where("text != other")
    assert pairs.count() == 0


def test_short_and_long_titles_find_their_most_similar_one(spark):
    rng = random.Random(5)
    made = lambda: " ".join(dict.fromkeys(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))))
    texts, candidates = ({made() for _ in range(150)} for _ in range(2))
    found = most_similar(*[spark.createDataFrame([(t,) for t in sorted(x)], "text string") for x in (texts, candidates)], 0.5)
    best = {t: _best(t, {c: set(c.split()) for c in candidates}) for t in texts}
    assert {r.text: (r.match, r.similarity) for r in found.collect()} == {t: b for t, b in best.items() if b[0]}
