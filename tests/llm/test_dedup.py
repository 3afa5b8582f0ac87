"""Exact and near duplicates against brute force, on small made-up texts."""

from __future__ import annotations

import random

from starhouse.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from starhouse.llm.near_dedup import drop_near_duplicates, near_duplicates
from starhouse.llm.radix import RadixTrie, Tally

SCHEMA = "doc_id long, text string, component string, kept int"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in texts], SCHEMA)


def test_trie_keeps_every_string_and_gives_up_subtrees():
    random.seed(1)
    keys = ["".join(random.choices("ab", k=random.randrange(9))).encode() for _ in range(500)]
    trie, found = RadixTrie(5000), {}
    for i, key in enumerate(keys):
        trie.insert(key, Tally((0, i), 1, 1))
        for text, tally in trie.overflow():
            found.setdefault(text, tally) is tally or found[text].add(tally)
    for text, tally in trie.drain():
        found.setdefault(text, tally) is tally or found[text].add(tally)
    assert {k: (t.rank[1], t.rows) for k, t in found.items()} == {k: (keys.index(k), keys.count(k)) for k in keys}


def test_exact_duplicates_prefer_the_longest_original(spark):
    texts = [(5, "a b"), (3, "ab"), (4, " a\tb"), (7, None), (6, ""), (8, " "), (9, "x" * 50_000), (2, "x" * 50_000), (2, "x" * 50_000)]
    docs = _docs(spark, texts)
    got = sorted((r.id, r.keep_id, r.group_size) for r in exact_duplicates(docs, budget=1000).collect())
    assert got == [(2, 2, 3), (2, 2, 3), (3, 4, 3), (4, 4, 3), (5, 4, 3), (6, 6, 2), (7, 6, 2), (8, 8, 1), (9, 2, 3)]
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 6, 8]


def _shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_brute_force(spark):
    random.seed(2)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = []
    for base in range(12):
        words = random.choices(vocabulary, k=120)
        for _ in range(15):
            copy = list(words)
            for _ in range(random.randrange(6)):
                copy[random.randrange(120)] = random.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "one two", "ONE  two", "one three", texts[0], "long " * 20_000]
    sets = [_shingles(t, 4) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    docs = _docs(spark, enumerate(texts))
    for leaf_size in (100, 5):
        got = {r.id: (r.n_shingles, r.component) for r in near_duplicates(docs, words=4, leaf_size=leaf_size).collect()}
        assert got == {i: (len(s), component[i]) for i, s in enumerate(sets)}
    assert drop_near_duplicates(docs).columns == docs.columns


def test_copies_that_resemble_only_their_original_stay_together(spark):
    random.seed(3)
    original = [f"w{i}" for i in range(400)]
    # each copy shares 82 % with the original and about 70 % with other copies
    texts = []
    for i in range(600):
        copy = list(original)
        for at in random.sample(range(400), 70):
            copy[at] = f"x{i}"
        texts.append(" ".join(copy))
    texts.append(" ".join(original))
    docs = _docs(spark, enumerate(texts))
    assert {r.component for r in near_duplicates(docs, words=1, leaf_size=20).collect()} == {0}


def test_no_documents(spark):
    docs = _docs(spark, [])
    assert exact_duplicates(docs).count() == 0
    assert near_duplicates(docs).count() == 0
