"""Importance resampling, spelling variants and token counts, against plain versions on small made-up texts."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from starhouse.llm import importance, spelling, token_counts

ODD = [(901, None), (902, ""), (903, " \t "), (904, "Ä" * 30), (None, "one two three"), (5, "the cat"), (5, "the cat")]


def _sentences(seed, n, words):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(n)]


# ------------------------------------------------------------------ importance resampling


def _plain_features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)], len(words)


def _plain_resampling(docs, target, percent, longest, buckets):
    source = Counter(crc32(f.encode()) % buckets for _, t in docs for f in _plain_features(t, longest)[0])
    wanted = Counter(crc32(f.encode()) % buckets for t in target for f in _plain_features(t, longest)[0])
    S, T, rows = source.total(), wanted.total(), []
    for i, text in docs:
        features, n_words = _plain_features(text, longest)
        weight = 0
        for f in features:
            b = crc32(f.encode()) % buckets
            weight += math.floor(1000 * math.log((wanted[b] + 1) * (S + buckets) / ((source[b] + 1) * (T + buckets))))
        h = int(sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words])
    enough = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(enough[: percent * len(enough) // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in rows]


@pytest.mark.parametrize(("longest", "part"), [(1, 1 << 20), (3, 40)])
def test_resampling_equals_a_plain_version(spark, monkeypatch, longest, part):
    monkeypatch.setattr(importance, "PART", part)
    docs = [*enumerate(_sentences(1, 150, ["Red", "blue-green", "l'été", "42", "日本語", "x_y", "apple"])), *ODD]
    target = ["apple apple 42", None, "blue apple"]
    frame = spark.createDataFrame([(i, t, 0, 7) for i, t in docs], "doc_id long, text string, rank int, score int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.resample(frame, wanted, percent=20, longest=longest, buckets=50)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(_plain_resampling(docs, target, 20, longest, 50), key=repr)


def test_word_runs_are_counted_across_parts(monkeypatch):
    text = " ".join(_sentences(2, 5, ["a", "bb", "ccc"]))
    whole = importance.feature_buckets(text, 3, 97)
    monkeypatch.setattr(importance, "PART", 7)
    assert importance.feature_buckets(text, 3, 97) == whole


def test_resampling_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(none, none, percent=10).collect() == []


# ------------------------------------------------------------------ spelling variants


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _plain_variants(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [o for o in words if _one_edit(w, o)] for w in words}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        if best and words[best] >= 5 * words[w]:
            forms[w] = best
    rows = []
    for w, n in words.items():
        root = w
        while root in forms:
            root = forms[root]
        rows.append((w, forms.get(w), root, n, len(near[w]), words[forms[w]] if w in forms else None))
    return sorted(rows)


def test_variants_equal_comparing_all_words(spark):
    rng = random.Random(3)
    base = ["".join(rng.choices("abé", k=rng.randint(5, 11))) for _ in range(60)]
    edited = [w[:i] + rng.choice(["", "a", "b"]) + w[i + rng.randint(0, 1) :] for w in base for i in (rng.randrange(len(w)),)]
    chain = ["colouring"] * 150 + ["coluring"] * 30 + ["coluing"] * 6
    words = [w for w in base + edited for _ in range(rng.choice([1, 5, 6, 30, 200]))] + chain
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 50]).replace("c", "C") for i in range(0, len(words), 50)] + [None, "", "été, 42", "×÷×÷×÷ " * 5]
    frame = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = sorted(map(tuple, spelling.spelling_variants(frame).collect()))
    assert got == _plain_variants(texts)
    assert ("coluing", "coluring", "colouring", 6, 1, 30) in got


def test_no_words_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("short",)], "text string")).collect() == []
    with pytest.raises(ValueError, match="more frequent"):
        spelling.spelling_variants(spark.createDataFrame([], "text string"), ratio=1)


# ------------------------------------------------------------------ token counts


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


PIECES = ["don't", "we've", " ", "  ", "\n\n", "\t", "été", "日本語", "<|endoftext|>", "<|endo", "1234", "...", "a" * 90, "🙂", "word", " and"]


def test_chunks_give_the_counts_of_whole_texts(definition):
    whole, rng = Tokenizer.from_str(definition), random.Random(4)
    for chunk, overlap in itertools.product((40, 150), (14, 30)):
        counter = token_counts.TokenCounter(definition, chunk, overlap)
        texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 300))) for _ in range(60)] + ["", "x" * 2000, " " * 999, "ab " * 700]
        assert counter.count(texts) == [len(whole.encode(t, add_special_tokens=False)) for t in texts]


def test_count_tokens_of_odd_rows(spark, definition):
    whole = Tokenizer.from_str(definition)
    long = " ".join(_sentences(6, 900, ["river", "stone", "l'été", "42"]))
    rows = [*ODD, (6, long)]
    assert len(long) > token_counts.CHUNK
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, token_counts.count_tokens(docs, definition).collect()), key=repr)
    assert got == sorted(((i, len((t or "").encode()), len(whole.encode(t or ""))) for i, t in rows), key=repr)
    assert token_counts.count_tokens(docs.limit(0), definition).collect() == []
