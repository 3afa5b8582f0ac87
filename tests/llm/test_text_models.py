"""Toxicity, language, LM scores, surrogates and benchmark passages, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np

from starhouse.llm.decontamination import alignment_score, contaminated
from starhouse.llm.language import best_path, train_languages
from starhouse.llm.lm_scoring import cross_entropy_difference
from starhouse.llm.surrogates import _redraw, find_entities, replace_entities, surrogate
from starhouse.llm.toxicity import train_toxicity


def _words(seed, n, alphabet="abcdefgh"):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices(alphabet, k=5)) for _ in range(20)) for _ in range(n)]


def test_toxicity_finds_held_out_insults(spark):
    texts = [t + " grumblehead" * (i % 4 == 0) for i, t in enumerate(_words(1, 200))]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)] + [(5000, 1), (3, None)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    got = {r.doc_id: r.s for r in docs.select("doc_id", model.score(docs["text"]).alias("s")).collect()}
    assert all((got[i] >= 0.7) == (i % 4 == 0) for i in range(120, 200))
    assert 0 < got[900] == got[901] < 0.7
    assert train_toxicity(docs, labels.limit(0)).intercept == 0


def test_best_path_equals_trying_all_paths():
    import itertools

    rng = np.random.default_rng(3)
    scores = [rng.normal(size=(n, 3)).astype(np.float32) for n in (5, 1, 4)]

    def value(path, s):
        return sum(s[i, p] for i, p in enumerate(path)) - sum(a != b for a, b in itertools.pairwise(path))

    for s, path in zip(scores, best_path(scores, 1.0), strict=True):
        assert tuple(path) == max(itertools.product(range(3), repeat=len(s)), key=lambda p: value(p, s))


def test_languages_and_spans(spark):
    one, two = _words(4, 40, "abcde"), _words(5, 40, "vwxyz")
    rows = [(i, t, lang) for lang, ts in (("aa", one), ("zz", two)) for i, t in enumerate(ts)]
    model = train_languages(spark.createDataFrame([*rows, (99, "abc", None)], "doc_id long, text string, lang string"))
    mixed = one[0] + " " + two[0] + " " + two[1]
    docs = spark.createDataFrame([(1, mixed), (2, None), (3, "12 %"), (4, "привет")], "doc_id long, text string")
    got = {r.id: r for r in model.label(docs).collect()}
    assert (got[1].lang, [s.lang for s in got[1].spans]) == ("zz", ["aa", "zz"])
    assert got[1].spans[1].start == len(one[0]) + 1
    assert [(got[i].lang, got[i].score) for i in (2, 3)] == [("und", 0.0)] * 2


def test_lm_scores_separate_the_corpora(spark):
    texts = _words(6, 30, "abcde") + _words(7, 60, "efghi")
    docs = spark.createDataFrame([*enumerate(texts), (900, None)], "doc_id long, text string")
    got = {r.id: r.score for r in cross_entropy_difference(docs, docs.where("doc_id < 20")).collect()}
    assert max(got[i] for i in range(20, 30)) < min(got[i] for i in range(30, 90))
    assert got[900] == 0


def test_lm_losses_equal_a_plain_computation(spark, monkeypatch):
    import math
    from collections import Counter

    from starhouse.llm import lm_scoring

    monkeypatch.setattr(lm_scoring, "SHARE_BYTES", 700)
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 100)
    monkeypatch.setattr(lm_scoring, "GATHERED", 50)
    rng = random.Random(8)
    texts = ["".join(rng.choices("abc é漢", k=rng.randrange(7))) for _ in range(60)] + ["".join(rng.choices("abC ", k=450)), "", None, "abc", "abc"]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = {*range(0, 60, 3), 60}
    got = cross_entropy_difference(docs, spark.createDataFrame([(i,) for i in [*target, 0, 999, None]], "doc_id long")).collect()

    spelled = [(i, (t or "").lower().encode()) for i, t in rows]
    counts = {True: Counter(), False: Counter()}
    contexts = {True: Counter(), False: Counter()}
    for i, text in spelled:
        padded = b"\xff" * 4 + text
        for at in range(4, len(padded)):
            for n in range(5):
                counts[i in target][padded[at - n : at + 1]] += 1
                contexts[i in target][n, padded[at - n : at]] += 1
    size = len({b for _, text in spelled for b in text})

    def loss(text, kind):
        padded, total = b"\xff" * 4 + text, 0.0
        for at in range(4, len(padded)):
            p = 1 / size
            for n in range(5):
                p = (counts[kind][padded[at - n : at + 1]] + 4 * p) / (contexts[kind][n, padded[at - n : at]] + 4)
            total -= math.log(p)
        return total / max(len(text), 1)

    want = sorted((i or -1, len(t), loss(t, True), loss(t, False)) for i, t in spelled)
    found = sorted((r.id or -1, r.n_tokens, r.target_loss, r.background_loss) for r in got)
    assert np.allclose(want, found)
    assert {r.score for r in cross_entropy_difference(docs, docs.limit(0)).collect()} == {0.0}
    assert cross_entropy_difference(docs.limit(0), docs).count() == 0


def test_surrogates_hide_and_stay_distinct(spark):
    # made-up personal data
    text = "Mr. Smith (john.smith@mail.example, +1 (555) 010-0199) met John SMITH at 10.1.2.3 with 4111 1111 1111 1111."
    docs = spark.createDataFrame([(1, text), (2, "Mrs Smith"), (3, None), (4, "")], "doc_id long, text string")
    got = {r.id: r.text for r in replace_entities(docs, b"key").collect()}
    assert not any(e.value in got[1].lower() for e in find_entities(text))
    name = surrogate(b"key", "name", "smith")
    assert got[1].lower().count(name) == 2 and name.upper() in got[1] and got[2] == f"Mrs {name.capitalize()}"
    assert (got[3], got[4]) == (None, "")
    short = [("email", f"{a}{b}@x.com") for a in "abcdefghij" for b in range(10)]
    later = {(r.kind, r.value): r.attempt for r in _redraw(spark.createDataFrame(short, "kind string, value string"), b"key").collect()}
    made = {surrogate(b"key", *e, later.get(e, 0)) for e in short}
    assert len(made) == len(short) and not made & {v for _, v in short}


def test_secrets_in_capitals_get_the_surrogate_of_the_small_form(spark):
    # a made-up secret
    secret = "9233a8ec" * 4
    docs = spark.createDataFrame([(1, f"token = {secret}"), (2, f"TOKEN = {secret.upper()}")], "doc_id long, text string")
    got = {r.id: r.text for r in replace_entities(docs, b"key").collect()}
    made = surrogate(b"key", "secret", secret)
    assert got == {1: f"token = {made}", 2: f"TOKEN = {made.upper()}"}


def test_passages_are_found_exact_and_edited(spark):
    items = _words(8, 5)
    edited = items[1].split()
    edited[4], edited[11] = "other", "words"
    texts = [f"before {items[0].upper()}, after", "x " + " ".join(edited), _words(9, 1)[0], None, "", items[0]]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    known = spark.createDataFrame([*enumerate(items), (77, None), (78, "two words")], "item_id long, text string")
    assert sorted((r.id, r.item) for r in contaminated(docs, known).collect()) == [(0, 0), (1, 1), (5, 0)]
    a = np.arange(10)
    assert alignment_score(a, a) == 1 and alignment_score(a, a + 100) == 0


def test_an_edited_copy_is_found_beside_an_exact_one(spark):
    item = [f"word{i}" for i in range(40)]
    edited = [w if i % 4 else f"other{i}" for i, w in enumerate(item)]
    docs = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(edited))], "doc_id long, text string")
    known = spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")
    assert sorted((r.id, r.item) for r in contaminated(docs, known).collect()) == [(0, 5), (1, 5)]


def test_words_in_quotes_other_scripts_and_long_runs_are_found(spark):
    chinese = "今天天气很好我们一起去公园散步吧"
    words = [f"term{i}" for i in range(200)]
    items = [(1, chinese), (2, " ".join(words[:12])), (3, " ".join(words))]
    texts = [f"前面{chinese}后面", " ".join(f"“{w}”" for w in words[:12]), " ".join(["x", *words[100:160], "y"]), " ".join(words[100:140])]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.id, r.item) for r in got.collect()) == [(0, 1), (1, 2), (2, 3)]


def test_common_phrases_still_lead_to_their_items(spark):
    # all items open with the same nine words; the short one holds nothing else
    opening = "which of the following statements about this text is"
    items = [(i, f"{opening} a{i} b{i} c{i} d{i} e{i} f{i}") for i in range(80)] + [(900, opening)]
    texts = {1: items[3][1], 2: f"so {items[70][1]} then", 3: opening, 4: "of the following kind"}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    got = contaminated(docs, spark.createDataFrame(items, "item_id long, text string"), min_score=0.9)
    assert sorted((r.id, r.item) for r in got.collect()) == [(1, 3), (1, 900), (2, 70), (2, 900), (3, 900)]


def test_passages_equal_aligning_every_pair(spark):
    rng = random.Random(12)
    items = [[f"w{rng.randrange(300)}" for _ in range(rng.randrange(12, 40))] for _ in range(30)]
    texts = []
    for i in range(60):
        copy = [w if rng.random() > 0.15 else "changed" for w in items[i % 30]]
        texts.append([f"w{rng.randrange(300)}" for _ in range(30)] + copy * (i % 3 > 0) + ["end"])
    number = {w: k for k, w in enumerate({w for t in items + texts for w in t})}
    coded = [[np.array([number[w] for w in t]) for t in side] for side in (texts, items)]
    want = {(i, j) for i, t in enumerate(coded[0]) for j, item in enumerate(coded[1]) if alignment_score(item, t) >= 0.5}
    tables = [spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(x)], f"{c} long, text string") for x, c in ((texts, "doc_id"), (items, "item_id"))]
    got = {(r.id, r.item) for r in contaminated(*tables).collect()}
    assert got <= want and len(got) >= 0.9 * len(want) > 30


def test_long_texts_keep_their_language_across_pieces(spark, monkeypatch):
    from starhouse.llm import language

    rows = [(i, t, lang) for lang, ts in (("aa", _words(4, 40, "abcde")), ("zz", _words(5, 40, "vwxyz"))) for i, t in enumerate(ts)]
    model = train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    text = " ".join(t for _, t, _ in rows)
    whole = model.scored_words(text)
    monkeypatch.setattr(language, "PART", 100)
    assert all(np.array_equal(a, b) for a, b in zip(whole, model.scored_words(text), strict=True))


def test_names_and_numbers_leave_no_trace(spark):
    # made-up persons and numbers
    texts = {
        1: "Mr. Smith came home. Later Smith left again.",
        2: "Herr Müller Kaffee trinkt",
        3: "Mr. Yusuf Demir called; DEMIR was late.",
        4: "Card 4111 1111 1111 1111 or 4111-1111-1111-1111, phone +1 (555) 010-0199 or +15550100199.",
        5: "Pay to DE89 3704 0044 0532 0130 00 or DE89370400440532013000.",
        6: "Frau Müller",
    }
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    got = {r.id: r.text for r in replace_entities(docs, b"key").collect()}
    assert "smith" not in got[1].lower() and got[1].split()[1].strip(".") == got[1].split()[5]
    assert got[2].endswith(" Kaffee trinkt") and got[2].split()[1] == got[6].split()[1] != "Müller"
    assert not {"yusuf", "demir"} & set(got[3].lower().replace(";", " ").split())
    digits = ["".join(filter(str.isdigit, x)) for x in got[4].replace("or", ",").split(",")]
    assert digits[0] == digits[1] != "4111" * 4 and digits[2] == digits[3] != "15550100199"
    first, second = got[5].removeprefix("Pay to ").removesuffix(".").split(" or ")
    assert first.replace(" ", "") == second != "DE89370400440532013000"
    assert int("".join(str(int(c, 36)) for c in second[4:] + second[:4])) % 97 == 1
