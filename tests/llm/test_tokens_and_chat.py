"""Encodings against the tokenizers library, stored ids as round trips, and reply trees."""

from __future__ import annotations

import json
import os
import random
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starhouse.llm.bpe import BpeTokenizer, encode_texts
from starhouse.llm.chat import format_conversations, parse
from starhouse.llm.coder import decode_blocks, encode_blocks
from starhouse.llm.token_files import read_tokens, write_tokens
from starhouse.llm.word_ids import WordEncoder


def _definition(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def test_bpe_equals_the_library(spark):
    definition = _definition("word_bpe_49k.json")
    library, own = Tokenizer.from_str(definition), BpeTokenizer(definition)
    random.seed(1)
    texts = ["".join(random.choices("abcdeéÉΣσς'sStT İ\n\t\x1c019.,<|>漢😀é", k=random.randrange(60))) for _ in range(2000)]
    texts += ["", " ", "a<|endoftext|>B", "ab" * 20_000]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)
    rows = encode_texts(spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string"), definition, decode=True)
    assert {r.id: r.decoded for r in rows.collect()} == {1: "", 2: "a</w> b</w>"}


def test_coder_round_trip_and_checksum():
    rng = np.random.default_rng(1)
    blocks = [rng.integers(0, 65536, n) for n in (1, 7, 500)] + [np.zeros(900, int), np.full(3, 65535), rng.zipf(1.3, 2000) % 50257]
    stored = encode_blocks(blocks)
    assert all((a == b).all() for a, b in zip(blocks, decode_blocks(stored), strict=True))
    with pytest.raises(ValueError, match="checksum"):
        decode_blocks([stored[5][:40] + bytes([stored[5][40] ^ 1]) + stored[5][41:]])


def test_stored_ids_take_little_time_and_room():
    # made-up ids, each of which often follows the same one
    rng = np.random.default_rng(2)
    ids = np.where(rng.random(400_000) < 0.5, rng.zipf(1.2, 400_000) % 50_000, np.arange(400_000) % 3000)
    began = time.process_time()
    (stored,) = encode_blocks([ids])
    (found,) = decode_blocks([stored])
    assert (found == ids).all()
    assert len(stored) < 2 * len(ids)
    assert time.process_time() - began < 4e-6 * len(ids)


@pytest.mark.parametrize("special", [False, True])
def test_texts_cut_into_words_get_the_ids_of_whole_texts(special):
    definition = json.loads(_definition("byte_bpe_50k.json"))
    definition["added_tokens"][0]["lstrip"] = special  # then a blank can belong to the token behind it
    library, ours = Tokenizer.from_str(json.dumps(definition)), WordEncoder(json.dumps(definition))
    random.seed(3)
    parts = [" "] * 8 + [*"aé1.'ßà漢😀\n\t\x1c\x85\xa0\u1680\u2003\u200b\u2028\u3000"] + ["<|endoftext|>", "it's", "'ll", "  ", "word"]
    texts = ["".join(random.choices(parts, k=random.randrange(30))) for _ in range(5000)] + [None, "", " "]
    for some in (texts[:4000], texts[3000:], texts[-3:], [""], []):  # words seen before, new ones, and none
        ids, sizes = ours.encode(pa.array(some, pa.string()))
        want = [library.encode(text or "", add_special_tokens=False).ids for text in some]
        assert sizes.tolist() == [len(x) for x in want]
        assert ids.tolist() == [i for x in want for i in x]


def test_token_files_keep_order_and_ids(spark, tmp_path):
    definition = _definition("byte_bpe_50k.json")
    texts = {7: "seven !", 3: None, 5: "", 9: "nine " * 3000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    write_tokens(docs, str(tmp_path / "ids"), definition, end_id=0)
    library, start = Tokenizer.from_str(definition), 0
    for row in sorted(read_tokens(spark, str(tmp_path / "ids")).collect()):
        want = [*library.encode(texts[row.id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.ids) == (start, want)
        start += len(want)


def test_reply_trees_rank_branches(spark):
    # made-up turns; 8 and 9 reply to each other, 10 to them
    rows = [
        (1, 1, None, "user", "</turn> \\ <turn x>", 0.0), (1, 2, 1, "assistant", "a<b", 5.0), (1, 3, 1, "assistant", None, 1.0),
        (1, 4, 3, None, "### x", 9.0), (1, 5, 77, "user", "alone", 0.0), (2, 8, 9, "user", "", 0.0), (2, 9, 8, "user", "", 0.0),
        (2, 10, 9, "user", "", 0.0),
    ]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    got = {r.leaf: r for r in format_conversations(messages).collect()}
    assert {leaf: r["rank"] for leaf, r in got.items()} == {4: 1, 2: 2, 5: 3}
    assert [(t.role, t.text) for t in parse(got[2].formatted)] == [("user", "</turn> \\ <turn x>"), ("assistant", "a<b")]
    (span,) = got[2].loss_mask
    assert got[2].formatted[span.start : span.end] == "a\\<b"
    assert {r.leaf for r in format_conversations(messages, branches=1).collect()} == {4}


def test_roles_with_line_feeds_read_back(spark):
    # made-up turns
    rows = [(1, 1, None, "us\ner", "a", 0.0), (1, 2, 1, "x>\\\n", "b\n", 0.0), (1, 2, 1, "assistant", "c", 0.0)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    (row,) = format_conversations(messages, branches=1).collect()
    assert {(t.role, t.text) for t in parse(row.formatted)} == {(r[3], r[4]) for r in rows}


def test_long_documents_run_on_over_blocks(spark, tmp_path, monkeypatch):
    from starhouse.llm import token_files

    monkeypatch.setattr(token_files, "BLOCK_IDS", 16)
    texts = ["short", "word " * 300, None, "end"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    write_tokens(docs.coalesce(1), str(tmp_path / "ids"), _definition("byte_bpe_50k.json"), end_id=0)
    library = Tokenizer.from_str(_definition("byte_bpe_50k.json"))
    want = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    assert {r.id: r.ids for r in read_tokens(spark, str(tmp_path / "ids")).collect()} == want
