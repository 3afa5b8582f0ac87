"""Byte-pair encoding and decoding with a segment tree over the ranks of neighbouring pairs.

The definition is the JSON text of a tokenizer file whose normaliser composes
characters (NFC), folds white space and lowers case, whose pattern cuts words
and whose model is a BPE over byte characters with a mark for word ends.  A leaf
of the tree stands for two neighbouring symbols and holds the rank of their
merge and their place, so the root names the leftmost merge of the lowest rank.  A
merge changes three leaves, and their paths to the root; a word of n bytes takes
n log n steps at most, however long it is.

Words repeat, so a process remembers the ids of short ones that it met last, up to a fixed number.

Defined results: a null or empty text, or one of white space only, has no ids and
decodes to an empty text.  Strings of the special tokens count as those tokens.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REMEMBERED = 120_000
REMEMBERED_LENGTH = 64
PART_BYTES = 1 << 21
SPACES = regex.compile(r"\s+")
CONTROLS = regex.compile(r"[\x1c-\x1f]")

Batches = Iterator[pa.RecordBatch]


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Merges:
    """Ranks of the symbol pairs that merge, and the symbol that each merge makes."""

    def __init__(self, pairs: list[tuple[int, int]], made: list[int]) -> None:
        if max(made, default=0) >= 1 << 16:
            raise ValueError("pairs are packed for vocabularies below 65,536 symbols")
        self.made = made
        self.ranks = {a << 16 | b: rank for rank, (a, b) in reversed(list(enumerate(pairs)))}

    def apply(self, symbols: list[int]) -> list[int]:
        """Merge the leftmost pair of the lowest rank until no pair merges."""
        n = len(symbols)
        if n < 2:
            return symbols
        rank_of, made, none = self.ranks.get, self.made, len(self.made) * n
        leaves = 1 << (n - 2).bit_length()
        tree = [none] * (2 * leaves)
        for i in range(n - 1):
            rank = rank_of(symbols[i] << 16 | symbols[i + 1])
            if rank is not None:
                tree[leaves + i] = rank * n + i
        for i in range(leaves - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (least := tree[1]) < none:
            rank, left = divmod(least, n)
            right = after[left]
            follower, leader = after[right], before[left]
            after[left] = follower
            symbol = symbols[left] = made[rank]
            symbols[right] = -1
            value = none
            if follower < n:
                before[follower] = left
                if (rank := rank_of(symbol << 16 | symbols[follower])) is not None:
                    value = rank * n + left
                self._set(tree, leaves + right, none)
            self._set(tree, leaves + left, value)
            if leader >= 0:
                rank = rank_of(symbols[leader] << 16 | symbol)
                self._set(tree, leaves + leader, none if rank is None else rank * n + leader)
        return [s for s in symbols if s >= 0]

    @staticmethod
    def _set(tree: list[int], at: int, value: int) -> None:
        """Change a leaf, and the nodes above it as far as their minimum changes."""
        while tree[at] != value:
            tree[at] = value
            if at == 1:
                return
            other = tree[at ^ 1]
            if other < value:
                value = other
            at >>= 1


class Remembered(dict):
    """Results of ``make`` by key: the last ``size`` or more, up to twice as many; long keys are made anew each time."""

    def __init__(self, make: Callable[[str], bytes], size: int = REMEMBERED) -> None:
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key: str) -> bytes:
        if len(key) > REMEMBERED_LENGTH:
            return self.make(key)
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class BpeTokenizer:
    """Encodes and decodes texts as a tokenizer file defines."""

    def __init__(self, definition: str) -> None:
        rules = json.loads(definition)
        steps = [x["type"] for x in rules["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or rules["model"]["type"] != "BPE":
            raise ValueError("the tokenizer must be a BPE that normalises by NFC, white space and lower case")
        model = rules["model"]
        vocabulary, word_end = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = Merges([(vocabulary[a], vocabulary[b]) for a, b in pairs], [vocabulary[a + b] for a, b in pairs])
        self.inner = [vocabulary[c] for c in byte_characters()]
        self.last = [vocabulary[c + word_end] for c in byte_characters()]
        self.words = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {x["content"]: x["id"] for x in rules["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        self.tokens = {i: t for t, i in (vocabulary | self.special).items()}
        self.word_ids = Remembered(self._word)
        self.run_ids = Remembered(self._run)

    def _word(self, word: str) -> bytes:
        data = word.encode()
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        return array("i", self.merges.apply(symbols)).tobytes()

    def _run(self, run: str) -> bytes:
        """The packed ids of lower-case text without spaces, such as a word with a comma."""
        return b"".join(map(self.word_ids.__getitem__, self.words.findall(run)))

    def encode(self, text: str) -> np.ndarray:
        parts = self.specials.split(text) if self.specials else [text]
        packed = []
        for k, part in enumerate(parts):
            if k % 2:
                packed.append(array("i", [self.special[part]]).tobytes())
            elif part:
                # a capital sigma has one small form here, at the end of a word too
                lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                # Python splits at four control characters that are no white space to Unicode
                runs = SPACES.split(lowered) if CONTROLS.search(lowered) else lowered.split()
                packed += map(self.run_ids.__getitem__, runs)
        return np.frombuffer(b"".join(packed), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens, word-end marks included, joined by blanks."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> BpeTokenizer:
    """The tokenizer of a definition, made once in each process."""
    return BpeTokenizer(definition)


def _coder(definition: str, decode: bool) -> Callable[[Batches], Batches]:
    """Map (id, text) to (id, ids) and, with ``decode``, the text that the ids decode to."""

    def code(batches: Batches) -> Batches:
        bpe = tokenizer(definition)
        for batch in batches:
            rows, decoded, size, lo = [], [], 0, 0
            for i, text in enumerate(batch.column(1), 1):
                text = text.as_py() or ""
                rows.append(bpe.encode(text))
                if decode:
                    decoded.append(bpe.decode(rows[-1]))
                size += len(text)
                if size > PART_BYTES or i == batch.num_rows:
                    bounds = np.cumsum([0, *map(len, rows)], dtype=np.int32)
                    columns = [batch.column(0).slice(lo, i - lo), pa.ListArray.from_arrays(bounds, np.concatenate(rows))]
                    columns += [pa.array(decoded, pa.string())] * decode
                    yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "decoded"][: len(columns)])
                    rows, decoded, size, lo = [], [], 0, i

    return code


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """Return ``(id, ids)`` for every row, and with ``decode`` the ``decoded`` text of these ids."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, ids array<int>" + ", decoded string" * decode
    return texts.mapInArrow(_coder(definition, decode), schema)
