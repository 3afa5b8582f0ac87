"""Encode many texts with the tokenizers library, and each distinct word of them a single time.

A byte-level tokenizer never merges across the beginning of white space.  So texts can be cut at
every blank that follows a character which is surely no white space, and the ids of a text are those
of its words one after the other.  Running text repeats its words: the library encodes those not seen before, and
their ids are copied to all places.  Tokenizers for which this does not hold get every text whole.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

BLANK = 0x20
#: Bytes before the last one of a character outside ASCII that could be white space: U+0085, U+00A0, U+1680, U+2000 and so on.
_DOUBTFUL = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A, 0xA0])
#: Words remembered from one call to the next.
REMEMBERED = 1 << 18
#: Bytes of a text made of new words, and texts that the library gets at once.
JOINED = 1 << 14
TOGETHER = 4


def separable(rules: dict) -> bool:
    """Whether a tokenizer, given by the content of its file, encodes words that begin with a blank apart and keeps every byte."""
    cut, model = rules["pre_tokenizer"] or {}, rules["model"]
    if cut.get("type") != "ByteLevel" or not cut.get("use_regex", True) or cut.get("add_prefix_space") or rules["normalizer"]:
        return False
    special = [x for x in rules["added_tokens"] if x["lstrip"] or x["rstrip"] or x["single_word"] or any(c.isspace() for c in x["content"])]
    return model["type"] == "BPE" and not model.get("dropout") and not special and sum(len(x) == 1 for x in model["vocab"]) >= 256


def _cuts(data: np.ndarray) -> np.ndarray:
    """Marks every byte where a word begins: a blank behind a character that is surely no white space."""
    found = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        last = data[1:-1]
        found[2:-1] = (data[2:] == BLANK) & (last > BLANK) & ((last < 0x80) | ~_DOUBTFUL[data[:-2]])
    return found


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in UTF-8 one after the other, and where each begins and the last ends."""
    texts = texts.cast(pa.large_string())
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def _strings(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))


class WordEncoder:
    """Encodes texts as the tokenizer of a definition, the JSON text of its file, does without special tokens around them."""

    def __init__(self, definition: str) -> None:
        rules = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.separable = separable(rules)
        # the words seen before, their ids and where those of each word begin
        self.words, self.ids, self.starts = pa.array([], pa.large_string()), np.zeros(0, np.int32), np.zeros(1, np.int64)
        if self.separable:
            #: How many bytes an id stands for; a byte is a character of the vocabulary.
            self.lengths = np.zeros(max([*rules["model"]["vocab"].values(), *(x["id"] for x in rules["added_tokens"])]) + 1, np.int64)
            for token, i in rules["model"]["vocab"].items():
                self.lengths[i] = len(token)
            for token in rules["added_tokens"]:
                self.lengths[token["id"]] = len(token["content"].encode())

    def _library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = []
        for lo in range(0, len(texts), TOGETHER):  # what the library returns takes far more room than the ids
            found = self.tokenizer.encode_batch_fast(texts.slice(lo, TOGETHER).to_pylist(), add_special_tokens=False)
            encoded += [np.array(e.ids, np.int32) for e in found]
        return np.concatenate([np.zeros(0, np.int32), *encoded]), np.fromiter(map(len, encoded), np.int64, len(encoded))

    def _new(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words, and where those of each word end.  The library gets many words as one text."""
        data, starts = _bytes(words)
        begins = starts[:-1]
        apart = ~_cuts(data)[begins] | (np.diff(begins // JOINED, prepend=-1) > 0)
        texts = _strings(data, np.append(begins[apart], starts[-1]))
        ids, _ = self._library(texts)
        return ids, np.searchsorted(np.cumsum(self.lengths[ids]), starts[1:]) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has.  A null text has none."""
        texts = pc.fill_null(texts, "")
        if not self.separable:
            return self._library(texts)
        data, bounds = _bytes(texts)
        cuts = _cuts(data)
        cuts[bounds] = True
        begins = np.flatnonzero(cuts)
        if len(begins) < 2:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        pieces = _strings(data, begins)
        # looking words up takes a pass over those remembered, which few texts are not worth
        many = 4 * len(pieces) >= len(self.words)
        words, ids, starts = (self.words, self.ids, self.starts) if many else (self.words[:0], self.ids[:0], self.starts[:1])
        word = pc.index_in(pieces, value_set=words)
        unseen = pieces.filter(word.is_null()).dictionary_encode()
        word = word.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        word[word < 0] = unseen.indices.to_numpy() + len(words)
        if len(unseen.dictionary):
            new, ends = self._new(unseen.dictionary)
            words, ids, starts = pa.concat_arrays([words, unseen.dictionary]), np.append(ids, new), np.append(starts, ends + len(ids))
            if many and len(words) <= REMEMBERED:
                self.words, self.ids, self.starts = words, ids, starts
        sizes = np.diff(starts)[word]
        places = np.cumsum(np.append(0, sizes))
        # an id stands as far behind the first of its word here as among the ids of all words
        at = np.repeat(starts[word] - places[:-1], sizes)
        at += np.arange(places[-1])
        return ids[at], np.diff(places[np.searchsorted(begins, bounds)])


@lru_cache(maxsize=1)
def encoder(definition: str) -> WordEncoder:
    """The encoder of a definition, made once in each process."""
    return WordEncoder(definition)
