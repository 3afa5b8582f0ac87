"""Count the tokens of documents of any length.

Short texts go to the tokenizer whole.  A long one is encoded in overlapping chunks, so memory is
bounded by the chunk and not by the text.  Each chunk knows where its words, the pieces that the tokenizer
never merges across, begin in the text.  Two neighbouring chunks are spliced where both begin a word
in their overlap:

* the left chunk starts at a proven beginning of a word.  The tokenizer cuts words from left to right
  and looks no further than a few characters ahead, so all beginnings in the left chunk are those of the whole text, but
  for the last characters, where a cut-off special string could look like other words;
* from such a beginning on, the right chunk cuts the same words as the whole text, although
  it started anywhere.

Where an overlap holds no common beginning, as in a long run without blanks, it is doubled until
it does or the text ends.

Defined results: a null or empty text has no tokens.  Every row gives one row, repeated ids included.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Characters of a chunk, and by how many neighbouring chunks overlap at first.
CHUNK = 1 << 16
OVERLAP = 1 << 9
#: Characters that go to the tokenizer in one call.
CALL = 1 << 20

Batches = Iterator[pa.RecordBatch]


class Chunk:
    """The tokens of ``text[lo:hi]``."""

    def __init__(self, tokenizer: Tokenizer, text: str, lo: int, hi: int) -> None:
        self.lo, self.hi = lo, min(hi, len(text))
        self.encoding = tokenizer.encode(text[lo:hi], add_special_tokens=False)

    def __len__(self) -> int:
        return len(self.encoding.ids)

    def beginnings(self, start: int, end: int) -> dict[int, int]:
        """Where words begin between two places of the text, and how many tokens of the chunk stand before each."""
        words, offsets = self.encoding.word_ids, self.encoding.offsets
        found = {}
        first = self.encoding.char_to_token(max(start - self.lo, 0)) or 0
        for i in range(max(first, 1), len(words)):
            place = self.lo + offsets[i][0]
            if place > end:
                break
            if words[i] != words[i - 1] and place >= start:
                found[place] = i
        return found


class TokenCounter:
    """Counts tokens as the tokenizer of a definition, the JSON text of its file, gives them."""

    def __init__(self, definition: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> None:
        rules = json.loads(definition)
        cut = rules["pre_tokenizer"] or {}
        if cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or rules["normalizer"]:
            raise ValueError("chunks can only be spliced for byte-level tokenizers without normaliser and prefix space")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        #: How far behind a beginning the text must be known; endings such as 've take three characters.
        self.ahead = max([3, *(len(x["content"]) for x in rules["added_tokens"])])

    def count_long(self, text: str) -> int:
        """The number of tokens of one text, a chunk at a time."""
        total, counted = 0, 0
        left = Chunk(self.tokenizer, text, 0, self.chunk + self.overlap)
        while left.hi < len(text):
            start, overlap = left.hi - self.overlap, self.overlap
            right = Chunk(self.tokenizer, text, start, left.hi + self.chunk)
            while (common := self._common(left, right)) is None:
                overlap *= 2
                left = Chunk(self.tokenizer, text, left.lo, start + overlap)
                if left.hi == len(text):
                    return total + len(left) - counted
                right = Chunk(self.tokenizer, text, start, left.hi + self.chunk)
            # what stands before the splice belongs to the left chunk, the rest to the right one
            total += common[0] - counted
            left, counted = right, common[1]
        return total + len(left) - counted

    def _common(self, left: Chunk, right: Chunk) -> tuple[int, int] | None:
        """How many tokens of each chunk stand before the first stable beginning that both share."""
        ours, theirs = (x.beginnings(right.lo + 1, left.hi - self.ahead) for x in (left, right))
        return next(((n, theirs[place]) for place, n in ours.items() if place in theirs), None)

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        counts, group, size = [0] * len(texts), [], 0
        for i, text in enumerate(texts):
            if len(text) > self.chunk:
                counts[i] = self.count_long(text)
            elif text:
                group.append(i)
                size += len(text)
            if group and (size >= CALL or i == len(texts) - 1):
                encodings = self.tokenizer.encode_batch_fast([texts[k] for k in group], add_special_tokens=False)
                for k, encoding in zip(group, encodings, strict=True):
                    counts[k] = len(encoding)
                group, size = [], 0
        return counts


@lru_cache(maxsize=2)
def counter(definition: str) -> TokenCounter:
    """The counter of a definition, made once in each process."""
    return TokenCounter(definition)


def _counts(definition: str) -> Callable[[Batches], Batches]:
    def count(batches: Batches) -> Batches:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            counts = pa.array(counter(definition).count(texts.to_pylist()), pa.int64())
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, counts], ["id", "n_bytes", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(id, n_bytes, n_tokens)`` for every row: the size of its text in UTF-8 and in tokens."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(_counts(definition), f"id {kind}, n_bytes long, n_tokens long")
