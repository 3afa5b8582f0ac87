"""Language of texts and of the spans within mixed texts.

Each word, a run of letters, gets a score per language: the log-probability of its
letter trigrams, word edges included, in the training texts of the language.  The
script of a word narrows the candidates to languages that use the script.  The
best sequence of languages over all words, found with the Viterbi algorithm and
a penalty for each switch, labels the spans.  The language with the most letters is the
language of the text.

Defined results: a null text and a text without a letter are ``und`` with score
0 and no spans.  Texts without a language are left out of training, and
ties go to the language that sorts first.  With no training texts, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: First code points of the blocks of each script; a block ends where the next entry starts.
SCRIPT_STARTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"),
    (0x0A80, "gujarati"), (0x0B00, "oriya"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"),
    (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"),
    (0x1000, "burmese"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x13A0, "other"),
    (0x1780, "khmer"), (0x1800, "mongolian"), (0x18B0, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3130, "hangul"), (0x3190, "other"), (0x31F0, "kana"),
    (0x3200, "other"), (0x3400, "han"), (0xA000, "other"), (0xA640, "cyrillic"), (0xA6A0, "other"), (0xA720, "latin"),
    (0xA800, "other"), (0xAC00, "hangul"), (0xD800, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB13, "armenian"),
    (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFE00, "other"), (0xFE70, "arabic"), (0xFF00, "latin"), (0xFF66, "kana"),
    (0xFFA0, "hangul"), (0xFFE0, "other"), (0x20000, "han"), (0x323B0, "other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})
SLOT_BITS = 15
#: A language uses a script that makes up this share of its letters.
MIN_SCRIPT_SHARE = 0.01
#: Log-probability that a change of language costs.
SWITCH = 12.0
FOREIGN = -1000.0
PART = 1 << 20

Batches = Iterator[pa.RecordBatch]


@cache
def _letters() -> np.ndarray:
    """For each code point, 0 if it is no letter, else 1 + the number of its script."""
    starts, names = zip(*SCRIPT_STARTS, strict=True)
    script = np.array([SCRIPTS.index(n) + 1 for n in names])[np.searchsorted(starts, np.arange(0x110000), "right") - 1]
    return np.where([chr(i).isalpha() for i in range(0x110000)], script, 0).astype(np.uint8)


def _groups(texts: pa.Array) -> Iterator[list[tuple[int, str]]]:
    """Group whole texts, as (row, text), to a million characters or so."""
    group, size = [], 0
    for row, text in enumerate(texts):
        group.append((row, text.as_py() or ""))
        size += len(group[-1][1])
        if size >= PART:
            yield group
            group, size = [], 0
    if group:
        yield group


def _pieces(text: str) -> Iterator[tuple[int, str]]:
    """Cut a long text behind a blank near every million characters: (offset, piece)."""
    at = 0
    while at < len(text):
        end = len(text) if len(text) - at <= PART else text.rfind(" ", at + 1, at + PART) + 1 or at + PART
        yield at, text[at:end]
        at = end


@dataclass
class Words:
    """Words of some texts: where they start, how long they are, and the trigram slot of each letter."""

    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    slots: np.ndarray
    first_letter: np.ndarray


def _words(text: str) -> Words:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    script = _letters()[codes]
    solid = np.concatenate([[False], script > 0, [False]])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    padded = np.concatenate([[0], np.where(script > 0, codes, 0), [0]]).astype(np.uint32)
    mix = padded[:-2] * np.uint32(0x9E3779B1) ^ padded[1:-1] * np.uint32(0x85EBCA6B) ^ padded[2:] * np.uint32(0xC2B2AE35)
    slots = ((mix ^ (mix >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - SLOT_BITS)
    first = np.cumsum(lengths) - lengths
    return Words(starts, lengths, script[starts] - 1, slots[script > 0], first)


def _lowered(text: str) -> str:
    """Lower case that keeps the number of characters."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)


def _count(batches: Batches) -> Batches:
    """Map (lang, text) to (lang, kind, slot, count): trigrams (kind 0) and letters by script (kind 1)."""
    totals: dict[str, list[np.ndarray]] = {}
    for batch in batches:
        langs = batch.column(0).to_pylist()
        for row, whole in enumerate(batch.column(1)):
            for _, text in _pieces(whole.as_py()):
                words = _words(_lowered(text))
                counts = totals.setdefault(langs[row], [np.zeros(1 << SLOT_BITS, np.int64), np.zeros(len(SCRIPTS), np.int64)])
                counts[0] += np.bincount(words.slots, minlength=1 << SLOT_BITS)
                counts[1] += np.bincount(words.scripts, words.lengths, len(SCRIPTS)).astype(np.int64)
    for lang, kinds in totals.items():
        for kind, counts in enumerate(kinds):
            used = np.flatnonzero(counts)
            columns = [pa.array([lang] * len(used), pa.string()), pa.array([kind] * len(used), pa.int32()), pa.array(used), pa.array(counts[used])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "kind", "slot", "count"])


def best_path(scores: list[np.ndarray], switch: float) -> list[np.ndarray]:
    """The best language of every word of each text, for scores (words x languages).

    All texts advance together, one word at a time; shorter ones drop out.
    """
    order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
    lengths = np.array([len(scores[i]) for i in order])
    flat = np.concatenate([scores[i] for i in order])
    first = np.cumsum(lengths) - lengths
    active = [int(n) for n in np.searchsorted(-lengths, -np.arange(lengths[0]), "left")]
    state, came = np.zeros((len(order), flat.shape[1]), np.float32), np.empty(flat.shape, np.int8)
    own = np.arange(flat.shape[1], dtype=np.int8)
    for t, n in enumerate(active):
        before = state[:n]
        top = before.argmax(axis=1)[:, None]
        change = np.take_along_axis(before, top, 1) - switch
        came[first[:n] + t] = np.where(before >= change, own, top)
        state[:n] = np.maximum(before, change) + flat[first[:n] + t]
    path, last = np.empty(len(flat), np.int8), state.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        at = first[: active[t]] + t
        path[at] = last[: active[t]]
        last[: active[t]] = came[at, last[: active[t]]]
    found = [np.zeros(0, np.int8)] * len(scores)
    for k, i in enumerate(order):
        found[i] = path[first[k] : first[k] + lengths[k]]
    return found


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of trigram slots (slots x languages), and the languages that use each script."""

    languages: list[str]
    slots: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        return np.add.reduceat(self.slots[words.slots], words.first_letter, axis=0) + self.scripts[words.scripts]

    def scored_words(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and scores of every word of a text; only its trigrams are worked out piece by piece."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, len(self.languages)), np.float32))]
        for at, piece in _pieces(text):
            words = _words(_lowered(piece))
            if len(words.starts):
                found.append((words.starts + at, words.lengths, self.word_scores(words)))
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def label(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Return ``(id, lang, score, spans)``; ``score`` is the share of letters in spans of ``lang``.

        A span has its language and its first and last character, counted from 0, the end excluded.
        """
        schema = f"id {docs.schema[id_col].dataType.simpleString()}, lang string, score double, spans array<struct<lang:string,start:int,end:int>>"
        return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(_labeller(self), schema)


def _labeller(model: LanguageModel) -> Callable[[Batches], Batches]:
    kind = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def label(batches: Batches) -> Batches:
        for batch in batches:
            letters = np.zeros((batch.num_rows, len(model.languages) or 1))
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for group in _groups(batch.column(1)) if model.languages else []:
                found = [(row, *words) for row, text in group if len((words := model.scored_words(text))[0])]
                paths = best_path([scores for *_, scores in found], SWITCH) if found else []
                for (row, starts, lengths, _), path in zip(found, paths, strict=True):
                    letters[row] = np.bincount(path, lengths, len(model.languages))
                    cuts = np.flatnonzero(np.diff(path, prepend=-1))
                    ends = (starts + lengths)[np.append(cuts[1:], len(path)) - 1]
                    spans[row] = [
                        {"lang": model.languages[lang], "start": start, "end": end}
                        for lang, start, end in zip(path[cuts], starts[cuts].tolist(), ends.tolist(), strict=True)
                    ]
            total, top = letters.sum(axis=1), letters.argmax(axis=1)
            langs = [model.languages[i] if n else "und" for i, n in zip(top, total, strict=True)]
            columns = [batch.column(0), pa.array(langs), pa.array(letters.max(axis=1) / np.maximum(total, 1)), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang", "score", "spans"])

    return label


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the trigrams and scripts of every text that has a language."""
    texts = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = texts.mapInArrow(_count, "lang string, kind int, slot bigint, count bigint")
    table = counts.groupBy("lang", "kind", "slot").agg(F.sum("count").alias("count")).toArrow().to_pydict()
    languages = sorted(set(table["lang"]))
    number = np.array([languages.index(x) for x in table["lang"]], np.int64)
    kind, slot, count = (np.array(table[k], np.int64) for k in ("kind", "slot", "count"))
    seen = np.full((1 << SLOT_BITS, len(languages)), 0.5)
    seen[slot[kind == 0], number[kind == 0]] += count[kind == 0]
    letters = np.zeros((len(SCRIPTS), len(languages)))
    letters[slot[kind == 1], number[kind == 1]] = count[kind == 1]
    used = letters >= MIN_SCRIPT_SHARE * letters.sum(axis=0)
    narrowed = np.where(used | ~used.any(axis=1, keepdims=True), 0, FOREIGN)
    return LanguageModel(languages, np.log(seen / seen.sum(axis=0)).astype(np.float32), narrowed.astype(np.float32))
