"""Find passages of benchmark items in documents, exact or edited.

1. Every word trigram of an item is a seed.  One that more than 32 items share says little and would
   join too much, so it is lengthened to six words, and to twelve if these are as common.  An edited
   copy is found if any seed of the item is left in it.
2. Seeds join the passages round their occurrences to the items.  A passage reaches as far as
   the longest item with that seed.
3. A local alignment of the words (Smith-Waterman; a match gives 2, a changed,
   added or missing word costs 1) scores each passage against its item.  The score
   is the share of what the whole item would reach against itself.  Passages that hold too few
   words of the item to reach the least score are not aligned.  A passage that matches fifty words
   counts whatever its share of a long item.

Words are runs of letters and digits in lower case; in scripts without blanks, such as Chinese or
Thai, each character is a word.  Tasks pick out trigrams with
a bit map of 8 MB, whatever the number of items; exact joins settle the rest.

Defined results: null and empty texts match nothing, and neither do items of
fewer than three words.  A repeated document or item is found once.  Documents
without an id are not searched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.words import PLAIN, hashed_words, mixed, shingles, utf8
from starhouse.session import checkpoint_dir

SIZE = 3
FILTER_BITS = 26
#: Leading bits of a seed that name its reach.
REACH_BITS = 20
#: A seed of more items than this is lengthened, twice at most.
COMMON_ITEMS = 32
LENGTHENED = 2
MATCH, EDIT = 2, 1
#: Matching words that count in an item of any length.
LONG_RUN = 50
#: A character that is a word of its own, or a sign beyond ASCII and Latin letters that stands between words.
APART = regex.compile(
    r"(?![\x00-\x7F\u00C0-\u024F])(?:([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])|[^\p{L}\p{M}\p{N}])"
)

Batches = Iterator[pa.RecordBatch]


def _spaced(column: pa.Array) -> pa.Array:
    """The texts with ASCII characters between their words; most hold only ASCII and Latin letters and stay as they are."""
    data, offsets = utf8(column)
    # first bytes of the characters U+0080 to U+00BF and of those from U+0280 on; U+0240 to U+027F begin with 0xC9
    others = np.flatnonzero((data == 0xC2) | (data > 0xC9))
    rows = np.flatnonzero(np.diff(np.searchsorted(others, offsets)))
    if not len(rows):
        return column
    texts = column.to_pylist()
    for i in rows:
        texts[i] = APART.sub(r" \1 ", texts[i])
    return pa.array(texts, pa.large_string())


def _trigrams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the row, the words and the trigrams of each text with three words or more."""
    for lo, hi, words, bounds in hashed_words(_spaced(column), PLAIN):
        grams, at = shingles(words, bounds, SIZE)
        for i in range(hi - lo):
            if bounds[i + 1] - bounds[i] >= SIZE:
                yield lo + i, words[bounds[i] : bounds[i + 1]].view(np.int64), grams[at[i] : at[i + 1]].view(np.int64)


def _lengthened(grams: np.ndarray, common: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the seeds of a text, given its trigrams and a bit map of common seeds for each length.

    A common seed too near the end to grow is left out: the one before it covers its words.
    """
    values, kept = grams.copy(), np.ones(len(grams), bool)
    at, level, step = np.arange(len(grams)), grams, SIZE
    for bits in common:
        at = at[_hits(level[at], bits)]
        if not len(at):
            break
        fits = at + step < len(level)
        kept[at[~fits]] = False
        at = at[fits]
        level = mixed(level[:-step].view(np.uint64) * np.uint64(3) + level[step:].view(np.uint64)).view(np.int64)
        values[at] = level[at]
        step *= 2
    places = np.flatnonzero(kept)
    return places, values[places]


def _item_rows(common: list[Broadcast]) -> Callable[[Batches], Batches]:
    """Map (item, text) to (item, words, grams), the distinct seeds of each item."""

    def rows(batches: Batches) -> Batches:
        for batch in batches:
            found = list(_trigrams(batch.column(1)))
            kept = pa.array([i for i, _, _ in found], pa.int64())
            seeds = [np.unique(_lengthened(grams, [c.value for c in common])[1]) for _, _, grams in found]
            lists = [pa.array(x, pa.list_(pa.int64())) for x in ([words for _, words, _ in found], seeds)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(kept), *lists], ["item", "words", "grams"])

    return rows


def _bit_map(grams: DataFrame) -> Broadcast:
    """A bit for each value of the leading bits of the seeds, sent to all tasks."""
    slot = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    rows = grams.select(F.shiftright(slot, 15).alias("part"), slot.bitwiseAND(F.lit((1 << 15) - 1)).alias("bit"))
    bits = np.zeros((1 << (FILTER_BITS - 15), 1 << 12), np.uint8)
    for part, packed in rows.groupBy("part").agg(F.bitmap_construct_agg("bit")).collect():
        bits[part] = np.frombuffer(packed, np.uint8)
    return grams.sparkSession.sparkContext.broadcast(bits.ravel())


def _hits(grams: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Positions of the seeds whose bit is set."""
    slot = grams.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return np.flatnonzero((bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1)


def _reaches(seeds: DataFrame) -> Broadcast:
    """For each value of the leading bits of a seed, the words of the longest item that has it."""
    slot = F.shiftrightunsigned("gram", 64 - REACH_BITS).alias("slot")
    rows = seeds.groupBy(slot).agg(F.max("length").alias("length")).toArrow()
    reach = np.zeros(1 << REACH_BITS, np.int32)
    reach[rows.column("slot").to_numpy()] = rows.column("length").to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(reach)


def _passage_finder(known: Broadcast, reaches: Broadcast, common: list[Broadcast]) -> Callable[[Batches], Batches]:
    """Map (id, text) to the passages round the seeds of items: (id, start, passage, grams)."""

    def find(batches: Batches) -> Batches:
        longer = [c.value for c in common]
        for batch in batches:
            rows, starts, passages, seeds = [], [], [], []
            for row, words, grams in _trigrams(batch.column(1)):
                places, values = _lengthened(grams, longer) if longer else (None, grams)
                hits = _hits(values, known.value)
                if not len(hits):
                    continue
                values = values[hits]
                at = hits if places is None else places[hits]
                reach = reaches.value[values.view(np.uint64) >> np.uint64(64 - REACH_BITS)]
                # hits farther apart than both reach belong to different copies
                cuts = np.flatnonzero(np.diff(at) > np.maximum(reach[1:], reach[:-1])) + 1
                for lo, hi in zip([0, *cuts], [*cuts, len(at)], strict=True):
                    rows.append(row)
                    starts.append(max(int((at[lo:hi] - reach[lo:hi]).min()), 0))
                    passages.append(words[starts[-1] : int((at[lo:hi] + reach[lo:hi]).max()) + SIZE])
                    seeds.append(np.unique(values[lo:hi]))
            ids = batch.column(0).take(pa.array(rows, pa.int64()))
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (passages, seeds)]
            yield pa.RecordBatch.from_arrays([ids, pa.array(starts, pa.int64()), *lists], ["id", "start", "passage", "grams"])

    return find


def alignment_score(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of two word sequences, as a share of the item's score against itself."""
    along = EDIT * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        step = np.maximum(row - EDIT, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, MATCH, -EDIT))
        row = np.maximum.accumulate(step + along) - along
        best = max(best, int(row.max()))
    return best / (MATCH * len(item))


def _aligner(min_score: float) -> Callable[[Batches], Batches]:
    """Map (id, item, words, passage) to (id, item, score) where the score reaches ``min_score`` or the match is long."""

    def align(batches: Batches) -> Batches:
        for batch in batches:
            rows, scores = [], []
            for i, (a, b) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
                item, passage = a.values.to_numpy(), b.values.to_numpy()
                least = min(min_score, LONG_RUN / len(item))
                # each word of the item matches once at most
                if np.isin(item, passage).sum() >= least * len(item) and (score := alignment_score(item, passage)) >= least:
                    rows.append(i)
                    scores.append(score)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(scores, pa.float64())], ["id", "item", "score"])

    return align


def contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``(id, item, score)`` for every document and item whose best passage reaches ``min_score`` or matches fifty words."""
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    doc_kind, item_kind = docs.schema[id_col].dataType.simpleString(), items.schema[item_col].dataType.simpleString()
    known = items.select(F.col(item_col).alias("item"), F.lower(item_text_col).alias("text")).where("item IS NOT NULL")
    schema, texts_of_items, common = f"item {item_kind}, words array<bigint>, grams array<bigint>", known, []
    while True:
        known = texts_of_items.mapInArrow(_item_rows(common), schema).checkpoint()
        seeds = known.select("item", F.size("words").alias("length"), F.explode("grams").alias("gram")).distinct().checkpoint()
        if len(common) == LENGTHENED:
            break
        # an item too short for the longer form keeps its seeds
        shared = seeds.groupBy("gram").agg(F.count(F.lit(1)).alias("items"), F.min("length").alias("shortest"))
        shared = shared.where((F.col("items") > COMMON_ITEMS) & (F.col("shortest") >= (2 * SIZE << len(common)))).select("gram").checkpoint()
        if shared.isEmpty():
            break
        common.append(_bit_map(shared))

    finder = _passage_finder(_bit_map(seeds), _reaches(seeds), common)
    passages = texts.mapInArrow(finder, f"id {doc_kind}, start bigint, passage array<bigint>, grams array<bigint>").checkpoint()
    pairs = passages.select("id", "start", F.explode("grams").alias("gram")).join(seeds.select("item", "gram"), "gram").select("id", "start", "item").distinct()
    aligned = pairs.join(passages.select("id", "start", "passage"), ["id", "start"]).join(known.select("item", "words"), "item")
    scores = aligned.select("id", "item", "words", "passage").mapInArrow(_aligner(min_score), f"id {doc_kind}, item {item_kind}, score double")
    return scores.groupBy("id", "item").agg(F.max("score").alias("score"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep the documents that hold no passage of an item, with all their columns."""
    found = contaminated(docs, items, id_col, text_col, **options)
    return docs.join(found.select(F.col("id").alias(id_col)).distinct(), id_col, "left_anti").select(docs.columns)
