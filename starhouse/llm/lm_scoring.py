"""Score documents by the cross-entropy difference of two language models.

A target model learns from chosen documents, a background model from all others.  Tokens are the
bytes of the lower-case text, so both models share one vocabulary: the bytes that occur in
either corpus.  Both predict a byte from the four before it, smoothed with shorter contexts in the
same way.  The score of a document is the mean over its bytes of target loss minus
background loss, in nats; the lower, the more it resembles the target.

Counts are exact: five bytes fit into one integer, so no two n-grams share a count.

1. Documents are dealt into shares of some 32 MB.  Each share sends every n-gram that it holds once, with its counts.
2. The summed counts give the loss of each n-gram under both models.
3. Each share gets back the losses of its own n-grams, ahead of its documents, and scores these.

No task holds more than the distinct n-grams of a share, and a text passes in pieces.

Defined results: a null or empty text has no tokens, no losses and score 0.  Documents
without an id belong to the background.  Without a target, all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.words import BLOCK_BYTES, utf8
from starhouse.session import scratch_dir

ORDER = 5
#: Weight of the next shorter context, in observations.
PRIOR = 4.0
SHARE_BYTES = 1 << 25
#: Distinct n-grams that a task gathers before it merges them.
GATHERED = 1 << 22
#: Stands before a text; no byte of UTF-8 has this value.
START = np.uint64(0xFF)

TARGET, LOSS, TEXT = 0, 1, 2

Batches = Iterator[pa.RecordBatch]


def _packed(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each byte with the four before it, as one integer; texts begin at ``starts``."""
    grams = data.astype(np.uint64)
    for k in range(1, ORDER):
        earlier = np.full(len(data), START)
        earlier[k:] = data[:-k]
        edges = (starts[:, None] + np.arange(k)).ravel()
        earlier[edges[edges < len(data)]] = START
        grams |= earlier << np.uint64(8 * k)
    return grams.view(np.int64)


def _ngrams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield rows, where each begins, and the n-grams of these rows, a few megabytes at a time."""
    data, offsets = utf8(column)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + BLOCK_BYTES, "right")) - 1)
        first, end = int(offsets[lo]), int(offsets[hi])
        filled = np.flatnonzero(np.diff(offsets[lo : hi + 1]))
        starts = offsets[lo + filled] - first
        for at in range(first, end, BLOCK_BYTES):
            before = min(at - first, ORDER - 1)
            piece = data[at - before : min(at + BLOCK_BYTES, end)]
            grams = _packed(piece, starts if at == first else starts[:0])
            yield lo + filled, starts, grams[before:]
        lo = hi


def _merged(found: list[np.ndarray]) -> np.ndarray:
    """Sum rows (n-gram, target count, background count) by n-gram."""
    rows = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    rows = rows[:, np.argsort(rows[0], kind="stable")]
    first = np.flatnonzero(np.diff(rows[0], prepend=-1))
    return np.stack([rows[0, first], *(np.add.reduceat(x, first) if len(first) else x for x in rows[1:])])


def _count(batches: Batches) -> Batches:
    """Map a share's rows (share, kind, id, text), target ids first, to (share, gram, target, background)."""
    share, chosen, found, gathered = 0, set(), [], 0
    for batch in batches:
        share = batch.column(0)[0].as_py() if batch.num_rows else share
        is_text = pc.equal(batch.column(1), TEXT)
        chosen.update(batch.column(2).filter(pc.invert(is_text)).to_pylist())
        texts = batch.filter(is_text)
        target = pa.array([i in chosen for i in texts.column(2).to_pylist()], pa.bool_())
        for kind, rows in enumerate((target, pc.invert(target))):
            for _, _, grams in _ngrams(texts.column(3).filter(rows)):
                distinct, n = np.unique(grams, return_counts=True)
                found.append(np.stack([distinct, *(n if k == kind else np.zeros_like(n) for k in (0, 1))]))
                gathered += len(distinct)
                if gathered > GATHERED:
                    found = [_merged(found)]
                    gathered = len(found[0][0]) // 2
    total = _merged(found)
    for lo in range(0, total.shape[1], 1 << 16):
        part = total[:, lo : lo + (1 << 16)]
        columns = [pa.array(np.full(part.shape[1], share, np.int32)), *map(pa.array, part)]
        yield pa.RecordBatch.from_arrays(columns, ["share", "gram", "target", "background"])


def _score(batches: Batches) -> Batches:
    """Map a share's rows (kind, id, text, gram, target, background), losses first, to the scored texts."""
    gathered, known, losses = [], np.zeros(0, np.int64), np.zeros((2, 0))
    for batch in batches:
        is_text = pc.equal(batch.column(0), TEXT)
        rows, texts = batch.filter(pc.invert(is_text)), batch.filter(is_text)
        if rows.num_rows:
            gathered.append([rows.column(k).to_numpy() for k in (3, 4, 5)])
        if not texts.num_rows:
            continue
        if gathered:
            known, *both = (np.concatenate(x) for x in zip(*gathered, strict=True))
            order = np.argsort(known)
            known, losses, gathered = known[order], np.stack(both)[:, order], []
        totals = np.zeros((3, texts.num_rows))
        for at, starts, grams in _ngrams(texts.column(2)):
            place = np.searchsorted(known, grams)
            totals[0, at] += np.diff(starts, append=len(grams))
            for k in (0, 1):
                totals[k + 1, at] += np.add.reduceat(losses[k][place], starts, dtype=np.float64)
        columns = [texts.column(1), pa.array(totals[0].astype(np.int64)), *(pa.array(x / np.maximum(totals[0], 1)) for x in totals[1:])]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "target_loss", "background_loss"])


def _last(gram: Column, length: int) -> Column:
    """The last ``length`` bytes of an n-gram."""
    return gram.bitwiseAND(F.lit((1 << 8 * length) - 1))


def ngram_losses(counts: DataFrame) -> DataFrame:
    """Loss of the last byte of every n-gram under both models: ``(gram, target, background)``.

    ``counts`` has one row ``(gram, target, background)`` for each n-gram of the full length.
    """
    levels = [counts]
    for length in range(ORDER - 1, 0, -1):
        shorter = levels[0].groupBy(_last(F.col("gram"), length).alias("gram"))
        levels.insert(0, shorter.agg(F.sum("target").alias("target"), F.sum("background").alias("background")))

    # all single bytes have the same empty context, so its window counts the vocabulary
    context = Window.partitionBy(F.shiftright("gram", 8))
    uniform = 1 / F.count("*").over(context)
    model = None
    for length, level in enumerate(levels):
        totals = [F.sum(c).over(context).alias(f"{c}_context") for c in ("target", "background")]
        if model is None:
            rows = level.select("*", *totals, uniform.alias("p"), uniform.alias("q")).withColumn("has_target", F.col("target_context") > 0)
        else:
            rows = level.select("*", *totals, _last(F.col("gram"), length).alias("shorter")).join(model.withColumnRenamed("gram", "shorter"), "shorter")
        p, q = ((F.col(c) + PRIOR * F.col(x)) / (F.col(f"{c}_context") + PRIOR) for c, x in (("target", "p"), ("background", "q")))
        model = rows.select("gram", p.alias("p"), q.alias("q"), "has_target")
    target = F.when(F.col("has_target"), F.col("p")).otherwise(F.col("q"))
    return model.select("gram", (-F.ln(target)).alias("target"), (-F.ln("q")).alias("background"))


def _share(number: Column, shares: int) -> Column:
    return F.pmod(number, F.lit(shares)).cast("int").alias("share")


def cross_entropy_difference(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(id, n_tokens, target_loss, background_loss, score)`` for every row.

    ``target_ids`` has the ids of the target documents in its column ``id_col``.
    """
    spark, id_type = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = -(-size // SHARE_BYTES) or 1
    texts = texts.select(_share(F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id")), shares), F.lit(TEXT).alias("kind"), "id", "text")
    chosen = target_ids.select(F.col(id_col).cast(id_type).alias("id")).where("id IS NOT NULL").distinct()
    chosen = chosen.select(_share(F.xxhash64("id"), shares), F.lit(TARGET).alias("kind"), "id", F.lit(None).cast("string").alias("text"))

    dealt = chosen.union(texts).repartitionById(shares, "share").sortWithinPartitions("kind")
    path = scratch_dir(spark, "ngrams")
    dealt.mapInArrow(_count, "share int, gram long, target long, background long").write.parquet(path)
    found = spark.read.parquet(path)
    losses = ngram_losses(found.groupBy("gram").agg(F.sum("target").alias("target"), F.sum("background").alias("background")))

    own = found.select("share", "gram").join(losses, "gram").withColumn("kind", F.lit(LOSS))
    rows = own.unionByName(texts, allowMissingColumns=True).repartitionById(shares, "share").sortWithinPartitions("kind")
    schema = f"id {id_type}, n_tokens long, target_loss double, background_loss double"
    scored = rows.select("kind", "id", "text", "gram", "target", "background").mapInArrow(_score, schema)
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))
