"""Draw the documents that resemble a target corpus, by importance resampling.

Every run of one or more consecutive words is a feature, hashed to a bucket.  The logarithm of a bucket's
share in the target over its share in the documents is the gain of its features, and the weight of a document
is the sum of their gains.  Adding Gumbel noise, fixed by a seed and the document's id, and taking the
highest scores draws without replacement with probabilities in proportion to the exponential of the weights.

Words come from the bytes of the text: one table of 256 bytes lowers A-Z and blanks every ASCII character
that is no letter or digit, and the blanks split what is left, so other scripts stay whole.  The CRC-32 of a
run is the seed for the run that is a word longer.  Only one number per bucket leaves a task.

Defined results: a null or empty text has no features and weight 0.  Every row gives one row, and rows with one
id are drawn on their own.  A null id counts as an empty one.  Without documents nothing is drawn.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import islice
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.operators.keys import add_dense_id
from starhouse.session import scratch_dir

#: Lowers A-Z, keeps digits, a-z and every byte of other characters, and blanks the rest.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
PART = 1 << 20

Batches = Iterator[pa.RecordBatch]


def word_lists(text: str) -> Iterator[list[bytes]]:
    """The words of a text in order, about a million bytes at a time."""
    blanked, lo = text.encode().translate(WORD_BYTES), 0
    while lo < len(blanked):
        hi = blanked.find(b" ", lo + PART)
        hi = len(blanked) if hi < 0 else hi
        yield blanked[lo:hi].split()
        lo = hi


def feature_buckets(text: str, longest: int, buckets: int) -> tuple[Counter, int]:
    """How often the runs of up to ``longest`` words fall into each bucket, and the number of words."""
    counts, n_words, before = Counter(), 0, []
    for found in word_lists(text):
        n_words += len(found)
        words = before + found
        runs = map(crc32, words)
        for size in range(1, longest + 1):
            if size > 1:
                runs = map(crc32, (b" " + word for word in islice(words, size - 1, None)), runs)
            runs = list(runs) if size < longest else runs
            # runs that end before the new words are counted already
            counts.update(run % buckets for run in islice(runs, max(len(before) - size + 1, 0), None))
        before = words[1 - longest :] if longest > 1 else []
    return counts, n_words


def _bucket_counter(longest: int, buckets: int) -> Callable[[Batches], Batches]:
    def count(batches: Batches) -> Batches:
        total = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(feature_buckets(text.as_py() or "", longest, buckets)[0])
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int64()), pa.array(total.values(), pa.int64())], ["bucket", "n"])

    return count


def bucket_counts(texts: DataFrame, text_col: str, longest: int, buckets: int) -> dict[int, int]:
    """How many features of a whole corpus fall into each bucket."""
    found = texts.select(F.col(text_col).alias("text")).mapInArrow(_bucket_counter(longest, buckets), "bucket long, n long")
    return dict(map(tuple, found.groupBy("bucket").agg(F.sum("n")).collect()))


def bucket_gains(source: dict[int, int], target: dict[int, int], buckets: int) -> list[int]:
    """For each bucket, a thousand times the log-ratio of its smoothed shares in target and source, rounded down."""
    s_all, t_all = (float(sum(x.values()) + buckets) for x in (source, target))
    return [
        math.floor(1000 * math.log((target.get(b, 0) + 1) * s_all / ((source.get(b, 0) + 1) * t_all))) for b in range(buckets)
    ]


def gumbel_noise(seed: int, doc_id: str) -> int:
    """A thousand times a standard Gumbel value that is fixed by the seed and the id, rounded down."""
    drawn = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def _scorer(gains: list[int], longest: int, seed: int) -> Callable[[Batches], Batches]:
    def score(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(1), batch.column(2), strict=True):
                counts, n_words = feature_buckets(text.as_py() or "", longest, len(gains))
                weight = sum(gains[b] * n for b, n in counts.items())
                rows.append((n_words, counts.total(), weight, weight + gumbel_noise(seed, doc_id.as_py() or "")))
            columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_words", "n_features", "weight", "score"])

    return score


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    longest: int = 1,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents that have at least ``min_words`` words.

    Returns ``(id, n_features, weight, score, rank)`` for every row.  ``rank`` numbers the drawn ones from 1, by
    falling score and then rising id, and is null for all others.
    """
    spark = docs.sparkSession
    source = bucket_counts(docs, text_col, longest, buckets)
    gains = bucket_gains(source, bucket_counts(target, target_text_col, longest, buckets), buckets)
    rows = docs.select(F.col(id_col).alias("id"), F.col(id_col).cast("string").alias("name"), F.col(text_col).alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, n_words long, n_features long, weight long, score long"
    path = scratch_dir(spark, "importance")
    rows.mapInArrow(_scorer(gains, longest, seed), schema).write.parquet(path)
    scored = spark.read.parquet(path)
    enough: Column = F.col("n_words") >= min_words
    drawn = scored.where(enough).count() * percent // 100
    order = scored.withColumns({"others": ~enough, "falling": -F.col("score")})
    ranked = add_dense_id(order, ["others", "falling", "id", "n_features", "weight"], "place")
    rank = F.when(enough & (F.col("place") <= drawn), F.col("place")).alias("rank")
    return ranked.select("id", "n_features", "weight", "score", rank)
