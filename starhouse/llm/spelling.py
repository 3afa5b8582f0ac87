"""Group spelling variants: rare words that are one edit away from a much more frequent one.

Two words are near if one inserted, deleted or replaced character turns one into the other.  They are found
by asymmetric chunks, without comparing all words:

* the shorter word of a pair (or either, if they are equally long) is cut into two disjoint chunks, its halves.
  One edit leaves one of them unharmed;
* the other word contributes the pieces that stand where such a chunk can lie, shifted by one place at most;
* the half with the edit is cut once more in the same way, and its unharmed part must agree too, so a common
  beginning such as ``inter`` does not bring all its words together;
* the words that meet are compared, and only pairs with one edit stay.

A word's form is its near word that is most frequent, if that is ``ratio`` times as frequent as the word
itself.  Frequencies rise along forms, so following them ends at a root, and chains are short.

Words are runs of Latin letters up to U+00FF, with A-Z as a-z.  Counts cover all texts; each task adds up its own first.

Defined results: null and empty texts have no words.  Without words that are long and frequent enough the result is empty.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.session import scratch_dir

SMALL_LETTERS = bytes(range(256)).lower()
NO_LETTER = re.compile("[^a-zÀ-ÿ]")
PART = 1 << 20
#: Different words that a task adds up before it hands them on.
HELD = 1 << 18

Batches = Iterator[pa.RecordBatch]


def _parts(text: str) -> Iterator[str]:
    """The text with A-Z as a-z, cut between words near every million characters."""
    text, lo = text.encode().translate(SMALL_LETTERS).decode(), 0
    while lo < len(text):
        gap = NO_LETTER.search(text, lo + PART)
        hi = gap.start() if gap else len(text)
        yield text[lo:hi]
        lo = hi


def count_words(texts: DataFrame, min_length: int, text_col: str = "text") -> DataFrame:
    """Return ``(word, n)`` for every word of at least ``min_length`` characters."""
    words = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}")

    def count(batches: Batches) -> Batches:
        held = Counter()

        def added_up() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                for part in _parts(text.as_py() or ""):
                    held.update(words.findall(part))
                if len(held) > HELD:
                    yield added_up()
                    held.clear()
        yield added_up()

    found = texts.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _unharmed(word: Column, length: Column) -> list[Column]:
    """What stays of ``word`` if the edit lies in each quarter of a word of ``length`` characters.

    Each is the unharmed half together with the unharmed part of the other half.  What stands
    behind the edit is taken from the end, so it may be shifted by one place.
    """
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    return [
        F.struct(
            length.cast("int").alias("length"),
            F.lit(quarter).alias("quarter"),
            F.concat(F.left(word, cuts[quarter].cast("int")), F.right(word, (length - cuts[quarter + 1]).cast("int"))).alias("rest"),
        )
        for quarter in range(4)
    ]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that one edit tells apart: ``(word, other, n, other_n)``, each pair both ways round."""
    length = F.length("word")
    chunks = words.select(F.explode(F.array(*_unharmed(F.col("word"), length))).alias("key"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    grams = F.array(*_unharmed(F.col("word"), length), *_unharmed(F.col("word"), length - 1))
    pieces = words.select(F.explode(grams).alias("key"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    longer = F.length("a") < F.length("b")
    met = chunks.join(pieces, "key").where((longer | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
    pairs = met.select("a", "a_n", "b", "b_n").distinct()
    both = F.array(*[F.struct(F.col(x).alias("word"), F.col(f"{x}_n").alias("n"), F.col(y).alias("other"), F.col(f"{y}_n").alias("other_n")) for x, y in ("ab", "ba")])
    return pairs.select(F.inline(both))


def follow_forms(forms: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for rows ``(word, form)``: the last word that following the forms reaches.

    Each step doubles how far every word has looked ahead.
    """
    spark = forms.sparkSession
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        path = scratch_dir(spark, "roots")
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots.join(ahead, "root", "left").write.parquet(path)
        stepped = spark.read.parquet(path)
        roots = stepped.select("word", F.coalesce("next", "root").alias("root"))
        if stepped.where("next IS NOT NULL").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for every word with the given length and number of uses.

    ``form`` is null for words without a near word that is ``ratio`` times as frequent; of equally frequent ones the
    first in code-point order counts.  ``root`` is the word itself if it has no form.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    spark = docs.sparkSession
    path = scratch_dir(spark, "words")
    count_words(docs, min_length, text_col).where(F.col("n") >= min_count).write.parquet(path)
    words = spark.read.parquet(path)
    best = F.min(F.struct((-F.col("other_n")).alias("falling"), F.col("other")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = -F.col("best.falling") >= ratio * F.col("n")
    path = scratch_dir(spark, "near-words")
    words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.other")).alias("form"),
        F.when(common, -F.col("best.falling")).alias("form_n"),
    ).write.parquet(path)
    found = spark.read.parquet(path)
    roots = follow_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
