"""Exact duplicates by radix tries whose terminal nodes hold the owner of a text.

Texts are equal when they are the same byte for byte once white space (blank,
tab, line feed, vertical tab, form feed, carriage return) is deleted.  Of equal
texts, the row with the most code points in its original text stays, then the
one with the smallest id.

Each task first enters the texts that it reads into a trie of its own, so a
text that makes up a third of a table leaves a task once.  The strings then go
to partitions by length and content hash, where tries over full strings settle
the owners.  A trie beyond its memory budget gives up its largest subtree as
rows; those tallies are summed with the rest by the digest of the text, which
also carries the owner back to the documents.

Defined results: a null text counts as empty, and empty texts are equal.  A null
id comes last.  Rows that repeat an id count one by one in ``group_size`` and
share one verdict.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.radix import RadixTrie, Tally
from starhouse.session import checkpoint_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
TRIE_BYTES = 96 << 20

Batches = Iterator[pa.RecordBatch]


def without_spaces(text: Column) -> Column:
    """``text`` without white space; null as the empty string."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _settle(digest: bool, budget: int) -> Callable[[Batches], Batches]:
    """Enter rows (text, chars, id, first_rows, rows) into a trie and return its tallies as such rows.

    With ``digest``, the text leaves as its SHA-256 digest in hexadecimal digits.
    """

    def settle(batches: Batches) -> Batches:
        trie, schema = RadixTrie(budget), None

        def made(found: Iterator[tuple[bytes, Tally]]) -> Batches:
            rows, size = [], 0
            for text, tally in found:
                chars, _, key = tally.rank
                rows.append((hashlib.sha256(text).hexdigest() if digest else text, -chars, key, tally.first_rows, tally.rows))
                size += len(text)
                if size > 1 << 24 or len(rows) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema.names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema.names)

        for batch in batches:
            schema = batch.schema.set(0, pa.field("text", pa.string() if digest else pa.binary()))
            for text, chars, key, first_rows, rows in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                trie.insert(text, Tally((-chars, key is None, key), first_rows, rows))
            yield from made(trie.overflow())
        yield from made(trie.drain())

    return settle


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", budget: int = TRIE_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``(id, keep_id, group_size, first_rows, text_sha256)``.

    ``keep_id`` is the id of the row that stays and ``first_rows`` the number of
    rows that repeat it.  ``text_sha256`` is the digest of the text without white space.
    """
    checkpoint_dir(docs.sparkSession)
    key, text = F.col(id_col), without_spaces(F.col(text_col))
    kind = docs.schema[id_col].dataType.simpleString()
    one = F.lit(1).cast("long")
    rows = docs.select(
        text.cast("binary").alias("text"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("chars"),
        key.alias("id"),
        one.alias("first_rows"),
        one.alias("rows"),
    )
    tallies = f"chars long, id {kind}, first_rows long, rows long"
    local = rows.mapInArrow(_settle(False, budget), f"text binary, {tallies}")
    dealt = local.repartition(F.length("text"), F.xxhash64("text"))
    owners = dealt.mapInArrow(_settle(True, budget), f"text string, {tallies}")

    rank = F.struct(-F.col("chars"), F.col("id").isNull(), F.col("id").alias("id"))
    best = owners.groupBy(F.col("text").alias("text_sha256"), "chars", "id").agg(
        F.sum("first_rows").alias("first_rows"), F.sum("rows").alias("rows")
    )
    best = best.groupBy("text_sha256").agg(
        F.min(F.struct(rank.alias("rank"), "first_rows")).alias("first"), F.sum("rows").alias("group_size")
    )
    best = best.select(
        "text_sha256", F.col("first.rank.id").alias("keep_id"), F.col("first.first_rows").alias("first_rows"), "group_size"
    ).checkpoint()
    keyed = docs.select(key.alias("id"), F.sha2(text.cast("binary"), 256).alias("text_sha256"))
    return keyed.join(best, "text_sha256").select("id", "keep_id", "group_size", "first_rows", "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep one row of each group of equal texts, with all its columns.

    Rows without an id stay.
    """
    found = exact_duplicates(docs, id_col, text_col, **options)
    found = found.where("id != keep_id OR first_rows > 1").select(F.col("id").alias(id_col), (F.col("id") == F.col("keep_id")).alias("_kept"))
    found = found.distinct().checkpoint()
    kept = docs.join(found.where("NOT _kept").select(id_col), id_col, "left_anti").select(docs.columns)
    repeated = found.where("_kept").select(id_col)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col])
    return kept.join(repeated, id_col, "left_anti").unionByName(once)
