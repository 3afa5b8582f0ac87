"""Store the token ids of documents in order, in compressed and checksummed blocks.

Documents are range-partitioned by id, so the files follow each other in ascending order.
A row of the Parquet folder holds whole documents with ``BLOCK_IDS`` ids or more: its part, its
number there, the ids and lengths of its documents, and one or several blocks that ``coder``
makes.  A long document runs on over many blocks, so none has more than twice ``BLOCK_IDS`` ids.
Any row can be read on its own.

Each document ends with ``end_id``.  A null or empty text is that id alone.  Documents
without an id come first, and rows that repeat an id follow each other.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starhouse.llm.coder import decode_blocks, encode_blocks
from starhouse.llm.word_ids import encoder

BLOCK_IDS = 1 << 20
#: Bytes of text that a task encodes at once.
CALL = 1 << 21

Batches = Iterator[pa.RecordBatch]


def _calls(batches: Batches) -> Batches:
    """The rows in batches of about ``CALL`` bytes of text, or of one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy().astype(np.int64)
        call = np.cumsum(sizes) // CALL
        cuts = [0, *(np.flatnonzero(np.diff(call)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(lo, hi - lo) for lo, hi in itertools.pairwise(cuts) if hi > lo)


def _documents(definition: str, end_id: int, batches: Batches) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """(part, doc_ids, lengths, ids) of whole documents with ``BLOCK_IDS`` ids or more together; the last may have fewer."""
    keys, lengths, ids, size, part = [], [], [], 0, 0
    for rows in _calls(batches):
        part = rows.column(0)[0].as_py()
        found, counts = encoder(definition).encode(rows.column(2))
        found, counts = np.insert(found, np.cumsum(counts), end_id), counts + 1
        ends, lo = np.cumsum(counts), 0
        while lo < len(counts):
            begin = ends[lo] - counts[lo]
            hi = min(int(np.searchsorted(ends, begin + BLOCK_IDS - size)) + 1, len(counts))
            keys.append(rows.column(1).slice(lo, hi - lo))
            lengths.append(counts[lo:hi])
            ids.append(found[begin : ends[hi - 1]])
            size, lo = size + len(ids[-1]), hi
            if size >= BLOCK_IDS:
                yield part, pa.concat_arrays(keys), np.concatenate(lengths), np.concatenate(ids)
                keys, lengths, ids, size = [], [], [], 0
    if ids:
        yield part, pa.concat_arrays(keys), np.concatenate(lengths), np.concatenate(ids)


def _list(values: pa.Array) -> pa.Array:
    """A column whose only row is the list of ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _writer(definition: str, end_id: int) -> Callable[[Batches], Batches]:
    """Map sorted (part, doc_id, text) to rows (part, block, doc_ids, lengths, data)."""

    def write(batches: Batches) -> Batches:
        for number, (part, keys, lengths, ids) in enumerate(_documents(definition, end_id, batches)):
            data = encode_blocks(np.array_split(ids, -(-len(ids) // (2 * BLOCK_IDS))))
            place = [pa.array([part], pa.int32()), pa.array([number], pa.int32())]
            held = [_list(x) for x in (keys, pa.array(lengths, pa.int64()), pa.array(data, pa.binary()))]
            yield pa.RecordBatch.from_arrays(place + held, ["part", "block", "doc_ids", "lengths", "data"])
        # the process waits for other tasks, and would keep this room
        pa.default_memory_pool().release_unused()

    return write


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text with the tokenizer of ``definition`` (its JSON text) and write the blocks to ``path``."""
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    rows = rows.select(F.spark_partition_id().alias("part"), "id", "text")
    schema = f"part int, block int, doc_ids array<{kind}>, lengths array<long>, data array<binary>"
    rows.mapInArrow(_writer(definition, end_id), schema).write.parquet(path)


def _read(batches: Batches) -> Batches:
    """Map rows (start, doc_ids, lengths, data) to their documents: (id, start, ids)."""
    for batch in batches:
        for start, keys, lengths, data in zip(*batch.columns, strict=True):
            ids = np.concatenate(decode_blocks(data.as_py()))
            bounds = np.append(0, np.cumsum(lengths.values))
            held = pa.ListArray.from_arrays(bounds.astype(np.int32), ids.astype(np.int32))
            yield pa.RecordBatch.from_arrays([keys.values, pa.array(bounds[:-1] + start.as_py()), held], ["id", "start", "ids"])
    pa.default_memory_pool().release_unused()


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(id, start, ids)``: the ids of each document and the number of ids before it in all files."""
    blocks = spark.read.parquet(path)
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    # parts follow each other, and the blocks of a part too: two short sums give the place of every block
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).orderBy("part").collect()
    offsets = np.cumsum([0, *(p["size"] for p in parts)]).tolist()
    first = spark.createDataFrame([(p["part"], o) for p, o in zip(parts, offsets, strict=False)], "part int, first long")
    at = F.sum("size").over(Window.partitionBy("part").orderBy("block")) - F.col("size") + F.col("first")
    starts = sizes.join(F.broadcast(first), "part").select("part", "block", at.alias("start"))
    # a start is sent for every million ids, which leaves the blocks where they are read
    placed = blocks.join(F.broadcast(starts), ["part", "block"]).select("start", "doc_ids", "lengths", "data")
    return placed.mapInArrow(_read, f"id {kind}, start long, ids array<int>")


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of ids as little-endian 32-bit integers."""
    return pa.array([zlib.crc32(x.values.to_numpy().astype("<u4").tobytes()) for x in ids], pa.int64())
