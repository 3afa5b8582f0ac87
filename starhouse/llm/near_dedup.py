"""Near-duplicate texts by a chosen-path similarity join.

Two texts are linked when their sets of word shingles overlap by at least
``percent`` of the union.  The join works in these steps:

1. Every text gets its set size, a digest of the set and one minwise token for
   each hash function.  Texts with equal sets form one
   class from here on, so a text copied a billion times is compared once.
2. Each tree puts classes with the same minwise tokens for two hash functions into
   one node.
3. Nodes with at most ``leaf_size`` classes are compared exhaustively, by the
   share of tokens whose last bytes agree, with a margin of four standard deviations.
   Larger nodes are dealt into blocks, and each block also gets the node's centre: the
   member that agrees best with the most frequent tokens.
4. Candidates that hang together are compared on their full sets, which are
   made anew from the texts, and only confirmed links count.
5. In larger nodes, most members of a group of copies now hang together.  Nodes whose members all do are
   finished.  Where up to ``SIDE`` members stand apart from the rest, these are compared with all others.
   Nodes with more, such as texts that only share a common passage, branch: tokens that the node
   selects deal its members to children, each to 1.25 on average, and the same holds for the children.
   Step 4 follows for all candidates.

A pair of similarity 0.8 shares one child on average, so its chance to stay together falls only slowly with the
depth, while texts that share a passage part quickly.  Pairs that an earlier tree compared are not compared again.

A tree puts a pair of similarity s into one node with probability s^2, whatever the
size of its group; 12 trees separate a pair at 0.8 fewer than once in 100,000 times if its nodes
need not branch, and the margin of step 3 rejects fewer than one in 10,000.

Defined results: a null or empty text, or one of white space only, has no
shingles and is linked with nothing.  A text with fewer words than a shingle
has its whole word sequence as one.  Rows that repeat an id count as one
document.  A row whose id is null is linked with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starhouse.llm.words import hashed_words, seeds, shingles
from starhouse.operators.graph import connected_components
from starhouse.session import checkpoint_dir, free_unused_files, scratch_dir

#: Members of a cluster that one task compares; larger clusters are compared node by node.
CLUSTER_SIZE = 200
#: Hash functions whose tokens lead to the node of a tree.
STEPS = 2
#: Members on each side of a comparison between blocks of a crowded node; with more members apart, a node branches.
SIDE = 1000
#: Levels after which nodes that branching does not shrink are compared whole.
DEEPEST = 12

Batches = Iterator[pa.RecordBatch]


def _sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for lo, hi, hashes, bounds in hashed_words(column):
        made, at = shingles(hashes, bounds, words)
        for i in range(hi - lo):
            yield np.unique(made[at[i] : at[i + 1]])


def _sketcher(words: int, functions: int, kept: int) -> Callable[[Batches], Batches]:
    """Map (id, text) to (id, n_shingles, set_key, tokens, marks); a mark is the last byte of a token.

    Of the tokens, the first ``kept`` are returned.
    """

    def sketch(batches: Batches) -> Batches:
        flip, factor = (seeds(functions, k).astype(np.uint32) for k in (2, 3))
        for batch in batches:
            sizes, keys, tokens, waiting = [], [], [], []

            def flush(tokens: list = tokens, waiting: list = waiting) -> None:
                """Take the smallest value of every hash function for the waiting sets."""
                full = [x for x in waiting if len(x)]
                out = np.zeros((len(waiting), functions), np.uint32)
                if full:
                    low = np.concatenate(full)
                    low = (low ^ (low >> np.uint64(32))).astype(np.uint32)
                    at = np.cumsum([0, *map(len, full[:-1])])
                    best = [np.minimum.reduceat((low ^ x) * a, at) for x, a in zip(flip, factor | np.uint32(1), strict=True)]
                    out[[i for i, x in enumerate(waiting) if len(x)]] = np.array(best).T
                tokens.append(out)
                waiting.clear()

            for found in _sets(batch.column(1), words):
                sizes.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                waiting.append(found)
                if sum(sizes[-len(waiting) :]) > 200_000:
                    flush()
            flush()
            made = np.concatenate(tokens)
            flat, marks = made[:, :kept].copy().view(np.int32).ravel(), [row.tobytes() for row in made.astype(np.uint8)]
            lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, kept, dtype=np.int32), flat)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists, pa.array(marks, pa.binary())],
                ["id", "n_shingles", "set_key", "tokens", "marks"],
            )

    return sketch


def _groups(batches: Batches) -> Iterator[tuple[int, pa.Table]]:
    """Runs of rows with one value in the first column, over batches sorted by it."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
        for lo, hi in zip(cuts, cuts[1:], strict=False):
            part = batch.slice(lo, hi - lo)
            if rest and rest[0].column(0)[0].as_py() != keys[lo]:
                yield rest[0].column(0)[0].as_py(), pa.Table.from_batches(rest)
                rest = []
            rest.append(part)
    if rest:
        yield rest[0].column(0)[0].as_py(), pa.Table.from_batches(rest)


def _matrix(marks: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The marks of each row, one column for each hash function."""
    return np.frombuffer(b"".join(marks.to_pylist()), np.uint8).reshape(len(marks), -1)


def _first_in_component(close: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the smallest row that it is connected with."""
    label = np.arange(len(close))
    while True:
        spread = np.where(close, label, len(close)).min(axis=1)
        if (spread == label).all():
            return label
        label = spread


def _star_rows(rows: Iterator[tuple[int, np.ndarray, np.ndarray]], id_type: pa.DataType) -> Batches:
    """Turn (cell, ids, label) into rows (cell, id, hub) for the members of components of two and more."""
    cells, ids, hubs = [], [], []

    def made() -> pa.RecordBatch:
        arrays = [pa.array(cells, pa.int64()), pa.array(ids, id_type), pa.array(hubs, id_type)]
        return pa.RecordBatch.from_arrays(arrays, ["cell", "id", "hub"])

    for cell, members, label in rows:
        shared = np.bincount(label, minlength=len(label))[label] > 1
        for i in np.flatnonzero(shared):
            cells.append(cell)
            ids.append(members[i])
            hubs.append(members[label[i]])
        if len(ids) > 20_000:
            yield made()
            cells, ids, hubs = [], [], []
    yield made()


def _comparer(least: float) -> Callable[[Batches], Batches]:
    """Compare the classes of each node by the marks of their minwise tokens."""

    def compare(batches: Batches) -> Batches:
        def rows() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
            for cell, table in _groups(batches):
                if table.num_rows > 1:
                    t = _matrix(table.column(2))
                    close = np.array([(t == row).mean(axis=1) for row in t]) >= least
                    yield cell, table.column(1).to_pylist(), _first_in_component(close)

        batches = iter(batches)
        first = next(batches, None)
        if first is not None:
            id_type = first.schema.field(1).type
            batches = _chain(first, batches)
            yield from _star_rows(rows(), id_type)

    return compare


def _chain(first: pa.RecordBatch, rest: Batches) -> Batches:
    yield first
    yield from rest


def _set_maker(words: int) -> Callable[[Batches], Batches]:
    """Map (id, text, cells) to a row (cell, id, shingles) for each cell."""

    def make(batches: Batches) -> Batches:
        for batch in batches:
            cells = batch.column(2).to_pylist()
            rows, size = [], 0
            for i, found in enumerate(_sets(batch.column(1), words)):
                rows += [(cell, i, found.tobytes()) for cell in cells[i]]
                size += found.nbytes * len(cells[i])
                if size > 1 << 24 or i == len(cells) - 1:
                    at = pa.array([r[1] for r in rows], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r[0] for r in rows], pa.int64()), batch.column(0).take(at), pa.array([r[2] for r in rows], pa.binary())],
                        ["cell", "id", "shingles"],
                    )
                    rows, size = [], 0

    return make


def _linker(percent: int) -> Callable[[Batches], Batches]:
    """Link the texts of each cell on their full sets."""

    def similar(a: np.ndarray, b: np.ndarray) -> bool:
        small, large = sorted((a, b), key=len)
        if 100 * len(small) < percent * len(large):
            return False
        at = np.searchsorted(large, small)
        at[at == len(large)] = 0
        both = int((large[at] == small).sum())
        return 100 * both >= percent * (len(a) + len(b) - both)

    def link(batches: Batches) -> Batches:
        def rows() -> Iterator[tuple[int, list, np.ndarray]]:
            for cell, table in _groups(batches):
                sets = [np.frombuffer(x, np.uint64) for x in table.column(2).to_pylist()]
                label = np.arange(len(sets))
                for i in range(1, len(sets)):
                    for j in range(i):
                        if label[i] != label[j] and similar(sets[i], sets[j]):
                            low, high = sorted((label[i], label[j]))
                            label[label == high] = low
                yield cell, table.column(1).to_pylist(), label

        batches = iter(batches)
        first = next(batches, None)
        if first is not None:
            id_type = first.schema.field(1).type
            batches = _chain(first, batches)
            yield from _star_rows(rows(), id_type)

    return link


def _nodes(classes: DataFrame, trees: int) -> DataFrame:
    """Rows (cell, tree, id, size): the nodes of all trees that hold more than one class."""
    cells = F.array(*[F.xxhash64(F.lit(t), F.slice("tokens", t * STEPS + 1, STEPS)) for t in range(trees)])
    rows = classes.select("id", F.posexplode(cells).alias("tree", "cell"))
    sizes = rows.groupBy("cell").agg(F.count(F.lit(1)).alias("size"))
    return rows.join(sizes.where("size > 1").checkpoint(), "cell").checkpoint()


def _majority(batches: Batches) -> Batches:
    """Map (cell, marks) to (cell, pattern), the most frequent mark of each hash function."""
    for cell, table in _groups(batches):
        marks = _matrix(table.column(1))
        pattern = np.array([np.bincount(x).argmax() for x in marks.T], np.uint8).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([cell], pa.int64()), pa.array([pattern], pa.binary())], ["cell", "pattern"])


@F.arrow_udf(LongType())
def _agreement(marks: pa.Array, patterns: pa.Array) -> pa.Array:
    return pa.array((_matrix(marks) == _matrix(patterns)).sum(axis=1) if len(marks) else [], pa.int64())


def _blocks(crowded: DataFrame, leaf_size: int) -> DataFrame:
    """Rows (cell, id): crowded nodes (cell, id, size, marks) in blocks that share the centre of their node."""
    block = F.pmod(F.xxhash64("id", "cell"), F.ceil(F.col("size") / (leaf_size - 1)))
    dealt = crowded.select("cell", "id", "marks", block.alias("block"))
    patterns = dealt.where("block = 0").select("cell", "marks").repartition("cell").sortWithinPartitions("cell")
    patterns = patterns.mapInArrow(_majority, "cell long, pattern binary").checkpoint()
    rated = dealt.join(patterns, "cell").select("cell", F.struct(_agreement("marks", "pattern").alias("agreement"), "id").alias("rated"))
    centres = rated.groupBy("cell").agg(F.max("rated").alias("best")).select("cell", F.col("best.id").alias("id")).checkpoint()
    hubs = dealt.select("cell", "block").distinct().join(centres, "cell")
    cell = F.xxhash64("cell", "block").alias("cell")
    return dealt.select(cell, "id").unionByName(hubs.select(cell, "id"))


def _standing(members: DataFrame) -> DataFrame:
    """Rows (cell, most, size, apart) for nodes of several components: the largest one, and how many members are not in it."""
    parts = members.groupBy("cell", "component").agg(F.count(F.lit(1)).alias("rows"))
    nodes = parts.groupBy("cell").agg(F.sum("rows").alias("size"), F.max(F.struct("rows", "component")).alias("most"))
    apart = F.col("size") - F.col("most.rows")
    return nodes.where("size > most.rows").select("cell", F.col("most.component").alias("most"), "size", apart.alias("apart"))


def _branched(members: DataFrame, functions: int) -> DataFrame:
    """Deal the members of each node to children by one selected token, and in every fourth node by another one too."""
    first, second = (F.pmod(F.xxhash64("cell", F.lit(k)), F.lit(functions)).cast("int") for k in (1, 2))
    chosen = F.when(F.pmod(F.xxhash64("cell", F.lit(3)), F.lit(4)) == 0, F.array_distinct(F.array(first, second))).otherwise(F.array(first))
    rows = members.withColumn("token", F.explode(chosen))
    child = F.xxhash64("cell", "token", F.substring(F.col("marks"), F.col("token") + 1, F.lit(1)))
    return rows.withColumn("cell", child).drop("token")


def _open_members(nodes: DataFrame, marks: DataFrame, found: DataFrame, leaf_size: int, trees: int, functions: int) -> DataFrame:
    """Rows (cell, tree, id, component, marks, compared, most, size, apart): nodes in which members are still to be compared.

    ``compared`` holds, for each tree, the node that compares a class with all others in it.
    """
    component = F.coalesce("component", "id").alias("component")
    crowded = nodes.where(F.col("size") > leaf_size).drop("size")
    members = _stored(crowded.join(found, "id", "left").select("cell", "tree", "id", component))
    standing = _stored(_standing(members))
    split = standing.where(F.col("apart") > SIDE).select("cell")
    own = nodes.join(split, "cell", "left_anti").join(members.select("id").distinct(), "id", "left_semi")
    own = own.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("tree", "cell"))).alias("own"))
    compared = F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.coalesce(F.try_element_at("own", t), F.xxhash64("id", t)))
    known = members.join(standing.select("cell"), "cell", "left_semi").join(marks, "id").join(own, "id", "left")
    members = _stored(known.withColumn("compared", compared).drop("own"))
    ready = []
    for level in range(DEEPEST + 1):
        placed = members.join(standing, "cell")
        ready.append(placed.where(F.col("apart") <= SIDE) if level < DEEPEST else placed)
        crowds = standing.where(F.col("apart") > SIDE)
        if level == DEEPEST or crowds.isEmpty():
            break
        members = _stored(_branched(members.join(crowds.select("cell"), "cell", "left_semi"), functions))
        standing = _stored(_standing(members))
    return reduce(DataFrame.unionByName, ready)


def _open_pairs(members: DataFrame) -> DataFrame:
    """Rows (cell, id, component, apart, marks, tree, compared) that bring members apart from most of their node together with all members."""
    members = members.withColumns({"down": F.ceil(F.col("apart") / SIDE), "across": F.ceil(F.col("size") / SIDE)})

    def dealt(rows: DataFrame, own: str, other: str, apart: bool) -> DataFrame:
        at = F.pmod(F.xxhash64("id", "cell"), own).alias(own)
        kept = ["cell", "id", "component", "marks", "tree", "compared"]
        rows = rows.select(*kept, at, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))
        return rows.select(F.xxhash64("cell", "down", "across").alias("cell"), "id", "component", F.lit(apart).alias("apart"), *kept[3:])

    return dealt(members.where("component != most"), "down", "across", True).unionByName(dealt(members, "across", "down", False))


def _pair_comparer(least: float) -> Callable[[Batches], Batches]:
    """Compare the members that are apart with the others of their cell.

    Those of their own component are left out, and those that an earlier tree compared them with.
    """

    def rows(batches: Batches) -> Iterator[tuple[int, list, np.ndarray]]:
        for cell, table in _groups(batches):
            ids, marks = table.column(1).to_pylist(), _matrix(table.column(4))
            component = table.column(2).combine_chunks().dictionary_encode().indices.to_numpy()
            apart = table.column(3).to_numpy()
            left, right = np.flatnonzero(apart), np.flatnonzero(~apart)
            tree, seen = table.column(5)[0].as_py(), np.array(table.column(6).to_pylist())
            equal = np.zeros((len(left), len(right)), np.uint16)
            for a, b in zip(marks[left].T.copy(), marks[right].T.copy(), strict=True):
                equal += a[:, None] == b
            close = (equal >= least * marks.shape[1]) & (component[left][:, None] != component[right])
            for earlier in seen.T[:tree]:
                close &= earlier[left][:, None] != earlier[right]
            half = CLUSTER_SIZE // 2
            for i in range(0, len(left), half):
                for j in range(0, len(right), half):
                    part = close[i : i + half, j : j + half]
                    if part.any():
                        n, both = len(part), np.eye(sum(part.shape), dtype=bool)
                        both[:n, n:], both[n:, :n] = part, part.T
                        yield hash((cell, i, j)), [ids[k] for k in (*left[i : i + half], *right[j : j + half])], _first_in_component(both)

    def compare(batches: Batches) -> Batches:
        batches = iter(batches)
        first = next(batches, None)
        if first is not None:
            yield from _star_rows(rows(_chain(first, batches)), first.schema.field(1).type)

    return compare


def _stored(rows: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint folder and read them again.

    Checkpoints hand on size estimates, which multiply in every join until planning takes longer than the work.
    """
    path = scratch_dir(rows.sparkSession, "near-duplicates")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _confirmed(near: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The links among candidates (cell, id, hub) that hold on the full sets, in the same form."""
    kind = texts.schema["id"].dataType.simpleString()
    clusters = _stored(connected_components(near, "id", "hub").withColumnRenamed("node", "id"))
    large = clusters.groupBy("component").count().where(F.col("count") > CLUSTER_SIZE).checkpoint()
    whole = clusters.join(large, "component", "left_anti").select("id", F.xxhash64("component").alias("cell"))
    dealt = clusters.join(large, "component", "left_semi").select("id").join(near, "id")
    dealt = dealt.select("id", F.xxhash64("cell", "hub").alias("cell"))
    cells = whole.unionByName(dealt).groupBy("id").agg(F.collect_set("cell").alias("cells")).checkpoint()

    sets = texts.join(cells, "id").select("id", "text", "cells")
    sets = sets.mapInArrow(_set_maker(words), f"cell long, id {kind}, shingles binary")
    return _stored(sets.repartition("cell").sortWithinPartitions("cell").mapInArrow(_linker(percent), f"cell long, id {kind}, hub {kind}"))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
    trees: int = 12,
    functions: int = 256,
    leaf_size: int = 100,
) -> DataFrame:
    """One row per row of ``docs``: ``(id, n_shingles, component)``.

    ``component`` is the smallest id that links reach from the text, itself included.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sketches = texts.mapInArrow(
        _sketcher(words, functions, trees * STEPS), f"id {kind}, n_shingles long, set_key binary, tokens array<int>, marks binary"
    ).checkpoint()
    full = sketches.where("n_shingles > 0 AND id IS NOT NULL")
    classes = full.groupBy("set_key").agg(F.min("id").alias("id"), F.any_value("tokens").alias("tokens"), F.any_value("marks").alias("marks")).checkpoint()

    share = percent / 100
    least = share - 4 * (share * (1 - share) / functions) ** 0.5
    stars = f"cell long, id {kind}, hub {kind}"
    marks = classes.select("id", "marks")
    nodes = _nodes(classes, trees)
    crowded = nodes.where(F.col("size") > leaf_size).join(marks, "id").checkpoint()
    leaves = nodes.where(F.col("size") <= leaf_size).select("cell", "id")
    some_crowded = not crowded.isEmpty()
    if some_crowded:
        leaves = leaves.unionByName(_blocks(crowded, leaf_size))
    leaves = leaves.join(marks, "id").select("cell", "id", "marks").repartition("cell").sortWithinPartitions("cell")
    links = _confirmed(_stored(leaves.mapInArrow(_comparer(least), stars)), texts, words, percent)
    found = connected_components(links, "id", "hub").withColumnRenamed("node", "id")
    if some_crowded:
        free_unused_files(docs.sparkSession)
        members = _open_members(nodes, marks, _stored(found), leaf_size, trees, functions)
        pairs = _open_pairs(members).repartition("cell").sortWithinPartitions("cell")
        more = _confirmed(_stored(pairs.mapInArrow(_pair_comparer(least), stars)), texts, words, percent)
        found = connected_components(links.unionByName(more), "id", "hub").withColumnRenamed("node", "id")
    known = classes.select("set_key", "id").join(found, "id", "left")
    known = known.select("set_key", F.coalesce("component", "id").alias("component")).checkpoint()
    rows = sketches.select("id", "n_shingles", F.when(F.expr("n_shingles > 0 AND id IS NOT NULL"), F.col("set_key")).alias("set_key"))
    return rows.join(known, "set_key", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep one document of each group, the one with the smallest id, with all its columns."""
    found = near_duplicates(docs, id_col, text_col, **options)
    dropped = found.where("id != component").select(F.col("id").alias(id_col)).distinct()
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)
