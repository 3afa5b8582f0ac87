"""Connected components by star contraction.

Each round ties the neighbours of every node to the smallest id among them,
first the larger neighbours (large star), then the smaller ones (small star).
Paths shorten by half or more each time, so the rounds grow with the
logarithm of the longest chain, and the links end as stars round the smallest
id of each component.  The loop stops when a round changes nothing.

The minima of a round are written to the checkpoint folder before they are
joined, so adaptive execution can split the rows of a node with very many
links over several tasks, and a lost executor only repeats the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.session import checkpoint_dir, free_unused_files


def _minima(links: DataFrame) -> DataFrame:
    """The smallest ``b`` of every ``a``."""
    return links.groupBy("a").agg(F.min("b").alias("low")).checkpoint()


def _state(links: DataFrame) -> tuple:
    """Number of links and a sum of their hashes: equal only for equal sets of links."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    return tuple(links.agg(F.count(F.lit(1)), digest).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``(node, component)`` for every node with a link to another one.

    ``component`` is the smallest id reachable from ``node``.  Both columns of
    ``edges`` hold ids of one type.  Links with a NULL end, repeated links and
    links of a node with itself are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull())
    links = links.where("a > b").distinct().checkpoint()
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_minima(both), "a").where("b > a")
        large = large.select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct().checkpoint()
        low = _minima(large)
        small = large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = small.unionByName(low.withColumnRenamed("low", "b")).distinct().checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
        del both, large, low, small
        free_unused_files(edges.sparkSession)
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = nodes.select("component").distinct().select(F.col("component").alias("node"), "component")
    return nodes.unionByName(roots)


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``(left, component)``: component = smallest left id reachable from it.

    ``edges`` holds one row per link between a ``left`` and a ``right`` node;
    NULL ends are ignored.  Ids compare as Spark orders their type (text by
    code point).  Left nodes that share a right node are linked to the smallest
    of them, so the links stay as many as the rows.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct().checkpoint()
    smallest = links.groupBy(right).agg(F.min(left).alias("_smallest")).checkpoint()
    found = connected_components(links.join(smallest, right), left, "_smallest")
    nodes = links.select(left).distinct()
    return nodes.join(found.withColumnRenamed("node", left), left, "left").select(
        left, F.coalesce("component", left).alias("component")
    )
