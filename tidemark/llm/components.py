"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.storage import checkpointed


#: At most so many nodes can have more than their share of the links.
_HOT_NODES = 1000


def _with_least(links: DataFrame, least: DataFrame, count: int) -> DataFrame:
    """``links`` with ``low`` of their ``node``.

    A node with more than a thousandth of the links would fill one task.  There are at
    most a thousand of these, so they are sent to the links instead.
    """
    hot = F.broadcast(least.where(F.col("n") > count / _HOT_NODES).select("node", "low"))
    rest = links.join(hot, "node", "left_anti").join(least.select("node", "low"), "node")
    return links.join(hot, "node").unionByName(rest)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every linked node.

    ``links`` has two long columns, ``a`` and ``b``; their order, repeats and
    loops don't matter, and links with a null are left out.

    Large-star and small-star steps alternate: every node first hangs its larger
    neighbours on the smallest node it knows, then its smaller ones, until the
    links form one star around each component's smallest node.  That takes few
    steps however long the chains are, and no node's links are gathered in one
    place: each step only takes minimums and joins on them.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct()
    state, before = checkpointed(pairs), None
    smallest = [F.min("parent").alias("low"), F.count("*").alias("n")]
    while True:
        signature = state.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, parent))")).first()
        if signature == before:
            return state.select("node", F.col("parent").alias("component")).union(state.select("parent", "parent").distinct())
        before, count = signature, 2 * signature[0]
        both = state.union(state.select("parent", "node"))
        least = both.groupBy("node").agg(*smallest).withColumn("low", F.least("node", "low"))
        large = checkpointed(_with_least(both.where("parent > node"), least, count).select(F.col("parent").alias("node"), F.col("low").alias("parent")))
        least = large.groupBy("node").agg(*smallest)
        small = _with_least(large, least, count).where("parent <> low").select("parent", "low").union(least.select("node", "low"))
        state = checkpointed(small.toDF("node", "parent").distinct())
