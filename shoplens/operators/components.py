"""Connected parts of a graph whose edges live in a DataFrame.

Large-star/small-star steps (Kiveris et al., 2014): each step is a few
aggregations and one join over the edge list, and the number of rounds grows
with the logarithm of a part's size. Nothing is collected to the driver. A
hub with very many neighbours is split: every join against a node's smallest
neighbour is on (node, slice of its neighbours), so one huge part spreads
over ``SLICES`` tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import materialize

SLICES = 64


def _with_smallest(links: DataFrame) -> DataFrame:
    """``links`` (node, other) with ``low``: the smallest id among the node and its ``other`` ends."""
    sliced = links.withColumn("slice", F.pmod(F.xxhash64("other"), F.lit(SLICES)).cast("int"))
    partial = sliced.groupBy("node", "slice").agg(F.min("other").alias("low"))
    lowest = partial.groupBy("node").agg(F.min("low").alias("least"))
    per_slice = partial.drop("low").join(lowest, "node").select("node", "slice", F.least("node", "least").alias("low"))
    return sliced.join(per_slice, ["node", "slice"]).drop("slice")


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node links all its larger neighbours to the smallest node of its neighbourhood."""
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
    )
    larger = _with_smallest(both).where(F.col("other") > F.col("node"))
    return larger.select(F.col("other").alias("hi"), F.col("low").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    found = _with_smallest(edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")))
    neighbours = found.where(F.col("other") != F.col("low")).select(F.col("other").alias("hi"), F.col("low").alias("lo"))
    return neighbours.unionByName(found.select(F.col("node").alias("hi"), F.col("low").alias("lo"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free hash sum of an edge list: a one-pass check that rules out equality."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, max_rounds: int = 1_000) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``, one comparable type) with its part's smallest node.

    Returns (``node``, ``root``), one row per node that has an edge to another
    node; a root's own row is included. Self-loops, repeated edges and edges
    with a null end are ignored, so an empty edge list gives an empty result.
    Each round's edges are staged in the shared folder, which keeps lineage
    short. Raises if ``max_rounds`` do not suffice rather than return parts
    that are not whole.
    """
    current = materialize(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
    )
    before = _fingerprint(current)
    for _ in range(max_rounds):
        after = materialize(_small_star(_large_star(current)))
        now = _fingerprint(after)
        same = now == before and after.exceptAll(current).isEmpty()
        current, before = after, now
        if same:
            break
    else:
        raise RuntimeError("connected components did not converge; raise max_rounds")
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionByName(roots)
