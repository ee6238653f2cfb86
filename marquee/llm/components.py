"""Connected components of a large graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest one."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (
        edges.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        .union(smallest.select("a", F.col("m").alias("b"))).distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of the component of every node that has a link.

    ``edges`` holds links as two columns ``a`` and ``b`` of the same type, in
    either direction; links of a node to itself and links with a null end are
    left out. Returns ``node`` and ``component``; the smallest node of a
    component has no row, as it is its own component.

    Alternates two steps that turn each component into a star around its
    smallest node, in a number of rounds that grows with the logarithm of the
    component's size. No component is gathered in one place, and every round
    is saved to the checkpoint folder.
    """
    edges = cut_lineage(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    )

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())

    before = state(edges)
    while before[0]:
        edges = cut_lineage(_small_star(_large_star(edges)))
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
