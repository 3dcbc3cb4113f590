"""Connected components of a link table, as a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (``a``, ``b``, any type with an order).

    ``root`` is the smallest node reachable. Each round hangs every node's larger
    neighbours, then its smaller ones, below the smallest neighbour (the large-star and
    small-star steps), which halves the depth of long chains. Rounds end when the table no
    longer changes. Null ends and links from a node to itself are ignored; nodes without
    links are not returned. Every round is written to the shared scratch folder.
    """
    edges = materialize(_downward(links.where("a <> b")), "components")
    state = _digest(edges)
    while True:
        edges = materialize(_small_star(_large_star(edges)), "components")
        before, state = state, _digest(edges)
        if state == before:
            break
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node ``a`` to the smaller ``b``."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low"))
    return (edges.select(F.col("b").alias("a"), F.col("a").alias("far")).join(low, "a")
            .select(F.col("far").alias("a"), F.least("a", "low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = (edges.join(low, "a").where("b <> low")
             .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return moved.unionByName(low.withColumnRenamed("low", "b")).distinct()
