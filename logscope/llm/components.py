"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.session import materialize


def _minima(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself.  Stored, so that joins with a node of
    very many links read two plain tables, which adaptive execution can split."""
    return materialize(links.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m")), "minima")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % 1_000_003)).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node connected with it) for every linked node.

    Alternates two steps until nothing changes: every node's larger neighbours, then its
    smaller ones, are linked with the smallest neighbour.  The links stay as many as the
    nodes, about, and the number of turns grows with the logarithm of the longest chain.
    Nodes are whole numbers; nulls and links of a node with itself are ignored.
    """
    a_, b_ = F.col(a).cast("long"), F.col(b).cast("long")
    links = materialize(links.select(F.greatest(a_, b_).alias("u"), F.least(a_, b_).alias("v"))
                        .filter((a_ != b_)).distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = both.join(_minima(both), "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = materialize(larger.distinct(), "links")
        low = _minima(larger)
        links = materialize(larger.join(low, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .unionByName(low.select("u", F.col("m").alias("v"))).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
