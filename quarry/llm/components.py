"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``links``.

    ``links`` has two bigint columns ``a`` and ``b``, one row per undirected link; nulls and
    self-links are ignored, repeats and either direction are fine.  Returns ``node`` and
    ``component``.  An empty table gives an empty result.

    Each round hangs every node's larger neighbours, then its smaller ones, on its smallest
    neighbour (Kiveris et al., 2014) until only stars remain, in about log(nodes) rounds.  Minima
    are stored before the join, so that both sides are plain shuffles and adaptive execution can
    split the neighbours of a hub.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "component-edges")
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = stored(both.groupBy("high").agg(F.least("high", F.min("low")).alias("root")), "component-minima")
        hung = stored(
            both.join(smallest, "high").where("low > high")
            .select(F.col("low").alias("high"), F.col("root").alias("low")).distinct(), "component-large-stars")
        smallest = stored(hung.groupBy("high").agg(F.min("low").alias("root")), "component-minima")
        edges = stored(
            hung.join(smallest, "high")
            .select(F.when(F.col("low") == F.col("root"), F.col("high")).otherwise(F.col("low")).alias("high"),
                    F.col("root").alias("low")).distinct(), "component-edges")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _signature(edges: DataFrame) -> tuple:
    """Row count and order-free hash: equal for two rounds once nothing moves any more."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
