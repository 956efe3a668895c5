"""Connected components of a link table, computed by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.llm.storage import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each linked node with the smallest node it can reach: columns `node` and `component`.

    Alternates two steps until the links stop changing: first every node links its larger neighbours to its smallest
    neighbour, then its smaller ones. Links form stars around the smallest node after about log(nodes) rounds, and the
    table never grows. A hub with very many neighbours costs one partial minimum per task, not one large group.
    Links with a null end and links from a node to itself are ignored; no links give an empty result.
    """
    pair = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL AND u <> v")
    edges = stored(pair.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _relink(both.where("v > u"), _lowest(both))
        smallest = _lowest(large)
        edges = stored(_relink(large, smallest).unionByName(smallest.select(F.col("hub").alias("u"), F.col("m").alias("v")))
                       .distinct(), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v").cast("long"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state


def _lowest(edges: DataFrame) -> DataFrame:
    """Every u as `hub` with the smallest of itself and its neighbours as `m`."""
    return edges.groupBy(F.col("u").alias("hub")).agg(F.min("v").alias("m")).select("hub", F.least("hub", "m").alias("m"))


def _relink(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Replace each link (u, v) by one from v to the smallest node around u."""
    return (edges.join(lowest, F.col("u") == F.col("hub")).where("v <> m")
            .select(F.col("v").alias("u"), F.col("m").alias("v")))
