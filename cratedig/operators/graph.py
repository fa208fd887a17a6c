"""Connected components of large graphs, and joins that split hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.sources import storage

SPREAD = 8


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner", ways: int = SPREAD) -> DataFrame:
    """Join ``rows`` with ``lookup`` (unique per ``key``) so that a hot key's rows go to ``ways`` tasks.

    Each row draws one of ``ways`` shares from its own content and each lookup row
    is repeated once per share.
    """
    own = [c for c in rows.columns if c != key]
    share = F.pmod(F.xxhash64(*own), F.lit(ways)) if own else F.lit(0).cast("bigint")
    many = lookup.withColumn("join_share", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(ways - 1).cast("bigint"))))
    return rows.withColumn("join_share", share).join(many, [key, "join_share"], how).drop("join_share")


def _nearest(links: DataFrame) -> DataFrame:
    """Per node the smallest of itself and its neighbours."""
    return links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the graph with the edges (``src``, ``dst``): node, component (its smallest node).

    Alternates two steps until no edge changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones.  Edges
    never get more, and long chains shorten geometrically.  Each round is
    checkpointed.  NULL ends and self-loops are ignored; nodes without an edge to
    another node do not appear.
    """
    storage.checkpoint_root(edges.sparkSession)
    current = (edges.filter(F.col("src") != F.col("dst"))
               .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other"))
               .distinct().checkpoint())
    state = None
    while True:
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (spread_join(both.filter(F.col("other") > F.col("node")), _nearest(both), "node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        small = spread_join(large, _nearest(large), "node")
        current = (small.select(F.explode(F.array(
                       F.struct(F.col("other").alias("node"), F.col("least").alias("other")),
                       F.struct(F.col("node"), F.col("least").alias("other")))).alias("e"))
                   .select("e.*").filter(F.col("node") != F.col("other")).distinct().checkpoint())
        seen = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other")),
                           F.sum(F.xxhash64("other", "node").cast("decimal(38,0)"))).first()
        if seen == state:
            return current.select("node", F.col("other").alias("component"))
        state = seen


def component_sizes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component and its size for each of ``nodes`` (one column, node), those without an edge included."""
    labels = (nodes.join(connected_components(edges), "node", "left")
              .select("node", F.coalesce("component", "node").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return spread_join(labels, sizes, "component").select("node", "component", "size")
