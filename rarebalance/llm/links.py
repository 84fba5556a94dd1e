"""Connected components of link tables that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebalance.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each end of the links ``a``, ``b``.

    Alternates two steps until nothing changes: every node links its larger neighbours to its smallest
    one, then its smaller neighbours and itself. The number of links never grows, and the
    number of rounds follows the logarithm of the longest path.
    """
    ends = F.struct(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    tree = materialize(links.where("a <> b").select(ends.alias("x")).select("x.*").distinct(), "links")
    before = None
    while True:
        both = tree.union(tree.select("component", "node"))
        smallest = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("root"))
        large = (
            both.join(smallest, "node").where("component > node")
            .select(F.col("component").alias("node"), F.col("root").alias("component")).distinct()
        )
        roots = large.groupBy("node").agg(F.min("component").alias("root"))
        small = large.join(roots, "node").select(F.col("component").alias("node"), F.col("root").alias("component"))
        tree = materialize(
            small.where("node <> component").union(roots.select("node", F.col("root").alias("component"))).distinct(), "links"
        )
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == before:
            return tree.union(tree.select(F.col("component").alias("node"), "component")).distinct()
        before = now
