"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.saved import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable id of every linked id, as ``node, component``.

    ``links`` has two id columns ``a, b`` in any order. Each pass points the neighbours of every
    node at the smallest one among them (first the larger neighbours, then the smaller ones)
    until every node points at the smallest id of its component. A pass costs two aggregations
    and two joins over at most as many links as before, so a node with very many links is
    pre-aggregated and its join side can be split. Each pass is written out.
    """
    edges = links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).filter("u < v")
    edges = saved(edges.distinct())
    before = None
    while True:
        both = edges.select("v", "u").union(edges.select("u", "v")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        large = both.filter("near > node").join(least, "node").select(F.col("near").alias("v"), F.col("least").alias("u"))
        large = large.filter("u < v").distinct()
        low = large.groupBy("v").agg(F.min("u").alias("least"))
        small = large.join(low, "v").select(F.col("u").alias("v"), F.col("least").alias("u"))
        edges = saved(small.unionByName(low.select("v", F.col("least").alias("u"))).filter("u < v").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(
        edges.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    )
