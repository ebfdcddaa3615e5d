"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import written


def components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` (least node of its component) for every node of an edge table ``a``, ``b``.

    Alternates the large-star and small-star steps of the map-reduce algorithm
    for connected components: the number of passes grows with the logarithm of
    the longest path, and every pass is written to the shared folder. The least
    neighbours are written too: joined to the edges as a plain table, they let
    Spark split the edges of a node with very many neighbours. Loops are
    ignored; no edges, no rows.
    """
    now = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "edges")
    mark = None
    while (new := now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()) != mark:
        mark = new
        # Large star: every larger neighbour of a node moves to the node's least neighbour.
        both = now.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(now.select("lo", "hi"))
        least = written(both.groupBy("u").agg(F.min("v").alias("m")), "least")
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.least("u", "m").alias("lo")).distinct()
        # Small star: a node and its smaller neighbours move to the least of them.
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        now = written(small.union(least.select("hi", "m")).distinct(), "edges")
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
        now.select("lo", "lo").distinct())
