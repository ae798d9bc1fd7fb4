"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tarmac.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every node that has an edge to another.

    ``edges`` has columns a and b.  Each round links a node's larger neighbours, then
    its smaller ones, to the smallest of them, until every component is a star.  The
    sums per node are combined before the shuffle, so a hub costs no more than others.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def mark(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before, now = None, mark(edges)
    while now != before:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a != b").distinct())
        edges = small.checkpoint()
        before, now = now, mark(edges)
    nodes = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())
