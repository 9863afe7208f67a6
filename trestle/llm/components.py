"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trestle.session import materialize


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    ``large`` re-links the neighbours above the node, otherwise those below it. Minima
    are taken by a grouped aggregate, which combines before the shuffle, so a node with
    very many links costs one row per task.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if large else both.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = near.join(least, "a").select(F.col("b").alias("x"), "m", "a")
    if large:
        linked = moved.where("x > a").select("m", F.col("x").alias("b"))
    else:
        linked = moved.select("m", F.col("x").alias("b")).union(least.select("m", F.col("a").alias("b")))
    return linked.where("m <> b").select(F.col("m").alias("a"), "b").distinct()


def _tangled(edges: DataFrame) -> bool:
    """Whether some node above a centre has a second link, so that the edges are not yet stars."""
    ends = edges.select(F.col("a").alias("node"), F.lit(0).alias("up")).union(
        edges.select(F.col("b").alias("node"), F.lit(1).alias("up"))
    )
    links = ends.groupBy("node").agg(F.count("*").alias("n"), F.sum("up").alias("ups"))
    return links.where("ups > 0 and n > 1").agg(F.count("*")).first()[0] > 0


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node with a link; the root is its component's smallest node.

    ``edges`` has two columns of one type, ``a`` and ``b``. Every pass is written to the
    shared work folder, so a lost executor repeats one pass at most. The loop ends when each
    node has one link, to its root, which takes about the logarithm of the longest path.
    """
    now = materialize(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while _tangled(now):
        now = materialize(_stars(_stars(now, large=True), large=False), "links")
    return now.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
        now.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    )
