"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame, upwards: bool) -> DataFrame:
    """Tie the larger (or else the smaller) neighbours of every node to the smallest it knows."""
    near = edges.union(edges.select("b", "a")) if upwards else edges.select("b", "a")
    near = near.toDF("node", "neighbour")
    smallest = near.groupBy("node").agg(F.least(F.min("neighbour"), F.col("node")).alias("smallest"))
    tied = near.join(smallest, "node")
    if upwards:
        tied = tied.filter("neighbour > node")
        return tied.select(F.col("smallest").alias("a"), F.col("neighbour").alias("b")).distinct()
    own = smallest.select(F.col("smallest").alias("a"), F.col("node").alias("b"))
    return tied.select(F.col("smallest").alias("a"), F.col("neighbour").alias("b")).filter("a != b").union(own).distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, smallest node of its component) for every node of ``edges``.

    Each round ties nodes to smaller ones until every component is a star, in
    a number of rounds that grows with the logarithm of the nodes.  ``folder``
    takes one table per round, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    edges = edges.toDF("a", "b").filter("a != b")
    edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    before = None
    for number in count():
        path = f"{folder}/round={number}"
        _to_smallest(_to_smallest(edges, True), False).write.parquet(path)
        edges = spark.read.schema("a long, b long").parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select("a", "a").distinct()
    )
