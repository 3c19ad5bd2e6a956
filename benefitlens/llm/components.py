"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlens.llm.storage import by_key, store


def _with_least_neighbours(edges: DataFrame, rows: int) -> DataFrame:
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return edges.join(by_key(least, rows), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: each node hands its larger neighbours to its
    smallest one, then its smaller neighbours. Every step is a grouped minimum and a join,
    so a node with very many links is no task of its own. Edges stay as few as the links.
    """
    edges = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct())
    before, rows = None, edges.count()
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_with_least_neighbours(both, rows).where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        small = _with_least_neighbours(large, rows)
        edges = store(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                      .union(small.select("a", F.col("least").alias("b")))
                      .where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, rows = now, now[0]
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
