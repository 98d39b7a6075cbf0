"""Connected components of a graph given as links, each named by its smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least(edges: DataFrame) -> DataFrame:
    """Edges ``(u, v)`` with the smallest of ``u`` and its neighbours as ``m``.

    The smallest neighbour is found by a partial aggregation, so a node with very many links
    costs one row a task, and the join can split its rows.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (``u``, ``v``, both long).

    Alternating steps hang each node's larger neighbours, then its smaller ones, below the smallest
    node it knows, until every component is a star. That takes rounds in the order of the logarithm
    of the longest chain, each cut off from its history by a checkpoint. Links to oneself and
    repeated links do no harm; without links the result has no rows.
    """
    edges = links.where("u > v").unionByName(
        links.where("u < v").select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct().checkpoint()
    seen = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            break
        seen = now
        larger = _least(_both_ways(edges)).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        smaller = _least(larger.where("u > v").distinct())
        edges = (smaller.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(smaller.select("u", F.col("m").alias("v"))).distinct().checkpoint())
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
