"""Connected components of a graph whose links are rows, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.common import staged


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """(node, component) for every node of a link; component is the smallest node it reaches.

    Two steps take turns until nothing changes. The first hangs all larger
    neighbours of a node on its smallest neighbour, the second all smaller ones.
    Links thereby contract to stars in few rounds, long chains
    included. A round sums up each node's neighbours before any exchange and
    joins one row per node, so a hub with very many links needs no task of its own.
    Links to null or to the node itself say nothing and are passed over.
    """
    a, b = F.col(one), F.col(other)
    links = staged(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    before = None
    while (now := _summary(links)) != before:
        before = now
        links = staged(_small_star(_large_star(links)))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def _summary(links: DataFrame) -> tuple:
    """The number of links and a sum of their hashes: equal only for equal sets, but for chance."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    ends = links.select(F.col("low").alias("node"), F.col("low").alias("near")).unionByName(links.select(F.col("high").alias("node"), F.col("low").alias("near")))
    smallest = ends.groupBy(F.col("node").alias("low")).agg(F.min("near").alias("least"))
    return links.join(smallest, "low").select("high", F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(smallest, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return smallest.select("high", F.col("least").alias("low")).unionByName(moved).distinct()
