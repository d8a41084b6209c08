"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.workers import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (``a``, ``b``).

    Alternates between linking each node's larger neighbours, and then its smaller ones, to
    its smallest neighbour, until every component is a star. The rounds grow with the
    logarithm of a component's size. The smallest neighbours are stored before they are joined,
    as Spark splits a busy node's links over many tasks only where a join reads both sides
    straight from a shuffle.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "component-links")
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        least = stored(least, "component-least")
        larger = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .filter("a != b").distinct())
        larger = stored(larger, "component-links")
        least = stored(larger.groupBy("a").agg(F.min("b").alias("least")), "component-least")
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
        links = stored(smaller.unionAll(least.select("a", F.col("least").alias("b"))).distinct(), "component-links")
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
