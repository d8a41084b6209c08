"""Groups of nodes that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root


def connected_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``group_id``, the least node of its group, for every node in the links.

    Each round a node takes the least id that it or a neighbour knows, hands it to the node that it
    took for the least before, and then skips to what that one knows. Ids thus travel in leaps, so
    long chains need few rounds. Tables are checkpointed between rounds, which also lets Spark
    split the links of a busy node over many tasks.
    """
    checkpoint_root(links.sparkSession)
    pairs = links.select(F.col(a).alias("node"), F.col(b).alias("near")).where("node IS NOT NULL AND near IS NOT NULL")
    edges = pairs.unionAll(pairs.select("near", "node")).distinct().checkpoint()
    known = edges.groupBy("node").agg(F.least("node", F.min("near")).alias("group_id"))
    before = None
    while True:
        known = known.checkpoint()
        state = known.agg(F.count("*"), F.sum(F.xxhash64("node", "group_id").cast("decimal(38,0)"))).first()
        if state == before:
            return known
        before = state
        heard = (edges.join(known.withColumnRenamed("node", "near"), "near").groupBy("node")
                 .agg(F.min("group_id").alias("heard")).join(known, "node"))
        offers = known.unionAll(heard.select("node", "heard")).unionAll(heard.select("group_id", "heard"))
        nearer = offers.groupBy("node").agg(F.min("group_id").alias("group_id")).checkpoint()
        known = nearer.join(nearer.select(F.col("node").alias("group_id"), F.col("group_id").alias("next")), "group_id").select(
            "node", F.col("next").alias("group_id"))
