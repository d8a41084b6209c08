"""Totals over everything below each row of a hierarchy, by doubling.

After k rounds a row's totals cover the rows less than 2^k links below it, and its pointer
names the row 2^k links above it. A round adds each row's totals to the row it points at
and moves every pointer on by its target's own pointer, so the deepest chain takes about
log2(depth) rounds, and no row is ever paired with all rows above it.

Rows that lead into a circle never run out of pointers. Once the rounds change nothing
more, the rows still pointed at are the circles' members. Everything connected to a circle
lies below each of its members, so their totals come from sums per circle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

_TOTALS = ["size", "valued", "value"]


def _summed() -> list[F.Column]:
    return [F.sum(c).alias(c) for c in _TOTALS]


def _progress(state: DataFrame) -> tuple:
    """Unchanged between two rounds only when all pointers left belong to circles."""
    return tuple(state.where(F.col("ptr").isNotNull()).agg(
        F.count(F.lit(1)), F.count_distinct("ptr"), F.sum(F.col("low").cast("decimal(38,0)"))).first())


def _doubled(state: DataFrame) -> DataFrame:
    pending = state.where(F.col("ptr").isNotNull())
    gains = pending.groupBy(F.col("ptr").alias("node")).agg(
        *[F.sum(c).alias(f"more_{c}") for c in _TOTALS])
    target = state.select(F.col("node").alias("ptr"), F.col("ptr").alias("next"),
                          F.col("low").alias("next_low"))
    moved = (pending.join(target, "ptr").withColumn("ptr", F.col("next"))
             .withColumn("low", F.least("low", "next_low")).select(*state.columns))
    ended = state.where(F.col("ptr").isNull())
    totals = [(F.col(c) + F.coalesce(F.col(f"more_{c}"), F.lit(0))).cast(state.schema[c].dataType).alias(c)
              for c in _TOTALS]
    return (moved.unionByName(ended).join(gains, "node", "left")
            .select("node", "ptr", "low", *totals).checkpoint())


def totals_below(nodes: DataFrame, id_col: str, parent_col: str, value_col: str) -> DataFrame:
    """Per row: ``direct`` children, ``size`` of all that lies below it, and the ``total`` of
    their values, NULL when none has one.

    ``id_col`` must be unique and never NULL. A parent that is NULL or not on file ends the
    chain. No row is below itself, also not in a circle.
    """
    checkpoint_root(nodes.sparkSession)
    rows = nodes.select(F.col(id_col).alias("node"), F.col(parent_col).alias("ptr"),
                        F.col(value_col).cast("decimal(38,0)").alias("own"))
    on_file = rows.select(F.col("node").alias("ptr"))
    linked = rows.where(F.col("ptr").isNotNull()).join(on_file, "ptr", "left_semi")
    parents = linked.select("node", F.col("ptr").alias("parent"))
    start = rows.drop("ptr").join(parents, "node", "left").select(
        "node", F.col("parent").alias("ptr"), F.col("node").alias("low"),
        F.lit(1).cast("long").alias("size"), F.col("own").isNotNull().cast("long").alias("valued"),
        F.coalesce("own", F.lit(0)).cast("decimal(38,0)").alias("value")).checkpoint()

    state, seen = start, _progress(start)
    while seen[0]:
        state = _doubled(state)
        seen, before = _progress(state), seen
        if seen == before:
            break

    endless = state.where(F.col("ptr").isNotNull())
    members = endless.select(F.col("ptr").alias("node")).distinct()
    circles = state.join(members, "node", "left_semi").select("node", F.col("low").alias("circle"))
    connected = (endless.select("node", "ptr").join(start.select("node", *_TOTALS), "node")
                 .join(circles.withColumnRenamed("node", "ptr"), "ptr")
                 .groupBy("circle").agg(*_summed()))
    in_circle = circles.join(connected, "circle").select("node", *_TOTALS)
    below = (state.join(members, "node", "left_anti").select("node", *_TOTALS)
             .unionByName(in_circle))

    direct = (start.where(F.col("ptr") != F.col("node")).groupBy(F.col("ptr").alias("node"))
              .agg(F.count(F.lit(1)).alias("direct")))
    own = start.select("node", *[F.col(c).alias(f"own_{c}") for c in _TOTALS])
    others = {c: F.col(c) - F.col(f"own_{c}") for c in _TOTALS}
    return below.join(own, "node").join(direct, "node", "left").select(
        F.col("node").alias(id_col), F.coalesce("direct", F.lit(0)).cast("long").alias("direct"),
        others["size"].cast("long").alias("size"),
        F.when(others["valued"] > 0, others["value"]).cast("long").alias("total"))
