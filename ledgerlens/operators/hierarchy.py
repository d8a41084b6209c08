"""Following parent links to the top of a hierarchy, by pointer jumping.

Each row points at its parent. Instead of walking one level per step (as many joins as
the deepest chain), every unresolved row jumps to its target's own target, so the
distance covered doubles each round and a chain of length L resolves in about log2(L)
rounds. Each round is one distributed join of the unresolved rows with the current
state; the state is checkpointed every round so its lineage stays one round long.

A row resolves when its chain reaches a root (a row whose parent is the root marker).
It is dead when the chain meets a NULL parent or an id that is not on file. Rows on or
leading into a cycle never resolve; after enough rounds to cover any chain of the
table's size they are reported as dead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

RESOLVED, UNRESOLVED, DEAD = "R", "U", "D"


def chain_to_top(nodes: DataFrame, id_col: str, parent_col: str, root_marker: int = -1,
                 depth_name: str = "depth", top_name: str = "top") -> DataFrame:
    """Per row: the number of links followed to the top of its chain and the top's id.

    A row whose own parent is the root marker has depth 0 and is its own top. Dead and
    cyclic chains give NULL for both.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    node, parent = F.col(id_col), F.col(parent_col)
    is_root = parent == F.lit(root_marker)
    # ptr/dist hold the current jump target and the links it spans; once a row is
    # resolved they hold its top and its depth, so a jump onto a resolved row and a
    # jump onto an unresolved one use the same arithmetic.
    state = nodes.select(
        node.alias("node"),
        F.when(is_root, node).otherwise(parent).alias("ptr"),
        F.when(is_root, F.lit(0)).when(parent.isNotNull(), F.lit(1)).cast("long").alias("dist"),
        F.when(is_root, F.lit(RESOLVED)).when(parent.isNull(), F.lit(DEAD))
        .otherwise(F.lit(UNRESOLVED)).alias("status"))
    state = state.checkpoint()
    rows = state.count()
    max_rounds = math.ceil(math.log2(max(rows, 2))) + 2

    for _ in range(max_rounds):
        pending = state.where(F.col("status") == F.lit(UNRESOLVED))
        if pending.isEmpty():
            break
        target = state.select(F.col("node").alias("t_node"), F.col("ptr").alias("t_ptr"),
                              F.col("dist").alias("t_dist"),
                              F.col("status").alias("t_status"))
        alive = F.col("t_status").isin(RESOLVED, UNRESOLVED)
        stepped = pending.join(target, F.col("ptr") == F.col("t_node"), "left").select(
            "node",
            F.when(alive, F.col("t_ptr")).alias("ptr"),
            F.when(alive, F.col("dist") + F.col("t_dist")).alias("dist"),
            F.when(alive, F.col("t_status")).otherwise(F.lit(DEAD)).alias("status"))
        settled = state.where(F.col("status") != F.lit(UNRESOLVED))
        state = settled.unionByName(stepped).checkpoint()

    done = F.col("status") == F.lit(RESOLVED)
    return state.select(F.col("node").alias(id_col),
                        F.when(done, F.col("dist")).cast("int").alias(depth_name),
                        F.when(done, F.col("ptr")).alias(top_name))
