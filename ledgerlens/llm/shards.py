"""Shards of nearly equal bytes by histogram sort.

Rows are ordered by the hash of their text and then by id, so equal texts lie side by
side. The boundaries between shards are found by counting: each round counts, over all
partitions, the exact bytes below a set of candidate boundaries, and places the next
candidates between the two nearest to each target, until every boundary meets the
tolerance. Only then do the rows move, once. A group of equal texts is cut only where
it is larger than the tolerance.
"""

from __future__ import annotations

import math
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.workers import stored, unused_name

PROBES = 16
#: Rows that one task numbers within a shard.
ROWS_PER_PIECE = 500_000
_HALF = 1 << 63
_KEYS = 1 << 128


def row_bytes(text_col: str = "text", overhead: int = 16) -> Column:
    """UTF-8 bytes of the text (null: none) and a fixed overhead."""
    return F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long") + overhead


def _key(text_col: str, id_col: str) -> Column:
    return F.struct(F.xxhash64(F.col(text_col)).alias("h"),
                    F.coalesce(F.col(id_col).cast("long"), F.lit(-_HALF)).alias("d"))


def _literal(keys: list[int]) -> Column:
    return F.array(*[F.struct(F.lit((k >> 64) - _HALF).cast("long").alias("h"),
                              F.lit((k & (2 * _HALF - 1)) - _HALF).cast("long").alias("d")) for k in keys])


def _number(key) -> int:
    return (key["h"] + _HALF) << 64 | (key["d"] + _HALF)


def _keys_at_or_below(keys: list[int], key: Column) -> Column:
    """How many of the sorted keys are at or below a row's key."""
    if not keys:
        return F.lit(0)
    return F.size(F.filter(_literal(keys), lambda k: k <= key))


def find_boundaries(sizes: DataFrame, shards: int, tolerance: float = 0.005) -> list[int]:
    """The ``shards - 1`` boundaries of ``sizes`` (``key``, ``size``) with nearly equal bytes between.

    The tolerance is a share of the mean shard. A boundary that would have to cut a row
    comes to lie on the nearer side of it. The driver gets one row for each candidate.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    targets = [total * k / shards for k in range(1, shards)]
    slack = tolerance * total / shards
    found = dict.fromkeys(range(len(targets)), (math.inf, 0))
    ranges = dict.fromkeys(found, (0, _KEYS))
    while ranges:
        probes = sorted({lo + (hi - lo) * j // (PROBES + 1) for lo, hi in ranges.values()
                         for j in range(1, PROBES + 1)} | {hi for _, hi in ranges.values() if hi < _KEYS})
        counted = {r["at"]: r for r in sizes.groupBy(_keys_at_or_below(probes, F.col("key")).alias("at"))
                   .agg(F.sum("size").alias("bytes"), F.min("key").alias("first"), F.max("key").alias("last")).collect()}
        below = [0]
        for at in range(len(probes) + 1):
            below.append(below[-1] + (counted[at]["bytes"] if at in counted else 0))
        edges = [0, *probes, _KEYS]
        for k in list(ranges):
            at = max(1, bisect_left(below, targets[k]))  # the target lies in the rows between these edges
            for edge in (at - 1, at):
                found[k] = min(found[k], (abs(below[edge] - targets[k]), edges[edge]))
            if found[k][0] <= slack or at - 1 not in counted:
                del ranges[k]
                continue
            first, last = _number(counted[at - 1]["first"]), _number(counted[at - 1]["last"])
            if first == last:
                del ranges[k]
            else:
                ranges[k] = (first, last + 1)
    return sorted(min(edge, _KEYS - 1) for _, edge in found.values())


def balance_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text",
                   tolerance: float = 0.005) -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 within a shard).

    Null texts have no bytes but the overhead of a row; rows with a null id sort first
    among equal texts; repeated rows each get a slot. Input columns with the names of the
    added ones are replaced.
    """
    docs = docs.drop("size", "shard", "slot").withColumn("size", row_bytes(text_col))
    piece, before, row = (unused_name(name, docs.columns) for name in ("_piece", "_before", "_row"))
    sizes = stored(docs.select(_key(text_col, id_col).alias("key"), "size"), "shard-keys")
    boundaries = find_boundaries(sizes, shards, tolerance)
    pieces = max(1, math.ceil(sizes.count() / shards / ROWS_PER_PIECE))

    def placed(key: Column) -> list[Column]:
        return [_keys_at_or_below(boundaries, key).cast("int").alias("shard"),
                F.pmod(F.xxhash64(key), F.lit(pieces)).alias(piece)]

    order = Window.partitionBy("shard").orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sizes.select(*placed(F.col("key"))).groupBy("shard", piece).count()
               .select("shard", piece, F.coalesce(F.sum("count").over(order), F.lit(0)).alias(before)))
    within = Window.partitionBy("shard", piece).orderBy(F.col(id_col))
    return (docs.select("*", *placed(_key(text_col, id_col)))
            .withColumn(row, F.row_number().over(within))
            .join(offsets, ["shard", piece])
            .withColumn("slot", (F.col(row) - 1 + F.col(before)).cast("long"))
            .drop(piece, row, before))
