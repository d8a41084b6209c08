"""Grouping by a composite key: counting, finding repeated keys and keeping one row per key.

In every key NULL equals NULL, as in ``GROUP BY``. All three operators are aggregations
with a map-side partial step, so a key that holds a large share of the rows (a busy
account, a run of exact copies) is folded to one row per map task before the shuffle and
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.columns import quote

_FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType,
                T.TimestampNTZType)


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """One row per distinct key with the number of rows holding it."""
    return df.groupBy(*[quote(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def repeated_keys(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Keys held by more than one row, one row per key, with their row count."""
    return group_count(df, keys, name).where(F.col(name) > 1)


def keep_lowest(df: DataFrame, keys: Sequence[str], order: str,
                carry: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the row with the lowest ``order`` value.

    ``order`` must never be NULL, and rows that tie on it must be identical (exact
    copies), so the result does not depend on which copy survives. ``carry`` lists the
    columns to keep besides the keys and ``order`` (default: all of them); output columns
    keep the input's order.

    When every carried column has a fixed width the survivor's values are picked with
    ``min_by``, which runs as a code-generated hash aggregate. Otherwise the row is kept
    as the minimum of a struct led by ``order``, which Spark runs as a sort aggregate.
    Both combine rows map-side before the shuffle.
    """
    keys = list(keys)
    if carry is None:
        carry = [c for c in df.columns if c not in keys and c != order]
    carry = [c for c in carry if c not in keys and c != order]
    types = {f.name: f.dataType for f in df.schema.fields}
    out_cols = [c for c in df.columns if c in set(keys) | set(carry) | {order}]
    key_cols = [quote(k) for k in keys]

    if all(isinstance(types[c], _FIXED_WIDTH) for c in carry):
        aggs = [F.min(quote(order)).alias(order)]
        aggs += [F.min_by(quote(c), quote(order)).alias(c) for c in carry]
        kept = df.groupBy(*key_cols).agg(*aggs)
    else:
        best = F.min(F.struct(*[F.col(quote(c)) for c in [order, *carry]])).alias("_best")
        kept = (df.groupBy(*key_cols).agg(best)
                .select(*key_cols, *[F.col("_best")[c].alias(c) for c in [order, *carry]]))
    return kept.select(*[quote(c) for c in out_cols])
