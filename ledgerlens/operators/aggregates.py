"""Aggregates over a whole table or per group.

All of these are Spark aggregate expressions with a map-side partial step. Where Spark's
own function would gather every value of a group in one place (``collect_list``), the
values are first counted per distinct value, so only distinct values travel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.columns import quote


def exact_long_sum(c: Column | str) -> Column:
    """Sum of non-NULL 64-bit integers; NULL when there is none; overflow fails the job.

    ``try_sum`` adds with overflow checks (NULL on overflow) whatever the session's ANSI
    setting, so a NULL sum over at least one value can only mean overflow.
    """
    col = F.col(c) if isinstance(c, str) else c
    total = F.try_sum(col)
    return F.when((F.count(col) > 0) & total.isNull(),
                  F.raise_error(F.lit("64-bit integer sum overflow"))).otherwise(total)


def _ordering(order: Sequence[Column]) -> Column:
    # Struct ordering compares fields left to right; NULL fields sort first.
    return F.struct(*order)


def first_in_order(value: str, order: Sequence[Column]) -> Column:
    """Aggregate: ``value`` on the first row in the given order, even when it is NULL."""
    return F.min_by(F.col(quote(value)), _ordering(order))


def last_in_order(value: str, order: Sequence[Column]) -> Column:
    """Aggregate: ``value`` on the last row in the given order, even when it is NULL."""
    return F.max_by(F.col(quote(value)), _ordering(order))


def sorted_values(df: DataFrame, group_by: Sequence[str], value: str, name: str,
                  distinct: bool = False) -> DataFrame:
    """Per group, its non-NULL values as one ascending array (repeats kept unless
    ``distinct``); a group whose values are all NULL gets an empty array.

    Rows are first counted per (group, value) with a map-side combine, so a group's
    repeats never travel one by one; only its distinct values are gathered, and the
    repeats are expanded again in the final array.
    """
    keys = [quote(g) for g in group_by]
    v = F.col(quote(value))
    counted = df.groupBy(*keys, v.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    pair = F.when(F.col("_v").isNotNull(), F.struct(F.col("_v"), F.col("_n")))
    pairs = counted.groupBy(*keys).agg(F.sort_array(F.collect_list(pair)).alias("_pairs"))
    if distinct:
        values = F.transform("_pairs", lambda p: p["_v"])
    else:
        values = F.flatten(F.transform(
            "_pairs", lambda p: F.array_repeat(p["_v"], p["_n"].cast("int"))))
    return pairs.select(*keys, values.alias(name))
