"""Ranking and distribution within partitions, safe for very large partitions.

A plain ``Window.partitionBy(dept).orderBy(salary)`` sends every row of a department to
one task, so a department holding a third of all rows becomes a third of the job in a
single task. These operators compute the same values without ever gathering a partition:

* ``rank``, ``dense_rank``, ``cume_dist`` and the partition mean depend only on how many
  rows hold each (partition, value) pair. Those counts are aggregated map-side first, the
  window runs over the small table of distinct pairs, and the result is joined back to
  the rows. Adaptive execution broadcasts that table when it is small and otherwise
  splits the hot join keys.
* ``row_number`` and ``ntile`` need distinct positions among tied rows. The rows are put in
  order across tasks by one range exchange, which cuts large partitions and runs of ties
  alike. Each range is numbered by itself and continues from the row counts of the ranges
  before it.

NULL partition values form one partition; NULL order values tie with each other and come
first in ascending order (last in descending order), as in Spark's default ordering.
The only thing gathered in one place is the set of distinct order values of one
partition, for the small window over counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.columns import quote
from ledgerlens.session import checkpoint_root

_KEY = "_rank_key"
_N = "_rank_n"
_V = "_value"


def _order_key(value: str, descending: bool) -> Column:
    c = F.col(_KEY)[_V]
    return c.desc_nulls_last() if descending else c.asc_nulls_first()


def _keyed(df: DataFrame, partition_by: Sequence[str], order_by: str) -> DataFrame:
    key = F.struct(*[F.col(quote(p)) for p in partition_by], F.col(quote(order_by)).alias(_V))
    return df.withColumn(_KEY, key)


def _partition_of_key(partition_by: Sequence[str]) -> list[Column]:
    return [F.col(_KEY)[p] for p in partition_by]


def value_stats(df: DataFrame, partition_by: Sequence[str], order_by: str,
                descending: bool = False) -> DataFrame:
    """Per distinct (partition, value): its row count ``_rank_n``, the number of rows
    ordered strictly before it ``_before``, its dense rank ``_dense`` and the
    partition's row count ``_total``. Keyed by the struct column ``_rank_key``."""
    counts = (_keyed(df, partition_by, order_by).groupBy(_KEY)
              .agg(F.count(F.lit(1)).alias(_N)))
    part = Window.partitionBy(*_partition_of_key(partition_by))
    ordered = part.orderBy(_order_key(order_by, descending))
    running = ordered.rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        _KEY, _N,
        F.coalesce(F.sum(_N).over(running), F.lit(0)).alias("_before"),
        F.row_number().over(ordered).alias("_dense"),
        F.sum(_N).over(part).alias("_total"),
    )


def _attach(df: DataFrame, stats: DataFrame, partition_by: Sequence[str],
            order_by: str, new_col: str, expr: Column) -> DataFrame:
    joined = _keyed(df, partition_by, order_by).join(stats, _KEY)
    return joined.select(*[quote(c) for c in df.columns], expr.alias(new_col))


def with_rank(df: DataFrame, partition_by: Sequence[str], order_by: str, name: str = "rank",
              descending: bool = False) -> DataFrame:
    """1 + the number of partition rows ordered strictly before the row (ties share)."""
    stats = value_stats(df, partition_by, order_by, descending)
    return _attach(df, stats, partition_by, order_by, name,
                   (F.col("_before") + 1).cast("int"))


def with_dense_rank(df: DataFrame, partition_by: Sequence[str], order_by: str,
                    name: str = "dense_rank", descending: bool = False) -> DataFrame:
    """The number of distinct values (NULL counting as one) up to and including the row's."""
    stats = value_stats(df, partition_by, order_by, descending)
    return _attach(df, stats, partition_by, order_by, name, F.col("_dense").cast("int"))


def with_cume_dist(df: DataFrame, partition_by: Sequence[str], order_by: str,
                   name: str = "cume_dist", descending: bool = False) -> DataFrame:
    """Share of the partition's rows ordered before or tied with the row."""
    stats = value_stats(df, partition_by, order_by, descending)
    return _attach(df, stats, partition_by, order_by, name,
                   ((F.col("_before") + F.col(_N)) / F.col("_total")).cast("double"))


def with_partition_mean(df: DataFrame, partition_by: Sequence[str], value: str,
                        name: str = "avg") -> DataFrame:
    """The mean of the partition's non-NULL values on every row (not a running mean).

    The means are one aggregation with a map-side partial step, joined back by partition.
    The join key is a struct, so a NULL partition value matches its own partition.
    """
    key = F.struct(*[F.col(quote(p)) for p in partition_by])
    means = df.groupBy(key.alias(_KEY)).agg(F.avg(quote(value)).alias("_mean"))
    joined = df.withColumn(_KEY, key).join(means, _KEY)
    return joined.select(*[quote(c) for c in df.columns], F.col("_mean").alias(name))


def top_ranked(df: DataFrame, partition_by: Sequence[str], order_by: str, k: int,
               name: str = "rank", descending: bool = True) -> DataFrame:
    """Rows whose rank is at most k, every row tied at the cut kept; NULL values never
    appear. Only the (partition, value) pairs that make the cut are joined back."""
    present = df.where(F.col(quote(order_by)).isNotNull())
    stats = value_stats(present, partition_by, order_by, descending)
    cut = stats.where(F.col("_before") < k)
    return _attach(present, cut, partition_by, order_by, name,
                   (F.col("_before") + 1).cast("int"))


def _positions(df: DataFrame, partition_by: Sequence[str], order_by: str,
               descending: bool, ranges: int | None) -> DataFrame:
    """Rows with a distinct 1-based position ``_pos`` in partition order and the
    partition's row count ``_total``.

    The ranges come from a sample, and could be cut elsewhere if they were computed again,
    so the exchanged rows are checkpointed before they are counted and numbered.
    """
    checkpoint_root(df.sparkSession)
    value = F.col(quote(order_by))
    order = [value.desc_nulls_last() if descending else value.asc_nulls_first(), F.col("_row")]
    keyed = (df.withColumn(_KEY, F.struct(*[F.col(quote(p)) for p in partition_by]))
             .withColumn("_row", F.monotonically_increasing_id()))
    by = [F.col(_KEY), *order]
    ranged = keyed.repartitionByRange(*by) if ranges is None else keyed.repartitionByRange(ranges, *by)
    ranged = ranged.withColumn("_range", F.spark_partition_id()).checkpoint()

    part = Window.partitionBy(_KEY)
    before = part.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(_KEY, "_range").agg(F.count(F.lit(1)).alias(_N)).select(
        _KEY, "_range", F.coalesce(F.sum(_N).over(before), F.lit(0)).alias("_offset"),
        F.sum(_N).over(part).alias("_total"))
    within = Window.partitionBy(_KEY, "_range").orderBy(*order)
    return (ranged.join(offsets, [_KEY, "_range"])
            .withColumn("_pos", F.col("_offset") + F.row_number().over(within)))


def with_row_number(df: DataFrame, partition_by: Sequence[str], order_by: str,
                    name: str = "row_number", descending: bool = False,
                    ranges: int | None = None) -> DataFrame:
    """Numbers 1..n within each partition in order; tied rows take consecutive numbers
    in no set order. ``ranges`` sets how many tasks share the rows; by default Spark's
    number of shuffle partitions."""
    pos = _positions(df, partition_by, order_by, descending, ranges)
    return pos.select(*[quote(c) for c in df.columns], F.col("_pos").cast("int").alias(name))


def ntile_of(position: Column, total: Column, n: int) -> Column:
    """Bucket 1..n of a 1-based position among ``total`` rows, as SQL ``ntile``: the
    first ``total % n`` buckets hold one row more than the others."""
    size = F.floor(total / n)
    extra = total % n
    big = extra * (size + 1)
    return (F.when(position <= big, F.floor((position - 1) / (size + 1)) + 1)
            .otherwise(extra + F.floor((position - big - 1) / size) + 1)).cast("int")


def with_ntile(df: DataFrame, partition_by: Sequence[str], order_by: str, n: int,
               name: str = "ntile", descending: bool = False,
               ranges: int | None = None) -> DataFrame:
    """Splits each partition into n ordered buckets of near-equal size."""
    if n < 1:
        raise ValueError("ntile needs n >= 1")
    pos = _positions(df, partition_by, order_by, descending, ranges)
    return pos.select(*[quote(c) for c in df.columns],
                      ntile_of(F.col("_pos"), F.col("_total"), n).alias(name))
