"""Joins on a text key that denotes an integer, and outer joins that stay skew-safe.

Department ids are held as text on the employee side and as integers on the department
side. :func:`integer_key` turns the text into the integer it denotes (or NULL), so the
join is an ordinary equi-join on integers that never fails on bad text.

Spark's own full and right outer joins shuffle both sides on the key, and a key that
holds a large share of the preserved-side rows lands in one task (adaptive execution
cannot split the preserved side of an outer join). When the other side is small, the
same results are composed from joins that do not have that problem: a left (or inner)
join that can broadcast the small side, plus the small side's rows that match nothing,
found against the distinct keys of the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Optionally signed base-10 integer, leading zeros allowed.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def integer_key(text: Column | str) -> Column:
    """The 64-bit integer a text denotes, ignoring surrounding blanks; else NULL.

    ``020`` and `` 20`` give 20; ``x``, ``30.0``, the empty string, ``N/A`` and text too
    large for 64 bits give NULL.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def _keyed(left: DataFrame, left_text: str, key: str) -> DataFrame:
    return left.withColumn(key, integer_key(left_text))


def join_on_integer_text(left: DataFrame, right: DataFrame, left_text: str,
                         right_key: str, how: str = "inner") -> DataFrame:
    """Join rows whose ``left_text`` denotes the integer ``right_key``.

    ``how`` is one of inner, left, left_semi, left_anti, right, full. Left columns come
    first, then right columns; semi and anti joins return left columns only. NULL and
    malformed text never match.
    """
    key = "_join_key"
    keyed = _keyed(left, left_text, key)
    cond = F.col(key) == right[right_key]
    if how in ("inner", "left", "left_semi", "left_anti"):
        joined = keyed.join(right, cond, how)
        cols = left.columns if how in ("left_semi", "left_anti") else \
            left.columns + right.columns
        return joined.select(*[keyed[c] for c in left.columns],
                             *[right[c] for c in cols[len(left.columns):]])
    if how in ("right", "full"):
        matched = join_on_integer_text(left, right, left_text, right_key,
                                       "inner" if how == "right" else "left")
        unmatched = unmatched_right(left, right, left_text, right_key)
        padding = [F.lit(None).cast(f.dataType).alias(f.name) for f in left.schema.fields]
        return matched.unionByName(unmatched.select(*padding, *right.columns))
    raise ValueError(f"unsupported join type: {how!r}")


def unmatched_right(left: DataFrame, right: DataFrame, left_text: str,
                    right_key: str) -> DataFrame:
    """Right rows that no left row matches, found against the distinct left keys.

    The left side is reduced to its distinct keys with a map-side combine, so a key that
    many left rows share costs one row per task.
    """
    keys = (left.select(integer_key(left_text).alias("_join_key"))
            .where(F.col("_join_key").isNotNull()).distinct())
    return right.join(keys, right[right_key] == keys["_join_key"], "left_anti")


def direct_superiors(employees: DataFrame, id_col: str = "emp_id", name_col: str = "name",
                     superior_col: str = "superior_emp_id", root_marker: int = -1) -> DataFrame:
    """Each employee paired with their direct superior's id and name (one level only).

    Employees whose superior is the root marker, NULL or not on file drop out. Many
    employees share a superior, so the employee side may be skewed; the superior side is
    unique per id, which lets adaptive execution split hot keys.
    """
    e = employees.select(id_col, name_col, superior_col).alias("e")
    s = employees.select(F.col(id_col).alias("_sid"), F.col(name_col).alias("_sname"))
    joined = e.where(F.col(superior_col) != F.lit(root_marker)).join(
        s, F.col(f"e.{superior_col}") == F.col("_sid"), "inner")
    return joined.select(F.col(f"e.{id_col}").alias(id_col), F.col(f"e.{name_col}").alias(name_col),
                         F.col(f"e.{superior_col}").alias(superior_col),
                         F.col("_sname").alias(f"superior_emp_{name_col}"))
