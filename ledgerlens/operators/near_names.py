"""Joining names that differ in at most two characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

DISTANCE = 2


def _shortened(text: Column) -> Column:
    """Hashes of the text and of all texts that it becomes without one or two of its characters."""
    def without(t: Column, at: Column) -> Column:
        return F.concat(F.substring(t, F.lit(1), at), F.substring(t, at + 2, F.length(t)))

    def places(t: Column, first: Column) -> Column:
        return F.filter(F.sequence(first, F.greatest(first, F.length(t) - 1)), lambda i: i < F.length(t))

    once = F.transform(places(text, F.lit(0)), lambda i: F.struct(without(text, i).alias("t"), i.alias("i")))
    twice = F.transform(once, lambda x: F.transform(places(x["t"], x["i"]), lambda k: F.xxhash64(without(x["t"], k))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.transform(once, lambda x: F.xxhash64(x["t"])), F.flatten(twice)))


def _forms(names: DataFrame, column: str) -> DataFrame:
    """Each distinct name of a column with each of its shortened forms."""
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (names.select(column).distinct().repartition(tasks)
            .select(column, F.explode(_shortened(F.col(column))).alias("form")))


def _sharing_a_form(staff: DataFrame, payroll: DataFrame) -> DataFrame:
    """Pairs of names, ``ours`` and ``theirs``, that have a shortened form in common."""
    return _forms(staff, "ours").join(_forms(payroll, "theirs").hint("merge"), "form").select("ours", "theirs").distinct()


def near_names(staff: DataFrame, payroll: DataFrame) -> DataFrame:
    """All pairs of a ``staff`` row (``emp_id``, ``name``) and a distinct ``employee_name`` of ``payroll`` within DISTANCE.

    ``distance`` counts single characters to insert, delete or replace, in lower case; ``payroll_rows``
    is how often the payroll has exactly that name. Two names within two edits become equal when
    each loses at most two characters, so only names with such a shortened form in common are
    compared. A name has about as many forms as half the square of its length. Spark takes a table
    of forms for no larger than that of its names, so it is told to sort and merge, and not to
    collect one side, and the names are dealt to all tasks before their forms are made.
    """
    checkpoint_root(staff.sparkSession)
    counts = payroll.where("employee_name IS NOT NULL").groupBy("employee_name").agg(F.count("*").alias("payroll_rows"))
    counts = counts.withColumn("theirs", F.lower("employee_name")).checkpoint()
    staff = staff.where("name IS NOT NULL").withColumn("ours", F.lower("name"))
    near = (_sharing_a_form(staff, counts)
            .withColumn("distance", F.levenshtein("ours", "theirs")).where(F.col("distance") <= DISTANCE).checkpoint())
    return (staff.join(near.hint("merge"), "ours").join(counts.hint("merge"), "theirs")
            .select("emp_id", "name", "employee_name", "distance", "payroll_rows"))
