"""Transfers, statements and deliveries against their SQL, and jobs that run again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, normalized
from ledgerlens.operators import near_names
from ledgerlens.operators.groups import connected_groups
from ledgerlens.plans import deliveries as D
from ledgerlens.plans import monthly_statements as M
from ledgerlens.queries import staff
from ledgerlens.sources.tables import delivered_lines, statement_lines


def rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_one_month_is_issued_again(spark, data_root, tmp_path):
    lines = statement_lines(spark, f"{data_root}/sf0.001")
    paths = M.issue_statements(lines, str(tmp_path))
    first = {name: rows(spark.read.parquet(path)) for name, path in paths.items()}
    numbers = spark.read.parquet(paths["lines"]).groupBy("Account_No", "month").agg(
        F.count("*").alias("n"), F.max("number").alias("last"), F.count_distinct("number").alias("numbers"))
    assert numbers.where("n <> last OR n <> numbers").isEmpty()
    M.issue_statements(lines.where("DATE < '2023-06-15'"), str(tmp_path), ["2023-06"])
    again = spark.read.parquet(paths["totals"])
    assert rows(again.where("month <> '2023-06'")) == [r for r in first["totals"] if "2023-06" not in r]
    assert spark.read.parquet(paths["lines"]).where("month = '2023-06'").agg(F.max("day")).first()[0].day <= 14
    M.issue_statements(lines, str(tmp_path), ["2023-06"])
    assert {name: rows(spark.read.parquet(path)) for name, path in paths.items()} == first


def test_files_loaded_one_by_one_and_again(spark, data_root, tmp_path):
    feed = delivered_lines(spark, f"{data_root}/sf0.001")
    month = F.date_format("ARRIVED_AT", "yyyy")
    for year in ("2023", "2022", "2024", "2025", "2023"):
        paths = D.load_deliveries(spark, feed.where(month == year), str(tmp_path))
    assert rows(spark.read.parquet(paths["history"])) == rows(D.line_versions(feed))
    current = spark.read.parquet(paths["current"])
    assert current.count() == current.select("LINE_ID").distinct().count()
    assert spark.read.parquet(paths["quarantine"]).select("FEED_ID").distinct().count() == feed.count() - spark.read.parquet(
        paths["accepted"]).select("FEED_ID").distinct().count()


def test_long_chains_and_separate_groups(spark):
    links = [(f"{k:04}", f"{k + 1:04}") for k in range(200)] + [("b", "c"), ("c", "a"), ("x", "x")]
    found = dict(map(tuple, connected_groups(spark.createDataFrame(links, "p string, q string"), "p", "q").collect()))
    assert found == {**{f"{k:04}": "0000" for k in range(201)}, "a": "a", "b": "a", "c": "a", "x": "x"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_near_names_match_their_sql(spark, data_root, folder):
    assert_same_rows(staff.near_payroll_names(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", ["employee", "payroll"], staff.NEAR_NAMES_SQL)


def test_forms_of_names_are_never_broadcast(spark, tmp_path):
    # names made up for the test; stored, as Spark knows the size of files and not of rows
    spark.range(500).select(F.col("id").alias("emp_id"), F.concat(F.lit("name "), "id").alias("name")).write.parquet(f"{tmp_path}/staff")
    ours = spark.read.parquet(f"{tmp_path}/staff")
    found = staff.near_names(ours, ours.select(F.col("name").alias("employee_name")))
    forms = near_names._forms(ours, "name")
    assert forms.rdd.getNumPartitions() == 4
    for df in (found, near_names._sharing_a_form(ours.toDF("emp_id", "ours"), ours.toDF("emp_id", "theirs"))):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()


def test_short_and_swapped_names(spark):
    ours = spark.createDataFrame([(1, ""), (2, "ab"), (3, "Anna"), (4, None)], "emp_id long, name string")
    theirs = spark.createDataFrame([("ba",), ("nana",), ("Annabel",), ("ANNE",), ("ANNE",), ("",), (None,)], "employee_name string")
    found = {tuple(r) for r in staff.near_names(ours, theirs).collect()}
    assert found == {(1, "", "", 0, 1), (1, "", "ba", 2, 1), (2, "ab", "ba", 2, 1), (2, "ab", "", 2, 1),
                     (3, "Anna", "ANNE", 1, 2), (3, "Anna", "nana", 2, 1)}
