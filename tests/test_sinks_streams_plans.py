"""Sinks replace earlier output, streams resume from their checkpoints, and plans keep
their scale properties (no Python in the hot path, pushed filters, no cross products)."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, normalized
from ledgerlens.plans import ledger as L
from ledgerlens.queries import ledger as Q
from ledgerlens.queries import staff as S
from ledgerlens.sources.sinks import read_csv_back, write_csv
from ledgerlens.sources.statement_csv import read_csv_declared


def _scratch(name):
    return tempfile.mkdtemp(prefix=f"run-{name}-", dir="/tmp")


def _small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_csv_write_replaces_and_every_part_has_a_header(spark, data_root):
    out = os.path.join(_scratch("csv"), "out")
    curated = L.curate(L.read_raw_lines(spark, f"{_small(data_root)}/bank_txn.parquet"))
    write_csv(curated.limit(5), out)
    write_csv(curated.repartition(3), out)
    parts = [p for p in os.listdir(out) if p.endswith(".csv")]
    assert len(parts) >= 2
    for p in parts:
        with open(os.path.join(out, p), encoding="utf-8") as f:
            assert f.readline().startswith("Account_No,DATE,")
    back = read_csv_back(spark, out, L.CURATED_SCHEMA)
    assert normalized(back.collect()) == normalized(curated.collect())


@pytest.mark.parametrize("mode", ["coalesce", "repartition"])
def test_single_file_writes(spark, data_root, mode):
    out = os.path.join(_scratch("one"), "out")
    totals = L.account_totals(L.curate(L.read_raw_lines(
        spark, f"{_small(data_root)}/bank_txn.parquet")))
    write_csv(totals.repartition(4), out, single_file=mode)
    assert len([p for p in os.listdir(out) if p.endswith(".csv")]) == 1


def test_declared_csv_read_turns_bad_cells_into_null(spark):
    folder = _scratch("bad")
    # an export row made up for the test, with a dot in the integer column
    with open(os.path.join(folder, "x.csv"), "w", encoding="utf-8") as f:
        f.write("Account No,DATE,TRANSACTION DETAILS,CHQ.NO.,VALUE DATE,WITHDRAWAL AMT,"
                "DEPOSIT AMT,BALANCE AMT,.\n")
        f.write("007,2024-01-02,shop,000123,2024-01-02,1.5,,10,.\n")
    row = read_csv_declared(spark, folder).first()
    assert row["Account_No"] == "007" and row["CHQ_NO"] == "000123"
    assert row["EXPORT_FLAG"] is None and row["DEPOSIT_AMT"] is None
    assert row["WITHDRAWAL_AMT"] == 1.5


def _landing(spark, data_root, files=3):
    landing = os.path.join(_scratch("landing"), "in")
    lines = spark.read.parquet(f"{_small(data_root)}/bank_txn.parquet")
    lines = lines.withColumn("_part", F.pmod(F.col("LINE_ID"), F.lit(files)))
    for part in range(files):
        lines.where(F.col("_part") == part).drop("_part").coalesce(1) \
            .write.mode("append").parquet(landing)
    return landing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_is_one_stage_without_python(spark, data_root):
    curated = L.curate(L.read_raw_lines(spark, f"{_small(data_root)}/bank_txn.parquet"))
    plan = _plan(curated)
    assert "Exchange" not in plan and "Python" not in plan


def test_day_range_is_pushed_into_the_scan(spark, data_root):
    curated = L.curate(L.read_raw_lines(spark, f"{_small(data_root)}/bank_txn.parquet"))
    plan = _plan(L.account_totals(curated, "2023-08-16", "2024-08-16"))
    assert "PushedFilters: [IsNotNull(DATE), GreaterThanOrEqual(DATE,2023-08-16)" in plan


def test_comma_join_is_an_equi_join(spark, data_root):
    plan = _plan(S.pairs_by_comma_join(spark, _small(data_root)))
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_sinks_leave_nothing_of_earlier_output(spark, data_root):
    base = _scratch("earlier")
    for sink, kind in ((Q.curated_csv_sink, "csv"), (Q.curated_parquet_sink, "parquet")):
        path = f"{base}/{kind}"
        spark.range(50).select(F.col("id").cast("string").alias("earlier")).repartition(7).write.format(kind).save(path)
        before = set(os.listdir(path))
        assert_same_rows(sink(spark, _small(data_root), path), _small(data_root), ["bank_txn"], Q.CURATED_LEDGER_SQL)
        assert not {name for name in before if name.startswith("part-")} & set(os.listdir(path))


def test_type_is_a_bound_parameter(spark, data_root):
    credits = Q.lines_of_type_by_sql(spark, _small(data_root), "CR")
    assert_same_rows(credits, _small(data_root), ["bank_txn"], Q.CREDIT_LINES_SQL)
    assert Q.lines_of_type_by_sql(spark, _small(data_root), "DR' OR 'a' = 'a").isEmpty()
