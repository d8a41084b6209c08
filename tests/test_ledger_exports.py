"""Exports of ledgers whose texts hold line breaks and quotes, and daily totals of late lines.

All statement lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import types as T

from ledgerlens.functions.ledger import check_day
from ledgerlens.plans import statement_job as J
from ledgerlens.plans.ledger import DUPLICATE_REPORT_SCHEMA, TOTALS_SCHEMA, curate
from ledgerlens.sources import sinks, statement_csv
from ledgerlens.sources.audit import schema_audit
from ledgerlens.sources.sinks import read_csv_back, write_csv
from ledgerlens.sources.statement_csv import STATEMENT_SCHEMA, read_csv_declared, read_csv_inferred

RAW = ("Account_No string, DATE string, TRANSACTION_DETAILS string, CHQ_NO string, VALUE_DATE string, "
       "WITHDRAWAL_AMT double, DEPOSIT_AMT double, BALANCE_AMT double, EXPORT_FLAG int, LINE_ID bigint")


def line(line_id, day, details, out=None, into=None, account="001"):
    return (account, day, details, None, day, out, into, None, None, line_id)


LINES = [line(1, "2024-01-02", "two\nlines", out=5.0), line(2, "2024-01-03", 'a "quoted"\r\nword, and more', out=7.0),
         line(3, "2024-01-04", " padded ", into=2.5), line(4, "2024-01-05", None, out=1.0, account="002")]


def stored_lines(spark, tmp_path, rows):
    path = str(tmp_path / "bank_txn.parquet")
    spark.createDataFrame(rows, RAW).write.parquet(path)
    return path


def test_job_keeps_texts_and_totals(spark, tmp_path):
    raw = stored_lines(spark, tmp_path, LINES)
    out = J.statement_job_outputs(spark, J.run_statement_job(spark, raw, str(tmp_path / "out"), "2024-01-01", "2024-12-31"))
    assert {r.Account_No: (r.Total_Withdrawal, r.Total_Deposit) for r in out["totals"].collect()} == {
        "001": (decimal.Decimal("12.00"), decimal.Decimal("2.50")), "002": (decimal.Decimal("1.00"), None)}
    expected = curate(spark.read.parquet(raw))
    assert sorted(map(str, out["curated"].collect())) == sorted(map(str, expected.collect()))


def test_job_on_an_empty_ledger(spark, tmp_path):
    out = J.statement_job_outputs(spark, J.run_statement_job(spark, stored_lines(spark, tmp_path, []), str(tmp_path / "out")))
    assert all(df.count() == 0 for df in out.values())


def test_csv_scans_return_texts_as_written(spark, tmp_path):
    path = str(tmp_path / "export")
    lines = spark.createDataFrame(LINES, RAW).select(*STATEMENT_SCHEMA.names)
    write_csv(lines, path)
    assert sorted(map(str, read_csv_declared(spark, path).collect())) == sorted(map(str, lines.collect()))


def test_job_runs_from_the_banks_own_export(spark, tmp_path):
    rows = [*LINES, line(5, "2024-01-06", "both", out=9.0, into=1.0), line(6, "2024-01-06", "both again", out=8.0, into=4.0),
            line(7, "2024-01-06", "and once more", out=8.0, into=3.0)]
    export = str(tmp_path / "export")
    write_csv(spark.createDataFrame(rows, RAW).drop("LINE_ID").toDF(
        "Account No", "DATE", "TRANSACTION DETAILS", "CHQ.NO.", "VALUE DATE", "WITHDRAWAL AMT", "DEPOSIT AMT",
        "BALANCE AMT", "."), export)
    paths = J.run_export_job(spark, export, str(tmp_path / "out"), "2024-01-01", "2024-12-31")
    totals = read_csv_back(spark, paths["totals"], TOTALS_SCHEMA)
    assert {r.Account_No: (r.Total_Withdrawal, r.Total_Deposit) for r in totals.collect()} == {
        "001": (decimal.Decimal("20.00"), decimal.Decimal("5.50")), "002": (decimal.Decimal("1.00"), None)}
    curated = spark.read.parquet(paths["curated"])
    expected = curate(spark.createDataFrame(rows, RAW)).drop("LINE_ID")
    assert sorted(map(str, curated.collect())) == sorted(map(str, expected.collect()))
    counts = {r.dataset: r["count"] for r in spark.read.parquet(paths["split"]).groupBy("dataset").count().collect()}
    assert counts == {"credit": 1, "debit": 3}
    assert [tuple(r)[1:] for r in read_csv_back(spark, paths["duplicates"], DUPLICATE_REPORT_SCHEMA).collect()] == [
        (dt.date(2024, 1, 6), None, 0.0, 3)]


def test_schema_audit_counts_cells(spark, tmp_path):
    rows = [("7", "2024-01-02", "1.5", "x"), ("8", None, "two", ""), ("9", "2024-01-03 10:00:00", None, "y\nz")]
    write_csv(spark.createDataFrame(rows, "a string, b string, c string, d string"), str(tmp_path / "cells"))
    declared = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType()),
                             T.StructField("c", T.DoubleType()), T.StructField("d", T.StringType())])
    assert [tuple(r) for r in schema_audit(spark, str(tmp_path / "cells"), declared).collect()] == [
        ("a", "int", "int", 0, 0), ("b", "string", "string", 1, 0), ("c", "double", "string", 1, 1),
        ("d", "string", "string", 1, 0)]


def test_a_number_before_a_line_break_is_text(spark, tmp_path):
    write_csv(spark.createDataFrame([("12\n", "1.5\n")], "a string, b string"), str(tmp_path / "breaks"))
    declared = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.DoubleType())])
    assert [tuple(r) for r in schema_audit(spark, str(tmp_path / "breaks"), declared).collect()] == [
        ("a", "int", "string", 0, 1), ("b", "double", "string", 0, 1)]


def test_days_mixed_with_times_are_text(spark, tmp_path):
    write_csv(spark.createDataFrame([("2024-01-02", "2024-01-02"), ("2024-01-02 10:00:00", "2024-01-03")], "a string, b string"),
              str(tmp_path / "mixed"), single_file="coalesce")
    assert read_csv_inferred(spark, str(tmp_path / "mixed")).dtypes == [("a", "string"), ("b", "date")]


@pytest.mark.parametrize("rows", [LINES, [], [line(k, "2024-01-02", f"no break {k}", out=1.0) for k in range(50)]])
def test_parts_joined_into_one_file_are_the_file_one_task_writes(spark, tmp_path, monkeypatch, rows):
    monkeypatch.setattr(sinks, "CSV_PART_ROWS", 2)
    lines = spark.createDataFrame(rows, RAW).select(*STATEMENT_SCHEMA.names)
    texts = []
    for form in ("coalesce", "join", "join"):
        write_csv(lines, str(tmp_path / "one file" / form), single_file=form)
        (file,) = (tmp_path / "one file" / form).glob("[!._]*")
        texts.append(file.read_bytes())
    assert texts[0] == texts[1] == texts[2]
    assert not list((tmp_path / "one file" / "join").glob("_parts*"))


# texts made up for the test, with line breaks and quotes in awkward places
BROKEN = ["two\nlines", '"', '\n"\n', "a\n\n\nb", '","', 'x"\n,"\r\ny', "lone\rreturn", "\n" * 40, " padded ", None, "plain", "é,\nü"]


@pytest.mark.parametrize("split_bytes", [12, 100])
@pytest.mark.parametrize("texts", [BROKEN, ["plain", 'a "quote"', None]])
def test_many_tasks_read_one_file_with_line_breaks_in_cells(spark, tmp_path, monkeypatch, split_bytes, texts):
    monkeypatch.setattr(statement_csv, "SPLIT_BYTES", split_bytes)
    lines = spark.createDataFrame([(k, text, "2024-01-02", 0.5) for k, text in enumerate(texts)],
                                  "`a\nnumber` int, text string, day string, amount double")
    write_csv(lines, str(tmp_path / "export"), single_file="coalesce")
    whole = read_csv_inferred(spark, str(tmp_path / "export"))
    split = read_csv_inferred(spark, str(tmp_path / "export"), splittable=True)
    assert split.dtypes == whole.dtypes == [("a\nnumber", "int"), ("text", "string"), ("day", "date"), ("amount", "double")]
    assert sorted(split.collect()) == sorted(whole.collect())
    assert [r.text for r in sorted(split.collect())] == texts


def test_splittable_files_of_other_forms(spark, tmp_path):
    # cells made up for the test
    for name, text in {"windows": 'a,b\r\n1,x\r\n2,"y\nz"\r\n', "header": "a,b\n", "broken header": '"a\nb",c\n',
                       "column": "a\n  \nx\n", "equal to the header": 'a,b\na,b\n"1\n",2\n'}.items():
        (tmp_path / name).write_bytes(text.encode())
        whole, split = (read_csv_inferred(spark, str(tmp_path / name), splittable=s) for s in (False, True))
        assert split.dtypes == whole.dtypes
        assert sorted(split.collect()) == sorted(whole.collect())


@pytest.mark.parametrize("bound", ["2024-W01-1", "20240101", "2024-1-01", "2024-02-30"])
def test_malformed_bounds_are_errors(bound):
    with pytest.raises(ValueError):
        check_day(bound)
