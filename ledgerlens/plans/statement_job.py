"""The whole bank-statement job, end to end, and its ingest validation.

Every output is derived from the stored raw lines, so each step reads only the columns it
uses and no amount depends on how text survives an export:

=============  ==========================================  ==================
output         content                                     format
=============  ==========================================  ==================
curated        curated ledger, one row per raw line        CSV (or Parquet)
split          cheque, credit and debit lines              Parquet, one folder
                                                           per ``dataset``
duplicates     transaction keys held by several lines      CSV
totals         per-account totals over a day range         CSV
=============  ==========================================  ==================

Every write replaces its folder, so running the job again after it was stopped midway
leaves exactly the outputs of one uninterrupted run: nothing is appended, and a folder
left half-written by the stopped run is replaced as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.ledger import parse_day
from ledgerlens.plans.ledger import (
    CURATED_COLUMNS,
    CURATED_SCHEMA,
    DEFAULT_END,
    DEFAULT_START,
    DUPLICATE_REPORT_SCHEMA,
    TOTALS_SCHEMA,
    account_totals,
    curate,
    duplicate_report,
    read_raw_lines,
    tag_split,
    with_day,
)
from ledgerlens.sources.sinks import read_csv_back, write_csv, write_parquet
from ledgerlens.sources.statement_csv import STATEMENT_SCHEMA, read_csv_declared

OUTPUTS = ("curated", "cheque", "credit", "debit", "duplicates", "totals")


def _join(base: str, leaf: str) -> str:
    return f"{base.rstrip('/')}/{leaf}"


def read_curated(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read a stored curated ledger back with its schema."""
    if fmt == "csv":
        return read_csv_back(spark, path, CURATED_SCHEMA)
    return spark.read.schema(CURATED_SCHEMA).parquet(path)


def write_curated(curated: DataFrame, path: str, fmt: str = "csv") -> None:
    if fmt == "csv":
        write_csv(curated, path)
    elif fmt == "parquet":
        write_parquet(curated, path)
    else:
        raise ValueError(f"format must be 'csv' or 'parquet': {fmt!r}")


def _partitioned(spark: SparkSession, path: str, *added: str) -> DataFrame:
    """Curated lines with added text columns, read with their schema: the folder may hold no file."""
    fields = [T.StructField(name, T.StringType()) for name in added]
    return spark.read.schema(T.StructType([*CURATED_SCHEMA.fields, *fields])).parquet(path)


def write_split(curated: DataFrame, path: str) -> None:
    """Write cheque, credit and debit lines as three Parquet datasets in one pass.

    The datasets are the ``dataset=cheque``, ``dataset=credit`` and ``dataset=debit``
    folders under ``path``; the whole folder is replaced.
    """
    tag_split(curated).write.mode("overwrite").partitionBy("dataset").parquet(path)


def read_split(spark: SparkSession, path: str) -> DataFrame:
    """The three export datasets read back as one table, tagged by ``dataset``."""
    return _partitioned(spark, path, "dataset").select("dataset", *CURATED_COLUMNS)


def split_dataset(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One of the export datasets (``cheque``, ``credit`` or ``debit``)."""
    df = _partitioned(spark, path, "dataset")
    return df.where(F.col("dataset") == F.lit(name)).select(*CURATED_COLUMNS)


def run_statement_job(spark: SparkSession, raw_path: str, out_dir: str,
                      start: str | dt.date = DEFAULT_START,
                      end: str | dt.date = DEFAULT_END,
                      curated_format: str = "csv") -> dict[str, str]:
    """Run the statement job over stored raw lines and return its output folders."""
    return write_outputs(read_raw_lines(spark, raw_path), out_dir, start, end, curated_format)


def run_export_job(spark: SparkSession, export_path: str, out_dir: str,
                   start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END) -> dict[str, str]:
    """Run the statement job from the bank's own CSV export, a file or a folder of parts.

    The export is read once, against its declared nine fields, and stored as Parquet
    beside the outputs: quoted texts may hold line breaks, so one task reads each part.
    """
    raw = _join(out_dir, "export")
    write_parquet(read_csv_declared(spark, export_path), raw)
    lines = spark.read.schema(STATEMENT_SCHEMA).parquet(raw)
    return write_outputs(lines, out_dir, start, end, "parquet")


def write_outputs(raw: DataFrame, out_dir: str, start: str | dt.date, end: str | dt.date,
                  curated_format: str = "csv") -> dict[str, str]:
    """Write every output of the job in a fixed order, each replacing its folder."""
    paths = {name: _join(out_dir, name)
             for name in ("curated", "split", "duplicates", "totals")}
    curated = curate(raw)
    write_curated(curated, paths["curated"], curated_format)

    write_split(curated, paths["split"])
    write_csv(duplicate_report(with_day(curated)), paths["duplicates"])
    write_csv(account_totals(curated, start, end), paths["totals"])
    return paths


def statement_job_outputs(spark: SparkSession, paths: dict[str, str],
                          curated_format: str = "csv") -> dict[str, DataFrame]:
    """Every output of a finished statement job, read back."""
    return {
        "curated": read_curated(spark, paths["curated"], curated_format),
        "cheque": split_dataset(spark, paths["split"], "cheque"),
        "credit": split_dataset(spark, paths["split"], "credit"),
        "debit": split_dataset(spark, paths["split"], "debit"),
        "duplicates": read_csv_back(spark, paths["duplicates"], DUPLICATE_REPORT_SCHEMA),
        "totals": read_csv_back(spark, paths["totals"], TOTALS_SCHEMA),
    }


def output_row_counts(spark: SparkSession, paths: dict[str, str],
                      curated_format: str = "csv") -> DataFrame:
    """One row per output location with the number of rows read back from it."""
    outputs = statement_job_outputs(spark, paths, curated_format)
    counted = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
               for name, df in outputs.items()]
    result = counted[0]
    for part in counted[1:]:
        result = result.unionByName(part)
    return result


# Reasons a raw line is set aside on ingest.
MISSING_DATE = "missing_date"
BAD_DATE = "bad_date"


def quarantine_reason() -> F.Column:
    """Why a curated line cannot be ingested: no DATE, or a DATE that is not a day."""
    return (F.when(F.col("DATE").isNull(), F.lit(MISSING_DATE))
            .when(parse_day("DATE").isNull(), F.lit(BAD_DATE)))


def validate_and_quarantine(raw: DataFrame, out_dir: str) -> None:
    """Curate raw lines, writing good lines to the curated folder and bad ones to the
    quarantine folder under ``out_dir``.

    One pass over the input writes both: lines are tagged with their reason (NULL when
    good) and written partitioned by ``ingest_status`` (``curated`` or ``quarantine``).
    """
    tagged = curate(raw).withColumn("reason", quarantine_reason())
    status = F.when(F.col("reason").isNull(), F.lit("curated")).otherwise(F.lit("quarantine"))
    (tagged.withColumn("ingest_status", status)
     .write.mode("overwrite").partitionBy("ingest_status").parquet(out_dir))


def read_ingest(spark: SparkSession, out_dir: str, status: str) -> DataFrame:
    """Lines of one ingest status (``curated`` or ``quarantine``), with their reason.

    The status is a partition filter, so only that folder is read; a status without
    lines gives an empty result.
    """
    df = _partitioned(spark, out_dir, "reason", "ingest_status")
    return df.where(F.col("ingest_status") == F.lit(status)).select("reason", *CURATED_COLUMNS)
