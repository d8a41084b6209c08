"""The bank-statement ledger: curating raw lines, selecting, deduplicating and totalling.

Raw statement lines carry nine export columns (plus a line id when they come from the
stored table). Curating them drops the junk export column, adds the transaction type and
amount, and fixes the column order. Everything downstream works on curated lines.

A *transaction key* is (Account_No, day, TransactionType, TransactionAmount). Lines that
share it are one transaction posted more than once; the one with the lowest LINE_ID is
kept. Totals are exact decimal sums, rounded once to two places.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.ledger import (
    CREDIT,
    DEBIT,
    check_day,
    money_total,
    parse_day,
    transaction_amount,
    transaction_type,
)
from ledgerlens.operators.columns import (
    drop_columns,
    normalize_column_names,
    rename_columns,
)
from ledgerlens.operators.dedup import keep_lowest, repeated_keys
from ledgerlens.sources.statement_csv import STATEMENT_SCHEMA

# Names of the export's odd headers after blanks became underscores, and what they become.
EXPORT_RENAMES = {"CHQ.NO.": "CHQ_NO", ".": "EXPORT_FLAG"}
JUNK_COLUMN = "EXPORT_FLAG"

# Raw lines as stored: the nine export columns and the statement line id.
RAW_LINE_SCHEMA = T.StructType(
    list(STATEMENT_SCHEMA.fields) + [T.StructField("LINE_ID", T.LongType(), True)])

# Curated ledger columns, in order.
CURATED_COLUMNS = [
    "Account_No", "DATE", "TRANSACTION_DETAILS", "CHQ_NO", "VALUE_DATE",
    "WITHDRAWAL_AMT", "DEPOSIT_AMT", "TransactionType", "TransactionAmount",
    "BALANCE_AMT", "LINE_ID",
]

CURATED_SCHEMA = T.StructType([
    T.StructField("Account_No", T.StringType()),
    T.StructField("DATE", T.StringType()),
    T.StructField("TRANSACTION_DETAILS", T.StringType()),
    T.StructField("CHQ_NO", T.StringType()),
    T.StructField("VALUE_DATE", T.StringType()),
    T.StructField("WITHDRAWAL_AMT", T.DoubleType()),
    T.StructField("DEPOSIT_AMT", T.DoubleType()),
    T.StructField("TransactionType", T.StringType()),
    T.StructField("TransactionAmount", T.DoubleType()),
    T.StructField("BALANCE_AMT", T.DoubleType()),
    T.StructField("LINE_ID", T.LongType()),
])

TRANSACTION_KEY = ["Account_No", "DATE", "TransactionType", "TransactionAmount"]

TOTALS_SCHEMA = T.StructType([
    T.StructField("Account_No", T.StringType()),
    T.StructField("Total_Withdrawal", T.DecimalType(18, 2)),
    T.StructField("Total_Deposit", T.DecimalType(18, 2)),
])

DUPLICATE_REPORT_SCHEMA = T.StructType([
    T.StructField("Account_No", T.StringType()),
    T.StructField("DATE", T.DateType()),
    T.StructField("TransactionType", T.StringType()),
    T.StructField("TransactionAmount", T.DoubleType()),
    T.StructField("count", T.LongType()),
])

# Day range the statement job totals by default.
DEFAULT_START = "2023-08-16"
DEFAULT_END = "2024-08-16"
DEFAULT_DAY = "2023-08-16"


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw statement lines stored as Parquet, read against the declared schema."""
    return spark.read.schema(RAW_LINE_SCHEMA).parquet(path)


def clean_export_columns(raw: DataFrame) -> DataFrame:
    """Plain column names: blanks become ``_`` and the dotted headers get their names."""
    return rename_columns(normalize_column_names(raw), EXPORT_RENAMES)


def classify(lines: DataFrame) -> DataFrame:
    """Add TransactionType and TransactionAmount just before BALANCE_AMT (else at the end)."""
    cols = [c for c in lines.columns if c not in ("TransactionType", "TransactionAmount")]
    pos = cols.index("BALANCE_AMT") if "BALANCE_AMT" in cols else len(cols)
    new = [transaction_type().alias("TransactionType"),
           transaction_amount().alias("TransactionAmount")]
    return lines.select(*[F.col(c) for c in cols[:pos]], *new,
                        *[F.col(c) for c in cols[pos:]])


def curate(raw: DataFrame) -> DataFrame:
    """Turn raw statement lines into the curated ledger.

    One row per input line, exact repeats kept; carried values unchanged (DATE and
    VALUE_DATE stay text). Only projections: no shuffle, one pass over the input.
    """
    lines = drop_columns(clean_export_columns(raw), JUNK_COLUMN)
    classified = classify(lines)
    return classified.select(*[c for c in CURATED_COLUMNS if c in classified.columns])


def with_day(lines: DataFrame, column: str = "DATE", strict: bool = False) -> DataFrame:
    """Replace the DATE text in place by the exact ``yyyy-MM-dd`` day it denotes, else NULL."""
    return lines.withColumn(column, parse_day(column, strict))


def _day_text_prefilter(column: str, start: dt.date, end: dt.date):
    # Exact yyyy-MM-dd texts sort like the days they denote, so every line whose day
    # falls in the range has its text inside the same bounds. This string comparison on
    # the stored column is pushed into the Parquet scan, which skips row groups whose
    # DATE statistics lie outside the range.
    return (F.col(column) >= F.lit(start.isoformat())) & \
        (F.col(column) <= F.lit(end.isoformat()))


def lines_in_range(lines: DataFrame, start: str | dt.date, end: str | dt.date,
                   column: str = "DATE") -> DataFrame:
    """Lines whose DATE text is a day within [start, end], both ends included, with
    DATE replaced by that day. A malformed bound raises ValueError; start after end
    gives no rows."""
    start_day, end_day = check_day(start, "start"), check_day(end, "end")
    day = parse_day(column)
    return (lines.where(_day_text_prefilter(column, start_day, end_day))
            .withColumn(column, day)
            .where(F.col(column).between(F.lit(start_day), F.lit(end_day))))


def lines_on_day(lines: DataFrame, day: str | dt.date, column: str = "DATE") -> DataFrame:
    """Lines posted on one day, with DATE replaced by the parsed day."""
    d = check_day(day, "day")
    return lines_in_range(lines, d, d, column)


def cheque_lines(curated: DataFrame) -> DataFrame:
    """Lines that carry a cheque number, whatever their type."""
    return curated.where(F.col("CHQ_NO").isNotNull())


def credit_lines(curated: DataFrame) -> DataFrame:
    """Lines of type CR (including lines with neither amount)."""
    return curated.where(F.col("TransactionType") == F.lit(CREDIT))


def debit_lines(curated: DataFrame) -> DataFrame:
    """Lines of type DR."""
    return curated.where(F.col("TransactionType") == F.lit(DEBIT))


def deduplicate(curated: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One line per transaction key, the one with the lowest LINE_ID."""
    return keep_lowest(curated, TRANSACTION_KEY, "LINE_ID", carry)


def duplicate_report(curated: DataFrame) -> DataFrame:
    """Transaction keys held by more than one line, with their line count."""
    return repeated_keys(curated, TRANSACTION_KEY)


def account_totals(curated: DataFrame, start: str | dt.date | None = None,
                   end: str | dt.date | None = None) -> DataFrame:
    """Withdrawals and deposits per account after removing duplicate transactions.

    With bounds, only lines whose day lies in [start, end] count and the key uses the
    parsed day; without, every line counts and the key uses DATE as written.

    Two aggregations: per transaction key (picking the lowest LINE_ID's amounts), then
    per account. Both combine map-side, so a busy account is spread over many tasks in
    the first and folded to one row per task before the second.

    Lines read from the bank's export have no LINE_ID. Then the lowest withdrawal of a key
    counts, and of those the lowest deposit.
    """
    if (start is None) != (end is None):
        raise ValueError("give both start and end, or neither")
    amounts = ["WITHDRAWAL_AMT", "DEPOSIT_AMT"]
    numbered = "LINE_ID" in curated.columns
    lines = curated.select(*TRANSACTION_KEY, *amounts, *(["LINE_ID"] if numbered else []))
    if start is not None:
        lines = lines_in_range(lines, start, end)
    if numbered:
        survivors = deduplicate(lines, carry=amounts)
    else:
        lowest = F.min(F.struct(*amounts)).alias("lowest")
        survivors = lines.groupBy(*TRANSACTION_KEY).agg(lowest).select("Account_No", "lowest.*")
    return (survivors.groupBy("Account_No")
            .agg(money_total("WITHDRAWAL_AMT").alias("Total_Withdrawal"),
                 money_total("DEPOSIT_AMT").alias("Total_Deposit")))


def account_withdrawals(curated: DataFrame) -> DataFrame:
    """Total withdrawals per account over every line, duplicates included."""
    return (curated.groupBy("Account_No")
            .agg(money_total("WITHDRAWAL_AMT").alias("Total_Withdrawal")))


def account_sums(curated: DataFrame) -> DataFrame:
    """Plain double sums of withdrawals and deposits per account, every line counted."""
    return (curated.groupBy("Account_No")
            .agg(F.sum("WITHDRAWAL_AMT").alias("Total_Withdrawal"),
                 F.sum("DEPOSIT_AMT").alias("Total_Deposit")))


def split_tags() -> F.Column:
    """The export datasets a curated line belongs to: cheque, credit, debit (0 to 2 tags)."""
    tags = F.array(
        F.when(F.col("CHQ_NO").isNotNull(), F.lit("cheque")),
        F.when(F.col("TransactionType") == F.lit(CREDIT), F.lit("credit")),
        F.when(F.col("TransactionType") == F.lit(DEBIT), F.lit("debit")),
    )
    return F.filter(tags, lambda t: t.isNotNull())


def tag_split(curated: DataFrame) -> DataFrame:
    """Each curated line once per dataset it belongs to, tagged in ``dataset``.

    One pass over the ledger feeds all three datasets; a cheque line is repeated once
    for the cheque set and once for its credit or debit set.
    """
    return curated.select(F.explode(split_tags()).alias("dataset"), *curated.columns)
