"""Ledger queries over the stored statement lines, each a function of (spark, data_dir).

Every query reads the whole ``bank_txn`` table of ``data_dir``. Queries that must write
files put them under :func:`ledgerlens.session.output_dir` and return what they wrote,
read back.

The ``*_SQL`` constants state in DuckDB SQL, over the same table, what the query beside
them returns; the tests run both and compare.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import (
    money_mean,
    parse_day,
    transaction_amount,
    transaction_type,
)
from ledgerlens.operators.columns import derive_columns, drop_columns, select_columns
from ledgerlens.operators.dedup import group_count
from ledgerlens.plans import account_reports as R
from ledgerlens.plans import balances as B
from ledgerlens.plans import ledger as L
from ledgerlens.plans import statement_job as J
from ledgerlens.plans.reconcile import reconcile_deliveries
from ledgerlens.session import output_dir
from ledgerlens.sources.sinks import read_csv_back, write_csv, write_parquet
from ledgerlens.sources.tables import delivered_lines, statement_lines, table_path

# Curated lines: the raw columns without the export flag, plus type and amount.
_CURATED = """
  SELECT Account_No, DATE, TRANSACTION_DETAILS, CHQ_NO, VALUE_DATE,
         WITHDRAWAL_AMT, DEPOSIT_AMT,
         CASE WHEN WITHDRAWAL_AMT IS NULL THEN 'CR'
              WHEN DEPOSIT_AMT IS NULL THEN 'DR' END AS TransactionType,
         CASE WHEN WITHDRAWAL_AMT IS NULL THEN DEPOSIT_AMT
              WHEN DEPOSIT_AMT IS NULL THEN WITHDRAWAL_AMT ELSE 0.0 END AS TransactionAmount,
         BALANCE_AMT, LINE_ID
  FROM bank_txn"""

# The day an exact yyyy-MM-dd text denotes, else NULL.
_DAY = """CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"""

_CURATED_DAY = f"""
  SELECT Account_No, {_DAY.format(c='DATE')} AS DATE, TRANSACTION_DETAILS, CHQ_NO,
         VALUE_DATE, WITHDRAWAL_AMT, DEPOSIT_AMT, TransactionType, TransactionAmount,
         BALANCE_AMT, LINE_ID
  FROM ({_CURATED})"""


def _money(col: str) -> str:
    return f"CAST(ROUND(SUM(CAST({col} AS DECIMAL(28,10))), 2) AS DECIMAL(18,2))"


def _dedup_totals(lines: str) -> str:
    return f"""
WITH lines AS ({lines}),
survivors AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY Account_No, DATE, TransactionType, TransactionAmount
      ORDER BY LINE_ID) AS rn
    FROM lines) WHERE rn = 1)
SELECT Account_No, {_money('WITHDRAWAL_AMT')} AS Total_Withdrawal,
       {_money('DEPOSIT_AMT')} AS Total_Deposit
FROM survivors GROUP BY Account_No"""


CURATED_LEDGER_SQL = _CURATED

DROP_EXPORT_FLAG_SQL = """
SELECT Account_No, DATE, TRANSACTION_DETAILS, CHQ_NO, VALUE_DATE, WITHDRAWAL_AMT,
       DEPOSIT_AMT, BALANCE_AMT, LINE_ID FROM bank_txn"""

SELECTED_COLUMNS_SQL = "SELECT LINE_ID, CHQ_NO, Account_No, BALANCE_AMT FROM bank_txn"

DERIVED_COLUMNS_SQL = f"""
SELECT Account_No, {_DAY.format(c='DATE')} AS DATE, TRANSACTION_DETAILS, CHQ_NO,
       VALUE_DATE, WITHDRAWAL_AMT, DEPOSIT_AMT, BALANCE_AMT, EXPORT_FLAG, LINE_ID,
       CASE WHEN WITHDRAWAL_AMT IS NULL THEN DEPOSIT_AMT
            WHEN DEPOSIT_AMT IS NULL THEN WITHDRAWAL_AMT ELSE 0.0 END AS TransactionAmount
FROM bank_txn"""

TRANSACTION_AMOUNT_SQL = f"""
SELECT LINE_ID, WITHDRAWAL_AMT, DEPOSIT_AMT, TransactionAmount FROM ({_CURATED})"""

TRANSACTION_TYPE_SQL = f"""
SELECT LINE_ID, WITHDRAWAL_AMT, DEPOSIT_AMT, TransactionType FROM ({_CURATED})"""

PARSED_DAY_SQL = f"SELECT LINE_ID, DATE, {_DAY.format(c='DATE')} AS day FROM bank_txn"

MEAN_WITHDRAWAL_SQL = """
SELECT Account_No,
       CAST(ROUND(AVG(CAST(WITHDRAWAL_AMT AS DECIMAL(28,10))), 2) AS DECIMAL(18,2))
         AS Mean_Withdrawal
FROM bank_txn WHERE WITHDRAWAL_AMT IS NOT NULL GROUP BY Account_No"""

CHEQUE_LINES_SQL = f"SELECT * FROM ({_CURATED}) WHERE CHQ_NO IS NOT NULL"
CREDIT_LINES_SQL = f"SELECT * FROM ({_CURATED}) WHERE TransactionType = 'CR'"
DEBIT_LINES_SQL = f"SELECT * FROM ({_CURATED}) WHERE TransactionType = 'DR'"

LINES_ON_DAY_SQL = f"SELECT * FROM ({_CURATED_DAY}) WHERE DATE = DATE '2023-08-16'"

LINES_IN_RANGE_SQL = f"""
SELECT * FROM ({_CURATED_DAY})
WHERE DATE BETWEEN DATE '2023-08-16' AND DATE '2024-08-16'"""

BUSY_DEBIT_GROUPS_SQL = f"""
SELECT Account_No, TransactionType, count(*) AS count FROM ({_CURATED})
GROUP BY Account_No, TransactionType
HAVING count(*) > 100 AND TransactionType = 'DR'"""

CHEQUE_LINES_PER_ACCOUNT_SQL = """
SELECT Account_No, count(*) AS cheque_lines FROM bank_txn
WHERE CHQ_NO IS NOT NULL GROUP BY Account_No"""

AMOUNT_BANDS_SQL = f"""
SELECT LINE_ID, TransactionAmount,
       CASE WHEN TransactionAmount >= 100000 THEN 'large'
            WHEN TransactionAmount >= 1000 THEN 'medium'
            WHEN TransactionAmount >= 0 THEN 'small' END AS band
FROM ({_CURATED})"""

NULL_FLAGS_SQL = """
SELECT LINE_ID, CHQ_NO IS NOT NULL AS is_cheque, WITHDRAWAL_AMT IS NULL AS no_withdrawal
FROM bank_txn"""

BUSY_ACCOUNT_LARGE_LINES_SQL = f"""
SELECT * FROM ({_CURATED_DAY})
WHERE Account_No = '399000000017' AND TransactionAmount > 1000000
  AND DATE >= DATE '2024-01-01' AND DATE <= DATE '2024-03-31'"""

FIRST_LINES_SQL = f"""
SELECT * FROM ({_CURATED_DAY}) ORDER BY DATE ASC NULLS FIRST, LINE_ID ASC LIMIT 20"""

TRANSACTION_KEY_COUNTS_SQL = f"""
SELECT Account_No, DATE, TransactionType, TransactionAmount, count(*) AS count
FROM ({_CURATED}) GROUP BY ALL"""

DUPLICATE_KEYS_SQL = f"""
SELECT Account_No, DATE, TransactionType, TransactionAmount, count(*) AS count
FROM ({_CURATED_DAY}) GROUP BY ALL HAVING count(*) > 1"""

DEDUPLICATED_LINES_SQL = f"""
SELECT Account_No, DATE, TRANSACTION_DETAILS, CHQ_NO, VALUE_DATE, WITHDRAWAL_AMT,
       DEPOSIT_AMT, TransactionType, TransactionAmount, BALANCE_AMT, LINE_ID
FROM (SELECT *, row_number() OVER (
        PARTITION BY Account_No, DATE, TransactionType, TransactionAmount
        ORDER BY LINE_ID) AS rn
      FROM ({_CURATED_DAY})) WHERE rn = 1"""

ACCOUNT_SUMS_SQL = f"""
SELECT Account_No, SUM(WITHDRAWAL_AMT) AS Total_Withdrawal, SUM(DEPOSIT_AMT) AS Total_Deposit
FROM ({_CURATED}) GROUP BY Account_No"""

ACCOUNT_TOTALS_IN_RANGE_SQL = _dedup_totals(f"""
  SELECT * FROM ({_CURATED_DAY})
  WHERE DATE BETWEEN DATE '2023-08-16' AND DATE '2024-08-16'""")

ACCOUNT_TOTALS_ALL_TIME_SQL = _dedup_totals(_CURATED)

ACCOUNT_WITHDRAWALS_SQL = f"""
SELECT Account_No, {_money('WITHDRAWAL_AMT')} AS Total_Withdrawal
FROM bank_txn GROUP BY Account_No"""

SPLIT_EXPORT_SQL = f"""
SELECT 'cheque' AS dataset, * FROM ({_CURATED}) WHERE CHQ_NO IS NOT NULL
UNION ALL SELECT 'credit', * FROM ({_CURATED}) WHERE TransactionType = 'CR'
UNION ALL SELECT 'debit', * FROM ({_CURATED}) WHERE TransactionType = 'DR'"""

LABELLED_LINE_COUNTS_SQL = f"""
WITH lookup(TransactionType, label) AS (VALUES ('CR', 'Credit'), ('DR', 'Debit'))
SELECT l.label, count(*) AS lines
FROM ({_CURATED}) c LEFT JOIN lookup l ON c.TransactionType = l.TransactionType
GROUP BY l.label"""

QUARANTINED_LINES_SQL = f"""
SELECT CASE WHEN DATE IS NULL THEN 'missing_date' ELSE 'bad_date' END AS reason, *
FROM ({_CURATED}) WHERE {_DAY.format(c='DATE')} IS NULL"""

ACCOUNT_DAILY_SUMMARY_SQL = f"""
WITH survivors AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY Account_No, DATE, TransactionType, TransactionAmount
      ORDER BY LINE_ID) AS rn
    FROM ({_CURATED_DAY}) WHERE DATE IS NOT NULL) WHERE rn = 1)
SELECT Account_No, DATE AS day, count(*) AS lines,
       {_money('WITHDRAWAL_AMT')} AS withdrawals, {_money('DEPOSIT_AMT')} AS deposits
FROM survivors GROUP BY Account_No, DATE"""

ACCOUNT_MONTHLY_TOTALS_SQL = f"""
WITH survivors AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY Account_No, DATE, TransactionType, TransactionAmount
      ORDER BY LINE_ID) AS rn
    FROM ({_CURATED_DAY}) WHERE DATE IS NOT NULL) WHERE rn = 1)
SELECT Account_No, strftime(DATE, '%Y-%m') AS month,
       {_money('WITHDRAWAL_AMT')} AS Total_Withdrawal, {_money('DEPOSIT_AMT')} AS Total_Deposit
FROM survivors GROUP BY Account_No, strftime(DATE, '%Y-%m')"""

ACCOUNT_CLOSING_BALANCE_SQL = f"""
SELECT Account_No, max(day) AS last_day,
       arg_max_null(BALANCE_AMT, (day, LINE_ID)) AS closing_balance
FROM (SELECT Account_No, {_DAY.format(c='DATE')} AS day, LINE_ID, BALANCE_AMT FROM bank_txn)
WHERE day IS NOT NULL GROUP BY Account_No"""

CHEQUE_TOTALS_SQL = f"""
SELECT Account_No, count(*) AS cheque_lines,
       {_money('WITHDRAWAL_AMT')} AS cheque_withdrawals, {_money('DEPOSIT_AMT')} AS cheque_deposits
FROM bank_txn WHERE CHQ_NO IS NOT NULL GROUP BY Account_No"""

DUPLICATE_RATE_SQL = f"""
WITH k AS (
  SELECT Account_No, DATE AS day, TransactionType, TransactionAmount, count(*) AS n
  FROM ({_CURATED_DAY}) GROUP BY ALL)
SELECT Account_No, SUM(n)::BIGINT AS lines, count(*) AS transactions,
       (SUM(n) - count(*))::BIGINT AS duplicate_lines,
       (SUM(n) - count(*)) / SUM(n) AS duplicate_share
FROM k GROUP BY Account_No"""

VALUE_DATE_LAG_SQL = f"""
WITH d AS (
  SELECT Account_No,
         date_diff('day', {_DAY.format(c='DATE')},
                   coalesce({_DAY.format(c='VALUE_DATE')},
                            CASE WHEN regexp_full_match(VALUE_DATE, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                                 THEN CAST(try_strptime(VALUE_DATE, '%d/%m/%Y') AS DATE) END)) AS lag
  FROM bank_txn)
SELECT Account_No, count(*) AS dated_lines, avg(lag) AS mean_lag_days,
       min(lag) AS min_lag_days, max(lag) AS max_lag_days
FROM d WHERE lag IS NOT NULL GROUP BY Account_No"""

def _cents(col: str) -> str:
    return f"CAST(ROUND(CAST({col} AS DECIMAL(28,10)), 2) AS DECIMAL(18,2))"


UNEXPLAINED_BALANCES_SQL = f"""
WITH d AS (
  SELECT DISTINCT Account_No, LINE_ID, {_DAY.format(c='DATE')} AS day,
         CAST(coalesce({_cents('DEPOSIT_AMT')}, 0) - coalesce({_cents('WITHDRAWAL_AMT')}, 0)
              AS DECIMAL(18,2)) AS movement,
         {_cents('BALANCE_AMT')} AS balance
  FROM bank_txn),
p AS (
  SELECT *, lag(balance) OVER (PARTITION BY Account_No ORDER BY day, LINE_ID) AS previous_balance
  FROM d WHERE day IS NOT NULL)
SELECT Account_No, LINE_ID, day, previous_balance, movement, balance,
       balance - (previous_balance + movement) AS difference
FROM p WHERE balance - (previous_balance + movement) <> 0"""

MONTHLY_AVERAGE_BALANCE_SQL = f"""
WITH d AS (
  SELECT Account_No, {_DAY.format(c='DATE')} AS day, arg_max({_cents('BALANCE_AMT')}, LINE_ID) AS balance
  FROM bank_txn WHERE BALANCE_AMT IS NOT NULL GROUP BY ALL HAVING day IS NOT NULL),
s AS (
  SELECT *, coalesce(lead(day) OVER (PARTITION BY Account_No ORDER BY day) - 1, day) AS until FROM d),
e AS (
  SELECT Account_No, balance, unnest(generate_series(day, until, INTERVAL 1 DAY)) AS day FROM s),
m AS (
  SELECT Account_No, strftime(day, '%Y-%m') AS month, count(*) AS n,
         CAST(SUM(balance) * 100 AS HUGEINT) AS cents, min(balance) AS lowest_balance
  FROM e GROUP BY Account_No, month)
-- divided in whole cents, as DuckDB divides decimals in floating point
SELECT Account_No, month, CAST(n AS INTEGER) AS days,
       CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100 AS DECIMAL(18,2)) AS average_balance,
       lowest_balance
FROM m"""

RECONCILED_DELIVERIES_SQL = """
WITH l AS (SELECT DISTINCT LINE_ID, Account_No, DATE, WITHDRAWAL_AMT, DEPOSIT_AMT FROM bank_txn),
f AS (
  SELECT * FROM statement_feed
  QUALIFY row_number() OVER (PARTITION BY LINE_ID ORDER BY ARRIVED_AT DESC, FEED_ID DESC) = 1)
SELECT coalesce(l.LINE_ID, f.LINE_ID) AS LINE_ID,
       CASE WHEN l.LINE_ID IS NULL THEN 'not_in_ledger' WHEN f.LINE_ID IS NULL THEN 'not_delivered'
            ELSE 'changed' END AS status,
       l.Account_No, f.Account_No, l.DATE, f.DATE, l.WITHDRAWAL_AMT, f.WITHDRAWAL_AMT,
       l.DEPOSIT_AMT, f.DEPOSIT_AMT
FROM l FULL JOIN f ON l.LINE_ID = f.LINE_ID
WHERE l.LINE_ID IS NULL OR f.LINE_ID IS NULL
   OR (l.Account_No, l.DATE, l.WITHDRAWAL_AMT, l.DEPOSIT_AMT)
      IS DISTINCT FROM (f.Account_No, f.DATE, f.WITHDRAWAL_AMT, f.DEPOSIT_AMT)"""

DAILY_TOTALS_SQL = f"""
SELECT day, count(*) AS lines, {_money('WITHDRAWAL_AMT')} AS withdrawals,
       {_money('DEPOSIT_AMT')} AS deposits
FROM (SELECT {_DAY.format(c='DATE')} AS day, WITHDRAWAL_AMT, DEPOSIT_AMT FROM bank_txn)
WHERE day IS NOT NULL GROUP BY day"""


def _curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.curate(L.read_raw_lines(spark, table_path(data_dir, "bank_txn")))


# -- projections and scalar expressions ------------------------------------------------

def drop_export_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines without the junk export column."""
    return drop_columns(statement_lines(spark, data_dir), L.JUNK_COLUMN)


def selected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """LINE_ID, CHQ_NO, Account_No and BALANCE_AMT, in that order."""
    return select_columns(statement_lines(spark, data_dir),
                          ["LINE_ID", "CHQ_NO", "Account_No", "BALANCE_AMT"])


def derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """DATE replaced in place by its day, and TransactionAmount appended."""
    return derive_columns(statement_lines(spark, data_dir), {
        "DATE": parse_day("DATE"),
        "TransactionAmount": transaction_amount(),
    })


def classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines without the export flag, with type and amount before the balance."""
    return L.classify(drop_columns(statement_lines(spark, data_dir), L.JUNK_COLUMN))


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's transaction amount beside its two raw amounts."""
    return statement_lines(spark, data_dir).select(
        "LINE_ID", "WITHDRAWAL_AMT", "DEPOSIT_AMT",
        transaction_amount().alias("TransactionAmount"))


def line_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's transaction type beside its two raw amounts."""
    return statement_lines(spark, data_dir).select(
        "LINE_ID", "WITHDRAWAL_AMT", "DEPOSIT_AMT",
        transaction_type().alias("TransactionType"))


def parsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's DATE text and the exact yyyy-MM-dd day it denotes (else NULL)."""
    return statement_lines(spark, data_dir).select(
        "LINE_ID", "DATE", parse_day("DATE").alias("day"))


def mean_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account with withdrawals, their exact mean as a two-place decimal."""
    lines = statement_lines(spark, data_dir).where(F.col("WITHDRAWAL_AMT").isNotNull())
    return lines.groupBy("Account_No").agg(money_mean("WITHDRAWAL_AMT").alias("Mean_Withdrawal"))


# Bands of transaction amounts, tried in order: (label, lower bound).
AMOUNT_BANDS = [("large", 100000.0), ("medium", 1000.0), ("small", 0.0)]


def amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's amount band by the first matching bound; NULL when none matches."""
    amount = transaction_amount()
    band = None
    for label, bound in AMOUNT_BANDS:
        cond = amount >= F.lit(bound)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return statement_lines(spark, data_dir).select(
        "LINE_ID", amount.alias("TransactionAmount"), band.alias("band"))


def null_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: is there a cheque number, and is the withdrawal missing."""
    return statement_lines(spark, data_dir).select(
        "LINE_ID", F.col("CHQ_NO").isNotNull().alias("is_cheque"),
        F.col("WITHDRAWAL_AMT").isNull().alias("no_withdrawal"))


# -- selections over the curated ledger ------------------------------------------------

def cheque_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.cheque_lines(_curated(spark, data_dir))


def credit_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.credit_lines(_curated(spark, data_dir))


def debit_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.debit_lines(_curated(spark, data_dir))


def transactions_on_day(spark: SparkSession, data_dir: str,
                        day: str = L.DEFAULT_DAY) -> DataFrame:
    return L.lines_on_day(_curated(spark, data_dir), day)


def transactions_in_range(spark: SparkSession, data_dir: str,
                          start: str = L.DEFAULT_START, end: str = L.DEFAULT_END) -> DataFrame:
    return L.lines_in_range(_curated(spark, data_dir), start, end)


# Predicate applied to per-(account, type) line counts, as a HAVING clause would.
BUSY_DEBIT_PREDICATE = "count > 100 AND TransactionType = 'DR'"


def busy_debit_groups(spark: SparkSession, data_dir: str,
                      predicate: str = BUSY_DEBIT_PREDICATE) -> DataFrame:
    """(account, type) groups whose line count satisfies a SQL predicate."""
    counts = group_count(_curated(spark, data_dir), ["Account_No", "TransactionType"])
    return counts.where(F.expr(predicate))


def lines_of_type_by_sql(spark: SparkSession, data_dir: str, transaction_type: str = "DR") -> DataFrame:
    """Lines of one type selected by SQL over the curated ledger; the type is a bound
    parameter, never part of the SQL text. No view stays in the session."""
    return spark.sql("SELECT * FROM {ledger} WHERE TransactionType = :type",
                     args={"type": transaction_type}, ledger=_curated(spark, data_dir))


def cheque_lines_per_account_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheque line count per account by SQL over a temporary view, which is dropped
    before the result is returned: the result keeps its own resolved plan."""
    view = f"curated_ledger_{uuid.uuid4().hex}"  # of this call alone
    _curated(spark, data_dir).createOrReplaceTempView(view)
    try:
        return spark.sql(f"""
            SELECT Account_No, count(*) AS cheque_lines FROM {view}
            WHERE CHQ_NO IS NOT NULL GROUP BY Account_No""")
    finally:
        spark.catalog.dropTempView(view)


# Account, amount floor and day window of the large-payment check.
BUSY_ACCOUNT = "399000000017"
LARGE_AMOUNT = 1000000.0
WINDOW_START, WINDOW_END = "2024-01-01", "2024-03-31"


def busy_account_large_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of one account above an amount within a day window (chained comparisons)."""
    # the day window goes through lines_in_range, whose text bounds reach the Parquet scan
    lines = L.lines_in_range(_curated(spark, data_dir), WINDOW_START, WINDOW_END)
    return (lines.where(F.col("Account_No") == F.lit(BUSY_ACCOUNT))
            .where(F.col("TransactionAmount") > F.lit(LARGE_AMOUNT))
            .where(F.col("DATE") >= F.lit(WINDOW_START).cast("date"))
            .where(F.col("DATE") <= F.lit(WINDOW_END).cast("date")))


def first_lines(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n curated lines by day (NULL first), then LINE_ID."""
    lines = L.with_day(_curated(spark, data_dir))
    return lines.orderBy(F.col("DATE").asc_nulls_first(), F.col("LINE_ID").asc()).limit(n)


# -- grouping and deduplication --------------------------------------------------------

def transaction_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count per transaction key, DATE as written."""
    return group_count(_curated(spark, data_dir), L.TRANSACTION_KEY)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction keys (by parsed day) held by more than one line."""
    return L.duplicate_report(L.with_day(_curated(spark, data_dir)))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole line per transaction key (by parsed day), the lowest LINE_ID."""
    return L.deduplicate(L.with_day(_curated(spark, data_dir)))


def account_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double sums of withdrawals and deposits per account over every line."""
    return L.account_sums(_curated(spark, data_dir))


# -- totals and exports ----------------------------------------------------------------

def account_totals_in_range(spark: SparkSession, data_dir: str,
                            start: str = L.DEFAULT_START,
                            end: str = L.DEFAULT_END) -> DataFrame:
    """Deduplicated totals per account over a day range, exported as CSV."""
    path = output_dir(spark, "account_totals_in_range", fresh=True)
    write_csv(L.account_totals(_curated(spark, data_dir), start, end), path)
    return read_csv_back(spark, path, L.TOTALS_SCHEMA)


def account_totals_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated totals per account over all lines, exported as one CSV file; the
    totals are computed in parallel and only the write is one task."""
    path = output_dir(spark, "account_totals_all_time", fresh=True)
    write_csv(L.account_totals(_curated(spark, data_dir)), path, single_file="repartition")
    return read_csv_back(spark, path, L.TOTALS_SCHEMA)


def account_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdrawals per account over every line, duplicates included."""
    return L.account_withdrawals(_curated(spark, data_dir))


def duplicate_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duplicate report of the whole ledger, exported as CSV."""
    path = output_dir(spark, "duplicate_report", fresh=True)
    write_csv(L.duplicate_report(L.with_day(_curated(spark, data_dir))), path)
    return read_csv_back(spark, path, L.DUPLICATE_REPORT_SCHEMA)


def curated_ledger_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines read against the declared schema, curated, exported as CSV."""
    path = output_dir(spark, "curated_ledger", fresh=True)
    J.write_curated(_curated(spark, data_dir), path, "csv")
    return J.read_curated(spark, path, "csv")


def split_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheque, credit and debit lines exported as three Parquet datasets, read back."""
    path = output_dir(spark, "split_export", fresh=True)
    J.write_split(_curated(spark, data_dir), path)
    return J.read_split(spark, path)


def curated_csv_sink(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The curated ledger written as CSV parts with headers, read back. Output that ``path``
    already holds is replaced; without a path the folder is new."""
    path = path or output_dir(spark, "curated_csv", fresh=True)
    write_csv(_curated(spark, data_dir), path)
    return read_csv_back(spark, path, L.CURATED_SCHEMA)


def duplicate_report_single_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duplicate report as exactly one CSV file; the report itself is computed in
    parallel and only the write is one task."""
    path = output_dir(spark, "duplicate_report_single", fresh=True)
    report = L.duplicate_report(L.with_day(_curated(spark, data_dir)))
    write_csv(report, path, single_file="repartition")
    return read_csv_back(spark, path, L.DUPLICATE_REPORT_SCHEMA)


def totals_single_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time totals as exactly one CSV file, merging partitions without a shuffle."""
    path = output_dir(spark, "totals_single", fresh=True)
    write_csv(L.account_totals(_curated(spark, data_dir)), path, single_file="coalesce")
    return read_csv_back(spark, path, L.TOTALS_SCHEMA)


def curated_parquet_sink(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The curated ledger written as Parquet, read back. Output that ``path`` already holds
    is replaced; without a path the folder is new."""
    path = path or output_dir(spark, "curated_parquet", fresh=True)
    write_parquet(_curated(spark, data_dir), path)
    return spark.read.parquet(path)


# Literal lookup from transaction type to its label.
TYPE_LABELS = [("CR", "Credit"), ("DR", "Debit")]


def labelled_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count per type label, from a literal lookup joined to the ledger.

    The lookup is two literal rows, so broadcasting it is safe at any ledger size.
    """
    lookup = spark.createDataFrame(TYPE_LABELS, "TransactionType string, label string")
    lines = statement_lines(spark, data_dir).select(
        transaction_type().alias("TransactionType"))
    joined = lines.join(F.broadcast(lookup), "TransactionType", "left")
    return joined.groupBy("label").agg(F.count(F.lit(1)).alias("lines"))


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest validation: good lines go to the curated folder, lines whose DATE cannot be
    read go to quarantine with a reason; returns the quarantined lines."""
    base = output_dir(spark, "ingest", fresh=True)
    J.validate_and_quarantine(L.read_raw_lines(spark, table_path(data_dir, "bank_txn")), base)
    return J.read_ingest(spark, base, "quarantine")


def statement_job_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole statement job and return its account totals, read back."""
    paths = J.run_statement_job(spark, table_path(data_dir, "bank_txn"),
                                output_dir(spark, "statement_job", fresh=True))
    return J.statement_job_outputs(spark, paths)["totals"]


# -- per-account reports ---------------------------------------------------------------

def account_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and day: deduplicated line count and withdrawal and deposit totals."""
    return R.daily_summary(statement_lines(spark, data_dir))


def account_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated withdrawals and deposits per account and calendar month."""
    return R.monthly_totals(statement_lines(spark, data_dir))


def account_closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's last posting day and the balance on its last line."""
    return R.closing_balance(statement_lines(spark, data_dir))


def cheque_totals_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and value of cheque lines per account."""
    return R.cheque_totals(statement_lines(spark, data_dir))


def duplicate_rate_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each account's lines repeat a transaction."""
    return R.duplicate_rate(statement_lines(spark, data_dir))


def active_accounts_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of active accounts per calendar month."""
    return R.active_accounts_per_month(statement_lines(spark, data_dir))


def value_date_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, how many days the value day trails the posting day."""
    return R.value_date_lag(statement_lines(spark, data_dir))


def unexplained_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose balance doesn't follow from the line before and their own amounts."""
    return B.unexplained_balances(statement_lines(spark, data_dir))


def monthly_average_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and lowest end-of-day balance per account and month, quiet days included."""
    return B.monthly_average_balance(statement_lines(spark, data_dir))


def reconciled_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines on which the ledger and the bank's deliveries disagree."""
    return reconcile_deliveries(statement_lines(spark, data_dir), delivered_lines(spark, data_dir))
