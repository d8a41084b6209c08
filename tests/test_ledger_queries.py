"""Ledger queries against their DuckDB statements, on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows
from ledgerlens.queries import ledger as Q

CASES = [
    (Q.drop_export_flag, Q.DROP_EXPORT_FLAG_SQL),
    (Q.selected_columns, Q.SELECTED_COLUMNS_SQL),
    (Q.derived_columns, Q.DERIVED_COLUMNS_SQL),
    (Q.classified_lines, Q.CURATED_LEDGER_SQL),
    (Q.line_amounts, Q.TRANSACTION_AMOUNT_SQL),
    (Q.line_types, Q.TRANSACTION_TYPE_SQL),
    (Q.parsed_days, Q.PARSED_DAY_SQL),
    (Q.mean_withdrawal, Q.MEAN_WITHDRAWAL_SQL),
    (Q.cheque_transactions, Q.CHEQUE_LINES_SQL),
    (Q.credit_transactions, Q.CREDIT_LINES_SQL),
    (Q.debit_transactions, Q.DEBIT_LINES_SQL),
    (Q.transactions_on_day, Q.LINES_ON_DAY_SQL),
    (Q.transactions_in_range, Q.LINES_IN_RANGE_SQL),
    (Q.busy_debit_groups, Q.BUSY_DEBIT_GROUPS_SQL),
    (Q.lines_of_type_by_sql, Q.DEBIT_LINES_SQL),
    (Q.cheque_lines_per_account_by_sql, Q.CHEQUE_LINES_PER_ACCOUNT_SQL),
    (Q.amount_bands, Q.AMOUNT_BANDS_SQL),
    (Q.null_flags, Q.NULL_FLAGS_SQL),
    (Q.busy_account_large_lines, Q.BUSY_ACCOUNT_LARGE_LINES_SQL),
    (Q.first_lines, Q.FIRST_LINES_SQL),
    (Q.transaction_key_counts, Q.TRANSACTION_KEY_COUNTS_SQL),
    (Q.duplicate_keys, Q.DUPLICATE_KEYS_SQL),
    (Q.deduplicated_lines, Q.DEDUPLICATED_LINES_SQL),
    (Q.account_sums, Q.ACCOUNT_SUMS_SQL),
    (Q.account_totals_in_range, Q.ACCOUNT_TOTALS_IN_RANGE_SQL),
    (Q.account_totals_all_time, Q.ACCOUNT_TOTALS_ALL_TIME_SQL),
    (Q.account_withdrawals, Q.ACCOUNT_WITHDRAWALS_SQL),
    (Q.duplicate_report_export, Q.DUPLICATE_KEYS_SQL),
    (Q.curated_ledger_export, Q.CURATED_LEDGER_SQL),
    (Q.split_export, Q.SPLIT_EXPORT_SQL),
    (Q.curated_csv_sink, Q.CURATED_LEDGER_SQL),
    (Q.duplicate_report_single_csv, Q.DUPLICATE_KEYS_SQL),
    (Q.totals_single_csv, Q.ACCOUNT_TOTALS_ALL_TIME_SQL),
    (Q.curated_parquet_sink, Q.CURATED_LEDGER_SQL),
    (Q.labelled_line_counts, Q.LABELLED_LINE_COUNTS_SQL),
    (Q.quarantined_lines, Q.QUARANTINED_LINES_SQL),
    (Q.statement_job_totals, Q.ACCOUNT_TOTALS_IN_RANGE_SQL),
    (Q.account_daily_summary, Q.ACCOUNT_DAILY_SUMMARY_SQL),
    (Q.account_monthly_totals, Q.ACCOUNT_MONTHLY_TOTALS_SQL),
    (Q.account_closing_balance, Q.ACCOUNT_CLOSING_BALANCE_SQL),
    (Q.cheque_totals_per_account, Q.CHEQUE_TOTALS_SQL),
    (Q.duplicate_rate_per_account, Q.DUPLICATE_RATE_SQL),
    (Q.value_date_lag, Q.VALUE_DATE_LAG_SQL),
    (Q.unexplained_balances, Q.UNEXPLAINED_BALANCES_SQL),
    (Q.monthly_average_balance, Q.MONTHLY_AVERAGE_BALANCE_SQL),
    (Q.reconciled_deliveries, Q.RECONCILED_DELIVERIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(query(spark, data_dir), data_dir, ["bank_txn", "statement_feed"], sql)


def test_active_accounts_estimate_is_close(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r["month"]: r["approx_accounts"]
           for r in Q.active_accounts_per_month(spark, data_dir).collect()}
    import duckdb
    exact = dict(duckdb.sql(f"""
        SELECT strftime(CAST(try_strptime(DATE, '%Y-%m-%d') AS DATE), '%Y-%m') AS m,
               count(DISTINCT Account_No)
        FROM '{data_dir}/bank_txn.parquet'
        WHERE regexp_full_match(DATE, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
          AND try_strptime(DATE, '%Y-%m-%d') IS NOT NULL
        GROUP BY m""").fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.15 * n
