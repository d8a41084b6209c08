"""Balance checks, monthly balances, reconciled deliveries and team totals on small tables.

All accounts, amounts and staff here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from ledgerlens.operators.teams import totals_below
from ledgerlens.plans.balances import monthly_average_balance, unexplained_balances
from ledgerlens.plans.reconcile import reconcile_deliveries

LINES = ("Account_No string, DATE string, LINE_ID long, WITHDRAWAL_AMT double, DEPOSIT_AMT double, "
         "BALANCE_AMT double")


def test_unexplained_balances(spark):
    rows = [("A", "2024-01-01", 5, None, 10.0, 10.0), ("A", "2024-01-01", 6, 3.0, None, 7.0),
            ("A", "2024-01-01", 6, 3.0, None, 7.0), ("A", "2024-01-03", 2, 1.0, 0.5, 6.0),
            ("A", "2024-01-03", 2, 1.0, 0.5, 6.0), ("A", "2024-01-04", 7, None, None, None),
            ("A", "2024-01-05", 8, 1.0, None, 99.0), ("A", "2024-01-05", 9, None, None, 98.0),
            ("A", "2024-02-30", 1, None, None, 5.0), ("B", "2024-01-01", 10, None, 1.0, 50.0)]
    got = {tuple(r) for r in unexplained_balances(spark.createDataFrame(rows, LINES)).collect()}
    assert got == {("A", 2, dt.date(2024, 1, 3), Decimal("7.00"), Decimal("-0.50"), Decimal("6.00"), Decimal("-0.50")),
                   ("A", 9, dt.date(2024, 1, 5), Decimal("99.00"), Decimal("0.00"), Decimal("98.00"), Decimal("-1.00"))}


def test_monthly_average_balance_counts_quiet_days(spark):
    rows = [("A", "2024-01-30", 1, None, None, 5.0), ("A", "2024-01-30", 2, None, None, 10.0),
            ("A", "2024-01-30", 3, None, None, None), ("A", "2024-03-02", 4, None, None, 40.0),
            ("A", "bad", 5, None, None, 1.0), ("B", "2024-01-01", 6, None, None, None)]
    got = sorted(tuple(r) for r in monthly_average_balance(spark.createDataFrame(rows, LINES)).collect())
    assert got == [("A", "2024-01", 2, Decimal("10.00"), Decimal("10.00")),
                   ("A", "2024-02", 29, Decimal("10.00"), Decimal("10.00")),
                   ("A", "2024-03", 2, Decimal("25.00"), Decimal("10.00"))]


def test_reconciled_deliveries(spark):
    ledger = [(1, "A", "d", 1.0, None), (1, "A", "d", 1.0, None), (2, "A", "d", None, 2.0), (3, "A", None, 3.0, None)]
    noon, night = dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 1, 21)
    feed = [(1, noon, 1, "A", "d", 9.0, None), (2, night, 1, "A", "d", 1.0, None), (3, noon, 3, "A", None, 3.0, None),
            (4, noon, 3, "A", "x", 3.0, None), (5, noon, 4, "B", "d", None, None)]
    columns = "Account_No string, DATE string, WITHDRAWAL_AMT double, DEPOSIT_AMT double"
    got = reconcile_deliveries(spark.createDataFrame(ledger, f"LINE_ID long, {columns}"),
                               spark.createDataFrame(feed, f"FEED_ID long, ARRIVED_AT timestamp, LINE_ID long, {columns}"))
    assert {tuple(r) for r in got.collect()} == {
        (2, "not_delivered", "A", None, "d", None, None, None, 2.0, None),
        (3, "changed", "A", "A", None, "x", 3.0, 3.0, None, None),
        (4, "not_in_ledger", None, "B", None, "d", None, None, None, None)}


def _below(parents, top):
    found = set()
    for node in parents:
        seen, at = set(), parents[node]
        while at in parents and at not in seen:
            seen.add(at)
            at = parents[at]
        if top in seen and node != top:
            found.add(node)
    return found


def test_totals_below_match_a_walk(spark):
    rnd = random.Random(5)
    # a long chain, circles of one, two and six with tails, and a random forest
    parents = {n: n + 1 for n in range(1, 20)} | {20: None, 21: 21, 22: 23, 23: 22, 24: 23, 25: 99, 26: 24}
    parents |= {n: n + 1 for n in range(30, 35)} | {35: 30, 36: 33, 37: 36}
    parents |= {n: rnd.choice([rnd.randrange(40, n), None]) if n > 40 else None for n in range(40, 90)}
    salary = {n: rnd.choice([None, -1, n * 10]) for n in parents}
    df = spark.createDataFrame([(n, p, salary[n]) for n, p in parents.items()], "id long, boss long, pay long")
    expected = {}
    for n in parents:
        team = _below(parents, n)
        paid = [salary[m] for m in team if salary[m] is not None]
        expected[n] = (sum(p == n != m for m, p in parents.items()), len(team), sum(paid) if paid else None)
    assert {r[0]: tuple(r[1:]) for r in totals_below(df, "id", "boss", "pay").collect()} == expected
