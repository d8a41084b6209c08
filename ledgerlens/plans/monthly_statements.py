"""Monthly statements of every account: numbered lines, totals, opening and closing balances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import exact_money, money_total, parse_day, reported_money


def _dated(lines: DataFrame) -> DataFrame:
    """Lines with a valid ``day`` and its ``month``; copies of a line are kept."""
    day = parse_day("DATE")
    return lines.withColumn("day", day).where("day IS NOT NULL").withColumn("month", F.date_format("day", "yyyy-MM"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Every line once, with ``number`` from 1 in the order of (day, LINE_ID) within account and month.

    Lines are only sorted within a day; the days before add their number of lines.
    """
    dated = _dated(lines).dropDuplicates(["LINE_ID"])
    before = Window.partitionBy("Account_No", "month").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (dated.groupBy("Account_No", "month", "day").agg(F.count("*").alias("n"))
            .select("Account_No", "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    within = F.row_number().over(Window.partitionBy("Account_No", "day").orderBy("LINE_ID"))
    return (dated.withColumn("place", within).join(days, ["Account_No", "day"])
            .withColumn("number", F.col("earlier") + F.col("place")).select(*dated.columns, "number"))


def statement_totals(lines: DataFrame) -> DataFrame:
    """Per account and month with lines: opening balance, number of lines, totals and closing balance.

    A balance is that of the last line, also if it has none. Copies of a line count once.
    """
    amounts = ["WITHDRAWAL_AMT", "DEPOSIT_AMT", "BALANCE_AMT"]
    once = _dated(lines.select("Account_No", "DATE", "LINE_ID", *amounts)).groupBy("Account_No", "month", "day", "LINE_ID").agg(
        *[F.first(c).alias(c) for c in amounts])
    # Held in a struct, so that a missing balance isn't passed over for an older one.
    last = F.max_by(F.struct(reported_money(exact_money("BALANCE_AMT")).alias("balance")), F.struct("day", "LINE_ID"))
    months = once.groupBy("Account_No", "month").agg(
        F.count("*").alias("lines"), money_total("WITHDRAWAL_AMT").alias("withdrawals"), money_total("DEPOSIT_AMT").alias("deposits"),
        last.alias("last"))
    opening = F.lag("last").over(Window.partitionBy("Account_No").orderBy("month"))
    return months.select("Account_No", "month", opening["balance"].alias("opening_balance"), "lines", "withdrawals", "deposits",
                         F.col("last.balance").alias("closing_balance"))


def issue_statements(lines: DataFrame, base: str, months: Sequence[str] | None = None) -> dict[str, str]:
    """Write the statement lines and totals under ``base``; returns their paths.

    Both are stored by month, and issuing some months (``yyyy-MM``) again replaces these only. Opening
    balances always come from all lines.
    """
    paths = {"lines": f"{base.rstrip('/')}/lines", "totals": f"{base.rstrip('/')}/totals"}
    chosen = F.lit(True) if months is None else F.col("month").isin(*months)
    own = lines if months is None else lines.where(F.substring("DATE", 1, 7).isin(*months))
    for name, table in (("lines", numbered_lines(own)), ("totals", statement_totals(lines))):
        (table.where(chosen).repartition("month", F.pmod(F.xxhash64("Account_No"), F.lit(16))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(paths[name]))
    return paths
