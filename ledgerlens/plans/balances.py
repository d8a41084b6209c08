"""Balances of accounts over time: checking them line by line, and averaging them per month.

An account's lines are only ever sorted within one day. What must cross days is one
balance per account and day, so a busy account is spread over as many groups as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import exact_money, parse_day, reported_money


def _cents(amount: Column | str) -> Column:
    return reported_money(exact_money(amount))


def unexplained_balances(lines: DataFrame) -> DataFrame:
    """Lines whose balance isn't the account's previous balance plus their own movement.

    Lines of an account follow each other by (day, LINE_ID); copies of a line count once,
    and lines without a valid day are left out. A line is only checked when it and the one
    just before it both have a balance.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    dated = lines.select(
        "Account_No", "LINE_ID", parse_day("DATE").alias("day"),
        (F.coalesce(_cents("DEPOSIT_AMT"), zero) - F.coalesce(_cents("WITHDRAWAL_AMT"), zero))
        .cast("decimal(18,2)").alias("movement"),
        _cents("BALANCE_AMT").alias("balance")).where(F.col("day").isNotNull())

    by_day = Window.partitionBy("Account_No").orderBy("day")
    # held in a struct, so that a missing balance isn't passed over for an older one
    opening = (dated.groupBy("Account_No", "day")
               .agg(F.max_by(F.struct("balance"), F.col("LINE_ID")).alias("last"))
               .select("Account_No", "day", F.lag("last").over(by_day)["balance"].alias("opening")))

    within_day = Window.partitionBy("Account_No", "day").orderBy("LINE_ID")
    previous_id = F.lag("LINE_ID").over(within_day)
    checked = (dated.join(opening, ["Account_No", "day"])
               .withColumn("previous_id", previous_id)
               .withColumn("previous_balance", F.when(previous_id.isNull(), F.col("opening"))
                           .otherwise(F.lag("balance").over(within_day)))
               # a copy follows its own line; only the first of them meets the line before
               .where(F.col("previous_id").isNull() | (F.col("previous_id") != F.col("LINE_ID"))))
    difference = F.col("balance") - (F.col("previous_balance") + F.col("movement"))
    return (checked.withColumn("difference", difference.cast("decimal(18,2)"))
            .where(F.col("difference") != 0)
            .select("Account_No", "LINE_ID", "day", "previous_balance", "movement", "balance",
                    "difference"))


def monthly_average_balance(lines: DataFrame) -> DataFrame:
    """Mean and lowest end-of-day balance per account and month.

    A day's balance is that of its line with the greatest LINE_ID among those with a
    balance, and holds until the account's next such day. Days count from the account's
    first to its last day with a balance. Balances are kept as spans of days and cut at
    month ends, so a quiet account costs one row a month, not one a day.
    """
    closing = (lines.select("Account_No", parse_day("DATE").alias("day"), "LINE_ID", "BALANCE_AMT")
               .where(F.col("day").isNotNull() & F.col("BALANCE_AMT").isNotNull())
               .groupBy("Account_No", "day")
               .agg(_cents(F.max_by("BALANCE_AMT", "LINE_ID")).alias("balance")))
    next_day = F.lead("day").over(Window.partitionBy("Account_No").orderBy("day"))
    spans = closing.withColumn("until", F.coalesce(F.date_sub(next_day, 1), F.col("day")))
    months = F.sequence(F.trunc("day", "month"), F.trunc("until", "month"), F.expr("interval 1 month"))
    pieces = (spans.withColumn("first", F.explode(months))
              .withColumn("n", F.datediff(F.least("until", F.last_day("first")),
                                          F.greatest("day", "first")) + 1))
    total = F.sum(F.col("balance") * F.col("n"))
    return (pieces.groupBy("Account_No", F.date_format("first", "yyyy-MM").alias("month"))
            .agg(F.sum("n").cast("int").alias("days"),
                 reported_money(total / F.sum("n")).alias("average_balance"),
                 F.min("balance").alias("lowest_balance")))
