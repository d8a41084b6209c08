"""Money that moves between accounts: withdrawals matched to equal deposits, and who is linked by them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import exact_money, parse_day, reported_money
from ledgerlens.operators.groups import connected_groups
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.sinks import write_parquet

DEFAULT_DAYS = 3


def match_transfers(lines: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Withdrawals with an equal deposit on another account on the same day or up to ``days`` days later.

    One row for each such withdrawal: the candidate with the earliest day, then the lowest LINE_ID,
    and the number of candidates. Copies of a line count once. Withdrawals and deposits never meet
    in pairs: deposits are summed up per amount and day first, with the lowest line and the lowest
    one of any other account, so an amount that very many lines share costs no more than others.
    """
    checkpoint_root(lines.sparkSession)
    dated = lines.select("LINE_ID", "Account_No", parse_day("DATE").alias("day"), "WITHDRAWAL_AMT", "DEPOSIT_AMT").where("day IS NOT NULL")
    per_account = (dated.where("DEPOSIT_AMT > 0 AND WITHDRAWAL_AMT IS NULL")
                   .groupBy(F.col("DEPOSIT_AMT").alias("amount"), F.col("day").alias("deposit_day"), "Account_No")
                   .agg(F.count_distinct("LINE_ID").alias("own"), F.min("LINE_ID").alias("line")).checkpoint())
    by_line = Window.partitionBy("amount", "deposit_day").orderBy("line")
    lowest = per_account.withColumn("place", F.row_number().over(by_line)).where("place <= 2")
    candidate = F.struct("line", F.col("Account_No").alias("account"))
    per_day = (per_account.groupBy("amount", "deposit_day").agg(F.sum("own").alias("all"))
               .join(lowest.groupBy("amount", "deposit_day").agg(F.min(F.when(F.col("place") == 1, candidate)).alias("first"),
                                                                 F.min(F.when(F.col("place") == 2, candidate)).alias("second")),
                     ["amount", "deposit_day"]).checkpoint())

    withdrawals = (dated.where("WITHDRAWAL_AMT > 0 AND DEPOSIT_AMT IS NULL")
                   .select("LINE_ID", "Account_No", "day", F.col("WITHDRAWAL_AMT").alias("amount")))
    window = F.sequence(F.lit(0), F.lit(days))
    tried = withdrawals.withColumn("deposit_day", F.explode(F.transform(window, lambda k: F.date_add("day", k))))
    met = (tried.join(per_day, ["amount", "deposit_day"])
           .join(per_account.drop("line"), ["amount", "deposit_day", "Account_No"], "left")
           .withColumn("others", F.col("all") - F.coalesce("own", F.lit(0))).where("others > 0")
           .withColumn("best", F.when(F.col("first.account") != F.col("Account_No"), F.col("first")).otherwise(F.col("second"))))
    # Copies of a withdrawal meet the same days, so each of them is taken once.
    once = met.groupBy("LINE_ID", "deposit_day").agg(*[F.first(c).alias(c) for c in ("Account_No", "day", "amount", "best", "others")])
    best = F.min(F.struct("deposit_day", "best")).alias("match")
    return (once.groupBy("LINE_ID").agg(*[F.first(c).alias(c) for c in ("Account_No", "day", "amount")], best, F.sum("others").alias("candidates"))
            .select(F.col("LINE_ID").alias("withdrawal_line"), F.col("Account_No").alias("from_account"), F.col("day").alias("withdrawal_day"),
                    "amount", F.col("match.best.line").alias("deposit_line"), F.col("match.best.account").alias("to_account"),
                    F.col("match.deposit_day").alias("deposit_day"), "candidates"))


def account_groups(transfers: DataFrame) -> DataFrame:
    """Accounts that transfers link, directly or through others, with what each sent and received."""
    amount, none = exact_money("amount"), F.lit(0).cast("decimal(28,10)")
    moved = (transfers.select(F.col("from_account").alias("Account_No"), amount.alias("out"), none.alias("into"))
             .unionAll(transfers.select("to_account", none, amount)))
    totals = moved.groupBy("Account_No").agg(reported_money(F.sum("out")).alias("sent"), reported_money(F.sum("into")).alias("received"))
    groups = connected_groups(transfers, "from_account", "to_account").withColumnRenamed("node", "Account_No")
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_accounts"))
    return groups.join(sizes, "group_id").join(totals, "Account_No").select(
        "Account_No", "group_id", "group_accounts", "sent", "received")


def run_network_job(lines: DataFrame, base: str) -> dict[str, str]:
    """Write the matched transfers and the account groups under ``base``, replacing earlier output; returns the paths."""
    paths = {name: f"{base.rstrip('/')}/{name}" for name in ("transfers", "groups")}
    write_parquet(match_transfers(lines), paths["transfers"])
    write_parquet(account_groups(lines.sparkSession.read.parquet(paths["transfers"])), paths["groups"])
    return paths
