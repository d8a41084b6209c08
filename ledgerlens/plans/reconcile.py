"""Reconciling the ledger with the lines that the bank's files delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What is compared, and the name each value is reported under.
COMPARED = {"Account_No": "account", "DATE": "date", "WITHDRAWAL_AMT": "withdrawal",
            "DEPOSIT_AMT": "deposit"}


def reconcile_deliveries(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per LINE_ID on which the ledger and the deliveries disagree.

    Of several deliveries of a line the latest counts, and of copies in the ledger any
    one. Both sides are folded to one row per LINE_ID first, which leaves them partitioned
    for the full join.
    """
    values = F.struct(*COMPARED)
    kept = ledger.groupBy("LINE_ID").agg(F.max(values).alias("ledger"))
    delivered = feed.groupBy("LINE_ID").agg(
        F.max_by(values, F.struct("ARRIVED_AT", "FEED_ID")).alias("feed"))
    both = kept.join(delivered, "LINE_ID", "full")
    same = F.lit(True)
    for column in COMPARED:
        same = same & F.col("ledger")[column].eqNullSafe(F.col("feed")[column])
    status = (F.when(F.col("ledger").isNull(), F.lit("not_in_ledger"))
              .when(F.col("feed").isNull(), F.lit("not_delivered"))
              .when(~same, F.lit("changed")))
    pairs = [F.col(side)[column].alias(f"{side}_{name}")
             for column, name in COMPARED.items() for side in ("ledger", "feed")]
    return (both.withColumn("status", status).where(F.col("status").isNotNull())
            .select("LINE_ID", "status", *pairs))
