"""Work on the bank's deliveries: the latest one each line could know of, and a ledger with its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import money_total, parse_day
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.sinks import write_parquet

STATE = ["Account_No", "day", "WITHDRAWAL_AMT", "DEPOSIT_AMT"]


def last_deliveries(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """For each line with a valid day, its account's latest delivery that had arrived by the end of that day.

    Both tables shrink to one row per account and day before they meet in time order, so a busy
    account is as long as the calendar, not as its lines.
    """
    checkpoint_root(lines.sparkSession)
    dated = (lines.groupBy("LINE_ID").agg(F.min(F.struct("Account_No", parse_day("DATE").alias("day"))).alias("own"))
             .select("LINE_ID", "own.*").where("day IS NOT NULL"))
    latest = F.max(F.struct("ARRIVED_AT", "FEED_ID")).alias("delivery")
    arrivals = feed.groupBy("Account_No", F.to_date("ARRIVED_AT").alias("day")).agg(latest)
    wanted = lines.select("Account_No", parse_day("DATE").alias("day")).where("day IS NOT NULL").distinct()
    both = (arrivals.unionByName(wanted, allowMissingColumns=True).groupBy("Account_No", "day").agg(F.max("delivery").alias("delivery")))
    so_far = Window.partitionBy("Account_No").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = both.select("Account_No", "day", F.max("delivery").over(so_far).alias("delivery")).checkpoint()
    return dated.join(known, ["Account_No", "day"]).select(
        "LINE_ID", "Account_No", "day", "delivery.FEED_ID", "delivery.ARRIVED_AT",
        F.datediff("day", F.to_date("delivery.ARRIVED_AT")).alias("days_since"))


def line_versions(feed: DataFrame) -> DataFrame:
    """Every state that a line had, with the time from and to which it held; deliveries without a valid day don't count.

    Of a line's rows in one file (equal ARRIVED_AT) the greatest FEED_ID counts. A state equal to the
    one before adds no version. Repeated rows change nothing.
    """
    states = (feed.withColumn("day", parse_day("DATE")).where("day IS NOT NULL").groupBy("LINE_ID", "ARRIVED_AT")
              .agg(F.max_by(F.struct(*STATE), "FEED_ID").alias("state")))
    in_time = Window.partitionBy("LINE_ID").orderBy("ARRIVED_AT")
    changed = states.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select("LINE_ID", F.row_number().over(in_time).alias("version"), "state.*", F.col("ARRIVED_AT").alias("valid_from"),
                          F.lead("ARRIVED_AT").over(in_time).alias("valid_to"))


def load_deliveries(spark: SparkSession, feed: DataFrame, base: str) -> dict[str, str]:
    """Add delivered files to the ledger under ``base`` and bring its tables up to date; returns their paths.

    Accepted and rejected rows are kept as delivered. From the accepted ones follow the version
    history, the current ledger and the totals per account. A file that is loaded again adds
    equal rows, which change none of them.
    """
    names = ("accepted", "quarantine", "history", "current", "totals")
    paths = {name: f"{base.rstrip('/')}/{name}" for name in names}
    valid = parse_day("DATE").isNotNull()
    feed.where(valid).write.mode("append").parquet(paths["accepted"])
    feed.where(~valid).write.mode("append").parquet(paths["quarantine"])
    write_parquet(line_versions(spark.read.parquet(paths["accepted"])), paths["history"])
    write_parquet(spark.read.parquet(paths["history"]).where("valid_to IS NULL").drop("valid_to"), paths["current"])
    write_parquet(spark.read.parquet(paths["current"]).groupBy("Account_No").agg(
        money_total("WITHDRAWAL_AMT").alias("withdrawals"), money_total("DEPOSIT_AMT").alias("deposits")), paths["totals"])
    return paths
