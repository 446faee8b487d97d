"""Bursts: runs of a user's small payments in quick succession, as when stolen cards are tried out.

A busy user may hold a large share of all payments, so runs are not found user by user. Payments are
put in order within each hour; hours of a user are then chained by their first and last payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.times import seconds_between, utc_hour

MAX_AMOUNT = 100.0
GAP_HOURS = 6.0
MIN_PAYMENTS = 3


def small_payments(transactions: DataFrame, max_amount: float = MAX_AMOUNT) -> DataFrame:
    """Payments above 0 and up to `max_amount` whose transaction and user are known."""
    named = F.col("transaction_id").isNotNull() & F.col("user_id").isNotNull()
    return transactions.where(named & (F.col("amount") > 0) & (F.col("amount") <= max_amount))


def first_messages(payments: DataFrame) -> DataFrame:
    """One row per transaction: that of its earliest message, by `msg_ts`, then `msg_id`."""
    fields = [c for c in payments.columns if c != "transaction_id"]
    first = F.min_by(F.struct(*fields), F.struct("msg_ts", "msg_id")).alias("first")
    return payments.groupBy("transaction_id").agg(first).select("transaction_id", "first.*")


def find_bursts(payments: DataFrame, gap_hours: float = GAP_HOURS, min_payments: int = MIN_PAYMENTS) -> DataFrame:
    """The longest runs of each user's payments with at most `gap_hours` from one to the next.

    `payments` has one row per payment: user_id, merchant_id, amount, msg_ts. Returns user_id, started_at,
    ended_at, payments, merchants (different ones; null doesn't count) and total_amount of runs with
    `min_payments` or more.
    """
    timed = payments.select("user_id", "merchant_id", "amount", "msg_ts", utc_hour("msg_ts").alias("hour"))
    begins = F.coalesce(seconds_between("before", "msg_ts") > gap_hours * 3600, F.lit(False)).cast("long")
    in_hour = Window.partitionBy("user_id", "hour").orderBy("msg_ts")
    timed = timed.withColumn("before", F.lag("msg_ts").over(in_hour)).withColumn("begins", begins)
    # Runs begun within the hour up to each payment; payments of the same moment share a run.
    timed = timed.withColumn("run", F.sum("begins").over(in_hour))

    hours = timed.groupBy("user_id", "hour").agg(
        F.min("msg_ts").alias("first"), F.max("msg_ts").alias("last"), F.sum("begins").alias("inside")
    )
    by_hour = Window.partitionBy("user_id").orderBy("hour")
    apart = F.coalesce(seconds_between(F.lag("last").over(by_hour), F.col("first")) > gap_hours * 3600, F.lit(True))
    hours = hours.withColumn("apart", apart.cast("long"))
    so_far = F.sum(F.col("apart") + F.col("inside")).over(by_hour) - F.col("inside")
    hours = hours.select("user_id", "hour", so_far.alias("runs_before"))

    runs = timed.join(hours, ["user_id", "hour"]).withColumn("run", F.col("runs_before") + F.col("run"))
    # Merchants first, so that a long run's payments are added up on every task.
    per_merchant = runs.groupBy("user_id", "run", "merchant_id").agg(
        F.min("msg_ts").alias("first"), F.max("msg_ts").alias("last"), F.count("*").alias("n"), F.sum("amount").alias("amount")
    )
    return per_merchant.groupBy("user_id", "run").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("payments"),
        F.count("merchant_id").alias("merchants"), F.sum("amount").alias("total_amount"),
    ).where(F.col("payments") >= min_payments).drop("run")
