"""Card testing on the live transactions topic: bursts of small payments by one user.

Every micro-batch stores its small payments by day, under its number, and reports the bursts of the users
it saw. A payment counts once and in its place however late it comes, so bursts are found in the stored
payments, not in a window that closes. Live reports read only the days around those of their
micro-batch, so their work doesn't grow with the age of the store; `read_bursts` goes through all days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txnrisk import workspace
from txnrisk.functions.messages import decode
from txnrisk.functions.times import utc_day
from txnrisk.operators.bursts import GAP_HOURS, MAX_AMOUNT, MIN_PAYMENTS, find_bursts, first_messages, small_payments
from txnrisk.schemas import TRANSACTION
from txnrisk.sources.topics import LATEST, Topic, read_topic

PAYMENT = T.StructType([TRANSACTION[name] for name in ("transaction_id", "user_id", "merchant_id", "amount")])
STORED = "msg_id long, msg_ts timestamp, transaction_id string, user_id string, merchant_id string, amount double, day date, batch_id int"
REPORT_DAYS = 7  # before and after a micro-batch's payments that its report takes in


def start_bursts(
    spark: SparkSession,
    source: Topic,
    payments: str,
    reports: str,
    checkpoint: str,
    max_amount: float = MAX_AMOUNT,
    gap_hours: float = GAP_HOURS,
    min_payments: int = MIN_PAYMENTS,
    trigger: Mapping | None = None,
    starting: str = LATEST,
) -> StreamingQuery:
    """Starts the stream that stores small payments in the folder `payments` and reports bursts in `reports`.

    A micro-batch that runs again after a restart replaces what it had written. A report shows a burst
    as far as it lies within REPORT_DAYS of the micro-batch's payments.
    """

    def put(rows: DataFrame, folder: str, batch_id: int, *by: str) -> None:
        rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(*by, "batch_id").parquet(folder)

    def publish(batch: DataFrame, batch_id: int) -> None:
        put(first_messages(batch).withColumn("day", utc_day("msg_ts")), payments, batch_id, "day")
        stored = workspace.read_output(spark, payments, STORED)
        own = stored.where(F.col("batch_id") == batch_id)
        first, last = own.agg(F.min("day"), F.max("day")).first()
        if first is None:
            return
        reach = dt.timedelta(days=REPORT_DAYS)
        around = stored.where(F.col("day").between(first - reach, last + reach)).drop("day", "batch_id")
        seen = first_messages(around).join(own.select("user_id").distinct(), "user_id", "left_semi")
        put(find_bursts(seen, gap_hours, min_payments), reports, batch_id)

    messages = read_topic(spark, source, starting, stream=True, checkpoint=checkpoint, keep=("msg_id", "msg_ts"))
    small = small_payments(decode(messages, PAYMENT, keep=("msg_id", "msg_ts")), max_amount)
    writer = small.writeStream.foreachBatch(publish).option("checkpointLocation", f"{checkpoint}/stream")
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_bursts(
    spark: SparkSession, payments: str, gap_hours: float = GAP_HOURS, min_payments: int = MIN_PAYMENTS
) -> DataFrame:
    """All bursts among the payments stored so far."""
    stored = workspace.read_output(spark, payments, STORED).drop("day", "batch_id")
    return find_bursts(first_messages(stored), gap_hours, min_payments)
