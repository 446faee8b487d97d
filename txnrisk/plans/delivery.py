"""Jobs that follow transactions through the topics: what was scored and alerted, when, and by which model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk import workspace
from txnrisk.functions.features import valid_features
from txnrisk.functions.messages import decode
from txnrisk.functions.times import seconds_between, utc_day
from txnrisk.operators.bursts import GAP_HOURS, MAX_AMOUNT, MIN_PAYMENTS
from txnrisk.operators.dedupe import drop_replayed
from txnrisk.plans.messages import ALERT_MESSAGES, PREDICTION_MESSAGES, TXN_MESSAGES, landed, landed_topic
from txnrisk.schemas import ALERT, FEATURE_RECORD, PREDICTION, TRANSACTION
from txnrisk.sources.topics import EARLIEST
from txnrisk.streaming.bursts import read_bursts, start_bursts
from txnrisk.streaming.overdue import LIMIT_SECONDS, read_overdue, start_overdue
from txnrisk.streaming.runs import AVAILABLE_NOW, await_all

# Of the quantile sketch: a day's 95th percentile is off by at most one rank in so many.
SKETCH_RANKS = 10_000


def alert_delivery_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day, how many transactions were scored, flagged and alerted, and how long alerts took.

    The three topics are put under each other and grouped by transaction once, so every message is
    reduced to a few columns, combined on its task and shuffled once.
    """
    of_transaction = TRANSACTION["transaction_id"]
    created = decode(
        landed(spark, sf_dir, TXN_MESSAGES), T.StructType([of_transaction, *FEATURE_RECORD.fields]), "payload", keep=("msg_ts",)
    ).where(valid_features()).select("transaction_id", F.col("msg_ts").alias("created_at"))
    scored = decode(landed(spark, sf_dir, PREDICTION_MESSAGES), T.StructType([of_transaction, PREDICTION["prediction"]]), "payload")
    alerted = decode(landed(spark, sf_dir, ALERT_MESSAGES), T.StructType([ALERT["transaction_id"]]), "payload", keep=("msg_ts",))
    seen = created.unionByName(scored.where("prediction in (0, 1)"), allowMissingColumns=True).unionByName(
        alerted.select("transaction_id", F.col("msg_ts").alias("alerted_at")), allowMissingColumns=True
    )
    transactions = seen.where("transaction_id is not null").groupBy("transaction_id").agg(
        F.min("created_at").alias("created_at"), F.max("prediction").alias("prediction"), F.min("alerted_at").alias("alerted_at")
    ).where("created_at is not null")
    # Of flagged transactions with an alert; null for all others.
    delay = F.when(F.col("prediction") == 1, seconds_between("created_at", "alerted_at"))
    return transactions.select(utc_day("created_at").alias("day"), "prediction", delay.alias("delay")).groupBy("day").agg(
        F.count("*").alias("transactions"),
        F.count("prediction").alias("scored"),
        F.count_if(F.col("prediction") == 1).alias("flagged"),
        F.count("delay").alias("alerted"),
        F.percentile_approx("delay", 0.95, SKETCH_RANKS).alias("p95_delay_s"),
    )


def overdue_alerts(spark: SparkSession, sf_dir: str, limit: float = LIMIT_SECONDS) -> DataFrame:
    """Transactions predicted as fraud without an alert within `limit` seconds, as the stream leaves them."""
    run = workspace.fresh_dir(spark, "overdue")
    topics = (landed_topic(sf_dir, table) for table in (PREDICTION_MESSAGES, ALERT_MESSAGES))
    await_all([start_overdue(spark, *topics, f"{run}/verdicts", f"{run}/checkpoint", limit, AVAILABLE_NOW, EARLIEST)])
    return read_overdue(spark, f"{run}/verdicts")


def card_testing_bursts(
    spark: SparkSession, sf_dir: str, max_amount: float = MAX_AMOUNT, gap_hours: float = GAP_HOURS, min_payments: int = MIN_PAYMENTS
) -> DataFrame:
    """Bursts of small payments by one user on the transactions topic, as the stream leaves them."""
    run = workspace.fresh_dir(spark, "bursts")
    stream = start_bursts(
        spark, landed_topic(sf_dir, TXN_MESSAGES), f"{run}/payments", f"{run}/reports", f"{run}/checkpoint",
        max_amount, gap_hours, min_payments, AVAILABLE_NOW, EARLIEST,
    )
    await_all([stream])
    return read_bursts(spark, f"{run}/payments", gap_hours, min_payments)


def model_in_force(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The model version in force when each landed prediction was made: the newest one complete by then.

    Every version is in force from its save to that of the next higher one. Predictions are
    joined with the versions of their day, so each is compared with a handful of them.
    """
    raw = drop_replayed(landed(spark, sf_dir, PREDICTION_MESSAGES).select("msg_id", "msg_ts", "payload"))
    kind = T.StructType([PREDICTION["transaction_id"], PREDICTION["prediction"]])
    made = decode(raw, kind, "payload", keep=("msg_id", "msg_ts")).where("prediction in (0, 1)").withColumn("day", utc_day("msg_ts"))

    saved = workspace.read_table(spark, sf_dir, "model_versions").where("complete")
    in_order = Window.orderBy("saved_at", "version")  # a registry holds a row for each training run
    newest = F.max(F.struct("version", "batch_key")).over(in_order)
    steps = saved.select("saved_at", newest.alias("model"))
    steps = steps.groupBy("model").agg(F.min("saved_at").alias("since"))
    until = F.lead("since").over(Window.orderBy("since", "model"))
    end = F.lit(landed(spark, sf_dir, PREDICTION_MESSAGES).agg(F.max("msg_ts")).first()[0]).cast("timestamp")
    steps = steps.select("model.*", "since", until.alias("until")).where(F.col("since") <= end)
    last_day = F.least(F.coalesce(utc_day("until"), utc_day(end)), utc_day(end))
    daily = steps.withColumn("day", F.explode(F.sequence(utc_day("since"), last_day)))
    then = (F.col("msg_ts") >= F.col("since")) & (F.col("until").isNull() | (F.col("msg_ts") < F.col("until")))
    return made.join(daily, (made["day"] == daily["day"]) & then, "left").select(
        "msg_id", "transaction_id", "prediction", "version", "batch_key"
    )
