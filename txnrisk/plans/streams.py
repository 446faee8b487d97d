"""Stream jobs over the landed topics, each run until it has read everything.

A landed topic table stands in for a live topic: the streams read it from
its earliest message, write to fresh file topics and tables under the
session's checkpoint root, and stop once all available input is committed
(`availableNow`). The result is what a reader of the output sees. Pointing
the same functions at Kafka topics and a processing-time trigger gives the
long-running service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk import workspace
from txnrisk.functions import notifications
from txnrisk.functions.messages import decode
from txnrisk.plans.messages import ALERT_MESSAGES, PREDICTION_MESSAGES, TXN_MESSAGES, landed_topic
from txnrisk.plans.models import stored_history_forest
from txnrisk.schemas import ALERT, NOTIFICATION, PREDICTION, names
from txnrisk.sources.topics import EARLIEST, Topic, read_topic
from txnrisk.streaming.alerting import read_counts, start_alerting
from txnrisk.streaming.notifying import start_notifying
from txnrisk.streaming.runs import AVAILABLE_NOW, await_all
from txnrisk.streaming.scoring import PREVIEW_COLUMNS, Preview, start_scoring
from txnrisk.streaming.top_merchants import read_top_merchants, start_top_merchants
from txnrisk.streaming.totals import read_totals, start_totals


PREVIEW = "transaction_id string, amount double, age int, prediction int"


def _published(spark: SparkSession, topic: Topic, record: T.StructType) -> DataFrame:
    return decode(read_topic(spark, topic, EARLIEST, stream=False), record)


def _run_scoring(spark: SparkSession, sf_dir: str, preview: bool) -> dict[str, str]:
    """Runs the scoring stream over the whole transactions topic; returns output paths."""
    _, _, model = stored_history_forest(spark, sf_dir)
    run = workspace.fresh_dir(spark, "scoring")
    paths = {
        "predictions": f"{run}/predictions",
        "quarantine": f"{run}/quarantine",
        "preview": f"{run}/preview",
        "checkpoint": f"{run}/checkpoint",
    }
    queries = start_scoring(
        spark,
        landed_topic(sf_dir, TXN_MESSAGES),
        Topic.directory(paths["predictions"], name="predictions"),
        model,
        paths["checkpoint"],
        quarantine=paths["quarantine"],
        preview=Preview("parquet", paths["preview"]) if preview else None,
        trigger=AVAILABLE_NOW,
        starting=EARLIEST,
    )
    await_all(queries.values())
    return paths


def score_transaction_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores the transactions topic as a stream; returns the published predictions."""
    paths = _run_scoring(spark, sf_dir, preview=False)
    return _published(spark, Topic.directory(paths["predictions"]), PREDICTION)


def console_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The per-batch preview of the scoring stream, kept in a table instead of the console."""
    paths = _run_scoring(spark, sf_dir, preview=True)
    return workspace.read_output(spark, paths["preview"], PREVIEW).select(*PREVIEW_COLUMNS)


def scoring_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs predictions, quarantine and preview as three queries and counts each output."""
    paths = _run_scoring(spark, sf_dir, preview=True)
    outputs = [
        ("predictions", read_topic(spark, Topic.directory(paths["predictions"]), EARLIEST, stream=False)),
        ("quarantine", workspace.read_output(spark, paths["quarantine"], "value binary")),
        ("preview", workspace.read_output(spark, paths["preview"], PREVIEW)),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("sink"), "rows") for name, df in outputs]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _run_alerting(spark: SparkSession, source: Topic) -> dict[str, str]:
    run = workspace.fresh_dir(spark, "alerting")
    paths = {"alerts": f"{run}/alerts", "counts": f"{run}/counts", "checkpoint": f"{run}/checkpoint"}
    query = start_alerting(
        spark,
        source,
        Topic.directory(paths["alerts"], name="alerts"),
        paths["checkpoint"],
        counts=paths["counts"],
        trigger=AVAILABLE_NOW,
        starting=EARLIEST,
    )
    await_all([query])
    return paths


def alert_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Turns the predictions topic into alerts; returns the alert messages decoded."""
    paths = _run_alerting(spark, landed_topic(sf_dir, PREDICTION_MESSAGES))
    return _published(spark, Topic.directory(paths["alerts"]), ALERT)


def alert_batch_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The alert messages exactly as the per-batch publisher wrote them."""
    paths = _run_alerting(spark, landed_topic(sf_dir, PREDICTION_MESSAGES))
    return read_topic(spark, Topic.directory(paths["alerts"]), EARLIEST, stream=False).select(
        F.col("value").cast("string").alias("value")
    )


def batch_alert_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of alerts of every micro-batch of the alert stream."""
    paths = _run_alerting(spark, landed_topic(sf_dir, PREDICTION_MESSAGES))
    return read_counts(spark, paths["counts"])


def _run_notifying(spark: SparkSession, source: Topic, sender: str, recipient: str) -> str:
    run = workspace.fresh_dir(spark, "notifying")
    query = start_notifying(
        spark, source, f"{run}/outbox", f"{run}/checkpoint", sender, recipient, AVAILABLE_NOW, EARLIEST
    )
    await_all([query])
    return f"{run}/outbox"


def notification_stream(
    spark: SparkSession,
    sf_dir: str,
    sender: str = notifications.DEFAULT_SENDER,
    recipient: str = notifications.DEFAULT_RECIPIENT,
) -> DataFrame:
    """Turns the alerts topic into the outbox table; returns the outbox."""
    outbox = _run_notifying(spark, landed_topic(sf_dir, ALERT_MESSAGES), sender, recipient)
    return workspace.read_output(spark, outbox, NOTIFICATION).select(*names(NOTIFICATION))


def transactions_to_outbox(
    spark: SparkSession,
    sf_dir: str,
    sender: str = notifications.DEFAULT_SENDER,
    recipient: str = notifications.DEFAULT_RECIPIENT,
) -> DataFrame:
    """Chains scoring, alerting and notifying through their topics; returns the outbox."""
    scoring = _run_scoring(spark, sf_dir, preview=False)
    alerting = _run_alerting(spark, Topic.directory(scoring["predictions"], name="predictions"))
    outbox = _run_notifying(spark, Topic.directory(alerting["alerts"], name="alerts"), sender, recipient)
    return workspace.read_output(spark, outbox, NOTIFICATION).select(*names(NOTIFICATION))


def live_fraud_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly totals of the predictions topic, as the running stream leaves them for a dashboard."""
    run = workspace.fresh_dir(spark, "totals")
    source = landed_topic(sf_dir, PREDICTION_MESSAGES)
    await_all([start_totals(spark, source, f"{run}/totals", f"{run}/checkpoint", AVAILABLE_NOW, EARLIEST)])
    return read_totals(spark, f"{run}/totals")


def live_top_merchants(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The `k` merchants with the most flagged payments, as the running stream leaves them."""
    run = workspace.fresh_dir(spark, "top-merchants")
    source = landed_topic(sf_dir, PREDICTION_MESSAGES)
    await_all([start_top_merchants(spark, source, f"{run}/state", f"{run}/checkpoint", AVAILABLE_NOW, EARLIEST)])
    return read_top_merchants(spark, f"{run}/state", k)
