"""Jobs over the landed message topics: decoding, encoding, cleaning, alerts.

Each job takes a Spark session and the folder holding the tables and returns a
DataFrame; those that publish write to a fresh folder under the session's
checkpoint root and return what a reader of that topic sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk import workspace
from txnrisk.functions import notifications
from txnrisk.functions.features import valid_features
from txnrisk.functions.messages import decode, decode_column, encode, parse_object
from txnrisk.operators.alerts import FRAUD_MESSAGE, flagged, render_notifications, to_alerts
from txnrisk.operators.dedupe import distinct_transactions, drop_replayed, first_per_key
from txnrisk.operators.model import select_features
from txnrisk.schemas import ALERT, FEATURE_RECORD, FEATURES, PREDICTION, TRANSACTION
from txnrisk.sources.topics import EARLIEST, Topic, read_topic, write_topic
from txnrisk.streaming.runs import AVAILABLE_NOW, await_all, start_sink

TXN_MESSAGES = "txn_messages"
PREDICTION_MESSAGES = "prediction_messages"
ALERT_MESSAGES = "alert_messages"
HISTORY_TABLE = "txn_history"
DOUBLE_FEATURES = ("amount", "location_score", "device_score")


def landed(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return workspace.read_table(spark, sf_dir, table)


def landed_topic(sf_dir: str, table: str) -> Topic:
    return Topic.landed_table(workspace.table_path(sf_dir, table), name=table)


def decoded_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return decode(landed(spark, sf_dir, TXN_MESSAGES), TRANSACTION, "payload", keep=("msg_id",))


def decoded_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return decode(landed(spark, sf_dir, PREDICTION_MESSAGES), PREDICTION, "payload", keep=("msg_id",))


def decoded_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return decode(landed(spark, sf_dir, ALERT_MESSAGES), ALERT, "payload", keep=("msg_id",))


# Topics as tables and streams ------------------------------------------------


def topic_source(spark: SparkSession, sf_dir: str, starting: str = EARLIEST) -> DataFrame:
    """Reads the transactions topic as a stream and returns every message value it saw.

    The stream runs until it has read everything available, into a fresh
    Parquet sink with its own checkpoint; the result is that sink's content.
    """
    run = workspace.fresh_dir(spark, "topic-source")
    stream = read_topic(
        spark, landed_topic(sf_dir, TXN_MESSAGES), starting, stream=True, checkpoint=f"{run}/checkpoint"
    )
    await_all([start_sink(stream, f"{run}/checkpoint", "parquet", f"{run}/out", AVAILABLE_NOW)])
    return workspace.read_output(spark, f"{run}/out", "value binary").select("value")


def topic_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publishes every non-null transaction payload to a new file topic and reads it back."""
    topic = Topic.directory(workspace.fresh_dir(spark, "topic-sink"), name="transactions")
    values = landed(spark, sf_dir, TXN_MESSAGES).select(F.col("payload").alias("value"))
    write_topic(values, topic)
    return read_topic(spark, topic, EARLIEST, stream=False)


def publish_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publishes stored transactions, once per id and without the label, to a new topic."""
    topic = Topic.directory(workspace.fresh_dir(spark, "publish"), name="transactions")
    stored = distinct_transactions(landed(spark, sf_dir, HISTORY_TABLE))
    write_topic(encode(stored, TRANSACTION), topic)
    return read_topic(spark, topic, EARLIEST, stream=False).select(
        F.col("value").cast("string").alias("value")
    )


# Decoding and encoding ------------------------------------------------------


def decode_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every transaction message as msg_id and the twelve typed fields."""
    return decoded_transactions(spark, sf_dir)


def decode_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every prediction message as msg_id, nine transaction fields and the prediction."""
    return decoded_predictions(spark, sf_dir)


def decode_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every alert message as msg_id and its five fields."""
    return decoded_alerts(spark, sf_dir)


def encode_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored transactions as JSON messages of the twelve fields, never the label."""
    stored = landed(spark, sf_dir, HISTORY_TABLE)
    return encode(stored, TRANSACTION, keep=("transaction_id",))


def encode_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decoded prediction records re-encoded as compact JSON without null fields."""
    return encode(decoded_predictions(spark, sf_dir), PREDICTION, keep=("msg_id",))


def encode_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decoded alert records re-encoded as JSON with null fields written as null."""
    return encode(decoded_alerts(spark, sf_dir), ALERT, keep=("msg_id",), keep_nulls=True)


# Cleaning and triage ------------------------------------------------------------


def drop_replayed_messages(spark: SparkSession, sf_dir: str, table: str = TXN_MESSAGES) -> DataFrame:
    """One row per message id of a landed topic; producer retries are kept."""
    return drop_replayed(landed(spark, sf_dir, table))


def feature_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """msg_id and the seven model inputs of every decoded transaction message."""
    raw = landed(spark, sf_dir, TXN_MESSAGES)
    return select_features(decode(raw, FEATURE_RECORD, "payload", keep=("msg_id",)), keep=("msg_id",))


def quarantine_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transaction messages that cannot be scored, with their raw payload."""
    raw = landed(spark, sf_dir, TXN_MESSAGES)
    decoded = decode(raw, FEATURE_RECORD, "payload", keep=("msg_id", "payload"))
    return decoded.where(~valid_features()).select("msg_id", "payload")


def quarantine_causes(raw: DataFrame, value: str = "payload", keep=()) -> DataFrame:
    """Each unscorable message with the first reason it cannot be scored.

    Reasons, checked in this order: `no body` (null or empty), `not one JSON
    object`, then for the first model input in model order that fails:
    `missing <field>` (name absent), `unusable <field>` (null or of the wrong
    type) or `NaN <field>`.
    """
    # Field names as the JSON reader sees them (NaN allowed); null when the body
    # is not one JSON object.
    keys = F.map_keys(parse_object(value, T.MapType(T.StringType(), T.StringType())))
    decoded = raw.select(
        *keep, F.col(value).alias("_body"), keys.alias("_keys"), decode_column(value, TRANSACTION).alias("_r")
    )
    reason = F.when(F.col("_body").isNull() | (F.length("_body") == 0), F.lit("no body")).when(
        F.col("_keys").isNull(), F.lit("not one JSON object")
    )
    for name in FEATURES:
        field = F.col(f"_r.{name}")
        reason = reason.when(~F.array_contains("_keys", name), F.lit(f"missing {name}"))
        reason = reason.when(field.isNull(), F.lit(f"unusable {name}"))
        if name in DOUBLE_FEATURES:
            reason = reason.when(F.isnan(field), F.lit(f"NaN {name}"))
    return decoded.select(*keep, reason.alias("reason")).where(F.col("reason").isNotNull())


def quarantine_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many transaction messages are quarantined for each reason, replays included."""
    causes = quarantine_causes(landed(spark, sf_dir, TXN_MESSAGES))
    return causes.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))


# Alerts and notifications ---------------------------------------------------


def fraud_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decoded prediction records whose prediction is exactly 1."""
    return flagged(decoded_predictions(spark, sf_dir))


def alert_record(spark: SparkSession, sf_dir: str, message: str = FRAUD_MESSAGE) -> DataFrame:
    """One alert record per flagged prediction message."""
    return to_alerts(flagged(decoded_predictions(spark, sf_dir)), message, keep=("msg_id",))


def render_notifications_job(
    spark: SparkSession,
    sf_dir: str,
    sender: str = notifications.DEFAULT_SENDER,
    recipient: str = notifications.DEFAULT_RECIPIENT,
) -> DataFrame:
    """A ready-to-send notification for every alert message with an amount."""
    return render_notifications(decoded_alerts(spark, sf_dir), sender, recipient)


def outbox_dedupe(
    spark: SparkSession,
    sf_dir: str,
    sender: str = notifications.DEFAULT_SENDER,
    recipient: str = notifications.DEFAULT_RECIPIENT,
) -> DataFrame:
    """One notification per transaction: the one from the earliest alert message.

    Notifications without a transaction id cannot be matched and all stay.
    """
    alerts = decoded_alerts(spark, sf_dir).where(notifications.has_amount())  # others give no notification
    return render_notifications(first_per_key(alerts, "transaction_id", "msg_id"), sender, recipient)


def recover_lost_alerts(spark: SparkSession, sf_dir: str, topic: Topic | None = None) -> DataFrame:
    """Publishes an alert for every transaction predicted as fraud that has none, and returns these alerts.

    One alert for each, from its earliest fraud prediction. They go to `topic`, by default a new one.
    Alerts that the topic already holds count too, so a second run publishes nothing.
    """
    topic = topic or Topic.directory(f"{workspace.fresh_dir(spark, 'recovered-alerts')}/alerts", name="alerts")
    frauds = flagged(decoded_predictions(spark, sf_dir)).where(F.col("transaction_id").isNotNull())
    first = first_per_key(frauds.select("msg_id", "transaction_id", "user_id", "merchant_id", "amount", "prediction"),
                          "transaction_id", "msg_id")
    published = decode(read_topic(spark, topic, EARLIEST, stream=False), ALERT)
    alerted = decoded_alerts(spark, sf_dir).select("transaction_id").union(published.select("transaction_id")).distinct()
    lost = workspace.checkpointed(to_alerts(first.join(alerted, "transaction_id", "left_anti")))
    write_topic(encode(lost, ALERT, keep_nulls=True), topic)
    return lost


# The same results in plain SQL ---------------------------------------------------

DROP_REPLAYED_MESSAGES_SQL = "SELECT DISTINCT * FROM txn_messages"
