"""Overdue alerts: transactions predicted as fraud whose alert did not arrive in time.

The predictions and the alerts topic are read as one stream, grouped by transaction. Whenever a message
of a transaction arrives, all its fraud predictions are judged again and the verdicts are written under
the micro-batch's number; a reader takes the newest verdict of each prediction. An alert may thus arrive
before its prediction or long after it, and a micro-batch that runs again replaces its own verdicts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txnrisk import workspace
from txnrisk.functions.messages import decode
from txnrisk.functions.times import seconds_between
from txnrisk.operators.alerts import flagged
from txnrisk.schemas import ALERT, PREDICTION
from txnrisk.sources.topics import LATEST, Topic, read_topic

LIMIT_SECONDS = 10.0
PARTIES = ("user_id", "merchant_id", "amount")
PREDICTED = T.StructType([PREDICTION[name] for name in ("transaction_id", *PARTIES, "prediction")])
OVERDUE = "msg_id long, predicted_at timestamp, transaction_id string, user_id string, merchant_id string, amount double"


def judged(predictions: DataFrame, alerts: DataFrame, limit: float = LIMIT_SECONDS) -> DataFrame:
    """Every fraud prediction with a transaction id, once per `msg_id`, and whether its alert is `overdue`.

    An alert is in time if its `msg_ts` is at most `limit` seconds before or after the prediction's. Both
    inputs are message frames, tables or streams. There is no watermark, since messages count however late
    they come, so a stream remembers every fraud prediction and alert: use a state store that keeps
    them on disk (RocksDB) for large topics.
    """
    frauds = flagged(decode(predictions, PREDICTED, keep=("msg_id", "msg_ts")))
    sent = decode(alerts, T.StructType([ALERT["transaction_id"]]), keep=("msg_ts",))
    prediction = F.struct("msg_id", F.col("msg_ts").alias("predicted_at"), *PARTIES)
    both = frauds.select("transaction_id", prediction.alias("fraud")).unionByName(
        sent.select("transaction_id", F.col("msg_ts").alias("sent_at")), allowMissingColumns=True
    )
    seen = both.where("transaction_id is not null").groupBy("transaction_id").agg(
        F.collect_set("fraud").alias("frauds"), F.collect_set("sent_at").alias("sent")
    )
    one = seen.select("transaction_id", "sent", F.explode("frauds").alias("fraud"))
    in_time = F.exists("sent", lambda at: F.abs(seconds_between(F.col("fraud.predicted_at"), at)) <= limit)
    return one.select(
        "fraud.msg_id", "fraud.predicted_at", "transaction_id", *(f"fraud.{name}" for name in PARTIES), (~in_time).alias("overdue")
    )


def start_overdue(
    spark: SparkSession,
    predictions: Topic,
    alerts: Topic,
    verdicts: str,
    checkpoint: str,
    limit: float = LIMIT_SECONDS,
    trigger: Mapping | None = None,
    starting: str = LATEST,
) -> StreamingQuery:
    """Starts the stream that judges fraud predictions and keeps the verdicts in the folder `verdicts`."""

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(verdicts)

    frames = [
        read_topic(spark, topic, starting, stream=True, checkpoint=f"{checkpoint}/{name}", keep=keep)
        for name, topic, keep in (("predictions", predictions, ("msg_id", "msg_ts")), ("alerts", alerts, ("msg_ts",)))
    ]
    writer = judged(*frames, limit).writeStream.outputMode("update").foreachBatch(publish)
    writer = writer.option("checkpointLocation", f"{checkpoint}/stream")
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_overdue(spark: SparkSession, verdicts: str, predicted_before=None) -> DataFrame:
    """The predictions whose alert is overdue by now.

    `predicted_before` leaves out newer predictions, whose alert may still arrive in time.
    """
    rows = workspace.read_output(spark, verdicts, f"{OVERDUE}, overdue boolean, batch_id int")
    fields = [c for c in rows.columns if c not in ("msg_id", "batch_id")]
    newest = rows.groupBy("msg_id").agg(F.max_by(F.struct(*fields), "batch_id").alias("newest")).select("msg_id", "newest.*")
    late = newest.where("overdue").drop("overdue")
    return late if predicted_before is None else late.where(F.col("predicted_at") < F.lit(predicted_before))
