"""Scoring stream: transaction messages in, prediction messages out.

The model is loaded once when the stream starts and stays fixed; a newer model
is picked up on restart. Each output (predictions, quarantine, preview) is its
own streaming query with its own checkpoint, so each keeps its own progress
and a slow or failed preview never holds back the predictions. Decode, score
and encode form one narrow chain: no shuffle and no Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.messages import decode, encode
from txnrisk.operators.alerts import to_predictions
from txnrisk.operators.model import score
from txnrisk.schemas import PREDICTION, TRANSACTION
from txnrisk.sources.topics import LATEST, Topic, read_topic, write_batch, write_topic
from txnrisk.streaming.runs import start_sink

PREVIEW_COLUMNS = ("transaction_id", "amount", "age", "prediction")


@dataclass(frozen=True)
class Preview:
    """Where the per-batch preview goes: the console by default, or a table."""

    format: str = "console"
    path: str | None = None
    options: Mapping[str, str] | None = None


def position_columns(source: Topic) -> tuple[str, ...]:
    """Columns that locate a message in its topic, kept with quarantined messages."""
    if source.landed:
        return ("msg_id",)
    if source.is_kafka:
        return ("topic", "partition", "offset")
    return ()


def scoring_frames(messages: DataFrame, model: PipelineModel, keep=()) -> dict[str, DataFrame]:
    """The three outputs of scoring a message frame (table or stream).

    predictions: JSON prediction records without null fields, as `value`.
    quarantine: rows that cannot be scored, with `keep` columns and the raw
    body as `payload`. scored: the decoded and scored rows.
    """
    decoded = decode(messages, TRANSACTION, keep=(*keep, "value"))
    scored, rejected = score(decoded, model)
    predictions = encode(to_predictions(scored), PREDICTION)
    quarantine = rejected.select(*keep, F.col("value").alias("payload"))
    return {"scored": scored, "predictions": predictions, "quarantine": quarantine}


def start_scoring(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    model: PipelineModel,
    checkpoint: str,
    quarantine: str | None = None,
    preview: Preview | None = None,
    trigger: Mapping | None = None,
    starting: str = LATEST,
) -> dict[str, StreamingQuery]:
    """Starts the scoring stream and returns its queries by output name.

    `checkpoint` is a folder holding one checkpoint per output. Predictions go
    to `sink`; unscorable messages to the Parquet folder `quarantine` with
    their raw body; the optional preview shows transaction_id, amount, age
    and prediction of every scored row.
    """
    keep = position_columns(source)
    messages = read_topic(spark, source, starting, stream=True, checkpoint=checkpoint, keep=keep)
    frames = scoring_frames(messages, model, keep)
    queries = {
        "predictions": write_topic(
            frames["predictions"], sink, checkpoint=f"{checkpoint}/predictions", trigger=trigger
        )
    }
    if quarantine is not None:
        queries["quarantine"] = start_sink(
            frames["quarantine"], f"{checkpoint}/quarantine", "parquet", quarantine, trigger
        )
    if preview is not None:
        queries["preview"] = start_preview(frames["scored"], f"{checkpoint}/preview", preview, trigger)
    return queries


def start_preview(
    scored: DataFrame, checkpoint: str, preview: Preview = Preview(), trigger: Mapping | None = None
) -> StreamingQuery:
    """Shows transaction_id, amount, age and prediction of every scored micro-batch.

    The console shows the first rows of each batch on the driver; a table
    format keeps all of them. It is a query of its own, so it never holds
    back the predictions.
    """
    return start_sink(
        scored.select(*PREVIEW_COLUMNS), checkpoint, preview.format, preview.path, trigger, preview.options
    )


def fan_out(outputs: Mapping[str, tuple[DataFrame, Mapping]], checkpoint_root: str, trigger=None):
    """Starts one query per named output of a stream, each with its own checkpoint.

    `outputs` maps a name to (frame, sink settings for `start_sink`).
    """
    return {
        name: start_sink(df, f"{checkpoint_root}/{name}", trigger=trigger, **settings)
        for name, (df, settings) in outputs.items()
    }


def start_scoring_one_read(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    model: PipelineModel,
    checkpoint: str,
    quarantine: str,
    trigger: Mapping | None = None,
    starting: str = LATEST,
) -> StreamingQuery:
    """Starts a scoring stream that reads each micro-batch once for both outputs.

    One query instead of one per output: each micro-batch is read from the
    topic once, kept for the two writes, and its predictions and quarantine
    are written as that batch's folder (or Kafka messages), so a replayed
    batch replaces its own output. The outputs then share one progress; use
    `start_scoring` when each needs its own.
    """
    keep = position_columns(source)
    messages = read_topic(spark, source, starting, stream=True, checkpoint=checkpoint, keep=keep)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            frames = scoring_frames(batch, model, keep)
            write_batch(frames["predictions"], sink, batch_id)
            (
                frames["quarantine"].withColumn("batch_id", F.lit(int(batch_id)))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(quarantine)
            )
        finally:
            batch.unpersist()

    w = messages.writeStream.foreachBatch(publish).option("checkpointLocation", f"{checkpoint}/scoring")
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
