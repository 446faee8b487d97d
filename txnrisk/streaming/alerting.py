"""Alert stream: prediction messages in, alert messages out.

Each micro-batch publishes its alerts with exactly one write, made on the
executors; a batch with no alert writes nothing. The write is not guarded: if
it fails, the micro-batch fails, is not committed, and runs again on restart,
replacing whatever part of its output was written. The number of alerts of
every micro-batch, zero included, is counted during that same write (an
observed metric) and recorded in a one-line marker file named after the batch
id, which a replay of the batch overwrites.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txnrisk import workspace
from txnrisk.functions.messages import decode, encode
from txnrisk.operators.alerts import FRAUD_MESSAGE, flagged, to_alerts
from txnrisk.schemas import ALERT, PREDICTION
from txnrisk.sources.topics import LATEST, Topic, read_topic, write_batch

# The prediction fields an alert needs; the parser skips the others.
ALERT_INPUT = T.StructType(
    [f for f in PREDICTION.fields if f.name in ("transaction_id", "user_id", "merchant_id", "amount", "prediction")]
)

COUNTS = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("n_alerts", T.LongType())]
)


def alert_values(predictions: DataFrame, message: str = FRAUD_MESSAGE) -> DataFrame:
    """Alert messages (JSON with null fields written as null) for decoded predictions."""
    return encode(to_alerts(flagged(predictions), message), ALERT, keep_nulls=True)


def alert_sink(
    sink: Topic, counts: str | None = None, message: str = FRAUD_MESSAGE
) -> Callable[[DataFrame, int], None]:
    """The per-micro-batch publisher for `foreachBatch`.

    Publishes the batch's alerts to `sink` with one write and, when `counts`
    is given, records (batch_id, n_alerts) there, replacing the record of a
    replayed batch.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        values = alert_values(batch, message).observe(seen, F.count(F.lit(1)).alias("n_alerts"))
        write_batch(values, sink, batch_id)
        if counts is not None:
            record = {"batch_id": int(batch_id), "n_alerts": int(seen.get["n_alerts"])}
            marker = f"{counts.rstrip('/')}/batch-{int(batch_id)}.json"
            workspace.write_text(batch.sparkSession, marker, json.dumps(record), overwrite=True)

    return publish


def read_counts(spark: SparkSession, counts: str) -> DataFrame:
    """(batch_id, n_alerts) for every recorded micro-batch; no rows before the first batch."""
    if not workspace.exists(spark, counts):
        return spark.createDataFrame([], COUNTS)
    return spark.read.schema(COUNTS).json(counts)


def start_alerting(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    checkpoint: str,
    counts: str | None = None,
    trigger: Mapping | None = None,
    starting: str = LATEST,
    publish: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Starts the alert stream.

    `publish` replaces the default per-batch publisher, for instance to add
    delivery to another system; it must do its own single write.
    """
    messages = read_topic(spark, source, starting, stream=True, checkpoint=checkpoint)
    predictions = decode(messages, ALERT_INPUT)
    w = predictions.writeStream.foreachBatch(publish or alert_sink(sink, counts)).option(
        "checkpointLocation", checkpoint
    )
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
