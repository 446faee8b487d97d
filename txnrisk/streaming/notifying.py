"""Notification stream: alert messages in, an outbox table of messages out.

The outbox is a Parquet table appended through Spark's file sink, so each
committed micro-batch lands once and a restart resumes after the last
committed alert. Sending the mails is left to whatever drains the outbox;
notifications carry the transaction id so a sender can skip repeats.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions import notifications
from txnrisk.functions.messages import decode
from txnrisk.operators.alerts import render_notifications
from txnrisk.schemas import ALERT
from txnrisk.sources.topics import LATEST, Topic, read_topic
from txnrisk.streaming.runs import start_sink


def start_notifying(
    spark: SparkSession,
    source: Topic,
    outbox: str,
    checkpoint: str,
    sender: str = notifications.DEFAULT_SENDER,
    recipient: str = notifications.DEFAULT_RECIPIENT,
    trigger: Mapping | None = None,
    starting: str = LATEST,
) -> StreamingQuery:
    """Starts the stream that turns alerts into outbox rows."""
    messages = read_topic(spark, source, starting, stream=True, checkpoint=checkpoint)
    notes = render_notifications(decode(messages, ALERT), sender, recipient)
    return start_sink(notes, checkpoint, "parquet", outbox, trigger)
