"""Message topics as tables and streams.

A topic is a Kafka topic, a folder of Parquet files, or a folder of text
files with one message per line (JSON lines, for other tools); all read as a
table with a binary `value` column, one row per message, and all are written
from a `value` column of text or bytes. A text topic can only carry messages
without line breaks, which holds for every message this library encodes. A landed topic is a table that already
holds received messages with their ids and the body under `payload`.

File topics keep each message once: a streaming write goes through Spark's
file sink and its commit log, and a micro-batch written with `write_batch`
replaces its own `batch_id` folder when it is replayed. Never mix the two on
one folder: readers of a file sink follow its commit log and would miss files
written beside it.

Kafka needs the `spark-sql-kafka-0-10` package on the classpath.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import workspace
from txnrisk.schemas import LANDED_MESSAGE, TOPIC_MESSAGE

TEXT = "text"
EARLIEST = "earliest"
LATEST = "latest"
_START_MARKER = "txnrisk-start.json"


@dataclass(frozen=True)
class Topic:
    """Where a topic lives and how to reach it."""

    name: str
    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    value_column: str = "value"
    landed: bool = False

    @classmethod
    def kafka(cls, name: str, bootstrap_servers: str, **options: str) -> "Topic":
        opts = {"kafka.bootstrap.servers": bootstrap_servers, **options}
        return cls(name=name, format="kafka", options=opts)

    @classmethod
    def directory(cls, path: str, name: str | None = None, **options: str) -> "Topic":
        return cls(name=name or path.rstrip("/").rsplit("/", 1)[-1], path=path, options=options)

    @classmethod
    def text_directory(cls, path: str, name: str | None = None, **options: str) -> "Topic":
        """A folder of text files holding one message per line."""
        return cls(name=name or path.rstrip("/").rsplit("/", 1)[-1], path=path, format=TEXT, options=options)

    @classmethod
    def landed_table(cls, path: str, name: str | None = None, **options: str) -> "Topic":
        """A table of received messages: msg_id, partition, offset, time, key, payload."""
        return cls(
            name=name or path.rstrip("/").rsplit("/", 1)[-1],
            path=path,
            options=options,
            value_column="payload",
            landed=True,
        )

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"


# Columns a landed table carries next to the body; Kafka offers its own.
LANDED_COLUMNS = ("msg_id", "msg_partition", "msg_offset", "msg_ts", "msg_key")
KAFKA_COLUMNS = ("key", "topic", "partition", "offset", "timestamp")


def kafka_read_options(topic: Topic, starting: str, stream: bool) -> dict[str, str]:
    """The reader options for a Kafka topic."""
    opts = {"subscribe": topic.name, "startingOffsets": starting if stream else EARLIEST}
    opts.update(topic.options)
    return opts


def kafka_write_options(topic: Topic) -> dict[str, str]:
    opts = {"topic": topic.name}
    opts.update(topic.options)
    return opts


def _stream_path(spark: SparkSession, path: str) -> str:
    # A file source streams folders; a single landed file is matched by a
    # one-file glob so that its folder becomes the base path.
    if workspace.is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _start_point(spark: SparkSession, df: DataFrame, starting: str, checkpoint: str | None) -> DataFrame:
    """Applies where a file-topic stream starts, fixed at the first start of its checkpoint.

    The first start records its starting point beside the checkpoint; later
    starts reuse it, so a restart goes on from the committed files whatever
    `starting` says now. From 'latest', only files that arrive after the
    first start are read.
    """
    if checkpoint is None:
        if starting == LATEST:
            raise ValueError("a file topic read from 'latest' needs the reader's checkpoint")
        return df
    marker = f"{checkpoint.rstrip('/')}/{_START_MARKER}"
    start = workspace.read_json(spark, marker)
    if start is None:
        start = {"starting": starting, "after": _dt.datetime.now(_dt.timezone.utc).isoformat()}
        workspace.write_json(spark, marker, start)
    if start["starting"] == EARLIEST:
        return df
    after = F.to_timestamp(F.lit(start["after"]))
    return df.where(F.col("_metadata.file_modification_time") > after)


def read_topic(
    spark: SparkSession,
    topic: Topic,
    starting: str = LATEST,
    stream: bool = True,
    checkpoint: str | None = None,
    keep=(),
) -> DataFrame:
    """Messages of a topic as a `value` column, plus the `keep` columns.

    Streams start from `starting` on their first run; a restart on the same
    checkpoint goes on after the last committed input whatever `starting`
    says. A batch read returns every message. For landed tables `keep` may
    name the message id columns; for Kafka, its key, partition and offset.
    """
    if starting not in (EARLIEST, LATEST):
        raise ValueError(f"starting must be {EARLIEST!r} or {LATEST!r}, not {starting!r}")
    if topic.is_kafka:
        reader = spark.readStream if stream else spark.read
        raw = reader.format("kafka").options(**kafka_read_options(topic, starting, stream)).load()
        return raw.select(*keep, F.col("value"))

    if stream and starting == LATEST and checkpoint is None:
        raise ValueError("a file topic read from 'latest' needs the reader's checkpoint")
    if topic.format == TEXT:
        reader = spark.readStream if stream else spark.read
        reader = reader.options(**topic.options).option("recursiveFileLookup", "true")
        if not stream and not workspace.exists(spark, topic.path):
            return spark.createDataFrame([], TOPIC_MESSAGE).select(*keep, "value")
        raw = reader.format(TEXT).load(topic.path)
        if stream:
            raw = _start_point(spark, raw, starting, checkpoint)
        return raw.select(*keep, F.col("value").cast("binary").alias("value"))

    schema = LANDED_MESSAGE if topic.landed else TOPIC_MESSAGE
    if stream:
        reader = spark.readStream.schema(schema).options(**topic.options)
        if not topic.landed:
            reader = reader.option("recursiveFileLookup", "true")
        raw = reader.format(topic.format).load(_stream_path(spark, topic.path))
        raw = _start_point(spark, raw, starting, checkpoint)
    else:
        reader = spark.read.schema(schema).options(**topic.options)
        if not topic.landed:
            reader = reader.option("recursiveFileLookup", "true")
        if not workspace.exists(spark, topic.path):
            return spark.createDataFrame([], schema).select(
                *keep, F.col(topic.value_column).alias("value")
            )
        raw = reader.format(topic.format).load(topic.path)
    return raw.select(*keep, F.col(topic.value_column).alias("value"))


def _values(df: DataFrame, topic: Topic | None = None) -> DataFrame:
    """Non-null message values, as bytes (text for a text topic); a null value is not a message."""
    kind = "string" if topic is not None and topic.format == TEXT else "binary"
    return df.where(F.col("value").isNotNull()).select(F.col("value").cast(kind).alias("value"))


def write_topic(
    df: DataFrame,
    topic: Topic,
    checkpoint: str | None = None,
    trigger: Mapping | None = None,
    query_name: str | None = None,
):
    """Appends each row's `value` to the topic, unkeyed.

    A streaming frame starts a query (returned) that keeps its progress in
    `checkpoint`; a batch frame is written at once and None is returned.
    """
    out = _values(df, topic)
    if out.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming write needs a checkpoint")
        w = out.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
        if query_name:
            w = w.queryName(query_name)
        if trigger:
            w = w.trigger(**trigger)
        if topic.is_kafka:
            return w.format("kafka").options(**kafka_write_options(topic)).start()
        return w.format(topic.format).options(**topic.options).start(topic.path)
    if topic.is_kafka:
        out.write.format("kafka").options(**kafka_write_options(topic)).save()
    else:
        out.write.mode("append").format(topic.format).options(**topic.options).save(topic.path)
    return None


def write_batch(df: DataFrame, topic: Topic, batch_id: int) -> None:
    """Publishes one micro-batch; a replay of the batch replaces its own output.

    On a file topic the batch lands in folder `batch_id=<id>` by dynamic
    partition overwrite, so a batch retried after a failure leaves its
    messages once; an empty batch writes nothing. Kafka delivery is at least
    once.
    """
    out = _values(df, topic)
    if topic.is_kafka:
        out.write.format("kafka").options(**kafka_write_options(topic)).save()
        return
    (
        out.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .format(topic.format)
        .options(**topic.options)
        .save(topic.path)
    )
