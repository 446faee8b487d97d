"""Hourly totals of scored and flagged transactions, kept up to date for a dashboard.

Every micro-batch appends the new totals of the hours it changed, marked with its number; a
reader takes the newest totals of each hour. A batch that runs again after a restart appends
the same totals once more, which changes nothing for the reader.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txnrisk import workspace
from txnrisk.functions.messages import decode
from txnrisk.functions.times import utc_hour
from txnrisk.schemas import PREDICTION
from txnrisk.sources.topics import LATEST, Topic, read_topic

TOTALS = "hour_start timestamp, scored long, flagged long, flagged_amount double"
SCORED = T.StructType([PREDICTION["amount"], PREDICTION["prediction"]])


def hourly_totals(messages: DataFrame) -> DataFrame:
    """Scored and flagged messages per UTC hour of `msg_ts`; each `msg_id` counts once.

    A null or NaN amount adds nothing. There is no watermark, since a message counts in its hour
    however late it comes, so a stream remembers the ids of all scored messages: use a state
    store that keeps them on disk (RocksDB) for large topics.
    """
    scored = decode(messages, SCORED, keep=("msg_id", "msg_ts")).where("prediction in (0, 1)")
    once = scored.select(
        "msg_id", utc_hour("msg_ts").alias("hour_start"), "prediction", F.expr("if(prediction = 1, nanvl(amount, 0), 0) lost")
    ).dropDuplicates(["msg_id"])
    return once.groupBy("hour_start").agg(
        F.count("*").alias("scored"),
        F.count_if(F.col("prediction") == 1).alias("flagged"),
        F.coalesce(F.sum("lost"), F.lit(0.0)).alias("flagged_amount"),
    )


def start_totals(
    spark: SparkSession,
    source: Topic,
    totals: str,
    checkpoint: str,
    trigger: Mapping | None = None,
    starting: str = LATEST,
) -> StreamingQuery:
    """Starts the stream that keeps the totals in the folder `totals`."""

    def publish(changed: DataFrame, batch_id: int) -> None:
        # Only the finished totals go to one task, which writes one small file; `coalesce` would
        # make that task aggregate all partitions too, with the memory of each.
        changed.repartition(1).withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(totals)

    messages = read_topic(spark, source, starting, stream=True, checkpoint=checkpoint, keep=("msg_id", "msg_ts"))
    writer = hourly_totals(messages).writeStream.outputMode("update").foreachBatch(publish)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_totals(spark: SparkSession, totals: str) -> DataFrame:
    """The newest totals of every hour; no rows before the first batch."""
    rows = workspace.read_output(spark, totals, f"{TOTALS}, batch_id int")
    newest = F.max_by(F.struct("scored", "flagged", "flagged_amount"), "batch_id").alias("newest")
    return rows.groupBy("hour_start").agg(newest).select("hour_start", "newest.*")
