"""The merchants with the most payments flagged as fraud, kept in a sketch of fixed size.

Every micro-batch adds its own sketch to that of the batches before and stores the sum. The last two sums
are kept: a micro-batch that runs again after a restart starts from the one before it, so no row
counts twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txnrisk import workspace
from txnrisk.functions.messages import decode
from txnrisk.operators.alerts import flagged
from txnrisk.schemas import PREDICTION
from txnrisk.sources.topics import LATEST, Topic, read_topic

TRACKED = 10_000  # merchants a sketch keeps; counts are off by well under a thousandth of all flagged payments
FLAGGED = T.StructType([PREDICTION["merchant_id"], PREDICTION["prediction"]])


def _newest(spark: SparkSession, state: str, before: int | None = None) -> DataFrame | None:
    """The newest stored sum of sketches, or the newest one of an earlier micro-batch."""
    found = []
    for slot in (f"{state}/{i}" for i in range(2)):
        if workspace.exists(spark, f"{slot}/_SUCCESS"):
            rows = spark.read.parquet(slot)
            batch = rows.first()["batch_id"]
            if before is None or batch < before:
                found.append((batch, rows))
    return max(found, key=lambda f: f[0])[1] if found else None


def start_top_merchants(
    spark: SparkSession, source: Topic, state: str, checkpoint: str, trigger: Mapping | None = None, starting: str = LATEST
) -> StreamingQuery:
    """Starts the stream that counts flagged payments per merchant in the folder `state`."""

    def add(batch: DataFrame, batch_id: int) -> None:
        sketches = batch.agg(F.expr(f"approx_top_k_accumulate(merchant_id, {TRACKED}) sketch"))
        before = _newest(spark, state, batch_id)
        if before is not None:
            both = sketches.unionByName(before.select("sketch"))
            sketches = both.agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED}) sketch"))
        sketches.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{state}/{batch_id % 2}")

    messages = read_topic(spark, source, starting, stream=True, checkpoint=checkpoint)
    named = flagged(decode(messages, FLAGGED)).where("merchant_id is not null")
    writer = named.writeStream.foreachBatch(add).option("checkpointLocation", f"{checkpoint}/stream")
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_top_merchants(spark: SparkSession, state: str, k: int = 10) -> DataFrame:
    """The `k` merchants with the most flagged payments so far: merchant_id and flagged."""
    newest = _newest(spark, state)
    if newest is None:
        return spark.createDataFrame([], "merchant_id string, flagged long")
    return newest.select(F.expr(f"inline(approx_top_k_estimate(sketch, {k}))")).toDF("merchant_id", "flagged")
