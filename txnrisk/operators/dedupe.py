"""Removing repeated rows.

Landed topics hold exact replays of a message (same id), and the history holds
repeated appends of a batch (same transaction). Both keep one row per key.
Copies are identical in every column, so both are a plain `distinct`: a hash
aggregate without sorting that reduces a key that repeats often on each map
task first, so it never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_replayed(messages: DataFrame) -> DataFrame:
    """One row per message id; replays are identical copies."""
    return messages.distinct()


def distinct_transactions(df: DataFrame) -> DataFrame:
    """One row per transaction id; repeats are identical rows."""
    return df.distinct()


def first_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """For each non-null key, the row with the smallest `order`; rows with a null key all stay.

    One grouped aggregate with `min_by`, which combines map-side, so a hot key
    costs one small partial row per task rather than a task of its own. Rows
    with a null key are grouped under a key of their own (a per-row id), so
    they pass through the same single scan unchanged.
    """
    cols = df.columns
    keyed = F.struct(F.lit(0).alias("kind"), F.col(key).cast("string").alias("k"))
    alone = F.struct(F.lit(1).alias("kind"), F.monotonically_increasing_id().cast("string").alias("k"))
    group = F.when(F.col(key).isNotNull(), keyed).otherwise(alone)
    return (
        df.withColumn("_group", group)
        .groupBy("_group")
        .agg(F.min_by(F.struct(*cols), F.col(order)).alias("_row"))
        .select("_row.*")
    )
