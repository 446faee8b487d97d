"""Train and held-out split fixed per transaction.

A row's side is decided by h('split', key), so a transaction keeps its side
across runs, daily batches and partitionings, and the split needs no shuffle.
It is not stratified by label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.hashing import bucket

TRAIN_PCT = 80


def is_train_column(key: str = "transaction_id", train_pct: int = TRAIN_PCT) -> Column:
    return bucket("split", key, 100) < F.lit(train_pct)


def with_split(df: DataFrame, key: str = "transaction_id", train_pct: int = TRAIN_PCT) -> DataFrame:
    return df.withColumn("is_train", is_train_column(key, train_pct))


def split(
    df: DataFrame, key: str | None = "transaction_id", train_pct: int = TRAIN_PCT, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """(training, held-out). Without a key, falls back to a seeded random split."""
    if key is None:
        train, test = df.randomSplit([train_pct / 100, 1 - train_pct / 100], seed=seed)
        return train, test
    side = is_train_column(key, train_pct)
    return df.where(side), df.where(~side)
