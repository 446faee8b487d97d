"""Synthetic labelled transactions for a day's training batch.

Rows are generated on the executors from `spark.range`, each field drawn from
its own salted hash of "<batch_key>:<row number>", so the same parameters give
the same rows on any cluster and no row list is ever built on the driver.
Fields are independent; labels follow the risk rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.hashing import SEED, bucket, uuid4_text
from txnrisk.functions.rules import fraud_label_column, risk_pct_column
from txnrisk.schemas import BATCH_KEY, HISTORY, names


def _hundredths(salt: str, key, seed: int) -> F.Column:
    # 0.00 to 1.00 in steps of 0.01, the ends at half weight, like a rounded
    # uniform draw.
    return ((bucket(salt, key, 200, seed) + 1).cast("int") / 2).cast("int") / F.lit(100.0)


def synthesize(
    spark: SparkSession, n: int, batch_key: str, num_partitions: int | None = None, seed: int = SEED
) -> DataFrame:
    """`n` labelled transactions for the day `batch_key`, with `batch_key` set.

    The same `n`, `batch_key` and `seed` always give the same rows.
    """
    rows = spark.range(0, n, 1, num_partitions) if num_partitions else spark.range(n)
    key = F.concat(F.lit(f"{batch_key}:"), F.col("id").cast("string"))

    def draw(salt: str, buckets: int) -> F.Column:
        return bucket(salt, key, buckets, seed)

    df = rows.select(
        uuid4_text("transaction", key, seed).alias("transaction_id"),
        uuid4_text("user", key, seed).alias("user_id"),
        uuid4_text("merchant", key, seed).alias("merchant_id"),
        ((draw("amount", 199501) + 500) / F.lit(100.0)).alias("amount"),
        (draw("age", 53) + 18).cast("int").alias("age"),
        draw("gender", 2).cast("int").alias("gender"),
        _hundredths("location", key, seed).alias("location_score"),
        draw("hour", 24).cast("int").alias("transaction_hour"),
        _hundredths("device", key, seed).alias("device_score"),
        (draw("intl", 2) == 1).alias("is_international"),
        (draw("vpn", 2) == 1).alias("has_vpn"),
        (draw("proxy", 2) == 1).alias("is_proxy"),
    )
    labelled = df.withColumn("is_fraud", fraud_label_column(risk_pct_column(), "transaction_id", seed))
    return labelled.withColumn(BATCH_KEY, F.lit(batch_key)).select(*names(HISTORY))
