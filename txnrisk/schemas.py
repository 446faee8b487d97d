"""Record layouts shared by every job.

Each record is declared once here and the others are derived from it, so
that a field renamed or retyped in one place changes every job together.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve fields of a transaction message, in message order.
TRANSACTION = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("location_score", T.DoubleType()),
        T.StructField("transaction_hour", T.IntegerType()),
        T.StructField("device_score", T.DoubleType()),
        T.StructField("is_international", T.BooleanType()),
        T.StructField("has_vpn", T.BooleanType()),
        T.StructField("is_proxy", T.BooleanType()),
    ]
)

LABEL = "is_fraud"
BATCH_KEY = "batch_key"

# A transaction with its fraud label, as used for training.
LABELLED = T.StructType(TRANSACTION.fields + [T.StructField(LABEL, T.IntegerType())])

# A labelled transaction as kept in history, with the day of the batch that added it.
HISTORY = T.StructType(LABELLED.fields + [T.StructField(BATCH_KEY, T.StringType())])

# Model inputs, in the order the feature vector holds them.
FEATURES = (
    "amount",
    "location_score",
    "transaction_hour",
    "device_score",
    "is_international",
    "has_vpn",
    "is_proxy",
)

# Only the model inputs, for jobs that need nothing else from a message.
FEATURE_RECORD = T.StructType([f for f in TRANSACTION.fields if f.name in FEATURES])

# A published prediction: the first nine transaction fields and the predicted class.
PREDICTION = T.StructType(TRANSACTION.fields[:9] + [T.StructField("prediction", T.IntegerType())])

# An alert raised for a flagged prediction.
ALERT = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("alert", T.StringType()),
    ]
)

# A ready-to-send notification, one row of the outbox table.
NOTIFICATION = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("recipient", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# A landed topic: one row per message as it arrived.
LANDED_MESSAGE = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

# A message on a file topic written by this library.
TOPIC_MESSAGE = T.StructType([T.StructField("value", T.BinaryType())])

# One stored model version.
MODEL_VERSION = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("batch_key", T.StringType()),
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("complete", T.BooleanType()),
        T.StructField("path", T.StringType()),
    ]
)


def names(schema: T.StructType) -> list[str]:
    """Field names of a record, in order."""
    return [f.name for f in schema.fields]


def ddl(schema: T.StructType) -> str:
    """The record as a DDL string, for `from_json` and reader schemas."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
