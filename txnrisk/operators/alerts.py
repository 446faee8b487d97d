"""From scored transactions to prediction records, alerts and notifications.

All of these are narrow projections and filters; they run in the stage that
decodes the messages, on tables and streams alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import notifications
from txnrisk.schemas import ALERT, PREDICTION, names

FRAUD_MESSAGE = "FRAUD DETECTED"


def to_predictions(scored: DataFrame, keep=()) -> DataFrame:
    """The nine published transaction fields and the prediction as an integer.

    The model emits the class as a double; published records carry an int, so
    a reader that decodes the field as an integer sees 0 or 1, not null.
    """
    cols = [F.col(n) for n in names(PREDICTION)[:-1]]
    return scored.select(*keep, *cols, F.col("prediction").cast("int").alias("prediction"))


def flagged(predictions: DataFrame) -> DataFrame:
    """Prediction records whose prediction is exactly 1; 0, null and others drop."""
    return predictions.where(F.col("prediction") == 1)


def to_alerts(flagged_rows: DataFrame, message: str = FRAUD_MESSAGE, keep=()) -> DataFrame:
    """One alert per flagged record: the three ids, the amount and a constant message."""
    cols = [F.col(n) for n in names(ALERT)[:-1]]
    return flagged_rows.select(*keep, *cols, F.lit(message).alias("alert"))


def render_notifications(
    alerts: DataFrame,
    sender: str = notifications.DEFAULT_SENDER,
    recipient: str = notifications.DEFAULT_RECIPIENT,
    keep=(),
) -> DataFrame:
    """One ready-to-send notification per alert that has an amount."""
    return notifications.render(alerts, sender, recipient, keep)
