"""Text of the fraud notification sent for each alert.

The subject names the transaction; the body has five plain lines joined by a
line feed. A missing id prints as `unknown`. The amount has two decimals,
rounded half away from zero on its shortest decimal form, without a
thousands separator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SENDER = "ALERT_EMAIL_FROM"
DEFAULT_RECIPIENT = "ALERT_EMAIL_TO"

SUBJECT_PREFIX = "FRAUD ALERT: Transaction "
BODY_HEADLINE = "FRAUD DETECTED!"
MISSING_ID = "unknown"


def _id_text(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(MISSING_ID))


def amount_text(amount: Column | str = "amount") -> Column:
    """Dollars with two decimals; Java's formatter rounds half up on the shortest form."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.format_string("%.2f", amount)


def has_amount(amount: str = "amount") -> Column:
    """Only alerts with a usable amount are notified."""
    return F.col(amount).isNotNull() & ~F.isnan(F.col(amount))


def subject_column() -> Column:
    return F.concat(F.lit(SUBJECT_PREFIX), _id_text("transaction_id"))


def body_column() -> Column:
    return F.concat_ws(
        "\n",
        F.lit(BODY_HEADLINE),
        F.concat(F.lit("Transaction ID: "), _id_text("transaction_id")),
        F.concat(F.lit("User ID: "), _id_text("user_id")),
        F.concat(F.lit("Merchant ID: "), _id_text("merchant_id")),
        F.concat(F.lit("Amount: $"), amount_text("amount")),
    )


def render(alerts: DataFrame, sender: str = DEFAULT_SENDER, recipient: str = DEFAULT_RECIPIENT, keep=()) -> DataFrame:
    """One notification per alert with a usable amount; repeats stay repeats."""
    return alerts.where(has_amount()).select(
        *keep,
        F.col("transaction_id"),
        F.lit(sender).alias("sender"),
        F.lit(recipient).alias("recipient"),
        subject_column().alias("subject"),
        body_column().alias("body"),
    )
