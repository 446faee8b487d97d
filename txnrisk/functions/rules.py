"""Risk rules that make the fraud labels of training data.

A transaction starts at a base risk of one percent and every rule that fires
adds its weight. The sum runs from 1 to 101 percent and is not capped; a label
is drawn as fraud with that probability. Risk is held as an integer
percentage so that it compares exactly between engines.

The rules only label training data. Live scoring uses the model alone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.hashing import SEED, bucket

BASE_RISK_PCT = 1


def _cmp(col: str, op: str, value: float) -> Column:
    # A comparison with a NaN is false; Spark orders NaN above every number.
    c = F.col(col)
    hit = (c > value) if op == ">" else (c < value)
    return hit & ~F.isnan(c)


def default_rules() -> dict[str, tuple[Column, int]]:
    """Each rule's predicate and its weight in percent. All comparisons are strict."""
    return {
        "high_amount": (_cmp("amount", ">", 1500), 20),
        "cross_border": (F.col("is_international"), 20),
        "masked_network": (F.col("has_vpn") | F.col("is_proxy"), 30),
        "low_location": (_cmp("location_score", "<", 0.2), 10),
        "low_device": (_cmp("device_score", "<", 0.2), 10),
        "night": ((F.col("transaction_hour") < 6) | (F.col("transaction_hour") > 22), 10),
    }


def risk_flag_columns(rules: Mapping[str, tuple[Column, int]] | None = None) -> dict[str, Column]:
    """One boolean per rule; a predicate that is null does not fire."""
    rules = default_rules() if rules is None else rules
    return {name: F.coalesce(pred, F.lit(False)) for name, (pred, _) in rules.items()}


def risk_pct_column(rules: Mapping[str, tuple[Column, int]] | None = None) -> Column:
    """Base risk plus the weight of every rule that fires, as an integer percentage."""
    rules = default_rules() if rules is None else rules
    total = F.lit(BASE_RISK_PCT)
    for pred, weight in rules.values():
        total = total + F.when(F.coalesce(pred, F.lit(False)), F.lit(weight)).otherwise(F.lit(0))
    return total.cast("int")


def with_risk_flags(df: DataFrame, rules=None) -> DataFrame:
    """Adds the six risk flags."""
    return df.withColumns(risk_flag_columns(rules))


def with_risk_score(df: DataFrame, rules=None) -> DataFrame:
    """Adds `risk_pct`, the integer risk percentage."""
    return df.withColumn("risk_pct", risk_pct_column(rules))


def fraud_label_column(
    risk_pct: Column | str = "risk_pct", key: Column | str = "transaction_id", seed: int = SEED
) -> Column:
    """1 when h('label', key) mod 100 falls below the risk percentage, else 0."""
    risk_pct = F.col(risk_pct) if isinstance(risk_pct, str) else risk_pct
    return (bucket("label", key, 100, seed) < risk_pct).cast("int")


def with_label(df: DataFrame, key: str = "transaction_id", rules=None, seed: int = SEED) -> DataFrame:
    """Adds `risk_pct` and a freshly drawn `is_fraud`, reproducible from the key and seed."""
    return with_risk_score(df, rules).withColumn("is_fraud", fraud_label_column("risk_pct", key, seed))
