"""Combinations of transaction attributes that are common among frauds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.schemas import FEATURES

# Where the bands of each number start; the first also takes smaller numbers, the last all larger ones.
BANDS = {
    "amount": (0, 500, 1000, 1500),
    "transaction_hour": (0, 6, 12, 18),
    "location_score": (0.0, 0.2, 0.4, 0.6, 0.8),
    "device_score": (0.0, 0.2, 0.4, 0.6, 0.8),
}


def attribute(name: str) -> Column:
    """`name=value` with the value's band for numbers; null for a null or NaN."""
    value = F.col(name)
    if name in BANDS:
        band = F.lit(str(BANDS[name][0]))
        for start in BANDS[name][1:]:
            band = F.when(value >= start, F.lit(str(start))).otherwise(band)
        value = F.when(value.isNotNull() & ~F.isnan(value.cast("double")), band)
    return F.concat(F.lit(f"{name}="), value.cast("string"))


def common_patterns(transactions: DataFrame, min_share: float, label: str = "is_fraud") -> DataFrame:
    """pattern, frauds, transactions and fraud_rate of all attribute combinations in `min_share` of all frauds.

    Rows are first counted by all attributes together, which leaves a few ten thousand
    rows whatever the table's size; every combination is then a sum of those.
    """
    counted = transactions.groupBy(*(attribute(name).alias(name) for name in FEATURES)).agg(
        F.count("*").alias("n"), F.count_if(F.col(label) == 1).alias("f")
    )
    cube = counted.cube(*FEATURES).agg(
        F.sum("f").alias("frauds"), F.sum("n").alias("transactions"), *(F.grouping(name).alias(f"any_{name}") for name in FEATURES)
    )
    everything = F.lit(True)
    stated = F.lit(True)
    for name in FEATURES:
        everything &= F.col(f"any_{name}") == 1
        stated &= (F.col(f"any_{name}") == 1) | F.col(name).isNotNull()
    total = cube.where(everything).select(F.col("frauds").alias("all_frauds"))  # one row
    common = (F.col("frauds") >= 1) & (F.col("frauds") / F.col("all_frauds") >= min_share)
    return cube.where(stated & ~everything).join(total, F.lit(True)).where(common).select(
        F.concat_ws(", ", *FEATURES).alias("pattern"), "frauds", "transactions", (F.col("frauds") / F.col("transactions")).alias("fraud_rate")
    )
