"""Risk that spreads between merchants through the customers they share.

A merchant's risk is half its own fraud rate and half the mean risk of its transactions' users; a
user's risk is the mean risk of the merchants of the user's transactions. Written over merchants this
is a linear system whose matrix has all eigenvalues between 1/2 and 1, which Chebyshev's iteration
solves in few rounds. The largest residual bounds the error, so rounds go on until it is small enough.

Transactions are added up per user and merchant first. Each round joins these sums with a value per merchant
and per user and adds up the products on every task, so a busy user or merchant is never gathered in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.workspace import checkpointed

OWN_SHARE = 0.5
TOLERANCE = 1e-6


def spread_risk(transactions: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """merchant_id, transactions, fraud_rate and spread_risk, which is at most `tolerance` from the solution.

    `transactions` has a row each, with user_id, merchant_id and is_fraud (0 or 1), none of them null.
    """
    pairs = checkpointed(transactions.groupBy("user_id", "merchant_id").agg(F.count("*").alias("n"), F.sum("is_fraud").alias("f")))
    merchants = pairs.groupBy("merchant_id").agg(F.sum("n").alias("transactions"), (F.sum("f") / F.sum("n")).alias("fraud_rate"))

    def residual(state: DataFrame) -> DataFrame:
        """`state` with `r`, how far each merchant's `x` is from what its users' risk makes of it."""
        mean = F.sum(F.col("n") * F.col("value")) / F.sum("n")
        users = pairs.join(state.select("merchant_id", F.col("x").alias("value")), "merchant_id").groupBy("user_id").agg(mean.alias("value"))
        around = pairs.join(users, "user_id").groupBy("merchant_id").agg(mean.alias("around"))
        left = OWN_SHARE * F.col("fraud_rate") + (1 - OWN_SHARE) * F.col("around") - F.col("x")
        return checkpointed(state.join(around, "merchant_id").withColumn("r", left).drop("around"))

    middle, half = (1 + OWN_SHARE) / 2, (1 - OWN_SHARE) / 2  # of the range of eigenvalues
    state = residual(merchants.withColumn("x", F.col("fraud_rate")).withColumn("p", F.lit(0.0)))
    step, rounds = 1 / middle, 0
    while (state.agg(F.max(F.abs("r"))).first()[0] or 0.0) > tolerance * OWN_SHARE:
        keep = 0.0
        if rounds:
            keep = (half * step) ** 2 / (2 if rounds == 1 else 4)
            step = 1 / (middle - keep / step)
        direction = F.col("r") + keep * F.col("p")
        state = residual(state.withColumn("p", direction).withColumn("x", F.col("x") + step * F.col("p")).drop("r"))
        rounds += 1
    return state.select("merchant_id", "transactions", "fraud_rate", F.col("x").alias("spread_risk"))
