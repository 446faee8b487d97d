"""Hash-based draws do not depend on partitioning or row order."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txnrisk.functions.rules import fraud_label_column, risk_pct_column
from txnrisk.operators.split import is_train_column
from txnrisk.operators.synth import synthesize


def _draws(df):
    out = df.select(
        "transaction_id",
        risk_pct_column().alias("risk_pct"),
        fraud_label_column(risk_pct_column(), "transaction_id").alias("label"),
        is_train_column().alias("is_train"),
    )
    return sorted(tuple(r) for r in out.collect())


@settings(max_examples=5, deadline=None)
@given(parts=st.integers(min_value=1, max_value=9), seed=st.integers(min_value=0, max_value=1000))
def test_draws_ignore_partitioning(spark, parts, seed):
    rows = synthesize(spark, 300, "2025-06-01")
    shuffled = rows.orderBy(F.rand(seed)).repartition(parts)
    assert _draws(shuffled) == _draws(rows)
