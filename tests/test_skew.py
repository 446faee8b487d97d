"""Keys holding a third of all rows: results stay whole and aggregation combines map-side."""

from pyspark.sql import functions as F

from txnrisk.operators.dedupe import drop_replayed, first_per_key


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_message_id_is_reduced_before_the_shuffle(spark):
    n = 30_000
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id")).alias("msg_id"),
        F.lit(b"x").alias("payload"),
    ).repartition(8)
    out = drop_replayed(rows)
    assert out.count() == n - n // 3 + 1
    plan = _plan(out)
    above, below = plan.split("Exchange hashpartitioning", 1)
    assert "HashAggregate" in above and "HashAggregate" in below and "Sort" not in plan


def test_hot_transaction_keeps_its_earliest_row_and_all_unkeyed_rows(spark):
    n = 30_000
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 3 == 1, F.lit(None).cast("string"))
        .otherwise(F.col("id").cast("string"))
        .alias("transaction_id"),
        (n - F.col("id")).alias("msg_id"),
    ).repartition(8)
    out = first_per_key(rows, "transaction_id", "msg_id")
    assert out.where("transaction_id IS NULL").count() == n // 3
    hot = out.where("transaction_id = 'hot'").collect()
    assert len(hot) == 1 and hot[0]["msg_id"] == n - (n - 3)
    assert "partial_min_by" in _plan(out)
