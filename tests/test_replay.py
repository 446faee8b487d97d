"""Day-by-day replay of retraining over a small history built by the test."""

import os

from pyspark.sql import functions as F

from txnrisk.operators.synth import synthesize
from txnrisk.plans.models import replay_daily_retrains
from txnrisk.sources import registry


def test_replay_counts_chain_and_restart_continues(spark, scratch):
    tables = os.path.join(scratch, "tables")
    days = ["2025-05-01", "2025-05-02", "2025-05-03"]
    parts = [synthesize(spark, 400 + 50 * i, d) for i, d in enumerate(days)]
    undated = synthesize(spark, 120, "undated").withColumn("batch_key", F.lit(None).cast("string"))
    history = undated
    for p in parts:
        history = history.unionByName(p)
    # The middle day was stored twice, as a retried append would leave it.
    history = history.unionByName(parts[1])
    history.coalesce(1).write.parquet(os.path.join(tables, "txn_history.parquet"))

    run = os.path.join(scratch, "replay")
    first = {r["batch_key"]: r for r in replay_daily_retrains(spark, tables, run_dir=run, parallelism=2).collect()}
    assert sorted(first) == days
    assert [first[d]["new_rows"] for d in days] == [400, 450, 500]
    assert first[days[0]]["history_rows"] == 120
    for a, b in zip(days, days[1:]):
        assert first[b]["history_rows"] == first[a]["history_rows"] + first[a]["new_rows"]
    for d in days:
        assert first[d]["train_rows"] + first[d]["test_rows"] == first[d]["history_rows"] + first[d]["new_rows"]

    versions = registry.catalog(spark, os.path.join(run, "models")).collect()
    assert len(versions) == 3
    newest = max(versions, key=lambda v: v["version"])
    assert newest["batch_key"] == days[-1]

    again = replay_daily_retrains(spark, tables, run_dir=run).collect()
    assert len(again) == 3
    assert len(registry.catalog(spark, os.path.join(run, "models")).collect()) == 3
