"""History store, registry and retraining on small made-up batches."""

import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.model import TrainingDataError
from txnrisk.operators.synth import synthesize
from txnrisk.plans.retrain import run_cycle
from txnrisk.schemas import HISTORY, LABELLED, names
from txnrisk.sources import registry
from txnrisk.sources.history import append_history, read_history, repair_history, store_history
from txnrisk.workspace import files_state


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_missing_or_empty_history_has_schema(spark, scratch):
    missing = read_history(spark, os.path.join(scratch, "nothing"))
    assert missing.schema == HISTORY and missing.count() == 0
    os.makedirs(os.path.join(scratch, "empty"))
    assert read_history(spark, os.path.join(scratch, "empty")).count() == 0


def test_corrupt_history_file_is_an_error(spark, scratch):
    path = os.path.join(scratch, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.parquet"), "wb") as f:
        f.write(b"this is not parquet")  # made-up damaged file for the test
    with pytest.raises(Exception):
        read_history(spark, path).collect()


def test_append_replaces_own_partition(spark, scratch):
    path = os.path.join(scratch, "hist")
    a = synthesize(spark, 50, "2025-01-01")
    b = synthesize(spark, 40, "2025-01-02")
    assert append_history(a, path, "2025-01-01")
    assert append_history(b, path, "2025-01-02")
    assert append_history(b, path, "2025-01-02")
    assert not append_history(b.limit(0), path, "2025-01-03")
    got = read_history(spark, path)
    assert got.count() == 90
    assert rows(got.where("batch_key = '2025-01-02'")) == rows(b)


def test_repair_keeps_one_copy(spark, scratch):
    path = os.path.join(scratch, "hist")
    a = synthesize(spark, 30, "2025-01-01")
    store_history(a.unionByName(a).unionByName(a.withColumn("batch_key", F.lit(None).cast("string"))), path)
    repaired = repair_history(spark, path, os.path.join(scratch, "staging"))
    assert repaired.count() == 30
    assert read_history(spark, path).select("transaction_id").distinct().count() == 30


def test_repair_leaves_undamaged_days_alone(spark, scratch):
    path = os.path.join(scratch, "hist")
    fine, twice, moved = (synthesize(spark, 20, f"2025-01-0{day}") for day in (1, 2, 4))
    again = moved.withColumn("batch_key", F.lit("2025-01-05"))  # a whole day stored under another day, too
    parts = [fine, twice, twice.limit(7), moved, again]
    store_history(reduce(DataFrame.unionByName, parts), path)
    before = files_state(spark, f"{path}/batch_key=2025-01-01")
    repaired = repair_history(spark, path, os.path.join(scratch, "staging"))
    assert rows(repaired) == rows(fine.unionByName(twice).unionByName(moved))
    assert files_state(spark, f"{path}/batch_key=2025-01-01") == before
    # A store without repeats is not written at all.
    before = files_state(spark, path)
    assert repair_history(spark, path, os.path.join(scratch, "unused")).count() == 60
    assert files_state(spark, path) == before


def test_saves_of_one_second_get_different_versions(spark, scratch, monkeypatch):
    first = registry._claim_version(spark, scratch, None)
    stale = iter([first, first + 1])  # the next save listed the versions before the first one was claimed
    monkeypatch.setattr(registry, "_next_version", lambda *_: next(stale))
    assert registry._claim_version(spark, scratch, None) == first + 1


def test_synthetic_batch_is_reproducible_and_in_range(spark):
    a = synthesize(spark, 2000, "2025-02-01")
    b = synthesize(spark, 2000, "2025-02-01", num_partitions=3)
    assert rows(a) == rows(b)
    stats = a.agg(
        F.min("amount"), F.max("amount"), F.min("age"), F.max("age"), F.min("location_score"),
        F.max("device_score"), F.max("transaction_hour"), F.countDistinct("transaction_id"),
        F.avg("is_fraud"),
    ).first()
    assert 5.0 <= stats[0] and stats[1] <= 2000.0 and stats[2] >= 18 and stats[3] <= 70
    assert stats[4] >= 0.0 and stats[5] <= 1.0 and stats[6] <= 23 and stats[7] == 2000
    assert 0.38 < stats[8] < 0.52


def test_registry_orders_versions_and_skips_incomplete(spark, scratch, tiny_model):
    root = os.path.join(scratch, "models")
    first = registry.save_model(spark, tiny_model, root)
    second = registry.save_model(spark, tiny_model, root)
    assert second["version"] > first["version"]
    os.remove(os.path.join(second["path"], registry.MARKER))  # a save that never finished
    version, _ = registry.load_model(spark, root)
    assert version == first["version"]
    known = spark.createDataFrame(
        [(29991231000000, None, None, 50, 5, True, "elsewhere")], registry.MODEL_VERSION
    )
    third = registry.save_model(spark, tiny_model, root, known)
    assert third["version"] > 29991231000000


@pytest.fixture(scope="module")
def separable(spark):
    df = synthesize(spark, 3000, "2025-03-01")
    return df.withColumn(
        "is_fraud", (F.col("is_international") & (F.col("has_vpn") | F.col("is_proxy"))).cast("int")
    )


@pytest.fixture(scope="module")
def tiny_model(separable):
    from txnrisk.operators.model import ForestSettings, train_forest

    return train_forest(separable, settings=ForestSettings(num_trees=5, max_depth=3))


def test_two_cycles_train_on_both_batches(spark, scratch, separable):
    store, models = os.path.join(scratch, "hist"), os.path.join(scratch, "models")
    first, _ = run_cycle(spark, separable, store, models, "2025-03-01")
    r1 = first.first()
    assert (r1["had_model"], r1["history_rows"], r1["new_rows"]) == (False, 0, 3000)
    assert r1["auc"] == pytest.approx(1.0)
    day2 = synthesize(spark, 1000, "2025-03-02").withColumn(
        "is_fraud", (F.col("is_international") & (F.col("has_vpn") | F.col("is_proxy"))).cast("int")
    )
    second, _ = run_cycle(spark, day2, store, models, "2025-03-02")
    r2 = second.first()
    assert (r2["had_model"], r2["history_rows"], r2["new_rows"]) == (True, 3000, 1000)
    assert r2["train_rows"] + r2["test_rows"] == 4000
    again, _ = run_cycle(spark, day2, store, models, "2025-03-02", use_history=False)
    r3 = again.first()
    assert r3["history_rows"] == 3000 and r3["train_rows"] + r3["test_rows"] == 1000
    assert read_history(spark, store).count() == 4000


def test_one_class_fails_and_keeps_previous_model(spark, scratch, separable):
    store, models = os.path.join(scratch, "hist"), os.path.join(scratch, "models")
    run_cycle(spark, separable, store, models, "2025-03-01")
    before = registry.load_model(spark, models)[0]
    flat = synthesize(spark, 200, "2025-03-02").withColumn("is_fraud", F.lit(0))
    with pytest.raises(TrainingDataError):
        run_cycle(spark, flat, store, models, "2025-03-02", use_history=False)
    assert registry.load_model(spark, models)[0] == before
    empty = separable.limit(0)
    with pytest.raises(TrainingDataError):
        run_cycle(spark, empty, os.path.join(scratch, "h2"), models, "2025-03-03")


def test_labelled_columns_order():
    assert names(LABELLED)[-1] == "is_fraud" and names(HISTORY)[-1] == "batch_key"


def test_seed_changes_the_synthetic_rows(spark):
    a = synthesize(spark, 50, "2025-07-01")
    b = synthesize(spark, 50, "2025-07-01", seed=7)
    assert rows(a) != rows(b)
    assert rows(b) == rows(synthesize(spark, 50, "2025-07-01", seed=7))


def test_files_per_day_bounds_the_files_of_each_day(spark, scratch):
    path = os.path.join(scratch, "hist")
    days = synthesize(spark, 600, "2025-08-01").unionByName(synthesize(spark, 300, "2025-08-02")).repartition(9)
    store_history(days, path, files_per_day=3)
    for day in ("2025-08-01", "2025-08-02"):
        files = [f for f in os.listdir(os.path.join(path, f"batch_key={day}")) if f.endswith(".parquet")]
        assert 1 <= len(files) <= 3
    assert rows(read_history(spark, path)) == rows(days)
    append_history(synthesize(spark, 200, "2025-08-02"), path, "2025-08-02", files_per_day=2)
    assert read_history(spark, path).where("batch_key = '2025-08-02'").count() == 200


def test_distinct_history_table_equals_the_general_one(spark):
    from txnrisk.plans import retrain

    older = synthesize(spark, 500, "2025-09-01")
    day = synthesize(spark, 200, "2025-09-02")
    # The day repeats 20 stored transactions, as a re-sent batch would.
    new = day.unionByName(older.limit(20).withColumn("batch_key", F.lit("2025-09-02")))
    general = retrain.cycle_table(new, older)
    fast = retrain.cycle_table_distinct_history(new, older)
    assert rows(fast.select(*sorted(fast.columns))) == rows(general.select(*sorted(general.columns)))
    assert fast.where("in_new AND in_history").count() == 20
    plan = general._jdf.queryExecution().executedPlan().toString()
    assert "user_id" not in plan.split("Exchange")[0] and "SortAggregate" not in plan


def test_daily_batch_of_zero_rows_writes_nothing(spark, sf_small):
    from txnrisk.plans.history import daily_training_batch, stored_history

    assert daily_training_batch(spark, sf_small, batch_key="2031-01-01", n=0).count() == 0
    made = daily_training_batch(spark, sf_small, batch_key="2031-01-02", n=500)
    assert made.count() == 500 and made.select("transaction_id").distinct().count() == 500
    assert stored_history(spark, sf_small).where("batch_key = '2031-01-02'").count() == 0
