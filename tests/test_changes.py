"""What happens when stored data changes or a job is stopped on the way."""

import os

import pytest

from txnrisk.functions.messages import decode
from txnrisk.operators.synth import synthesize
from txnrisk.plans import history, messages, models, streams
from txnrisk.schemas import TRANSACTION
from txnrisk.sources import registry


def history_table(scratch):
    return os.path.join(scratch, "tables", "txn_history.parquet")


def test_shared_model_follows_its_history(spark, scratch):
    tables = os.path.join(scratch, "tables")
    synthesize(spark, 800, "2025-05-01").write.parquet(history_table(scratch))
    first = models.train_forest(spark, tables).first()["train_rows"]
    assert models.history_forest(spark, tables) is models.history_forest(spark, tables)
    synthesize(spark, 700, "2025-05-02").write.mode("append").parquet(history_table(scratch))
    second = models.train_forest(spark, tables).first()["train_rows"]
    assert first < second == models.training_rows(spark, tables).count()


@pytest.mark.parametrize("stopped", ["fit", "save", "report", "archive"])
def test_replay_restarts_where_it_stopped(spark, scratch, monkeypatch, stopped):
    days = ["2025-05-01", "2025-05-02"]
    synthesize(spark, 300, days[0]).union(synthesize(spark, 300, days[1])).write.parquet(history_table(scratch))
    tables, run = os.path.join(scratch, "tables"), os.path.join(scratch, "run")
    saving, marking = registry.save_model, registry.workspace.write_text

    def save_model(*args, **kw):
        if stopped == "fit" and kw["batch_key"] == days[0]:
            raise InterruptedError
        saved = saving(*args, **kw)
        if stopped == "report" and kw["batch_key"] == days[0]:
            raise InterruptedError
        return saved

    def write_text(spark, path, *args, **kw):
        if stopped == "save" and path.endswith(registry.MARKER) or stopped == "archive" and path.endswith("plan.json"):
            raise InterruptedError
        marking(spark, path, *args, **kw)

    with monkeypatch.context() as patch:
        patch.setattr(registry, "save_model", save_model)
        patch.setattr(registry.workspace, "write_text", write_text)
        with pytest.raises(InterruptedError):
            models.replay_daily_retrains(spark, tables, run_dir=run)
    assert models.replay_daily_retrains(spark, tables, run_dir=run).count() == 2
    versions = registry.catalog(spark, f"{run}/models").orderBy("version").collect()
    assert [(v["batch_key"], v["complete"]) for v in versions] == [(d, True) for d in days]
    assert registry.load_model(spark, f"{run}/models")[0] == versions[-1]["version"]


def test_daily_runs_share_history_and_models(spark, scratch):
    synthesize(spark, 600, "2025-05-01").write.parquet(history_table(scratch))
    tables, store, stored = os.path.join(scratch, "tables"), os.path.join(scratch, "store"), os.path.join(scratch, "models")
    known = synthesize(spark, 1, "x").selectExpr("1L version", "timestamp '2025-01-01' saved_at", "'' batch_key", "1 num_trees",
                                                 "1 max_depth", "true complete", "'' path")
    known.write.parquet(os.path.join(tables, "model_versions.parquet"))
    history.store_history(history.stored_history(spark, tables), store)
    day = lambda d: {f: os.path.getmtime(os.path.join(store, f"batch_key={d}", f)) for f in os.listdir(os.path.join(store, f"batch_key={d}"))}
    old = day("2025-05-01")
    runs = models.daily_retraining(spark, tables, "2025-05-02", store, stored, n=300).orderBy("batch_key").collect()
    assert [(r["history_rows"], r["new_rows"]) for r in runs] == [(600, 300), (900, 300)]
    assert registry.load_model(spark, stored)[0] == runs[1]["version"] > runs[0]["version"]
    assert day("2025-05-01") == old
    models.daily_retraining(spark, tables, "2025-05-02", store, stored, n=300)
    assert history.read_history(spark, store).count() == 1200


def test_only_one_json_object_decodes(spark):
    # Deliberately damaged message bodies, made up for the test.
    bodies = ['{"age":3} x', '{"age":3}{"age":4}', '{"age":3},{"age":4}', "{'age':3}", '[{"age":3}]', "null", "", None, "7", '{"age":3',
              ' {"age":\n3} ', '{"age":3,"amount":"Infinity"}', '{"age":3,"amount":"NaN"}']
    found = decode(spark.createDataFrame(list(enumerate(bodies)), "i int, value string"), TRANSACTION, keep=("i",))
    assert [r["i"] for r in found.where("age = 3").orderBy("i").collect()] == [10, 11, 12]
    assert [r["i"] for r in found.where("amount is not null").collect()] == [12]


def test_streams_over_an_empty_topic_return_no_rows(spark, scratch, sf_small):
    for name in (messages.TXN_MESSAGES, messages.ALERT_MESSAGES, messages.PREDICTION_MESSAGES):
        os.makedirs(os.path.join(scratch, f"{name}.parquet"))
    assert streams.notification_stream(spark, scratch).count() == 0
    assert messages.topic_source(spark, scratch).count() == 0


def test_lost_alerts_are_those_without_a_message(spark, sf_mid):
    found = messages.recover_lost_alerts(spark, sf_mid)
    frauds = messages.fraud_filter(spark, sf_mid).where("transaction_id is not null")
    alerted = {r[0] for r in messages.decoded_alerts(spark, sf_mid).select("transaction_id").collect()}
    ids = [r["transaction_id"] for r in found.collect()]
    assert len(ids) == len(set(ids)) and set(ids) == {r["transaction_id"] for r in frauds.collect()} - alerted


def test_behaviour_before_each_batch(spark, sf_small):
    rows = history.distinct_history(spark, sf_small).collect()
    found = {r["transaction_id"]: r for r in history.behaviour_features(spark, sf_small).collect()}
    assert len(found) == len(rows)
    for row in rows[:150]:
        earlier = [r for r in rows if (r["batch_key"] or "") < (row["batch_key"] or "")]
        spent = [r["amount"] for r in earlier if r["user_id"] == row["user_id"] is not None]
        judged = [r["is_fraud"] for r in earlier if r["merchant_id"] == row["merchant_id"] is not None]
        own = found[row["transaction_id"]]
        assert (own["user_txns"], own["merchant_txns"]) == (len(spent), len(judged))
        amounts = [a for a in spent if a is not None and a == a]
        assert own["user_avg_amount"] == (pytest.approx(sum(amounts) / len(amounts)) if amounts else None)
        assert own["merchant_fraud_rate"] == (pytest.approx(sum(judged) / len(judged)) if judged else None)


def test_threshold_report_agrees_with_the_alerts(spark, sf_mid):
    report = {r["threshold_pct"]: r for r in models.alert_threshold_report(spark, sf_mid).collect()}
    assert sorted(report) == list(range(5, 100, 5))
    assert report[50]["alerts"] == models.holdout_alerts(spark, sf_mid).count()
    alerts = [report[t]["alerts"] for t in sorted(report)]
    assert alerts == sorted(alerts, reverse=True) and len({r["held_out"] for r in report.values()}) == 1


def test_drift_compares_every_landed_prediction(spark, sf_mid):
    drift = models.prediction_drift(spark, sf_mid)
    total = drift.selectExpr("sum(landed)", "sum(compared)", "min(agreement)", "max(agreement)").first()
    unique = messages.decoded_predictions(spark, sf_mid).distinct()
    assert total[0] == unique.where("transaction_id is not null and prediction in (0, 1)").count() >= total[1] > 0
    assert 0 <= total[2] <= total[3] <= 1
