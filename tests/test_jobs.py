"""Jobs checked against each other and against what they promise: streams, models, stores."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from txnrisk import workspace
from txnrisk.functions.messages import decode
from txnrisk.plans import history, messages, models, streams
from txnrisk.schemas import ALERT, FEATURES, PREDICTION, TRANSACTION, names
from txnrisk.sources.history import read_history
from txnrisk.sources.topics import Topic


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("record", [TRANSACTION, PREDICTION, ALERT])
def test_bodies_that_are_not_one_object_decode_to_nulls(spark, record):
    """Invented bodies that close or reopen the frame around them, and good ones with brackets inside."""
    bad = ['{"amount":3}],"x":[1', '{"amount":3}],"end":1,"x":[{"a":1}', '{"amount":3},{"amount":4}', '[{"amount":3}]',
           '{"amount":3}],"end":1}', '{"amount":3},"b":[2]', '{"amount":3}]', "]", '{"amount":3}],"body":[{"amount":4}']
    good = ['{"amount":3,"x":[1,{"y":"]"}]}', '{"amount":3,"x":"],"}', ' {"amount": 3,\n "x": []} ']
    found = decode(spark.createDataFrame([(b,) for b in bad + good], "value string"), record, keep=("value",)).collect()
    for row in found:
        assert row["amount"] == (3.0 if row["value"] in good else None)
        assert row["value"] in good or not any(v is not None for v in row[1:])


def test_days_and_hours_do_not_follow_the_session_time_zone(spark, sf_small):
    in_utc = rows(models.prediction_drift(spark, sf_small)), rows(streams.live_fraud_totals(spark, sf_small))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert (rows(models.prediction_drift(spark, sf_small)), rows(streams.live_fraud_totals(spark, sf_small))) == in_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("job", [history.train_test_split, history.risk_score, history.risk_flags, models.assemble_features])
def test_history_jobs_read_and_shuffle_only_the_columns_they_need(spark, sf_small, job):
    plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "transaction_id#" in plan and not any(f"{name}#" in plan for name in ("user_id", "merchant_id", "gender", "batch_key"))


def test_recovered_alerts_go_to_the_topic_once(spark, sf_small, scratch):
    topic = Topic.directory(os.path.join(scratch, "alerts"))
    first = messages.recover_lost_alerts(spark, sf_small, topic)
    assert rows(first) == rows(messages.recover_lost_alerts(spark, sf_small)) and first.count() > 0
    assert messages.recover_lost_alerts(spark, sf_small, topic).count() == 0


def test_daily_batch_replaces_its_day_only(spark, sf_small):
    store = history.copy_to_store(spark, sf_small, "test-daily")
    day, before = "2025-03-10", read_history(spark, store)
    others = F.coalesce(F.col("batch_key") != day, F.lit(True))
    kept = rows(before.where(others))
    made = history.daily_training_batch(spark, sf_small, day, n=50, store=store)
    assert made.count() == 50 and rows(read_history(spark, store).where(others)) == kept


def test_alert_streams_agree(spark, sf_small):
    sent = rows(messages.alert_record(spark, sf_small).drop("msg_id"))
    values = streams.alert_batch_sink(spark, sf_small)
    assert rows(decode(values, ALERT)) == sent
    assert all(f'"{name}":' in r["value"] for r in values.collect() for name in names(ALERT))
    counts = streams.batch_alert_counts(spark, sf_small).collect()
    assert sum(r["n_alerts"] for r in counts) == sum(sent.values())
    assert [r["batch_id"] for r in sorted(counts)] == list(range(len(counts)))


def test_scoring_outputs_agree(spark, sf_small):
    predictions = models.batch_score_topic(spark, sf_small)
    scored = rows(predictions)
    preview = streams.console_preview(spark, sf_small)
    assert rows(preview) == rows(predictions.select("transaction_id", "amount", "age", "prediction"))
    fanout = {r["sink"]: r["rows"] for r in streams.scoring_fanout(spark, sf_small).collect()}
    bad = messages.quarantine_transactions(spark, sf_small).count()
    assert fanout == {"predictions": sum(scored.values()), "preview": sum(scored.values()), "quarantine": bad}
    assert sum(r["messages"] for r in messages.quarantine_reasons(spark, sf_small).collect()) == bad
    frauds = Counter(r["transaction_id"] for r in predictions.where("prediction = 1").collect())
    outbox = streams.transactions_to_outbox(spark, sf_small)
    assert Counter(r["transaction_id"] for r in outbox.collect()) == frauds


def test_feature_vectors_hold_the_inputs_in_order(spark, sf_small):
    stored = pq.read_table(os.path.join(sf_small, "txn_history.parquet")).to_pylist()
    expected = {
        (r["transaction_id"], tuple(float(r[f]) for f in FEATURES)) for r in stored if all(r[f] is not None and r[f] == r[f] for f in FEATURES)
    }
    found = [(r["transaction_id"], tuple(r["features"])) for r in models.assemble_features(spark, sf_small).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_stored_model_is_the_newest_and_rescores_alike(spark, sf_small):
    saved = models.model_save(spark, sf_small).first()
    listed = models.known_versions(spark, sf_small).agg(F.max("version")).first()[0]
    assert saved["complete"] and saved["version"] > listed and workspace.exists(spark, saved["path"])
    rescored = {r["transaction_id"]: r for r in models.rescore_history(spark, sf_small).collect()}
    assert len(rescored) == models.assemble_features(spark, sf_small).count()
    assert all(r["prediction"] == int(r["score"] > 0.5) and 0 <= r["score"] <= 1 for r in rescored.values())


def test_retraining_without_history_fits_on_the_new_day_alone(spark, sf_mid):
    alone = models.retrain_without_history(spark, sf_mid, new_key="2025-03-12").first()
    assert alone["history_rows"] > 0 and alone["train_rows"] + alone["test_rows"] <= alone["new_rows"]
