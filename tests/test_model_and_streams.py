"""Model scoring, the three streams and their plans, on small made-up topics."""

import os

import pytest
from pyspark.sql import functions as F

from txnrisk.functions.messages import decode, encode
from txnrisk.operators.alerts import flagged, to_alerts, to_predictions
from txnrisk.operators.model import ForestSettings, score, train_forest
from txnrisk.operators.synth import synthesize
from txnrisk.schemas import ALERT, PREDICTION, TRANSACTION
from txnrisk.sources.topics import EARLIEST, Topic, kafka_read_options, read_topic, write_topic
from txnrisk.streaming.alerting import alert_sink, alert_values, read_counts, start_alerting
from txnrisk.streaming.notifying import start_notifying
from txnrisk.streaming.runs import AVAILABLE_NOW, await_all
from txnrisk.streaming.scoring import Preview, scoring_frames, start_scoring

def separable_label():
    return (F.col("is_international") & (F.col("has_vpn") | F.col("is_proxy"))).cast("int")

# Made-up damaged messages for the test.
BAD = [b"not json", b"", b'{"amount": "oops"}', b'{"amount": NaN, "has_vpn": 1}', b"[1]"]


@pytest.fixture(scope="module")
def labelled(spark):
    return synthesize(spark, 2000, "2025-03-01").withColumn("is_fraud", separable_label())


@pytest.fixture(scope="module")
def model(labelled):
    return train_forest(labelled, settings=ForestSettings(num_trees=10, max_depth=4))


def messages_of(spark, labelled, bad=True):
    good = encode(labelled, TRANSACTION).select(F.col("value").cast("binary").alias("value"))
    if not bad:
        return good
    return good.unionByName(spark.createDataFrame([(b,) for b in BAD], "value binary"))


def test_separable_label_is_learned_exactly(spark, labelled, model):
    scored, rejected = score(labelled, model)
    assert rejected.count() == 0
    assert scored.where(F.col("prediction") != F.col("is_fraud")).count() == 0
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_scored_plus_rejected_is_the_input(spark, labelled, model):
    msgs = messages_of(spark, labelled)
    frames = scoring_frames(msgs, model)
    assert frames["predictions"].count() + frames["quarantine"].count() == msgs.count()
    assert frames["quarantine"].count() == len(BAD)


def test_equal_features_equal_scores(spark, labelled, model):
    doubled = labelled.unionByName(labelled.withColumn("transaction_id", F.concat("transaction_id", F.lit("x"))))
    scored, _ = score(doubled, model)
    per = scored.groupBy("amount", "location_score", "transaction_hour", "device_score",
                         "is_international", "has_vpn", "is_proxy").agg(F.countDistinct("score").alias("n"))
    assert per.where("n > 1").count() == 0


def test_scoring_plan_stays_narrow(spark, labelled, model):
    msgs = messages_of(spark, labelled)
    alerts = alert_values(decode(scoring_frames(msgs, model)["predictions"], PREDICTION))
    plan = alerts._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_history_read_prunes_and_pushes_down(spark, scratch):
    path = os.path.join(scratch, "hist")
    synthesize(spark, 100, "2025-01-01").unionByName(synthesize(spark, 100, "2025-01-02")).write.partitionBy(
        "batch_key"
    ).parquet(path)
    from txnrisk.sources.history import read_history

    df = read_history(spark, path).where("batch_key = '2025-01-02' AND amount > 1000").select("transaction_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_key" in plan
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,1000.0)]" in plan
    assert "ReadSchema: struct<transaction_id:string,amount:double>" in plan


def _land(values, path):
    values.write.mode("append").parquet(path)


def test_scoring_stream_equals_batch_across_restart(spark, scratch, labelled, model):
    src = Topic.directory(os.path.join(scratch, "txns"), maxFilesPerTrigger="1")
    sink = Topic.directory(os.path.join(scratch, "preds"))
    msgs = messages_of(spark, labelled)
    first, second = msgs.randomSplit([0.5, 0.5], seed=3)
    cp = os.path.join(scratch, "cp")
    for part in (first, second):
        _land(part.repartition(2), src.path)
        qs = start_scoring(spark, src, sink, model, cp, quarantine=os.path.join(scratch, "q"),
                           preview=Preview("parquet", os.path.join(scratch, "preview")),
                           trigger=AVAILABLE_NOW, starting=EARLIEST)
        await_all(qs.values())
    streamed = decode(read_topic(spark, sink, EARLIEST, stream=False), PREDICTION)
    batch = decode(encode(to_predictions(score(decode(msgs, TRANSACTION), model)[0]), PREDICTION), PREDICTION)
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)
    assert spark.read.parquet(os.path.join(scratch, "q")).count() == len(BAD)
    assert spark.read.parquet(os.path.join(scratch, "preview")).count() == streamed.count()


def test_latest_skips_existing_files(spark, scratch, labelled):
    src = Topic.directory(os.path.join(scratch, "txns"))
    _land(messages_of(spark, labelled, bad=False).limit(10), src.path)
    cp = os.path.join(scratch, "cp")
    out = os.path.join(scratch, "out")
    stream = read_topic(spark, src, "latest", checkpoint=cp)
    from txnrisk.streaming.runs import start_sink

    await_all([start_sink(stream, cp, "parquet", out, AVAILABLE_NOW)])
    assert spark.read.parquet(out).count() == 0
    _land(messages_of(spark, labelled, bad=False).limit(7), src.path)
    stream = read_topic(spark, src, "earliest", checkpoint=cp)
    await_all([start_sink(stream, cp, "parquet", out, AVAILABLE_NOW)])
    assert spark.read.parquet(out).count() == 7


def _prediction_messages(spark, flags):
    rows = [("t%d" % i, "u", "m", 10.0 + i, 30, 1, 0.5, 3, 0.5, p) for i, p in enumerate(flags)]
    return encode(spark.createDataFrame(rows, PREDICTION), PREDICTION)


def test_alert_counts_include_empty_batches(spark, scratch):
    src = Topic.directory(os.path.join(scratch, "preds"), maxFilesPerTrigger="1")
    for flags in ([1, 0, 1], [0, 0], [1, None, 2, 1]):
        _land(_prediction_messages(spark, flags).coalesce(1), src.path)
    sink = Topic.directory(os.path.join(scratch, "alerts"))
    q = start_alerting(spark, src, sink, os.path.join(scratch, "cp"), counts=os.path.join(scratch, "counts"),
                       trigger=AVAILABLE_NOW, starting=EARLIEST)
    await_all([q])
    counts = sorted(tuple(r) for r in read_counts(spark, os.path.join(scratch, "counts")).collect())
    assert [c[0] for c in counts] == [0, 1, 2]
    assert sorted(c[1] for c in counts) == [0, 2, 2]
    alerts = decode(read_topic(spark, sink, EARLIEST, stream=False), ALERT)
    assert alerts.count() == 4 and alerts.where(F.col("alert") != "FRAUD DETECTED").count() == 0


def test_failed_alert_write_fails_batch_and_replays_once(spark, scratch):
    src = Topic.directory(os.path.join(scratch, "preds"))
    _land(_prediction_messages(spark, [1, 1, 0]).coalesce(1), src.path)
    sink = Topic.directory(os.path.join(scratch, "alerts"))
    publish = alert_sink(sink)

    def write_then_fail(batch, batch_id):
        publish(batch, batch_id)
        raise RuntimeError("made-up failure after the write")

    cp = os.path.join(scratch, "cp")
    with pytest.raises(Exception):
        await_all([start_alerting(spark, src, sink, cp, trigger=AVAILABLE_NOW, starting=EARLIEST, publish=write_then_fail)])
    await_all([start_alerting(spark, src, sink, cp, trigger=AVAILABLE_NOW, starting=EARLIEST)])
    assert read_topic(spark, sink, EARLIEST, stream=False).count() == 2


def test_notification_stream_matches_batch(spark, scratch):
    alerts = spark.createDataFrame(
        [("t1", "u1", "m1", 12.5, "FRAUD DETECTED"), ("t2", None, "m2", None, "FRAUD DETECTED"),
         ("t1", "u1", "m1", 12.5, "FRAUD DETECTED")], ALERT)
    src = Topic.directory(os.path.join(scratch, "alerts"))
    write_topic(encode(alerts, ALERT, keep_nulls=True), src)
    out = os.path.join(scratch, "outbox")
    await_all([start_notifying(spark, src, out, os.path.join(scratch, "cp"), "a", "b", AVAILABLE_NOW, EARLIEST)])
    got = spark.read.parquet(out)
    assert got.count() == 2 and got.select("transaction_id").distinct().count() == 1


def test_kafka_options_are_built_not_run():
    t = Topic.kafka("transactions", "broker:9092", maxOffsetsPerTrigger="50")
    assert kafka_read_options(t, "latest", True) == {
        "subscribe": "transactions", "startingOffsets": "latest",
        "kafka.bootstrap.servers": "broker:9092", "maxOffsetsPerTrigger": "50",
    }
    assert kafka_read_options(t, "latest", False)["startingOffsets"] == "earliest"


def test_alert_records_keep_duplicates(spark):
    preds = decode(_prediction_messages(spark, [1, 1]).unionByName(_prediction_messages(spark, [1])), PREDICTION)
    assert to_alerts(flagged(preds)).count() == 3


def test_invalid_rows_fail_when_asked(spark, labelled, model):
    bad = labelled.limit(5).withColumn("amount", F.lit(float("nan")))
    scored, rejected = score(bad, model)
    assert scored.count() == 0 and rejected.count() == 5
    strict, _ = score(bad, model, on_invalid="error")
    with pytest.raises(Exception):
        strict.collect()


def test_stream_write_topic_keeps_every_value_once(spark, scratch, labelled):
    src = Topic.directory(os.path.join(scratch, "in"))
    _land(messages_of(spark, labelled).repartition(3), src.path)
    _land(spark.createDataFrame([(None,)], "value binary"), src.path)
    sink = Topic.directory(os.path.join(scratch, "out"))
    cp = os.path.join(scratch, "cp")
    for _ in range(2):
        stream = read_topic(spark, src, EARLIEST, checkpoint=cp)
        await_all([write_topic(stream, sink, checkpoint=f"{cp}/sink", trigger=AVAILABLE_NOW)])
    got = sorted(bytes(r["value"]) for r in read_topic(spark, sink, EARLIEST, stream=False).collect())
    want = sorted(bytes(r["value"]) for r in messages_of(spark, labelled).collect())
    assert got == want
    with pytest.raises(ValueError):
        write_topic(read_topic(spark, src, EARLIEST, checkpoint=cp), sink)


def test_fan_out_gives_each_output_its_own_progress(spark, scratch, labelled, model):
    from txnrisk.streaming.scoring import fan_out

    src = Topic.directory(os.path.join(scratch, "in"))
    _land(messages_of(spark, labelled), src.path)
    frames = scoring_frames(read_topic(spark, src, EARLIEST, checkpoint=os.path.join(scratch, "cp")), model)
    outputs = {
        "scored": (frames["scored"].select("transaction_id", "prediction"), {"path": os.path.join(scratch, "a")}),
        "quarantine": (frames["quarantine"], {"path": os.path.join(scratch, "b")}),
    }
    queries = fan_out(outputs, os.path.join(scratch, "cp"), trigger=AVAILABLE_NOW)
    await_all(queries.values())
    assert len({q.id for q in queries.values()}) == 2
    assert spark.read.parquet(os.path.join(scratch, "a")).count() == labelled.count()
    assert spark.read.parquet(os.path.join(scratch, "b")).count() == len(BAD)


def test_console_preview_runs(spark, scratch, labelled, model):
    src = Topic.directory(os.path.join(scratch, "in"))
    _land(messages_of(spark, labelled, bad=False).limit(5), src.path)
    sink = Topic.directory(os.path.join(scratch, "out"))
    qs = start_scoring(spark, src, sink, model, os.path.join(scratch, "cp"), preview=Preview(),
                       trigger=AVAILABLE_NOW, starting=EARLIEST)
    await_all(qs.values())
    assert set(qs) == {"predictions", "preview"}
    # The console rows are printed by the JVM; the query's progress shows what it showed.
    assert sum(p["numInputRows"] for p in qs["preview"].recentProgress) == 5


def test_one_read_scoring_equals_separate_queries(spark, scratch, labelled, model):
    from txnrisk.streaming.scoring import start_scoring_one_read

    src = Topic.directory(os.path.join(scratch, "in"), maxFilesPerTrigger="1")
    msgs = messages_of(spark, labelled)
    _land(msgs.repartition(3), src.path)
    a, b = Topic.directory(os.path.join(scratch, "a")), Topic.directory(os.path.join(scratch, "b"))
    await_all(start_scoring(spark, src, a, model, os.path.join(scratch, "cpa"), quarantine=os.path.join(scratch, "qa"),
                            trigger=AVAILABLE_NOW, starting=EARLIEST).values())
    await_all([start_scoring_one_read(spark, src, b, model, os.path.join(scratch, "cpb"), os.path.join(scratch, "qb"),
                                      trigger=AVAILABLE_NOW, starting=EARLIEST)])
    def values(t):
        return sorted(bytes(r["value"]) for r in read_topic(spark, t, EARLIEST, stream=False).collect())
    assert values(a) == values(b) and len(values(b)) == labelled.count()
    qa = sorted(bytes(r["payload"]) for r in spark.read.parquet(os.path.join(scratch, "qa")).collect())
    qb = sorted(bytes(r["payload"]) for r in spark.read.parquet(os.path.join(scratch, "qb")).collect())
    assert qa == qb and len(qb) == len(BAD)


def test_text_topics_carry_json_lines_through_the_chain(spark, scratch, labelled, model):
    src = Topic.text_directory(os.path.join(scratch, "txns"))
    write_topic(messages_of(spark, labelled, bad=False), src)
    preds = Topic.text_directory(os.path.join(scratch, "preds"))
    qs = start_scoring(spark, src, preds, model, os.path.join(scratch, "cp1"), trigger=AVAILABLE_NOW, starting=EARLIEST)
    await_all(qs.values())
    lines = read_topic(spark, preds, EARLIEST, stream=False)
    assert lines.count() == labelled.count()
    alerts = Topic.text_directory(os.path.join(scratch, "alerts"))
    await_all([start_alerting(spark, preds, alerts, os.path.join(scratch, "cp2"), trigger=AVAILABLE_NOW, starting=EARLIEST)])
    decoded = decode(read_topic(spark, alerts, EARLIEST, stream=False), ALERT)
    assert decoded.count() == labelled.where("is_fraud = 1").count()
    raw_files = [f for root, _, fs in os.walk(alerts.path) for f in fs if f.startswith("part-")]
    assert raw_files and all(not f.endswith(".parquet") for f in raw_files)


def test_alert_counts_of_an_empty_topic(spark, scratch):
    src = Topic.directory(os.path.join(scratch, "preds"))
    os.makedirs(src.path)
    q = start_alerting(spark, src, Topic.directory(os.path.join(scratch, "alerts")), os.path.join(scratch, "cp"),
                       counts=os.path.join(scratch, "counts"), trigger=AVAILABLE_NOW, starting=EARLIEST)
    await_all([q])
    assert read_counts(spark, os.path.join(scratch, "counts")).count() == 0


def test_kafka_write_options_and_starting_check(spark, scratch):
    from txnrisk.sources.topics import kafka_write_options

    t = Topic.kafka("alerts", "broker:9092")
    assert kafka_write_options(t) == {"topic": "alerts", "kafka.bootstrap.servers": "broker:9092"}
    with pytest.raises(ValueError):
        read_topic(spark, Topic.directory(os.path.join(scratch, "x")), "beginning")
    with pytest.raises(ValueError):
        read_topic(spark, Topic.directory(os.path.join(scratch, "x")), "latest")  # no checkpoint to fix the start
