"""Hourly totals of the predictions stream, and the trial of a model with behaviour inputs."""

import os

from pyspark.sql import functions as F

from tests.helpers import duck, spark_rows, sql_rows
from txnrisk.plans import models, streams
from txnrisk.sources.topics import EARLIEST, Topic
from txnrisk.streaming.runs import AVAILABLE_NOW, await_all
from txnrisk.streaming.totals import hourly_totals, read_totals, start_totals


def test_totals_equal_a_batch_count(spark, sf_mid):
    table = spark.read.parquet(os.path.join(sf_mid, "prediction_messages.parquet"))
    expected = hourly_totals(table.withColumnRenamed("payload", "value"))
    totals = streams.live_fraud_totals(spark, sf_mid)
    assert spark_rows(totals) == spark_rows(expected)
    messages = sql_rows(duck(sf_mid), "SELECT count(DISTINCT msg_id) FROM prediction_messages")[0][0]
    assert 0 < totals.agg(F.sum("scored")).first()[0] <= messages


def test_totals_go_on_after_a_restart(spark, scratch):
    # Messages made up for the test: a repeated id, a late one, and some without a usable prediction or amount.
    first = [
        ("1", "2025-05-01 10:05:00", '{"prediction":1,"amount":5.5}'),
        ("1", "2025-05-01 10:05:00", '{"prediction":1,"amount":5.5}'),
        ("2", "2025-05-01 11:00:00", '{"prediction":0,"amount":7}'),
        ("3", "2025-05-01 11:30:00", '{"prediction":2,"amount":7}'),
        ("4", "2025-05-01 11:30:00", "no object"),
    ]
    second = [
        ("1", "2025-05-01 10:05:00", '{"prediction":1,"amount":5.5}'),
        ("5", "2025-05-01 10:59:59", '{"prediction":1,"amount":"NaN"}'),
        ("6", "2025-05-01 10:00:00", '{"prediction":1}'),
        ("7", "2025-05-01 10:00:00", '{"prediction":1,"amount":2}'),
    ]
    landed, out = os.path.join(scratch, "landed"), os.path.join(scratch, "out")
    kind = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "prediction_messages.parquet")).schema
    for rows in (first, second):
        df = spark.createDataFrame(rows, "msg_id string, msg_ts string, payload string")
        columns = [F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in kind]
        df.select(*columns).write.mode("append").parquet(landed)
        source = Topic.landed_table(landed)
        await_all([start_totals(spark, source, out, os.path.join(scratch, "checkpoint"), AVAILABLE_NOW, EARLIEST)])
    rows = [(r.hour_start.hour, r.scored, r.flagged, r.flagged_amount) for r in read_totals(spark, out).collect()]
    assert sorted(rows) == [(10, 4, 4, 7.5), (11, 1, 0, 0.0)]


def test_no_single_task_aggregates_the_totals(spark, sf_small, scratch):
    source = Topic.landed_table(os.path.join(sf_small, "prediction_messages.parquet"))
    query = start_totals(spark, source, os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"), AVAILABLE_NOW, EARLIEST)
    await_all([query])
    tracker = spark.sparkContext.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds}
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Dropping repeated ids and adding up the hours both keep a task for each partition.
    assert [tracker.getStageInfo(stage).numTasks for stage in stages].count(partitions) == 2


def test_trial_compares_models_on_the_same_rows(spark, sf_mid):
    base, extended = sorted(models.behaviour_model_trial(spark, sf_mid).collect())
    assert (base.model, base.num_features, extended.model, extended.num_features) == ("base", 7, "extended", 11)
    assert (base.train_rows, base.test_rows) == (extended.train_rows, extended.test_rows)
    assert base.train_rows == models.training_rows(spark, sf_mid).count()
    assert all(0.6 <= row.auc <= 0.76 for row in (base, extended))
