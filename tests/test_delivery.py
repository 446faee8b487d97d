"""Jobs that follow messages through the topics, against plain-Python versions over whole tables."""

import datetime as dt
import json
import os
import shutil
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.test_brute_force import decode_py
from txnrisk.plans import delivery
from txnrisk.schemas import ALERT, FEATURES, PREDICTION, TRANSACTION, names
from txnrisk.sources.topics import EARLIEST, Topic
from txnrisk.streaming.bursts import read_bursts, start_bursts
from txnrisk.streaming.overdue import read_overdue, start_overdue
from txnrisk.streaming.runs import AVAILABLE_NOW, await_all

SCALES = ["sf0.01", "odd"]


def plain(ts):
    return ts.replace(tzinfo=None)


def messages(folder, table, record):
    """Distinct messages as dictionaries with msg_id and msg_ts."""
    raw = pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()
    seen = {r["msg_id"]: r for r in raw}.values()
    return [dict(zip(names(record), decode_py(r["payload"], record)), msg_id=r["msg_id"], msg_ts=plain(r["msg_ts"])) for r in seen]


@pytest.fixture(params=SCALES)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.exists(path):
        pytest.skip(f"no {request.param} tables")
    return path


def usable(record):
    return all(record[f] is not None and record[f] == record[f] for f in FEATURES)


def test_delivery_report_equals_plain_python(spark, folder):
    created, predicted, alerted = {}, defaultdict(set), {}
    for m in messages(folder, "txn_messages", TRANSACTION):
        if m["transaction_id"] is not None and usable(m):
            created[m["transaction_id"]] = min(m["msg_ts"], created.get(m["transaction_id"], m["msg_ts"]))
    for m in messages(folder, "prediction_messages", PREDICTION):
        predicted[m["transaction_id"]].add(m["prediction"])
    for m in messages(folder, "alert_messages", ALERT):
        alerted[m["transaction_id"]] = min(m["msg_ts"], alerted.get(m["transaction_id"], m["msg_ts"]))
    days = defaultdict(lambda: ([0, 0, 0, 0], []))
    for txn, at in created.items():
        counts, delays = days[at.date()]
        stages = (True, bool(predicted[txn] & {0, 1}), 1 in predicted[txn], 1 in predicted[txn] and txn in alerted)
        counts[:] = [n + s for n, s in zip(counts, stages)]
        if stages[3]:
            delays.append((alerted[txn] - at).total_seconds())
    found = {r["day"]: r for r in delivery.alert_delivery_report(spark, folder).collect()}
    assert found.keys() == days.keys()
    for day, (counts, delays) in days.items():
        row = found[day]
        assert [row["transactions"], row["scored"], row["flagged"], row["alerted"]] == counts
        assert (row["p95_delay_s"] is None) == (not delays)
        if delays:
            assert sum(d <= row["p95_delay_s"] for d in delays) >= 0.94 * len(delays)
            assert sum(d < row["p95_delay_s"] for d in delays) <= 0.96 * len(delays)


def expected_overdue(folder, limit=10):
    sent = defaultdict(list)
    for m in messages(folder, "alert_messages", ALERT):
        sent[m["transaction_id"]].append(m["msg_ts"])
    fields = ("msg_id", "msg_ts", "transaction_id", "user_id", "merchant_id", "amount")
    return sorted(
        (tuple(m[f] for f in fields) for m in messages(folder, "prediction_messages", PREDICTION)
         if m["prediction"] == 1 and m["transaction_id"] is not None
         and not any(abs((at - m["msg_ts"]).total_seconds()) <= limit for at in sent[m["transaction_id"]])), key=repr)


def test_overdue_alerts_equal_plain_python(spark, folder):
    assert sorted(map(tuple, delivery.overdue_alerts(spark, folder).collect()), key=repr) == expected_overdue(folder)


def expected_bursts(folder, max_amount=100, gap=dt.timedelta(hours=6), least=3):
    first = {}
    for m in messages(folder, "txn_messages", TRANSACTION):
        if m["transaction_id"] is not None and m["user_id"] is not None and m["amount"] is not None and 0 < m["amount"] <= max_amount:
            known = first.get(m["transaction_id"])
            if known is None or (m["msg_ts"], m["msg_id"]) < (known["msg_ts"], known["msg_id"]):
                first[m["transaction_id"]] = m
    users = defaultdict(list)
    for m in first.values():
        users[m["user_id"]].append(m)
    found = []
    for user, paid in users.items():
        runs = []
        for m in sorted(paid, key=lambda m: m["msg_ts"]):
            if not runs or m["msg_ts"] - runs[-1][-1]["msg_ts"] > gap:
                runs.append([])
            runs[-1].append(m)
        found += [(user, r[0]["msg_ts"], r[-1]["msg_ts"], len(r), len({m["merchant_id"] for m in r} - {None}),
                   round(sum(m["amount"] for m in r), 6)) for r in runs if len(r) >= least]
    return sorted(found)


def rounded(rows):
    return sorted((*row[:5], round(row[5], 6)) for row in rows)


def test_bursts_equal_plain_python(spark, folder):
    assert rounded(delivery.card_testing_bursts(spark, folder).collect()) == expected_bursts(folder)
    wide = delivery.card_testing_bursts(spark, folder, max_amount=900, gap_hours=30, min_payments=2).collect()
    assert rounded(wide) == expected_bursts(folder, 900, dt.timedelta(hours=30), 2) and len(wide) > 30


def cut(table, into, parts, order):
    """The table in `parts` files, written in the given order."""
    rows = pq.read_table(table)
    os.makedirs(into)
    for i in order:
        pq.write_table(rows.take([j for j in range(len(rows)) if j % parts == i]), os.path.join(into, f"{i}.parquet"))


def test_results_survive_small_batches_disorder_and_restarts(spark, sf_small, scratch):
    """The topics arrive in pieces out of order; the streams stop in between and go on from their checkpoints."""
    topics = {}
    for table in ("txn_messages", "prediction_messages", "alert_messages"):
        cut(os.path.join(sf_small, f"{table}.parquet"), os.path.join(scratch, "all", table), 5, (3, 0, 4, 1, 2))
        os.makedirs(os.path.join(scratch, table))
        topics[table] = Topic.landed_table(os.path.join(scratch, table), maxFilesPerTrigger="1")
    for arrived in ((3, 0), (4, 1, 2)):
        for table in topics:
            for i in arrived:
                shutil.copy(os.path.join(scratch, "all", table, f"{i}.parquet"), os.path.join(scratch, table))
        await_all([
            start_overdue(spark, topics["prediction_messages"], topics["alert_messages"], f"{scratch}/verdicts",
                          f"{scratch}/c1", trigger=AVAILABLE_NOW, starting=EARLIEST),
            start_bursts(spark, topics["txn_messages"], f"{scratch}/payments", f"{scratch}/reports", f"{scratch}/c2", 900, 48, 2,
                         trigger=AVAILABLE_NOW, starting=EARLIEST),
        ])
    late = read_overdue(spark, f"{scratch}/verdicts")
    assert sorted(map(tuple, late.collect()), key=repr) == expected_overdue(sf_small)
    assert rounded(read_bursts(spark, f"{scratch}/payments", 48, 2).collect()) == expected_bursts(sf_small, 900, dt.timedelta(hours=48), 2)
    assert spark.read.parquet(f"{scratch}/reports").select("batch_id").distinct().count() > 2  # reported on the way
    middle = dt.datetime(2025, 3, 15)
    early = [r for r in expected_overdue(sf_small) if r[1] < middle]
    assert read_overdue(spark, f"{scratch}/verdicts", middle).count() == len(early)


def test_live_burst_reports_keep_to_the_days_around_their_batch(spark, scratch):
    """A user's old burst isn't reported again with new payments; the full list still has both."""
    topic = Topic.landed_table(os.path.join(scratch, "txn_messages"))
    for batch, day in enumerate((1, 20)):
        # Payments made up for the test.
        rows = [
            (10 * batch + i, 0, 10 * batch + i, dt.datetime(2025, 3, day, 12, i), None,
             json.dumps({"transaction_id": f"t{batch}{i}", "user_id": "u", "merchant_id": f"m{i}", "amount": 5.0}).encode())
            for i in range(3)
        ]
        landed = "msg_id long, msg_partition int, msg_offset long, msg_ts timestamp, msg_key string, payload binary"
        spark.createDataFrame(rows, landed).coalesce(1).write.mode("append").parquet(topic.path)
        await_all([start_bursts(spark, topic, f"{scratch}/payments", f"{scratch}/reports", f"{scratch}/checkpoint",
                                trigger=AVAILABLE_NOW, starting=EARLIEST)])
    assert sorted(r["started_at"].day for r in read_bursts(spark, f"{scratch}/payments").collect()) == [1, 20]
    reports = spark.read.parquet(f"{scratch}/reports").orderBy("batch_id").collect()
    assert [r["started_at"].day for r in reports] == [1, 20]


def test_model_in_force_equals_plain_python(spark, folder):
    versions = pq.read_table(os.path.join(folder, "model_versions.parquet")).to_pylist()
    expected = []
    for m in messages(folder, "prediction_messages", PREDICTION):
        if m["prediction"] in (0, 1):
            complete = [(v["version"], v["batch_key"]) for v in versions if v["complete"] and plain(v["saved_at"]) <= m["msg_ts"]]
            expected.append((m["msg_id"], m["transaction_id"], m["prediction"], *max(complete, default=(None, None))))
    assert sorted(map(tuple, delivery.model_in_force(spark, folder).collect()), key=repr) == sorted(expected, key=repr)
