"""Jobs for analysts against plain-Python and numpy versions."""

import datetime as dt
import itertools
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.test_brute_force import decode_py
from tests.test_delivery import SCALES, cut, messages, usable
from txnrisk.operators.spread import spread_risk
from txnrisk.plans import history as history_jobs
from txnrisk.plans import insights, models, streams
from txnrisk.schemas import FEATURES, PREDICTION, TRANSACTION
from txnrisk.sources.topics import EARLIEST, Topic
from txnrisk.streaming import top_merchants
from txnrisk.streaming.runs import AVAILABLE_NOW, await_all


@pytest.fixture(params=SCALES)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.exists(path):
        pytest.skip(f"no {request.param} tables")
    return path


def history(folder):
    rows = pq.read_table(os.path.join(folder, "txn_history.parquet")).to_pylist()
    return [r for r in {r["transaction_id"]: r for r in rows}.values() if r["is_fraud"] in (0, 1)]


def test_reasons_add_up_to_the_score(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = defaultdict(dict)
    bases = set()
    for r in insights.alert_reasons(spark, folder).collect():
        rows[r["msg_id"], r["score"]][r["input"]] = r["contribution"]
        bases.add(r["base"])
    scored = {(r["msg_id"], r["score"]) for r in models.batch_score(spark, folder).collect() if r["score"] > 0.5}
    assert rows.keys() == scored and len(bases) == 1
    for (_, score), credits in rows.items():
        assert credits.keys() == set(FEATURES)
        assert abs(sum(credits.values()) + min(bases) - score) < 1e-9
    abroad = {m["msg_id"]: m["is_international"] for m in messages(folder, "txn_messages", TRANSACTION)}
    mean = lambda side: np.mean([c["is_international"] for (msg, _), c in rows.items() if abroad[msg] is side])
    assert mean(True) > 0 > mean(False)


def solved(rows):
    """The spread risk from the linear equations, solved at once."""
    merchants, users = (sorted({r[k] for r in rows}) for k in ("merchant_id", "user_id"))
    n = np.zeros((len(merchants), len(users)))
    frauds = np.zeros(len(merchants))
    for r in rows:
        n[merchants.index(r["merchant_id"]), users.index(r["user_id"])] += 1
        frauds[merchants.index(r["merchant_id"])] += r["is_fraud"]
    rate = frauds / n.sum(1)
    around = (n / n.sum(1, keepdims=True)) @ (n / n.sum(0)).T
    return {m: (t, f, s) for m, t, f, s in zip(merchants, n.sum(1), rate, np.linalg.solve(np.eye(len(merchants)) - around / 2, rate / 2))}


def test_spread_risk_solves_the_equations(spark, folder):
    rows = [r for r in history(folder) if r["user_id"] is not None and r["merchant_id"] is not None]
    expected = solved(rows)
    found = {r["merchant_id"]: r[1:] for r in insights.merchant_risk_spread(spark, folder).collect()}
    assert found.keys() == expected.keys()
    assert all(np.allclose(found[m], expected[m], atol=1e-6, rtol=0) for m in expected)


def test_spread_risk_of_rings_chains_and_single_merchants(spark):
    rows = [{"user_id": f"u{i}", "merchant_id": f"m{j}", "is_fraud": int(j == 0)} for i in range(30) for j in (i, i + 1)]
    rows += [{"user_id": "alone", "merchant_id": "apart", "is_fraud": x} for x in (0, 1, 1)]
    expected = solved(rows)
    found = {r["merchant_id"]: r[1:] for r in spread_risk(spark.createDataFrame(rows)).collect()}
    assert all(np.allclose(found[m], expected[m], atol=1e-6, rtol=0) for m in expected)
    assert abs(found["apart"][2] - 2 / 3) < 1e-6
    assert spread_risk(spark.createDataFrame(rows).limit(0)).count() == 0


def test_fraud_patterns_equal_counting_every_combination(spark, folder):
    bands = {"amount": ("0", "500", "1000", "1500"), "transaction_hour": ("0", "6", "12", "18")}
    total, frauds = Counter(), Counter()
    rows = history(folder)
    for r in rows:
        stated = []
        for name in FEATURES:
            value = r[name]
            if value is None or value != value:
                continue
            if not isinstance(value, bool):
                starts = bands.get(name, ("0.0", "0.2", "0.4", "0.6", "0.8"))
                value = next((s for s in reversed(starts) if value >= float(s)), starts[0])
            stated.append(f"{name}={str(value).lower()}")
        for size in range(1, len(stated) + 1):
            for some in itertools.combinations(stated, size):
                total[", ".join(some)] += 1
                frauds[", ".join(some)] += r["is_fraud"]
    everyone = sum(r["is_fraud"] for r in rows)
    expected = {p: (f, total[p]) for p, f in frauds.items() if f and f / everyone >= 0.05}
    found = insights.fraud_patterns(spark, folder).collect()
    assert {r["pattern"]: (r["frauds"], r["transactions"]) for r in found} == expected and len(found) == len(expected)


def test_user_reach_is_close_to_the_true_number(spark, folder):
    paid = defaultdict(set)
    for m in messages(folder, "txn_messages", TRANSACTION):
        if m["user_id"] is not None and m["merchant_id"] is not None:
            paid[m["user_id"], m["msg_ts"].date()].add(m["merchant_id"])
    found = {(r["user_id"], r["day"]): r["merchants_7d"] for r in insights.user_reach(spark, folder).collect()}
    assert found.keys() == paid.keys()
    off = []
    for user, day in paid:
        true = len(set().union(*(paid.get((user, day - dt.timedelta(days=i)), ()) for i in range(7))))
        off.append(max(0, abs(found[user, day] - true) - 1) / true)
    assert max(off) <= 0.15 and np.quantile(off, 0.99) <= 0.05


def flagged_payments(folder):
    rows = pq.read_table(os.path.join(folder, "prediction_messages.parquet")).column("payload").to_pylist()
    decoded = (dict(zip([f.name for f in PREDICTION.fields], decode_py(body, PREDICTION))) for body in rows)
    return Counter(m["merchant_id"] for m in decoded if m["prediction"] == 1 and m["merchant_id"] is not None)


def assert_top(found, counts, k, slack):
    assert len(found) == min(k, len(counts))
    assert all(abs(n - counts[merchant]) <= slack for merchant, n in found.items())
    left_out = max((n for merchant, n in counts.items() if merchant not in found), default=0)
    assert left_out <= min(counts[merchant] for merchant in found) + 2 * slack


def test_top_merchants_equal_the_counts(spark, folder):
    counts = flagged_payments(folder)
    assert_top(dict(map(tuple, streams.live_top_merchants(spark, folder).collect())), counts, 10, sum(counts.values()) / 1000)
    assert_top(dict(map(tuple, streams.live_top_merchants(spark, folder, 10_000).collect())), counts, 10_000, 0)


def test_top_merchants_survive_small_batches_restarts_and_repeated_ones(spark, sf_small, scratch):
    table = os.path.join(scratch, "landed")
    cut(os.path.join(sf_small, "prediction_messages.parquet"), table, 4, (2, 0, 3, 1))
    start = lambda: await_all([top_merchants.start_top_merchants(
        spark, Topic.landed_table(table, maxFilesPerTrigger="1"), f"{scratch}/state", f"{scratch}/check", AVAILABLE_NOW, EARLIEST)])
    start()
    commits = os.path.join(scratch, "check", "stream", "commits")
    for name in ("3", ".3.crc"):  # as if the job had died after the last micro-batch's write
        os.remove(os.path.join(commits, name))
    start()
    assert_top(dict(map(tuple, top_merchants.read_top_merchants(spark, f"{scratch}/state", 5).collect())), flagged_payments(sf_small), 5, 0)


def test_calibrated_scores_rise_and_match_the_risk(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    rows = insights.calibrated_scores(spark, folder).join(
        models.decoded_messages(spark, folder).distinct().select("msg_id", history_jobs.risk_pct_column().alias("risk")), "msg_id").collect()
    assert len({r["msg_id"] for r in rows}) == len(rows)
    in_order = [r["probability"] for r in sorted(rows, key=lambda r: (r["score"], r["probability"]))]
    assert all(0 <= p <= 1 for p in in_order) and all(a <= b for a, b in itertools.pairwise(in_order))
    for chosen in ([r for r in rows if r["probability"] < 0.3], [r for r in rows if r["probability"] >= 0.6]):
        if len(chosen) >= 1000:
            assert abs(np.mean([r["probability"] for r in chosen]) - np.mean([r["risk"] / 100 for r in chosen])) <= 0.04


def test_input_drift_equals_comparing_all_shares(spark, folder):
    days = defaultdict(list)
    for m in messages(folder, "txn_messages", TRANSACTION):
        if usable(m):
            days[m["msg_ts"].date()].append(m)
    past = [r for r in history(folder) if usable(r)]
    found = {(r["day"], r["input"]): (r["records"], r["distance"]) for r in insights.input_drift(spark, folder).collect()}
    assert found.keys() == {(day, name) for day in days for name in FEATURES}
    for (day, name), (records, distance) in found.items():
        live, known = (np.sort([float(r[name]) for r in rows]) for rows in (days[day], past))
        at = np.concatenate([live, known])
        shares = [np.searchsorted(v, at, side="right") / len(v) for v in (live, known)]
        assert records == len(live) and abs(distance - np.abs(shares[0] - shares[1]).max()) < 1e-9
