"""Decoding and notification text against plain-Python versions over whole tables."""

import json
import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from txnrisk.functions import notifications
from txnrisk.plans import messages
from txnrisk.schemas import ALERT, PREDICTION, TRANSACTION


def _text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return json.dumps(v)


def _field(v, kind):
    if v is None:
        return None
    if isinstance(kind, T.StringType):
        return _text(v)
    if isinstance(kind, T.DoubleType):
        if isinstance(v, bool):
            return None
        if isinstance(v, (int, float)):
            return float(v)
        return float("nan") if v == "NaN" else None
    if isinstance(kind, T.IntegerType):
        if isinstance(v, bool) or not isinstance(v, int):
            return None
        return v if -(2**31) <= v < 2**31 else None
    return v if isinstance(v, bool) else None


def decode_py(body, record):
    if body is None:
        return [None] * len(record.fields)
    try:
        obj = json.loads(body.decode("utf-8", "replace"))
    except ValueError:
        return [None] * len(record.fields)
    if not isinstance(obj, dict):
        return [None] * len(record.fields)
    return [_field(obj.get(f.name), f.dataType) for f in record.fields]


def _norm(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


CASES = [
    ("txn_messages", TRANSACTION, messages.decode_transactions),
    ("prediction_messages", PREDICTION, messages.decode_predictions),
    ("alert_messages", ALERT, messages.decode_alerts),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,record,job", CASES, ids=[c[0] for c in CASES])
def test_decode_matches_plain_python(spark, data_dir, scale, table, record, job):
    folder = os.path.join(data_dir, scale)
    if not os.path.exists(folder):
        pytest.skip(f"no {scale} tables")
    raw = pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pydict()
    want = sorted(
        ((m, *map(_norm, decode_py(p, record))) for m, p in zip(raw["msg_id"], raw["payload"])), key=repr
    )
    got = sorted((tuple(map(_norm, r)) for r in job(spark, folder).collect()), key=repr)
    assert got == want


def _money(x):
    return str(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_notifications_match_plain_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    raw = pq.read_table(os.path.join(folder, "alert_messages.parquet")).to_pydict()
    want = []
    for body in raw["payload"]:
        tid, uid, mid, amount, _ = decode_py(body, ALERT)
        if amount is None or math.isnan(amount):
            continue
        show = [v if v is not None else "unknown" for v in (tid, uid, mid)]
        text = "\n".join(
            ["FRAUD DETECTED!", f"Transaction ID: {show[0]}", f"User ID: {show[1]}",
             f"Merchant ID: {show[2]}", f"Amount: ${_money(amount)}"]
        )
        want.append((tid, "s", "r", f"FRAUD ALERT: Transaction {show[0]}", text))
    got = [tuple(r) for r in messages.render_notifications_job(spark, folder, "s", "r").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert notifications.DEFAULT_SENDER and notifications.DEFAULT_RECIPIENT


def test_outbox_dedupe_matches_plain_python(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, scale)
        if not os.path.exists(folder):
            continue
        raw = pq.read_table(os.path.join(folder, "alert_messages.parquet")).to_pydict()
        first, unkeyed = {}, []
        for msg_id, body in zip(raw["msg_id"], raw["payload"]):
            tid, _, _, amount, _ = decode_py(body, ALERT)
            if amount is None or math.isnan(amount):
                continue
            if tid is None:
                unkeyed.append(msg_id)
            elif tid not in first or msg_id < first[tid][0]:
                first[tid] = (msg_id, body)
        got = messages.outbox_dedupe(spark, folder, "s", "r").collect()
        keyed = sorted(r["transaction_id"] for r in got if r["transaction_id"] is not None)
        assert keyed == sorted(first)
        assert sum(1 for r in got if r["transaction_id"] is None) == len(unkeyed)
        by_id = {r["transaction_id"]: r["body"] for r in got if r["transaction_id"] is not None}
        for tid, (_, body) in first.items():
            _, uid, mid, amount, _ = decode_py(body, ALERT)
            assert by_id[tid].endswith(f"Amount: ${_money(amount)}")
            assert f"User ID: {uid if uid is not None else 'unknown'}" in by_id[tid]
