"""Exact round trips and plain-Python checks of the message jobs over whole tables."""

import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.test_brute_force import decode_py
from txnrisk.functions.messages import decode
from txnrisk.plans import messages
from txnrisk.schemas import ALERT, FEATURES, PREDICTION, TRANSACTION, names


def _norm(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def _rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _raw(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pydict()


def test_topic_source_returns_every_payload_byte_for_byte(spark, data_dir):
    small = os.path.join(data_dir, "sf0.001")
    got = Counter(r["value"] and bytes(r["value"]) for r in messages.topic_source(spark, small).collect())
    assert got == Counter(_raw(small, "txn_messages")["payload"])


def test_topic_sink_keeps_non_null_payloads(spark, folder):
    got = Counter(bytes(r["value"]) for r in messages.topic_sink(spark, folder).collect())
    assert got == Counter(p for p in _raw(folder, "txn_messages")["payload"] if p is not None)


@pytest.mark.parametrize(
    "job,table,record",
    [
        (messages.encode_predictions, "prediction_messages", PREDICTION),
        (messages.encode_alerts, "alert_messages", ALERT),
    ],
)
def test_encoders_round_trip(spark, folder, job, table, record):
    encoded = job(spark, folder)
    back = decode(encoded, record, keep=("msg_id",))
    raw = _raw(folder, table)
    want = Counter((m, *map(_norm, decode_py(p, record))) for m, p in zip(raw["msg_id"], raw["payload"]))
    assert _rows(back) == want


def test_alert_encoding_writes_every_name(spark, folder):
    for r in messages.encode_alerts(spark, folder).collect():
        for name in names(ALERT):
            assert f'"{name}":' in r["value"]


def test_transactions_encode_and_publish_round_trip(spark, folder):
    hist = _raw(folder, "txn_history")
    cols = names(TRANSACTION)
    stored = Counter(tuple(_norm(hist[c][i]) for c in cols) for i in range(len(hist["transaction_id"])))
    encoded = messages.encode_transactions(spark, folder)
    assert all("is_fraud" not in r["value"] and "batch_key" not in r["value"] for r in encoded.collect())
    assert _rows(decode(encoded, TRANSACTION)) == stored
    published = decode(messages.publish_transactions(spark, folder), TRANSACTION)
    assert _rows(published) == Counter(set(stored))


def test_filters_and_projections_match_plain_python(spark, folder):
    preds = _raw(folder, "prediction_messages")
    decoded = [(m, *decode_py(p, PREDICTION)) for m, p in zip(preds["msg_id"], preds["payload"])]
    flagged = Counter(tuple(map(_norm, r)) for r in decoded if r[-1] == 1)
    assert _rows(messages.fraud_filter(spark, folder)) == flagged
    alerts = Counter(tuple(map(_norm, (*r[:5], "FRAUD DETECTED"))) for r in decoded if r[-1] == 1)
    assert _rows(messages.alert_record(spark, folder)) == alerts

    txns = _raw(folder, "txn_messages")
    idx = [names(TRANSACTION).index(f) for f in FEATURES]
    want = Counter(
        (m, *[_norm(v) for v in (decode_py(p, TRANSACTION)[i] for i in idx)])
        for m, p in zip(txns["msg_id"], txns["payload"])
    )
    assert _rows(messages.feature_projection(spark, folder)) == want
