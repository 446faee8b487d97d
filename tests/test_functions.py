"""Column functions on small hand-built rows, odd ones included."""

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from txnrisk.functions.features import valid_features
from txnrisk.functions.hashing import bucket, seeded_hash, uuid4_text
from txnrisk.functions.messages import decode, encode
from txnrisk.functions.notifications import render
from txnrisk.functions.rules import risk_flag_columns, risk_pct_column, with_label
from txnrisk.schemas import ALERT, PREDICTION, TRANSACTION, names

BASE = dict(
    transaction_id="t", user_id="u", merchant_id="m", amount=100.0, age=30, gender=0,
    location_score=0.5, transaction_hour=12, device_score=0.5,
    is_international=False, has_vpn=False, is_proxy=False,
)


def txn_frame(spark, rows):
    return spark.createDataFrame([tuple(r[n] for n in names(TRANSACTION)) for r in rows], TRANSACTION)


def test_seeded_hash_is_md5_prefix(spark):
    import hashlib

    got = spark.range(1).select(seeded_hash("label", F.lit("0")).alias("h")).first()["h"]
    want = int(hashlib.md5(b"42:label:0").hexdigest()[:8], 16)
    assert got == want
    b = spark.range(1).select(bucket("split", F.lit("abc"), 100).alias("b")).first()["b"]
    assert b == int(hashlib.md5(b"42:split:abc").hexdigest()[:8], 16) % 100


def test_uuid4_layout(spark):
    u = spark.range(1).select(uuid4_text("transaction", F.lit("k")).alias("u")).first()["u"]
    parts = u.split("-")
    assert [len(p) for p in parts] == [8, 4, 4, 4, 12]
    assert parts[2][0] == "4" and parts[3][0] == "8"


@pytest.mark.parametrize(
    "change,expected",
    [
        ({}, 1),
        ({"amount": 1500.0}, 1),
        ({"amount": 1500.01}, 21),
        ({"is_international": True}, 21),
        ({"has_vpn": True}, 31),
        ({"is_proxy": True}, 31),
        ({"has_vpn": True, "is_proxy": True}, 31),
        ({"location_score": 0.2}, 1),
        ({"location_score": 0.19}, 11),
        ({"device_score": 0.2}, 1),
        ({"device_score": 0.19}, 11),
        ({"transaction_hour": 0}, 11),
        ({"transaction_hour": 5}, 11),
        ({"transaction_hour": 6}, 1),
        ({"transaction_hour": 22}, 1),
        ({"transaction_hour": 23}, 11),
        ({"amount": None}, 1),
        ({"amount": float("nan")}, 1),
        ({"location_score": float("nan")}, 1),
        ({"has_vpn": None, "is_proxy": True}, 31),
        ({"has_vpn": None, "is_proxy": None}, 1),
        (
            {"amount": 1999.0, "is_international": True, "has_vpn": True, "location_score": 0.0,
             "device_score": 0.0, "transaction_hour": 2},
            101,
        ),
    ],
)
def test_risk_pct(spark, change, expected):
    df = txn_frame(spark, [{**BASE, **change}])
    row = df.select(risk_pct_column().alias("r"), *[c.alias(n) for n, c in risk_flag_columns().items()]).first()
    assert row["r"] == expected
    assert all(row[n] is not None for n in risk_flag_columns())


def test_every_rule_firing_always_labels_fraud(spark):
    rows = [
        {**BASE, "transaction_id": str(i), "amount": 1999.0, "is_international": True, "has_vpn": True,
         "location_score": 0.0, "device_score": 0.0, "transaction_hour": 2}
        for i in range(200)
    ]
    labelled = with_label(txn_frame(spark, rows))
    assert {r["is_fraud"] for r in labelled.collect()} == {1}


def decode_one(spark, payload, record=TRANSACTION):
    df = spark.createDataFrame([(payload,)], "value binary")
    return decode(df, record).first().asDict()


# The messages below are made up for the test: damaged and odd bodies of the
# kinds a topic carries.
@pytest.mark.parametrize(
    "payload",
    [None, b"", b"not json", b"null", b"{}", b"[{\"amount\": 10.0}]", b"{\"transaction_id", b"7"],
)
def test_non_objects_decode_to_all_null(spark, payload):
    assert all(v is None for v in decode_one(spark, payload).values())


def test_decode_field_rules(spark):
    row = decode_one(
        spark,
        b'{"transaction_id": 7, "amount": "NaN", "age": 3.5, "gender": 1, "has_vpn": 1, '
        b'"is_proxy": true, "AMOUNT": 5.0, "is_fraud": 1, "location_score": 2}',
    )
    assert row["transaction_id"] == "7"
    assert math.isnan(row["amount"])
    assert row["age"] is None and row["gender"] == 1
    assert row["has_vpn"] is None and row["is_proxy"] is True
    assert row["location_score"] == 2.0


def test_decode_mistyped_amount_keeps_other_fields(spark):
    for bad in (b'"oops"', b'"1.5"'):
        row = decode_one(spark, b'{"transaction_id": "x", "amount": ' + bad + b', "age": 40}')
        assert row["amount"] is None and row["transaction_id"] == "x" and row["age"] == 40


def test_decode_bad_utf8_and_pretty_print(spark):
    row = decode_one(spark, b'{"transaction_id": "\xff\xfe", "amount": 12.5}')
    assert row["transaction_id"] == "��" and row["amount"] == 12.5
    row = decode_one(spark, b'{\n  "transaction_id": "p",\n  "amount": 3\n}')
    assert row["transaction_id"] == "p" and row["amount"] == 3.0


def test_prediction_must_be_whole_number(spark):
    for body, want in [(b'{"prediction": 1}', 1), (b'{"prediction": 1.0}', None),
                       (b'{"prediction": "1"}', None), (b'{"prediction": 2}', 2), (b"{}", None)]:
        assert decode_one(spark, body, PREDICTION)["prediction"] == want


def test_encode_then_decode_round_trips(spark):
    rows = [
        {**BASE},
        {**BASE, "transaction_id": None, "amount": float("nan"), "age": None, "has_vpn": None},
        {**BASE, "user_id": " Ünïcode ", "amount": 1.0e7},
    ]
    df = txn_frame(spark, rows)
    for keep_nulls in (False, True):
        back = decode(encode(df, TRANSACTION, keep_nulls=keep_nulls), TRANSACTION).collect()
        for want, got in zip(rows, back):
            for k, v in want.items():
                g = got[k]
                assert (isinstance(v, float) and math.isnan(v) and math.isnan(g)) or g == v


def test_alert_encoding_keeps_nulls_in_order(spark):
    df = spark.createDataFrame([Row(transaction_id="t", user_id=None, merchant_id="m", amount=None, alert="A")], ALERT)
    value = encode(df, ALERT, keep_nulls=True).first()["value"]
    assert value == '{"transaction_id":"t","user_id":null,"merchant_id":"m","amount":null,"alert":"A"}'


def test_prediction_encoding_leaves_out_nulls(spark):
    df = spark.createDataFrame(
        [("t", None, "m", 5.0, None, None, None, None, None, 1)], PREDICTION
    )
    assert encode(df, PREDICTION).first()["value"] == '{"transaction_id":"t","merchant_id":"m","amount":5.0,"prediction":1}'


def test_notification_text(spark):
    df = spark.createDataFrame(
        [
            ("t1", "u1", "m1", 1999.5, "FRAUD DETECTED"),
            ("t2", None, " m2", 2.675, "FRAUD DETECTED"),
            ("t3", "u3", "m3", None, "FRAUD DETECTED"),
            ("t4", "u4", "m4", float("nan"), "FRAUD DETECTED"),
            (None, "u5", "m5", 1234567.0, "FRAUD DETECTED"),
        ],
        ALERT,
    )
    out = {r["subject"]: r for r in render(df, "from@x", "to@x").collect()}
    assert len(out) == 3
    r1 = out["FRAUD ALERT: Transaction t1"]
    assert r1["body"] == "FRAUD DETECTED!\nTransaction ID: t1\nUser ID: u1\nMerchant ID: m1\nAmount: $1999.50"
    assert r1["sender"] == "from@x" and r1["recipient"] == "to@x"
    r2 = out["FRAUD ALERT: Transaction t2"]
    assert "User ID: unknown" in r2["body"] and "Merchant ID:  m2" in r2["body"]
    assert r2["body"].endswith("Amount: $2.68")
    r5 = out["FRAUD ALERT: Transaction unknown"]
    assert r5["transaction_id"] is None and r5["body"].endswith("Amount: $1234567.00")


def test_valid_features(spark):
    rows = [BASE, {**BASE, "amount": float("nan")}, {**BASE, "has_vpn": None}, {**BASE, "age": None}]
    got = [r[0] for r in txn_frame(spark, rows).select(valid_features()).collect()]
    assert got == [True, False, False, True]
