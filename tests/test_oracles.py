"""Jobs compared with the same results stated in plain SQL and run by DuckDB."""

import os

import pytest

from txnrisk.plans import history, messages, models
from tests.helpers import duck, spark_rows, sql_rows

CASES = [
    (history.history_scan, history.HISTORY_SCAN_SQL),
    (history.history_counts, history.HISTORY_COUNTS_SQL),
    (history.history_union, history.HISTORY_UNION_SQL),
    (history.history_append, history.HISTORY_APPEND_SQL),
    (history.history_repair_duplicates, history.HISTORY_REPAIR_DUPLICATES_SQL),
    (history.risk_flags, history.RISK_FLAGS_SQL),
    (history.risk_score, history.RISK_SCORE_SQL),
    (history.fraud_label, history.FRAUD_LABEL_SQL),
    (history.train_test_split, history.TRAIN_TEST_SPLIT_SQL),
    (history.roc_auc, history.ROC_AUC_SQL),
    (history.approx_roc_auc, history.APPROX_ROC_AUC_SQL),
    (history.roc_auc_by_batch, history.ROC_AUC_BY_BATCH_SQL),
    (history.label_rate_by_risk, history.LABEL_RATE_BY_RISK_SQL),
    (messages.drop_replayed_messages, messages.DROP_REPLAYED_MESSAGES_SQL),
    (models.model_load, models.MODEL_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_mid, job, sql):
    assert spark_rows(job(spark, sf_mid)) == sql_rows(duck(sf_mid), sql)


@pytest.mark.parametrize("job,sql", CASES[:10], ids=[c[0].__name__ for c in CASES[:10]])
def test_job_matches_sql_on_odd_rows(spark, data_dir, job, sql):
    odd = os.path.join(data_dir, "odd")
    if not os.path.exists(odd):
        pytest.skip("no odd-row tables next to the scales")
    assert spark_rows(job(spark, odd)) == sql_rows(duck(odd), sql)


def test_union_without_history_and_counts_for_a_given_day(spark, sf_mid):
    con = duck(sf_mid)
    got = spark_rows(history.history_union(spark, sf_mid, batch_key="2025-03-12", use_history=False))
    want = sql_rows(con, "SELECT * EXCLUDE (batch_key) FROM txn_history WHERE batch_key = '2025-03-12'")
    assert got == want and len(got) > 0
    counts = spark_rows(history.history_counts(spark, sf_mid, batch_key="2025-03-12"))
    assert counts == sql_rows(
        con,
        "SELECT count(*) FILTER (WHERE batch_key IS DISTINCT FROM '2025-03-12'), "
        "count(*) FILTER (WHERE batch_key = '2025-03-12') FROM txn_history",
    )


def test_retrain_cycle_counts_match_sql(spark, sf_mid):
    from txnrisk.plans.history import _h

    report = models.retrain_cycle(spark, sf_mid, new_key="2025-03-12").first()
    usable = (
        "amount IS NOT NULL AND NOT isnan(amount) AND location_score IS NOT NULL AND NOT isnan(location_score)"
        " AND transaction_hour IS NOT NULL AND device_score IS NOT NULL AND NOT isnan(device_score)"
        " AND is_international IS NOT NULL AND has_vpn IS NOT NULL AND is_proxy IS NOT NULL AND is_fraud IN (0, 1)"
    )
    (want,) = sql_rows(
        duck(sf_mid),
        f"""
        SELECT count(DISTINCT transaction_id) FILTER (WHERE batch_key IS DISTINCT FROM '2025-03-12'),
               count(DISTINCT transaction_id) FILTER (WHERE batch_key = '2025-03-12'),
               count(DISTINCT transaction_id) FILTER (WHERE {usable} AND {_h('split')} % 100 < 80),
               count(DISTINCT transaction_id) FILTER (WHERE {usable} AND {_h('split')} % 100 >= 80)
        FROM txn_history
        """,
    )
    assert (report["history_rows"], report["new_rows"], report["train_rows"], report["test_rows"]) == want
    assert report["had_model"] is True
    assert 0.62 <= report["auc"] <= 0.76
