"""Jobs over the labelled history: reading, storing, repairing, labels and rules."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk import workspace
from txnrisk.functions.rules import fraud_label_column, risk_flag_columns, risk_pct_column
from txnrisk.operators.dedupe import distinct_transactions
from txnrisk.operators.metrics import approx_roc_auc as approx_auc
from txnrisk.operators.metrics import rate_by
from txnrisk.operators.metrics import roc_auc as exact_auc
from txnrisk.operators.split import is_train_column
from txnrisk.operators.synth import synthesize
from txnrisk.schemas import BATCH_KEY, FEATURES, LABEL
from txnrisk.sources.history import (
    append_history,
    latest_batch_key,
    read_history,
    repair_history,
    split_history,
    store_history,
    training_set,
)

HISTORY_TABLE = "txn_history"


def stored_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_history(spark, workspace.table_path(sf_dir, HISTORY_TABLE))


def copy_to_store(spark: SparkSession, sf_dir: str, name: str) -> str:
    """A fresh history store, partitioned by batch day, holding the stored rows."""
    path = workspace.fresh_dir(spark, name)
    store_history(stored_history(spark, sf_dir), path)
    return path


def _resolve_key(history: DataFrame, batch_key):
    return latest_batch_key(history) if batch_key is None else F.lit(batch_key)


def history_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stored history row with the declared schema."""
    return stored_history(spark, sf_dir)


def repeated_batch_key(history: DataFrame):
    """The latest day whose stored rows repeat a transaction (a day appended more than
    once), or the latest day when none does."""
    per_day = history.where(F.col(BATCH_KEY).isNotNull()).groupBy(BATCH_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("transaction_id").alias("ids")
    )
    row = per_day.agg(
        F.max(F.when(F.col("rows") > F.col("ids"), F.col(BATCH_KEY))).alias("repeated"),
        F.max(BATCH_KEY).alias("latest"),
    ).first()
    return row["repeated"] or row["latest"]


def history_append(spark: SparkSession, sf_dir: str, batch_key: str | None = None) -> DataFrame:
    """Stores the batch of `batch_key` again into a copy of history, as a retried append would.

    The new batch is the distinct stored rows of that day; it replaces its
    own partition, so a doubled day ends up once and other days keep their
    rows and repeats. By default the day is the latest one that was appended
    more than once (else the latest day), which the append repairs. Returns
    the history read back after the append.
    """
    history = stored_history(spark, sf_dir)
    if batch_key is None:
        batch_key = repeated_batch_key(history)
    store = copy_to_store(spark, sf_dir, "history-append")
    new, _ = split_history(history, F.lit(batch_key))
    append_history(new.distinct(), store, batch_key)
    return read_history(spark, store)


def history_counts(spark: SparkSession, sf_dir: str, batch_key: str | None = None) -> DataFrame:
    """Rows loaded from history and rows of the new batch, in one pass."""
    history = stored_history(spark, sf_dir)
    is_new = F.coalesce(F.col(BATCH_KEY) == _resolve_key(history, batch_key), F.lit(False))
    return history.agg(
        F.count_if(~is_new).cast("bigint").alias("history_rows"),
        F.count_if(is_new).cast("bigint").alias("new_rows"),
    )


def history_union(
    spark: SparkSession, sf_dir: str, batch_key: str | None = None, use_history: bool = True
) -> DataFrame:
    """The training set: the new batch and, unless switched off, all other history."""
    history = stored_history(spark, sf_dir)
    new, older = split_history(history, _resolve_key(history, batch_key))
    return training_set(new, older, use_history)


def history_repair_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repairs the damaged days of a copy of history, so that every transaction appears once, and returns it."""
    store = copy_to_store(spark, sf_dir, "history-repair")
    return repair_history(spark, store, workspace.fresh_dir(spark, "history-repair-staging"))


def daily_training_batch(
    spark: SparkSession, sf_dir: str, batch_key: str | None = None, n: int = 100_000, store: str | None = None
) -> DataFrame:
    """A day of `n` synthetic labelled transactions, stored as that day's history partition.

    The day defaults to the one after the latest stored batch. The rows go into the history
    store at `store`, by default a copy of the stored history, replacing only that day.
    """
    if batch_key is None:
        latest = stored_history(spark, sf_dir).agg(F.max(BATCH_KEY)).first()[0]
        day = _dt.date.fromisoformat(latest) + _dt.timedelta(days=1) if latest else _dt.date.today()
        batch_key = day.isoformat()
    store = store or copy_to_store(spark, sf_dir, "daily-batch")
    append_history(synthesize(spark, n, batch_key), store, batch_key)
    return read_history(spark, store).where(F.col(BATCH_KEY) == batch_key)


def behaviour_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What was known before each transaction's batch about its user's spending and its merchant's frauds.

    Sums per id and batch come first, so running totals go over batches, not transactions, and a
    busy user or merchant costs one row per day.
    """
    known = distinct_history(spark, sf_dir, "user_id", "merchant_id", "amount", LABEL, BATCH_KEY)
    rows = known.withColumn("batch", F.coalesce(BATCH_KEY, F.lit("")))
    spent = F.when(~F.isnan("amount"), F.col("amount"))
    judged = F.when(F.col("is_fraud").isin(0, 1), F.col("is_fraud"))
    out = rows.select("transaction_id", "batch", "user_id", "merchant_id")
    for key, name, value in (("user_id", "user", spent), ("merchant_id", "merchant", judged)):
        daily = rows.where(F.col(key).isNotNull()).groupBy(key, "batch").agg(
            F.count("*").alias("n"), F.count(value).alias("k"), F.sum(value.cast("double")).alias("s")
        )
        earlier = Window.partitionBy(key).orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
        before = daily.select(
            key, "batch", F.sum("n").over(earlier).alias(f"{name}_txns"),
            F.try_divide(F.sum("s").over(earlier), F.sum("k").over(earlier)).alias(f"{name}_mean"),
        )
        out = out.join(before, [key, "batch"], "left")
    return out.select(
        "transaction_id",
        F.coalesce("user_txns", F.lit(0)).alias("user_txns"), F.col("user_mean").alias("user_avg_amount"),
        F.coalesce("merchant_txns", F.lit(0)).alias("merchant_txns"), F.col("merchant_mean").alias("merchant_fraud_rate"),
    )


# Rules, labels and split --------------------------------------------------------


def distinct_history(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    """Every stored transaction once, with its id and the given columns (all if none are given); only those are shuffled."""
    history = stored_history(spark, sf_dir)
    return distinct_transactions(history.select("transaction_id", *columns) if columns else history)


def risk_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The six risk flags of every stored transaction."""
    return distinct_history(spark, sf_dir, *FEATURES).select(
        "transaction_id", *[c.alias(n) for n, c in risk_flag_columns().items()]
    )


def risk_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The integer risk percentage of every stored transaction."""
    return distinct_history(spark, sf_dir, *FEATURES).select("transaction_id", risk_pct_column().alias("risk_pct"))


def fraud_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A freshly drawn fraud label for every stored transaction."""
    scored = distinct_history(spark, sf_dir, *FEATURES).select("transaction_id", risk_pct_column().alias("risk_pct"))
    return scored.withColumn("is_fraud", fraud_label_column("risk_pct", "transaction_id"))


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The side of every stored transaction: training (about 80%) or held out."""
    ids = distinct_transactions(stored_history(spark, sf_dir).select("transaction_id"))
    return ids.select("transaction_id", is_train_column().alias("is_train"))


# Label quality --------------------------------------------------------------------


def labelled_with_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    return (
        distinct_history(spark, sf_dir, *FEATURES, LABEL, BATCH_KEY)
        .where(F.col("is_fraud").isin(0, 1))
        .withColumn("risk_pct", risk_pct_column())
    )


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact AUC of the risk percentage against the stored labels."""
    return exact_auc(labelled_with_risk(spark, sf_dir), "risk_pct").select("auc")


def approx_roc_auc(spark: SparkSession, sf_dir: str, max_points: int = 1000) -> DataFrame:
    """AUC of the risk percentage from a curve of at most `max_points` thresholds."""
    return approx_auc(labelled_with_risk(spark, sf_dir), "risk_pct", max_points=max_points)


def roc_auc_by_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, frauds and AUC of the risk percentage within each history batch."""
    rows = labelled_with_risk(spark, sf_dir)
    auc = exact_auc(rows, "risk_pct", by=(BATCH_KEY,))
    return auc.select(
        BATCH_KEY,
        (F.col("positives") + F.col("negatives")).cast("bigint").alias("rows"),
        F.col("positives").cast("bigint").alias("frauds"),
        "auc",
    )


def label_rate_by_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Observed fraud rate at each risk level."""
    return rate_by(labelled_with_risk(spark, sf_dir), "risk_pct").select(
        "risk_pct", F.col("rows").cast("bigint"), F.col("frauds").cast("bigint"), "fraud_rate"
    )



# The same results in plain SQL ---------------------------------------------------
#
# The same results stated in plain SQL over the tables (views named after
# them), for checking the jobs above with another engine. h(salt, k) is the
# first eight hex digits of md5('42:<salt>:<k>') as an unsigned integer.

RISK_PCT_SQL = """(1
  + CASE WHEN amount > 1500 AND NOT isnan(amount) THEN 20 ELSE 0 END
  + CASE WHEN is_international THEN 20 ELSE 0 END
  + CASE WHEN has_vpn OR is_proxy THEN 30 ELSE 0 END
  + CASE WHEN location_score < 0.2 AND NOT isnan(location_score) THEN 10 ELSE 0 END
  + CASE WHEN device_score < 0.2 AND NOT isnan(device_score) THEN 10 ELSE 0 END
  + CASE WHEN transaction_hour < 6 OR transaction_hour > 22 THEN 10 ELSE 0 END)"""


def _h(salt: str, key: str = "transaction_id") -> str:
    return f"CAST(('0x' || substr(md5('42:{salt}:' || {key}), 1, 8)) AS BIGINT)"


HISTORY_SCAN_SQL = "SELECT * FROM txn_history"

HISTORY_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE batch_key IS DISTINCT FROM k) AS history_rows,
       count(*) FILTER (WHERE batch_key = k) AS new_rows
FROM txn_history, (SELECT max(batch_key) AS k FROM txn_history)
"""

HISTORY_UNION_SQL = """
SELECT * EXCLUDE (batch_key) FROM txn_history
WHERE batch_key = (SELECT max(batch_key) FROM txn_history)
UNION ALL
SELECT * EXCLUDE (batch_key) FROM txn_history
WHERE batch_key IS DISTINCT FROM (SELECT max(batch_key) FROM txn_history)
"""

_REPEATED_DAY = """(SELECT coalesce(max(batch_key) FILTER (WHERE n > d), max(batch_key)) FROM (
  SELECT batch_key, count(*) AS n, count(DISTINCT transaction_id) AS d
  FROM txn_history WHERE batch_key IS NOT NULL GROUP BY batch_key))"""

HISTORY_APPEND_SQL = f"""
SELECT * FROM txn_history WHERE batch_key IS DISTINCT FROM {_REPEATED_DAY}
UNION ALL
SELECT DISTINCT * FROM txn_history WHERE batch_key = {_REPEATED_DAY}
"""

HISTORY_REPAIR_DUPLICATES_SQL = "SELECT DISTINCT * FROM txn_history"

RISK_FLAGS_SQL = """
SELECT DISTINCT transaction_id,
  coalesce(amount > 1500 AND NOT isnan(amount), false) AS high_amount,
  coalesce(is_international, false) AS cross_border,
  coalesce(has_vpn OR is_proxy, false) AS masked_network,
  coalesce(location_score < 0.2 AND NOT isnan(location_score), false) AS low_location,
  coalesce(device_score < 0.2 AND NOT isnan(device_score), false) AS low_device,
  coalesce(transaction_hour < 6 OR transaction_hour > 22, false) AS night
FROM txn_history
"""

RISK_SCORE_SQL = f"SELECT DISTINCT transaction_id, CAST({RISK_PCT_SQL} AS INTEGER) AS risk_pct FROM txn_history"

FRAUD_LABEL_SQL = f"""
SELECT transaction_id, risk_pct, CAST({_h('label')} % 100 < risk_pct AS INTEGER) AS is_fraud
FROM ({RISK_SCORE_SQL})
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT DISTINCT transaction_id, {_h('split')} % 100 < 80 AS is_train FROM txn_history
"""

_LABELLED_RISK = f"""
SELECT DISTINCT transaction_id, batch_key, is_fraud, CAST({RISK_PCT_SQL} AS INTEGER) AS risk_pct
FROM txn_history WHERE is_fraud IN (0, 1)
"""

ROC_AUC_BY_BATCH_SQL = f"""
WITH rows AS ({_LABELLED_RISK}),
counts AS (
  SELECT batch_key, risk_pct, count(*) FILTER (WHERE is_fraud = 1) AS pos,
         count(*) FILTER (WHERE is_fraud = 0) AS neg
  FROM rows GROUP BY batch_key, risk_pct),
wins AS (
  SELECT a.batch_key, sum(a.pos * b.neg * CASE WHEN a.risk_pct > b.risk_pct THEN 1.0
                                          WHEN a.risk_pct = b.risk_pct THEN 0.5 ELSE 0 END) AS w
  FROM counts a JOIN counts b ON a.batch_key IS NOT DISTINCT FROM b.batch_key
  GROUP BY a.batch_key),
totals AS (SELECT batch_key, sum(pos) AS p, sum(neg) AS n FROM counts GROUP BY batch_key)
SELECT t.batch_key, CAST(t.p + t.n AS BIGINT) AS rows, CAST(t.p AS BIGINT) AS frauds,
       CASE WHEN t.p > 0 AND t.n > 0 THEN w.w / (t.p * t.n) END AS auc
FROM totals t JOIN wins w ON t.batch_key IS NOT DISTINCT FROM w.batch_key
"""

ROC_AUC_SQL = f"""
WITH rows AS ({_LABELLED_RISK}),
counts AS (
  SELECT risk_pct, count(*) FILTER (WHERE is_fraud = 1) AS pos,
         count(*) FILTER (WHERE is_fraud = 0) AS neg
  FROM rows GROUP BY risk_pct),
wins AS (
  SELECT sum(a.pos * b.neg * CASE WHEN a.risk_pct > b.risk_pct THEN 1.0
                             WHEN a.risk_pct = b.risk_pct THEN 0.5 ELSE 0 END) AS w
  FROM counts a, counts b),
totals AS (SELECT sum(pos) AS p, sum(neg) AS n FROM counts)
SELECT CASE WHEN p > 0 AND n > 0 THEN w / (p * n) END AS auc FROM totals, wins
"""

# With fewer distinct risk levels than curve points, the down-sampled AUC is exact.
APPROX_ROC_AUC_SQL = ROC_AUC_SQL

LABEL_RATE_BY_RISK_SQL = f"""
SELECT risk_pct, count(*) AS rows, count(*) FILTER (WHERE is_fraud = 1) AS frauds,
       count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate
FROM ({_LABELLED_RISK}) GROUP BY risk_pct
"""
