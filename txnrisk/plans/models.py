"""Jobs that train, store, load and apply the fraud model."""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk import workspace
from txnrisk.functions.features import valid_features
from txnrisk.functions.messages import decode, encode
from txnrisk.functions.times import utc_day
from txnrisk.operators.alerts import flagged, to_alerts, to_predictions
from txnrisk.operators.dedupe import distinct_transactions, drop_replayed
from txnrisk.operators.metrics import roc_auc
from txnrisk.operators.model import (
    ForestSettings,
    feature_array,
    forest_summary,
    score,
    train_forest as fit_forest,
    usable_rows,
)
from txnrisk.operators.split import split
from txnrisk.plans.history import behaviour_features, copy_to_store, stored_history
from txnrisk.plans.messages import FEATURE_RECORD, PREDICTION_MESSAGES, TXN_MESSAGES, landed
from txnrisk.operators.synth import synthesize
from txnrisk.plans.retrain import MODEL_ROW, REPORT, fit_cycle, run_cycle
from txnrisk.schemas import BATCH_KEY, FEATURES, PREDICTION, TRANSACTION
from txnrisk.sources import registry
from txnrisk.sources.history import read_history, store_history
from txnrisk.sources.topics import EARLIEST, Topic, read_topic, write_topic

MODEL_VERSIONS = "model_versions"

@dataclass(frozen=True)
class HistoryForest:
    """A fitted forest, the number of rows it was fitted on, and the files they came from."""

    model: PipelineModel
    train_rows: int
    files: tuple


# Forests shared by the jobs of one Spark application, by history and settings. One is fitted
# anew as soon as the history's files have changed.
_FITTED: dict[tuple, HistoryForest] = {}


def training_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training side of the split among distinct usable history rows: ids, model inputs, label."""
    rows = distinct_transactions(stored_history(spark, sf_dir).select(*MODEL_ROW))
    train, _ = split(usable_rows(rows))
    return train


def heldout_rows(spark: SparkSession, sf_dir: str, *keep: str) -> DataFrame:
    """The held-out side among distinct usable history rows, with further columns to keep."""
    _, test = split(usable_rows(distinct_transactions(stored_history(spark, sf_dir).select(*MODEL_ROW, *keep))))
    return test


def fitted_forest(spark: SparkSession, sf_dir: str, settings: ForestSettings = ForestSettings()) -> HistoryForest:
    """The forest fitted on the training side of history as it is stored now."""
    path = workspace.table_path(sf_dir, "txn_history")
    key = (spark.sparkContext.applicationId, path, settings)
    files = workspace.files_state(spark, path)
    if key not in _FITTED or _FITTED[key].files != files:
        rows = workspace.checkpointed(training_rows(spark, sf_dir))
        model = fit_forest(rows, settings=settings, materialize=False)
        _FITTED[key] = HistoryForest(model, rows.count(), files)
    return _FITTED[key]


def history_forest(spark: SparkSession, sf_dir: str, settings: ForestSettings = ForestSettings()) -> PipelineModel:
    return fitted_forest(spark, sf_dir, settings).model


def known_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return workspace.read_table(spark, sf_dir, MODEL_VERSIONS)


def stored_history_forest(spark: SparkSession, sf_dir: str) -> tuple[str, int, PipelineModel]:
    """Stores the history forest as a new version and loads the newest complete one.

    Returns (registry root, version, model). The registry is fresh, and its
    numbering continues above the versions the catalog table already lists.
    """
    root = workspace.fresh_dir(spark, "models")
    model = history_forest(spark, sf_dir)
    latest = stored_history(spark, sf_dir).agg(F.max(BATCH_KEY)).first()[0]
    registry.save_model(spark, model, root, known_versions(spark, sf_dir), batch_key=latest)
    version, loaded = registry.load_model(spark, root)
    return root, version, loaded


# Features and training ---------------------------------------------------------


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The feature vector of every distinct usable stored transaction, as doubles."""
    rows = distinct_transactions(stored_history(spark, sf_dir).select("transaction_id", *FEATURES)).where(valid_features())
    return feature_array(rows, keep=("transaction_id",))


def train_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fits the forest on the training side of history and describes it."""
    fitted = fitted_forest(spark, sf_dir)
    summary = forest_summary(fitted.model)
    schema = T.StructType(
        [
            T.StructField("num_trees", T.IntegerType()),
            T.StructField("max_depth", T.IntegerType()),
            T.StructField("num_features", T.IntegerType()),
            T.StructField("train_rows", T.LongType()),
        ]
    )
    row = (summary["num_trees"], summary["max_depth"], summary["num_features"], fitted.train_rows)
    return spark.createDataFrame([row], schema)


# Scoring -------------------------------------------------------------------------


def decoded_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """msg_id and the model inputs of every transaction message."""
    return decode(landed(spark, sf_dir, TXN_MESSAGES), FEATURE_RECORD, "payload", keep=("msg_id",))


def batch_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and predicted class of every scorable transaction message."""
    scored, _ = score(decoded_messages(spark, sf_dir), history_forest(spark, sf_dir))
    return scored.select("msg_id", "score", "prediction")


def rescore_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores every distinct usable stored transaction with the history forest."""
    rows = distinct_transactions(stored_history(spark, sf_dir).select(*MODEL_ROW))
    scored, _ = score(rows, history_forest(spark, sf_dir))
    return scored.select("transaction_id", "is_fraud", "score", "prediction")


def holdout_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alert records for the held-out transactions the forest predicts as fraud."""
    scored, _ = score(heldout_rows(spark, sf_dir, "user_id", "merchant_id"), history_forest(spark, sf_dir))
    return to_alerts(flagged(scored))


def batch_score_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill: scores the whole landed transactions topic in one batch run.

    Writes prediction messages to a new predictions topic and unscorable
    messages to a quarantine table, with the newest stored model, and returns
    the published predictions decoded.
    """
    _, _, model = stored_history_forest(spark, sf_dir)
    run = workspace.fresh_dir(spark, "backfill")
    sink = Topic.directory(f"{run}/predictions", name="predictions")
    raw = landed(spark, sf_dir, TXN_MESSAGES)
    scored, _ = score(decode(raw, TRANSACTION, "payload"), model)
    inputs = decode(raw, FEATURE_RECORD, "payload", keep=("msg_id", "payload"))
    rejected = inputs.where(~valid_features())
    write_topic(encode(to_predictions(scored), PREDICTION), sink)
    rejected.select("msg_id", "payload").write.mode("errorifexists").parquet(f"{run}/quarantine")
    published = read_topic(spark, sink, EARLIEST, stream=False)
    return decode(published, PREDICTION)


# Registry --------------------------------------------------------------------------


def model_save(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stores the history forest as a version above every listed one."""
    root = workspace.fresh_dir(spark, "models")
    saved = registry.save_model(spark, history_forest(spark, sf_dir), root, known_versions(spark, sf_dir))
    schema = T.StructType(
        [
            T.StructField("version", T.LongType()),
            T.StructField("path", T.StringType()),
            T.StructField("complete", T.BooleanType()),
        ]
    )
    return spark.createDataFrame([(saved["version"], saved["path"], saved["complete"])], schema)


def model_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The newest complete model version of the catalog table."""
    return registry.newest_complete(known_versions(spark, sf_dir))


# Retraining ------------------------------------------------------------------------


def _cycle(
    spark: SparkSession, sf_dir: str, new_key: str | None, use_history: bool, store: str | None, models: str | None
) -> DataFrame:
    history = stored_history(spark, sf_dir)
    if new_key is None:
        new_key = history.agg(F.max(BATCH_KEY)).first()[0]
    report, _ = run_cycle(
        spark,
        history.where(F.col(BATCH_KEY) == new_key),
        store or copy_to_store(spark, sf_dir, "retrain-history"),
        models or workspace.fresh_dir(spark, "models"),
        new_key,
        known_versions(spark, sf_dir),
        use_history=use_history,
    )
    return report


def retrain_cycle(
    spark: SparkSession, sf_dir: str, new_key: str | None = None, store: str | None = None, models: str | None = None
) -> DataFrame:
    """One retraining cycle, the latest day as the new batch.

    `store` and `models` are a lasting history store and model registry to work on; without
    them the cycle runs on a copy of history and a registry of its own.
    """
    return _cycle(spark, sf_dir, new_key, True, store, models)


def retrain_without_history(
    spark: SparkSession, sf_dir: str, new_key: str | None = None, store: str | None = None, models: str | None = None
) -> DataFrame:
    """A retraining cycle that reads and counts history but fits on the new day alone."""
    return _cycle(spark, sf_dir, new_key, False, store, models)


def daily_retraining(
    spark: SparkSession,
    sf_dir: str,
    first_day: str = "2025-04-01",
    store: str | None = None,
    models: str | None = None,
    n: int = 100_000,
) -> DataFrame:
    """Two successive daily retrainings on one lasting history store and model registry.

    Each stores a day of `n` new labelled rows, fits a forest on the whole history and stores it
    as a new version, which scoring then loads. A new store starts as a copy of the history
    table; a given one is used as it is, and only the run's own day is replaced in it.
    """
    store = store or copy_to_store(spark, sf_dir, "daily-history")
    models = models or workspace.fresh_dir(spark, "models")
    runs = []
    for i in range(2):
        day = (dt.date.fromisoformat(first_day) + dt.timedelta(days=i)).isoformat()
        report, saved = run_cycle(
            spark, synthesize(spark, n, day), store, models, day, known_versions(spark, sf_dir)
        )
        row = report.first()
        runs.append((day, row["history_rows"], row["new_rows"], row["auc"], saved["version"]))
    return spark.createDataFrame(
        runs, "batch_key string, history_rows long, new_rows long, auc double, version long"
    )


def replay_daily_retrains(
    spark: SparkSession, sf_dir: str, run_dir: str | None = None, parallelism: int = 4
) -> DataFrame:
    """Rebuilds the model day by day, one retraining cycle per stored batch.

    Cycle k treats day k as new and the undated rows plus all earlier days as
    history. The days are archived into one history store first; the cycles
    only read it, so they run `parallelism` at a time, as Spark ML's tuners fit
    candidate models. Version numbers are reserved in date order before any
    cycle starts and written down with the archive's place, so the newest version
    is the last day's model however often the replay is restarted on the same
    `run_dir`. A day is done when its report is written. A day whose model is
    complete needs only its report, which is kept with the model.
    """
    run = run_dir or workspace.fresh_dir(spark, "replay")
    models, reports, plan_file = f"{run}/models", f"{run}/reports", f"{run}/plan.json"
    plan = workspace.read_json(spark, plan_file)
    if plan is None:
        store = f"{run}/history-{uuid.uuid4().hex[:8]}"  # an archive that was cut short is left alone
        store_history(stored_history(spark, sf_dir).distinct(), store)
        # One entry per stored day: a calendar-sized list that drives the cycles.
        dated = read_history(spark, store).select(BATCH_KEY).where(F.col(BATCH_KEY).isNotNull()).distinct()
        days = [r[0] for r in dated.orderBy(BATCH_KEY).collect()]
        plan = {"history": store, "versions": dict(zip(days, registry.reserve_versions(spark, models, len(days))))}
        workspace.write_json(spark, plan_file, plan)
    archived, versions = read_history(spark, plan["history"]), plan["versions"]
    pending = [day for day in versions if not workspace.exists(spark, f"{reports}/day-{day}/_SUCCESS")]

    def cycle(day):
        figures = registry.saved_figures(spark, models, versions[day])
        if figures is None:
            key = F.col(BATCH_KEY)
            # The archive holds each transaction once (copies are identical rows,
            # day included), so only the day is deduplicated.
            result = fit_cycle(
                archived.where(key == day), archived.where(key.isNull() | (key < day)), history_distinct=True
            )
            figures = dict(zip(REPORT.names, result.report_row()))
            registry.save_model(spark, result.model, models, batch_key=day, version=versions[day], figures=figures)
        row = spark.createDataFrame([tuple(figures[name] for name in REPORT.names)], REPORT).drop("had_model")
        row.select(F.lit(day).alias(BATCH_KEY), "*").coalesce(1).write.mode("overwrite").parquet(
            f"{reports}/day-{day}"
        )

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(cycle, pending))
    return spark.read.option("recursiveFileLookup", "true").parquet(reports).select(
        BATCH_KEY, "history_rows", "new_rows", "train_rows", "test_rows", "auc"
    )


# Reviews of alerts and predictions ---------------------------------------------------


def alert_threshold_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alerts, caught frauds, precision and recall among held-out rows for score thresholds of 5 to 95 percent."""
    scored, _ = score(heldout_rows(spark, sf_dir), history_forest(spark, sf_dir))
    # A row alerts at every threshold below its score: one row per number of such thresholds, then sums.
    passed = F.aggregate(
        F.array(*(F.lit(t / 100) for t in range(5, 100, 5))), F.lit(0), lambda n, t: n + (F.col("score") > t).cast("int")
    )
    levels = scored.groupBy(passed.alias("passed")).agg(
        F.count("*").alias("n"), F.count_if(F.col("is_fraud") == 1).alias("f")
    )
    thresholds = spark.range(1, 20).selectExpr("cast(id as int) step")
    reached = F.col("passed") >= F.col("step")
    return (
        thresholds.join(levels, F.lit(True), "left")  # at most 19 thresholds and 20 levels
        .groupBy((F.col("step") * 5).alias("threshold_pct"))
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("held_out"),
            F.coalesce(F.sum("f"), F.lit(0)).alias("frauds"),
            F.coalesce(F.sum(F.when(reached, F.col("n"))), F.lit(0)).alias("alerts"),
            F.coalesce(F.sum(F.when(reached, F.col("f"))), F.lit(0)).alias("caught"),
        )
        .withColumn("precision", F.expr("try_divide(caught, alerts)"))
        .withColumn("recall", F.expr("try_divide(caught, frauds)"))
    )


def prediction_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per UTC day, how far the landed predictions agree with the forest fitted on history as it is now."""
    landed_rows = drop_replayed(landed(spark, sf_dir, PREDICTION_MESSAGES))
    kind = T.StructType([PREDICTION["transaction_id"], PREDICTION["prediction"]])
    predicted = decode(landed_rows, kind, "payload", keep=("msg_ts",)).where(
        "transaction_id is not null and prediction in (0, 1)"
    )
    record = T.StructType([TRANSACTION["transaction_id"], *FEATURE_RECORD.fields])
    messages = decode(landed(spark, sf_dir, TXN_MESSAGES), record, "payload", keep=("msg_id",))
    valid = messages.where(valid_features() & F.col("transaction_id").isNotNull())
    first = valid.groupBy("transaction_id").agg(F.min_by(F.struct(*FEATURE_RECORD.names), "msg_id").alias("r"))
    scored, _ = score(first.select("transaction_id", "r.*"), history_forest(spark, sf_dir))
    rescored = scored.select("transaction_id", F.col("prediction").cast("int").alias("now"))
    return (
        predicted.join(rescored, "transaction_id", "left")
        .groupBy(utc_day("msg_ts").alias("day"))
        .agg(
            F.count("*").alias("landed"),
            F.count("now").alias("compared"),
            F.count_if((F.col("prediction") == 1) & F.col("now").isNotNull()).alias("landed_frauds"),
            F.count_if(F.col("now") == 1).alias("rescored_frauds"),
            F.avg((F.col("prediction") == F.col("now")).cast("int")).alias("agreement"),
        )
    )


def behaviour_model_trial(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the forest gains from knowing the user's history and the merchant's reputation.

    Both forests learn from the same rows and are measured on the same held-out rows. A user or
    merchant without a past has no average or rate; it enters the model as -1, below all others.
    """
    known = behaviour_features(spark, sf_dir).na.fill(-1.0)
    extra = tuple(c for c in known.columns if c != "transaction_id")
    rows = usable_rows(distinct_transactions(stored_history(spark, sf_dir).select(*MODEL_ROW)))
    train, test = split(workspace.checkpointed(rows.join(known, "transaction_id")))
    sizes = train.count(), test.count()
    report = []
    for name, features in (("base", FEATURES), ("extended", (*FEATURES, *extra))):
        scored, _ = score(test, fit_forest(train, features=features, materialize=False))
        report.append((name, len(features), *sizes, roc_auc(scored, "score").first()["auc"]))
    return spark.createDataFrame(report, "model string, num_features int, train_rows long, test_rows long, auc double")


# The same results in plain SQL ---------------------------------------------------

MODEL_LOAD_SQL = """
SELECT version, path, saved_at FROM model_versions WHERE complete ORDER BY version DESC LIMIT 1
"""
