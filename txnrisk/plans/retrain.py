"""The daily retraining job.

One cycle: note whether a model exists, read history without the new day,
archive the new day (replacing its partition, so a retried day is stored
once), build the training table (distinct transactions of the new day plus,
by default, all history), split by transaction hash, fit the forest, measure
its held-out AUC and store it as a new model version. Any scheduler can run
it once a day; it needs no state but the history store and the registry.

The training table is deduplicated with one shuffle on the transaction id and
checkpointed, because the row checks, the fit and the evaluation all read it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.functions.features import usable_label, valid_features
from txnrisk.operators.metrics import roc_auc
from txnrisk.operators.model import ForestSettings, score, train_forest
from txnrisk.operators.split import is_train_column
from txnrisk.schemas import BATCH_KEY, FEATURES, LABEL, LABELLED, names
from txnrisk.sources import registry
from txnrisk.sources.history import append_history, read_history
from txnrisk.workspace import checkpointed

REPORT = T.StructType(
    [
        T.StructField("had_model", T.BooleanType()),
        T.StructField("history_rows", T.LongType()),
        T.StructField("new_rows", T.LongType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("auc", T.DoubleType()),
    ]
)


def has_complete_model(spark: SparkSession, model_root: str, known: DataFrame | None = None) -> bool:
    """True when the registry, or a catalog of known versions, has a complete version."""
    versions = registry.catalog(spark, model_root).select("complete")
    if known is not None:
        versions = versions.unionByName(known.select("complete"))
    return not versions.where(F.col("complete")).isEmpty()


# What fitting and evaluating need of a stored transaction.
MODEL_ROW = ("transaction_id", *FEATURES, LABEL)


def _with_sides(table: DataFrame) -> DataFrame:
    return table.withColumns({"usable": valid_features() & usable_label(), "is_train": is_train_column()})


def cycle_table(new: DataFrame, history: DataFrame | None) -> DataFrame:
    """One row per distinct transaction id with where it came from and its side.

    Columns: the id, the model inputs, the label, in_new, in_history, usable, is_train.
    """
    parts = new.select(*MODEL_ROW, F.lit(True).alias("_new"))
    if history is not None:
        parts = parts.unionByName(history.select(*MODEL_ROW, F.lit(False).alias("_new")))
    # Copies of one id are identical rows, so any aggregate returns their value; the greatest of
    # a number or boolean column needs no sorting.
    return _with_sides(
        parts.groupBy("transaction_id").agg(
            *(F.max(c).alias(c) for c in MODEL_ROW[1:]),
            F.max("_new").alias("in_new"),
            F.max(~F.col("_new")).alias("in_history"),
        )
    )


def cycle_table_distinct_history(new: DataFrame, history: DataFrame) -> DataFrame:
    """`cycle_table` for a history that already holds each transaction once.

    Only the new day is deduplicated. History rows whose id the new day
    repeats are dropped with an anti-join, and the new day's rows are marked
    by a semi-join. Spark broadcasts the day's ids when they are measured to be
    small enough, and history is then scanned without being shuffled.
    """
    day = new.select(*MODEL_ROW).distinct()
    ids = day.select("transaction_id")
    older = history.select(*MODEL_ROW).join(ids, "transaction_id", "left_anti")
    repeated = history.select("transaction_id").join(ids, "transaction_id", "left_semi")
    marked = day.join(repeated.withColumn("in_history", F.lit(True)), "transaction_id", "left")
    fresh = marked.select(*MODEL_ROW, F.lit(True).alias("in_new"), F.coalesce("in_history", F.lit(False)).alias("in_history"))
    kept = older.select(*MODEL_ROW, F.lit(False).alias("in_new"), F.lit(True).alias("in_history"))
    return _with_sides(fresh.unionByName(kept))


@dataclass
class CycleFit:
    """What a cycle learned: the model and the figures of its report."""

    model: PipelineModel
    history_rows: int
    new_rows: int
    train_rows: int
    test_rows: int
    auc: float | None

    def report_row(self, had_model: bool | None = None) -> tuple:
        return (had_model, self.history_rows, self.new_rows, self.train_rows, self.test_rows, self.auc)


def fit_cycle(
    new: DataFrame,
    older: DataFrame | None,
    use_history: bool = True,
    settings: ForestSettings = ForestSettings(),
    history_distinct: bool = False,
) -> CycleFit:
    """Builds a cycle's training table, fits the forest and measures it on held-out rows.

    The table is checkpointed once, since counting, fitting and evaluating all
    read it. With `history_distinct`, `older` is known to hold each
    transaction once and only the new day is deduplicated. Raises
    `TrainingDataError` on no rows or a single class.
    """
    if history_distinct and older is not None:
        table = cycle_table_distinct_history(checkpointed(new.select(*MODEL_ROW)), older)
    else:
        if older is not None and not use_history:  # only counted: its ids are enough
            unknown = (F.lit(None).cast(older.schema[c].dataType).alias(c) for c in MODEL_ROW[1:])
            older = older.select("transaction_id", *unknown)
        table = cycle_table(new, older)
    table = checkpointed(table)
    pool = table.where(F.col("usable") & (F.col("in_new") | F.lit(use_history)))
    counts = table.agg(
        F.count_if("in_history").alias("history_rows"),
        F.count_if("in_new").alias("new_rows"),
        F.count_if(F.col("usable") & (F.col("in_new") | F.lit(use_history)) & F.col("is_train")).alias("train_rows"),
        F.count_if(F.col("usable") & (F.col("in_new") | F.lit(use_history)) & ~F.col("is_train")).alias("test_rows"),
    ).first()
    model = train_forest(pool.where("is_train"), settings=settings, materialize=False)
    scored, _ = score(pool.where(~F.col("is_train")), model)
    auc = roc_auc(scored, "score").first()["auc"]
    return CycleFit(
        model,
        int(counts["history_rows"]),
        int(counts["new_rows"]),
        int(counts["train_rows"]),
        int(counts["test_rows"]),
        None if auc is None else float(auc),
    )


def run_cycle(
    spark: SparkSession,
    new: DataFrame,
    history_path: str,
    model_root: str,
    batch_key: str,
    known_versions: DataFrame | None = None,
    use_history: bool = True,
    settings: ForestSettings = ForestSettings(),
) -> tuple[DataFrame, dict]:
    """Runs one retraining cycle; returns its one-row report and the new version.

    `new` is the day's labelled batch; history is read from `history_path`
    without the partition of `batch_key`. The new day is archived first, as
    its distinct rows replacing its partition. With `use_history` off, the
    model is fitted on the new day alone, but history is still read and
    counted. Raises before saving when the training rows are empty or
    one-class, so the previous model stays the newest.
    """
    had_model = has_complete_model(spark, model_root, known_versions)
    older = read_history(spark, history_path).where(
        ~F.coalesce(F.col(BATCH_KEY) == batch_key, F.lit(False))
    )
    # Materialize the day before its partition is replaced, so the fit below
    # never reads files that the archive step swapped.
    new = checkpointed(new.select(*names(LABELLED)).distinct())
    append_history(new, history_path, batch_key)
    fit = fit_cycle(new, older, use_history, settings)
    saved = registry.save_model(spark, fit.model, model_root, known_versions, batch_key=batch_key)
    return spark.createDataFrame([fit.report_row(had_model)], REPORT), saved
