"""Feature vectors, forest training and scoring.

The model is a Spark ML pipeline of a `VectorAssembler` over the seven
inputs and a 50-tree random forest. Training is Spark's distributed tree
learner: split statistics are aggregated per partition and merged, so a fit
never gathers training rows in one place. Scoring is a narrow projection that
runs inside the same stage as decoding, with no shuffle and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.features import usable_label, valid_features
from txnrisk.schemas import FEATURES, LABEL
from txnrisk.workspace import checkpointed

VECTOR = "features"


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyper-parameters; every one is fixed so that fits are repeatable."""

    num_trees: int = 50
    max_depth: int = 5
    max_bins: int = 32
    impurity: str = "gini"
    seed: int = 42


class TrainingDataError(ValueError):
    """The training rows cannot make a two-class model."""


def select_features(df: DataFrame, keep=()) -> DataFrame:
    """The seven model inputs in model order, after the `keep` columns."""
    return df.select(*keep, *FEATURES)


def assembler(features=FEATURES, output: str = VECTOR) -> VectorAssembler:
    # Rows are checked before they reach the model, so anything invalid that
    # still arrives is an error rather than a silent guess.
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error")


def assemble(df: DataFrame, features=FEATURES) -> DataFrame:
    """Adds the feature vector; booleans become 1.0 and 0.0."""
    return assembler(features).transform(df)


def feature_array(df: DataFrame, keep=(), features=FEATURES) -> DataFrame:
    """The feature vector as an array of doubles, for readers without ML types."""
    return assemble(df, features).select(*keep, vector_to_array(VECTOR).alias(VECTOR))


def usable_rows(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows that can train a model: valid inputs and a 0/1 label."""
    return df.where(valid_features() & usable_label(label))


def check_training_rows(df: DataFrame, label: str = LABEL) -> int:
    """Fails clearly on no rows or a single class; returns the row count."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == 1).alias("pos"),
    ).first()
    n, pos = row["n"], row["pos"]
    if n == 0:
        raise TrainingDataError("no training rows")
    if pos == 0 or pos == n:
        raise TrainingDataError(f"training rows hold a single label class ({n} rows, {pos} fraud)")
    return n


def train_forest(
    df: DataFrame,
    label: str = LABEL,
    settings: ForestSettings = ForestSettings(),
    features=FEATURES,
    materialize: bool = True,
) -> PipelineModel:
    """Fits assembler and forest as one pipeline on usable rows of `df`.

    The tree learner reads its input several times (row checks, split
    candidates, binned rows), so the usable rows are checkpointed first unless
    `materialize` is off because `df` is already a checkpoint.
    """
    rows = usable_rows(df, label)
    if materialize:
        rows = checkpointed(rows)
    check_training_rows(rows, label)
    forest = RandomForestClassifier(
        featuresCol=VECTOR,
        labelCol=label,
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        impurity=settings.impurity,
        featureSubsetStrategy="auto",
        bootstrap=True,
        subsamplingRate=1.0,
        seed=settings.seed,
    )
    return Pipeline(stages=[assembler(features), forest]).fit(rows)


def forest_summary(model: PipelineModel) -> dict:
    """Size of a fitted forest: trees, deepest tree, inputs."""
    forest = model.stages[-1]
    return {
        "num_trees": int(forest.getNumTrees),
        "max_depth": int(max(t.depth for t in forest.trees)),
        "num_features": int(forest.numFeatures),
    }


def score(df: DataFrame, model: PipelineModel, on_invalid: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """(scored, rejected): valid rows with `score` and `prediction`, and the rest.

    `score` is the forest's fraud probability, the mean of the trees'
    fraud-class leaf shares; `prediction` is 1 when it exceeds one half. Input
    columns are kept. With `on_invalid="quarantine"`, rows with a missing or
    NaN input go to `rejected` unchanged instead of failing the job, so scored
    plus rejected equals the input. With `on_invalid="error"`, every row goes
    to the model and the first invalid one fails the job.
    """
    if on_invalid not in ("quarantine", "error"):
        raise ValueError(f"on_invalid must be 'quarantine' or 'error', not {on_invalid!r}")
    ok = valid_features() if on_invalid == "quarantine" else F.lit(True)
    valid = df.where(ok)
    rejected = df.where(~ok)
    scored = model.transform(valid)
    fraud_p = vector_to_array("probability").getItem(1)
    scored = scored.withColumn("score", fraud_p).withColumn(
        "prediction", (F.col("score") > 0.5).cast("int")
    )
    return scored.drop(VECTOR, "rawPrediction", "probability"), rejected


def calibrate(scored: DataFrame, label: str = LABEL) -> IsotonicRegressionModel:
    """The non-decreasing function from score to fraud share that fits the labelled rows best.

    Rows of equal score are added up first, so the fit sees each score once.
    """
    levels = scored.groupBy("score").agg(F.avg(F.col(label).cast("double")).alias("share"), F.count("*").cast("double").alias("n"))
    return IsotonicRegression(featuresCol="score", labelCol="share", weightCol="n", predictionCol="probability").fit(levels)
