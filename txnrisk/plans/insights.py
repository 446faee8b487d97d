"""Jobs for analysts: why alerts were raised, what frauds have in common, and who is at risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.functions.features import valid_features
from txnrisk.functions.messages import decode
from txnrisk.functions.times import utc_day
from txnrisk.operators.dedupe import distinct_transactions
from txnrisk.operators.drift import daily_distance
from txnrisk.operators.model import calibrate, score, usable_rows
from txnrisk.operators.patterns import common_patterns
from txnrisk.operators.reasons import score_reasons
from txnrisk.operators.spread import spread_risk
from txnrisk.plans.history import stored_history
from txnrisk.plans.messages import TXN_MESSAGES, landed
from txnrisk.plans.models import decoded_messages, heldout_rows, history_forest, stored_history_forest
from txnrisk.plans.retrain import MODEL_ROW
from txnrisk.schemas import FEATURE_RECORD, FEATURES, LABEL, TRANSACTION
from txnrisk.sources import registry

REACH_DAYS = 7
SKETCH_BITS = 13  # of the distinct-count sketches: a standard error of about 1 %


def alert_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much each model input pushed the score of every transaction that raises an alert."""
    model = history_forest(spark, sf_dir)
    scored, _ = score(decoded_messages(spark, sf_dir), model)
    return score_reasons(scored.where("score > 0.5").distinct(), model)


def merchant_risk_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merchants rated by their own frauds and by those of merchants with the same customers."""
    parties = stored_history(spark, sf_dir).select("transaction_id", "user_id", "merchant_id", LABEL)
    known = F.col("user_id").isNotNull() & F.col("merchant_id").isNotNull() & F.col(LABEL).isin(0, 1)
    return spread_risk(distinct_transactions(parties.where(known)))


def fraud_patterns(spark: SparkSession, sf_dir: str, min_share: float = 0.05) -> DataFrame:
    """Attribute combinations that at least `min_share` of all frauds have, as candidates for new rules."""
    rows = stored_history(spark, sf_dir).select("transaction_id", *FEATURES, LABEL).where(F.col(LABEL).isin(0, 1))
    return common_patterns(distinct_transactions(rows), min_share)


def user_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per user and day, about how many different merchants the user paid in the last seven days.

    Each day's merchants become a distinct-count sketch, and a day's sketch is merged into the seven
    days it counts for. Busy users cost one small row per day from there on.
    """
    kind = T.StructType([TRANSACTION["user_id"], TRANSACTION["merchant_id"]])
    paid = decode(landed(spark, sf_dir, TXN_MESSAGES), kind, "payload", keep=("msg_ts",)).where(
        "user_id is not null and merchant_id is not null"
    )
    daily = paid.groupBy("user_id", utc_day("msg_ts").alias("paid_on")).agg(
        F.hll_sketch_agg("merchant_id", SKETCH_BITS).alias("merchants")
    )
    ahead = F.explode(F.sequence(F.lit(0), F.lit(REACH_DAYS - 1)))
    spread = daily.select("user_id", "merchants", "paid_on", ahead.alias("later"))
    return spread.groupBy("user_id", F.date_add("paid_on", F.col("later")).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("merchants")).alias("merchants_7d"), F.min("later").alias("since_last")
    ).where("since_last = 0").drop("since_last")  # only days with a payment


def calibrated_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The score of every scorable transaction message and the probability of fraud it stands for.

    The calibration is fitted on the held-out history and stored with the model version.
    """
    root, version, model = stored_history_forest(spark, sf_dir)
    judged, _ = score(heldout_rows(spark, sf_dir), model)
    registry.save_calibration(root, version, calibrate(judged))
    scored, _ = score(decoded_messages(spark, sf_dir), model)
    return registry.load_calibration(root, version).transform(scored.select("msg_id", "score").distinct()).select(
        "msg_id", "score", "probability"
    )


def input_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per UTC day and model input, how far live transactions are from those in the history."""
    record = decode(landed(spark, sf_dir, TXN_MESSAGES), FEATURE_RECORD, "payload", keep=("msg_id", "msg_ts"))
    live = record.where(valid_features()).distinct().withColumn("day", utc_day("msg_ts"))
    past = distinct_transactions(stored_history(spark, sf_dir).select(*MODEL_ROW))
    return daily_distance(live, usable_rows(past))
