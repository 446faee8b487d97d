"""How far the values of model inputs have moved away from those the model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.schemas import FEATURES


def _values(rows: DataFrame, *by: str) -> DataFrame:
    """How often each model input has each value; false is 0, true is 1."""
    values = F.explode(F.array(*(F.struct(F.lit(f).alias("input"), F.col(f).cast("double").alias("value")) for f in FEATURES)))
    return rows.select(*by, values.alias("v")).groupBy(*by, "v.input", "v.value").agg(F.count("*").alias("n"))


def daily_distance(live: DataFrame, past: DataFrame) -> DataFrame:
    """Per `day` and input, the largest gap between the cumulative shares of live and past values.

    Both hold the model inputs, none of them null; `live` has a `day` too. Returns day, input, records
    and distance (null without past rows). The gap can only be largest at a value of the
    day or right before it, so the past's shares are looked up there. Rows are first counted by value:
    cents and hundredths, of which there are some hundred thousand however many rows.
    """
    daily, known = _values(live, "day"), _values(past)
    levels = known.select("input", "value", F.col("n").alias("past")).unionByName(daily.select("input", "value"), allowMissingColumns=True)
    levels = levels.groupBy("input", "value").agg(F.coalesce(F.sum("past"), F.lit(0)).alias("past"))
    by_value = Window.partitionBy("input").orderBy("value")
    levels = levels.withColumns({"upto": F.sum("past").over(by_value), "all": F.sum("past").over(Window.partitionBy("input"))}).select(
        "input", "value", F.try_divide("upto", "all").alias("past_upto"), F.expr("try_divide(upto - past, all)").alias("past_before")
    )
    of_day = Window.partitionBy("day", "input")
    shares = daily.join(levels, ["input", "value"]).withColumns({
        "records": F.sum("n").over(of_day), "upto": F.sum("n").over(of_day.orderBy("value"))
    })
    gap = F.greatest(
        F.abs(F.col("upto") / F.col("records") - F.col("past_upto")),
        F.abs((F.col("upto") - F.col("n")) / F.col("records") - F.col("past_before")),
    )
    return shares.groupBy("day", "input").agg(F.max("records").alias("records"), F.max(gap).alias("distance"))
