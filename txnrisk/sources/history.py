"""The labelled history kept for retraining.

History is a Parquet table partitioned by `batch_key`, the day of the batch
that added a row. A batch replaces its own partition when it is stored, so a
retried day leaves its rows once and reads of one day prune to its folder.
Rows from before batches had keys sit in the null partition.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import workspace
from txnrisk.schemas import BATCH_KEY, HISTORY, LABELLED, names


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTORY)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row with the declared schema, repeats and NaN kept.

    A missing or empty location means no history. Any other failure, such as
    an unreadable file, is raised.
    """
    if not workspace.has_data_files(spark, path):
        return empty_history(spark)
    try:
        return spark.read.schema(HISTORY).parquet(path).select(*names(HISTORY))
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return empty_history(spark)
        raise


def _spread(df: DataFrame, files_per_day: int | None) -> DataFrame:
    """Lays rows out as `files_per_day` tasks per day, split by a hash of the transaction.

    Without it, adaptive execution gathers each day's rows into few tasks and
    splits a day too large for one, so the number of files follows their size.
    """
    if not files_per_day:
        return df.hint("rebalance", F.col(BATCH_KEY))
    spread = F.pmod(F.xxhash64("transaction_id"), F.lit(files_per_day))
    return df.repartition(F.col(BATCH_KEY), spread)


def store_history(df: DataFrame, path: str, files_per_day: int | None = None) -> None:
    """Writes a whole history table as a new store partitioned by batch day."""
    out = _spread(df.select(*names(HISTORY)), files_per_day)
    out.write.mode("errorifexists").partitionBy(BATCH_KEY).parquet(path)


def append_history(df: DataFrame, path: str, batch_key: str, files_per_day: int | None = None) -> bool:
    """Stores a labelled batch as the partition of `batch_key`, replacing it.

    Other partitions are left as they are, so running the same batch again
    changes nothing. An empty batch writes nothing. Returns whether a write
    happened. The batch is written as given; pass distinct rows.
    """
    batch = df.select(*names(LABELLED)).withColumn(BATCH_KEY, F.lit(batch_key))
    if batch.isEmpty():
        return False
    (
        _spread(batch, files_per_day)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_KEY)
        .parquet(path)
    )
    return True


def split_history(history: DataFrame, batch_key) -> tuple[DataFrame, DataFrame]:
    """(new batch, older history): rows of `batch_key`, and all others incl. null keys."""
    is_new = F.col(BATCH_KEY) == batch_key
    return history.where(is_new), history.where(~F.coalesce(is_new, F.lit(False)))


def latest_batch_key(history: DataFrame):
    """The greatest batch key, as a scalar subquery evaluated with the plan."""
    return history.select(F.max(BATCH_KEY)).scalar()


def training_set(new: DataFrame, history: DataFrame | None, use_history: bool = True) -> DataFrame:
    """The new batch together with history, duplicates kept, in the labelled columns."""
    cols = names(LABELLED)
    out = new.select(*cols)
    if use_history and history is not None:
        out = out.unionByName(history.select(*cols))
    return out


def repair_history(spark: SparkSession, path: str, staging: str) -> DataFrame:
    """Makes every transaction of a history store appear once, rewriting only days with surplus copies.

    Repeats of one transaction are identical rows, so any copy may stay; of copies under
    different days the earliest day's stays, a missing day counting as the earliest. Damaged days are
    found from ids and days alone. Their repaired rows are first written to `staging` (a fresh
    folder) and then replace those days, so no job reads the rows that it replaces.
    """
    stored = read_history(spark, path)
    per_day = stored.groupBy("transaction_id", BATCH_KEY).agg(F.count("*").alias("n"))
    repeated = workspace.checkpointed(
        per_day.groupBy("transaction_id")
        .agg(F.min(F.struct(BATCH_KEY)).alias("kept"), F.collect_list(F.struct(BATCH_KEY, "n")).alias("days"))
        .where("size(days) > 1 or days[0].n > 1")
    )
    surplus = F.expr(f"explode(filter(days, d -> d.n > 1 or not d.{BATCH_KEY} <=> kept.{BATCH_KEY}))")
    damaged = {r[0] for r in repeated.select(surplus.alias("d")).select(f"d.{BATCH_KEY}").distinct().collect()}
    if not damaged:
        return stored

    in_damaged = F.col(BATCH_KEY).isin([day for day in damaged if day is not None])
    if None in damaged:
        in_damaged = F.col(BATCH_KEY).isNull() | in_damaged
    kept = repeated.select(F.col("transaction_id").alias("id"), "kept")
    rows = stored.where(in_damaged).join(kept, F.col("transaction_id").eqNullSafe(F.col("id")), "left")
    rows = rows.where(f"kept is null or {BATCH_KEY} <=> kept.{BATCH_KEY}").dropDuplicates(["transaction_id"])
    store_history(rows, staging)

    repaired = read_history(spark, staging)
    repaired.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_KEY).parquet(path)
    emptied = damaged - {r[0] for r in repaired.select(BATCH_KEY).distinct().collect()}
    for folder in workspace.list_dirs(spark, path) if emptied else ():
        if unquote(folder.partition("=")[2]) in emptied:  # replacing a day by no rows needs a write of its own
            repaired.drop(BATCH_KEY).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")
    return read_history(spark, path)
