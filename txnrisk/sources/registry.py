"""Numbered model versions.

Every save makes a new folder `v=<version>` under the registry root, where the
version is the save time as yyyymmddHHMMSS, always above every version known
before. A version folder holds the model, then its description, then a
completion marker written last; a save that failed part way has no marker and
is never loaded, so the previous model stays in use. A save may be tried again
under its number; complete versions are never overwritten.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import workspace
from txnrisk.schemas import MODEL_VERSION

MARKER = "_COMPLETE"
CLAIM = "_CLAIMED"
DESCRIPTION = "_VERSION.json"
MODEL_DIR = "model"
CALIBRATION_DIR = "calibration"


def _stamp(ts: _dt.datetime) -> int:
    return int(ts.strftime("%Y%m%d%H%M%S"))


def catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per version folder of a registry, with whether its save finished.

    Reads only the small description file of each version.
    """
    rows = []
    for name in workspace.list_dirs(spark, root):
        if not name.startswith("v="):
            continue
        base = f"{root.rstrip('/')}/{name}"
        desc = workspace.read_json(spark, f"{base}/{DESCRIPTION}") or {}
        version = int(name[2:])
        saved = desc.get("saved_at")
        rows.append(
            (
                version,
                _dt.datetime.fromisoformat(saved) if saved else None,
                desc.get("batch_key"),
                desc.get("num_trees"),
                desc.get("max_depth"),
                workspace.exists(spark, f"{base}/{MARKER}"),
                base,
            )
        )
    return spark.createDataFrame(rows, MODEL_VERSION)


def newest_complete(versions: DataFrame) -> DataFrame:
    """The complete version with the greatest number; no row when there is none."""
    return (
        versions.where(F.col("complete"))
        .orderBy(F.col("version").desc())
        .limit(1)
        .select("version", "path", "saved_at")
    )


def _next_version(spark: SparkSession, root: str, known: DataFrame | None) -> int:
    top = catalog(spark, root).select(F.max("version").alias("v"))
    if known is not None:
        top = top.unionByName(known.select(F.max("version").alias("v")))
    highest = top.select(F.max("v")).first()[0]
    now = _stamp(_dt.datetime.now(_dt.timezone.utc))
    if highest is None or now > highest:
        return now
    # Several saves within one second, or a clock behind the known versions:
    # move on to the next second after the highest.
    nxt = _dt.datetime.strptime(str(highest), "%Y%m%d%H%M%S") + _dt.timedelta(seconds=1)
    return _stamp(nxt)


def _claim_version(spark: SparkSession, root: str, known: DataFrame | None) -> int:
    """A new version number that no other save gets, even one of the same second."""
    while True:
        version = _next_version(spark, root, known)
        if workspace.create_once(spark, f"{root.rstrip('/')}/v={version}/{CLAIM}"):
            return version


def reserve_versions(spark: SparkSession, root: str, n: int, known: DataFrame | None = None) -> list[int]:
    """`n` increasing version numbers above every existing one, for saves made in parallel.

    The numbers fix the order of the versions before any of them is written,
    so the last reserved number is the one `load_model` picks once it is
    complete.
    """
    first = _dt.datetime.strptime(str(_next_version(spark, root, known)), "%Y%m%d%H%M%S")
    return [_stamp(first + _dt.timedelta(seconds=i)) for i in range(n)]


def save_model(
    spark: SparkSession,
    model: PipelineModel,
    root: str,
    known: DataFrame | None = None,
    batch_key: str | None = None,
    version: int | None = None,
    figures: dict | None = None,
) -> dict:
    """Stores a fitted model as a new version that supersedes every earlier one.

    `known` lists versions recorded elsewhere (such as an older catalog
    table); the new number is above all of them, unless `version` passes one
    taken from `reserve_versions`. `figures` are kept in the description.
    Returns the new version's catalog entry.
    """
    if version is None:
        version = _claim_version(spark, root, known)
    path = f"{root.rstrip('/')}/v={version}"
    if workspace.exists(spark, f"{path}/{MARKER}"):
        raise FileExistsError(f"model version {version} already exists at {path}")
    # What an unfinished save left stays where it is.
    folder = MODEL_DIR if not workspace.exists(spark, f"{path}/{MODEL_DIR}") else f"{MODEL_DIR}-{uuid.uuid4().hex[:8]}"
    saved_at = _dt.datetime.now(_dt.timezone.utc)
    forest = model.stages[-1]
    desc = {
        "saved_at": saved_at.isoformat(),
        "batch_key": batch_key,
        "num_trees": int(forest.getNumTrees),
        "max_depth": int(max(t.depth for t in forest.trees)),
    }
    model.write().save(f"{path}/{folder}")
    text = json.dumps(desc | {"model": folder, "figures": figures}, sort_keys=True)
    workspace.write_text(spark, f"{path}/{DESCRIPTION}", text, overwrite=True)
    workspace.write_text(spark, f"{path}/{MARKER}", str(version))
    return {**desc, "version": version, "path": path, "complete": True, "saved_at": saved_at}


def load_model(spark: SparkSession, root: str) -> tuple[int, PipelineModel]:
    """The newest complete version of a registry and its model."""
    row = newest_complete(catalog(spark, root)).first()
    if row is None:
        raise FileNotFoundError(f"no complete model version under {root}")
    described = workspace.read_json(spark, f"{row['path']}/{DESCRIPTION}") or {}
    return row["version"], PipelineModel.load(f"{row['path']}/{described.get('model', MODEL_DIR)}")


def saved_figures(spark: SparkSession, root: str, version: int) -> dict | None:
    """The figures kept with a complete version; null if its save never finished."""
    path = f"{root.rstrip('/')}/v={version}"
    if not workspace.exists(spark, f"{path}/{MARKER}"):
        return None
    return (workspace.read_json(spark, f"{path}/{DESCRIPTION}") or {}).get("figures")


def save_calibration(root: str, version: int, calibration: IsotonicRegressionModel) -> None:
    """Stores the calibration of a model's scores with its version; each version has one."""
    calibration.write().save(f"{root.rstrip('/')}/v={version}/{CALIBRATION_DIR}")


def load_calibration(root: str, version: int) -> IsotonicRegressionModel:
    """The calibration stored with a model version."""
    return IsotonicRegressionModel.load(f"{root.rstrip('/')}/v={version}/{CALIBRATION_DIR}")
