"""Where jobs keep the state they write: stores, checkpoints, model versions.

Jobs that write state use the shared folder the cluster names in
`spark.checkpoint.dir`, so that every executor and a restarted driver see the
same files. Each run takes a fresh sub-folder, and nothing outside the folders
a run made itself is ever removed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from `spark.checkpoint.dir` (or a directory set on the context).
    When neither is set, a folder under the session's warehouse directory,
    which a cluster keeps on shared storage, becomes the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df):
    """`df` materialized in the shared checkpoint folder, its lineage cut.

    Used where a table is read several times (a fit, its checks and its
    evaluation), so that it is computed once and survives lost executors.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/txnrisk/{name}-{uuid.uuid4().hex[:12]}"


def table_path(sf_dir: str, table: str) -> str:
    """Location of a named table in a folder of Parquet tables."""
    return f"{sf_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, sf_dir: str, table: str):
    """A named Parquet table of the given folder."""
    return spark.read.parquet(table_path(sf_dir, table))


def read_output(spark: SparkSession, path: str, schema):
    """The table a stream has written; without rows if it never wrote any."""
    if not has_data_files(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


# Small file-system helpers for markers and listings. They touch metadata only,
# never data rows, and work on any Hadoop-compatible store.


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when a folder holds at least one visible file below it."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    if fs.getFileStatus(p).isFile():
        return True
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath()
        parts = str(name.toUri().getPath()).split("/")
        rel = parts[len(str(p.toUri().getPath()).rstrip("/").split("/")) :]
        if not any(seg.startswith((".", "_")) for seg in rel):
            return True
    return False


def files_state(spark: SparkSession, path: str) -> tuple:
    """Name, size and modification time of every file below a path: equal as long as nothing was written."""
    fs, p = _fs(spark, path)
    found, files = [], fs.listFiles(p, True) if fs.exists(p) else None
    while files is not None and files.hasNext():
        status = files.next()
        found.append((str(status.getPath()), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Writes a small text file in one piece."""
    fs, p = _fs(spark, path)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def create_once(spark: SparkSession, path: str) -> bool:
    """Creates an empty file; False if there is one already."""
    fs, p = _fs(spark, path)
    return bool(fs.createNewFile(p))


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, obj) -> None:
    write_text(spark, path, json.dumps(obj, sort_keys=True))


def read_json(spark: SparkSession, path: str):
    text = read_text(spark, path)
    return None if text is None else json.loads(text)
