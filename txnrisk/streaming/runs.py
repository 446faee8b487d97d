"""Starting and waiting for streaming queries."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = {"availableNow": True}


def start_sink(
    df: DataFrame,
    checkpoint: str,
    format: str = "parquet",
    path: str | None = None,
    trigger: Mapping | None = None,
    options: Mapping[str, str] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Appends a stream to a sink with its own checkpoint, so it has its own progress."""
    w = df.writeStream.outputMode("append").format(format).option("checkpointLocation", checkpoint)
    if options:
        w = w.options(**options)
    if query_name:
        w = w.queryName(query_name)
    if trigger:
        w = w.trigger(**trigger)
    return w.start(path) if path else w.start()


def await_all(queries: Iterable[StreamingQuery], timeout_s: float | None = None) -> None:
    """Waits until every query ends; raises the first failure after stopping the rest.

    Meant for queries with a finite trigger (`availableNow`). For long-running
    jobs use `spark.streams.awaitAnyTermination()`, which also returns on the
    first failure.
    """
    queries = list(queries)
    try:
        for q in queries:
            if timeout_s is None:
                q.awaitTermination()
            elif not q.awaitTermination(timeout_s):
                raise TimeoutError(f"streaming query {q.name or q.id} did not finish in {timeout_s}s")
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err
