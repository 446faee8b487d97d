"""Web archives in WARC format with a two-level capture index.

Archives hold one compressed record per page; a payload that another page has already is
stored once and revisited. The index sorts captures by reversed-host URL key into
compressed blocks. A sparse directory keeps the first and last key of every block. A look-up takes the
blocks whose range holds the key, reads just those and finds the captures in them by binary search.

Archives and blocks are written by the executors through Arrow's file systems (local and shared
disks, HDFS, S3, GCS). A file only counts once its task's rows are in a committed table.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import operator
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.workspace import fresh_dir, read_table

REVISIT_BYTES = 100  # smaller payloads are always stored
BLOCK_CAPTURES = 3_000
READ_AHEAD = 1 << 20  # records this near each other are read in one go
TASK_BYTES = 16_000_000  # of an archive that one task reads back
CAPTURE_SCHEMA = "url_key string, page_id long, url string, file string, offset long, length long"
DIRECTORY_SCHEMA = "first_key string, last_key string, captures int, file string, offset long, length long"
RECORD_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
)


def url_key(url: str | None) -> str:
    """The sort key of a URL: host parts in reverse, then the path; pages of a site lie together."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:  # not a valid URL: sorted as it is
        return url
    return f"{host}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f-\x9f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    block = http if refers_to is not None else http + payload
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + f"Content-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """A record's row of RECORD_SCHEMA. Size and digest of a stored payload are measured, not read."""
    head, _, block = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(value) if (value := headers.get(name, "")[10:-1]) else None
    page_id, refers_to, url = number("WARC-Record-ID"), number("WARC-Refers-To"), headers.get("WARC-Target-URI")
    if headers["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return page_id, size, headers["WARC-Payload-Digest"].removeprefix("sha256:"), "revisit", refers_to, url, None
    return page_id, len(payload), hashlib.sha256(payload).hexdigest(), "response", None, url, payload


def _gzip(data: bytes) -> bytes:
    squeeze = zlib.compressobj(3, zlib.DEFLATED, 31)
    return squeeze.compress(data) + squeeze.flush()


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))])


def _create(folder: str, suffix: str):
    """A new file in a shared folder: its name and an open stream. Repeated tasks write new files."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return name, store.open_output_stream(f"{path}/{name}", compression=None)


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> None:
    """Writes a WARC record per row of `pages` (page_id, url, html) to the new `folder`, and the index.

    The payload is the html in UTF-8, empty for null. Of equal payloads of at least
    REVISIT_BYTES bytes that of the smallest page_id is stored, the others revisit it. Repeated
    rows are all written; other columns are ignored.
    """
    captures, blocks = _arrow(CAPTURE_SCHEMA), _arrow(DIRECTORY_SCHEMA)

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, at = None, 0
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                page_id, url, html, digest, refers_to = (column[i].as_py() for column in batch.columns)
                if out is None:
                    name, out = _create(f"{folder}/archive", ".warc.gz")
                data = _gzip(_record(page_id, url, (html or "").encode(), digest, refers_to, date))
                out.write(data)
                rows.append((url_key(url), page_id, url, name, at, len(data)))
                at += len(data)
            yield _rows(rows, captures)
        if out is not None:
            out.close()

    rows = pages.selectExpr("cast(page_id as long) page_id", "url", "html").withColumn(
        "digest", F.expr("sha2(encode(coalesce(html, ''), 'UTF-8'), 256)")
    )
    shared = rows.where(f"octet_length(html) >= {REVISIT_BYTES}").groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")
    ).where("copies > 1")
    marked = rows.join(shared, "digest", "left").selectExpr(
        "page_id", "url", "html", "digest", "if(page_id = first, null, first) refers_to"
    )
    marked.mapInArrow(archive, CAPTURE_SCHEMA).write.parquet(f"{folder}/captures")

    def block_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, at = None, 0
        for batch in batches:
            rows, lines = [], batch.to_pylist()
            for start in range(0, len(lines), BLOCK_CAPTURES):
                if out is None:
                    name, out = _create(f"{folder}/index", ".cdxj.gz")
                part = lines[start : start + BLOCK_CAPTURES]
                data = _gzip("\n".join(map(json.dumps, part)).encode())
                out.write(data)
                rows.append((part[0]["url_key"], part[-1]["url_key"], len(part), name, at, len(data)))
                at += len(data)
            yield _rows(rows, blocks)
        if out is not None:
            out.close()

    ordered = pages.sparkSession.read.schema(CAPTURE_SCHEMA).parquet(f"{folder}/captures")
    ordered = ordered.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    ordered.mapInArrow(block_up, DIRECTORY_SCHEMA).write.parquet(f"{folder}/directory")


def _read_block(folder: str, name: str, offset: int, length: int) -> list[dict]:
    store, path = fs.FileSystem.from_uri(f"{folder}/index")
    with store.open_input_file(f"{path}/{name}") as file:
        return [json.loads(line) for line in zlib.decompress(file.read_at(length, offset), 31).decode().split("\n")]


def _captures(directory: DataFrame, folder: str, key: str | None = None) -> DataFrame:
    """The captures in the blocks of `directory`; with a key, only those that have it."""
    schema = _arrow(CAPTURE_SCHEMA)

    def unblock(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = _read_block(folder, row["file"], row["offset"], row["length"])
                if key is not None:
                    by_key = operator.itemgetter("url_key")
                    found = found[bisect.bisect_left(found, key, key=by_key) : bisect.bisect_right(found, key, key=by_key)]
                yield pa.RecordBatch.from_pylist(found, schema)

    return directory.mapInArrow(unblock, CAPTURE_SCHEMA)


def _directory(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DIRECTORY_SCHEMA).parquet(f"{folder}/directory")


def look_up(spark: SparkSession, folder: str, url: str) -> DataFrame:
    """The captures of one URL. The directory is sorted, so Spark skips the parts that can't hold the key."""
    key = url_key(url)
    blocks = _directory(spark, folder).where((F.col("first_key") <= key) & (F.col("last_key") >= key))
    return _captures(blocks, folder, key)


def all_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture, read from the index blocks that the directory lists."""
    return _captures(_directory(spark, folder), folder)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The archive records of captures, as rows of RECORD_SCHEMA; captures of a file are read in its order."""
    schema = _arrow(RECORD_SCHEMA)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(f"{folder}/archive")
        name, file, data, start = None, None, b"", 0
        for batch in batches:
            rows, size = [], 0
            for capture in batch.to_pylist():
                if capture["file"] != name:
                    name, data, start = capture["file"], b"", 0
                    file = store.open_input_file(f"{path}/{name}")
                offset, length = capture["offset"], capture["length"]
                if not start <= offset <= offset + length <= start + len(data):
                    data, start = file.read_at(max(length, READ_AHEAD), offset), offset
                rows.append(parse_record(zlib.decompress(data[offset - start : offset - start + length], 31)))
                size += rows[-1][1]
                if size >= READ_AHEAD << 3:
                    yield _rows(rows, schema)
                    rows, size = [], 0
            yield _rows(rows, schema)

    # The number of tasks follows the archives' size, which adaptive execution can't see in these small rows.
    tasks = 1 + (captures.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    places = captures.select("file", "offset", "length").repartition(tasks, "file", F.expr(f"offset div {TASK_BYTES}"))
    return places.sortWithinPartitions("file", "offset").mapInArrow(read, RECORD_SCHEMA)


def web_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archives all pages and returns what the archives then hold for each."""
    folder = fresh_dir(spark, "warc")
    write_archives(read_table(spark, tables, "pages"), folder)
    return read_records(all_captures(spark, folder), folder).drop("payload")
