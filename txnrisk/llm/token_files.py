"""Token-id files: a corpus as ORC, ready for training jobs to read in parallel.

Documents lie in ascending id order over files and within them. Ids are plain integer
columns, so ORC run-length encodes them; every stripe carries an index of row groups and
a Bloom filter on the document id. A reader can take stripes in parallel, and a lookup of
single documents skips files, stripes and row groups by their statistics and filters.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.wordsplit import TextEncoder
from txnrisk.workspace import fresh_dir, read_table

END_OF_DOCUMENT = 2
CHARS_AT_ONCE = 1 << 22  # texts are encoded together until they are so long
ROW_GROUP = 1_000  # rows between index entries: documents are long rows
# part: the file's place in the order; part_start: ids before this document in its file
FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens int, ids array<int>"


@functools.lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> tuple[TextEncoder, object]:
    """The text encoder of a vocabulary file, loaded once per Python worker."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)

    def encode_many(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    with open(vocabulary, encoding="utf-8") as file:
        return TextEncoder(lambda text: encode_many([text])[0], json.load(file)), encode_many


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Encodes every whole text of `docs` and writes one ORC row per document to the new folder `path`.

    `end_id` is appended to each document. A null text counts as empty. Repeated rows are all
    written; rows without an id come first. The texts are dealt out by id range once and each
    range is sorted and encoded where it lies, so every file is one range, whatever its size.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder, encode_many = _encoder(vocabulary)
        part, start, end = TaskContext.get().partitionId(), 0, end_id.to_bytes(4, "little")
        for batch in filter(len, batches):
            lengths = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy())
            for group in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(lengths // CHARS_AT_ONCE)) + 1):
                rows = batch.slice(group[0], len(group))
                texts = [text or "" for text in rows.column(1).to_pylist()]
                ids = [i + end for i in encoder.encode_all(texts, encode_many)]
                sizes = np.array([len(i) // 4 for i in ids], np.int64)
                ends = np.cumsum(sizes)
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(start + ends - sizes),
                     pa.array(sizes.astype(np.int32)), lists],
                    ["doc_id", "part", "part_start", "n_tokens", "ids"],
                )
                start += int(ends[-1])

    ordered = docs.selectExpr("cast(doc_id as long) doc_id", "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(encode, FILE_SCHEMA).write.options(
        **{"compression": "zstd", "orc.row.index.stride": ROW_GROUP, "orc.bloom.filter.columns": "doc_id"}
    ).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder. Filters on doc_id skip files, stripes and row groups."""
    return spark.read.schema(FILE_SCHEMA).orc(path)


def document_spans(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in the corpus, with a checksum, read from the token files.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (CRC-32 of
    the ids as little-endian unsigned 32-bit integers).
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ends = lists.offsets.to_numpy()
            ids = memoryview(np.ascontiguousarray(lists.values.to_numpy(), "<u4")).cast("B")
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "part", "part_start", "n_tokens", "ids_crc32"],
            )

    files = read_token_files(spark, path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # one row per file from here on
    offsets = sizes.selectExpr(
        "part", "sum(size) over (order by part rows between unbounded preceding and current row) - size as offset"
    )
    digests = files.select("doc_id", "part", "part_start", "ids").mapInArrow(
        digest, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long"
    )
    return digests.join(offsets, "part").selectExpr("doc_id", "offset + part_start as start", "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all documents as token files and returns each one's place and checksum from them."""
    path = fresh_dir(spark, "token-files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_table(spark, tables, "documents"), path, vocabulary)
    return document_spans(spark, path)
