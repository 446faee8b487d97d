"""Nearest neighbours by inner product, with randomly rotated one-bit codes.

Every vector is scaled to length one, rotated by a random rotation, and reduced to the signs of its
coordinates, packed into bits. With one correction scalar per vector the bits give an
unbiased estimate of an inner product and a bound on its error (RaBitQ; Gao and Long, 2024).
A search goes through all codes in blocks. It compares exactly only the vectors whose upper bound
reaches the k-th best lower bound, so the exact work is small and a miss is as
unlikely as an error beyond `CONFIDENCE` standard deviations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.tables import stored
from txnrisk.workspace import read_table

NEIGHBOURS = 20
CONFIDENCE = 3.0
BLOCK_ROWS = 2048  # vectors or queries that one task holds at a time
OPEN_BLOCKS = 64  # blocks of queries whose best vectors a task keeps at a time
SEED = 11
FOUND_SCHEMA = "query_id long, vec_id long, score double"


def rotation(dim: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths, and the cosine between each rotated vector and its code."""
    norms = np.linalg.norm(vectors, axis=1)
    turned = vectors @ rotation(vectors.shape[1]) / norms[:, None]
    return np.packbits(turned > 0, axis=1), norms, np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])


def estimates(queries: np.ndarray, codes: np.ndarray, norms: np.ndarray, cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of all queries with all coded vectors, and their error bounds."""
    dim = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dim).astype(np.float32) * 2 - 1
    turned = (queries @ rotation(dim)).astype(np.float32)
    scale = (norms / (cosines * np.sqrt(dim))).astype(np.float32)
    spread = norms * np.sqrt(np.maximum(1 - cosines**2, 0) / max(dim - 1, 1)) / cosines
    errors = CONFIDENCE * np.linalg.norm(queries, axis=1)[:, None] * spread.astype(np.float32) + 1e-5
    return turned @ signs.T * scale, errors


class Best:
    """The nearest vectors found so far for each query of a block."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries = query_ids, queries
        self.ids = np.full((len(query_ids), k), np.iinfo(np.int64).max)
        self.scores = np.full((len(query_ids), k), -np.inf)

    def look_through(self, ids, vectors, codes, norms, cosines) -> None:
        """Takes in a block of vectors, comparing exactly only those that may be among the best."""
        guess, error = estimates(self.queries, codes, norms, cosines)
        own = self.query_ids[:, None] == ids
        guess[own] = -np.inf
        lower, k = self.scores[:, -1], self.scores.shape[1]
        if len(ids) >= k:
            lower = np.maximum(lower, np.partition(guess - error, len(ids) - k, axis=1)[:, len(ids) - k])
        for q, near in enumerate((guess + error >= lower[:, None]) & ~own):
            rows = np.flatnonzero(near)
            exact = (vectors[rows] * self.queries[q]).sum(1)  # the same for equal vectors, wherever they lie
            found, scores = np.append(self.ids[q], ids[rows]), np.append(self.scores[q], exact)
            best = np.lexsort((found, -scores))[:k]
            self.ids[q], self.scores[q] = found[best], scores[best]

    def rows(self) -> pa.RecordBatch:
        found = np.isfinite(self.scores)
        query_ids = np.broadcast_to(self.query_ids[:, None], found.shape)
        columns = [pa.array(column[found]) for column in (query_ids, self.ids, self.scores)]
        return pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])


def _usable(vectors: DataFrame) -> DataFrame:
    """vec_id and the vector `v` of all rows that can be compared."""
    rows = vectors.selectExpr("cast(vec_id as long) vec_id", "cast(embedding as array<double>) v")
    return rows.where(
        "vec_id is not null and exists(v, x -> x != 0)"
        " and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    )


def _packed(rows: DataFrame, blocks: int, coded: bool) -> DataFrame:
    """The rows dealt to numbered blocks, up to BLOCK_ROWS vectors of one dimension packed into a row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1)
            for block, dim in np.unique(groups, axis=0).tolist():
                own = batch.filter(pa.array((groups == (block, dim)).all(1)))
                ids = own.column(2).to_numpy()
                data = own.column(3).flatten().to_numpy().reshape(-1, dim)
                for at in range(0, len(ids), BLOCK_ROWS):
                    part = slice(at, at + BLOCK_ROWS)
                    arrays = [ids[part], data[part], *(encode(data[part]) if coded else ())]
                    packed = [pa.array([np.ascontiguousarray(a).tobytes()], pa.binary()) for a in arrays]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block], pa.int64()), pa.array([dim], pa.int64()), *packed], names
                    )

    names = ["block", "dim", "ids", "vectors", *(["codes", "norms", "cosines"] if coded else [])]
    schema = ", ".join(f"{n} {'long' if n in ('block', 'dim') else 'binary'}" for n in names)
    dealt = rows.selectExpr(f"pmod(xxhash64(vec_id), {blocks}) block", "cast(size(v) as long) dim", "vec_id", "v")
    return dealt.repartition("block").sortWithinPartitions("block").mapInArrow(pack, schema)


def search(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest `vectors` of every row of `queries`: query_id, rank from 1, vec_id and score.

    Both have `vec_id` and `embedding`; a query never finds its own id. The score is the inner
    product of the original vectors in double precision, ties go to the smaller vec_id. Null or zero
    vectors and those with null or non-finite components take no part; vectors of other
    dimensions are not compared. Of repeated rows one counts. Other columns are ignored.
    """
    rows, asked = (_usable(df).dropDuplicates(["vec_id"]) for df in (vectors, queries))
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-asked.count() // BLOCK_ROWS))
    coded = _packed(rows, blocks, coded=True)
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    sent = stored(_packed(asked, query_blocks, coded=False), "query-blocks").selectExpr(
        "dim", "ids query_ids", "vectors queries"
    ).withColumn("block", every_block)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, Best] = {}  # a task's blocks share their results, so it returns few rows
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                dim, key = row["dim"], row["query_ids"]
                if key not in best:
                    if len(best) == OPEN_BLOCKS:
                        yield best.pop(next(iter(best))).rows()
                    queries = np.frombuffer(row["queries"]).reshape(-1, dim)
                    best[key] = Best(np.frombuffer(key, np.int64), queries, k)
                best[key].look_through(
                    np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"]).reshape(-1, dim),
                    np.frombuffer(row["codes"], np.uint8).reshape(-1, -(-dim // 8)),
                    np.frombuffer(row["norms"]), np.frombuffer(row["cosines"]),
                )
        for block in best.values():
            yield block.rows()

    found = coded.join(sent, ["block", "dim"]).mapInArrow(compare, FOUND_SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all others."""
    vectors = read_table(spark, tables, "embeddings")
    return search(vectors, vectors.where("vec_id % 20 = 0"))
