"""Scores texts with an interpolated word-bigram model, weights learnt by deleted interpolation.

A word's probability after another mixes three estimates: how often it followed that word, how
often it occurs at all, and one share for every known word and one for all others. How far
each is to be trusted depends on how often the context was seen, so every frequency bucket of
contexts has its own weights. They are learnt by expectation-maximisation on a part of the
training texts that is deleted from the counts for it (Jelinek and Mercer, 1980).

Counting at scale: texts are packed into blocks of tokens. A block asks for the counts of its
distinct words and pairs only, as sorted arrays of hashes dealt to key ranges; each range adds up
what all blocks hold and answers them. A frequent word costs one entry per block, not one
per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.tables import stored
from txnrisk.workspace import read_table

BLOCK_TOKENS = 1 << 20
RANGE_BYTES = 1 << 23  # bytes of text for each key range
STEPS = 4  # probability ratios are told apart by this many steps per doubling when learning weights
ROUNDS = 60  # of expectation-maximisation
END = b"\n"  # ends every text; no word contains it
_ODD, _PAIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(1)  # pairs have odd keys, words even ones
BLOCK_SCHEMA = "block string, part string, tokens long, ids binary, ends binary, words binary, hashes binary"
REQUEST_SCHEMA = "range int, block string, part string, keys binary, counts binary"
ANSWER_SCHEMA = "block string, range int, known long, size long, total binary, kept binary"
SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double"


class _Index(dict):
    """Numbers words in the order they are met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Block:
    """Texts packed together: ids, where each ends, word numbers, and the words' hashes."""

    def __init__(self, part: str):
        self.part, self.index, self.size = part, _Index({END: 0}), 0
        self.ids: list[int | None] = []
        self.words: list[np.ndarray] = []

    def add(self, doc_id: int | None, text: str | None) -> None:
        words = (text or "").encode().lower().split()
        words.append(END)
        self.ids.append(doc_id)
        self.words.append(np.fromiter(map(self.index.__getitem__, words), np.uint32, len(words)))
        self.size += len(words)

    def row(self) -> tuple:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.index), np.uint64, len(self.index))
        ends = np.cumsum([len(w) for w in self.words])
        known = np.array([-1 if i is None else i for i in self.ids], np.int64)
        missing = np.array([i is None for i in self.ids])
        name = xxhash.xxh128_hexdigest(known.tobytes() + ends.tobytes() + hashes.tobytes())
        arrays = (np.stack([known, missing]), ends, np.concatenate(self.words), hashes)
        return f"{self.part}-{name}", self.part, self.size, *(a.tobytes() for a in arrays)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "double": pa.float64()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kinds[kind]) for column, (_, kind) in zip(zip(*rows), fields)], [name for name, _ in fields]
    )


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs doc_id, text and part into blocks, one part each."""
    open_blocks: dict[str, _Block] = {}
    for batch in batches:
        for doc_id, text, part in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            block = open_blocks.setdefault(part, _Block(part))
            block.add(doc_id, text.as_py())
            if block.size >= BLOCK_TOKENS:
                yield _batch([open_blocks.pop(part).row()], BLOCK_SCHEMA)
    for block in open_blocks.values():
        yield _batch([block.row()], BLOCK_SCHEMA)


def _squeeze(counts: np.ndarray) -> bytes:
    """Counts as one byte each, most being small; larger ones follow in full."""
    small = np.minimum(counts, 255).astype(np.uint8)
    return small.tobytes() + counts[small == 255].astype("<i8").tobytes()


def _expand(data: bytes, size: int) -> np.ndarray:
    counts = np.frombuffer(data, np.uint8, size).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, "<i8", offset=size)
    return counts


def _keys(words: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct keys in order, how often each occurs, and every token's word and pair among them."""
    single = hashes & ~_PAIR
    before = np.append(np.uint32(0), words[:-1])  # a text follows the end of another
    pairs = (hashes[before] * _ODD) ^ hashes[words]
    pairs = ((pairs ^ (pairs >> np.uint64(31))) * _ODD) | _PAIR
    pairs, pair_at, pair_counts = np.unique(pairs, return_inverse=True, return_counts=True)
    keys = np.concatenate([single, pairs])
    order = np.argsort(keys, kind="stable")
    place = np.empty(len(keys), np.int64)
    place[order] = np.arange(len(keys))
    counts = np.concatenate([np.bincount(words, minlength=len(hashes)), pair_counts])[order]
    return keys[order], counts, place[words], place[len(single) + pair_at]


def _arrays(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["words"], np.uint32), np.frombuffer(row["hashes"], np.uint64)


def _ask(bits: int):
    """Splits every block's keys and counts by key range: the first `bits` bits."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, counts, _, _ = _keys(*_arrays(row))
                limits = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
                cuts = np.searchsorted(keys, limits)
                for i, (k, c) in enumerate(zip(np.split(keys, cuts), np.split(counts, cuts))):
                    learnt = None if row["part"] == "new" else _squeeze(c)
                    yield _batch([(i, row["block"], row["part"], k.tobytes(), learnt)], REQUEST_SCHEMA)

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Adds up the counts of one key range and answers every block, in the order of its keys.

    `total` counts all training texts; `kept`, for blocks of deleted texts, only the others.
    """
    rows = table.to_pylist()
    keys = [np.frombuffer(row["keys"], np.uint64) for row in rows]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    at = np.split(at, np.cumsum([len(k) for k in keys])[:-1])
    kept, deleted = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
    for row, own in zip(rows, at):
        if row["counts"] is not None:
            (deleted if row["part"] == "deleted" else kept)[own] += _expand(row["counts"], len(own))
    total = kept + deleted
    known = int(((total > 0) & (distinct & _PAIR == 0)).sum())
    out = [
        (row["block"], row["range"], known if i == 0 else 0, len(own), _squeeze(total[own]),
         _squeeze(kept[own]) if row["part"] == "deleted" else None)
        for i, (row, own) in enumerate(zip(rows, at))
    ]
    return pa.Table.from_batches([_batch(out, ANSWER_SCHEMA)])


def _estimates(row: dict, answers: pa.Table, column: str, tokens: int, known: int) -> tuple[np.ndarray, ...]:
    """For every token of a block: its count, its context's bucket, and the three estimates."""
    words, hashes = _arrays(row)
    _, _, word_at, pair_at = _keys(words, hashes)
    parts = answers.select(["range", "size", column]).sort_by("range").to_pylist()
    counts = np.concatenate([_expand(part[column], part["size"]) for part in parts])
    count, pair = counts[word_at], counts[pair_at]
    ended = counts[word_at[-1]]  # the last token of a block is an end
    context = np.append(ended, count[:-1])
    bucket = np.where(context > 0, np.log2(np.maximum(context, 1)).astype(np.int64) + 1, 0)
    return count, bucket, pair / np.maximum(context, 1), count / max(tokens, 1), 1 / (known + 1)


def _cells(tokens: int, known: int):
    """Counts the tokens of deleted texts by context bucket and rounded ratios of the estimates."""

    def cells(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        _, bucket, pair, single, rest = _estimates(row, answers, "kept", tokens, known)
        step = lambda p: np.where(p > 0, np.round(STEPS * np.log2(np.maximum(p, 1e-300) / rest)).astype(np.int64) + 512, 0)
        cell, n = np.unique((bucket << 24) | (step(pair) << 12) | step(single), return_counts=True)
        return pa.table({"cell": cell, "n": n})

    return cells


def mixture_weights(cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of the three estimates for each context bucket, by expectation-maximisation."""
    bucket = cells >> 24
    ratio = lambda step: np.where(step > 0, 2.0 ** ((step - 512) / STEPS), 0)
    estimates = np.stack([ratio(cells >> 12 & 4095), ratio(cells & 4095), np.ones(len(cells))], axis=1)
    weights = np.full((65, 3), 1 / 3)
    for _ in range(ROUNDS):
        share = weights[bucket] * estimates
        share *= (counts / share.sum(1))[:, None]
        # A little of every estimate stays, so that no text becomes impossible.
        weights = np.stack([np.bincount(bucket, share[:, i], 65) for i in range(3)], axis=1) + 0.01
        weights /= weights.sum(1, keepdims=True)
    return weights


def score_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Scores every row of `docs` (doc_id, text, part) and returns the scores and the number of training tokens.

    `part` is `kept` or `deleted` for training texts, `deleted` ones also teach the mixture weights, and `new` for
    others. Words are runs of anything but ASCII white space with A-Z lower-cased; the end of the text
    counts as a token. A null text has only that one. Returns doc_id, n_tokens, n_known (tokens seen in training),
    score (log10 probability) and base_score (the same by single words, half a count added to each).
    Repeated rows are all counted and scored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(3, int(size // RANGE_BYTES).bit_length())
    blocks = stored(docs.select("doc_id", "text", "part").mapInArrow(_pack, BLOCK_SCHEMA), "token-blocks")
    tokens = {r["part"]: r["n"] for r in blocks.groupBy("part").agg(F.sum("tokens").alias("n")).collect()}
    kept, trained = tokens.get("kept", 0), tokens.get("kept", 0) + tokens.get("deleted", 0)
    requests = blocks.select("block", "part", "words", "hashes").mapInArrow(_ask(bits), REQUEST_SCHEMA)
    answers = stored(requests.groupBy("range").applyInArrow(_answer, ANSWER_SCHEMA), "token-counts")
    known = answers.agg(F.sum("known")).first()[0] or 0

    deleted = [df.where("block like 'deleted-%'").groupBy("block") for df in (blocks, answers)]
    cells = deleted[0].cogroup(deleted[1]).applyInArrow(_cells(kept, known), "cell long, n long")
    found = cells.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()  # bounded by the steps told apart
    weights = mixture_weights(found["cell"].to_numpy(np.int64), found["n"].to_numpy(np.float64))

    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        count, bucket, pair, single, rest = _estimates(row, answers, "total", trained, known)
        share = weights[bucket]
        scores = np.log10(share[:, 0] * pair + share[:, 1] * single + share[:, 2] * rest)
        base = np.log10((count + 0.5) / (trained + 0.5 * (known + 1)))
        ends = np.frombuffer(row["ends"], np.int64)
        starts = np.append(0, ends[:-1])
        ids, missing = np.frombuffer(row["ids"], np.int64).reshape(2, -1)
        return pa.table({
            "doc_id": pa.array(ids, mask=missing.astype(bool)), "n_tokens": ends - starts,
            "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(scores, starts),
        })

    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORE_SCHEMA)
    return scored, trained


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores all documents with a model of four fifths of them; a tenth of those teaches the mixture weights."""
    docs = read_table(spark, tables, "documents").selectExpr(
        "cast(doc_id as long) doc_id", "text", "crc32(cast(cast(doc_id as string) as binary)) c"
    )
    part = "case when c % 5 != 1 then if(c div 5 % 10 = 0, 'deleted', 'kept') else 'new' end part"
    scores, trained = score_texts(docs.selectExpr("doc_id", "text", part))
    return scores.selectExpr(
        "doc_id", "coalesce(crc32(cast(cast(doc_id as string) as binary)) % 5 = 1, false) held_out",
        "n_tokens", "n_known", f"{trained}L train_tokens", "base_score", "score",
    )
