"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over hashed character
n-grams tells the languages whose bit is set from the others. A text gets the language whose
codeword is nearest to the classifiers' margins, where each classifier weighs as much for a
language as it was right about it in training (loss-weighted decoding; Escalera, Pujol and
Radeva, 2010). Single classifiers may err without changing the answer. Texts about as near to a second
codeword are flagged as ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.tables import stored
from txnrisk.workspace import read_table

UNDETERMINED = "und"
NGRAM = 3
BUCKETS = 1 << 15
SAMPLE_PER_LANGUAGE = 4_000  # about as many labelled texts per language are learnt from
AMBIGUOUS_BELOW = 0.1
LONG_ENOUGH = 200  # characters from which a text should be told clearly
BYTES_AT_ONCE = 1 << 20
_HASH = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all byte n-grams of the lower-cased text, anything but letters as spaces."""
    data = np.frombuffer(b" " + text.lower().encode().translate(_LETTERS_ONLY) + b" ", np.uint8)
    for at in range(0, len(data) - NGRAM + 1, BYTES_AT_ONCE):
        part = data[at : at + BYTES_AT_ONCE + NGRAM - 1].astype(np.uint32)
        mixed = sum(part[i : len(part) - NGRAM + 1 + i] * _HASH[i] for i in range(NGRAM))
        yield mixed >> np.uint32(32 - int(math.log2(BUCKETS)))


def codewords(languages: int) -> np.ndarray:
    """One row of +1/-1 bits per language: all ways to part up to seven languages, else 15 bits per doubling."""
    if languages <= 7:
        splits = range(1, 1 << max(0, languages - 1))
        bits = [[1 if i and s >> (i - 1) & 1 else -1 for s in splits] for i in range(languages)]
        return np.array(bits, np.float32).reshape(languages, len(splits))
    size = 15 * math.ceil(math.log2(languages))
    return np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (languages, size))


@dataclass
class LanguageModel:
    """Codewords, one weight per n-gram bucket and bit, and each bit's weight for each language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        total, count = np.zeros(self.codes.shape[1], np.float64), 0
        for buckets in ngram_buckets(text):
            total += self.weights[buckets].sum(0, dtype=np.float64)
            count += len(buckets)
        return total / max(count, 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how clearly it is nearer than the next, from 0 to 1."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        distance = (self.trust * np.exp(-self.codes * self.margins(text))).sum(1)
        best, second = np.argsort(distance, kind="stable")[:2]
        return self.languages[best], float(1 - distance[best] / distance[second])


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learns a model from `text` and `lang` of `labelled` rows; null texts and languages are passed over.

    Learns from a sample of about `per_language` distinct texts of each language, chosen by a hash of
    the text, so the time and memory of training do not depend on the size of the table or on copies.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("h"))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")).collect()}
    languages = sorted(counts)
    codes = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, codes, np.zeros((BUCKETS, 0), np.float32), codes)
    spread = 1 << 30
    chosen = F.lit(False)
    for lang, n in counts.items():
        chosen |= (F.col("lang") == lang) & (F.pmod("h", F.lit(spread)) < int(spread * min(1.0, per_language / n)))
    # Each language's texts are split: most teach the bits, the rest tell how far to trust each bit.
    texts = rows.where(chosen).dropDuplicates(["lang", "h"])
    sample = stored(texts.withColumn("trial", F.expr("pmod(shiftright(h, 30), 5) = 0")), "language-sample")

    def count(table: pa.Table) -> pa.Table:
        seen = np.zeros(BUCKETS, np.int64)
        for text in table.column("text"):
            for buckets in ngram_buckets(text.as_py()):
                seen += np.bincount(buckets, minlength=BUCKETS)
        return pa.table({"lang": table.column("lang").slice(0, 1), "seen": pa.array([seen.tobytes()], pa.binary())})

    share = np.full((len(languages), BUCKETS), 1 / BUCKETS)
    for row in sample.where("not trial").select("lang", "text").groupBy("lang").applyInArrow(
        count, "lang string, seen binary"
    ).toLocalIterator():
        seen = np.frombuffer(row["seen"], np.int64) + 0.5
        share[languages.index(row["lang"])] = seen / seen.sum()
    weights = np.empty((BUCKETS, codes.shape[1]), np.float32)
    for bit in range(codes.shape[1]):
        weights[:, bit] = np.log(share[codes[:, bit] > 0].mean(0)) - np.log(share[codes[:, bit] < 0].mean(0))
    model = LanguageModel(languages, codes, weights, np.ones_like(codes))

    def right(table: pa.Table) -> pa.Table:
        lang = table.column("lang")[0].as_py()
        margins = np.array([model.margins(text.as_py()) for text in table.column("text")])
        hits = (margins * codes[languages.index(lang)] > 0).mean(0)
        return pa.table({"lang": [lang], "hits": [hits.tolist()]})

    for row in sample.where("trial").select("lang", "text").groupBy("lang").applyInArrow(
        right, "lang string, hits array<double>"
    ).toLocalIterator():
        model.trust[languages.index(row["lang"])] = np.array(row["hits"]) + 1e-3
    model.trust /= model.trust.sum(1, keepdims=True)
    return model


def identify(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keep` of every row with lang_pred, score (0 to 1) and `ambiguous`, from the whole text alone.

    A null text, or one without a letter, is `und` with score 0. Repeated rows give repeated
    results. Columns of `keep` called like one of the new ones are left out.
    """
    added = "lang_pred string, score double, ambiguous boolean"
    new = [field.split()[0] for field in added.split(", ")]
    rows = docs.select(*(c for c in keep if c not in new), F.col("text").alias("_text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(batch.num_columns - 1)]
            names, scores = [f[0] for f in found], np.array([f[1] for f in found], np.float64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores), pa.array(scores < AMBIGUOUS_BELOW)],
                [*batch.schema.names[:-1], *new],
            )

    return rows.mapInArrow(predict, T.StructType(rows.drop("_text").schema.fields + T._parse_datatype_string(added).fields))


def in_one_language(docs: DataFrame, model: LanguageModel, tell_from: int | None = LONG_ENOUGH) -> DataFrame:
    """`docs` without texts that have no language or hover between two; same columns.

    An ambiguous text of fewer than `tell_from` characters stays, since there is too little of it to tell;
    with None all of them stay. A model that has learnt no language only rejects null texts and those
    without a letter. Repeated rows are each kept or dropped alike.
    """
    if not model.languages:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    apart = {name: f"_given_{name}" for name in ("lang_pred", "score", "ambiguous") if name in docs.columns}
    given = docs.withColumnsRenamed(apart)
    found = identify(given, model, keep=tuple(given.columns))
    mixed = F.lit(False) if tell_from is None else F.col("ambiguous") & (F.length("text") >= tell_from)
    kept = found.where((F.col("lang_pred") != UNDETERMINED) & ~mixed).select(*given.columns)
    return kept.withColumnsRenamed({new: name for name, new in apart.items()})


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, never learnt from, that shows how good a model is."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, learnt from the labelled ones outside the held-out quarter."""
    docs = read_table(spark, tables, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs.withColumn("doc_id", F.col("doc_id").cast("long")), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
