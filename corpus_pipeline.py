"""Prepares a text corpus for training: from raw documents to token ids, stage by stage.

Each stage takes `(spark, docs, tables)` and returns the documents it keeps, with the same columns; the
last returns what the tokenizer made of them. `tables` is the folder that holds the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import bpe_automaton, language, line_runs, simhash, templates
from txnrisk.llm.tables import stored
from txnrisk.workspace import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents without a recognisable language, learnt from the labelled ones.

    Without any label, only null texts and texts without a letter go. A null `lang` teaches nothing.
    """
    return language.in_one_language(docs, language.train(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Deletes later copies of repeated runs of lines, and documents of which nothing is left.

    A null text stays null.
    """
    cleaned = line_runs.without_repeated_lines(docs.withColumnsRenamed({"removed_lines": "_given_removed_lines"}))
    emptied = (F.col("removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    kept = cleaned.where(F.coalesce(~emptied, F.lit(True))).withColumn("n_chars", F.length("text").cast("long"))
    return kept.drop("removed_lines").withColumnsRenamed({"_given_removed_lines": "removed_lines"}).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the first document of every near-duplicate group; documents without an id all stay."""
    return simhash.keep_one_of_each_group(docs).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that hold a question of the benchmark, also with other numbers or names.

    Documents without an id all stay.
    """
    leaks = templates.contaminated(docs, read_table(spark, tables, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token counts and digests of what is left, each text checked to decode to itself."""
    return bpe_automaton.encode_decode(docs, bpe_automaton.default_vocabulary())


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", to_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table, each one's result written before the next reads it."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
