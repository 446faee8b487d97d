"""The corpus pipeline, stage by stage and as a whole, on small invented corpora."""

import os
import random

import pytest

import corpus_pipeline
from tests.llm.odd_rows import no_documents, odd_documents

SYLLABLES = {"en": "the ing er st and ly wh".split(), "de": "sch ung keit ver ü ein ich".split()}
QUESTION = "Mara buys 12 green lanterns for 30 coins and gives 4 of them to her brother before the festival begins tonight"


def sentence(lang, seed, words=40):
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Invented documents: clean ones, an exact copy, one with a benchmark question, and odd ones; own columns too."""
    rows = [(i, sentence(lang, i), lang, 0.5, "mine", 7, 0) for i, lang in enumerate(["en", "de"] * 20)]
    rows += [(100, rows[0][1], "en", 0.5, "mine", 7, 0), (101, f"{sentence('en', 99)} {QUESTION} {sentence('en', 98)}", "en", 0.5, "mine", 7, 0)]
    rows += [(102, None, None, None, None, None, None), (103, "", "en", None, None, None, None), (104, "12 34", "en", None, None, None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string, removed_lines int, n_chars long")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def test_whole_run_keeps_clean_documents_only(spark, tables):
    kept = [row["doc_id"] for row in corpus_pipeline.run(spark, tables).collect()]
    assert sorted(kept) == list(range(40))


def test_unlabelled_documents_pass_the_first_stage(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).selectExpr("doc_id", "text", "cast(null as string) lang")
    kept = corpus_pipeline.keep_known_languages(spark, docs, tables)
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(40), 100, 101]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_columns_and_bear_odd_rows(spark, tables, stage):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    given = {r["doc_id"]: r for r in docs.collect()}
    found = stage(spark, docs, tables)
    assert found.columns == docs.columns
    for row in found.collect():
        assert row[2:6] == given[row["doc_id"]][2:6]  # the user's own columns, whatever their names
    odd = odd_documents(spark)
    assert stage(spark, odd, tables).columns == odd.columns and stage(spark, odd, tables).count() <= odd.count()
    assert stage(spark, no_documents(spark), tables).count() == 0
