"""Language identification, language-model scores and nearest neighbours."""

import math
import random
from collections import Counter

import numpy as np

from tests.llm.odd_rows import no_documents, odd_documents
from txnrisk.llm import language, language_model, neighbours


def test_languages_of_held_out_documents(spark, sf_mid):
    found = language.document_languages(spark, sf_mid).where("held_out")
    truth = spark.read.parquet(f"{sf_mid}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    right = found.join(truth, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right >= 0.98


def test_languages_of_odd_rows(spark):
    words = {"aa": "kala pano miru", "bb": "xeth wozz qirx", "cc": "ümlö ßäz grüü"}
    rows = [(k, " ".join(random.Random(i).choices(w.split(), k=20))) for i in range(30) for k, w in words.items()]
    model = language.train(spark.createDataFrame([*rows, (None, "x"), ("aa", None)], "lang string, text string"))
    assert [model.predict(w)[0] for w in words.values()] == list(words)
    assert model.predict(None) == model.predict("12 !?") == (language.UNDETERMINED, 0.0)
    found = language.identify(odd_documents(spark), model, keep=("doc_id", "lang_pred", "score"))
    assert found.columns == ["doc_id", "lang_pred", "score", "ambiguous"]
    assert found.count() == odd_documents(spark).count() and found.where("score not between 0 and 1").count() == 0
    untaught = language.train(no_documents(spark))
    assert {r["lang_pred"] for r in language.identify(odd_documents(spark), untaught).collect()} == {language.UNDETERMINED}


def test_copies_do_not_crowd_out_a_language(spark):
    few = [("aa", f"lorem ipsum dolor sit amet {word}") for word in ("uno", "duo", "tres", "quattuor", "quinque", "sex")] * 2_000
    many = [("bb", f"the quick brown fox jumps over {i} dogs") for i in range(40)]
    model = language.train(spark.createDataFrame(few + many, "lang string, text string"), per_language=20)
    assert model.predict("lorem ipsum dolor")[0] == "aa" and model.predict("the brown fox")[0] == "bb"


def test_codewords_differ():
    for n in (2, 4, 7, 8, 60):
        codes = language.codewords(n)
        assert len({tuple(c) for c in codes.tolist()}) == n


def test_scores_against_plain_counts(spark):
    draw = random.Random(5)
    docs = [(i, " ".join(draw.choices("a B c d the of xÄ".split(), k=draw.randint(0, 30))), ("kept", "deleted", "new")[i % 3])
            for i in range(60)] + [(60, None, "new"), (61, "", "kept"), (None, "a b", "new")]
    scores, trained = language_model.score_texts(spark.createDataFrame(docs, "doc_id long, text string, part string"))
    words = lambda text: [*"".join(c.lower() if c.isascii() else c for c in text or "").split(), "\n"]
    counts = Counter(w for _, text, part in docs if part != "new" for w in words(text))
    assert trained == sum(counts.values())
    found = {r["doc_id"]: r for r in scores.collect()}
    for doc_id, text, _ in docs:
        base = sum(math.log10((counts[w] + 0.5) / (trained + 0.5 * (len(counts) + 1))) for w in words(text))
        row = found[doc_id]
        assert (row["n_tokens"], row["n_known"]) == (len(words(text)), sum(counts[w] > 0 for w in words(text)))
        assert math.isclose(row["base_score"], base, rel_tol=1e-9) and row["score"] < 0


def test_probabilities_of_what_may_follow_add_up_to_one(spark):
    """Scores of one-word texts differ by that word and the end after it; over all known words and one other they are a distribution."""
    words = ["a", "b", "c"]
    docs = [(i, " ".join(random.Random(i).choices(words, k=9)), "deleted" if i % 4 == 0 else "kept") for i in range(40)]
    docs += [(100 + i, w, "new") for i, w in enumerate([*words, "other", None])]
    scores, _ = language_model.score_texts(spark.createDataFrame(docs, "doc_id long, text string, part string"))
    total = sum(10 ** r["score"] for r in scores.where("doc_id >= 100").collect())
    assert 0 < total <= 1


def test_scores_of_no_documents(spark):
    scores, trained = language_model.score_texts(no_documents(spark).selectExpr("doc_id", "text", "'kept' part"))
    assert scores.count() == 0 and trained == 0


def test_neighbours_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 64)
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((400, 24)).astype(np.float32)
    vectors[100:160] = vectors[7]  # a group of copies: ties go to the smaller id
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 24, 0), (902, [float("nan")] * 24, 0), (903, [None] * 24, 0), (904, [], 0),
           (905, [1.0, 2.0], 0), (None, rows[0][1], 0), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    found = neighbours.search(table, table.where("vec_id % 20 = 0 or vec_id = 905")).collect()
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for q in range(0, 400, 20):
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-round(exact[q, i], 9), i))[:20]
        assert [r for r, _, _ in own] == list(range(1, 21))
        assert all(math.isclose(s, exact[q, i], rel_tol=1e-9, abs_tol=1e-9) for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(best))
    assert hits >= 0.97 * 20 * 20
    assert not [r for r in found if r["query_id"] == 905]  # nothing else has its dimension
    assert neighbours.search(table.limit(0), table.limit(0)).count() == 0
