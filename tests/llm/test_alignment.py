"""Tokenizer alignment against whole texts encoded by both libraries and compared token by token."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.odd_rows import no_documents, odd_documents
from txnrisk.llm import token_alignment
from txnrisk.llm.token_alignment import Aligner, Fragment, align_tokenizers, joined


def vocabularies():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def aligner():
    return Aligner(*vocabularies())


def groups_of(aligner, text):
    """Both tokenizers' groups of a whole text by running through its bytes."""
    if not text:
        return []
    a = [(i, aligner.a_bytes[i]) for i in aligner.of_a.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, aligner.b_bytes[i]) for i in aligner.of_b.encode(text)]
    if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
        return []
    groups, end_a, end_b = [([], [])], 0, 0
    while a or b:
        if end_a <= end_b and a:
            i, token = a.pop(0)
            end_a += len(token)
            groups[-1][0].append(i)
        else:
            i, token = b.pop(0)
            end_b += len(token)
            groups[-1][1].append(i)
        if end_a == end_b:
            groups.append(([], []))
    return groups[:-1]


def expected_rows(aligner, rows):
    groups = [groups_of(aligner, row["text"]) for row in rows]
    count = Counter((a[-1], b[-1]) for found in groups for a, b in found)
    highest = defaultdict(int)
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    for row, found in zip(rows, groups):
        ids = lambda numbers: ",".join(map(str, numbers))
        written = ";".join(f"{ids(a)}|{ids(b)}" for a, b in found)
        ns = [(count[a[-1], b[-1]], highest[b[-1]]) for a, b in found]
        yield (row["doc_id"], sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found),
               sum(n == top for n, top in ns), sum(n for n, _ in ns), found and hashlib.sha256(written.encode()).hexdigest() or "")


@pytest.mark.parametrize("range_chars,known", [(1 << 16, 300_000), (40, 5)])
def test_alignment_equals_whole_texts_compared_token_by_token(spark, aligner, monkeypatch, range_chars, known):
    monkeypatch.setattr(token_alignment, "RANGE_CHARS", range_chars)  # many texts are cut and joined again
    monkeypatch.setattr(token_alignment, "JOINED_FRAGMENTS", 3)
    draw = random.Random(4)
    words = ["the", "Straße", "x\ny", "naïve,", "\t", "", "<s>", "<|endoftext|>", "<0x41>", "東京", "don't", "😀", "12,345", "a b", "s\x1c"]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(60)] + ["a▁b c", "▁", " ", "  x", "x ", "\n"]
    odd = odd_documents(spark)
    made_up = spark.createDataFrame([(100 + i, text, None, None, None, None) for i, text in enumerate(texts)], odd.schema)
    docs = odd.union(made_up)
    found = sorted(map(tuple, align_tokenizers(docs.repartition(4), *vocabularies()).collect()), key=repr)
    assert found == sorted(expected_rows(aligner, docs.collect()), key=repr)
    assert align_tokenizers(no_documents(spark), *vocabularies()).count() == 0


def test_words_aligned_together_equal_words_aligned_alone(aligner):
    words = {"plain", "x▁y", "<|endoftext|>", "'s", "éé", "(a)", "1\n2"} | {f"w{i}" for i in range(50)}
    aligner.known = {}
    aligner.learn(words)
    assert aligner.known == {word: aligner._described(aligner.fragments([word])[0]) for word in words}


def test_many_new_words_take_little_memory():
    class Table:
        def mapInArrow(self, function, schema):
            return function

    align = token_alignment._align_short(Table(), tuple(vocabularies()))
    texts = [" ".join(f"word{i}" for i in range(start, start + 500)) for start in range(0, 150_000, 500)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    token_alignment.aligner(*vocabularies())  # its vocabularies don't count
    tracemalloc.start()
    try:
        assert sum(found.num_rows for found in align(iter([batch]))) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 42 << 20
    finally:
        tracemalloc.stop()


def test_fragments_join_in_any_grouping(aligner):
    """Ranges that end inside tokens leave open ends, which their neighbours complete."""
    whole = aligner.fragments(["Unbelievably straightforward tokenisation, naïvely reassembled 東京"])[0]
    a_at, b_at = np.cumsum(aligner.a_sizes[whole.a]), np.cumsum(aligner.b_sizes[whole.b])
    common = a_at[whole.a_ends - 1]
    draw = random.Random(6)
    for _ in range(50):
        cuts = [0, *sorted(draw.sample(range(1, int(a_at[-1])), 5)), int(a_at[-1])]
        parts = []
        for start, end in zip(cuts, cuts[1:]):  # the tokens that end within the range
            inside = lambda at: (at > start) & (at <= end)
            shared = common[inside(common)]
            a, b = a_at[inside(a_at)], b_at[inside(b_at)]
            parts.append(Fragment(whole.a[inside(a_at)], whole.b[inside(b_at)],
                                  np.searchsorted(a, shared) + 1, np.searchsorted(b, shared) + 1))
        at = draw.randint(1, 5)
        for fragment in (joined(parts), joined([joined(parts[:at]), joined(parts[at:])])):
            assert fragment.groups() == whole.groups()
