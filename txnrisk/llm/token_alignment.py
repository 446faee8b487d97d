"""Aligns two tokenizers over a corpus: which of their tokens cover the same bytes.

A byte-level BPE vocabulary (A) and a SentencePiece one (B) cut each text differently. Where tokens
of both end at the same byte, the text falls into groups, and the two tokens that end there are linked.

Fragments of a text form a monoid: tokens up to the first common end (they complete what came before),
closed groups, and tokens after the last common end. Long texts are cut into ranges that different
tasks encode; their fragments are then joined as a tree. Texts are only cut at spaces where neither
vocabulary has a token that reaches across.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.bpe_automaton import byte_alphabet
from txnrisk.llm.tables import stored
from txnrisk.workspace import read_table

RANGE_CHARS = 1 << 16  # longer texts are cut into ranges of this size
JOINED_FRAGMENTS = 16  # neighbours joined at once
CHARS_AT_ONCE = 1 << 19  # shorter texts are aligned together until they are so long
WORDS_AT_ONCE = 2_000  # new words encoded as one text
KNOWN_WORDS = 100_000  # words kept per Python worker
KNOWN_CHARS = 40  # longer ones are encoded each time they are met

# A space that begins a word, and one that doesn't: no token of either vocabulary spans the first kind.
_WORD_SPACE = re.compile(r"(?<=[^ ]) (?=\S)")
_OTHER_SPACE = re.compile(r"^ | \s| $")

ALIGNED = "doc_id long, n_a long, n_b long, groups_sha256 string, links array<int>"
FRAGMENT = "row long, doc_id long, part int, a array<int>, b array<int>, a_ends array<int>, b_ends array<int>"


class Fragment(NamedTuple):
    """Token ids of a byte range, and how many of them lie before each common end."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray

    def groups(self) -> list[str]:
        """Each group as its ids: `a1,a2|b1`. What follows the last common end is no group yet."""
        a, b, groups = list(map(str, self.a.tolist())), list(map(str, self.b.tolist())), []
        from_a = from_b = 0
        for to_a, to_b in zip(self.a_ends.tolist(), self.b_ends.tolist()):
            groups.append(",".join(a[from_a:to_a]) + "|" + ",".join(b[from_b:to_b]))
            from_a, from_b = to_a, to_b
        return groups


def joined(fragments: list[Fragment]) -> Fragment:
    """The fragment of neighbouring ranges: an open end and the tokens that complete it become one group."""
    a_before = np.cumsum([0, *(len(f.a) for f in fragments)])
    b_before = np.cumsum([0, *(len(f.b) for f in fragments)])
    return Fragment(
        np.concatenate([f.a for f in fragments]),
        np.concatenate([f.b for f in fragments]),
        np.concatenate([f.a_ends + n for f, n in zip(fragments, a_before)]),
        np.concatenate([f.b_ends + n for f, n in zip(fragments, b_before)]),
    )


def cut_words(text: str) -> list[str]:
    """The text cut at every space that begins a word; joined by spaces they are the text."""
    return _WORD_SPACE.split(text) if _OTHER_SPACE.search(text) else text.split(" ")


class Aligner:
    """Aligns texts in one Python worker and remembers words."""

    def __init__(self, vocabulary_a: str, vocabulary_b: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.of_a = Tokenizer.from_file(vocabulary_a)
        self.of_a.encode_special_tokens = True  # their strings in a text are plain text
        self.of_b = SentencePieceProcessor(model_file=vocabulary_b)
        byte = byte_alphabet()
        added = self.of_a.get_added_tokens_decoder()
        self.a_bytes = [b""] * self.of_a.get_vocab_size()
        for token, i in self.of_a.get_vocab().items():
            self.a_bytes[i] = token.encode() if i in added else bytes(map(byte.__getitem__, token))
        self.b_bytes = [self._piece_bytes(i) for i in range(self.of_b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, v)), np.int64) for v in (self.a_bytes, self.b_bytes))
        self.a_spaced = np.array([t.startswith(b" ") for t in self.a_bytes])
        self.pairs = self._linkable()
        ids = np.arange(max(len(self.a_bytes), len(self.b_bytes))).astype("S")
        self.id_texts = np.stack([np.char.add(ids, after) for after in (b",", b"|", b";")], axis=1)
        self.known: dict[str, tuple | None] = {}

    def _piece_bytes(self, i: int) -> bytes:
        if self.of_b.is_byte(i):
            return bytes([int(self.of_b.id_to_piece(i)[3:5], 16)])
        if self.of_b.is_control(i) or self.of_b.is_unknown(i):
            return b""
        return self.of_b.id_to_piece(i).replace("▁", " ").encode()

    def _linkable(self) -> np.ndarray:
        """All id pairs that can be linked, sorted, as a * 2^32 + b: one token's bytes end with the other's."""
        pairs = set()
        for some, others, code in ((self.a_bytes, self.b_bytes, lambda x, y: x << 32 | y), (self.b_bytes, self.a_bytes, lambda x, y: y << 32 | x)):
            named: dict[bytes, list[int]] = {}
            for y, token in enumerate(others):
                named.setdefault(token, []).append(y)
            pairs.update(code(x, y) for x, token in enumerate(some) for at in range(len(token)) for y in named.get(token[at:], ()))
        return np.array(sorted(pairs), np.int64)

    def fragments(self, texts: list[str]) -> list[Fragment | None]:
        """The fragment of each text with a space before it; None where a tokenizer doesn't give back its bytes."""
        found = []
        encoded = self.of_a.encode_batch_fast([" " + text for text in texts], add_special_tokens=False)
        for text, a, b in zip(texts, encoded, self.of_b.encode(texts, num_threads=1)):
            a, whole = a.ids, (" " + text).encode()
            if b"".join([self.a_bytes[i] for i in a]) != whole or b"".join([self.b_bytes[i] for i in b]) != whole:
                found.append(None)
                continue
            a, b = np.array(a, np.int32), np.array(b, np.int32)
            ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
            _, in_a, in_b = np.intersect1d(*ends, assume_unique=True, return_indices=True)
            found.append(Fragment(a, b, in_a + 1, in_b + 1))
        return found

    def links(self, fragment: Fragment) -> np.ndarray:
        """The linked pairs of all groups, as places in `pairs`."""
        a, b = fragment.a[fragment.a_ends - 1], fragment.b[fragment.b_ends - 1]
        return np.searchsorted(self.pairs, a.astype(np.int64) << 32 | b).astype("<i4")

    def learn(self, words: set[str]) -> None:
        """Aligns the words that are not known yet, many as one text."""
        new = [word for word in words - self.known.keys() if len(word) <= KNOWN_CHARS]
        if len(self.known) + len(new) > KNOWN_WORDS:  # words in use stay
            self.known = {word: self.known[word] for word in words & self.known.keys()}
        for at in range(0, len(new), WORDS_AT_ONCE):
            some = new[at : at + WORDS_AT_ONCE]
            fragment = self.fragments([" ".join(some)])[0]
            cuts = None if fragment is None else self._word_cuts(fragment)
            if cuts is None or len(cuts) != len(some) + 1:  # a word that B doesn't give back, for instance
                self.known.update(zip(some, map(self._described, self.fragments(some))))
                continue
            groups, links = self._written_groups(fragment), self.links(fragment).tobytes()
            group_ends = np.flatnonzero(np.frombuffer(groups, np.uint8) == ord(";")) + 1
            at_cuts = [np.append(0, ends)[cuts] for ends in (group_ends, fragment.a_ends, fragment.b_ends)]
            texts = map(groups.__getitem__, map(slice, at_cuts[0].tolist(), at_cuts[0][1:].tolist()))
            linked = map(links.__getitem__, map(slice, (4 * cuts).tolist(), (4 * cuts[1:]).tolist()))
            sizes = (np.diff(ends).tolist() for ends in at_cuts[1:])
            self.known.update(zip(some, zip(texts, linked, *sizes)))

    def _written_groups(self, fragment: Fragment) -> bytes:
        """All groups as text, each with a semicolon after it, without a step per token in Python."""
        a, b, a_ends, b_ends = fragment
        after_a, after_b = np.zeros(len(a), np.int8), np.zeros(len(b), np.int8)
        after_a[a_ends - 1], after_b[b_ends - 1] = 1, 2
        tokens = np.empty(len(a) + len(b), self.id_texts.dtype)
        # Before a token of A stand B's of earlier groups, before one of B also A's of its own group.
        tokens[np.arange(len(a)) + np.repeat(np.append(0, b_ends[:-1]), np.diff(a_ends, prepend=0))] = self.id_texts[a, after_a]
        tokens[np.arange(len(b)) + np.repeat(a_ends, np.diff(b_ends, prepend=0))] = self.id_texts[b, after_b]
        return tokens.tobytes().translate(None, b"\0")

    def _word_cuts(self, fragment: Fragment) -> np.ndarray:
        """The groups at which words begin: those whose first token begins with a space."""
        first = fragment.a[np.append(0, fragment.a_ends[:-1])]
        return np.append(np.flatnonzero(self.a_spaced[first]), len(fragment.a_ends))

    def _described(self, fragment: Fragment | None) -> tuple | None:
        if fragment is None:
            return None
        groups = "".join(group + ";" for group in fragment.groups()).encode()
        return groups, self.links(fragment).tobytes(), len(fragment.a), len(fragment.b)

    def describe(self, texts: list[str]) -> Iterator[tuple | None]:
        """Groups (each with a semicolon after it), links and token counts of each text; None if it has no tokens."""
        cut = [cut_words(text) if text else [] for text in texts]
        self.learn(set().union(*cut))
        for words in cut:
            found = [self.known[w] if len(w) <= KNOWN_CHARS else self._described(self.fragments([w])[0]) for w in words]
            if not found or None in found:
                yield None
            else:
                groups, links, n_a, n_b = zip(*found)
                yield b"".join(groups), b"".join(links), sum(n_a), sum(n_b)


@functools.lru_cache(maxsize=1)
def aligner(vocabulary_a: str, vocabulary_b: str) -> Aligner:
    """The aligner of two vocabulary files, loaded once per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Aligner(vocabulary_a, vocabulary_b)


def _aligned_rows(ids: pa.Array, described: list[tuple | None]) -> pa.RecordBatch:
    links = [b"" if d is None else d[1] for d in described]
    ends = np.append(0, np.cumsum([len(x) // 4 for x in links]))
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(links))])
    return pa.RecordBatch.from_arrays([
        ids,
        pa.array([d[2] if d else 0 for d in described], pa.int64()),
        pa.array([d[3] if d else 0 for d in described], pa.int64()),
        pa.array([hashlib.sha256(d[0][:-1]).hexdigest() if d else "" for d in described]),
        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values),
    ], ["doc_id", "n_a", "n_b", "groups_sha256", "links"])


def _align_short(docs: DataFrame, vocabularies: tuple[str, str]) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = aligner(*vocabularies)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy())
            for rows in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(sizes // CHARS_AT_ONCE)) + 1):
                if len(rows):
                    part = batch.slice(rows[0], len(rows))
                    yield _aligned_rows(part.column(0), list(of.describe([t or "" for t in part.column(1).to_pylist()])))

    return docs.mapInArrow(align, ALIGNED)


def _align_long(docs: DataFrame, vocabularies: tuple[str, str]) -> DataFrame:
    """Aligns texts range by range on different tasks and joins the fragments of each text as a tree."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                start = part = 0
                while start <= len(text):
                    space = _WORD_SPACE.search(text, start + RANGE_CHARS)
                    end = space.start() if space else len(text)
                    yield pa.RecordBatch.from_pylist(
                        [{"row": row, "doc_id": doc_id, "part": part, "text": text[start:end]}], cut_schema)
                    start, part = end + 1, part + 1

    cut_schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int32()), ("text", pa.string())])
    kinds = [pa.int64(), pa.int64(), pa.int32(), *[pa.list_(pa.int32())] * 4]
    schema = pa.schema(list(zip(["row", "doc_id", "part", *Fragment._fields], kinds)))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fragment = aligner(*vocabularies).fragments([row.pop("text")])[0]
                yield pa.RecordBatch.from_pylist([row | (fragment._asdict() if fragment else {})], schema)

    def join(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        row = parts.slice(0, 1).select(["row", "doc_id"]).to_pylist()[0] | {"part": parts["part"][0].as_py() // JOINED_FRAGMENTS}
        if not parts["a"].null_count:  # else the text has no tokens
            columns = [parts[name].to_pylist() for name in Fragment._fields]
            row |= joined([Fragment(*(np.array(ids, np.int32) for ids in f)) for f in zip(*columns)])._asdict()
        return pa.Table.from_pylist([row], schema)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = aligner(*vocabularies)
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                ids = [row.column(name)[0].as_py() for name in Fragment._fields]
                fragment = None if ids[0] is None else Fragment(*(np.array(i, np.int32) for i in ids))
                yield _aligned_rows(row.column("doc_id"), [of._described(fragment)])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    ranges = stored(numbered.mapInArrow(cut, "row long, doc_id long, part int, text string"), "text-ranges")
    fragments = stored(ranges.repartition("row", "part").mapInArrow(align, FRAGMENT), "fragments")
    last = fragments.agg(F.max("part")).first()[0] or 0
    while last:
        fragments = fragments.groupBy("row", F.expr(f"part div {JOINED_FRAGMENTS}")).applyInArrow(join, FRAGMENT)
        last //= JOINED_FRAGMENTS
    return fragments.mapInArrow(describe, ALIGNED)


def align_tokenizers(docs: DataFrame, vocabulary_a: str, vocabulary_b: str) -> DataFrame:
    """How two tokenizers cut each text of `docs`, and how usual its links are in the whole corpus.

    Returns doc_id; n_a and n_b, the numbers of tokens; n_groups; n_links; n_best, how many links
    are their B token's most frequent, ties included; count_sum, the corpus-wide counts of all links
    added up; groups_sha256, of the groups written as `a1,a2|b1;a3|b2,b3`.

    A text that is null or empty, or that a tokenizer doesn't give back byte for byte, has no tokens:
    zeros and an empty digest. Repeated rows count each time; other columns are ignored.

    Linked tokens end with the same bytes, so there are fewer different links than the vocabularies have
    bytes. Only their counts, a number for each, go through the driver.
    """
    vocabularies = vocabulary_a, vocabulary_b
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    long = F.coalesce(F.length("text") > RANGE_CHARS, F.lit(False))
    aligned = stored(_align_short(docs.where(~long), vocabularies).union(_align_long(docs.where(long), vocabularies)), "aligned")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(total))
            found[: len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["link", "n"])

    totals = aligned.select("links").mapInArrow(count, "link int, n long").groupBy("link").agg(F.sum("n").alias("n")).toArrow()
    link, n = totals["link"].to_numpy(), totals["n"].to_numpy()
    pairs = aligner(*vocabularies).pairs
    counts = np.zeros(len(pairs), np.int64)
    counts[link] = n
    highest = np.zeros(int((pairs & 0xFFFFFFFF).max()) + 1, np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, counts)
    best = counts == highest[pairs & 0xFFFFFFFF]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(4)
            links, ends = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            sums = [np.append(0, np.cumsum(of[links]))[ends] for of in (best, counts)]
            n_links = pa.array(np.diff(ends).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], n_links, n_links, *(pa.array(np.diff(s).astype(np.int64)) for s in sums), batch.column(3)],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )

    return aligned.mapInArrow(weigh, "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                     "n_best long, count_sum long, groups_sha256 string")


def tokenizer_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """Aligns a byte-level BPE and a SentencePiece vocabulary over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    vocabularies = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(read_table(spark, tables, "documents"), *vocabularies)
