"""BPE encoding and decoding with a deterministic automaton compiled from the merge list.

An automaton over tokens accepts exactly the token sequences that byte-pair
encoding produces. It starts with one state in which every byte may follow
every byte. Each merge (a, b) -> ab, in order of rank, adds a gadget: after `a`
the token `b` is no longer allowed, `ab` is allowed wherever `a` was, and what
follows `ab` is what follows `b`. A word's encoding is the only path through
the automaton whose labels spell the word, so it is found by table look-ups,
without applying merges; decoding joins the labels of the path.

See Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm.wordsplit import TextEncoder, split_words
from txnrisk.workspace import read_table

START = 0
REMEMBERED_ARCS = 1 << 20  # looked up before; forgotten when there are more
RESULT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, round_trip boolean"


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Automaton:
    """The compiled merges of one vocabulary.

    A token leads to the same state from everywhere, so the transitions are
    `state_of[token]` plus, per state, the tokens that may not follow it.
    """

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        alphabet = byte_alphabet()
        spell = lambda token: bytes(alphabet[c] for c in token)
        self.tokens = {spell(t): i for t, i in vocab.items()}
        self.labels = {i: spelt for spelt, i in self.tokens.items()}
        self.state_of: dict[int, int] = {self.tokens[bytes([b])]: START for b in range(256)}
        self._first: dict[int, tuple[int, int]] = {}  # merged token: its first part and the merge's rank
        self._barred: list[dict[int, int]] = [{}]  # per state: token barred after it, and since which rank
        self._copied: list[tuple[int, int]] = [(-1, -1)]  # per state: the state it was split from, and when
        users = [257]  # tokens that lead to each state; the start state also begins every word
        for rank, (left, right) in enumerate(merges):
            a, b, ab = vocab[left], vocab[right], vocab[left + right]
            if ab in self.state_of:
                raise ValueError(f"two merges make the token {left + right!r}")
            if a not in self.state_of or b not in self.state_of or not self._may_follow(self.state_of[a], b):
                continue  # an earlier merge always takes one of the two parts away
            before = self.state_of[a]
            if users[before] > 1 or a == b:  # others lead here too: split the state
                self._barred.append({})
                self._copied.append((before, rank))
                users[before] -= 1
                users.append(1)
                self.state_of[a] = len(users) - 1
            self._barred[self.state_of[a]][b] = rank
            self._first[ab] = (a, rank)
            self.state_of[ab] = before if a == b else self.state_of[b]
            users[self.state_of[ab]] += 1
        self._longest: dict[bytes, int] = {}
        for spelt, token in self.tokens.items():
            if token in self.state_of:
                self._longest[spelt[:2]] = max(self._longest.get(spelt[:2], 1), len(spelt))
        self._allowed: dict[tuple[int, int], bool] = {}

    def _barred_since(self, state: int, token: int) -> int | None:
        """The rank from which `token` was barred after `state`, looking through the states it was split from."""
        until = len(self.tokens)
        while state >= 0:
            since = self._barred[state].get(token)
            if since is not None and since < until:
                return since
            state, split = self._copied[state]
            until = min(until, split)
        return None

    def _may_follow(self, state: int, token: int) -> bool:
        """Whether the automaton has an arc `token` out of `state`.

        The arc of a merged token was added where its first part had an arc at that time.
        """
        until = len(self.tokens)
        while True:
            since = self._barred_since(state, token)
            if since is not None and since <= until:
                return False
            if token not in self._first:
                return True
            token, until = self._first[token]

    def path(self, word: bytes) -> list[int]:
        """The tokens of a word: the one path that spells it.

        Tries the longest token first and steps back from dead ends. A prefix has one
        encoding, so a position that led nowhere is never tried again.
        """
        ids: list[int] = []
        ends, dead, size = [0], set(), len(word)
        stop = min(size, self._longest.get(word[:2], 1))
        while ends[-1] < size:
            start = ends[-1]
            state = self.state_of[ids[-1]] if ids else START
            while stop > start:
                token = self.tokens.get(word[start:stop])
                if token in self.state_of and stop not in dead:
                    arc = (state, token)
                    if arc not in self._allowed:
                        if len(self._allowed) >= REMEMBERED_ARCS:
                            self._allowed.clear()
                        self._allowed[arc] = self._may_follow(state, token)
                    if self._allowed[arc]:
                        break
                stop -= 1
            if stop > start:
                ids.append(token)
                ends.append(stop)
                stop = min(size, stop + self._longest.get(word[stop : stop + 2], 1))
            else:
                dead.add(start)
                stop = ends.pop() - 1
                ids.pop()
        return ids

    def spell(self, ids: list[int]) -> bytes:
        """The bytes that a token sequence stands for: the labels of its arcs, joined."""
        return b"".join(map(self.labels.__getitem__, ids))


class Codec:
    """Encodes and decodes whole texts with one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in vocabulary["model"]["merges"]]
        self.automaton = Automaton(vocabulary["model"]["vocab"], merges)
        path, words = self.automaton.path, split_words
        self.encode = TextEncoder(
            lambda text: np.array([i for word in words(text) for i in path(word.encode())], "<u4").tobytes(), vocabulary
        ).encode
        for added in vocabulary.get("added_tokens") or []:
            self.automaton.labels[added["id"]] = added["content"].encode()

    def decode(self, ids: bytes) -> str:
        return self.automaton.spell(np.frombuffer(ids, "<u4").tolist()).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a vocabulary file, compiled once per Python worker."""
    return Codec(path)


def encode_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encodes every text of `docs` and decodes it again; one row per input row, in one narrow pass.

    Returns doc_id, the number of tokens, the SHA-256 of the ids (little-endian unsigned 32-bit)
    and of the decoded text, and whether the decoded text equals the original. A null text counts
    as empty: no tokens. Repeated rows give repeated results; other columns are ignored.
    `vocabulary` is the path of a tokenizer file that every executor can read.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(vocabulary)
        for batch in batches:
            out = []
            for text in batch.column(1):
                text = text.as_py() or ""
                ids = bpe.encode(text)
                decoded = bpe.decode(ids)
                sha = hashlib.sha256(decoded.encode()).hexdigest()
                out.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), sha, decoded == text))
            columns = [pa.array([row[i] for row in out], kind) for i, kind in enumerate(
                (pa.int64(), pa.string(), pa.string(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "round_trip"]
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(digest, RESULT)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return encode_decode(read_table(spark, tables, "documents"), default_vocabulary())
