"""Splits text the way byte-level BPE vocabularies expect, and caches encoded words.

Byte-level BPE never merges across words, so a text's ids are the ids of its
words one after another. Words repeat a lot, which makes a per-word cache many
times faster than encoding whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# The split pattern of byte-level BPE vocabularies: contractions, letters, numbers, the rest,
# each with at most one space before it, and runs of white space.
_WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

CACHED_WORDS = 500_000  # words kept per Python worker
LEARNT_WORDS = 1_000_000  # the same where texts are encoded together, which takes some 30 bytes a word
PIECES_AT_ONCE = 2_000  # new words encoded as one text
CACHED_CHARS = 40  # longer words are encoded each time

_SPACE = "Ġ"  # how byte-level vocabularies write a space
_MARKS = ".,;:!?"


def split_words(text: str) -> list[str]:
    """The words of a text, spaces included; joined they are the text."""
    return _WORD.findall(text)


class _SpaceRun(Exception):
    """A space is followed by more white space, so the text can't be cut at its spaces."""


class TextEncoder:
    """Encodes whole texts to ids, little-endian unsigned 32-bit, given how to encode a short text.

    Between two visible characters a single space always starts a new word, so a text can be
    cut there and each piece looked up. Texts with longer runs of spaces are encoded at once.
    Special tokens spelt out in a text get their own ids.
    """

    def __init__(self, encode: Callable[[str], bytes], vocabulary: dict):
        self.encode_plain = encode
        added = {t["content"]: t["id"].to_bytes(4, "little") for t in vocabulary.get("added_tokens") or []}
        self.special_ids = added
        longest_first = sorted(added, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None
        tokens = vocabulary["model"]["vocab"]
        self.spaced = np.zeros(max([*tokens.values(), *(t["id"] for t in vocabulary.get("added_tokens") or [])]) + 1, bool)
        self.spaced[[i for token, i in tokens.items() if token.startswith(_SPACE)]] = True
        self.pieces = _Pieces(encode)
        self.learnt = _Learnt()

    def encode(self, text: str) -> bytes:
        if self.special is None or not self.special.search(text):
            return self._encode_part(text)
        parts = self.special.split(text)
        return b"".join(self.special_ids.get(part) or self._encode_part(part) for part in parts)

    def encode_all(self, texts: list[str], encode_many: Callable[[list[str]], list[bytes]]) -> list[bytes]:
        """Encodes texts together: each distinct piece is looked up once, and new ones go through one call."""
        split = pc.split_pattern(pa.array(texts, pa.string()), " ")
        bounds, words = split.offsets.to_numpy(), split.flatten().dictionary_encode()
        pieces, codes = words.dictionary, words.indices.to_numpy().copy()
        first = pc.utf8_slice_codeunits(pieces, 0, 1)
        spaces = pc.or_(pc.equal(first, ""), pc.utf8_is_space(first)).to_numpy(zero_copy_only=False)
        ids, sizes = self._piece_ids(pieces, spaces, encode_many)
        # What stands before a text's first space has no space in front, so it is encoded on its own.
        codes[bounds[:-1]] = np.arange(len(pieces), len(pieces) + len(texts))
        heads = encode_many([text.split(" ", 1)[0] for text in texts])
        ids = np.append(ids, np.frombuffer(b"".join(heads), "<u4"))
        sizes = np.append(sizes, np.fromiter(map(len, heads), np.int64, len(heads)) // 4)
        spaces = np.append(spaces, np.zeros(len(texts), bool))

        joined = _runs(ids, (np.cumsum(sizes) - sizes)[codes], sizes[codes]).tobytes()
        cuts = (4 * np.append(0, np.cumsum(sizes[codes]))[bounds]).tolist()
        whole = np.logical_or.reduceat(spaces[codes], bounds[:-1]).tolist() if texts else []
        special = self.special.search if self.special else lambda text: None
        return [
            self.encode(text) if uncut or special(text) else joined[start:end]
            for text, uncut, start, end in zip(texts, whole, cuts, cuts[1:])
        ]

    def _piece_ids(self, pieces: pa.Array, spaces: np.ndarray, encode_many: Callable) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces one after another, and how many each has; none for those in `spaces`."""
        # A mark after a letter is a word of its own, so "word," is "word" and ",".
        mark = pc.index_in(pc.utf8_slice_codeunits(pieces, -1), value_set=pa.array(list(_MARKS)))
        marked = pc.and_(pc.is_valid(mark), pc.utf8_is_alpha(pc.utf8_slice_codeunits(pieces, -2, -1)))
        stems = pc.if_else(marked, pc.utf8_rtrim(pieces, characters=_MARKS), pieces)
        stems = pc.if_else(pa.array(spaces), pa.scalar(None, pa.string()), stems).dictionary_encode()
        ids, starts, sizes = self.learnt.look_up(stems.dictionary, lambda new: self._encode_joined(new, encode_many))
        at = pc.fill_null(stems.indices, len(starts)).to_numpy()
        starts, sizes = np.append(starts, 0)[at], np.append(sizes, 0)[at]
        marked = marked.to_numpy(zero_copy_only=False) & ~spaces
        both = sizes + marked
        found = _runs(ids, starts, both)  # one id too many where a mark follows
        marks = np.frombuffer(b"".join(encode_many(list(_MARKS))), "<u4")
        found[np.cumsum(both)[marked] - 1] = marks[pc.fill_null(mark, 0).to_numpy()[marked]]
        return found, both

    def _encode_joined(self, pieces: list[str], encode_many: Callable[[list[str]], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces with a space before each, and how many each has, from one text of all.

        A piece begins at a token that begins with a space.
        """
        (joined,) = encode_many([" " + " ".join(pieces)])
        ids = np.frombuffer(joined, "<u4")
        starts = np.flatnonzero(self.spaced[ids])
        if len(starts) == len(pieces):
            return ids, np.diff(starts, append=len(ids))
        single = encode_many([" " + piece for piece in pieces])
        return np.frombuffer(b"".join(single), "<u4"), np.array([len(i) // 4 for i in single], np.int64)

    def _encode_part(self, text: str) -> bytes:
        return self._join(text, text.split(" "))

    def _join(self, text: str, parts: list[str]) -> bytes:
        first, *rest = parts
        try:
            return (self.encode_plain(first) if first else b"") + b"".join(map(self.pieces.__getitem__, rest))
        except _SpaceRun:
            return self.encode_plain(text)


def _runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs of `values` one after another; what lies behind the last value reads as that value."""
    ends = np.cumsum(sizes)
    at = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
    return values.take(at, mode="clip") if len(values) else np.zeros(len(at), "<u4")


class _Learnt:
    """Words and their ids in a few arrays. When there are too many, short ones met in most groups of texts stay."""

    def __init__(self):
        self.words, self.met = pa.array([], pa.string()), np.zeros(0, np.int32)
        self.ids, self.sizes = np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def look_up(self, words: pa.Array, encode: Callable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and where in it those of each of the distinct `words` start and how many they are."""
        at = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy().copy()
        missing = np.flatnonzero(at < 0)
        self.met[at[at >= 0]] += 1
        new = words.take(pa.array(missing))
        parts = [encode(new.slice(i, PIECES_AT_ONCE).to_pylist()) for i in range(0, len(new), PIECES_AT_ONCE)]
        at[missing] = np.arange(len(self.words), len(self.words) + len(new))
        self.words, self.met = pa.concat_arrays([self.words, new]), np.append(self.met, np.ones(len(new), np.int32))
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in parts)])
        self.sizes = np.concatenate([self.sizes, *(sizes for _, sizes in parts)])
        ids, starts, sizes = self.ids, np.cumsum(self.sizes) - self.sizes, self.sizes
        if len(self.words) > LEARNT_WORDS or self.words.nbytes > LEARNT_WORDS * CACHED_CHARS:
            self._forget(starts)
        return ids, starts[at], sizes[at]

    def _forget(self, starts: np.ndarray) -> None:
        short = np.flatnonzero(pc.utf8_length(self.words).to_numpy() <= CACHED_CHARS)
        kept = np.sort(short[np.argsort(-self.met[short], kind="stable")[: LEARNT_WORDS // 2]])
        self.ids, self.sizes = _runs(self.ids, starts[kept], self.sizes[kept]), self.sizes[kept]
        self.words, self.met = self.words.take(pa.array(kept)), self.met[kept] // 2


class _Pieces(dict):
    """Ids of what stands between two spaces, the space before it included."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace():
            raise _SpaceRun
        ids = self.encode(" " + piece)
        if len(piece) <= CACHED_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[piece] = ids
        return ids
