"""Finds benchmark questions in documents, also with other numbers, names or units.

Words are canonicalised: numbers, names and units become typed placeholders (slots), the rest is
lower-cased. Windows of the resulting template are matched between benchmark items and
documents by a hash join. There are two templates of every text. The word template keeps names as words and
gives every number a slot of its own. The slot template also makes names slots, and the words of one
name or number share a slot, so that "John Smith" may become "Eve" and "12" "forty two". Windows with few plain words, as in a row of numbers, would match by
chance: they match as they are, or together with the nearest window that has enough plain
words. A match counts if its slots are consistent: wherever the item repeats a value, the
document repeats its replacement, and different names have different ones. Different numbers
or units may get the same replacement, as happens by chance where there are few to choose from.
A document is contaminated by an item if it holds enough of the item's windows in place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.tables import stored
from txnrisk.workspace import read_table

WINDOW = 8  # words; shorter items are one window as long as they are
MIN_LITERALS = 4  # words that must not be slots in a window that matches alone with other values
MIN_SHARE = 0.5  # of an item's windows found in place
FILTER_BITS = 22  # documents first look windows up in a bitmap of this many bits, whatever the benchmark's size
CACHED_WORDS = 500_000

NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
VALUE = "#"  # marks numbers and units among the words to compare slots by
# Number words read as numbers.
_ONES = "one two three four five six seven eight nine".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
NUMBER_WORDS = frozenset(
    "zero ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen hundred thousand million billion".split()
    + _ONES + _TENS + [ten + one for ten in _TENS for one in _ONES]  # twenty-one without its hyphen
)
# Units of measure and currencies that a question may swap.
UNITS = frozenset(
    "mm cm m km ft inch inches foot feet yard yards mile miles mg g kg lb lbs oz gram grams kilogram kilograms ounce ounces pound pounds ton tons "
    "ml l litre litres liter liters gallon gallons s sec min mins h hr hrs second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros mph kmh watt watts volt volts degree degrees percent".split()
)
# Words whose capital letter only marks the start of a sentence.
SENTENCE_WORDS = frozenset(
    "a an and are as at be but by can did do does each every find for from given had has have he her his how i if in is it its let "
    "many much no not of on or she so that the their then there these they this to was we were what when where which who why will with you your".split()
)
_JOINED = re.compile(r"(\d+)([^\W\d_]+)")
_ODD = np.uint64(0x9E3779B97F4A7C15)
HIT_SCHEMA = "id long, merged int, template long, place int, windows int, slots array<string>"
OTHER, DIGITS, SPELT, NAMED = range(4)  # what decides whether neighbouring words share a slot


def parts(word: str) -> tuple[str, ...]:
    """A word without punctuation; a number and what is joined to it, as in 60km or 5-year-old, apart."""
    bare = word if word.isalnum() else "".join(filter(str.isalnum, word))
    joined = _JOINED.fullmatch(bare)
    return joined.groups() if joined else (bare,) if bare else ()


def canonical(bare: str) -> tuple[str, str, str]:
    """A word in lower case, its template and its template with names as slots."""
    lower = bare.lower()
    if bare.isdecimal() or lower in NUMBER_WORDS:
        return lower, NUMBER, NUMBER
    if lower in UNITS:
        return lower, UNIT, UNIT
    named = bare[:1].isupper() and lower not in SENTENCE_WORDS
    return lower, lower, NAME if named else lower


def _finished(mixed: np.ndarray) -> np.ndarray:
    mixed = mixed * _ODD
    return mixed ^ (mixed >> np.uint64(32))


class Templates:
    """Turns texts into hashed template windows; remembers the words it has met."""

    def __init__(self):
        self._forget()

    def _forget(self) -> None:
        self.ids: dict[str, int] = {}  # of a word's two parts, the second in the upper half; -1 for none
        self.bare: list[str] = []
        self.hashes = np.zeros((3, 1 << 12), np.uint64)  # without and with names as slots, and as it is
        self.kind = np.zeros(1 << 12, np.uint8)
        self.literal = np.zeros((2, 1 << 12), bool)

    def _learn(self, words: set[str]) -> None:
        if len(self.bare) + len(words) > CACHED_WORDS:
            self._forget()
        for word in words.difference(self.ids):
            first, second = [*map(self._add, parts(word)), -1, -1][:2]
            self.ids[word] = second << 32 | first & 0xFFFFFFFF

    def _add(self, part: str) -> int:
        import xxhash

        bare, *forms = canonical(part)
        at = len(self.bare)
        self.bare.append(VALUE + bare if forms[0] in (NUMBER, UNIT) else bare)
        if at == self.hashes.shape[1]:
            self.hashes = np.hstack([self.hashes, np.zeros_like(self.hashes)])
            self.literal = np.hstack([self.literal, np.zeros_like(self.literal)])
            self.kind = np.hstack([self.kind, np.zeros_like(self.kind)])
        for k, form in enumerate(forms):
            self.hashes[k, at] = xxhash.xxh64_intdigest(form)
            self.literal[k, at] = form[0] != "<"
        self.hashes[2, at] = xxhash.xxh64_intdigest(bare)
        self.kind[at] = {NUMBER: DIGITS if bare.isdecimal() else SPELT, NAME: NAMED}.get(forms[1], OTHER)
        return at

    def words(self, text: str) -> np.ndarray:
        """Ids of the parts of all words of a text, punctuation alone left out."""
        split = text.split()
        try:
            ids = np.fromiter(map(self.ids.__getitem__, split), "<i8", len(split))
        except KeyError:
            self._learn(set(split))
            ids = np.fromiter(map(self.ids.__getitem__, split), "<i8", len(split))
        halves = ids.view("<i4")
        return halves[halves >= 0]

    def starts(self, ids: np.ndarray, merged: int) -> np.ndarray:
        """Where the words of a template start: everywhere, or with the words of a name or number merged.

        Number words go on a number, as in 3 million or forty two; digits begin a new one.
        """
        if not merged or not len(ids):
            return np.arange(len(ids))
        kind = self.kind[ids]
        before, own = kind[:-1], kind[1:]
        goes_on = (own == SPELT) & ((before == SPELT) | (before == DIGITS)) | (own == NAMED) & (before == NAMED)
        return np.flatnonzero(np.append(True, ~goes_on))

    def windows(self, ids: np.ndarray, size: int, merged: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of windows of one template and their hashes, in the word template also as they are where values make up most.

        A window with few plain words is hashed together with the nearest one before it and
        after it that has enough. Every place comes at least once if any window has enough.
        """
        count = len(ids) - size + 1
        if count < 1:
            return
        mixed, plain = self._mixed(merged, ids, size), np.cumsum(np.append(0, self.literal[merged][ids]))
        enough = plain[size:] - plain[:count] >= min(MIN_LITERALS, size)
        places, sparse = np.flatnonzero(enough), np.flatnonzero(~enough)
        yield places, mixed[places]
        if not len(sparse):
            return
        if not merged:
            yield sparse, self._mixed(2, ids, size)[sparse]
        after = np.searchsorted(places, sparse)
        for near, there in ((after - 1, after > 0), (after, after < len(places))):
            own, other = sparse[there], places[near[there]]
            both = (mixed[own] * _ODD + mixed[other]) * _ODD + (own - other).astype(np.uint64)
            yield own, _finished(both)

    def _mixed(self, k: int, ids: np.ndarray, size: int) -> np.ndarray:
        """Hashes of all windows by one form of the words."""
        mixed, length = self.hashes[k][ids], 1
        while 2 * length <= size:  # hashes of windows twice as long
            mixed, length = mixed[:-length] * (_ODD + np.uint64(2 * length)) + mixed[length:], 2 * length
        if length < size:  # two that overlap
            mixed = mixed[: len(ids) - size + 1] * _ODD + mixed[size - length :]
        return _finished(mixed + np.uint64(3 * size + k))

    def slots(self, ids: np.ndarray, starts: np.ndarray, place: int, size: int) -> list[str]:
        """What stands at every position of a window, to compare slots by."""
        bounds = [*starts[place : place + size + 1].tolist(), len(ids)]
        return [" ".join(self.bare[i] for i in ids[a:b]) for a, b in zip(bounds[:size], bounds[1:])]


def _windows(texts: DataFrame, sizes: tuple[list[int], list[int]], seen: bytes | None) -> DataFrame:
    """Windows of both templates of `texts` (id, text); with a bitmap `seen`, only those in it, of the given sizes.

    Without a bitmap every text is an item: it has windows of WINDOW words, or one of its own length.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        bitmap = None if seen is None else np.unpackbits(np.frombuffer(seen, np.uint8), bitorder="little").view(bool)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = templates.words(text.as_py() or "")
                for merged in range(2):
                    starts = templates.starts(ids, merged)
                    count = len(starts)
                    heads = ids[starts] if count < len(ids) else ids
                    for size in sizes[merged] if bitmap is not None else (min(WINDOW, count),):
                        for places, hashes in templates.windows(heads, size, merged) if size else ():
                            if bitmap is not None:
                                hit = np.flatnonzero(bitmap[(hashes & np.uint64((1 << FILTER_BITS) - 1)).view(np.int64)])
                                places, hashes = places[hit], hashes[hit]
                            rows += [
                                (key, merged, h, p, count - size + 1, templates.slots(ids, starts, p, size))
                                for p, h in zip(places.tolist(), hashes.view(np.int64).tolist())
                            ]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.string()))
            columns = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds)], ["id", "merged", "template", "place", "windows", "slots"]
            )

    return texts.mapInArrow(find, HIT_SCHEMA)


def contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs doc_id, item_id of documents that hold a benchmark item, perhaps re-parameterised.

    Also returns the share of the item's windows found in place and whether the document's
    version has other numbers, names or units, also of another number of words. Every exact copy is
    found; an item without a window of MIN_LITERALS plain words is found in no other form. A name or number
    at either end of an item may run on into the document's own words and is then not compared. Null texts
    match nothing. Repeated rows count once; other columns are ignored.
    """
    spark = docs.sparkSession
    items = stored(
        _windows(benchmark.selectExpr("cast(item_id as long) id", "text").where("id is not null").distinct(), ([], []), None),
        "benchmark-templates",
    )
    low = (1 << FILTER_BITS) - 1
    bitmap = np.zeros(1 << FILTER_BITS, bool)
    for row in items.select(F.col("template").bitwiseAND(low).alias("bit")).distinct().toLocalIterator():
        bitmap[row["bit"]] = True  # at most one row for each bit of the bitmap
    found = items.select("merged", F.size("slots").alias("n")).distinct().collect()
    sizes = tuple(sorted(r["n"] for r in found if r["merged"] == merged) for merged in range(2))
    if not found:
        return spark.createDataFrame([], "doc_id long, item_id long, share double, changed boolean")
    hits = _windows(
        docs.selectExpr("cast(doc_id as long) id", "text"), sizes, np.packbits(bitmap, bitorder="little").tobytes()
    )
    matches = hits.alias("d").join(items.alias("i"), ["merged", "template"]).where("size(d.slots) = size(i.slots)").selectExpr(
        "d.id doc_id", "i.id item_id", "merged", "d.place - i.place as shift", "i.place place", "i.windows windows",
        "i.slots theirs", "d.slots ours",
    )
    # Value pairs in place. The template is equal, so only slots can differ.
    compared = F.expr(
        "filter(arrays_zip(theirs, ours), (v, at) -> not (merged = 1 and contains(v.ours, ' ')"
        " and (place + at = 0 or place + at = windows + size(theirs) - 2)))"
    )
    placed = matches.groupBy("doc_id", "item_id", "merged", "shift").agg(
        F.count_distinct("place").alias("found"), F.first("windows").alias("windows"),
        F.array_distinct(F.flatten(F.collect_set(compared))).alias("values"),
        F.bool_or(F.col("theirs") != F.col("ours")).alias("changed"),
    )
    named = f"not startswith(v.theirs, '{VALUE}')"
    consistent = F.expr(
        "size(array_distinct(transform(values, v -> v.theirs))) = size(values)"
        f" and size(array_distinct(transform(filter(values, v -> {named}), v -> v.ours))) = size(filter(values, v -> {named}))"
    )
    return (
        placed.where(F.col("found") >= min_share * F.col("windows")).where(consistent)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct((F.col("found") / F.col("windows")).alias("share"), (~F.col("changed")).alias("same"))).alias("best"))
        .selectExpr("doc_id", "item_id", "best.share share", "not best.same changed")
    )


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold items of the benchmark table, with the items."""
    return contaminated(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
