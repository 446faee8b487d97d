"""Spelling variants: rare words and the more frequent words one letter away from them.

Near words are found with a trie over letter counts. Letters are dealt into groups, and a word is
placed by how many letters of each group it holds, group after group. One inserted, deleted or
replaced letter leaves at most one letter too many in one group and one too few in another. A search
walks down the trie depth first with a surplus and a deficit of one to spend, and checks the words at the
leaves it reaches letter by letter.

The top of the trie deals the words out to tasks: a word is kept in one subtree and looked up in
those that the budget reaches. Subtrees with too many words are cut into blocks, which are searched apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.tables import stored

LETTER_RUNS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

MIN_LETTERS = 5
MIN_COUNT = 3
MUCH_MORE = 2  # a word's form occurs so many times as often

SUBTREE_WORDS = 20_000  # words one task searches at once
TOP_SPREAD = 8  # subtrees that a level at the top makes of one, about
GROUPS = 16  # letter groups below the top, one level each
MOST = 15  # higher letter counts are taken for this one, which never sets near words further apart
PAIRS_AT_ONCE = 1 << 17
LETTERS_AT_ONCE = 48  # longer words are compared one by one


def letter_runs(docs: DataFrame) -> DataFrame:
    """`doc_id` and `word` of every run of letters in whole texts, A-Z lower-cased; a null text has none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTER_RUNS), F.lit(0))).alias("word"))
    plain = F.lower("word") == F.col("word")
    return runs.withColumn("word", F.when(plain, F.col("word")).otherwise(F.translate("word", UPPER, LOWER)))


def letter_counts(words: list[str], groups: int) -> np.ndarray:
    """How many letters of each group every word holds, a row for each word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    of = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    counts = np.bincount(of * groups + codes % groups, minlength=len(words) * groups)
    return np.minimum(counts, MOST).reshape(-1, groups)


class Trie:
    """Words by their letter counts: a level for each group, a branch for each count."""

    def __init__(self, words: list[str]):
        counts = letter_counts(words, GROUPS)
        self.order = np.lexsort(counts.T[::-1])
        self.branches, node = [], np.zeros(len(words), np.int64)
        for level in range(GROUPS):  # sorted words share a node as long as all counts so far are equal
            keys = node * (MOST + 3) + counts[self.order, level] + 1  # a margin on both sides for the budget
            new = np.append(True, keys[1:] != keys[:-1])
            table = np.full((int(node[-1]) + 1) * (MOST + 3), -1, np.int32)
            node = np.cumsum(new) - 1
            table[keys[new]] = node[new]
            self.branches.append(table)
        self.first = np.flatnonzero(new)
        self.size = np.diff(np.append(self.first, len(words)))

    def search(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of indices (looked up, kept) whose letter counts are within the budget."""
        counts = letter_counts(words, GROUPS).T + 1
        start = np.arange(len(words))
        ahead = [(0, start, np.zeros(len(words), np.int64), True, True)]
        while ahead:
            level, asked, node, surplus, deficit = ahead.pop()
            if level == GROUPS:
                size = self.size[node]
                places = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                yield np.repeat(asked, size), self.order[np.repeat(self.first[node], size) + places]
                continue
            at = node * (MOST + 3) + counts[level, asked]
            for spent, more, less in ((0, surplus, deficit), *((1, False, deficit),) * surplus, *((-1, surplus, False),) * deficit):
                below = self.branches[level][at + spent]
                found = below >= 0
                if found.any():
                    ahead.append((level + 1, asked[found], below[found], more, less))


def _letters(words: list[str]) -> np.ndarray:
    return np.array(words, f"<U{LETTERS_AT_ONCE}").view("<u4").reshape(len(words), -1)


def one_letter_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced code point makes one word of the other."""
    if len(a) < len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and len(a) - len(b) <= 1 and a[same + 1 :] == b[same + (len(a) == len(b)) :]


def near_pairs(asked: list[str], kept: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of the words of `asked` and `kept` that are exactly one letter apart."""
    if not asked or not kept:
        return
    letters, others = _letters(asked), _letters(kept)
    lengths, lengths_of_others = (np.fromiter(map(len, w), np.int64, len(w)) for w in (asked, kept))
    for all_a, all_b in Trie(kept).search(asked):
        for at in range(0, len(all_a), PAIRS_AT_ONCE):
            a, b = all_a[at : at + PAIRS_AT_ONCE], all_b[at : at + PAIRS_AT_ONCE]
            more = lengths[a] - lengths_of_others[b]
            long = np.maximum(lengths[a], lengths_of_others[b]) > LETTERS_AT_ONCE
            near = np.zeros(len(a), bool)
            near[long] = [one_letter_apart(asked[i], kept[j]) for i, j in zip(a[long].tolist(), b[long].tolist())]
            for case, longer, shorter in ((more == 0, None, None), (more == 1, letters[a], others[b]), (more == -1, others[b], letters[a])):
                case = np.flatnonzero(case & ~long)
                if longer is None:
                    near[case] = (letters[a[case]] != others[b[case]]).sum(1) == 1
                else:  # equal up to some letter, and equal from there on once it is left out
                    x, y = longer[case], shorter[case]
                    before = np.logical_and.accumulate(x[:, :-1] == y[:, :-1], axis=1).sum(1)
                    after = np.logical_and.accumulate((x[:, 1:] == y[:, :-1])[:, ::-1], axis=1).sum(1)
                    near[case] = before + after >= LETTERS_AT_ONCE - 1
            yield a[near], b[near]


def _top_levels(words: int) -> int:
    return max(1, math.ceil(math.log(max(words, 1) / SUBTREE_WORDS, TOP_SPREAD)))


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near and the most frequent near word (`near`: n, word) of every word that has near words.

    `words` holds distinct words and their counts `n`. Of near words equally frequent, the smallest in
    code-point order is taken.
    """
    levels = _top_levels(words.count())
    place = (MOST + 3) ** np.arange(levels)
    steps = [0, *place, *-place, *(a - b for a in place for b in place if a != b)]

    def placed(reached: list) -> DataFrame:
        """Every word in the subtrees that are `reached` from its own."""

        def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = (letter_counts(batch.column(0).to_pylist(), levels) + 1) @ place
                for step in reached:
                    yield pa.RecordBatch.from_arrays([pa.array(own + step), *batch.columns], ["subtree", "word", "n"])

        return words.select("word", "n").mapInArrow(subtrees, "subtree long, word string, n long")

    kept, asked = placed([0]), placed(steps)
    blocks = kept.groupBy("subtree").agg(F.ceil(F.count("*") / SUBTREE_WORDS).cast("int").alias("blocks"))
    own, every = "cast(pmod(xxhash64(word), blocks) as int)", "explode(sequence(0, blocks - 1))"
    kept = kept.join(blocks, "subtree").selectExpr("*", f"{own} block").selectExpr("subtree", "block", f"{every} part", "word", "n")
    asked = asked.join(blocks, "subtree").selectExpr("*", f"{own} part").selectExpr("subtree", f"{every} block", "part", "word", "n")

    def search(asked: pa.Table, kept: pa.Table) -> pa.Table:
        words, others = asked["word"].to_pylist(), kept["word"].to_pylist()
        rank = np.empty(len(others), np.int64)  # the most frequent first, then in code-point order
        counts = kept["n"].to_pylist()
        by_rank = sorted(range(len(others)), key=lambda i: (-counts[i], others[i]))
        rank[by_rank] = np.arange(len(others))
        n_near, best = np.zeros(len(words), np.int64), np.full(len(words), len(others))
        for a, b in near_pairs(words, others):
            n_near += np.bincount(a, minlength=len(words))
            np.minimum.at(best, a, rank[b])
        found = np.flatnonzero(n_near)
        chosen = [by_rank[i] for i in best[found].tolist()]
        return pa.table({
            "word": asked["word"].take(pa.array(found)), "n_near": n_near[found],
            "n": pa.array([counts[i] for i in chosen], pa.int64()), "near": pa.array([others[i] for i in chosen], pa.string()),
        })

    group = ["subtree", "block", "part"]
    found = asked.groupBy(*group).cogroup(kept.groupBy(*group)).applyInArrow(search, "word string, n_near long, n long, near string")
    best = F.min(F.struct((-F.col("n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).selectExpr(
        "word", "n_near", "named_struct('n', -best.less, 'word', best.near) near"
    )


def spelling_forms(
    occurrences: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, much_more: int = MUCH_MORE
) -> DataFrame:
    """Every word and the spelling it is probably a variant of.

    `occurrences` has a row for each time a `word` occurs; its other columns are ignored. Words of at
    least `min_letters` code points that occur `min_count` times or more take part; nulls don't.
    Returns word; form, the near word with the largest count if that is at least `much_more` times the
    word's own (else null); root, where following the forms ends; n, the word's count; n_near, how many
    words are one letter away; form_n, the form's count.
    """
    if much_more < 2:
        raise ValueError("much_more must be 2 or more, or forms could lead in circles")
    counted = occurrences.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(counted.where(F.col("n") >= min_count), "words")
    near = near_words(words).withColumnRenamed("near", "best")
    chosen = F.col("best.n") >= F.col("n") * much_more
    forms = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(chosen, F.col("best.word")).alias("form"), F.when(chosen, F.col("best.n")).alias("form_n"),
    ), "spellings")
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """word and root of all words with a form. Each round follows twice as many steps as the one before."""
    links = forms.where("form is not null").selectExpr("word", "form root")
    while True:
        beyond = links.selectExpr("word root", "root beyond")
        links = stored(links.join(beyond, "root", "left").selectExpr("word", "coalesce(beyond, root) root", "beyond"), "spelling-roots")
        if links.where("beyond is not null").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")
