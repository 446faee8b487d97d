"""Line runs, SimHash groups and benchmark leaks against brute force."""

import functools
import random
from collections import defaultdict

import pytest
import xxhash

from tests.llm.odd_rows import no_documents, odd_documents
from txnrisk.llm import line_runs, simhash, templates
from txnrisk.llm.components import connected_components


def without_later_copies(docs, min_words):
    """Deletes every run of at least min_words words that occurs earlier, by comparing all runs."""
    lines = {d: [(n, l) for n, l in enumerate(t.split("\n")) if l.split()] for d, t in docs}
    places, gone = defaultdict(list), defaultdict(set)
    for d in sorted(lines):
        for i in range(len(lines[d])):
            for j in range(i, len(lines[d])):
                run = tuple(l for _, l in lines[d][i : j + 1])
                if sum(len(l.split()) for l in run) >= min_words:
                    places[run].append((d, i, j))
    for copies in places.values():
        for d, i, j in sorted(copies)[1:]:
            gone[d] |= {n for n, _ in lines[d][i : j + 1]}
    for d in lines:  # blank lines between deleted lines go too
        for (a, _), (b, _) in zip(lines[d], lines[d][1:]):
            if a in gone[d] and b in gone[d]:
                gone[d] |= set(range(a, b))
    return {d: "\n".join(l for n, l in enumerate(t.split("\n")) if n not in gone[d]) for d, t in docs}


@pytest.mark.parametrize("seed,min_words", [(1, 3), (2, 8)])
def test_line_runs_against_brute_force(spark, seed, min_words):
    draw, docs = random.Random(seed), []
    pool = ["a b", "c", "d e f", "", "g h", "  ", "i", "j k l m"]
    for d in range(25):
        text = [draw.choice(pool) for _ in range(draw.randint(0, 14))]
        if d > 3:
            text[3:3] = [*draw.choice(docs)[1].split("\n")[2:8], f"own {d}"]
        docs.append((d, "\n".join(text)))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = line_runs.without_repeated_lines(table, min_words)
    assert {r["doc_id"]: r["text"] for r in found.collect()} == without_later_copies(docs, min_words)


def test_line_runs_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = line_runs.without_repeated_lines(docs)
    assert found.count() == docs.count() and found.where("text is null").count() == 2
    assert line_runs.without_repeated_lines(no_documents(spark)).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def linked(values, max_bits):
    """Smallest member reachable over values within max_bits bits."""
    least = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= max_bits:
                    least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.mark.parametrize("paired", [0, 48])
def test_links_join_all_fingerprints_within_two_bits(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED_MEMBERS", paired)  # 0 sends every group through variants
    draw = random.Random(paired)
    values = {draw.getrandbits(62) for _ in range(12)}
    for v in list(values):
        values |= {v ^ (1 << draw.randrange(62)) ^ (1 << draw.randrange(62)) for _ in range(2)}
    values |= {v ^ 7 for v in list(values)[:5]}
    fps = spark.createDataFrame([(v,) for v in values], "fp long")
    for max_bits in (1, 2):
        groups = connected_components(simhash.fingerprint_links(fps, max_bits))
        found = {r["node"]: r["component"] for r in groups.collect()}
        assert {v: found.get(v, v) for v in values} == linked(sorted(values), max_bits)


def test_simhash_of_odd_rows(spark):
    docs = odd_documents(spark)
    texts = {r["doc_id"]: r["text"] for r in docs.where("doc_id is not null").collect()}
    prints = {d: plain_fingerprint(t) for d, t in texts.items()}
    least = linked(sorted({*prints.values(), plain_fingerprint("no id at all")}), 2)
    found = simhash.near_duplicate_groups(docs).collect()
    assert len(found) == docs.count()
    for row in found:
        if row["doc_id"] is not None:
            own = prints[row["doc_id"]]
            assert row["fingerprint"] == f"{own:016x}"
            assert row["component_id"] == min(d for d, p in prints.items() if least[p] == least[own])
    assert simhash.near_duplicate_groups(no_documents(spark)).count() == 0


def test_leaks_are_found_also_with_other_values(spark):
    item = "Tom has 12 apples and gives 5 apples to Anna before he walks 3 km home. How many apples does Tom keep?"
    other = item.replace("Tom", "Ben").replace("Anna", "Eve").replace("12", "40").replace("5", "8").replace("km", "miles")
    mixed = other.replace("does Ben", "does Carl")  # the two places of one name no longer agree
    docs = [
        (1, "Before it. " + item + " After it."), (2, "xx yy " + item.upper().replace(" ", "  ")), (3, other), (4, mixed),
        (5, "A text about apples that Tom never read, with nothing of the question in it at all."), (6, None), (7, ""), (1, item),
    ]
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "2 2 2 2"), (None, item)], "item_id long, text string")
    found = templates.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert sorted((r["doc_id"], r["item_id"], r["changed"]) for r in found.collect()) == [
        (1, 9, False), (2, 9, False), (3, 9, True)]
    assert templates.contaminated(no_documents(spark), benchmark).count() == 0
    assert templates.contaminated(odd_documents(spark), benchmark.limit(0)).count() == 0


def leaks(spark, items, docs):
    """Document and item numbers of what is found, with the share of windows."""
    found = templates.contaminated(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    )
    return {(r["doc_id"], r["item_id"]): (r["share"], r["changed"]) for r in found.collect()}


def test_questions_made_up_mostly_of_numbers_are_found(spark):
    mean = "What is the mean of 3 5 8 13 21 34 55 89 144 233 377?"
    total = "Add up 12 7 31 4 25 6 70 8 19 10 11."
    docs = [
        f"Before it 7 8. {mean} 9 after it.", f"So: {total} Then go on.", "What is the mean of 4 6 9 14 22 35 56 90 145 234 378?",
        "Add up 13 8 32 5 26 7 71 9 20 11 12.", "Prices were 40 41 42 43 44 45 46 47 48 49 50 51 52 53 54 in a row.", "What is 3 + 5?",
        "What is the mean of 3 5 and of all the other values that we have seen?",
    ]
    assert leaks(spark, [mean, total, "What is 3 + 5?"], docs) == {
        (0, 0): (1.0, False), (1, 1): (1.0, False), (2, 0): (1.0, True), (5, 2): (1.0, False)}


def test_different_numbers_may_become_equal_but_names_may_not(spark):
    item = "Tom picks 3 apples in the old garden and Anna picks 5 pears there, so who of Tom and Anna has more?"
    tied = item.replace("3", "4").replace("5", "4")
    docs = [tied, tied.replace("Tom", "Ben"), tied.replace("Tom", "Ben").replace("Anna", "Ben")]
    assert leaks(spark, [item], docs) == {(0, 0): (1.0, True), (1, 0): (1.0, True)}


def test_joined_and_spelt_numbers_may_change(spark):
    item = ("A van drives 60km in 5h with 7kg of rice and 12l of milk on board, while thirteen of the sixty-two boxes "
            "in it stay empty, so how many boxes does it bring?")
    other = item
    for old, new in (("60km", "45 miles"), ("5h", "90min"), ("7kg", "8g"), ("12l", "3ml"), ("thirteen", "19"), ("sixty-two", "eighty")):
        other = other.replace(old, new)
    assert leaks(spark, [item], [other, item]) == {(0, 0): (1.0, True), (1, 0): (1.0, False)}
    for word in "thirteen fourteen fifteen sixteen seventeen eighteen nineteen sixty seventy eighty ninety".split():
        assert templates.canonical(word)[1] == templates.NUMBER


def test_names_and_numbers_may_change_their_number_of_words(spark):
    item = ("Mary Ann sells 12 red apples at the market and John Smith buys half of them before noon, "
            "so how many apples does Mary Ann bring home?")
    change = lambda *new: functools.reduce(lambda t, pair: t.replace(*pair), zip(("Mary Ann", "12", "John Smith"), new), item)
    docs = [
        change("Eve", "12", "Tom"), change("Mary Ann", "forty two", "Tom"), "A Question " + change("Eva Lee Roe", "7", "Tom") + " Answer 12",
        "Exercise 3 " + item, change("Eve", "12", "Eve"), "Tom Roe sells apples and Eve buys some before noon at home.",
    ]
    found = leaks(spark, [item], docs)
    assert {doc: changed for (doc, _), (_, changed) in found.items()} == {0: True, 1: True, 2: True, 3: False}
    named = "Tom Smith lives next to a river with many old boats on it"  # begins with a name that runs on in the document
    assert leaks(spark, [named], ["He met Anna " + named + " Street.", "By Eve Roe lives next to a river with many old boats on it"]) == {
        (0, 0): (1.0, False), (1, 0): (1.0, True)}
