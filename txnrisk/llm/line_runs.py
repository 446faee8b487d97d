"""Removes repeated runs of lines, keeping the first copy, with a suffix array over lines.

The corpus is one sequence of line ids, cut at the ends of documents. Prefix doubling ranks all
suffixes by their first 1, 2, 4, ... lines: the rank for twice the length comes from the pair of
ranks of both halves, sorted over the whole cluster. Suffixes of equal rank form an interval of
the suffix array with a common prefix of at least that length. A run of lines from i to j is
repeated if the interval of its prefix has an earlier member, and its interval is named by two ranks: of
the longest doubled length from i, and of the same length up to j. All lines in later copies of
runs of at least `min_words` words go.

A run that long has at most `min_words` lines, since blank lines are left out, so doubling
ends there; longer repeated runs are unions of such runs. Lines that occur once can't be in a
repeated run and leave the sequence at the start. Everything is DataFrame code: no Python runs on executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.tables import stored
from txnrisk.workspace import read_table

MIN_WORDS = 50
_WORDS = "size(filter(split(line, '[ \\\\x09-\\\\x0D]+'), w -> w != ''))"


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of lines to delete: `doc`, `first` and `last` line number from 0, `i` and `j` the same among
    lines with words, from 1. Runs may overlap.

    `doc` identifies the rows of `docs` and orders them: the copy in the least `doc` stays.
    """
    lines = docs.selectExpr("doc", "posexplode(split(text, '\\n', -1)) as (line_no, line)")
    lines = lines.selectExpr("doc", "line_no", f"{_WORDS} words", "xxhash64(line) h", "xxhash64(7, line) g")
    in_doc = Window.partitionBy("doc").orderBy("line_no")
    # place counts the lines that have words; before and upto are the words in front of a line and up to its end.
    lines = lines.where("words > 0").distinct().withColumns({
        "place": F.row_number().over(in_doc),
        "upto": F.sum("words").over(in_doc),
        "previous": F.lag("line_no").over(in_doc),
        "following": F.lead("line_no").over(in_doc),
    }).withColumn("before", F.expr("upto - words"))
    # The shortest runs with min_words words: up to each line, and from each line on.
    far_back = Window.partitionBy("doc").orderBy("upto").rangeBetween(Window.unboundedPreceding, -min_words)
    far_on = Window.partitionBy("doc").orderBy(F.desc("before")).rangeBetween(Window.unboundedPreceding, -min_words)
    whole = Window.partitionBy("doc")
    lines = lines.withColumns({
        "back": F.max(F.struct("place", "following")).over(far_back),
        "on": F.min(F.struct("place", "previous")).over(far_on),
        "start": F.min("line_no").over(whole),
        "end": F.max(F.struct("place", "line_no", "upto")).over(whole),
    }).selectExpr(
        "doc", "h", "g", "place", "line_no",
        "coalesce(back.place + 1, 1) i", "coalesce(back.following, start) first", f"upto >= {min_words} has_back",
        "coalesce(on.place - 1, end.place) j", "coalesce(on.previous, end.line_no) last",
        f"end.upto - before >= {min_words} has_on",
    )
    lines = stored(lines, "lines")
    suffixes = stored(lines.join(_ranked(lines, ["h", "g"], "r0"), ["h", "g"]).drop("h", "g"), "suffixes")

    levels = max(1, min_words.bit_length())
    for k in range(1, levels):
        half, step = f"r{k - 1}", 1 << (k - 1)
        # Lines that were left out make gaps, so the second half is looked up by place.
        ahead = Window.partitionBy("doc").orderBy("place").rangeBetween(step, step)
        halves = suffixes.withColumn("next", F.first(half).over(ahead))
        ranks = _ranked(halves, [half, "next"], f"r{k}")
        suffixes = stored(halves.join(ranks, [half, "next"], "left").drop("next"), "suffixes")

    # Each run's interval is named by the ranks of the longest doubled length at its start and at its end.
    runs = suffixes.selectExpr("doc", "place i", "j", "line_no first", "last").where("has_on").union(
        suffixes.selectExpr("doc", "i", "place j", "first", "line_no last").where("has_back")
    ).distinct().withColumn("level", F.expr("cast(floor(log2(j - i + 1)) as int)"))
    ranks = suffixes.select("doc", "place", F.array(*(f"r{k}" for k in range(levels))).alias("ranks"))
    for name, place in (("head", "i"), ("tail", "j - (1 << level) + 1")):
        runs = runs.withColumn("place", F.expr(place)).join(ranks, ["doc", "place"])
        runs = runs.withColumn(name, F.expr("ranks[level]")).where(f"{name} is not null").drop("place", "ranks")
    runs = stored(runs, "runs")
    name = ["level", "length", "head", "tail"]
    runs = runs.withColumn("length", F.expr("j - i"))
    intervals = runs.groupBy(*name).agg(F.min(F.struct("doc", "i")).alias("copied"), F.count("*").alias("n"))
    later = runs.join(stored(intervals.where("n > 1"), "repeats"), name).where(F.struct("doc", "i") != F.col("copied"))
    return later.select("doc", "first", "last", "i", "j")


def _ranked(suffixes: DataFrame, keys: list[str], rank: str) -> DataFrame:
    """Ranks of the keys that occur more than once, in sorted order over the whole cluster."""
    pairs = suffixes.dropna(subset=keys).groupBy(*keys).count().where("count > 1")
    return stored(pairs.sort(*keys).select(*keys, F.monotonically_increasing_id().alias(rank)), "line-ranks")


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` with later copies of repeated runs of lines deleted from `text`, and `removed_lines`.

    The copy in the document with the least doc_id stays. A text that is all copies becomes
    empty. Null texts stay null. Repeated rows are one document: all get the same result. Other
    columns pass through; one called `removed_lines` is replaced.
    """
    doc = "struct(doc_id, xxhash64(text) as version)"
    runs = repeated_lines(docs.where("text is not null").selectExpr(f"{doc} doc", "text"), min_words)
    # Overlapping and touching runs become one, with the blank lines between them.
    in_order = Window.partitionBy("doc").orderBy("i", "j")
    reached = F.max("j").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    merged = runs.withColumn("new", F.coalesce(F.col("i") > reached + 1, F.lit(True)).cast("int"))
    merged = merged.withColumn("island", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = merged.groupBy("doc", "island").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    cuts = merged.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("cuts"))
    # What stays is what lies between the cuts.
    kept = (
        "array_join(flatten(zip_with(concat(array(0), transform(cuts, c -> c.last + 1)),"
        " concat(transform(cuts, c -> c.first), array(2147483647)),"
        " (a, b) -> slice(split(text, '\\n', -1), a + 1, b - a))), '\\n')"
    )
    columns = [c for c in docs.columns if c != "removed_lines"]
    keyed = docs.select(*columns).withColumn("_doc", F.expr(doc))
    return keyed.join(cuts.withColumnRenamed("doc", "_doc"), "_doc", "left").select(
        *(F.when(F.col("cuts").isNull(), F.col("text")).otherwise(F.expr(kept)).alias(c) if c == "text" else c for c in columns),
        F.expr("coalesce(aggregate(cuts, 0, (n, c) -> n + c.last - c.first + 1), 0)").alias("removed_lines"),
    )


def line_deduplicated(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without later copies of repeated runs of lines."""
    return without_repeated_lines(read_table(spark, tables, "documents")).select("doc_id", "removed_lines", "text")
