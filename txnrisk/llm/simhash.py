"""SimHash near-duplicates: fingerprints, links within a few bits, and linked groups.

Every text gets a 64-bit fingerprint of its word shingles. Fingerprints that differ in at
most `max_bits` bits are linked, and documents joined by chains of links form a group.

Candidates come from the pigeonring principle (Qin and Xiao, 2018). Cut the fingerprint into
`SEGMENTS` segments on a ring. If two fingerprints differ in at most t bits, then from some
segment on, every chain of k consecutive segments differs in at most k * t / SEGMENTS bits. While that
budget is below one bit the segments must be equal, which makes the first segments of a chain
a join key; the budgets of longer chains prune the pairs found before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.components import connected_components
from txnrisk.llm.tables import stored
from txnrisk.workspace import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SEGMENTS = 8
SEGMENT_BITS = 64 // SEGMENTS
PAIRED_MEMBERS = 48  # larger candidate groups are linked through one-bit variants instead of pairs
HASHES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer.

    Words are runs of anything but ASCII white space, A-Z lower-cased. Each run of
    `shingle_words` words counts as often as it occurs; a shorter text is one shingle, a text
    without words has fingerprint zero. A bit is set if over half the shingle hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at : at + HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (`fp`, a long) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fp"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(compute, "doc_id long, fp long")


def _segment(fp: Column, i: int) -> Column:
    return F.shiftrightunsigned(fp, SEGMENT_BITS * (i % SEGMENTS)).bitwiseAND((1 << SEGMENT_BITS) - 1)


def _as_long(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links `a`-`b` that join all distinct fingerprints of `fps` (column `fp`) within `max_bits` bits.

    Every pair within `max_bits` is linked, directly or through a fingerprint that is within
    `max_bits` of both. A pair far apart is never linked.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    if max_bits == 0:  # distinct fingerprints are never equal
        return fps.selectExpr("fp a", "fp b").limit(0)
    equal = next(k for k in range(SEGMENTS, 0, -1) if k * max_bits < SEGMENTS)  # segments with a budget below one bit
    masks = [
        _as_long(sum(((1 << SEGMENT_BITS) - 1) << (SEGMENT_BITS * ((i + k) % SEGMENTS)) for k in range(equal)))
        for i in range(SEGMENTS)
    ]
    chains = F.explode(F.array(*(
        F.struct(F.lit(i).alias("chain"), F.col("fp").bitwiseAND(F.lit(mask)).alias("key"))
        for i, mask in enumerate(masks))))
    keyed = fps.select("fp", chains.alias("c")).select("fp", "c.*")
    groups = keyed.groupBy("chain", "key").agg(F.count("*").alias("members")).where("members > 1")
    shared = stored(keyed.join(groups, ["chain", "key"]), "simhash-chains")

    # Small groups: compare pairs, each chain's budget first, then all bits.
    small = shared.where(F.col("members") <= PAIRED_MEMBERS)
    pairs = small.selectExpr("chain", "key", "fp a").join(small.selectExpr("chain", "key", "fp b"), ["chain", "key"])
    apart = F.col("a").bitwiseXOR(F.col("b"))
    within = F.lit(True)
    for length in range(equal + 1, SEGMENTS):
        budget = length * max_bits // SEGMENTS
        for i in range(SEGMENTS):
            mask = _as_long(sum(((1 << SEGMENT_BITS) - 1) << (SEGMENT_BITS * ((i + k) % SEGMENTS)) for k in range(length)))
            within &= (F.col("chain") != i) | (F.bit_count(apart.bitwiseAND(F.lit(mask))) <= budget)
    near = pairs.where("a < b").where(within).where(F.bit_count(apart) <= max_bits).select("a", "b")

    # Large groups: two fingerprints are within two bits if they share a variant with at most one
    # bit changed. Linking each to the least fingerprint of a variant needs no pairs.
    flips = F.array(F.lit(0), *(F.lit(_as_long(1 << i)) for i in range(64)))
    large = shared.where(F.col("members") > PAIRED_MEMBERS).select("fp").distinct()
    variants = large.select("fp", F.explode(flips).alias("flip"))
    if max_bits == 1:  # a pair one bit apart shares the variant with that bit cleared
        variants = variants.where("flip != 0").selectExpr("fp", "fp & ~flip variant", "flip")
    else:
        variants = variants.selectExpr("fp", "fp ^ flip variant", "0L flip")
    least = variants.groupBy("variant", "flip").agg(F.min("fp").alias("a"), F.count("*").alias("n")).where("n > 1")
    starred = variants.join(least, ["variant", "flip"]).where("a < fp").selectExpr("a", "fp b")
    return near.union(starred).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of `docs`.

    component_id is the smallest doc_id reachable over links, the row's own included. Texts
    that are null or have no words share fingerprint zero and are linked like any other. Rows
    without a doc_id take part in links and get the smallest id of their group, null if it has
    none. Repeated rows give repeated results; other columns are ignored.
    """
    rows = stored(fingerprints(docs, shingle_words), "simhash-fingerprints")
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("first"))
    groups = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    named = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").selectExpr(
        "fp", "first", "coalesce(component, fp) component"
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = named.select("fp", "component").join(smallest, "component").select("fp", "component_id")
    return rows.join(labels, "fp").selectExpr("doc_id", "lower(lpad(hex(fp), 16, '0')) fingerprint", "component_id")


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables, "documents"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """`docs` with only the first document of each near-duplicate group; same columns.

    Rows without a doc_id are kept, and so is every copy of a kept row.
    """
    copies = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")
