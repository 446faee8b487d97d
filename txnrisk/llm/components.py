"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component` (the least node reachable) for every node of the links `a`-`b` (longs).

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every node points
    at the least node of its component. Each step replaces links, never multiplies them. Null ends
    and self-links are dropped.
    """
    pairs = stored(links.where("a != b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), "components")
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) m")
        large = both.join(least, "a").where("b > a").selectExpr("b a", "m b")
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").selectExpr("b a", "m b").union(least).distinct()
        pairs = stored(small, "components")
        after = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return pairs.selectExpr("a node", "b component").union(pairs.selectExpr("b", "b").distinct())
