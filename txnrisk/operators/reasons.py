"""Why a forest scored a row as it did: how much each model input pushed the score up or down.

A row takes one path through each tree. Every split on the way changes the fraud share from that of
the node to that of the branch taken, and the change is credited to the input the split looks at. All
rows that end in a leaf took the same path, so each leaf has its credits fixed beforehand and a
row's credits are looked up, tree by tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.schemas import FEATURES


@dataclass(frozen=True)
class TreePaths:
    """One tree as arrays over its nodes; a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    credits: np.ndarray  # per node and input: the changes of the fraud share on the way there
    base: float
    depth: int


def tree_paths(tree, features: int = len(FEATURES)) -> TreePaths:
    """Reads the nodes of a fitted classification tree."""
    nodes: list[tuple] = []

    def visit(node, credits: np.ndarray, share_above: float | None, split_on: int) -> int:
        stats = list(node.impurityStats().stats())
        share = stats[1] / sum(stats)
        if share_above is not None:
            credits = credits.copy()
            credits[split_on] += share - share_above
        at = len(nodes)
        nodes.append(None)
        if node.subtreeDepth() == 0:
            nodes[at] = (0, 0.0, at, at, credits, share)
            return at
        on, threshold = node.split().featureIndex(), node.split().threshold()
        left, right = (visit(child, credits, share, on) for child in (node.leftChild(), node.rightChild()))
        nodes[at] = (on, threshold, left, right, credits, share)
        return at

    visit(tree._call_java("rootNode"), np.zeros(features), None, 0)
    feature, threshold, left, right, credits, shares = map(np.array, zip(*nodes))
    return TreePaths(feature, threshold, left, right, credits, float(shares[0]), tree.depth)


def score_reasons(scored: DataFrame, model: PipelineModel, key: str = "msg_id") -> DataFrame:
    """A row per scored row and model input: `key`, input, contribution, base, score.

    `base` is the average fraud share at the roots; with a row's contributions it adds up to `score`.
    """
    trees = [tree_paths(tree) for tree in model.stages[-1].trees]
    base = sum(tree.base for tree in trees) / len(trees)
    # Plain arrays, so that Python workers need not import this library.
    arrays = [(t.feature, t.threshold, t.left, t.right, t.credits, t.depth) for t in trees]

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[2:]])
            credits, each = np.zeros((len(rows), len(FEATURES))), np.arange(len(rows))
            for feature, threshold, left, right, of_node, depth in arrays:
                node = np.zeros(len(rows), np.int64)
                for _ in range(depth):
                    node = np.where(rows[each, feature[node]] <= threshold[node], left[node], right[node])
                credits += of_node[node] / len(arrays)
            values = pa.array(credits.reshape(-1).astype(np.float64))
            ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(FEATURES))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.ListArray.from_arrays(ends, values)], [key, "score", "credits"])

    kind = scored.schema[key].dataType.simpleString()
    inputs = scored.select(key, "score", *(F.col(name).cast("double") for name in FEATURES))
    explained = inputs.mapInArrow(explain, f"{key} {kind}, score double, credits array<double>")
    names = F.array(*map(F.lit, FEATURES))
    return explained.select(key, "score", F.posexplode("credits").alias("i", "contribution")).select(
        key, names[F.col("i")].alias("input"), "contribution", F.lit(base).alias("base"), "score"
    )
