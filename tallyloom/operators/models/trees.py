"""Depth-limited classification trees that are small enough to hold in memory and apply in a single scan."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, inline_outer

from tallyloom.functions.arrays import to_matrix
from tallyloom.operators.models.crown import grow_upper_tree
from tallyloom.operators.models.tree_top import find_leaves
from tallyloom.parallel.small import collect_bounded, local_table

MAX_NUMBERED_DEPTH = 30
MAX_NODES = 1 << 18


@dataclass(frozen=True)
class Node:
    """``number`` is 1 for the root, and 2v and 2v + 1 for the children of v. A leaf has no feature or threshold."""

    number: int
    counts: np.ndarray
    feature: int | None = None
    threshold: float | None = None

    @property
    def depth(self) -> int:
        return self.number.bit_length() - 1


@dataclass(frozen=True)
class DecisionTree:
    """A fitted tree with nodes sorted by number. A row goes left if its feature value is at most the threshold."""

    classes: list[int]
    nodes: list[Node]

    def router(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps points to leaf indices. It captures only three flat arrays."""
        index_by_number = {node.number: idx for idx, node in enumerate(self.nodes)}
        left = np.array(
            [index_by_number.get(2 * node.number, 0) for node in self.nodes]
        )
        feature = np.array([node.feature or 0 for node in self.nodes])
        return partial(
            find_leaves,
            left,
            feature,
            np.array([node.threshold or 0.0 for node in self.nodes]),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each row's leaf number as ``leaf_id`` and the leaf's majority class as ``predicted``."""
        return self.transform_at(df, [MAX_NUMBERED_DEPTH]).drop("max_depth")

    def transform_at(self, df: DataFrame, depths: Sequence[int]) -> DataFrame:
        """Apply ``transform`` once per ``max_depth``.

        Trees are grown greedily, so truncating a deeper tree gives the shallower one.
        """
        route = self.router()
        by_number = {node.number: node for node in self.nodes}
        leaf_ids = [
            [node.number >> max(0, node.depth - depth) for depth in depths]
            for node in self.nodes
        ]
        predictions = [
            [(depth, n, self._commonest(by_number[n])) for depth, n in zip(depths, ids)]
            for ids in leaf_ids
        ]
        field_names = ("max_depth", "leaf_id", "predicted")
        lookup = pa.array(
            predictions,
            pa.list_(pa.struct([(name, pa.int32()) for name in field_names])),
        )

        @arrow_udf("array<struct<max_depth: int, leaf_id: int, predicted: int>>")
        def predict(features: pa.Array) -> pa.Array:
            return lookup.take(route(to_matrix(features)))

        return df.select("*", inline_outer(predict("features")))

    def explain(self, spark: SparkSession) -> DataFrame:
        """Return ``node, label, feature, threshold, n_rows`` for every node and class.

        ``feature`` and ``threshold`` are null for leaves.
        """
        rows = (
            (
                node.number,
                label,
                node.feature,
                node.threshold,
                int(node.counts[class_idx]),
            )
            for node in self.nodes
            for class_idx, label in enumerate(self.classes)
        )
        return local_table(
            spark,
            rows,
            "node int, label int, feature int, threshold double, n_rows bigint",
        )

    def _commonest(self, node: Node) -> int | None:
        return self.classes[node.counts.argmax()] if self.classes else None


def fit_tree(df: DataFrame, max_depth: int, exact: bool = False) -> DecisionTree:
    """Fit a tree with at most ``max_depth`` levels of splits. The result is independent of row order.

    By default, splits are chosen among bin boundaries. With ``exact``, all thresholds are considered at the cost of a
    second pass per level, and the result matches the top levels of the tree from ``fit_full_tree``.
    """
    if not 1 <= max_depth <= MAX_NUMBERED_DEPTH:
        raise ValueError(
            f"max_depth must be from 1 to {MAX_NUMBERED_DEPTH}; fit_full_tree has no limit"
        )
    upper_tree = grow_upper_tree(df, max_depth, exact=exact)
    path_to_bits = str.maketrans("LR", "01")
    nodes = [
        Node(
            int("1" + node.path.translate(path_to_bits), 2),
            np.array(node.counts),
            node.feature,
            node.threshold,
        )
        for node in collect_bounded(
            upper_tree.nodes(), MAX_NODES, "nodes; fit_full_tree keeps them in a table"
        )
    ]
    return DecisionTree(
        upper_tree.classes,
        sorted(nodes, key=lambda node: node.number) or [Node(1, np.zeros(0))],
    )
