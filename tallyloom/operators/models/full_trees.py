"""Exact classification trees without a depth limit.

Such a tree has about as many nodes as training rows, so it is stored in a DataFrame. The upper tree is grown level by
level, and each sufficiently small subtree is completed in one task (as in PLANET, Panda et al. 2009). Both phases
choose the best of all thresholds, so the result does not depend on where the upper tree ends. By contrast, the
``pyspark.ml`` tree stops at depth 30, holds all nodes in one process and prunes splits whose leaves predict the same
class.

For routing, the node table is organised as a trie of pages, each a subtree that fits in one task. The upper tree is
divided into tiers of ``PAGE_DEPTH`` levels, and each subtree below it is one page in the final tier. Rows are routed
through the root page without a shuffle, then shuffled once per tier. A saved table is partitioned by tier and page
bucket, so only the buckets that the rows reach are read.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    crc32,
    expr,
    length,
    lit,
    map_from_arrays,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.functions.arrays import to_matrix, to_numpy
from tallyloom.operators.features import get_num_features
from tallyloom.operators.models.binned_splits import NODE_SCHEMA
from tallyloom.operators.models.crown import grow_upper_tree
from tallyloom.operators.models.gini import find_best_split, threshold_between
from tallyloom.operators.models.tree_top import find_leaves
from tallyloom.parallel.skew import HotKeys
from tallyloom.parallel.small import local_table
from tallyloom.parallel.workspace import checkpoint_with_metrics, get_shuffle_partitions

MIN_BRANCH_ROWS = 256
MAX_BRANCH_ROWS = 50_000
PAGE_DEPTH = 16
BRANCH_TIER = -1
ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 8
MAX_BUCKETS = 4_096


@dataclass(frozen=True)
class FullTree:
    """A fitted tree. ``table`` stores each node with its ``tier``, its ``page`` path and that page's ``bucket``."""

    classes: list[int]
    width: int
    page_depth: int
    n_tiers: int
    n_buckets: int
    table: DataFrame = field(metadata={"partition_by": ("tier", "bucket")})

    def nodes(self) -> DataFrame:
        """Return ``path, feature, threshold, gain, class_counts`` per node. Feature values <= threshold go left."""
        class_counts = map_from_arrays(
            lit(self.classes).cast("array<int>"), "counts"
        ).alias("class_counts")
        return self.table.select("path", "feature", "threshold", "gain", class_counts)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``leaf_path`` and the leaf's majority class as ``predicted``. An empty tree returns no rows."""
        route = _make_router(
            "",
            self.table.where("tier = 0")
            .select("path", "feature", "threshold")
            .toArrow(),
        )

        @arrow_udf("string")
        def route_root_page(features: pa.Array) -> pa.Array:
            return route(to_matrix(features))

        initial_cols = {
            "leaf_path": route_root_page("features"),
            "predicted": lit(None).cast("int"),
        }
        routed = rows.drop(*initial_cols).withColumns(initial_cols)
        for tier in (*range(1, self.n_tiers), BRANCH_TIER):
            routed = self._through_tier(routed, tier)
        return routed

    def importances(self) -> DataFrame:
        """Return each feature's fraction of the total gain, keyed by ``pos``. All are 0 if the tree has no splits."""
        gains = dict(
            self.table.where("feature IS NOT NULL")
            .groupBy("feature")
            .agg(F.sum("gain"))
            .collect()
        )
        total_gain = sum(gains.values()) or 1
        importance_rows = (
            (pos, gains.get(pos, 0) / total_gain) for pos in range(self.width)
        )
        return local_table(
            self.table.sparkSession, importance_rows, "pos int, importance double"
        )

    def _through_tier(self, routed: DataFrame, tier: int) -> DataFrame:
        """Route rows at the root of a page in this tier until they reach a leaf or exit the page."""
        classes = np.array(self.classes, np.int32)
        schema = StructType(list(routed.schema))
        empty_table = to_arrow_schema(schema).empty_table()

        def route_page(page_rows: pa.Table, nodes: pa.Table) -> pa.Table:
            if not page_rows.num_rows or not len(classes):
                return empty_table
            columns = {name: page_rows[name] for name in empty_table.column_names}
            if nodes.num_rows:
                columns["leaf_path"] = _make_router(nodes["page"][0].as_py(), nodes)(
                    to_matrix(page_rows["features"])
                )
                majority_classes = pa.array(
                    classes[to_matrix(nodes["counts"]).argmax(axis=1)]
                )
                columns["predicted"] = majority_classes.take(
                    pc.index_in(columns["leaf_path"], nodes["path"])
                )
            return pa.table(columns)

        in_tier = (
            lit(True)
            if tier == BRANCH_TIER
            else length("leaf_path") == tier * self.page_depth
        )
        bucket = when(in_tier, _bucket("leaf_path", self.n_buckets))
        routed, metrics = checkpoint_with_metrics(routed, buckets=collect_set(bucket))
        pages = self.table.where(
            (col("tier") == tier) & col("bucket").isin(metrics["buckets"])
        )
        hot_keys = HotKeys.of(routed.where(in_tier), ["leaf_path"])
        salted_rows = hot_keys.deal(routed.where(in_tier)).groupBy("leaf_path", "salt")
        replicated_pages = (
            replace(hot_keys, columns=["page"]).copy(pages).groupBy("page", "salt")
        )
        return (
            salted_rows.cogroup(replicated_pages)
            .applyInArrow(route_page, schema)
            .union(routed.where(~in_tier))
        )


def fit_full_tree(rows: DataFrame, branch_rows: int | None = None) -> FullTree:
    """Grow a tree until every leaf is pure or has a single distinct feature vector.

    Each split maximises the decrease in Gini impurity; ties go to the lowest feature index, then the lowest threshold.
    ``branch_rows`` limits the distinct rows in a subtree grown by one task. It defaults to a third of the row count,
    clamped between ``MIN_BRANCH_ROWS`` and ``MAX_BRANCH_ROWS``.
    """
    n_rows = rows.count()
    branch_rows = branch_rows or min(MAX_BRANCH_ROWS, max(MIN_BRANCH_ROWS, n_rows // 3))
    upper_tree = grow_upper_tree(rows, branch_rows=branch_rows, exact=True)
    classes = upper_tree.classes
    nodes = upper_tree.nodes()
    by_branch = (
        upper_tree.rows_in_branches()
        .repartition(get_shuffle_partitions(rows.sparkSession), "path")
        .groupBy("path")
    )
    subtree_nodes = by_branch.applyInArrow(
        lambda table: _grow_subtree(table, classes), f"{NODE_SCHEMA}, page string"
    )

    tier = expr(f"nvl2(feature, int(length(path) DIV {PAGE_DEPTH}), {BRANCH_TIER})")
    upper_nodes = (
        nodes.where("NOT is_branch").drop("is_branch").withColumn("tier", tier)
    )
    upper_nodes = upper_nodes.withColumn(
        "page", expr(f"nvl2(feature, left(path, tier * {PAGE_DEPTH}), path)")
    )
    n_buckets = min(MAX_BUCKETS, max(MIN_BUCKETS, math.ceil(n_rows / ROWS_PER_BUCKET)))
    all_nodes = subtree_nodes.withColumn("tier", lit(BRANCH_TIER)).unionByName(
        upper_nodes
    )
    table, metrics = checkpoint_with_metrics(
        all_nodes.withColumn("bucket", _bucket("page", n_buckets)), last=F.max("tier")
    )
    return FullTree(
        classes,
        get_num_features(rows),
        PAGE_DEPTH,
        (metrics["last"] or 0) + 1,
        n_buckets,
        table,
    )


def _bucket(page: str, n_buckets: int) -> Column:
    return (crc32(page) % n_buckets).cast("int")


def _make_router(root_path: str, nodes: pa.Table) -> Callable[[np.ndarray], pa.Array]:
    """Build a function mapping each point at a page's root to the path of its first node not split in that page."""
    splits = nodes.filter(pc.field("feature").is_valid())
    paths = pa.array(
        [
            root_path,
            *(path + side for path in splits["path"].to_pylist() for side in "LR"),
        ]
    )
    split_indices = pc.index_in(paths, splits["path"])
    left_child = to_numpy(pc.add(pc.multiply(split_indices, 2), 1).fill_null(0))
    feature, threshold = (
        to_numpy(splits[name].take(split_indices).fill_null(0))
        for name in ("feature", "threshold")
    )
    return lambda points: paths.take(
        find_leaves(left_child, feature, threshold, points)
    )


def _grow_subtree(table: pa.Table, classes: list[int]) -> pa.Table:
    """Grow a subtree in memory from one branch's rows and return its nodes."""
    values = to_matrix(table["features"]).T
    root_path = table["path"][0].as_py()
    weights = (to_numpy(table["label"])[:, None] == classes) * to_numpy(
        table["weight"]
    )[:, None].astype(float)
    nodes = []
    stack = [(root_path, np.argsort(values, axis=1))]
    while stack:
        path, order = stack.pop()
        class_counts = weights[order[0]].sum(axis=0)
        nodes.append(
            {"path": path, "counts": class_counts.astype(np.int64), "page": root_path}
        )
        if np.count_nonzero(class_counts) < 2:
            continue
        sorted_values = np.take_along_axis(values, order, axis=1)
        features, positions = np.nonzero(sorted_values[:, :-1] < sorted_values[:, 1:])
        best, gain = find_best_split(
            weights[order].cumsum(axis=1)[features, positions], class_counts
        )
        if gain < 0:
            continue
        feature = features[best]
        threshold = threshold_between(
            *sorted_values[features[best], positions[best] :][:2]
        )
        nodes[-1] |= {"feature": feature, "threshold": threshold, "gain": gain}
        goes_left = values[feature, order] <= threshold
        child_masks = {"L": goes_left, "R": ~goes_left}
        stack += [
            (path + side, order[mask].reshape(len(values), -1))
            for side, mask in child_masks.items()
        ]
    types = [
        pa.string(),
        pa.list_(pa.int64()),
        pa.int32(),
        pa.float64(),
        pa.float64(),
        pa.string(),
    ]
    names = ["path", "counts", "feature", "threshold", "gain", "page"]
    return pa.Table.from_pylist(nodes, pa.schema(zip(names, types)))
