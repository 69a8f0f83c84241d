"""Level-wise training of a Gini decision tree, with both rows and nodes stored in DataFrames.

A node is identified by its ``path`` of 'L' and 'R' from the root, and every row carries the path of its current node.
One aggregation per level counts classes by node, feature and bin, and splits are chosen on the executors after grouping
by node, so a level takes one pass regardless of its node count. Each node's range is divided into equal-frequency bins
based on the global quantiles, so bins get finer with depth and the tree does not depend on partitioning.

For an exact tree, the counts also give an upper bound on the gain of any split inside a bin. The few candidate bins
that could match the best bin boundary are stored in ``rivals``, and a second pass streams only their values in sorted
order, one bin per task.

While levels have few nodes, ``tree_top`` runs the same two passes without joins.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    posexplode_outer,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.functions.arrays import matrix_to_list_array, to_matrix, to_numpy
from tallyloom.operators.features import get_classes
from tallyloom.operators.models.binned_splits import (
    SPLIT_SCHEMA,
    LEVEL_SCHEMA,
    Histogram,
    assign_bins,
    cuts_through_bins,
    judge_node,
    with_best_split,
)
from tallyloom.operators.models.tree_top import TopLevels
from tallyloom.operators.profile import exact_quantiles, sketched_quantiles
from tallyloom.parallel.passes import CachedBlocks
from tallyloom.parallel.skew import lookup_join, skew_join
from tallyloom.parallel.small import MAX_BROADCAST_BYTES
from tallyloom.parallel.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_with_size_stats,
    get_shuffle_partitions,
)

BINS = 256
MAX_BINS = 4_096
LEVELS_PER_CHECKPOINT = 4
MAX_TOP_SPLITS = 8_192
TOP_BLOCK_ROWS = 10_000


class Level(NamedTuple):
    """The nodes evaluated in one pass and their estimated size in bytes.

    A node with a ``feature`` is a split node and stores its children's bounding ``boxes``. A node with a single box had
    all its rows in one bin and is re-evaluated within that tighter box. All other nodes are leaves or subtree roots.
    """

    nodes: DataFrame
    size: int

    def descend(self, rows: DataFrame) -> DataFrame:
        """Route rows at split nodes to the matching child ``path``, and set ``box`` to the new bounds or null."""
        active_nodes = self.nodes.where(col("boxes").isNotNull()).select(
            "path", "feature", "threshold", "boxes"
        )
        goes_right = "get(features, feature) > threshold"
        return self._join(rows, active_nodes, "left").selectExpr(
            *rows.drop("path", "box").columns,
            f"path || CASE {goes_right} WHEN true THEN 'R' WHEN false THEN 'L' ELSE '' END path",
            f"get(boxes, IF({goes_right}, 1, 0)) box",
        )

    def refined(self, rows: DataFrame, classes: list[int]) -> "Level":
        """Return the level after comparing each split with every threshold in its candidate bins (``rivals``)."""
        nodes_to_refine = self.nodes.where("size(rivals) > 0").select(
            "path", "counts", "rivals"
        )
        matching_bins = (
            "filter(rivals, bin -> features[bin.feature] BETWEEN bin.low AND bin.high)"
        )
        bin_rows = self._join(rows, nodes_to_refine, "inner").selectExpr(
            "*", f"inline({matching_bins})"
        )
        value = expr("features[feature] + 0D").alias("value")
        key = ["path", "feature", "low"]
        value_counts = bin_rows.groupBy(*key, value, "label", "counts", "below").agg(
            F.sum("weight").alias("weight")
        )
        ordered = value_counts.repartition(*key).sortWithinPartitions(*key, "value")
        splits = ordered.withColumn("bin", xxhash64(*key)).mapInArrow(
            partial(cuts_through_bins, classes), SPLIT_SCHEMA
        )
        schema = to_arrow_schema(StructType.fromDDL(LEVEL_SCHEMA))

        def refine_node(node: pa.Table, candidates: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(
                [with_best_split(node.to_pylist()[0], candidates.to_pylist())], schema
            )

        refined_df = (
            self.nodes.groupBy("path")
            .cogroup(splits.groupBy("path"))
            .applyInArrow(refine_node, LEVEL_SCHEMA)
        )
        return Level(checkpoint(refined_df), self.size)

    def _join(self, rows: DataFrame, nodes: DataFrame, how: str) -> DataFrame:
        if self.size <= MAX_BROADCAST_BYTES:
            return rows.join(broadcast(nodes), "path", how)
        return skew_join(rows, nodes, ["path"], how)


class UpperTree(NamedTuple):
    """Tree levels from the root down, and distinct ``features, label`` rows with their ``weight`` and final ``path``.

    The top levels store their nodes as Arrow tables.
    """

    classes: list[int]
    levels: list[pa.Table | Level]
    rows: DataFrame

    def nodes(self) -> DataFrame:
        """Return one row per node, with its per-class row ``counts``."""
        level_dfs = [level.nodes for level in self.levels if isinstance(level, Level)]
        if top_levels := [
            level for level in self.levels if isinstance(level, pa.Table)
        ]:
            level_dfs.append(
                self.rows.sparkSession.createDataFrame(
                    pa.concat_tables(top_levels).combine_chunks(), LEVEL_SCHEMA
                )
            )
        return (
            _balanced_union(level_dfs)
            .where("feature IS NOT NULL OR boxes IS NULL")
            .drop("boxes", "below", "rivals")
        )

    def rows_in_branches(self) -> DataFrame:
        """Return the rows at nodes flagged ``is_branch``. A join is needed only if some levels are DataFrames."""
        rows = self.rows.drop("box")
        if any(isinstance(level, Level) for level in self.levels):
            return lookup_join(
                rows, self.nodes().where("is_branch").select("path"), ["path"]
            )
        paths = (
            path
            for level in self.levels
            for path in level["path"].filter(level["is_branch"]).to_pylist()
        )
        return rows.where(f"path IN ({', '.join(map(repr, paths)) or 'NULL'})")


def grow_upper_tree(
    rows: DataFrame,
    max_depth: float = np.inf,
    branch_rows: int = 0,
    exact: bool = False,
) -> UpperTree:
    """Split each node until it is pure, has a single distinct feature vector, or reaches ``max_depth``.

    Nodes with at most ``branch_rows`` distinct rows are flagged ``is_branch`` instead of being split. Each split uses
    the best bin boundary or, if ``exact`` is set, the best of all thresholds.
    """
    # Binning does not affect an exact tree, so use enough bins that each holds at most one task's share of the rows.
    n_bins = (
        min(MAX_BINS, max(BINS, get_shuffle_partitions(rows.sparkSession)))
        if exact
        else BINS
    )
    # Approximate bin edges also suffice for it, avoiding the windows, join and broadcast that exact quantiles need.
    quantile_fn = sketched_quantiles if exact else exact_quantiles
    classes = get_classes(rows)
    quantiles = quantile_fn(rows, np.linspace(0, 1, n_bins + 1)).T
    evaluate_node = partial(
        judge_node, max_depth=max_depth, branch_rows=branch_rows, exact=exact
    )
    distinct_rows = checkpoint(
        rows.groupBy("features", "label").agg(count("*").alias("weight"))
    )
    top = TopLevels(
        classes, quantiles, {}, {"": {"low": quantiles[:, 0], "high": quantiles[:, -1]}}
    )
    levels = []
    # Worst-case node size, reached when every bin is a candidate.
    max_node_bytes = quantiles.size * (64 + 8 * len(classes))
    with CachedBlocks(distinct_rows, block_rows=TOP_BLOCK_ROWS) as blocks:
        while (
            top.boxes
            and len(top.boxes) * max_node_bytes <= MAX_BROADCAST_BYTES
            and len(top.splits) < MAX_TOP_SPLITS
        ):
            levels.append(top.refined(blocks, top.judged(blocks, evaluate_node)))
            top = top.descend(levels[-1])
    tree = UpperTree(classes, levels, top.place(distinct_rows))
    return _grow_with_joins(tree, quantiles, evaluate_node) if top.boxes else tree


def _grow_with_joins(
    tree: UpperTree, quantiles: np.ndarray, evaluate: Callable[[str, Histogram], dict]
) -> UpperTree:
    """Grow the rest of the upper tree using joins, which support any number of nodes per level."""
    classes = tree.classes
    schema = to_arrow_schema(StructType.fromDDL(LEVEL_SCHEMA))
    shape = (*quantiles.shape, len(classes))

    def evaluate_group(counts: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [
                evaluate(
                    counts["path"][0].as_py(), _to_histogram(counts, classes, shape)
                )
            ],
            schema,
        )

    routed = checkpoint(tree.rows)
    levels = list(tree.levels)
    finished_dfs = []
    n_candidates = coalesce(array_size("rivals"), lit(0))
    node_bytes = (
        length("path")
        + array_size("boxes") * (64 + 16 * len(quantiles))
        + n_candidates * (64 + 8 * len(classes))
    )
    while True:
        nodes, metrics = checkpoint_with_metrics(
            _count_bins(routed.where("box IS NOT NULL"), quantiles)
            .groupBy("path")
            .applyInArrow(evaluate_group, LEVEL_SCHEMA),
            size=F.sum(node_bytes),
            rivals=F.sum(n_candidates),
        )
        if not metrics["size"]:
            return UpperTree(
                classes,
                [*levels, Level(nodes, 0)],
                _balanced_union([*finished_dfs, routed]),
            )
        level = Level(nodes, metrics["size"])
        level = level.refined(routed, classes) if metrics["rivals"] else level
        levels.append(level._replace(nodes=checkpoint_with_size_stats(level.nodes)))
        routed = levels[-1].descend(routed)
        if level.size > MAX_BROADCAST_BYTES or len(levels) % LEVELS_PER_CHECKPOINT == 0:
            routed, metrics = checkpoint_with_metrics(
                routed, rows=count("*"), moving=count("box")
            )
            # Once most rows have reached their final node, split them off so deeper levels process only active rows.
            if 2 * metrics["moving"] < metrics["rows"]:
                finished_dfs.append(routed.where("box IS NULL"))
                routed = routed.where("box IS NOT NULL")


def _balanced_union(tables: list[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree, so each plan is analysed a few times rather than once per later union."""
    half = len(tables) // 2
    return (
        _balanced_union(tables[:half]).union(_balanced_union(tables[half:]))
        if half
        else tables[0]
    )


def _count_bins(rows: DataFrame, quantiles: np.ndarray) -> DataFrame:
    """Aggregate the total ``weight``, number of ``rows`` and value range by ``path, feature, bin, label``."""

    @arrow_udf("array<int>")
    def bin_features(features: pa.Array, box: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            assign_bins(
                quantiles,
                *map(to_matrix, (features, box.field("low"), box.field("high"))),
            )
        )

    exploded = rows.select(
        "*", posexplode_outer(bin_features("features", "box")).alias("feature", "bin")
    )
    agg_exprs = (
        "sum(weight) weight",
        "count(*) rows",
        "min(features[feature]) low",
        "max(features[feature]) high",
    )
    return exploded.groupBy("path", "feature", "bin", "label").agg(
        *map(expr, agg_exprs)
    )


def _to_histogram(table: pa.Table, classes: list[int], shape: tuple) -> Histogram:
    """Build a histogram from the ``_count_bins`` output for one node."""
    columns = ("feature", "bin", "label", "rows", "weight", "low", "high")
    features, bins, labels, counts, *stats = (to_numpy(table[name]) for name in columns)
    return Histogram.of(
        shape,
        counts[features == 0].sum(),
        (features, bins, np.searchsorted(classes, labels)),
        *stats,
    )
