"""Grow any number of tree levels that each have few open nodes.

Noisy labels produce deep, narrow trees, since most splits separate only a few rows from a large node. Joining the rows
with each such level costs the Spark driver a dozen jobs, with their plans, broadcasts and checkpoints. This module
ships the splits in the task closure instead, so the cached rows are unchanged and every level runs the same two small
query plans.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.functions.arrays import group_indices_by_key, to_matrix, to_numpy
from tallyloom.operators.models.binned_splits import (
    BOX_TYPE,
    SPLIT_SCHEMA,
    LEVEL_SCHEMA,
    Histogram,
    select_best_split,
    assign_bins,
    cuts_through_bins,
    with_best_split,
)
from tallyloom.parallel.generators import with_column_computed_once
from tallyloom.parallel.passes import Block, CachedBlocks

NODE_BOX_SCHEMA = f"path string, box {BOX_TYPE}"
VALUE_SCHEMA = "bin bigint, value double, label bigint, weight bigint"


class TopLevels(NamedTuple):
    """The ``splits`` so far (feature and threshold) and the bounding ``boxes`` of unevaluated nodes, keyed by path.

    Each pass scans blocks of distinct ``features, label`` rows with their ``weight``.
    """

    classes: list[int]
    quantiles: np.ndarray
    splits: dict[str, tuple[int, float]]
    boxes: dict[str, dict]

    def judged(
        self, blocks: CachedBlocks, evaluate_node: Callable[[str, Histogram], dict]
    ) -> pa.Table:
        """Evaluate each open node in the task that merges its partial histograms."""
        paths = list(self.boxes)
        schema = _arrow_schema(LEVEL_SCHEMA)
        find_slots = self._finder(paths)
        shape = (*self.quantiles.shape, len(self.classes))

        def build_histograms(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
            totals = {}
            for points, labels, weights in blocks:
                for slot, row_idx in _group_by_slot(find_slots(points)):
                    path = paths[slot]
                    values = points[row_idx]
                    box = self.boxes[paths[slot]]
                    bins = assign_bins(
                        self.quantiles,
                        values,
                        np.array([box["low"]]),
                        np.array([box["high"]]),
                    )
                    cells = (
                        np.arange(shape[0]),
                        bins,
                        np.searchsorted(self.classes, labels[row_idx, None]),
                    )
                    histogram = Histogram.of(
                        shape,
                        len(row_idx),
                        cells,
                        weights[row_idx, None],
                        values,
                        values,
                    )
                    totals[path] = (
                        totals[path].merge(histogram) if path in totals else histogram
                    )
            for path, total in totals.items():
                yield pa.record_batch(
                    {"path": [path], "histogram": [pickle.dumps(tuple(total))]}
                )

        def evaluate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = (
                part
                for batch in batches
                for part in zip(batch["path"].to_pylist(), batch["histogram"])
            )
            for path, group in groupby(parts, itemgetter(0)):
                total = reduce(
                    Histogram.merge,
                    (Histogram(*pickle.loads(part.as_buffer())) for _, part in group),
                )
                yield pa.RecordBatch.from_pylist([evaluate_node(path, total)], schema)

        histograms = blocks.map(build_histograms, "path string, histogram binary")
        return (
            histograms.repartition("path")
            .sortWithinPartitions("path")
            .mapInArrow(evaluate, LEVEL_SCHEMA)
            .toArrow()
        )

    def refined(self, blocks: CachedBlocks, level: pa.Table) -> pa.Table:
        """Refine each node's split by comparing it with every split inside its candidate bins (``rivals``)."""
        nodes = level.drop_columns("rivals").to_pylist()
        candidates = defaultdict(list)
        bin_lists = level["rivals"].combine_chunks()
        if len(flat_bins := bin_lists.flatten()):
            bins = pa.RecordBatch.from_struct_array(flat_bins)
            node_idx = to_numpy(pc.list_parent_indices(bin_lists))
            for split in (
                self._cuts(blocks, nodes, bins, node_idx).toArrow().to_pylist()
            ):
                candidates[split["path"]].append(split)
        return pa.Table.from_pylist(
            [with_best_split(node, candidates[node["path"]]) for node in nodes],
            level.schema,
        )

    def descend(self, nodes: pa.Table) -> Self:
        """Return a copy extended by one level of evaluated nodes."""
        splits, boxes = dict(self.splits), {}
        for node in nodes.to_pylist():
            if node["feature"] is not None:
                splits[node["path"]] = node["feature"], node["threshold"]
                boxes |= {
                    node["path"] + branch: box
                    for branch, box in zip("LR", node["boxes"])
                }
            elif node["boxes"]:
                boxes[node["path"]] = node["boxes"][0]
        return self._replace(splits=splits, boxes=boxes)

    def place(self, df: DataFrame) -> DataFrame:
        """Add the ``path`` and bounding ``box`` of each row's node. ``box`` is null if the node is no longer open."""
        leaves = [
            path for path in _with_children(self.splits) if path not in self.splits
        ]
        find_slots = self._finder(leaves)
        nodes = pa.array(
            [(path, self.boxes.get(path)) for path in leaves],
            pa.struct(_arrow_schema(NODE_BOX_SCHEMA)),
        )

        @arrow_udf(NODE_BOX_SCHEMA)
        def assign_node(features: pa.Array) -> pa.Array:
            return nodes.take(find_slots(to_matrix(features)))

        return with_column_computed_once(df, "place", assign_node("features")).select(
            *df.columns, "place.*"
        )

    def _cuts(
        self,
        blocks: CachedBlocks,
        nodes: list[dict],
        bins: pa.RecordBatch,
        node_idx: np.ndarray,
    ) -> DataFrame:
        """Stream the values in the candidate bins in sorted order. Each task emits only its best split per node."""
        find_slots = self._finder([node["path"] for node in nodes])
        schema = _arrow_schema(SPLIT_SCHEMA)
        features, lows, highs = (
            to_numpy(bins[name]) for name in ("feature", "low", "high")
        )
        classes = self.classes
        totals = {node["path"]: node["counts"] for node in nodes}
        node_bins = defaultdict(list)
        node_counts = pa.record_batch(
            {"path": list(totals), "counts": list(totals.values())}
        )
        for feature_bins in group_indices_by_key(node_idx, features):
            node_bins[node_idx[feature_bins[0]]].append(feature_bins)

        def extract_values(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
            for points, labels, weights in blocks:
                matches = []
                for slot, row_idx in _group_by_slot(find_slots(points)):
                    for feature_bins in node_bins[slot]:
                        values = points[row_idx, features[feature_bins[0]]]
                        bin_idx = feature_bins[
                            lows[feature_bins].searchsorted(values, "right") - 1
                        ]
                        in_bin = (lows[bin_idx] <= values) & (values <= highs[bin_idx])
                        matches.append(
                            (bin_idx[in_bin], values[in_bin], row_idx[in_bin])
                        )
                if matches:
                    bin_idx, values, rows = map(np.concatenate, zip(*matches))
                    key = {
                        "bin": bin_idx,
                        "value": values,
                        "label": labels[rows].astype(np.int64),
                    }
                    grouped = pa.table(key | {"weight": weights[rows]}).group_by(
                        list(key), use_threads=False
                    )
                    summed = grouped.aggregate([("weight", "sum")]).select(
                        [*key, "weight_sum"]
                    )
                    yield from summed.rename_columns([*key, "weight"]).to_batches()

        def enrich(batch: pa.RecordBatch) -> pa.RecordBatch:
            bin_idx = to_numpy(batch["bin"])
            parts = batch, bins.take(bin_idx), node_counts.take(node_idx[bin_idx])
            return pa.record_batch(
                {name: part[name] for part in parts for name in part.column_names}
            )

        def find_best_splits(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            splits = (
                row
                for batch in cuts_through_bins(classes, map(enrich, batches))
                for row in batch.to_pylist()
            )
            for path, node_splits in groupby(splits, itemgetter("path")):
                yield pa.RecordBatch.from_pylist(
                    [select_best_split(node_splits, totals[path])], schema
                )

        sorted_df = (
            blocks.map(extract_values, VALUE_SCHEMA)
            .repartition("bin")
            .sortWithinPartitions("bin", "value")
        )
        return sorted_df.mapInArrow(find_best_splits, SPLIT_SCHEMA)

    def _finder(self, paths: Sequence[str]) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps each point to its slot: the index of its node in ``paths``, or -1 if absent."""
        ancestors = sorted(
            {path[:depth] for path in paths for depth in range(len(path))}
        )
        left_by_path = {path: 2 * idx + 1 for idx, path in enumerate(ancestors)}
        all_paths = _with_children(ancestors)
        slot_by_path = {path: slot for slot, path in enumerate(paths)}
        left, slots = np.array(
            [
                (left_by_path.get(path, 0), slot_by_path.get(path, -1))
                for path in all_paths
            ]
        ).T
        feature, threshold = map(
            np.array, zip(*(self.splits.get(path, (0, 0.0)) for path in all_paths))
        )
        return lambda points: slots[find_leaves(left, feature, threshold, points)]


def find_leaves(
    left: np.ndarray, feature: np.ndarray, threshold: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Traverse the tree from node 0 and return each point's leaf index.

    ``left`` holds the index of each node's left child, or 0 for a leaf. The right child is at the next index.
    """
    node_idx = np.zeros(len(points), np.int32)
    active = np.arange(len(points))
    while len(active := active[left[node_idx[active]] > 0]):
        current = node_idx[active]
        node_idx[active] = left[current] + (
            points[active, feature[current]] > threshold[current]
        )
    return node_idx


def _group_by_slot(slots: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    assigned = np.flatnonzero(slots >= 0)
    return (
        (slots[assigned[group[0]]], assigned[group])
        for group in group_indices_by_key(slots[assigned])
    )


def _with_children(paths: Iterable[str]) -> list[str]:
    """Return the root path followed by the left and right children of each path."""
    return ["", *(path + branch for path in paths for branch in "LR")]


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
