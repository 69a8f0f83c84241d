"""Exact density clustering (DBSCAN, Ester et al. 1996) that never lists the pairs within a dense region.

1. One nearest-neighbour search settles, for all settings, which points are core points. A point that is not has fewer
   than ``min_samples`` others in reach, so the same short list also holds every core point that it can join.
2. Core points are put on a grid whose cells have a diagonal just under ``eps``. All points of a cell are connected, so
   a cell travels as one row with a bounding box, however many points it holds (Gan and Tao 2015).
3. Tiles of cells are linked in parallel. The boxes prove or refute nearly every link. Only those that they leave
   open, and that no other path has made already, are checked point by point.
4. Connected components join the tiles' pieces into clusters.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    rint,
    struct,
)

from tallyloom.functions.arrays import group_indices_by_key, to_numpy
from tallyloom.functions.vectors import array_from_exprs, squared_distance
from tallyloom.operators.clustering.components import (
    connected_components,
    local_connected_components,
)
from tallyloom.operators.features import get_num_features
from tallyloom.operators.neighbors.index import NeighborIndex
from tallyloom.operators.neighbors.kdtree import KdTree
from tallyloom.parallel.skew import HotKeys, salted_join
from tallyloom.parallel.workspace import checkpoint, checkpoint_with_metrics

NOISE = -1

CROWDED_CELL_POINTS = 10_000
CELLS_PER_TILE = 1 << 14
CELLS_PER_TASK = 200_000
MIN_CELLS_PER_TASK = 1_000
TILES_PER_STRIP = 16

# Keeps a cell's diagonal below eps even after rounding.
CELL_SLACK = 0.999

LINK_SCHEMA = (
    "graph int, leader bigint, piece bigint, at_home boolean, doubted_by bigint"
)


class DbscanParams(NamedTuple):
    """A core point has at least ``min_samples`` points, itself included, at a distance of at most ``eps``."""

    min_samples: int
    eps: float


def dbscan(rows: DataFrame, min_samples: int = 5, eps: float = 0.5) -> DataFrame:
    """``id, cluster, is_core`` for a feature table with a few features.

    A cluster is named by its lowest core id. Any other point takes the lowest cluster among the core points within
    ``eps``, or ``NOISE``, so the result does not depend on the order of the rows.
    """
    return dbscan_sweep(rows, [DbscanParams(min_samples, eps)]).drop(
        "min_samples", "eps"
    )


def dbscan_sweep(rows: DataFrame, settings: Sequence[DbscanParams]) -> DataFrame:
    """``dbscan`` for several settings in the same jobs, with the columns ``min_samples`` and ``eps`` in front."""
    if any(setting.min_samples < 1 or setting.eps <= 0 for setting in settings):
        raise ValueError(f"min_samples and eps must be positive: {settings}")
    # Each setting has its own graph of core points, numbered by the setting's position.
    min_samples = lit([setting.min_samples for setting in settings])[col("graph")]
    eps = lit([float(setting.eps) for setting in settings])[col("graph")]

    index = NeighborIndex.build(rows, max(setting.min_samples for setting in settings))
    points = checkpoint(index.search(rows.select("id", "features")))
    points = points.withColumn("graph", explode(lit(list(range(len(settings))))))
    is_core = coalesce(
        get("neighbors", min_samples - 1).squared_distance <= eps * eps, lit(False)
    )
    cores = checkpoint(
        _label_core_points(
            points.filter(is_core).select("graph", "id", "features"),
            eps,
            get_num_features(rows),
        )
    )

    others = points.filter(~is_core)
    in_reach = others.select(
        "graph", "id", inline("neighbors").alias("squared", "core_id")
    )
    in_reach = in_reach.filter(
        (col("squared") <= eps * eps) & (col("core_id") != col("id"))
    )
    offers = in_reach.join(
        cores.withColumnRenamed("id", "core_id"), ["core_id", "graph"]
    ).drop("core_id", "squared")
    offers = offers.unionByName(others.select("graph", "id"), allowMissingColumns=True)
    attached = offers.groupBy("id", "graph").agg(
        coalesce(F.min("cluster"), lit(NOISE)).alias("cluster")
    )

    labelled = cores.withColumn("is_core", lit(True)).unionByName(
        attached.withColumn("is_core", lit(False))
    )
    return labelled.select(
        min_samples.alias("min_samples"), eps.alias("eps"), "id", "cluster", "is_core"
    )


def _label_core_points(cores: DataFrame, eps: Column, width: int) -> DataFrame:
    """``graph, id, cluster`` for the core points of each setting."""
    axes = [f"cell_{pos}" for pos in range(width)]
    cell = [*axes, "graph"]
    side = eps * (CELL_SLACK / math.sqrt(width))
    cores = cores.withColumns(
        {axis: rint(col("features")[pos] / side) + 0.0 for pos, axis in enumerate(axes)}
    )
    boxes = cores.groupBy(*cell).agg(
        F.min("id").alias("leader"),
        count("*").alias("points"),
        array_from_exprs(f"min(features[{pos}])" for pos in range(width)).alias("low"),
        array_from_exprs(f"max(features[{pos}])" for pos in range(width)).alias("high"),
    )
    cells, seen = checkpoint_with_metrics(
        boxes.withColumn("eps", eps), count=count("*"), fullest=F.max("points")
    )
    any_crowded = (seen["fullest"] or 0) >= CROWDED_CELL_POINTS
    crowded = (
        HotKeys.of(cores, cell, CROWDED_CELL_POINTS) if any_crowded else HotKeys(cell)
    )

    links, found = checkpoint_with_metrics(
        _link_tiles(cells, axes, seen["count"]), doubts=count("doubted_by")
    )
    pieces = (
        links.filter("at_home")
        .join(cells, ["leader", "graph"])
        .select("leader", "piece", *cell)
    )
    ties = links.filter("NOT at_home AND doubted_by IS NULL").select(
        "graph", "leader", "piece"
    )
    if found["doubts"]:
        ties = ties.unionByName(
            _verify_links(links.filter("doubted_by IS NOT NULL"), cells, cores, crowded)
        )

    tile = _tile_side(width)
    place = array(
        rint(col(axes[0]) / (TILES_PER_STRIP * tile)), rint(col(axes[-1]) / tile)
    )
    edges = ties.withColumnRenamed("piece", "a").join(
        pieces.withColumnRenamed("piece", "b"), ["leader", "graph"]
    )
    clusters = connected_components(edges.withColumn("place", place))
    named = pieces.join(
        clusters.withColumnRenamed("node", "piece"), ["piece", "graph"], "left"
    )
    named = named.select(*cell, coalesce("component", "piece").alias("cluster"))
    return salted_join(cores.drop("features"), named, crowded).select(
        "graph", "id", "cluster"
    )


def _link_tiles(cells: DataFrame, axes: Sequence[str], n_cells: int) -> DataFrame:
    """Rows that tie a cell, named by its lowest id ``leader``, to a connected ``piece`` of one tile.

    Every cell has one row ``at_home``. A cell near a border is also sent to the adjacent tiles, where it gives further
    rows. A row ``doubted_by`` another cell holds only if the two cells have points within ``eps`` of each other.
    """
    side = _tile_side(len(axes))
    halo = math.isqrt(len(axes)) + 1
    tiles = [f"tile_{pos}" for pos in range(len(axes))]
    for axis, tile in zip(axes, tiles):
        reached = array_from_exprs(
            f"rint(({axis} + {step}) / {side}) + 0D" for step in (-halo, 0, halo)
        )
        cells = cells.withColumn(tile, explode(array_distinct(reached)))
    at_home = expr(
        " AND ".join(
            f"{tile} = rint({axis} / {side})" for axis, tile in zip(axes, tiles)
        )
    )

    busy = min(
        cells.sparkSession.sparkContext.defaultParallelism,
        n_cells // MIN_CELLS_PER_TASK,
    )
    by_tile = cells.repartition(
        max(1, busy, math.ceil(n_cells / CELLS_PER_TASK)), *tiles, "graph"
    )
    boxes = by_tile.withColumns({"at_home": at_home, "cell": array(*axes)}).drop(
        "points", *axes, *tiles
    )
    return boxes.mapInArrow(_link_boxes, LINK_SCHEMA)


def _link_boxes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (held := list(batches)):
        return
    table = pa.Table.from_batches(held).sort_by("leader")
    names = ["graph", "leader", "piece", "at_home", "doubted_by"]
    for positions in group_indices_by_key(to_numpy(table["graph"])):
        boxes = table.take(positions).select(
            ["graph", "leader", "at_home", "cell", "low", "high", "eps"]
        )
        graph, leader, at_home, cell, low, high, eps = map(to_numpy, boxes.columns)
        a, b, proven = _candidate_links(cell, low, high, eps[0])
        piece = leader[local_connected_components(len(leader), a[proven], b[proven])]
        yield pa.record_batch(
            [graph, leader, piece, at_home, pa.nulls(len(leader), pa.int64())],
            names=names,
        )
        undecided = (piece[a] != piece[b]) & at_home[a]
        a, b = a[undecided], b[undecided]
        yield pa.record_batch(
            [graph[b], leader[b], piece[a], np.zeros(len(b), bool), leader[a]],
            names=names,
        )


def _candidate_links(
    cell: np.ndarray, low: np.ndarray, high: np.ndarray, eps: float
) -> tuple[np.ndarray, ...]:
    """The pairs of boxes within ``eps`` of each other, and for each whether two of their points must be as well."""
    width, found = cell.shape[1], []
    for a, b, _ in KdTree.index(cell).pairs_within(
        cell, np.full(len(cell), 4 * width + 0.5)
    ):
        a, b = a[a < b], b[a < b]
        gap = np.maximum(low[a] - high[b], low[b] - high[a])
        span = np.maximum(high[a] - low[b], high[b] - low[a])
        possible = np.square(np.maximum(gap, 0)).sum(axis=1) <= eps * eps
        # Two facing walls each touch a point. Those points differ by the gap there, and at most by the span elsewhere.
        at_most = [
            np.square(np.where(np.arange(width) == axis, gap, span)).sum(axis=1)
            for axis in range(width)
        ]
        found.append(
            (a[possible], b[possible], (np.min(at_most, axis=0) <= eps * eps)[possible])
        )
    return tuple(map(np.concatenate, zip(*found)))


def _verify_links(
    doubted: DataFrame, cells: DataFrame, cores: DataFrame, crowded: HotKeys
) -> DataFrame:
    """Keep the doubted links that two points bear out.

    Copies are merged first, and only points within ``eps`` of the other cell's box are tried. Crowded cells are cut
    into parts that meet in separate tasks, and the semi join stops at a point's first partner.
    """
    cell = crowded.columns
    link = ["leader", "doubted_by", "piece", "graph"]
    width, eps = len(cell) - 1, col("eps")
    parts = ceil(col("points") / CROWDED_CELL_POINTS).alias("parts")
    boxes = cells.select("leader", "graph", struct(*cell, "low", "high", "eps", parts))
    for side, leader in (("a", "doubted_by"), ("b", "leader")):
        doubted = doubted.join(boxes.toDF(leader, "graph", side), [leader, "graph"])
    doubted, places = checkpoint(doubted), cores.select(*cell, "features").distinct()

    def points_of(own: str, other: str) -> DataFrame:
        wanted = doubted.select(
            *link,
            *(f"{own}.{axis}" for axis in cell[:-1]),
            f"{own}.parts",
            f"{own}.eps",
            other,
        )
        in_box = array_from_exprs(
            f"least(greatest(features[{i}], {other}.low[{i}]), {other}.high[{i}])"
            for i in range(width)
        )
        near = salted_join(places, wanted, crowded).withColumn("in_box", in_box)
        return near.filter(
            squared_distance("features", "in_box", width) <= eps * eps
        ).selectExpr(
            *link,
            "eps",
            "features",
            f"pmod(xxhash64(features), parts) {own}_part",
            f"explode(sequence(0, {other}.parts - 1)) {other}_part",
        )

    same_task = [
        col(f"a.{key}") == col(f"b.{key}") for key in (*link, "a_part", "b_part")
    ]
    close = squared_distance("a.features", "b.features", width) <= expr("a.eps * a.eps")
    borne_out = (
        points_of("a", "b")
        .alias("a")
        .join(points_of("b", "a").alias("b"), [*same_task, close], "left_semi")
    )
    return borne_out.select("graph", "leader", "piece").distinct()


def _tile_side(width: int) -> int:
    return max(8, round(CELLS_PER_TILE ** (1 / width)))
