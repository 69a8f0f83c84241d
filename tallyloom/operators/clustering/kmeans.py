"""K-means on a feature table.

The ``pyspark.ml`` implementation does not accept initial centres, and its initialisation depends on the partitioning.
Here each iteration is a single aggregation that shuffles only partial sums, and the clusters are reproducible.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, col, count, desc, posexplode_outer

from tallyloom.functions.arrays import find_nearest_centres, sum_by_group, to_numpy
from tallyloom.functions.vectors import (
    array_from_exprs,
    literal,
    nearest_centre,
    squared_distance,
)
from tallyloom.operators.features import get_num_features
from tallyloom.operators.sampling import WeightedReservoir
from tallyloom.parallel.passes import fold
from tallyloom.parallel.skew import lookup_join, top_per_group
from tallyloom.parallel.small import local_table
from tallyloom.parallel.workspace import cached, checkpoint

log = logging.getLogger(__name__)

N_MICRO_CLUSTERS = 600
N_SAMPLING_PASSES = 3
N_RESTARTS = 20


@dataclass(frozen=True)
class KMeansModel:
    """Cluster centres, one per row. A cluster's id is its zero-based row index."""

    centres: np.ndarray

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the nearest centre's ``cluster`` and the ``squared_distance`` to it. Ties go to the lowest cluster id."""
        assigned = df.withColumn("nearest", nearest_centre("features", self.centres))
        return assigned.select(
            *df.columns, "nearest.cluster", "nearest.squared_distance"
        )

    def centre_of(self, cluster: Column) -> Column:
        """Look up the coordinates of a cluster's centre."""
        centres_array = array_from_exprs(
            f"array({', '.join(map(literal, centre))})" for centre in self.centres
        )
        return centres_array.cast("array<array<double>>")[cluster]


class LloydIteration(NamedTuple):
    """The result of one Lloyd iteration. Assigning rows with ``before`` gives ``sizes``, ``cost`` and the new means.

    ``converged`` is set on the iteration at which ``fit_kmeans`` met its tolerance.
    """

    before: KMeansModel
    sizes: np.ndarray
    cost: float
    after: KMeansModel
    converged: bool = False

    @property
    def gain(self) -> float:
        """The reduction in the sum of squared distances from updating the centres."""
        return self.sizes @ np.square(self.after.centres - self.before.centres).sum(
            axis=1
        )


def init_centres_from_first_rows(df: DataFrame, k: int) -> KMeansModel:
    """Initialise centres from the ``k`` rows with the lowest ids, or from all rows if there are fewer."""
    first_rows = df.orderBy("id").select("features").take(k)
    return KMeansModel(
        np.array([row.features for row in first_rows]).reshape(
            len(first_rows), get_num_features(df)
        )
    )


def iterate_lloyd(df: DataFrame, model: KMeansModel) -> Iterator[LloydIteration]:
    """Lazily yield an infinite sequence of Lloyd iterations. An empty cluster keeps its centre."""
    k, n_features = model.centres.shape
    sums = array_from_exprs(f"sum(features[{pos}])" for pos in range(n_features)).alias(
        "sums"
    )
    while True:
        grouped = model.transform(df.select("features")).groupBy("cluster")
        totals = grouped.agg(
            count("*").alias("size"), F.sum("squared_distance").alias("cost"), sums
        ).toArrow()
        centres = model.centres.copy()
        sizes = np.zeros(k, int)
        if totals.num_rows:
            cluster_ids = to_numpy(totals["cluster"])
            sizes[cluster_ids] = to_numpy(totals["size"])
            centres[cluster_ids] = to_numpy(totals["sums"]) / sizes[cluster_ids, None]
        iteration = LloydIteration(
            model, sizes, to_numpy(totals["cost"]).sum(), KMeansModel(centres)
        )
        yield iteration
        model = iteration.after


def centre_history(
    spark: SparkSession, iterations: Sequence[LloydIteration]
) -> DataFrame:
    """Return ``round, cluster, size, centre``: each cluster's row count and updated centre per iteration (1-based)."""
    rows = (
        (round_number, cluster, size, centre)
        for round_number, iteration in enumerate(iterations, start=1)
        for cluster, (size, centre) in enumerate(
            zip(iteration.sizes, iteration.after.centres)
        )
    )
    return local_table(
        spark, rows, "round int, cluster int, size bigint, centre array<double>"
    )


def assignment_history(
    df: DataFrame, iterations: Sequence[LloydIteration]
) -> DataFrame:
    """Return ``round, id, cluster``: each row's cluster assignment per iteration, computed in a single scan."""
    clusters = array(
        *(
            nearest_centre("features", iteration.before.centres).cluster
            for iteration in iterations
        )
    )
    exploded = df.select("id", clusters.alias("clusters")).select(
        "id", posexplode_outer("clusters")
    )
    return exploded.selectExpr("pos + 1 round", "id", "col cluster")


def fit_kmeans(
    df: DataFrame,
    k: int,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_iterations: int = 100,
) -> LloydIteration:
    """Fit ``k`` centres (fewer, if there are fewer distinct rows) and return the last iteration.

    The restarts needed to avoid a poor local optimum run on micro-clusters. Only the best result is then refined on
    the full table, until the relative cost reduction of an iteration is at most ``tolerance``.
    """
    with cached(df.select("id", "features")) as cached_df:
        micro_clusters = fit_micro_clusters(
            cached_df, max(N_MICRO_CLUSTERS, 10 * k), seed
        )
        non_empty = micro_clusters.sizes > 0
        initial_centres = fit_weighted_kmeans(
            micro_clusters.after.centres[non_empty],
            micro_clusters.sizes[non_empty],
            k,
            seed,
        )
        for iteration in islice(
            iterate_lloyd(cached_df, KMeansModel(initial_centres)), max_iterations
        ):
            if iteration.gain <= tolerance * iteration.cost:
                return iteration._replace(converged=True)
    log.warning("k-means had not converged after %d iterations", max_iterations)
    return iteration


def fit_micro_clusters(
    df: DataFrame, max_clusters: int, seed: int = 0
) -> LloydIteration:
    """Summarise all rows as at most ``max_clusters`` micro-clusters.

    Initial centres are sampled in a few passes, with probability proportional to the squared distance from the centres
    already chosen, so that outlying groups get their own (k-means||, Bahmani et al. 2012).
    """
    centres = np.empty((0, get_num_features(df)))
    for pass_index in range(N_SAMPLING_PASSES):
        sampled = _sample_distant_rows(
            df,
            centres,
            max_clusters // N_SAMPLING_PASSES,
            seed * N_SAMPLING_PASSES + pass_index,
        )
        centres = np.unique(np.vstack([centres, sampled]), axis=0)
    return next(iterate_lloyd(df, KMeansModel(centres)))


def fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int = 0
) -> np.ndarray:
    """Return the lowest-cost centres from ``N_RESTARTS`` runs of k-means++ on a small set of weighted points."""
    if len(points) <= k:
        return points
    rng = np.random.default_rng(seed)
    results = []
    for _ in range(N_RESTARTS):
        centres, sampling_weights = points[:0], weights
        while len(centres) < k and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * find_nearest_centres(points, centres)[1]
        results.append(refine_weighted_centres(points, weights, centres))
    return min(
        results, key=lambda centres: weights @ find_nearest_centres(points, centres)[1]
    )


def refine_weighted_centres(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm on a small set of weighted points until it converges or a cluster would become empty."""
    previous = centres
    for _ in range(100):
        assignments = find_nearest_centres(points, centres)[0]
        cluster_weights = np.bincount(assignments, weights, len(centres))
        if not cluster_weights.all():
            return previous
        previous = centres
        centres = (
            sum_by_group(points * weights[:, None], assignments, len(centres))
            / cluster_weights[:, None]
        )
        if np.array_equal(previous, centres):
            break
    return centres


def cluster_exemplars(df: DataFrame, fitted: LloydIteration, n: int = 5) -> DataFrame:
    """Add ``cluster``, the ``squared_distance`` to its mean, and ranks for its ``n`` nearest and farthest members.

    ``near_rank`` and ``far_rank`` start at 1 and are null for other members. Ties go to the lowest id.
    """
    assigned = fitted.before.transform(df).withColumn(
        "mean", fitted.after.centre_of(col("cluster"))
    )
    distance = squared_distance("features", "mean", get_num_features(df))
    members = checkpoint(
        assigned.withColumn("squared_distance", distance).drop("features", "mean")
    )
    ranked = members
    for rank_col, order in (
        ("near_rank", asc("squared_distance")),
        ("far_rank", desc("squared_distance")),
    ):
        exemplars = top_per_group(
            members, ["cluster"], [order, "id"], n, rank=rank_col
        ).select("id", rank_col)
        ranked = lookup_join(ranked, exemplars, ["id"], "left")
    return ranked


def _sample_distant_rows(
    df: DataFrame, centres: np.ndarray, n: int, seed: int
) -> np.ndarray:
    def sample_batch(ids: np.ndarray, points: np.ndarray) -> WeightedReservoir:
        return WeightedReservoir.enter(
            ids,
            points,
            find_nearest_centres(points, centres)[1] if len(centres) else 1,
            n,
            seed,
        )

    reservoir = fold(df.select("id", "features"), sample_batch, WeightedReservoir.merge)
    return centres[:0] if reservoir is None else reservoir.points
