"""Ridge regression on sparse, named features such as words, using conjugate gradients with weights in a DataFrame.

Rows are packed once into stripes (row partitions of the feature matrix). In each pass, a stripe receives the entries of
the search direction that it uses and returns one partial sum per term, so even a term present in every row costs one
value per stripe. Solver vectors are columns of a DataFrame keyed by term, and only their dot products reach the driver.
Stripes are large to reduce shuffle volume, but tasks serialise and deserialise them one small block of rows at a time.

Singleton terms, which occur in only one row (about half of all words), are excluded from the solver state. Their
optimal weight is proportional to that row's error, which is equivalent to lowering the row's sample weight when fitting
the other terms.
"""

import logging
import math
import pickle
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    xxhash64,
)

from tallyloom.functions.arrays import to_numpy
from tallyloom.parallel.skew import HotKeys, lookup_join, salted_join
from tallyloom.parallel.workspace import (
    cached,
    checkpoint,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

log = logging.getLogger(__name__)

TOLERANCE = 0.009
MAX_PASSES = 2_000
STRIPE_ENTRIES = 2_000_000
BLOCK_ENTRIES = 200_000
MAX_BROADCAST_TERMS = 1_000_000

BLOCK_SCHEMA = (
    "block int, keys array<bigint>, total_say double, total_label double, packed binary"
)
DOT_PRODUCTS = {
    "weight": "weight * weight",
    "residual": "residual * residual",
    "descent": "residual * residual / diagonal",
    "curvature": "direction * image",
    "overlap": "image * residual / diagonal",
    "image": "image * image / diagonal",
    "mean_weight": "mean * weight",
    "mean_residual": "mean * residual / diagonal",
    "mean_image": "mean * image / diagonal",
    "mean_direction": "mean * direction",
}


@dataclass(frozen=True)
class SparseRidge:
    """A fitted ridge model. ``weights`` holds ``term, n_rows, weight`` for every term in the training data."""

    weights: DataFrame
    intercept: float
    converged: bool

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add a ``predicted`` column to rows with a unique ``id`` and ``features``. Unseen terms are ignored."""
        entries = rows.select("id", explode("features").alias("term", "value"))
        weighted = lookup_join(entries, self.weights.select("term", "weight"), ["term"])
        scored = rows.join(
            weighted.groupBy("id").agg(expr("sum(value * weight) predicted")),
            "id",
            "left",
        )
        return scored.select(
            *rows.columns,
            (coalesce("predicted", lit(0)) + self.intercept).alias("predicted"),
        )


def fit_sparse_ridge(
    rows: DataFrame, alpha: float = 1.0, tolerance: float = TOLERANCE
) -> SparseRidge:
    """Minimise the sum of squared errors plus ``alpha`` times the squared weights, with an unpenalised intercept.

    Each row needs a finite ``label`` and ``features``, a map from terms to finite values. Rows are not deduplicated.
    Fitting stops once the gradient bounds the distance to the optimum by ``tolerance`` times the norm of the weights.
    """
    if alpha <= 0:
        raise ValueError(f"alpha must be positive, not {alpha}")
    indexed = rows.select(
        monotonically_increasing_id().alias("row"),
        "features",
        col("label").cast("double"),
    )
    indexed, row_metrics = checkpoint_with_metrics(
        indexed, entries=F.sum(size("features") + 1)
    )
    entries = indexed.select(
        col("row").alias("owner"), explode("features").alias("term", "value")
    )
    terms = entries.groupBy("term").agg(
        *map(expr, ("count(*) n_rows", "min(owner) owner", "min(value) value"))
    )
    key = when(col("n_rows") > 1, monotonically_increasing_id())
    terms, term_metrics = checkpoint_with_metrics(
        terms.withColumn("key", key), shared=count("key")
    )

    n_stripes = math.ceil((row_metrics["entries"] or 1) / STRIPE_ENTRIES)
    spark = rows.sparkSession
    n_partitions = min(
        get_shuffle_partitions(spark),
        max(n_stripes, spark.sparkContext.defaultParallelism),
    )
    n_stripes = n_partitions * math.ceil(n_stripes / n_partitions)
    keyed = lookup_join(entries, terms.select("term", "key"), ["term"]).selectExpr(
        "owner row", "key", "value"
    )
    n_blocks = n_stripes * math.ceil(
        (row_metrics["entries"] or 1) / n_stripes / BLOCK_ENTRIES
    )
    block = pmod(xxhash64("row"), lit(n_blocks)).cast("int")
    row_groups, entry_groups = (
        df.withColumn("block", block).groupBy("block")
        for df in (indexed.drop("features"), keyed)
    )
    packed = row_groups.cogroup(entry_groups).applyInArrow(
        lambda labels, values: _pack(labels, values, alpha), BLOCK_SCHEMA
    )
    packed = packed.withColumn("stripe", col("block") % n_stripes)
    packed, totals = checkpoint_with_metrics(
        packed, say=F.sum("total_say"), label=F.sum("total_label")
    )

    with cached(
        packed.repartition(n_partitions, "stripe").sortWithinPartitions("stripe")
    ) as stripes:
        matrix = _StripedMatrix.of(stripes, term_metrics["shared"])
        weight_sum = totals["say"] or 1.0
        shared, intercept, converged = _solve(
            matrix, alpha, weight_sum, (totals["label"] or 0) / weight_sum, tolerance
        )

        def compute_errors(block: _Block, weights: np.ndarray) -> dict[str, np.ndarray]:
            return {
                "owner": block.ids,
                "error": block.say * (block.labels - intercept - block.times(weights)),
            }

        row_errors = matrix.apply(
            shared, "weight", compute_errors, "owner bigint, error double"
        )
        weight = (col("value") * col("error") / alpha).alias("weight")
        singletons = (
            terms.filter("key IS NULL")
            .join(row_errors, "owner")
            .select("term", "n_rows", weight)
        )
        weights = checkpoint(
            terms.join(shared, "key").select(singletons.columns).union(singletons)
        )
    return SparseRidge(weights, intercept, converged)


class _Block(NamedTuple):
    """A block of rows with their sample weights (``say``) and shared-term entries. ``keys`` is sorted ascending."""

    ids: np.ndarray
    labels: np.ndarray
    say: np.ndarray
    keys: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, term_vector: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a vector indexed by the block's terms."""
        return np.bincount(
            self.rows, self.values * term_vector[self.columns], len(self.ids)
        )

    def weigh(self, row_factors: np.ndarray | float, power: int = 1) -> np.ndarray:
        """Sum ``values**power`` per term, scaling each row by its sample weight and ``row_factors``."""
        return np.bincount(
            self.columns, self.values**power * (self.say * row_factors)[self.rows]
        ).astype(float)


class _StripedMatrix(NamedTuple):
    """A matrix of cached stripes that are never reshuffled. ``uses`` lists each stripe's terms as ``stripe, key``."""

    stripes: DataFrame
    uses: DataFrame
    common: HotKeys | None

    @classmethod
    def of(cls, stripes: DataFrame, n_terms: int) -> Self:
        stripe_keys = stripes.groupBy("stripe").agg(
            array_distinct(flatten(collect_list("keys"))).alias("keys")
        )
        uses = stripe_keys.select(
            col("stripe").alias("stripe"), explode("keys").alias("key")
        )
        return cls(
            stripes,
            uses,
            None if n_terms <= MAX_BROADCAST_TERMS else HotKeys.of(uses, ["key"]),
        )

    def apply(
        self,
        state: DataFrame | None,
        column: str,
        func: Callable[..., dict],
        schema: str,
    ) -> DataFrame:
        """Call ``func(block, vector)`` with each block's slice of a state column, which is empty if there is no state.

        Results with a ``key`` column are pre-aggregated by key within each stripe.
        """

        def process_stripe(stripe: pa.Table, vector: pa.Table) -> pa.Table:
            (keys, values), results = (
                map(to_numpy, vector.sort_by("key").select(["key", column]).columns),
                [],
            )
            for idx in np.argsort(to_numpy(stripe["block"])):
                block = _Block(*pickle.loads(stripe["packed"][idx].as_buffer()))
                results.append(
                    pa.table(
                        func(
                            block,
                            (
                                values[keys.searchsorted(block.keys)]
                                if len(keys)
                                else values
                            ),
                        )
                    )
                )
            combined = pa.concat_tables(results)
            if len(results) == 1 or "key" not in combined.column_names:
                return combined
            aggregations = [
                (name, "sum") for name in combined.column_names if name != "key"
            ]
            summed = combined.group_by("key", use_threads=False).aggregate(aggregations)
            return summed.rename_columns(
                [name.removesuffix("_sum") for name in summed.column_names]
            )

        if state is None:
            vector_slices = self.uses.limit(0).withColumn(column, lit(0.0))
        elif self.common is None:
            vector_slices = self.uses.join(
                broadcast(state.select("key", column)), "key"
            )
        else:
            vector_slices = salted_join(
                self.uses, state.select("key", column), self.common
            )
        stripes = self.stripes.select("stripe", "block", "packed").groupBy("stripe")
        return stripes.cogroup(vector_slices.groupBy("stripe")).applyInArrow(
            process_stripe, schema
        )


def _pack(labelled: pa.Table, entries: pa.Table, alpha: float) -> pa.Table:
    labelled = labelled.sort_by("row")
    entries = entries.sort_by([("row", "ascending"), ("key", "ascending")])
    ids = to_numpy(labelled["row"])
    labels = to_numpy(labelled["label"])
    values = to_numpy(entries["value"])
    rows = np.searchsorted(ids, to_numpy(entries["row"]))
    is_shared = to_numpy(entries["key"].is_valid())
    sample_weights = alpha / (
        alpha + np.bincount(rows[~is_shared], np.square(values[~is_shared]), len(ids))
    )
    keys, columns = np.unique_inverse(to_numpy(entries["key"].drop_null()))
    block = _Block(
        ids,
        labels,
        sample_weights,
        keys,
        np.int32(rows[is_shared]),
        np.int32(columns),
        values[is_shared],
    )
    summary = {
        "keys": [keys],
        "total_say": [sample_weights.sum()],
        "total_label": [sample_weights @ labels],
    }
    return pa.table(
        {
            "block": labelled["block"][:1],
            **summary,
            "packed": [pickle.dumps(tuple(block))],
        }
    )


def _solve(
    matrix: _StripedMatrix,
    alpha: float,
    say: float,
    mean_label: float,
    tolerance: float,
) -> tuple[DataFrame, float, bool]:
    """Return ``key, weight`` for the shared terms, the intercept, and whether the solver converged.

    ``say`` is the total sample weight. Features are centred implicitly using each term's ``mean``. An iteration's dot
    products are computed while checkpointing its Hessian-vector product (``image``), and those of the next direction
    are derived from them, so each iteration needs only one pass.
    """

    def compute_moments(block: _Block, _: np.ndarray) -> dict[str, np.ndarray]:
        rhs = block.weigh(block.labels - mean_label)
        return {
            "key": block.keys,
            "total": block.weigh(1),
            "squares": block.weigh(1, 2),
            "pull": rhs,
        }

    def compute_gram_product(
        block: _Block, direction: np.ndarray
    ) -> dict[str, np.ndarray]:
        return {"key": block.keys, "product": block.weigh(block.times(direction))}

    moments = matrix.apply(
        None,
        "weight",
        compute_moments,
        "key bigint, total double, squares double, pull double",
    )
    diagonal = alpha + greatest(F.sum("squares") - F.sum("total") ** 2 / say, lit(0))
    columns = {
        "mean": F.sum("total") / say,
        "diagonal": diagonal,
        "residual": F.sum("pull"),
    }
    state = moments.groupBy("key").agg(
        *(column.alias(name) for name, column in columns.items())
    )
    state = state.withColumns(
        {"weight": lit(0.0), "direction": col("residual") / col("diagonal")}
    )
    state, metrics = checkpoint_with_metrics(
        state, mean_direction=expr("nvl(sum(mean * direction), 0)")
    )
    mean_direction = metrics["mean_direction"]
    dot_exprs = {
        name: expr(f"nvl(sum({term}), 0)") for name, term in DOT_PRODUCTS.items()
    }

    for _ in range(MAX_PASSES):
        products = matrix.apply(
            state, "direction", compute_gram_product, "key bigint, product double"
        ).groupBy("key")
        hessian_product = (
            col("product")
            - col("mean") * (say * mean_direction)
            + alpha * col("direction")
        )
        state = state.join(
            products.agg(F.sum("product").alias("product")), "key"
        ).withColumn("image", hessian_product)
        state, dot = checkpoint_with_metrics(state.drop("product"), **dot_exprs)
        # The curvature is at least alpha in every direction, so the gradient bounds the distance to the optimum.
        if (
            converged := math.sqrt(dot["residual"]) / alpha
            <= tolerance * math.sqrt(dot["weight"]) + 1e-10
        ):
            break
        step_size = dot["descent"] / dot["curvature"]
        momentum = max(
            0,
            1
            + step_size
            * (step_size * dot["image"] - 2 * dot["overlap"])
            / dot["descent"],
        )
        residual = col("residual") - step_size * col("image")
        direction = residual / col("diagonal") + momentum * col("direction")
        weight = col("weight") + step_size * col("direction")
        state = state.withColumns(
            {"weight": weight, "residual": residual, "direction": direction}
        )
        mean_direction = (
            dot["mean_residual"]
            - step_size * dot["mean_image"]
            + momentum * dot["mean_direction"]
        )
        dot["mean_weight"] += step_size * dot["mean_direction"]
    else:
        log.warning("the ridge weights did not converge in %d passes", MAX_PASSES)
    return state.select("key", "weight"), mean_label - dot["mean_weight"], converged
