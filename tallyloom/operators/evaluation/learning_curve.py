"""Learning curves for linear models, expanding and factorising each row roughly once.

Training sets of consecutive steps are nested, and those within a step differ little apart from the held-out fold. Rows
are therefore reduced to partial factors, keyed by ``kind``, ``fold`` and ``step``, and combined per training set:

- a 'band' covers a fold's rows that all other folds train on from that step onwards; a final band covers the remainder;
- a 'fringe' covers the few additional rows in one fold's training set at one step.

The boundaries of the partial factors are computed from ids and folds only.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.functions.arrays import group_indices_by_key, to_numpy
from tallyloom.operators.models.linear import (
    LinearModel,
    Terms,
    combine_by_key,
    combine_present,
)
from tallyloom.parallel.passes import FAN_IN, columns_of
from tallyloom.parallel.ranks import with_range_buckets, with_rank
from tallyloom.parallel.workspace import checkpoint, checkpoint_with_metrics

ROWS_PER_TASK = 2_000_000

FACTOR_SCHEMA = pa.schema(
    {"kind": pa.string(), "fold": pa.int32(), "step": pa.int32(), "factor": pa.binary()}
)
SCORE_SCHEMA = pa.schema(
    {
        "model": pa.string(),
        "step": pa.int32(),
        "train_r2": pa.float64(),
        "test_r2": pa.float64(),
    }
)


def learning_curve(
    folds_df: DataFrame,
    n_folds: int,
    terms: Terms,
    penalties: Mapping[str, float],
    fractions: Sequence[Fraction],
) -> DataFrame:
    """Return scores by training size, averaged over folds, as ``model, step, train_size, train_r2, test_r2``.

    Each fold is scored by models fitted on the lowest ids outside it. ``fractions`` must ascend and gives each step's
    size relative to the smallest full training set. ``penalties`` maps model names to ridge penalties (0 for none).
    """
    keys_df = with_range_buckets(folds_df.select("id", "fold"), "id").withColumn(
        "range", col("bucket")
    )
    global_ranks = checkpoint(
        with_rank(keys_df, ["id"]).selectExpr(
            "id", "fold", "rank place", "range bucket"
        )
    )
    ranked_df, metrics = checkpoint_with_metrics(
        with_rank(global_ranks, ["place"], ["fold"]),
        rows=F.count("*"),
        fold=F.max("total"),
    )
    sizes = np.array(
        [
            int((metrics["rows"] - (metrics["fold"] or 0)) * fraction)
            for fraction in fractions
        ]
    )
    partials = _compute_partial_factors(
        folds_df,
        metrics["rows"],
        terms,
        *_cuts(ranked_df, _training_ends(ranked_df, n_folds, sizes)),
    )

    by_fold = partials.repartitionById(n_folds, "fold").groupBy("fold")
    cumulative = by_fold.applyInArrow(
        lambda table: _accumulate_bands(table, terms, len(fractions)), partials.schema
    )
    by_step = cumulative.repartitionById(len(fractions), "step").groupBy("step")
    scores = by_step.applyInArrow(
        lambda table: _score_step(table, terms, penalties),
        from_arrow_schema(SCORE_SCHEMA),
    )
    means = scores.groupBy("model", "step").agg(
        *(avg(name).alias(name) for name in ("train_r2", "test_r2"))
    )
    return means.select(
        "model",
        "step",
        lit(sizes)[col("step")].alias("train_size"),
        "train_r2",
        "test_r2",
    )


def _training_ends(ranked_df: DataFrame, n_folds: int, sizes: np.ndarray) -> np.ndarray:
    """Return each training set's end offset in id order, by fold and step: its size plus the held-out rows skipped."""
    first_skipped_step = expr(
        " + ".join(f"int(place - rank >= {size})" for size in sizes)
    )
    n_skipped = np.zeros((n_folds, len(sizes) + 1), np.int64)
    for fold, step, count in (
        ranked_df.groupBy("fold", first_skipped_step).count().collect()
    ):
        n_skipped[fold, step] = count
    return sizes + n_skipped.cumsum(axis=1)[:, :-1]


def _cuts(
    ranked_df: DataFrame, end_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted boundary ids of the training sets, and each set's end as an index into the resulting ranges."""
    offsets, inverse = np.unique(end_offsets, return_inverse=True)
    ids = (
        ranked_df.where(f"place IN ({', '.join(map(str, offsets))})")
        .select("id")
        .toArrow()
    )
    return np.sort(to_numpy(ids["id"])), inverse + 1


def _compute_partial_factors(
    folds_df: DataFrame,
    n_rows: int,
    terms: Terms,
    boundary_ids: np.ndarray,
    ends: np.ndarray,
) -> DataFrame:
    """Compute at most ``FAN_IN`` partial factors per key. This is the only step that shuffles the features."""
    min_ends = ends.min(axis=0)
    max_ends = ends.max(axis=0)
    schema = from_arrow_schema(FACTOR_SCHEMA)

    def factor_batch(
        features: np.ndarray, labels: np.ndarray, folds: np.ndarray, ids: np.ndarray
    ) -> Iterator[tuple]:
        range_idx = np.searchsorted(boundary_ids, ids, side="right")
        bands = np.searchsorted(min_ends, range_idx, side="right")
        for subset in group_indices_by_key(folds, bands):
            yield ("band", folds[subset[0]], bands[subset[0]]), terms.factor(
                features[subset], labels[subset]
            )
        for step in np.flatnonzero(
            (min_ends <= range_idx.max()) & (max_ends > range_idx.min())
        ):
            for fold, end in enumerate(ends[:, step]):
                if (
                    subset := (range_idx >= min_ends[step])
                    & (range_idx < end)
                    & (folds != fold)
                ).any():
                    yield ("fringe", fold, step), terms.factor(
                        features[subset], labels[subset]
                    )

    def factor_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = {}
        for batch in batches:
            factors = combine_by_key(factors, dict(factor_batch(*columns_of(batch))))
        yield from _to_table(factors).to_batches()

    def merge_factors(table: pa.Table) -> pa.Table:
        return _to_table(_from_table(table, terms)).append_column(
            "slot", table["slot"][:1]
        )

    # Range-partition by id so that each task spans few bands and emits few factors.
    n_tasks = max(
        folds_df.sparkSession.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK
    )
    partitioned = folds_df.select("features", "label", "fold", "id").repartitionByRange(
        n_tasks, "id"
    )
    partials = partitioned.mapInArrow(factor_partition, schema).withColumn(
        "slot", spark_partition_id().cast("bigint")
    )
    while n_tasks > FAN_IN:
        grouped = partials.withColumn("slot", expr(f"slot DIV {FAN_IN}")).groupBy(
            "kind", "fold", "step", "slot"
        )
        partials = grouped.applyInArrow(merge_factors, partials.schema)
        n_tasks = math.ceil(n_tasks / FAN_IN)
    return partials.drop("slot")


def _accumulate_bands(table: pa.Table, terms: Terms, n_steps: int) -> pa.Table:
    """Return one fold's factors for each step: the cumulative 'band', the 'fringe' and the 'whole' fold."""
    partials = _from_table(table, terms)
    fold = table["fold"][0].as_py()
    cumulative = list(
        accumulate(
            (partials.get(("band", fold, step)) for step in range(n_steps + 1)),
            combine_present,
        )
    )
    factors = {key: factor for key, factor in partials.items() if key[0] == "fringe"}
    for step in range(n_steps):
        factors |= {
            ("band", fold, step): cumulative[step],
            ("whole", fold, step): cumulative[-1],
        }
    return _to_table(factors)


def _score_step(
    table: pa.Table, terms: Terms, penalties: Mapping[str, float]
) -> pa.Table:
    partials = _from_table(table, terms)
    step = table["step"][0].as_py()
    folds = np.unique(to_numpy(table["fold"]))
    bands = [partials.get(("band", fold, step)) for fold in folds]
    prefixes = [None, *accumulate(bands[:-1], combine_present)]
    suffixes = [None, *accumulate(bands[:0:-1], combine_present)][::-1]
    scores = []
    for fold, *other_bands in zip(folds, prefixes, suffixes):
        train = combine_present(*other_bands, partials.get(("fringe", fold, step)))
        test = None if train is None else partials.get(("whole", fold, step))
        for name, alpha in penalties.items():
            model = LinearModel.solve(terms, train, alpha)
            scores.append(
                {
                    "model": name,
                    "step": step,
                    "train_r2": model.r2(train),
                    "test_r2": model.r2(test),
                }
            )
    return pa.Table.from_pylist(scores, SCORE_SCHEMA)


def _to_table(factors: Mapping[tuple, np.ndarray | None]) -> pa.Table:
    rows = (
        (*key, factor.tobytes())
        for key, factor in factors.items()
        if factor is not None
    )
    return pa.Table.from_pylist(
        [dict(zip(FACTOR_SCHEMA.names, row)) for row in rows], FACTOR_SCHEMA
    )


def _from_table(table: pa.Table, terms: Terms) -> dict[tuple, np.ndarray]:
    factors, n_columns = {}, len(terms.names) + 2
    for *key_fields, payload in zip(*table.select(FACTOR_SCHEMA.names).columns):
        key = tuple(field.as_py() for field in key_fields)
        factors[key] = combine_present(
            factors.get(key), np.frombuffer(payload.as_py()).reshape(-1, n_columns)
        )
    return factors
