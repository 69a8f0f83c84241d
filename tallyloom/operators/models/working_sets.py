"""Working-set solver for soft-margin SVMs whose kernel is too narrow for landmarks but still dense on a large table.

Updating cells concurrently converges poorly in this regime because they all affect the same margins. Instead, each
model optimizes one bounded working set at a time (Joachims 1999) while rows stay in their cells. In each pass:

1. Cells send each model's highest-priority rows to one task per model, which computes their weight updates.
2. Updates of related models, which touch mostly the same rows, are merged into batches (``lots``) and broadcast.
3. Each cell applies the updates to its margins and reports its contribution to the duality gaps.

The weights always sum to 0, so the duality gap over all rows bounds a model's suboptimality. The cost is the number
of rows times the number of support vectors within kernel range of each row.
"""

import logging
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyloom.functions.arrays import (
    group_indices_by_key,
    to_matrix,
    to_numpy,
    uniform_hash,
)
from tallyloom.operators.models.dual_rows import (
    DualRows,
    SvmProblem,
    SvmSolution,
    pack_sparse,
    unpacked,
)
from tallyloom.operators.models.duels import Duels
from tallyloom.operators.models.pair_descent import (
    solve_smo,
    duality_gap,
    compute_slack,
    compute_priority,
)
from tallyloom.operators.neighbors.kdtree import KdTree
from tallyloom.operators.neighbors.kernel_sums import (
    truncated_kernel_sums,
    local_kernel_sums,
)
from tallyloom.operators.sampling import layout_sample
from tallyloom.parallel.passes import add, fold
from tallyloom.parallel.workspace import (
    checkpoint,
    release_unused,
    get_shuffle_partitions,
)

log = logging.getLogger(__name__)

SET_ROWS = 16_384
# Remaining models are deferred to a later pass to bound the broadcast size.
MODELS_PER_PASS = 128
MODELS_PER_LOT = 16
TILE_ROWS = 512
# A kernel is dense if the median row's mean kernel value against all other rows is at least this threshold.
CROWDED_KERNEL = 1 / 256
PROBE_ROWS = 1_024
GRADES = 512
GRADES_PER_UNIT = 8

CELL_SCHEMA = "rows binary, tally binary"
CANDIDATE_SCHEMA = "turn int, rows binary"
STEP_SCHEMA = "lot int, model int, intercept double, rows binary"


def is_large_and_dense(distinct: DataFrame, n_rows: int, gamma: float) -> bool:
    """Return whether the table exceeds one working set and its kernel matrix, estimated from a sample, is dense."""
    if n_rows <= SET_ROWS:
        return False
    points = to_matrix(layout_sample(distinct, n_rows, PROBE_ROWS)["features"])
    off_diagonal_sums = (
        local_kernel_sums(points, points, np.ones((len(points), 1)), gamma) - 1
    )
    return bool(np.median(off_diagonal_sums) >= CROWDED_KERNEL * len(points))


def solve_by_working_sets(
    distinct: DataFrame,
    cells: KdTree,
    duels: Duels,
    problems: Sequence[SvmProblem],
    tolerance: Callable[[float], float],
    max_passes: int,
) -> dict[SvmProblem, SvmSolution]:
    """Solve problems with the same gamma in shared passes over rows of ``id, features, label, fold, copies``."""

    @arrow_udf("int")
    def locate_cell(features: pa.Array) -> pa.Array:
        return pa.array(cells.locate(to_matrix(features)), pa.int32())

    spark, solver = distinct.sparkSession, _SolverState.start(
        duels, problems, tolerance
    )
    assigned_df = distinct.select(
        "id",
        "features",
        "label",
        "fold",
        "copies",
        locate_cell("features").alias("cell"),
    )
    by_cell = assigned_df.repartitionById(
        min(cells.n_leaves, 4 * get_shuffle_partitions(spark)), "cell"
    ).groupBy("cell")
    state_df = checkpoint(
        by_cell.applyInArrow(lambda table: solver.enter(table), CELL_SCHEMA)
    )
    while True:
        stats = _PassStats(
            *fold(
                state_df.select("tally"),
                lambda partials: reduce(add, map(pickle.loads, partials)),
            )
        )
        solver = solver.judged(stats)
        log.debug(
            "pass %d leaves %d of %d models",
            solver.number,
            solver.is_open.sum(),
            len(solver.is_open),
        )
        if not solver.is_open.any() or solver.number >= max_passes * math.ceil(
            len(solver.is_open) / MODELS_PER_PASS
        ):
            break
        release_unused(spark)
        updates = _find_steps(state_df, solver) if len(solver.turns) else []
        solver, updates_bc = solver.advanced(updates), spark.sparkContext.broadcast(
            updates
        )
        state_df = checkpoint(
            state_df.select("rows").mapInArrow(
                partial(solver.take_steps, updates_bc), CELL_SCHEMA
            )
        )
        updates_bc.destroy()
    intercepts, is_active = (
        np.split(values, len(problems))
        for values in (solver.intercepts, solver.is_open)
    )
    return {
        problem: SvmSolution(
            intercepts[i], not is_active[i].any(), int(stats.n_correct[i]), state_df, i
        )
        for i, problem in enumerate(problems)
    }


class _PassStats(NamedTuple):
    """Statistics summed over all rows. ``n_correct`` is per problem; the other fields are per scheduled model.

    ``grades`` is a histogram of rows by update direction (whether the weight would decrease) and priority bucket.
    """

    gap: np.ndarray
    objective: np.ndarray
    grades: np.ndarray
    n_correct: np.ndarray


@dataclass(frozen=True)
class _SolverState:
    """Solver state for pass ``number``. Models are indexed by problem and class pair; ``turns`` lists those scheduled.

    A scheduled model's working set contains the rows whose priority bucket is at least its threshold in ``cuts``.
    Its subproblem may stop once the duality gap falls to ``enough``.
    """

    duels: Duels
    problems: Sequence[SvmProblem]
    shares: np.ndarray
    intercepts: np.ndarray
    is_open: np.ndarray
    turns: np.ndarray
    number: int = 0
    cuts: np.ndarray | None = None
    enough: np.ndarray | None = None

    @classmethod
    def start(
        cls,
        duels: Duels,
        problems: Sequence[SvmProblem],
        tolerance: Callable[[float], float],
    ) -> Self:
        tolerances = np.repeat(
            [tolerance(problem.c) for problem in problems], len(duels.signs)
        )
        scheduled = np.arange(min(len(tolerances), MODELS_PER_PASS))
        return cls(
            duels,
            problems,
            tolerances,
            np.zeros(len(tolerances)),
            np.ones(len(tolerances), bool),
            scheduled,
        )

    @property
    def gamma(self) -> float:
        return self.problems[0].gamma

    @property
    def lots(self) -> list[np.ndarray]:
        """Indices into ``turns``, split into batches of models that share a class pair."""
        by_pair = group_indices_by_key(self.turns % len(self.duels.signs))
        return [
            batch
            for slots in by_pair
            for batch in np.array_split(slots, math.ceil(len(slots) / MODELS_PER_LOT))
        ]

    def judged(self, tally: _PassStats) -> Self:
        """Deactivate converged models and split each remaining working set evenly between the update directions."""
        costs = np.repeat(
            [problem.c for problem in self.problems], len(self.duels.signs)
        )[self.turns]
        tolerances = self.shares[self.turns]
        is_active = self.is_open.copy()
        is_active[self.turns] = pending = ~(
            tally.gap <= tolerances * (tally.objective + np.minimum(costs, 1))
        )
        cutoffs = (tally.grades[:, :, ::-1].cumsum(axis=2) >= SET_ROWS // 2).sum(
            axis=2
        ) - 1
        gap_tol = tolerances * (tally.objective - tally.gap) / 3
        return replace(
            self,
            is_open=is_active,
            turns=self.turns[pending],
            cuts=cutoffs[pending],
            enough=gap_tol[pending],
        )

    def advanced(self, updates: Sequence[bytes]) -> Self:
        """Return the state for the next pass, with the intercepts from ``updates``."""
        intercepts = self.intercepts.copy()
        scheduled = np.flatnonzero(self.is_open)[:MODELS_PER_PASS]
        for models, new_intercepts, _ in map(pickle.loads, updates):
            intercepts[models] = new_intercepts
        return replace(
            self, intercepts=intercepts, turns=scheduled, number=self.number + 1
        )

    def enter(self, table: pa.Table) -> pa.Table:
        """Initialize a cell with all weights set to 0."""
        zeros = np.zeros(
            (2, table.num_rows, len(self.problems), len(self.duels.signs)), np.float32
        )
        rows = DualRows(
            *map(to_numpy, table.drop_columns("cell").sort_by("id").columns), *zeros
        )
        return pa.Table.from_batches([self._cell(rows)])

    def nominate(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the rows that each cell contributes to each working set."""
        for rows in _unpack_cells(batches):
            parts = []
            for cutoffs, (model, train_idx, *terms) in zip(
                self.cuts, self._by_turn(rows)
            ):
                decreases, buckets = self._graded(model, rows.ids[train_idx], *terms)
                top = np.flatnonzero(buckets >= cutoffs[decreases])
                parts.append(
                    pack_sparse(
                        (
                            rows.ids[train_idx[top]],
                            rows.points[train_idx[top]],
                            *(t[top] for t in terms),
                        )
                    )
                )
            yield pa.record_batch(
                {"turn": np.arange(len(parts), dtype=np.int32), "rows": parts}
            )

    def descend(self, parts: pa.Table) -> pa.Table:
        """Run SMO on one working set and return the changed rows, their weight deltas and the new intercept."""
        slot = parts["turn"][0].as_py()
        columns = list(map(np.concatenate, zip(*map(unpacked, parts["rows"]))))
        order = np.argsort(columns[0])
        ids, points, weights, bounds, residual = (column[order] for column in columns)
        slack = compute_slack(weights.astype(float), bounds)
        delta, intercept = solve_smo(
            points, residual, slack, self.gamma, self.enough[slot], self.number
        )
        # Weights are stored as float32. Rounding here snaps those that have reached a bound exactly onto it.
        new_weights = np.float32(weights + delta)
        delta = np.where(
            np.abs(new_weights) > 1e-12 * np.abs(bounds), new_weights, 0
        ) - weights.astype(float)
        batch_id = next(i for i, slots in enumerate(self.lots) if slot in slots)
        metadata = {
            "lot": np.int32([batch_id]),
            "model": np.int32([self.turns[slot]]),
            "intercept": [intercept],
        }
        return pa.table(
            metadata
            | {
                "rows": [
                    pack_sparse([column[delta != 0] for column in (ids, points, delta)])
                ]
            }
        )

    def take_steps(
        self, updates_bc: Broadcast, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Apply weight deltas to the matching rows of each cell and update the kernel sums of all its rows."""
        for rows in _unpack_cells(batches):
            weights, sums = (
                values.reshape(len(rows.ids), -1)
                for values in (rows.weights, rows.sums)
            )
            for models, _, payload in map(pickle.loads, updates_bc.value):
                ids, points, deltas = unpacked(pa.scalar(payload))
                _, local_idx, update_idx = np.intersect1d(
                    rows.ids, ids, assume_unique=True, return_indices=True
                )
                weights[np.ix_(local_idx, models)] += deltas[update_idx]
                sums[:, models] += truncated_kernel_sums(
                    rows.points, points, np.float32(deltas), self.gamma, TILE_ROWS
                )
            yield self._cell(rows)

    def _cell(self, rows: DualRows) -> pa.RecordBatch:
        """Compute a cell's partial pass statistics and serialize them with its rows."""
        gap, objective = np.zeros((2, len(self.turns)))
        counts = np.zeros((len(self.turns), 2, GRADES), int)
        for slot, (model, train_idx, weights, bounds, residual) in enumerate(
            self._by_turn(rows)
        ):
            error = residual - self.intercepts[model]
            gap[slot] = duality_gap(error, compute_slack(weights, bounds))
            penalty = weights.astype(float) @ (np.sign(bounds) - residual) / 2
            objective[slot] = np.maximum(bounds * error, 0).sum() + penalty
            decreases, buckets = self._graded(
                model, rows.ids[train_idx], weights, bounds, residual
            )
            counts[slot] = np.bincount(
                decreases * GRADES + buckets, minlength=2 * GRADES
            ).reshape(2, GRADES)
        predictions = self.duels.winners(
            rows.sums + np.float32(self.intercepts).reshape(rows.sums.shape[1:])
        )
        is_correct = (
            predictions == np.searchsorted(self.duels.classes, rows.labels)[:, None]
        )
        is_held_out = rows.folds[:, None] == [
            problem.held_out for problem in self.problems
        ]
        stats = gap, objective, counts, rows.copies @ (is_correct & is_held_out)
        return pa.record_batch(
            {"rows": [pack_sparse(rows)], "tally": [pickle.dumps(stats)]}
        )

    def _by_turn(self, rows: DualRows) -> Iterator[tuple]:
        """Yield each scheduled model with the indices, weights, bounds and residuals of its training rows."""
        targets = np.float32(self.duels.sides(rows.labels))
        for model in self.turns:
            problem, pair = divmod(model, len(targets))
            idx = np.flatnonzero(
                targets[pair] * (rows.folds != self.problems[problem].held_out)
            )
            bounds = targets[pair, idx] * np.float32(
                self.problems[problem].c * rows.copies[idx]
            )
            yield model, idx, rows.weights[idx, problem, pair], bounds, targets[
                pair, idx
            ] - rows.sums[idx, problem, pair]

    def _graded(
        self, model: int, ids: np.ndarray, *terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's update direction and priority bucket.

        Random jitter thins out the high buckets so that no single bucket overflows a working set.
        """
        weights, bounds, residual = terms
        decreases, priority = compute_priority(
            residual - self.intercepts[model], compute_slack(weights, bounds)
        )
        buckets = GRADES // 4 + GRADES_PER_UNIT * (
            priority - np.log(uniform_hash(ids, self.number))
        )
        return decreases.astype(int), buckets.clip(0, GRADES - 1).astype(int)


def _unpack_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[DualRows]:
    return (DualRows(*unpacked(cell)) for batch in batches for cell in batch["rows"])


def _find_steps(state_df: DataFrame, solver: _SolverState) -> list[bytes]:
    """Compute a weight update for each scheduled model and collect the updates as serialized batches."""
    candidates_df = state_df.select("rows").mapInArrow(
        solver.nominate, CANDIDATE_SCHEMA
    )
    by_model = candidates_df.repartitionById(len(solver.turns), "turn").groupBy("turn")
    updates_df = by_model.applyInArrow(lambda parts: solver.descend(parts), STEP_SCHEMA)
    by_batch = updates_df.repartitionById(len(solver.lots), "lot").groupBy("lot")
    return (
        by_batch.applyInArrow(_join_steps, "steps binary")
        .toArrow()["steps"]
        .to_pylist()
    )


def _join_steps(lot: pa.Table) -> pa.Table:
    """Merge a batch into one record of models, intercepts and all changed rows, with one delta column per model."""
    lot = lot.sort_by("model")
    ids, points, deltas = zip(*map(unpacked, lot["rows"]))
    changed_ids, first_idx, row_idx = np.unique(
        np.concatenate(ids), return_index=True, return_inverse=True
    )
    delta_matrix = np.zeros((len(changed_ids), len(deltas)))
    delta_matrix[row_idx, np.repeat(np.arange(len(deltas)), list(map(len, deltas)))] = (
        np.concatenate(deltas)
    )
    payload = pack_sparse(
        (changed_ids, np.concatenate(points)[first_idx], delta_matrix)
    )
    return pa.table(
        {
            "steps": [
                pickle.dumps(
                    (lot["model"].to_pylist(), lot["intercept"].to_pylist(), payload)
                )
            ]
        }
    )
