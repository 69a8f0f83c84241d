"""Soft-margin kernel SVMs fitted by dual block coordinate descent, for kernels too narrow for a landmark approximation.

Every row has a dual weight per model, and the weights stay in a DataFrame. Each pass takes one shuffle:

1. Each spatial cell computes a step for its own weights, holding the others fixed (as in Hsieh, Si and Dhillon 2016).
2. The space is repartitioned along rotated axes, so that rows split by a cell boundary can share a cell. Each row moves
   to its new cell, and its step is also sent to the halo of every other cell within the kernel's cutoff radius.
3. Each cell accumulates the effect of the steps on its margins, processing the halo in bounded batches.

A few aggregates per model then give the optimal step size, the intercept (the Lagrange multiplier of the constraint
that the weights sum to 0) and the duality gap, which bounds the suboptimality. Finished models are dropped.
A pass costs the number of rows times the number of neighbours within the cutoff radius, and no task holds more than one
cell. Duplicates and near-duplicates are merged into a few weighted rows. If the cutoff radius covers much of a large
table, the ``working_sets`` solver is used instead.
"""

import logging
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, count, groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, rint, sqrt, struct, transform

from tallyloom.functions.arrays import group_indices_by_key, random_rotation, to_matrix
from tallyloom.operators.features import get_num_features
from tallyloom.operators.models import working_sets
from tallyloom.operators.models.box_descent import solve_box_qp
from tallyloom.operators.models.dual_rows import (
    DualRows,
    SvmProblem,
    SvmSolution,
    pack_sparse,
    unpacked,
)
from tallyloom.operators.models.duels import Duels
from tallyloom.operators.neighbors.cells import sample_size
from tallyloom.operators.neighbors.exact import EXACT
from tallyloom.operators.neighbors.kdtree import KdTree
from tallyloom.operators.neighbors.kernel_sums import (
    BandedKernel,
    truncated_kernel_sums,
    squared_cutoff_radius,
    local_kernel_sums,
)
from tallyloom.operators.sampling import layout_sample
from tallyloom.parallel.passes import add, columns_of, fold
from tallyloom.parallel.threads import run_concurrently
from tallyloom.parallel.workspace import (
    checkpoint,
    release_unused,
    get_shuffle_partitions,
)

log = logging.getLogger(__name__)

TOLERANCE = 5e-4
INTERCEPT_DRIFT = 0.02
LEAST_DRIFT = 2e-4
MAX_PASSES = 500
# Rows share a weight if they lie in a grid bucket across which the kernel decays by at most this fraction.
SAME_PLACE_EXPONENT = 1e-4

CELL_ROWS = 16_384
MIN_CELL_ROWS = 256
BLOCK_ROWS = 3_072
MAX_DAMPING = 16
# Assumed fraction of rows that are support vectors. It only affects the step size of the intercept updates.
SUPPORT_SHARE = 0.25

PARCEL_SCHEMA = "cell int, gamma double, is_halo boolean, sender bigint, rows binary"
STATE_SCHEMA = "gamma double, rows binary, tally binary"


def solve_in_cells(
    df: DataFrame,
    one_vs_one: Duels,
    problems: Sequence[SvmProblem],
    tolerance: Callable[[float], float] | None = None,
    with_support: bool = True,
) -> dict[SvmProblem, SvmSolution]:
    """Solve all problems in shared passes over a non-empty feature table with ``label`` and ``fold`` columns.

    A model has converged once its relative duality gap is at most ``tolerance(c)``, which defaults to ``TOLERANCE``.
    If ``with_support`` is set, each solution references its final checkpoint so that Spark does not clean it up.
    """
    if not problems:
        return {}
    gammas = sorted({float(problem.gamma) for problem in problems})
    width = get_num_features(df)
    distinct = checkpoint(_merge_duplicates(df, gammas, width))
    states = {}
    counts = (
        distinct.groupBy("gamma", "label", "fold")
        .agg(F.sum("copies"), F.count("*"))
        .toArrow()
    )
    for gamma in gammas:
        _, labels, folds, copies, n_rows = columns_of(
            counts.filter(pc.field("gamma") == gamma)
        )
        subset = [problem for problem in problems if problem.gamma == gamma]
        states[gamma] = _SolverState.start(
            one_vs_one,
            subset,
            DualRows(None, None, labels, folds, copies),
            int(n_rows.sum()),
        )

    tolerance = tolerance or (lambda _: TOLERANCE)
    spark = df.sparkSession
    jobs = []
    for gamma in gammas:
        subset = distinct.filter(col("gamma") == gamma)
        n_rows = states[gamma].n_rows
        if working_sets.is_large_and_dense(subset, n_rows, gamma):
            cells = EXACT.partition(*_plan_cells(subset, [n_rows], width))
            # A pass updates only one working set, so scale the pass limit by the passes needed to visit every row.
            stop_criteria = tolerance, MAX_PASSES * math.ceil(
                n_rows / working_sets.SET_ROWS
            )
            dense_problems = states.pop(gamma).problems
            jobs.append(
                partial(
                    working_sets.solve_by_working_sets,
                    subset,
                    cells,
                    one_vs_one,
                    dense_problems,
                    *stop_criteria,
                )
            )
    if states:
        sparse_df = distinct.filter(col("gamma").isin(*states))
        jobs.append(
            partial(_solve_apart, sparse_df, width, states, tolerance, with_support)
        )
    solutions = {
        problem: solution
        for result in run_concurrently(spark, jobs)
        for problem, solution in result.items()
    }
    if n_unconverged := sum(not solution.converged for solution in solutions.values()):
        log.warning(
            "%d of %d classifiers did not converge", n_unconverged, len(solutions)
        )
    return solutions


def _plan_cells(
    distinct: DataFrame, sizes: Sequence[int], width: int
) -> tuple[np.ndarray, int]:
    """Return sample points for spatial partitioning and the number of cells, given the row count for each gamma."""
    parallelism = min(
        distinct.sparkSession.sparkContext.defaultParallelism,
        max(sizes) // MIN_CELL_ROWS,
    )
    n_cells = min(EXACT.max_cells, max(parallelism, math.ceil(max(sizes) / CELL_ROWS)))
    sample = layout_sample(
        distinct, sum(sizes), sample_size(4 * len(sizes) * n_cells, width)
    )
    return to_matrix(sample["features"]), n_cells


def _solve_apart(
    distinct: DataFrame,
    width: int,
    courses: dict,
    tolerance: Callable[[float], float],
    with_support: bool,
) -> dict[SvmProblem, SvmSolution]:
    """Update all cells in parallel until every problem converges or reaches ``MAX_PASSES``."""
    sizes = [state.n_rows for state in courses.values()]
    sample, n_cells = _plan_cells(distinct, sizes, width)
    cells_df, solutions = distinct, {}
    for iteration in count():
        rotation = random_rotation(width, iteration)
        layout = _Layout(EXACT.partition(sample @ rotation, n_cells), rotation)
        cells_df = _run_pass(
            cells_df, _step if iteration else _init_cells, dict(courses), layout
        )
        for gamma, sums in fold(
            cells_df.select("gamma", "tally"), _read_pass_stats, _merge_pass_stats
        ).items():
            state, stats = courses.pop(gamma), _PassStats(*sums)
            if not iteration:
                courses[gamma] = state.after_first_step(stats)
                continue
            converged = state.has_converged(stats, tolerance)
            finished = converged | (iteration >= MAX_PASSES)
            support_df = (
                cells_df.filter(col("gamma") == gamma) if with_support else None
            )
            for i in np.flatnonzero(finished):
                result = state.intercept[i], bool(converged[i]), int(stats.n_correct[i])
                solutions[state.problems[i]] = SvmSolution(*result, support_df, int(i))
            if not finished.all():
                courses[gamma] = state.advanced(stats, ~finished)
        log.debug("pass %d has solved %d problems", iteration, len(solutions))
        if not courses:
            break
        if max(sizes) > CELL_ROWS:
            release_unused(distinct.sparkSession)
    return solutions


def _run_pass(
    cells_df: DataFrame, emit_messages: Callable, courses: Mapping, layout: "_Layout"
) -> DataFrame:
    """Run one pass and return the updated cells, checkpointed to truncate their lineage."""
    messages_df = cells_df.mapInArrow(
        partial(emit_messages, courses, layout), PARCEL_SCHEMA
    )
    shuffled_df = messages_df.repartitionById(
        min(layout.cells.n_leaves, 4 * get_shuffle_partitions(cells_df.sparkSession)),
        "cell",
    )
    sorted_df = shuffled_df.sortWithinPartitions("cell", "gamma", "is_halo", "sender")
    return checkpoint(
        sorted_df.mapInArrow(partial(_assemble_cells, courses), STATE_SCHEMA)
    )


def _merge_duplicates(df: DataFrame, gammas: Sequence[float], width: int) -> DataFrame:
    """For each ``gamma``, merge near-duplicate rows with the same label and fold, counting them in ``copies``."""
    grid_scale = sqrt(col("gamma") * (width / SAME_PLACE_EXPONENT))
    bucket = transform("features", lambda value: rint(value * grid_scale))
    grouped = df.withColumn("gamma", explode(lit(list(gammas)))).groupBy(
        "gamma", bucket, "label", "fold"
    )
    merged_df = grouped.agg(
        F.min(struct("id", "features")).alias("first"), F.count("*").alias("copies")
    )
    return merged_df.select("gamma", "first.*", "label", "fold", "copies")


class _PassStats(NamedTuple):
    """Sums over all rows, by problem and class pair.

    The first four fields describe the current weights, and the next three the proposed step.
    ``response`` estimates the sensitivity of the weights to the intercept.
    """

    loss: np.ndarray
    gap: np.ndarray
    penalty: np.ndarray
    imbalance: np.ndarray
    slope: np.ndarray
    curvature: np.ndarray
    step_total: np.ndarray
    response: np.ndarray
    room: np.ndarray
    n_correct: np.ndarray


@dataclass(frozen=True)
class _SolverState:
    """Solver state for the unfinished problems of one gamma, by problem and class pair.

    ``stiffness`` is the penalty coefficient for ``imbalance``, the sum of the weights. ``damping`` shortens each cell's
    step, since neighbouring cells update the same margins concurrently. ``rate`` is the step size applied to the last
    proposed step, and ``kept`` is a mask of the previous pass's problems that are still active.
    """

    duels: Duels
    problems: list[SvmProblem]
    census: DualRows
    n_rows: int
    kept: np.ndarray
    rate: np.ndarray
    intercept: np.ndarray
    imbalance: np.ndarray
    stiffness: np.ndarray
    damping: np.ndarray

    @classmethod
    def start(
        cls,
        one_vs_one: Duels,
        problems: list[SvmProblem],
        counts: DualRows,
        n_rows: int,
    ) -> Self:
        """Create the initial state. ``counts.copies`` holds the row count for each label and fold."""
        zero = np.zeros((len(problems), len(one_vs_one.signs)))
        return cls(
            one_vs_one,
            problems,
            counts,
            n_rows,
            np.ones(len(problems), bool),
            zero,
            zero,
            zero,
            zero,
            zero + 1,
        )

    @property
    def costs(self) -> np.ndarray:
        return np.array([[problem.c] for problem in self.problems], np.float32)

    def first_step(self, rows: DualRows) -> DualRows:
        """Propose the weights that are optimal for an identity kernel matrix. They already sum to 0."""
        signs, (positive, negative, _) = (
            self._sides(rows),
            self._solution_in_isolation(),
        )
        step = np.float32(
            signs * np.where(signs > 0, positive, negative) * rows.copies[:, None, None]
        )
        return rows._replace(
            weights=np.zeros_like(step), sums=np.zeros_like(step), step=step
        )

    def after_first_step(self, tally: _PassStats) -> Self:
        """Warm-start from the identity-kernel solution where the step size exceeds 0.5. Other models start at 0."""
        state = self.advanced(tally, self.kept)
        accepted = state.rate > 0.5
        step_size = accepted * state.rate
        imbalance = accepted * state.imbalance
        intercept = step_size * self._solution_in_isolation()[2]
        return replace(
            state,
            rate=step_size,
            imbalance=imbalance,
            intercept=intercept,
            damping=self.damping,
        )

    def propose(self, rows: DualRows) -> DualRows:
        """Apply a cell's previous step at the chosen step size, and compute its next step."""
        step_size = self.rate.astype(np.float32)
        weights = rows.weights[:, self.kept] + step_size * rows.step[:, self.kept]
        sums = rows.sums[:, self.kept] + step_size * rows.step_sums[:, self.kept]
        rows = DualRows(*rows[:5], weights, sums, np.zeros_like(weights))
        _, bounds, gradient = self._terms(rows)
        terms = (
            gradient / self.damping,
            np.minimum(bounds, 0) - weights,
            np.maximum(bounds, 0) - weights,
        )

        blocks = EXACT.partition(rows.points, math.ceil(len(rows.ids) / BLOCK_ROWS))
        for indices in group_indices_by_key(blocks.locate(rows.points)):
            kernel = BandedKernel.of(rows.points[indices], self.problems[0].gamma)
            block = indices[kernel.order]
            coupling = (
                (self.stiffness * self.n_rows / len(block) / self.damping)
                .reshape(-1, 1)
                .astype(np.float32)
            )
            qp_terms = (
                np.ascontiguousarray(term[block].reshape(len(block), -1).T, np.float32)
                for term in terms
            )
            rows.step[block] = solve_box_qp(kernel, *qp_terms, coupling).T.reshape(
                len(block), *step_size.shape
            )
        return rows

    def tally(self, rows: DualRows) -> _PassStats:
        """Compute one cell's contribution to the pass statistics."""
        signs, bounds, gradient = self._terms(rows)
        margins = rows.sums + self.intercept.astype(np.float32)
        violation = 1 - signs * margins
        abs_weights = np.abs(rows.weights)
        loss = np.abs(bounds) * np.maximum(violation, 0)
        sensitivity = _estimate_sensitivity(rows.points, self.problems[0].gamma)
        response = np.minimum(np.abs(rows.weights + rows.step), sensitivity)
        terms = (
            loss,
            loss - abs_weights * violation,
            rows.weights * rows.sums / 2,
            rows.weights,
        )
        terms += (
            gradient * rows.step,
            rows.step * rows.step_sums,
            rows.step,
            response,
            sensitivity,
        )
        is_correct = (
            self.duels.winners(margins)
            == np.searchsorted(self.duels.classes, rows.labels)[:, None]
        )
        n_correct = rows.copies @ (is_correct & self._held_out(rows))
        return _PassStats(*(term.sum(axis=0, dtype=float) for term in terms), n_correct)

    def has_converged(
        self, tally: _PassStats, tolerance: Callable[[float], float]
    ) -> np.ndarray:
        """Return, for each problem, whether all its class pairs have a small duality gap and a stable intercept.

        The intercept's sign classifies isolated rows, so if there are many, an intercept near 0 must be more stable.
        """
        rtol = np.array([[tolerance(problem.c)] for problem in self.problems])
        is_optimal = tally.gap <= rtol * (
            tally.loss + tally.penalty + np.minimum(self.costs, 1)
        )
        drift = self.stiffness * np.abs(
            [tally.imbalance, tally.imbalance + tally.step_total]
        ).max(axis=0)
        sparsity = np.square(tally.room / self.n_rows)
        is_stable = (drift <= rtol) & (
            sparsity * drift <= INTERCEPT_DRIFT * np.abs(self.intercept) + LEAST_DRIFT
        )
        return (is_optimal & is_stable).all(axis=1)

    def advanced(self, tally: _PassStats, active_mask: np.ndarray) -> Self:
        """Return the state of the active problems after an exact line search along their proposed steps."""
        curvature = tally.curvature + self.stiffness * np.square(tally.step_total)
        best_step_size = np.divide(
            -tally.slope, curvature, out=np.ones_like(curvature), where=curvature > 0
        )
        step_size = best_step_size.clip(0, 1)
        imbalance = tally.imbalance + step_size * tally.step_total
        intercept = self.intercept + self.stiffness * imbalance
        penalty_coef = 1 / (tally.response + np.minimum(self.costs, 1) / 4)
        # On dense data, target half the optimal step length so that steps can be applied in full.
        safety_factor = 2 - tally.room / self.n_rows
        damping = (
            self.damping * np.sqrt(safety_factor / best_step_size.clip(0.25, 4))
        ).clip(1, MAX_DAMPING)
        problems = [
            problem
            for problem, is_active in zip(self.problems, active_mask)
            if is_active
        ]
        state_arrays = (
            values[active_mask]
            for values in (step_size, intercept, imbalance, penalty_coef, damping)
        )
        return _SolverState(
            self.duels, problems, self.census, self.n_rows, active_mask, *state_arrays
        )

    def _held_out(self, rows: DualRows) -> np.ndarray:
        return rows.folds[:, None] == [problem.held_out for problem in self.problems]

    def _sides(self, rows: DualRows) -> np.ndarray:
        return np.float32(
            ~self._held_out(rows)[:, :, None] * self.duels.sides(rows.labels).T[:, None]
        )

    def _solution_in_isolation(self) -> tuple[np.ndarray, ...]:
        """Return the positive and negative weight magnitudes and the intercept for an identity kernel matrix."""
        signs = self._sides(self.census)
        n_positive, n_negative = (
            np.tensordot(self.census.copies, signs == sign, 1) for sign in (1, -1)
        )
        unbounded = (
            2
            * np.maximum(n_positive, n_negative)
            / np.maximum(n_positive + n_negative, 1)
        )
        class_total = np.minimum(n_positive, n_negative) * np.minimum(
            self.costs, unbounded
        )
        positive = class_total / np.maximum(n_positive, 1)
        negative = class_total / np.maximum(n_negative, 1)
        return (
            positive,
            negative,
            np.sign(n_positive - n_negative) * (1 - np.minimum(positive, negative)),
        )

    def _terms(self, rows: DualRows) -> tuple[np.ndarray, ...]:
        """Return each row's label sign, the signed bound on its weight, and the gradient of the penalised dual."""
        signs = self._sides(rows)
        bounds = signs * self.costs * rows.copies.astype(np.float32)[:, None, None]
        return (
            signs,
            bounds,
            rows.sums
            + (self.intercept + self.stiffness * self.imbalance).astype(np.float32)
            - signs,
        )


class _Layout(NamedTuple):
    """The spatial partitioning for one pass. Cells are axis-aligned boxes in rotated coordinates."""

    cells: KdTree
    rotation: np.ndarray

    def parcels(self, gamma: float, rows: DualRows) -> Iterator[pa.RecordBatch]:
        """Route rows to their cells, and non-zero steps with their points to other cells within the cutoff radius."""

        def build_message(cell: int, is_halo: bool, payload: tuple) -> pa.RecordBatch:
            header = {
                "cell": np.int32([cell]),
                "gamma": [gamma],
                "is_halo": [is_halo],
                "sender": rows.ids[:1],
            }
            return pa.record_batch(header | {"rows": [pack_sparse(payload)]})

        rotated = rows.points @ self.rotation
        cell_ids = self.cells.locate(rotated)
        for indices in group_indices_by_key(cell_ids):
            yield build_message(cell_ids[indices[0]], False, rows.take(indices))

        updated = np.flatnonzero(rows.step.any(axis=(1, 2)))
        for cell, nearby in self.cells.points_by_leaf(
            rotated[updated], squared_cutoff_radius(gamma)
        ):
            if len(halo_indices := updated[nearby[cell_ids[updated[nearby]] != cell]]):
                yield build_message(
                    cell, True, (rows.points[halo_indices], rows.step[halo_indices])
                )


def _estimate_sensitivity(points: np.ndarray, gamma: float) -> np.ndarray:
    """Estimate how much each row's weight changes when all margins shift by 1. It decreases with local density."""
    stride = len(points) // MIN_CELL_ROWS + 1
    density = local_kernel_sums(
        points, points[::stride], np.ones((len(points[::stride]), 1), np.float32), gamma
    )
    density[::stride] -= 1
    return 1 / (1 + SUPPORT_SHARE * stride * density[:, :, None])


def _init_cells(
    courses: Mapping[float, _SolverState],
    layout: _Layout,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        gammas, *columns = columns_of(batch)
        for indices in group_indices_by_key(gammas):
            gamma = float(gammas[indices[0]])
            rows = DualRows(*(column[indices] for column in columns))
            yield from layout.parcels(gamma, courses[gamma].first_step(rows))


def _step(
    courses: Mapping[float, _SolverState],
    layout: _Layout,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for gamma, cell in zip(batch["gamma"].to_pylist(), batch["rows"]):
            if gamma in courses:
                yield from layout.parcels(
                    gamma, courses[gamma].propose(DualRows(*unpacked(cell)))
                )


def _assemble_cells(
    courses: Mapping[float, _SolverState], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assemble each cell from its messages, and sum the kernel-weighted steps of its own rows and its halo."""
    messages = (msg for batch in batches for msg in batch.to_struct_array())
    for (_, gamma), cell_messages in groupby(
        messages, lambda msg: (msg["cell"].as_py(), msg["gamma"].as_py())
    ):
        message_groups = groupby(cell_messages, lambda msg: msg["is_halo"].as_py())
        is_halo_only, row_messages = next(message_groups)
        if is_halo_only:
            continue
        rows = DualRows(
            *map(np.concatenate, zip(*(unpacked(msg["rows"]) for msg in row_messages)))
        )
        rows = rows.take(np.argsort(rows.ids))
        updated = rows.step.any(axis=(1, 2))
        step_sums = np.zeros_like(rows.step)
        halo = (
            unpacked(msg["rows"])
            for _, halo_messages in message_groups
            for msg in halo_messages
        )
        for points, step in _batch_messages(
            chain([(rows.points[updated], rows.step[updated])], halo)
        ):
            partial_sums = truncated_kernel_sums(
                rows.points, points, step.reshape(len(step), -1), gamma
            )
            step_sums += partial_sums.reshape(step_sums.shape)
        rows = rows._replace(step_sums=step_sums)
        pickled_stats = pickle.dumps(tuple(courses[gamma].tally(rows)))
        yield pa.record_batch(
            {"gamma": [gamma], "rows": [pack_sparse(rows)], "tally": [pickled_stats]}
        )


def _batch_messages(
    messages: Iterable[Sequence[np.ndarray]],
) -> Iterator[Iterable[np.ndarray]]:
    """Concatenate the messages' points and steps into non-empty batches of about ``CELL_ROWS`` rows."""
    buffer, n_rows = [], 0
    for msg in messages:
        buffer.append(msg)
        if (n_rows := n_rows + len(msg[0])) >= CELL_ROWS:
            yield map(np.concatenate, zip(*buffer))
            buffer, n_rows = [], 0
    if n_rows:
        yield map(np.concatenate, zip(*buffer))


def _read_pass_stats(gammas: np.ndarray, tallies: np.ndarray) -> dict:
    totals = {}
    for gamma, pickled_stats in zip(gammas.tolist(), tallies):
        totals = _merge_pass_stats(totals, {gamma: pickle.loads(pickled_stats)})
    return totals


def _merge_pass_stats(left: dict, right: dict) -> dict:
    return (
        left
        | right
        | {
            gamma: add(left[gamma], right[gamma])
            for gamma in left.keys() & right.keys()
        }
    )
