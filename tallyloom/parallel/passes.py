"""Aggregations that reduce a DataFrame to a model-sized summary, such as a gradient or a covariance matrix.

Each task reduces its Arrow batches to one partial aggregate. These are combined by tree aggregation on the executors,
so that no merge step receives more than ``FAN_IN`` inputs.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import iadd, itemgetter
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tallyloom.functions.arrays import to_numpy
from tallyloom.parallel.workspace import get_shuffle_partitions

FAN_IN = 32
WAVES_PER_PASS = 4
BLOCK_ROWS = 2_500
BLOCK_SCHEMA = "rows bigint, block binary"
SLAB_VALUES = 1 << 17
SLAB_SCHEMA = "slab int, sums binary"

Block = tuple[np.ndarray, ...]
Merge = Callable[[Any, Any], Any]


def add(left: Any, right: Any) -> Any:
    """Add two partial aggregates element-wise. Supports numbers, arrays, and nested tuples or lists of them."""
    if isinstance(left, (tuple, list)):
        return tuple(add(a, b) for a, b in zip(left, right, strict=True))
    return left + right


def columns_of(batch: pa.RecordBatch) -> Block:
    """Convert an Arrow batch to one NumPy array per column."""
    return tuple(to_numpy(column) for column in batch.columns)


def fold(df: DataFrame, summarize: Callable[..., Any], merge: Merge = add) -> Any:
    """Apply ``summarize(*columns)`` to each batch and merge the results. Return None if the DataFrame is empty."""

    def to_blocks(batch: pa.RecordBatch) -> list[Block]:
        return [columns_of(batch)] if batch.num_rows else []

    return _aggregate_blocks(df, df.rdd.getNumPartitions(), to_blocks, summarize, merge)


class CachedBlocks:
    """A DataFrame converted to NumPy blocks once and cached for iterative algorithms.

    Lineage is preserved, so Spark can recompute blocks after an executor is lost. Use as a context manager.
    """

    def __init__(
        self,
        df: DataFrame,
        to_block: Callable[[pa.RecordBatch], Block] = columns_of,
        block_rows: int = BLOCK_ROWS,
    ):
        def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, block_rows):
                    chunk = batch.slice(start, block_rows)
                    yield pa.record_batch(
                        {
                            "rows": [chunk.num_rows],
                            "block": [pickle.dumps(to_block(chunk))],
                        }
                    )

        self._cached = df.mapInArrow(pack_blocks, BLOCK_SCHEMA).persist()
        partition_sizes = self._cached.groupBy(spark_partition_id().alias("part")).agg(
            F.sum("rows").alias("rows")
        )
        n_rows, max_size, max_partition_id = partition_sizes.agg(
            F.sum("rows"), F.max("rows"), F.max("part")
        ).first()
        self.rows = n_rows or 0
        n_partitions = (max_partition_id or 0) + 1

        # Rebalance the data, since a few large partitions would leave most cores idle in every pass.
        n_target = min(
            df.sparkSession.sparkContext.defaultParallelism,
            math.ceil(self.rows / block_rows),
        )
        if n_target > 1 and max_size >= 2 * n_rows / n_target:
            skewed = self._cached
            self._cached = self._cached.repartition(n_target).persist()
            n_partitions = n_target
            self._cached.write.format("noop").mode("append").save()
            skewed.unpersist()
        # Cap the partition count, since each partition emits its own partial aggregate.
        self._tasks = min(
            n_partitions, WAVES_PER_PASS * get_shuffle_partitions(df.sparkSession)
        )
        self._blocks = (
            self._cached.coalesce(self._tasks)
            if self._tasks < n_partitions
            else self._cached
        )

    def fold(self, summarize: Callable[..., Any], merge: Merge = add) -> Any:
        """Apply ``summarize(*block)`` to each block and merge the results. Return None if there are no rows."""
        return _aggregate_blocks(
            self._blocks, self._tasks, _unpack_blocks, summarize, merge
        )

    def map(
        self, func: Callable[[Iterable[Block]], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each partition's blocks and return the output as a DataFrame."""

        def map_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return func(block for batch in batches for block in _unpack_blocks(batch))

        return self._blocks.mapInArrow(map_partition, schema)

    def fold_matrix(
        self, summarize: Callable[..., np.ndarray], rows_per_task: int
    ) -> np.ndarray:
        """Sum ``summarize(*block)`` over the blocks of a non-empty DataFrame. Each call must return a new matrix.

        Use this when the matrix is too large for one process to hold a copy from every task. Each task splits its
        partial sum into row chunks, which are reduced by chunk ID, and only the total is collected. ``rows_per_task``
        is the minimum row count that justifies shuffling another copy. There is at most one copy per core.
        """

        def sum_and_split(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matrices = (
                summarize(*block)
                for batch in batches
                for block in _unpack_blocks(batch)
            )
            if (first := next(matrices, None)) is not None:
                total = reduce(iadd, matrices, first)
                for chunk_id, chunk in enumerate(
                    np.array_split(total, math.ceil(total.size / SLAB_VALUES))
                ):
                    yield pa.record_batch(
                        {"slab": np.int32([chunk_id]), "sums": [pickle.dumps(chunk)]}
                    )

        def sum_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = (
                chunk
                for batch in batches
                for chunk in zip(batch["slab"].to_pylist(), batch["sums"])
            )
            for chunk_id, group in groupby(chunks, itemgetter(0)):
                total = sum(pickle.loads(sums.as_buffer()) for _, sums in group)
                yield pa.record_batch(
                    {"slab": np.int32([chunk_id]), "sums": [pickle.dumps(total)]}
                )

        n_cores = self._blocks.sparkSession.sparkContext.defaultParallelism
        blocks = self._blocks.coalesce(
            min(n_cores, math.ceil(self.rows / rows_per_task))
        )
        chunks = blocks.mapInArrow(sum_and_split, SLAB_SCHEMA).withColumn(
            "task", spark_partition_id()
        )
        shuffled = chunks.repartitionById(
            get_shuffle_partitions(chunks.sparkSession), "slab"
        ).sortWithinPartitions("slab", "task")
        totals = shuffled.mapInArrow(sum_chunks, SLAB_SCHEMA).toArrow().sort_by("slab")
        return np.vstack([pickle.loads(sums.as_buffer()) for sums in totals["sums"]])

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._cached.unpersist()


def _unpack_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    return (pickle.loads(block.as_buffer()) for block in batch["block"])


def _aggregate_blocks(
    df: DataFrame,
    n_partitions: int,
    to_blocks: Callable[[pa.RecordBatch], Iterable[Block]],
    summarize: Callable[..., Any],
    merge: Merge,
) -> Any:
    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = (
            summarize(*block) for batch in batches for block in to_blocks(batch)
        )
        if (first := next(summaries, None)) is not None:
            yield pa.record_batch(
                {"summary": [cloudpickle.dumps(reduce(merge, summaries, first))]}
            )

    def merge_group(table: pa.Table) -> pa.Table:
        summaries = map(pickle.loads, table.sort_by("slot")["summary"].to_pylist())
        return pa.table(
            {
                "slot": table["parent"][:1],
                "summary": [cloudpickle.dumps(reduce(merge, summaries))],
            }
        )

    partials = df.mapInArrow(aggregate_partition, "summary binary")
    if n_partitions > FAN_IN:
        partials = partials.withColumn("slot", spark_partition_id())
    while n_partitions > FAN_IN:
        grouped = partials.withColumn("parent", expr(f"slot DIV {FAN_IN}")).groupBy(
            "parent"
        )
        partials = grouped.applyInArrow(merge_group, "slot bigint, summary binary")
        n_partitions = math.ceil(n_partitions / FAN_IN)
    summaries = [
        pickle.loads(summary.as_buffer()) for summary in partials.toArrow()["summary"]
    ]
    return reduce(merge, summaries) if summaries else None
