"""Split a corpus into contiguous shards of approximately equal byte size.

Rows are range-partitioned and sorted, and each partition computes a running sum of its row sizes. Combining these with
the partition totals gives every row a global byte offset, and shard boundaries are evenly spaced along those offsets.
Only per-partition totals are collected to the driver, and shard assignment is independent of the input partitioning.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tallyloom.llm.frames import nested_literal
from tallyloom.parallel.skew import lookup_join
from tallyloom.parallel.workspace import checkpoint

RECORD_OVERHEAD = 16
ADDED_COLUMNS = ("size", "shard", "slot", "byte_offset")


class ShardedDataset(NamedTuple):
    """Documents with their shard assignments, and a manifest of the shards.

    ``rows`` holds each document with its ``size``, its ``shard``, and its ``slot`` and ``byte_offset`` in that shard.
    ``manifest`` has ``shard, n_rows, n_bytes`` for each non-empty shard, plus its global start offsets ``first_row``
    and ``first_byte``. All indices and offsets are zero-based.
    """

    n_shards: int
    rows: DataFrame
    manifest: DataFrame

    def write(self, output_dir: str) -> None:
        """Write one Parquet file per shard under ``shards``, sorted by slot, then write the ``manifest``."""
        sorted_df = self.rows.repartitionById(
            self.n_shards, "shard"
        ).sortWithinPartitions("shard", "slot")
        sorted_df.write.partitionBy("shard").parquet(
            f"{output_dir}/shards", compression="zstd"
        )
        self.manifest.write.parquet(f"{output_dir}/manifest")


def record_size(text: Column) -> Column:
    """Return the UTF-8 byte length of the text (0 if null) plus the record framing overhead."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + RECORD_OVERHEAD


def assign_shards(
    docs: DataFrame,
    n_shards: int | None = None,
    shard_bytes: int | None = None,
    order: Sequence[str] = ("doc_id",),
    size: Column | None = None,
) -> ShardedDataset:
    """Sort documents by ``order`` and split them into ``n_shards`` shards, or into shards of about ``shard_bytes``.

    ``size`` defaults to the ``record_size`` of the ``text`` column and is at least 1. Each row is assigned to the shard
    containing its byte midpoint, so no shard deviates from the mean size by more than the largest row. Texts are never
    split, so some shards may be empty if a text is larger than a shard or the input has few rows.

    Null sort keys come first. Ties are broken by a row hash, which also spreads a hot key across partitions, and
    duplicate rows get consecutive positions. All input columns are preserved, except that any named in
    ``ADDED_COLUMNS`` are overwritten. Empty input produces no rows.
    """
    if (n_shards is None) == (shard_bytes is None) or (
        n_shards or shard_bytes or 0
    ) < 1:
        raise ValueError(
            "give a positive n_shards or a positive shard_bytes, but not both"
        )
    offsets_df = _cumsum_within_partitions(
        docs, order, record_size(col("text")) if size is None else size
    )
    row_offsets, byte_offsets = _partition_offsets(offsets_df)
    total_bytes = max(1, byte_offsets[-1])
    n_shards = n_shards or math.ceil(total_bytes / shard_bytes)

    offsets_df = offsets_df.withColumns(
        {
            "rank": nested_literal(row_offsets, "array<bigint>")[col("part")]
            + col("before.rows"),
            "offset": nested_literal(byte_offsets, "array<bigint>")[col("part")]
            + col("before.bytes"),
        }
    )
    # Use decimal arithmetic because the byte offset times the shard count can overflow 64 bits.
    shard_id = expr(
        f"int((2 * offset + size)::decimal(20, 0) * {n_shards} DIV {2 * total_bytes})"
    )
    offsets_df = offsets_df.withColumn("shard", shard_id)
    agg_exprs = (
        "count(*) n_rows",
        "sum(size) n_bytes",
        "min(rank) first_row",
        "min(offset) first_byte",
    )
    manifest = checkpoint(offsets_df.groupBy("shard").agg(*map(expr, agg_exprs)))
    sharded_df = lookup_join(offsets_df, manifest, ["shard"]).selectExpr(
        "row.*",
        "size",
        "shard",
        "rank - first_row slot",
        "offset - first_byte byte_offset",
    )
    return ShardedDataset(n_shards, sharded_df, manifest)


def _cumsum_within_partitions(
    docs: DataFrame, order: Sequence[str], size: Column
) -> DataFrame:
    """Return each ``row`` with its ``size``, range partition ID (``part``) and offsets in that partition (``before``).

    Range boundaries are sampled, so the result is checkpointed to give all downstream steps the same partitioning.
    """

    @arrow_udf("struct<rows: bigint, bytes: bigint>")
    def compute_offsets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        n_rows = n_bytes = 0
        for sizes in map(np.asarray, batches):
            offsets = [n_rows + np.arange(len(sizes)), n_bytes + sizes.cumsum() - sizes]
            yield pa.StructArray.from_arrays(offsets, ["rows", "bytes"])
            n_rows = n_rows + len(sizes)
            n_bytes = n_bytes + sizes.sum()

    input_cols = [
        col(f"`{name.replace('`', '``')}`")
        for name in docs.drop(*ADDED_COLUMNS).columns
    ]
    size = greatest(size.cast("bigint"), lit(1))
    df = docs.select(
        struct(*input_cols).alias("row"),
        struct(*order).alias("key"),
        size.alias("size"),
    )
    # Spark cannot hash map columns, so serialize rows that contain them to JSON first.
    df = df.withColumn(
        "tie", xxhash64(to_json("row") if "map<" in df.dtypes[0][1] else "row", "size")
    )
    sort_keys = [*(col("key")[name] for name in order), "tie"]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    offsets_col = compute_offsets.asNondeterministic()("size").alias("before")
    return checkpoint(
        sorted_df.select("row", "size", spark_partition_id().alias("part"), offsets_col)
    )


def _partition_offsets(df: DataFrame) -> tuple[list[int], list[int]]:
    """Return the starting row offsets and byte offsets of the partitions. Each list ends with the overall total."""
    totals = {
        part: sums
        for part, *sums in df.groupBy("part").agg(count("*"), F.sum("size")).collect()
    }
    row_counts, byte_counts = zip(
        *(totals.get(part, (0, 0)) for part in range(max(totals, default=0) + 1))
    )
    return list(accumulate(row_counts, initial=0)), list(
        accumulate(byte_counts, initial=0)
    )
