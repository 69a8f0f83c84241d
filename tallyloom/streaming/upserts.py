"""Upserts on plain Parquet, for sessions without a table format that supports MERGE."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from tallyloom.parallel.skew import top_per_group
from tallyloom.sources.files import list_names, write_text

SNAPSHOT_EVERY = 50


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one directory of changed rows per micro-batch. Reads return the latest row per key.

    A batch writes only the keys it changed. Replaying a batch after a failure is idempotent, as it writes the same rows
    again. A full snapshot is written every ``SNAPSHOT_EVERY`` batches, and readers skip all earlier directories. This
    class never deletes data; those directories can be cleaned up by a retention policy.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Write and commit a micro-batch. Pass this method to ``foreachBatch``."""
        batch_name = f"{batch_id:012}"
        committed = list_names(self.spark, f"{self.path}/committed")
        rows = changes.select(
            *self.schema.names, lit(batch_id).cast("bigint").alias("batch")
        )
        if batch_id % SNAPSHOT_EVERY == 0 and committed:
            rows = self._latest(rows.unionByName(self._stored(committed)))
        rows.write.mode("append").parquet(f"{self.path}/batches/{batch_name}")
        if batch_name not in committed:
            write_text(self.spark, f"{self.path}/committed/{batch_name}", "")

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._latest(
            self._stored(list_names(self.spark, f"{self.path}/committed"))
        ).drop("batch")

    def _stored(self, committed: Sequence[str]) -> DataFrame:
        latest_snapshot = max(
            (name for name in committed if int(name) % SNAPSHOT_EVERY == 0), default=""
        )
        batch_paths = [
            f"{self.path}/batches/{name}"
            for name in committed
            if name >= latest_snapshot
        ]
        return self.spark.read.schema(
            StructType(list(self.schema)).add("batch", "long")
        ).parquet(*batch_paths)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return top_per_group(rows, self.key, [desc("batch")], 1, rank="recency").drop(
            "recency"
        )
