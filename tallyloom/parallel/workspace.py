"""Shared checkpoint directory for truncating lineage and storing intermediate tables that survive executor loss."""

import gc
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Once a session has used an Observation, Spark 4.1 cannot serialise built-in models that have a training summary, such
# as a newly fitted LogisticRegressionModel. Set this to false to replace each observation with an extra scan.
OBSERVE_KEY = "spark.tallyloom.observe"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory configured by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Generate a unique scratch path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/tallyloom-{name}-{uuid.uuid4().hex}"
    log.info("keeping %s in %s", name, path)
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint directory."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same pass."""
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    if df.sparkSession.conf.get(OBSERVE_KEY, "true").lower() == "false":
        checkpointed = checkpoint(df)
        return checkpointed, checkpointed.agg(*agg_exprs).first().asDict()
    observation = Observation()
    return checkpoint(df.observe(observation, *agg_exprs)), observation.get


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and count its rows in the same pass."""
    checkpointed, metrics = checkpoint_with_metrics(df, rows=count("*"))
    return checkpointed, metrics["rows"]


def checkpoint_with_size_stats(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with accurate size statistics for the optimiser.

    A plain checkpoint inherits its plan's size estimate, and a join's estimate is the product of its inputs' estimates.
    Iteratively joining a DataFrame with one derived from it therefore multiplies the estimate's digit count on every
    iteration, until computing it exhausts memory. Caching first makes Spark use the measured size instead.
    """
    with cached(df) as cached_df:
        cached_df.write.format("noop").mode("append").save()
        return checkpoint(cached_df.select("*"))


def release_unused(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark cleans up unreferenced shuffles, broadcasts and checkpoints.

    Spark only releases them once their handles are garbage collected, which may otherwise be many iterations later.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. An already cached DataFrame stays cached on exit."""
    storage_level = df.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, at least the default parallelism. Used to derive bucket and salt counts."""
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    return max(
        int(configured) if configured.isdigit() else 1,
        spark.sparkContext.defaultParallelism,
    )
