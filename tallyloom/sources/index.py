"""Inverted index storage: Parquet, sharded by term hash and sorted by term within each file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

NUM_SHARDS = 16
SCHEMA = "term string, title string, n_articles bigint, shard int"


def write_index(index: DataFrame, path: str) -> DataFrame:
    """Write an index and return the stored table. There is no shuffle, so a frequent term spans many files."""
    sharded = index.withColumn(
        "shard", _shard_for_term(col("term"))
    ).sortWithinPartitions("shard", "term")
    sharded.write.partitionBy("shard").parquet(path)
    return read_index(index.sparkSession, path)


def read_index(spark: SparkSession, path: str, term: str | None = None) -> DataFrame:
    """Read a stored index. If ``term`` is given, filter to it, using partition pruning to scan only its shard."""
    index = spark.read.schema(SCHEMA).parquet(path)
    if term is not None:
        index = index.filter(
            (col("shard") == _shard_for_term(lit(term))) & (col("term") == term)
        )
    return index.drop("shard")


def _shard_for_term(term: Column) -> Column:
    return pmod(F.hash(term), lit(NUM_SHARDS))
