import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit

from tallyloom.llm.sharding import assign_shards
from tests.llm import plain
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, setting, table

SHARD_POSITION_COLUMNS = ("shard", "slot", "byte_offset")


def record_sizes(texts):
    return [len((text or "").encode()) + 16 for text in texts]


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_shards_match_running_sum_regardless_of_partitioning(spark, partitions):
    rng = random.Random(0)
    texts = [
        *(generate_text(seed, rng.randint(0, 80), "ru") for seed in range(500)),
        *EDGE_CASE_TEXTS,
        *["copy"] * 250,
    ]
    with (
        setting(spark, "spark.sql.shuffle.partitions", partitions),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "17"),
    ):
        shards = assign_shards(make_docs_df(spark, texts).repartition(5), 9)
    sizes = record_sizes(texts)
    assert [
        row[1:]
        for row in collect_sorted_rows(shards.rows, "doc_id", *SHARD_POSITION_COLUMNS)
    ] == plain.shard_places(sizes, 9)
    shard_sizes = [row.n_bytes for row in shards.manifest.collect()]
    assert len(shard_sizes) == 9 and all(
        abs(n_bytes - sum(sizes) / 9) <= max(sizes) for n_bytes in shard_sizes
    )


def test_assigns_contiguous_slots_to_null_and_duplicate_keys_and_preserves_columns(
    spark,
):
    rows = [
        (None, "a"),
        (None, None),
        *[(1, "same")] * 30,
        (1, "other"),
        (2, "x" * 1_000_000),
        (3, ""),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCS_SCHEMA), "shard", "SIZE", "row", "key", "rank", "a.b"
    )
    sharded_df = assign_shards(
        docs_df.withColumn("tags", create_map(lit("k"), "doc_id")), 4
    ).rows
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "row",
        "key",
        "rank",
        "a.b",
        "tags",
        "size",
        *SHARD_POSITION_COLUMNS,
    ]
    actual = collect_sorted_rows(sharded_df, *SHARD_POSITION_COLUMNS, "size", "doc_id")
    assert [row[-1] for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row[:3] for row in actual] == plain.shard_places(
        [row[3] for row in actual], 4
    )


def test_handles_offset_times_shard_count_exceeding_int64(spark):
    docs_df = spark.range(1_000).toDF("doc_id")
    sharded_df = assign_shards(docs_df, 1_000_000, size=lit(10**12)).rows
    assert collect_sorted_rows(sharded_df, "doc_id", "shard") == [
        (doc_id, 1_000 * doc_id + 500) for doc_id in range(1_000)
    ]


def test_written_shards_preserve_corpus_order(spark, tmp_path):
    texts = [generate_text(seed, 30) for seed in range(200)]
    shards = assign_shards(
        make_docs_df(spark, texts).repartition(3),
        shard_bytes=sum(record_sizes(texts)) // 6 + 1,
    )
    shards.write(str(tmp_path))
    files = [
        file
        for shard in range(6)
        for file in (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
    ]
    assert [
        text for file in files for text in pq.read_table(file)["text"].to_pylist()
    ] == texts
    manifest = pq.read_table(tmp_path / "manifest").sort_by("shard")
    assert manifest["n_rows"].to_pylist() == [
        pq.read_metadata(file).num_rows for file in files
    ]


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    shards = assign_shards(make_docs_df(spark, []), 40)
    assert shards.rows.collect() == shards.manifest.collect() == []
    for kwargs in ({}, {"n_shards": 0}, {"n_shards": 2, "shard_bytes": 100}):
        with pytest.raises(ValueError, match="positive"):
            assign_shards(make_docs_df(spark, ["a"]), **kwargs)
