import random

import numpy as np
import pytest
from numpy.testing import assert_array_equal

from tallyloom.llm import incidence, jaccard, stripes
from tests.llm import plain
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, setting, table


def corpus():
    """Return rows with exact duplicates, clustered and chained near-duplicates, a shared passage and a tiny vocabulary."""
    rng = random.Random(0)
    passage = generate_text(1, 60)
    base = generate_text(2, 150)
    chain = [generate_text(3, 200)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], seed, 2))
    long_text = generate_text(4, 150_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base] * 40,
        *(replace_random_words(base, seed, seed % 5) for seed in range(120)),
        *chain,
        *(f"{passage} {generate_text(seed, seed % 15)}" for seed in range(60)),
        *(" ".join(rng.choices("abAB", k=rng.randint(1, 14))) for _ in range(120)),
        long_text,
        replace_random_words(long_text, 0, 900),
    ]
    return list(zip(rng.sample(range(-50, 2**40, 10**6), len(texts)), texts))


@pytest.mark.parametrize(
    "width, min_percent, block_rows",
    [(3, 90, 7), (5, 80, 1_024), (2, 50, 16), (3, 100, 2)],
)
def test_components_and_link_counts_match_all_pairs_reference(
    spark, monkeypatch, width, min_percent, block_rows
):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(stripes, "STRIPE_BYTES", 200_000)
    rows = corpus()
    actual = jaccard.jaccard_join(table(spark, rows, DOCS_SCHEMA), width, min_percent)
    assert collect_sorted_rows(actual) == plain.jaccard_components(
        rows, width, min_percent
    )


@pytest.mark.parametrize("width, min_percent", [(3, 90), (2, 50)])
def test_skipping_intra_cluster_tiles_preserves_components(
    spark, monkeypatch, width, min_percent
):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 2)
    rows = corpus()
    actual = jaccard.jaccard_components(
        table(spark, rows, DOCS_SCHEMA), width, min_percent
    )
    assert collect_sorted_rows(actual) == [
        row[:3] for row in plain.jaccard_components(rows, width, min_percent)
    ]


def test_tile_count_is_linear_in_near_duplicate_cluster_size(spark, monkeypatch):
    def multiply_spy(blocks, tiles, min_percent):
        tile_counts.append(tiles.count())
        return original_multiply(blocks, tiles, min_percent)

    tile_counts = []
    original_multiply = jaccard._multiply
    base = generate_text(0, 400)
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 10)
    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    actual = jaccard.jaccard_components(
        make_docs_df(
            spark, [replace_random_words(base, seed, 3) for seed in range(3_000)]
        )
    )
    assert collect_sorted_rows(actual.groupBy("component_id").count()) == [(0, 3_000)]
    assert sum(tile_counts) < 10 * 300


def test_texts_with_shared_paragraphs_are_grouped_into_blocks(spark, monkeypatch):
    def multiply_spy(blocks, tiles, min_percent):
        tile_counts.append(tiles.count())
        return original_multiply(blocks, tiles, min_percent)

    tile_counts = []
    original_multiply = jaccard._multiply
    rng = random.Random(0)
    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    variants = [
        [generate_text(100 * position + i, 25) for i in range(20)]
        for position in range(5)
    ]
    rows = [(doc_id, " ".join(map(rng.choice, variants))) for doc_id in range(1_200)]
    expected = plain.jaccard_components(rows, 3, 60)
    assert (
        collect_sorted_rows(
            jaccard.jaccard_join(table(spark, rows, DOCS_SCHEMA), 3, 60)
        )
        == expected
    )
    assert sum(tile_counts) < 20 and any(n_links for *_, n_links in expected)


@pytest.mark.parametrize(
    "join, width, min_percent",
    [(jaccard.jaccard_join, 5, 80), (jaccard.jaccard_components, 3, 90)],
)
def test_pairing_blocks_by_signature_has_no_false_negatives(
    spark, monkeypatch, join, width, min_percent
):
    for name, value in {
        "BLOCK_ROWS": 3,
        "MIXED_RATIO": 0,
        "SIGNING_COST": 0,
        "MEETING_COST": 0,
    }.items():
        monkeypatch.setattr(jaccard, name, value)
    rows = corpus()
    actual = join(table(spark, rows, DOCS_SCHEMA), width, min_percent)
    assert collect_sorted_rows(actual) == [
        row[: len(actual.columns)]
        for row in plain.jaccard_components(rows, width, min_percent)
    ]


def test_tile_count_stays_low_with_too_many_paragraph_variants_to_group(
    spark, monkeypatch
):
    def multiply_spy(blocks, tiles, min_percent):
        tile_counts.append(tiles.count())
        return original_multiply(blocks, tiles, min_percent)

    tile_counts = []
    original_multiply = jaccard._multiply
    rng = random.Random(0)
    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    variants = [
        [generate_text(1_000 * position + i, 25) for i in range(400)]
        for position in range(5)
    ]
    texts = [" ".join(map(rng.choice, variants)) for _ in range(8_000)]
    texts += [f"{text} and more" for text in texts[:50]]
    with setting(spark, "spark.sql.shuffle.partitions", "16"):
        actual = jaccard.jaccard_components(make_docs_df(spark, texts), 3, 80).filter(
            "doc_id != component_id"
        )
    assert collect_sorted_rows(actual, "doc_id", "component_id") == [
        (8_000 + i, i) for i in range(50)
    ]
    assert sum(tile_counts) < len(texts)


def test_candidate_tiles_skip_only_intra_cluster_pairs(spark):
    cluster_ids = [None, 7, 7, 5, None]
    blocks = table(spark, enumerate(cluster_ids), "block bigint, crowd bigint")
    blocks = blocks.selectExpr("*", "array(9) sizes", "array(1, 2) prefix")
    tiles = sorted(
        map(sorted, collect_sorted_rows(jaccard._candidate_tiles(blocks, 80)))
    )
    assert tiles == [
        [a, b] for a in range(5) for b in range(a + 1, 5) if (a, b) != (1, 2)
    ]


def test_prefix_and_size_filters_prune_candidate_tiles(spark):
    blocks = [
        (0, [40], [1, 2, 3]),
        (1, [45], [1, 2, 3]),
        (2, [40], [1, 2, 9]),
        (3, [99], [1, 2, 3]),
    ]
    blocks = table(
        spark, blocks, "block bigint, sizes array<bigint>, prefix array<bigint>"
    )
    assert collect_sorted_rows(
        jaccard._candidate_tiles(blocks.selectExpr("*", "bigint(NULL) crowd"), 80)
    ) == [(0, 1)]


@pytest.mark.parametrize("min_percent", [35, 75])
def test_sets_without_rare_words_have_no_false_negatives(
    spark, monkeypatch, min_percent
):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 1)
    rng = random.Random(min_percent)
    rows = [
        (doc_id, " ".join(map(str, rng.sample(range(150), rng.randint(1, 140)))))
        for doc_id in range(250)
    ]
    actual = jaccard.jaccard_join(table(spark, rows, DOCS_SCHEMA), 1, min_percent)
    assert collect_sorted_rows(actual) == plain.jaccard_components(rows, 1, min_percent)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(12)]
    docs = make_docs_df(
        spark, [" ".join(words), " ".join(words[:-1]), " ".join(words[2:])]
    )
    assert collect_sorted_rows(jaccard.jaccard_join(docs, 3, 90)) == [
        (0, 10, 0, 1),
        (1, 9, 0, 1),
        (2, 8, 2, 0),
    ]


def test_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a b"),
        (1, None),
        (1, ""),
        (2, "c d"),
        (2, "c d"),
        (3, "a b"),
        (4, "a b"),
        (4, "x"),
        (5, "X"),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, DOCS_SCHEMA),
        "stripe",
        "twins",
        "component_id",
        "rank",
        "row",
    )
    assert collect_sorted_rows(
        jaccard.jaccard_join(docs), "doc_id", "component_id", "n_links"
    ) == [
        (None, None, 0),
        *[(1, 1, 0)] * 2,
        *[(2, 2, 1)] * 2,
        (3, 3, 1),
        *[(4, 3, 1)] * 2,
        (5, 3, 1),
    ]
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df) == [
        (*rows[i], *["clash"] * 5) for i in (0, 1, 2, 3, 5)
    ]


def test_deduplication_preserves_column_order(spark):
    docs = make_docs_df(spark, ["same", "same", "other"]).select("text", "doc_id")
    assert collect_sorted_rows(jaccard.drop_near_duplicates(docs)) == [
        ("other", 2),
        ("same", 0),
    ]


@pytest.mark.parametrize("texts", [[], [None, " "]], ids=["no rows", "no words"])
def test_tables_without_shingles(spark, texts):
    assert collect_sorted_rows(jaccard.jaccard_join(make_docs_df(spark, texts))) == [
        (n, 0, n, 0) for n in range(len(texts))
    ]


def test_overlaps_accumulate_over_panels(monkeypatch):
    monkeypatch.setattr(incidence, "PANEL_COLUMNS", 5)
    a, b = np.random.default_rng(0).random((2, 11, 60)) < 0.2
    left, right = (
        incidence.IncidenceMatrix.of(list(map(np.flatnonzero, rows)))
        for rows in (a, b[:3])
    )
    assert_array_equal(left.overlaps(right), a.astype(int) @ b[:3].T)


def test_packed_counts_of_any_size_round_trip():
    counts = np.array([[0, 1], [127, 128], [16_383, 16_384], [2**40, 2**62]])
    packed = stripes._pack(counts, np.array([0, 1, 1, 4]))
    assert [len(value) for value in packed.to_pylist()] == [2, 0, 23]
    assert_array_equal(stripes._unpack(packed), counts.ravel())
