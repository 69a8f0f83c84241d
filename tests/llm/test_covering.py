from itertools import combinations

import numpy as np
import pytest

from tallyloom.llm import covering
from tests.support import collect_sorted_rows, table


def signatures_match(larger, smaller, min_percent):
    larger_digests, parts = next(
        covering.compute_signatures(larger, len(larger), min_percent)
    )
    smaller_digests = np.concatenate(
        [
            digests
            for digests, _ in covering.compute_signatures(
                smaller, len(smaller), min_percent
            )
        ]
    )
    matching_parts = set(parts[np.isin(larger_digests, smaller_digests)])
    return covering.SUFFICIENT in matching_parts or len(matching_parts) > 1


@pytest.mark.parametrize("min_percent", [35, 80, 90, 100])
def test_signatures_match_at_similarity_threshold(min_percent):
    rng = np.random.default_rng(min_percent)
    for n_union in [*range(1, 200), 1_000, 5_000] * 5:
        union = rng.integers(2**64, size=n_union, dtype=np.uint64)
        n_common = -(-n_union * min_percent // 100)
        n_smaller_only = rng.choice(
            [0, (n_union - n_common) // 2, rng.integers((n_union - n_common) // 2 + 1)]
        )
        assert signatures_match(
            union[n_smaller_only:], union[: n_smaller_only + n_common], min_percent
        )


@pytest.mark.parametrize("min_percent", [80, 90])
def test_signatures_rarely_match_at_40_percent_overlap(min_percent):
    unions = np.random.default_rng(0).integers(2**64, size=(500, 200), dtype=np.uint64)
    assert (
        sum(signatures_match(union[:125], union[75:], min_percent) for union in unions)
        <= 2
    )


@pytest.mark.parametrize("hidden", range(covering.MAX_HIDDEN + 1))
def test_every_subset_of_given_size_is_excluded_by_some_mask(hidden):
    masks = covering._covering_masks(hidden)
    assert all(
        (masks[list(subset)].sum(axis=0) == 0).any()
        for subset in combinations(range(len(masks)), hidden)
    )


def test_block_pairs_sharing_a_signature_are_emitted_once(spark, monkeypatch):
    monkeypatch.setattr(covering, "TILE_BLOCKS", 2)
    frequent_postings = [
        (block, 1, covering.SUFFICIENT, block % 3 > 0) for block in range(7)
    ]
    two_part_postings = [
        (block, 2 + part, part, True) for block in (10, 11) for part in (0, 1)
    ]
    shared = covering.SharedSignatures.of(
        table(
            spark,
            [*frequent_postings, *two_part_postings, (12, 2, 0, True)],
            covering.POSTINGS,
        )
    )
    expected = [(a, b) for a, b in combinations(range(7), 2) if a % 3 or b % 3]
    assert collect_sorted_rows(shared.tiles()) == [*expected, (10, 11)]
    assert shared.n_meetings == len(expected) + 4
