"""Covering LSH signatures that similar sets are guaranteed to share, even if they have no rare members.

The sizes of two similar sets bound the size of their symmetric difference. Members are hashed into enough partitions
that some partitions must contain few differences. Each partition is hashed under several masks, chosen so that any
small set of members is excluded by at least one mask (Pagh, Locality-sensitive hashing without false negatives, 2016).
Each signature combines members from across a text, so texts that only share a passage rarely collide.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, count_if, expr

from tallyloom.llm.batches import chain_hash
from tallyloom.parallel.workspace import checkpoint_with_metrics

WANTED_MEMBERS = 7
MAX_HIDDEN = 3
# Sets that may differ in at least this many members can afford an extra partition, and must then match in two.
TWO_PART_DIFFERENCES = 8
# Sentinel partition id: a single match on this signature is enough to make a candidate pair.
SUFFICIENT = -1
TILE_BLOCKS = 1_024

POSTINGS = "block bigint, signature bigint, part bigint, is_own boolean"


def compute_signatures(
    members: np.ndarray, size: int, min_percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield signatures and partition ids for a set of 64-bit hashes: for its own size class, then for larger ones.

    If two sets have a Jaccard similarity of at least ``min_percent``, they share signatures in the larger set's own
    size class: either one marked ``SUFFICIENT`` or two from different partitions. ``members`` may omit hashes that
    appear in no other set.
    """
    max_size = size - 1
    while max_size < size * 100 // min_percent:
        step = 1 << max(0, (max_size + 1).bit_length() - 3)
        max_size = (max_size // step + 1) * step
        yield _signatures_up_to(max_size, members, min_percent)


class SharedSignatures(NamedTuple):
    """Block-level ``POSTINGS``, the signatures shared by multiple blocks, and the collision count (``n_meetings``)."""

    postings: DataFrame
    shared: DataFrame
    n_meetings: float

    @classmethod
    def of(cls, postings: DataFrame) -> Self:
        """Find shared signatures and count pairwise collisions without materializing the pairs."""
        counts = postings.groupBy("signature").agg(
            count("*").alias("n_blocks"), count_if("is_own").alias("n_own")
        )
        n_pairs = expr("nvl(sum(double(n_own) * (n_blocks - (n_own + 1) / 2)), 0)")
        shared, metrics = checkpoint_with_metrics(
            counts.filter("n_blocks > 1 AND n_own > 0"), meetings=n_pairs
        )
        return cls(postings, shared, metrics["meetings"])

    def tiles(self) -> DataFrame:
        """Return candidate ``left_block, right_block`` pairs, salting frequent signatures to limit join skew."""
        hits = self.postings.join(self.shared, "signature").withColumn(
            "salts", ceil(col("n_blocks") / TILE_BLOCKS)
        )
        salted = hits.filter("is_own").withColumn(
            "salt", expr("pmod(xxhash64(block), salts)")
        )
        replicated = hits.withColumn("salt", expr("explode(sequence(0, salts - 1))"))
        pairs = salted.alias("a").join(replicated.alias("b"), ["signature", "salt"])
        pairs = pairs.filter(
            "a.block < b.block OR a.block > b.block AND NOT b.is_own"
        ).selectExpr(
            "least(a.block, b.block) left_block",
            "greatest(a.block, b.block) right_block",
            "a.part",
        )
        is_candidate = expr(f"min(part) = {SUFFICIENT} OR min(part) < max(part)").alias(
            "agree"
        )
        return (
            pairs.groupBy("left_block", "right_block")
            .agg(is_candidate)
            .filter("agree")
            .drop("agree")
        )


def _signatures_up_to(
    max_size: int, members: np.ndarray, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    max_differences = 2 * max_size * (100 - min_percent) // (100 + min_percent)
    min_matches = 1 + (max_differences >= TWO_PART_DIFFERENCES)
    # A larger covering radius needs more masks but gives fewer, larger partitions. A mask keeps about half of each.
    for radius in range(min(max_differences, MAX_HIDDEN) + 1):
        n_parts = max_differences // (radius + 1) + min_matches
        n_masks = (2 << radius) - 1
        if max_size * 2**radius >= WANTED_MEMBERS * n_parts * n_masks:
            break
    sums = np.zeros(n_parts * n_masks, np.uint64)
    np.add.at(sums, members % len(sums), members)
    idx = np.arange(len(sums))
    digests = chain_hash(
        np.uint64(max_size << 32 | idx),
        (sums.reshape(n_parts, -1) @ _covering_masks(radius)).ravel(),
    )
    return digests.view(np.int64), (
        idx // n_masks if min_matches > 1 else np.full_like(idx, SUFFICIENT)
    )


def _covering_masks(radius: int) -> np.ndarray:
    """Return a 0/1 bucket-by-mask matrix, where a mask includes a hash bucket if their dot product is odd.

    Both are non-zero vectors of ``radius + 1`` bits, and any ``radius`` such vectors are all orthogonal to some mask.
    """
    vectors = np.arange(1, 2 << radius)
    return np.uint64(np.bitwise_count(vectors[:, None] & vectors) & 1)
