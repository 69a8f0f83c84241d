"""Compute corpus-wide n-gram counts and join them back to the documents that contain the n-grams.

One row per n-gram occurrence would shuffle many times the size of the corpus and be skewed towards common n-grams.
Instead, documents are hash-partitioned into stripes of a few megabytes, and n-gram hashes into the same number of
shards. Each stripe sends each shard one request row with its distinct n-grams and their counts. The shard sums the
counts and responds with the totals in request order. Even an n-gram that appears in every document therefore adds only
one entry per stripe to its shard, stripe and shard sizes stay constant as the corpus grows, and nothing is broadcast.

Above ``MAX_DIRECT_STRIPES``, this would produce too many small rows. Groups of stripes then send their requests through
relays, each of which merges the group's requests for one hash range. This reduces each task's fan-in to about the
square root of the number of stripes, which stays within that limit up to roughly 400 TB.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from tallyloom.llm.batches import to_byte_buffers, from_byte_buffers
from tallyloom.parallel.workspace import get_shuffle_partitions

STRIPE_BYTES = 6 << 20
ROW_BYTES = 64
MAX_DIRECT_STRIPES = 8_192

QUESTIONS = "asker int, shard int, keys binary, rises binary, counts binary"
REPLIES = "asker int, shard int, totals binary"


@dataclass(frozen=True)
class Stripes:
    """Rows with a ``stripe`` ID below ``count``. IDs depend only on row content, so task retries are deterministic."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, rows: DataFrame, *keys: Column | str) -> Self:
        """Hash-partition rows into stripes by ``keys``, after one scan to measure the total size of ``text``."""
        total_bytes = (
            rows.agg(F.sum(coalesce(octet_length("text"), lit(0)) + ROW_BYTES)).first()[
                0
            ]
            or 1
        )
        n_partitions = get_shuffle_partitions(rows.sparkSession)
        n_stripes = n_partitions * math.ceil(total_bytes / STRIPE_BYTES / n_partitions)
        stripe = pmod(xxhash64(*keys), lit(n_stripes))
        return cls(
            _deal(rows.withColumn("stripe", stripe.cast("int")), "stripe"), n_stripes
        )

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *totals_dfs: DataFrame
    ) -> DataFrame:
        """Run ``func(rows, *totals)`` on each stripe, with one flat array per ``totals`` result in ``totals_dfs``."""
        n_inputs = len(totals_dfs)

        def apply_without_totals(rows: pa.Table) -> pa.Table:
            return func(rows)

        def apply_with_totals(rows: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("shard")
            packed = responses["totals"].combine_chunks()
            input_ids = responses["answer"].to_numpy()
            return func(
                rows, *(_unpack(packed.filter(input_ids == i)) for i in range(n_inputs))
            )

        if not totals_dfs:
            return self.rows.groupBy("stripe").applyInArrow(
                apply_without_totals, schema
            )
        tagged_dfs = (
            totals_df.withColumn("answer", lit(i))
            for i, totals_df in enumerate(totals_dfs)
        )
        responses = _deal(reduce(DataFrame.unionByName, tagged_dfs), "asker")
        return (
            self.rows.groupBy("stripe")
            .cogroup(responses.groupBy("asker"))
            .applyInArrow(apply_with_totals, schema)
        )

    def totals(
        self,
        count: Callable[..., tuple[np.ndarray, np.ndarray]],
        *totals_dfs: DataFrame,
        exact: bool = True,
    ) -> DataFrame:
        """Sum counts across the corpus, for use in ``apply`` or in a subsequent ``totals`` call.

        ``count(rows, *totals)`` must return a stripe's distinct 64-bit hashes in ascending order, and a matrix with one
        row of counts per hash. The totals are returned in the same layout, flattened.

        If ``exact`` is false, hashes may be truncated, so about 1 in 4,000 may collide with another and share a total.
        """
        is_direct = self.count <= MAX_DIRECT_STRIPES
        n_ranges = self.count if is_direct else math.isqrt(self.count - 1) + 1

        def request_totals(rows: pa.Table, *totals: np.ndarray) -> pa.Table:
            (keys, counts), stripe = count(rows, *totals), rows["stripe"][0].as_py()
            shards = stripe - stripe % n_ranges + ((keys >> 32) * n_ranges >> 32)
            return _build_requests(stripe, shards, keys, counts, exact or not is_direct)

        requests = _deal(self.apply(request_totals, QUESTIONS, *totals_dfs), "shard")
        return (
            _process_requests(requests)
            if is_direct
            else _process_relayed_requests(
                requests, n_ranges, math.ceil(self.count / n_ranges)
            )
        )


class _RequestBatch(NamedTuple):
    """Concatenated hashes and counts decoded from ``QUESTIONS`` rows. ``borders`` holds the request boundaries."""

    keys: np.ndarray
    counts: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(cls, requests: pa.Table) -> Self:
        (data, offsets), is_whole = (
            to_byte_buffers(requests["keys"].combine_chunks()),
            not requests["rises"].null_count,
        )
        width = 6 if is_whole else 4
        keys = (
            np.pad(data.reshape(-1, width), [(0, 0), (0, 8 - width)])
            .view("<u8")
            .ravel()
        )
        bounds = offsets // width
        if is_whole:
            delta_sums = np.r_[0, _unpack(requests["rises"].combine_chunks()).cumsum()]
            keys |= (
                delta_sums[1:] - np.repeat(delta_sums[bounds[:-1]], np.diff(bounds))
            ).astype(np.uint64) << 48
        return cls(
            keys,
            _unpack(requests["counts"].combine_chunks()).reshape(len(keys), -1),
            bounds,
        )

    def sums(self, codes: np.ndarray) -> np.ndarray:
        """Sum the counts grouped by ``codes``, which assigns an integer to each distinct hash."""
        return np.column_stack(
            [np.bincount(codes, column).astype(np.int64) for column in self.counts.T]
        )

    def replies(self, requests: pa.Table, totals: np.ndarray) -> pa.Table:
        """Split the per-hash totals into one response row per request."""
        return requests.select(["asker", "shard"]).append_column(
            "totals", _pack(totals, self.borders)
        )


def _build_requests(
    asker: int, shards: np.ndarray, keys: np.ndarray, counts: np.ndarray, is_whole: bool
) -> pa.Table:
    """Build one request row per shard from hashes sorted by shard and value.

    If ``is_whole`` is true, each hash is stored as its low six bytes plus its delta-encoded high two bytes, where the
    delta is usually 0. Otherwise it is truncated to its low four bytes.
    """
    shards = shards.astype(np.int32)
    width = 6 if is_whole else 4
    bounds = np.append(np.flatnonzero(np.diff(shards, prepend=-1)), len(keys))
    high_bits = (keys >> 48).astype(np.int64)
    starts = bounds[:-1]
    deltas = np.diff(high_bits, prepend=0)
    deltas[starts] = high_bits[starts]
    return pa.table(
        {
            "asker": np.full(len(starts), asker, np.int32),
            "shard": shards[starts],
            "keys": from_byte_buffers(
                keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].ravel(),
                bounds * width,
            ),
            "rises": (
                _pack(deltas[:, None], bounds)
                if is_whole
                else pa.nulls(len(starts), pa.binary())
            ),
            "counts": _pack(counts, bounds),
        }
    )


def _process_requests(df: DataFrame) -> DataFrame:
    def aggregate_shard(requests: pa.Table) -> pa.Table:
        batch = _RequestBatch.of(requests)
        codes = np.unique_inverse(batch.keys).inverse_indices
        return batch.replies(requests, batch.sums(codes)[codes])

    return df.groupBy("shard").applyInArrow(aggregate_shard, REPLIES)


def _process_relayed_requests(df: DataFrame, n_ranges: int, n_groups: int) -> DataFrame:
    """Process requests via relays. Relays for a hash range share ``n_groups`` shards, chosen by a hash's low bytes."""

    def merge_requests(requests: pa.Table) -> tuple:
        batch = _RequestBatch.of(requests)
        relay = requests["shard"][0].as_py()
        keys, codes = np.unique_inverse(batch.keys)
        shards = relay % n_ranges * n_groups + ((keys & 0xFFFFFFFF) * n_groups >> 32)
        order = np.argsort(shards, stable=True)
        return batch, np.argsort(order)[codes], (relay, shards[order], keys[order])

    def relay_requests(requests: pa.Table) -> pa.Table:
        batch, codes, routing = merge_requests(requests)
        return _build_requests(*routing, batch.sums(codes), is_whole=True)

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        batch, codes, _ = merge_requests(requests)
        totals = _unpack(responses.sort_by("shard")["totals"].combine_chunks())
        return batch.replies(requests, totals.reshape(-1, batch.counts.shape[1])[codes])

    responses = _process_requests(
        _deal(df.groupBy("shard").applyInArrow(relay_requests, QUESTIONS), "shard")
    )
    return (
        df.groupBy("shard")
        .cogroup(_deal(responses, "asker").groupBy("asker"))
        .applyInArrow(relay_responses, REPLIES)
    )


def _deal(df: DataFrame, number: str) -> DataFrame:
    """Assign groups to partitions round-robin by the ID column ``number``. Hashing so few keys would cause skew."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), number)


def _pack(counts: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each row range in ``bounds`` as varints, seven bits per byte. Most counts fit in a single byte."""
    values = counts.ravel()
    lengths = np.searchsorted(1 << 7 * np.arange(1, 9), values, "right") + 1
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        has_more = values > 0x7F
        data[positions] = values & 0x7F | has_more * np.uint8(0x80)
        positions = positions[has_more] + 1
        values = values[has_more] >> 7
    return from_byte_buffers(data, offsets[bounds * counts.shape[1]])


def _unpack(packed: pa.Array) -> np.ndarray:
    data, _ = to_byte_buffers(packed)
    positions = np.flatnonzero(data <= 0x7F)
    values = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(positions):
        has_more = data[positions - 1] > 0x7F
        positions = positions[has_more] - 1
        pending = pending[has_more]
        values[pending] = values[pending] << 7 | data[positions] & 0x7F
    return values
