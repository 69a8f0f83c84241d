"""Build a trie of shared conversation prefixes using vertical bitmaps.

A shard is a range of consecutive conversations. It builds an inverted index from each (position, turn) to the bitset
of conversations that contain it, and traverses its local trie depth first: intersecting a node's bitset with a posting
gives a child's bitset. Nodes are identified across shards by a 128-bit path key, so even a prefix shared by a third of
the table costs one row per shard. Each node is owned by the shard of its lowest member, and only the owner counts it
when subtrees are aggregated.

Long conversations are split into pieces of ``PIECE_TURNS`` turns, so no task holds an entire one. A key is the XOR of
the step hashes on the path, so the key of a piece's start node can be derived from the XOR totals of earlier pieces.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256 as running_sha256
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.functions.arrays import to_numpy
from tallyloom.llm.frames import sha256, split_words, sanitize_text
from tallyloom.parallel.ranks import with_rank
from tallyloom.parallel.skew import lookup_join
from tallyloom.parallel.workspace import checkpoint, checkpoint_with_metrics

WHITE_SPACE = " \t\n\v\f\r"
PIECE_TURNS = 1_024
SHARD_PIECES = 2_048
SHARD_TURNS = 65_536
DIGESTS_PER_BATCH = 10_000

KEY = ["high", "low"]
NODE = ["conv_id", "depth"]
TOTALS = ["n_leaves", "saved_tokens"]
SHARD_NODES = (
    "shard bigint, place int, parent int, high bigint, low bigint, depth bigint, first bigint, members bigint, "
    "n_words bigint, ends array<bigint>"
)
SHARES = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint"
)


class PrefixTrie(NamedTuple):
    """A trie whose nodes are identified by ``depth`` and ``conv_id``, the lowest conversation id with that prefix.

    ``nodes`` also has ``parent_conv_id, n_convs, n_children`` and two subtree totals that include the node itself:
    ``n_leaves``, and ``saved_tokens``, the number of words saved by processing each shared turn only once.
    ``endings`` lists the ``conv_ids`` that end at a node, in sorted, non-overlapping runs of bounded length.
    """

    nodes: DataFrame
    endings: DataFrame

    def leaves(self) -> DataFrame:
        """Return one ``conv_id`` per leaf. Every other conversation is a duplicate or a prefix of one of these."""
        return self.nodes.where("n_children = 0").select("conv_id")

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Join each node to the ``role`` and ``text`` of its last turn. ``turns`` must be the trie's source table."""
        numbered = number_turns(_with_digests(turns), ["digest"])
        return self.nodes.join(
            numbered.selectExpr("conv_id", "position + 1 depth", "role", "text"),
            NODE,
            "left",
        )

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-separated ids that end at each node.

        Partial digests cannot be merged, so each node's runs are streamed through a single task, one at a time.
        """
        runs = self.endings.selectExpr(
            *NODE,
            "conv_ids[0] first",
            "array_join(conv_ids::array<string>, ',') listed",
        )
        sorted_runs = (
            runs.repartition(*NODE).sortWithinPartitions(*NODE, "first").drop("first")
        )
        digests = sorted_runs.mapInArrow(
            _digest_runs, "conv_id bigint, depth bigint, ends_sha256 string"
        )
        return self.nodes.join(digests, NODE, "left").fillna(
            {"ends_sha256": running_sha256().hexdigest()}
        )


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> PrefixTrie:
    """Build a prefix trie from a table of ``conv_id, turn, role, text``. Turns are equal if role and text match.

    ``conv_ids`` may list additional conversations, which have no turns and end at the root. A null role or text is
    treated as empty, null turn numbers sort first, and ties are broken by turn digest. Duplicate rows count as separate
    turns, and rows with a null ``conv_id`` are dropped. Texts of any length are read once and never shuffled.
    Other columns are ignored. With no conversations the trie has no nodes, not even a root.
    """
    pieces, metrics = checkpoint_with_metrics(
        _pieces(turns, conv_ids), last_start=F.max("start")
    )
    sorted_pieces = pieces.repartitionByRange("conv_id", "start").sortWithinPartitions(
        "conv_id", "start"
    )
    shard_limits = (SHARD_PIECES, SHARD_TURNS)
    schema = to_arrow_schema(StructType.fromDDL(SHARD_NODES))

    def build_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, *shard_limits):
            yield pa.record_batch(list(zip(*_traverse_shard(shard))), schema)

    shard_nodes = checkpoint(
        sorted_pieces.withColumn("number", monotonically_increasing_id()).mapInArrow(
            build_nodes, SHARD_NODES
        )
    )
    nodes = _with_node_values(shard_nodes)
    endings = nodes.where("size(ends) > 0").selectExpr(*NODE, "ends conv_ids")
    if metrics["last_start"]:
        nodes = _with_descendant_totals(nodes, pieces)
    projected = nodes.select(
        "shard", "place", "parent", *NODE, "members", "is_owner", *TOTALS
    )
    partials = projected.groupBy("shard").applyInArrow(_aggregate_subtrees, SHARES)
    sums = (F.sum(name).alias(name) for name in ("n_convs", "n_children", *TOTALS))
    return PrefixTrie(
        partials.groupBy(*NODE).agg(
            F.min("parent_conv_id").alias("parent_conv_id"), *sums
        ),
        endings,
    )


def number_turns(turns: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    """Add a zero-based ``position``, ordered by ``turn`` and ``tiebreakers``, and the conversation's ``total`` rows.

    Long conversations are bucketed by turn number so that each range is sorted in a separate task.
    """
    bucketed = turns.withColumn("bucket", floor(col("turn") / PIECE_TURNS))
    return with_rank(bucketed, ["turn", *tiebreakers], ["conv_id"]).withColumnRenamed(
        "rank", "position"
    )


def _with_digests(turns: DataFrame) -> DataFrame:
    role = sanitize_text(col("role"))
    text = sanitize_text(col("text"))
    digest = substring(
        sha256(concat(octet_length(role).cast("string"), lit(":"), role, text)), 1, 16
    )
    columns = (
        col("conv_id").cast("bigint"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        digest.alias("digest"),
    )
    return turns.where(col("conv_id").isNotNull()).select(*columns)


def _pieces(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Split conversations into pieces with ``conv_id, start, total, steps`` and the key of the start node.

    A step is a (position, turn) pair with its word count.
    """
    n_words = size(split_words(col("text"), WHITE_SPACE))
    hashed_turns = _with_digests(turns).select(
        "conv_id", "turn", "digest", n_words.alias("n_words")
    )
    steps = number_turns(checkpoint(hashed_turns), ["digest"]).withColumns(
        {key_col: xxhash64(lit(key_col), "position", "digest") for key_col in KEY}
    )
    if conv_ids is not None:
        placeholders = conv_ids.where(col("conv_id").isNotNull()).selectExpr(
            "bigint(conv_id) conv_id", "0L total"
        )
        steps = steps.unionByName(placeholders.distinct(), allowMissingColumns=True)

    step = when(col("position").isNotNull(), struct("position", *KEY, "n_words"))
    pieces = steps.groupBy(
        "conv_id", expr(f"nvl(position - position % {PIECE_TURNS}, 0)").alias("start")
    ).agg(
        F.max("total").alias("total"),
        sort_array(collect_list(step)).alias("steps"),
        *(bit_xor(key_col).alias(key_col) for key_col in KEY),
    )
    preceding = (
        Window.partitionBy("conv_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return pieces.withColumns(
        {key_col: coalesce(bit_xor(key_col).over(preceding), lit(0)) for key_col in KEY}
    )


def _iter_shards(
    batches: Iterable[pa.RecordBatch], max_pieces: int, max_turns: int
) -> Iterator[list[dict]]:
    """Yield shards of consecutive pieces, small enough that bitsets stay short and postings fit in memory."""
    shard, n_turns = [], 0
    for batch_slice in (
        batch.slice(start, 64)
        for batch in batches
        for start in range(0, batch.num_rows, 64)
    ):
        for piece in batch_slice.to_pylist():
            shard.append(piece)
            n_turns += len(piece["steps"])
            if len(shard) >= max_pieces or n_turns >= max_turns:
                yield shard
                shard, n_turns = [], 0
    if shard:
        yield shard


def _traverse_shard(shard: Sequence[dict]) -> Iterator[tuple]:
    """Yield ``SHARD_NODES`` rows in preorder. Bit i of a bitset represents piece i.

    A start node below the root is emitted with zero members, since the preceding pieces have already counted them.
    """
    postings = defaultdict(int)
    start_nodes = defaultdict(int)
    ends_by_depth = defaultdict(int)
    for bit, piece in enumerate(shard):
        start_nodes[piece["high"], piece["low"], piece["start"]] |= 1 << bit
        ends_by_depth[piece["total"]] |= 1 << bit
        for step in piece["steps"]:
            postings[step["position"], step["high"], step["low"]] |= 1 << bit

    stack = [(-1, *node, 0, bitset) for node, bitset in start_nodes.items()]
    node_index = 0
    while stack:
        parent, high, low, depth, n_words, bitset = stack.pop()
        first_piece, ended = shard[_lowest_set_bit(bitset)], bitset & ends_by_depth.get(
            depth, 0
        )
        n_members = bitset.bit_count() if parent >= 0 or depth == 0 else 0
        ended_ids = [shard[bit]["conv_id"] for bit in _iter_set_bits(ended)]
        yield shard[0]["number"], node_index, parent, high, low, depth, first_piece[
            "conv_id"
        ], n_members, n_words, ended_ids

        step_index = depth - first_piece["start"]
        remaining = bitset ^ ended
        while remaining and step_index < len(
            steps := shard[_lowest_set_bit(remaining)]["steps"]
        ):
            step = steps[step_index]
            child = bitset & postings[depth, step["high"], step["low"]]
            stack.append(
                (
                    node_index,
                    high ^ step["high"],
                    low ^ step["low"],
                    depth + 1,
                    step["n_words"],
                    child,
                )
            )
            remaining ^= child
        node_index += 1


def _lowest_set_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield _lowest_set_bit(bitset)
        bitset &= bitset - 1


def _with_node_values(shard_nodes: DataFrame) -> DataFrame:
    """Add each node's global id and, in the owning shard (``is_owner``), its contribution to the ``TOTALS``."""
    agg_exprs = (
        "count(*) n_shards",
        "min(first) lowest",
        "sum(members) n_convs",
        "sum(size(ends)) n_ends",
    )
    shared_nodes = (
        shard_nodes.groupBy(*KEY).agg(*map(expr, agg_exprs)).where("n_shards > 1")
    )
    nodes = lookup_join(shard_nodes, shared_nodes, KEY, "left").withColumn(
        "conv_id", coalesce("lowest", "first")
    )
    return nodes.selectExpr("*", "members > 0 AND first = conv_id is_owner").selectExpr(
        "*",
        "bigint(is_owner AND nvl(n_convs = n_ends, members = size(ends))) n_leaves",
        "IF(is_owner, (nvl(n_convs, members) - 1) * n_words, 0) saved_tokens",
    )


def _with_descendant_totals(nodes: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add descendant totals to each start node, since traversals of earlier pieces stop at the piece boundary."""
    start = expr(f"depth - 1 - (depth - 1) % {PIECE_TURNS}").alias("start")
    sums = [F.sum(name).alias(name) for name in TOTALS]
    piece_totals = (
        nodes.where(col("depth") > PIECE_TURNS).groupBy("conv_id", start).agg(*sums)
    )
    later_pieces = pieces.where("start > 0").join(
        piece_totals, ["conv_id", "start"], "left"
    )
    suffix_window = Window.partitionBy("conv_id").orderBy(desc("start"))
    descendants = later_pieces.withColumns(
        {name: F.sum(name).over(suffix_window) for name in TOTALS}
    ).groupBy(*KEY)
    joined = lookup_join(
        nodes, descendants.agg(struct(*sums).alias("below")), KEY, "left"
    )
    return joined.withColumns(
        {
            name: expr(f"{name} + IF(is_owner, nvl(below.{name}, 0), 0)")
            for name in TOTALS
        }
    )


def _aggregate_subtrees(shard: pa.Table) -> pa.Table:
    """Compute one shard's partial aggregates for each of its nodes."""
    shard = shard.sort_by("place")
    parents, n_members, is_owner = (
        to_numpy(shard[name]) for name in ("parent", "members", "is_owner")
    )
    partials = {
        "conv_id": shard["conv_id"],
        "depth": shard["depth"],
        "parent_conv_id": shard["conv_id"].take(pa.array(parents, mask=parents < 0)),
        "n_convs": n_members,
        "n_children": np.bincount(
            parents[is_owner & (parents >= 0)], minlength=len(parents)
        ),
    }
    edges = [
        (child, parent) for child, parent in enumerate(parents.tolist()) if parent >= 0
    ]
    for name in TOTALS:
        totals = shard[name].to_pylist()
        for child, parent in reversed(edges):
            totals[parent] += totals[child]
        partials[name] = np.where(n_members > 0, totals, 0)
    return pa.table(partials)


def _digest_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple]:
        runs = (run for batch in batches for run in zip(*batch.to_pydict().values()))
        for node, group in groupby(runs, lambda run: run[:2]):
            digest = running_sha256(next(group)[2].encode())
            for run in group:
                digest.update(f",{run[2]}".encode())
            yield *node, digest.hexdigest()

    for rows in batched(iter_digests(), DIGESTS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*rows))), [*NODE, "ends_sha256"])
