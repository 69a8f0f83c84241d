"""Exact Jaccard similarity self-join on word n-gram sets, using blocked sparse matrix multiplication.

The incidence matrix has one row per document and one column per shingle. Multiplying it by its transpose gives the
intersection sizes, and nearly all pairs are pruned using bounds derived from the set sizes:

1. Singleton pruning: a column with one entry contributes to no overlap. A row whose remaining columns make up less
   than the threshold fraction of its size cannot match.
2. Deduplication: rows with the same size and remaining columns have the same overlap with every row, so they are
   collapsed into one equivalence class (keyed by ``twins``).
3. Blocking: similar rows are packed into bounded-size blocks, so a large group of near duplicates spans many blocks.
   Rows that recombine the same few passages are also packed together, costing one product per block, not per pair.
4. Prefix filtering: matching rows share several of their rarest columns (their prefixes). A first product counts these
   per block pair (tile), and only tiles with enough shared columns and compatible sizes are multiplied in full. This
   yields match counts and a spanning forest without emitting the pairs themselves.
5. Pre-clustering: when only components are needed, a large cluster of near duplicates (keyed by ``crowd``) is first
   connected through a hub block, and its other block pairs are skipped. This takes linear time, whereas counting all
   of its matches is necessarily quadratic.
6. Signature filtering: mixed rows, which consist of common passages, have no rare columns to distinguish them. If they
   would dominate the cost, their blocks are paired by size-based signatures instead, provided that is cheaper.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.llm.batches import WordBatch, chain_hash, slice_by_bytes, sorted_distinct
from tallyloom.llm.covering import POSTINGS, SharedSignatures, compute_signatures
from tallyloom.llm.frames import materialize_keys, sanitize_text
from tallyloom.llm.incidence import IncidenceMatrix
from tallyloom.llm.stripes import Stripes
from tallyloom.operators.clustering.components import (
    connected_components,
    local_connected_components,
)
from tallyloom.parallel.skew import skew_join, top_per_group
from tallyloom.parallel.workspace import checkpoint

BLOCK_ROWS = 1_024
BLOCK_CELLS = 1 << 22
CROWD_BLOCKS = 8
# Runs of rows are pooled if each column appears in at least this many runs on average.
POOLED_REUSE = 2
SKETCH_COLUMNS = 4
BATCH_BYTES = 4 << 20

# Prefixes are sized so that matching rows share two prefix columns, plus one more per this many shingles.
SHINGLES_PER_WITNESS = 32

# A run is mixed if a prefix column's document frequency exceeds this multiple of the run's document count.
# That frequency is the run's estimated candidate count (``rivals``).
MIXED_RATIO = 8
# Cost estimates that affect only the plan, never the result: the speedup per row pair from pooling, the cost of one
# row's signatures in unpooled pairs, and the number of candidates a signature collision must replace to break even.
POOLING_GAIN = 100
SIGNING_COST = 4
MEETING_COST = 4

ROWS = "doc_id bigint, n_shingles bigint, twins binary, columns binary, prefix binary, frequency bigint"
BLOCKS = (
    "twins array<binary>, ids array<bigint>, sizes array<bigint>, copies array<bigint>, "
    "columns binary, bits binary, prefix array<bigint>, crowd bigint, is_full boolean, rivals double"
)
LINKS = "twins binary, doc_id bigint, root bigint, n_links bigint"


def jaccard_join(docs: DataFrame, width: int = 5, min_percent: int = 80) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for each input row of ``doc_id`` and ``text``.

    Each document is represented by its distinct ``width``-word shingles after ASCII lowercasing; a shorter text forms
    a single shingle. Two documents match if 100 * intersection >= ``min_percent`` * union. ``n_links`` is the row's
    match count, and ``component_id`` is the minimum id in its connected component.

    Null or blank texts have no shingles and no matches. Rows with a null id have no matches and no component. Rows
    with duplicate ids are compared separately and share one component. Other columns are ignored. Long texts are not
    truncated, and empty input returns no rows.
    """
    return _join(docs, width, min_percent, every_link=True)


def jaccard_components(
    docs: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the ``jaccard_join`` result without ``n_links``, saving work within large near-duplicate clusters."""
    return _join(docs, width, min_percent, every_link=False).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Deduplicate by ``jaccard_join`` matches, keeping unmatched rows and the lowest-id row of each component.

    All columns are preserved. If several rows share the lowest id, the one whose text sorts first is kept.
    """
    matched = _join(docs, width, min_percent, every_link=False).where("n_links > 0")
    matched = materialize_keys(matched.select("doc_id", "component_id").distinct())
    rows = docs.select("doc_id", struct("*").alias("row"))
    root_rows = rows.join(
        matched.where("doc_id = component_id").select("doc_id"), "doc_id", "semi"
    )
    representatives = top_per_group(root_rows, ["doc_id"], ["row.text"], 1).drop("rank")
    return (
        rows.join(matched.select("doc_id"), "doc_id", "anti")
        .union(representatives)
        .select("row.*")
    )


def _join(docs: DataFrame, width: int, min_percent: int, every_link: bool) -> DataFrame:
    """Run the self-join. Without ``every_link``, ``n_links`` may undercount but is never 0 for a matched row."""
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 100 percent"
        )
    rows = _build_matrix_rows(docs, width, min_percent)
    members = rows.where(col("twins").isNotNull())
    links = _find_similar_pairs(members, min_percent, every_link)

    classes = links.groupBy("twins").agg(
        F.min("root").alias("root"), F.sum("n_links").alias("n_links")
    )
    # Spark only splits a skewed partition of this join if it is free to shuffle the other side too.
    classes = checkpoint(classes)
    members = skew_join(
        members.select("twins", "doc_id", "n_shingles"), classes, ["twins"], "left"
    ).drop("twins")
    pruned_docs = rows.where(col("twins").isNull()).select("doc_id", "n_shingles")
    all_docs = checkpoint(members.unionByName(pruned_docs, allowMissingColumns=True))

    components = _label_components(
        links.select("doc_id", "root").union(all_docs.select("doc_id", "root"))
    )
    return all_docs.join(components, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) component_id",
        "coalesce(n_links, 0) n_links",
    )


def _find_similar_pairs(
    members: DataFrame, min_percent: int, every_link: bool
) -> DataFrame:
    """Return one ``LINKS`` row per equivalence class and tile in which that class has a match."""
    # A class has its columns in every stripe it spans. Pick one representative by id to avoid sending all to one task.
    agg_exprs = (
        "count(*) copies",
        "min(doc_id) FILTER (WHERE columns IS NOT NULL) doc_id",
    )
    representatives = members.where(col("columns").isNotNull()).dropDuplicates(
        ["twins", "doc_id"]
    )
    classes = representatives.join(
        members.groupBy("twins").agg(*map(expr, agg_exprs)), ["twins", "doc_id"]
    )
    unclustered = classes.withColumn("crowd", lit(None).cast("bigint"))
    blocks = _blocks(unclustered)
    if every_link or blocks.where("is_full").count() < CROWD_BLOCKS:
        return _multiply(*_plan_tiles(unclustered, blocks, min_percent), min_percent)

    hub_links = _multiply(blocks, _hub_tiles(blocks), min_percent)
    clusters = _label_components(hub_links).withColumnRenamed("component", "crowd")
    large_clusters = (
        clusters.groupBy("crowd")
        .count()
        .where(col("count") > BLOCK_ROWS)
        .select("crowd")
    )
    clustered = classes.join(
        clusters.join(materialize_keys(large_clusters), "crowd", "semi"),
        "doc_id",
        "left",
    )
    return hub_links.union(
        _multiply(*_plan_tiles(clustered, _blocks(clustered), min_percent), min_percent)
    )


def _label_components(edges: DataFrame) -> DataFrame:
    components = connected_components(
        edges.selectExpr("0 graph", "root place", "doc_id a", "root b")
    )
    return components.selectExpr("node doc_id", "component")


def _build_matrix_rows(docs: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Build one ``ROWS`` record per document.

    Documents that could match get an equivalence class key. Only one row per class and stripe stores the columns.
    """
    schema = _arrow_schema(ROWS)

    def count_shingles(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles, _, columns = _sparse_entries(rows, width)
        return shingles, np.bincount(columns)[:, None]

    def prune(rows: pa.Table, frequency: np.ndarray) -> pa.Table:
        shingles, row_indices, columns = _sparse_entries(rows, width)
        sizes = np.bincount(row_indices, minlength=rows.num_rows)
        is_shared = frequency[columns] > 1
        columns = columns[is_shared]
        n_shared = np.bincount(row_indices[is_shared], minlength=rows.num_rows)
        ends = np.cumsum(n_shared)
        slack = n_shared + (-min_percent * sizes // 100)
        class_keys, packed_columns, prefixes, max_freqs = np.full(
            (4, rows.num_rows), None
        )
        seen = set()
        for row in np.flatnonzero(
            (sizes > 0) & (slack >= 0) & rows["doc_id"].is_valid().to_numpy()
        ):
            row_columns = columns[ends[row] - n_shared[row] : ends[row]]
            packed = shingles[row_columns].tobytes()
            # Equivalent rows overlap in exactly these columns. If that is below the threshold, each gets its own class.
            is_match = _meets_threshold(
                n_shared[row], sizes[row], sizes[row], min_percent
            )
            class_keys[row] = xxhash.xxh3_128_digest(
                f"{sizes[row]} {is_match or rows['doc_id'][row]} ".encode() + packed
            )
            if class_keys[row] not in seen:
                seen.add(class_keys[row])
                min_prefix_overlap = 2 + sizes[row] // SHINGLES_PER_WITNESS
                rarest = row_columns[
                    np.argsort(frequency[row_columns], kind="stable")[
                        : slack[row] + min_prefix_overlap
                    ]
                ]
                packed_columns[row], prefixes[row], max_freqs[row] = (
                    packed,
                    shingles[rarest].tobytes(),
                    frequency[rarest[-1]],
                )
        return pa.table(
            [rows["doc_id"], sizes, class_keys, packed_columns, prefixes, max_freqs],
            schema=schema,
        )

    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_text(col("text")).alias("text")
    )
    stripes = Stripes.of(texts, "doc_id", "text")
    # Short keys can collide and overestimate a frequency. This may keep an extra column but never drops a match.
    return _checkpoint_and_release(
        stripes.apply(prune, ROWS, stripes.totals(count_shingles, exact=False))
    )


def _sparse_entries(
    rows: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and the row and column indices of each entry, in row-major order."""
    texts = rows["text"].combine_chunks()
    chunks = (
        _hash_shingles(chunk, width)
        for chunk in slice_by_bytes(texts, pc.binary_length(texts).to_numpy())
    )
    shingles, counts = map(np.concatenate, zip(*chunks))
    shingles, entries = np.unique_inverse(shingles)
    entries |= np.repeat(np.arange(len(texts)) << 32, counts)
    entries = sorted_distinct(entries)
    return shingles, entries >> 32, entries & 0xFFFFFFFF


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, concatenated in text order, and the shingle count per text."""
    words = WordBatch.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    remaining = words.remaining()
    starts = np.flatnonzero(
        (remaining >= width) | (remaining == words.lengths[words.owners])
    )
    shingles = hashes[starts]
    remaining = remaining[starts]
    for step in range(1, width):
        shingles = np.where(
            remaining > step,
            chain_hash(shingles, hashes.take(starts + step, mode="clip")),
            shingles,
        )
    return shingles, np.bincount(words.owners[starts], minlength=len(texts))


def _meets_threshold(
    overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray, min_percent: int
) -> np.ndarray:
    return 100 * overlap >= min_percent * (size + other_size - overlap)


def _blocks(classes: DataFrame, pool: bool = True) -> DataFrame:
    """Pack equivalence classes into numbered blocks, sorting by their smallest hashes to co-locate similar rows."""
    schema = _arrow_schema(BLOCKS)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = starmap(_assign_rivals, _group_similar_rows(_iter_records(batches)))
        return _to_record_batches(
            starmap(_block, _pool_runs(runs) if pool else runs), schema
        )

    sort_keys = ["crowd", substring("columns", 1, 8 * SKETCH_COLUMNS), "twins"]
    blocks = (
        classes.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(pack_partition, BLOCKS)
    )
    return _checkpoint_and_release(
        blocks.withColumn("block", monotonically_increasing_id())
    )


def _group_similar_rows(classes: Iterable[dict]) -> Iterator[tuple[list[dict], bool]]:
    """Yield runs of consecutive similar rows, each with a flag for whether it hit the block size limit.

    A run also ends when the next row is in another cluster or shares under half its columns with the run's first row.
    """
    run = []
    first_columns = None
    run_columns = np.zeros(0, np.uint64)
    for row in classes:
        columns = np.frombuffer(row["columns"], np.uint64)
        merged_columns = sorted_distinct(np.concatenate([run_columns, columns]))
        is_full = (
            len(run) == BLOCK_ROWS or len(merged_columns) * (len(run) + 1) > BLOCK_CELLS
        )
        if run and (
            is_full
            or row["crowd"] != run[0]["crowd"]
            or 2 * _intersection_size(first_columns, columns) < len(columns)
        ):
            yield run, is_full
            run = []
        first_columns, run_columns = (
            (first_columns, merged_columns) if run else (columns, columns)
        )
        run.append(row)
    if run:
        yield run, False


def _intersection_size(ascending: np.ndarray, values: np.ndarray) -> int:
    return np.count_nonzero(
        ascending.take(ascending.searchsorted(values), mode="clip") == values
    )


def _assign_rivals(run: list[dict], is_full: bool) -> tuple[list[dict], bool]:
    """Split the run's estimated candidate count (``rivals``) across its rows. It is 0 unless the run is mixed."""
    frequency = max(row["frequency"] for row in run)
    n_documents = sum(row["copies"] for row in run)
    is_mixed = (
        not is_full
        and run[0]["crowd"] is None
        and frequency > MIXED_RATIO * n_documents
    )
    return [row | {"rivals": is_mixed * frequency / len(run)} for row in run], is_full


def _pool_runs(
    runs: Iterable[tuple[list[dict], bool]],
) -> Iterator[tuple[list[dict], bool]]:
    """Merge consecutive runs into shared blocks when their columns overlap enough, passing other runs through."""

    def repack(buffer: list[list[dict]]) -> Iterator[tuple[list[dict], bool]]:
        columns = [
            sorted_distinct(
                np.frombuffer(b"".join(row["columns"] for row in run), np.uint64)
            )
            for run in buffer
        ]
        width = len(sorted_distinct(np.concatenate(columns))) if buffer else 1
        if sum(map(len, columns)) >= POOLED_REUSE * width:
            buffer = map(
                list, batched(chain.from_iterable(buffer), max(1, BLOCK_CELLS // width))
            )
        return ((run, False) for run in buffer)

    buffer, n_rows, n_bytes = [], 0, 0
    for run, is_full in runs:
        if is_full:
            yield run, is_full
            continue
        if buffer and (
            n_rows + len(run) > BLOCK_ROWS
            or n_bytes > BATCH_BYTES
            or run[0]["crowd"] != buffer[0][0]["crowd"]
        ):
            yield from repack(buffer)
            buffer, n_rows, n_bytes = [], 0, 0
        buffer.append(run)
        n_rows = n_rows + len(run)
        n_bytes = n_bytes + sum(len(row["columns"]) for row in run)
    yield from repack(buffer)


def _block(run: list[dict], is_full: bool) -> list:
    matrix = IncidenceMatrix.of(
        [np.frombuffer(row["columns"], np.uint64) for row in run]
    )
    prefix = sorted_distinct(
        np.frombuffer(b"".join(row["prefix"] for row in run), np.int64)
    )
    array_fields = (
        [row[name] for row in run]
        for name in ("twins", "doc_id", "n_shingles", "copies")
    )
    values = (
        *array_fields,
        matrix.columns.tobytes(),
        matrix.bits.tobytes(),
        prefix,
        run[0]["crowd"],
        is_full,
    )
    return [[value] for value in (*values, sum(row["rivals"] for row in run))]


def _plan_tiles(
    classes: DataFrame, blocks: DataFrame, min_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Choose the given blocks or unpooled ones by estimated cost, and return them with all their candidate pairs."""
    agg_exprs = (
        "sum(size(ids))",
        "sum(rivals)",
        f"sum(rivals / least(size(ids), {POOLING_GAIN}))",
    )
    n_rows, n_candidates, estimated_cost = blocks.selectExpr(*agg_exprs).first()
    if n_candidates and estimated_cost > SIGNING_COST * n_rows:
        unpooled = _blocks(classes, pool=False)
        is_mixed = col("rivals") > 0
        signatures = SharedSignatures.of(
            _signature_postings(unpooled.where(is_mixed), min_percent)
        )
        if MEETING_COST * signatures.n_meetings < n_candidates:
            # Treat mixed blocks as one extra cluster, so the prefix join pairs them only with non-mixed blocks.
            mixed_cluster_id = (
                unpooled.where(is_mixed).selectExpr("min(ids[0])").first()[0]
            )
            clustered = unpooled.withColumn(
                "crowd", when(is_mixed, mixed_cluster_id).otherwise(col("crowd"))
            )
            return unpooled, _candidate_tiles(clustered, min_percent).union(
                signatures.tiles()
            )
    return blocks, _candidate_tiles(blocks, min_percent)


def _signature_postings(blocks: DataFrame, min_percent: int) -> DataFrame:
    """Return the distinct signature ``POSTINGS`` for the rows of each block."""
    schema = _arrow_schema(POSTINGS)

    def build_postings(block: dict) -> list:
        postings = np.vstack(
            [
                np.column_stack([digests, parts, np.full(len(parts), i == 0)])
                for members, size in zip(
                    _to_incidence_matrix(block).sets(), block["sizes"]
                )
                for i, (digests, parts) in enumerate(
                    compute_signatures(members, size, min_percent)
                )
            ]
        )
        digests, parts, is_own = (
            np.unique(postings, axis=0) if len(block["ids"]) > 1 else postings
        ).T
        return [np.full(len(digests), block["block"]), digests, parts, is_own > 0]

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(map(build_postings, _iter_records(batches)), schema)

    return checkpoint(
        blocks.select("block", "ids", "sizes", "columns", "bits").mapInArrow(
            index_partition, POSTINGS
        )
    )


def _candidate_tiles(blocks: DataFrame, min_percent: int) -> DataFrame:
    """Return block pairs that pass the prefix and size filters. Pairs within a cluster are never generated."""
    size_bounds = ("array_min(sizes) least", "array_max(sizes) most")
    postings = blocks.selectExpr(
        "block", "crowd", *size_bounds, "explode(prefix) shingle"
    )
    unclustered = postings.where("crowd IS NULL")
    clustered = postings.where("crowd IS NOT NULL")
    # Per shingle, join unclustered blocks to all other blocks, and clustered blocks only to clusters with a higher id.
    unclustered_pairs = (
        unclustered.alias("a")
        .join(postings.alias("b"), "shingle")
        .where("a.block < b.block OR b.crowd IS NOT NULL")
    )
    targets = clustered.selectExpr("shingle", "crowd other").distinct()
    probes = (
        clustered.join(targets, "shingle")
        .where("crowd < other")
        .drop("crowd")
        .withColumnRenamed("other", "crowd")
    )
    cross_cluster_pairs = probes.alias("a").join(
        clustered.alias("b"), ["shingle", "crowd"]
    )
    size_filter = (
        f"100 * least(a.most, b.most) >= {min_percent} * greatest(a.least, b.least)"
    )
    min_prefix_overlap = f"2 + least(a.least, b.least) DIV {SHINGLES_PER_WITNESS}"
    min_count = f"least({min_prefix_overlap}, {min_percent} * greatest(a.least, b.least) DIV 100) needed"
    pairs = [
        df.where(size_filter).selectExpr(
            "a.block left_block", "b.block right_block", min_count
        )
        for df in (unclustered_pairs, cross_cluster_pairs)
    ]
    overlap_counts = (
        pairs[0].union(pairs[1]).groupBy("left_block", "right_block", "needed").count()
    )
    return overlap_counts.where("count >= needed").select("left_block", "right_block")


def _hub_tiles(blocks: DataFrame) -> DataFrame:
    """For each prefix shingle, pair the block with the most rows (the hub) with every other block that shares it."""
    postings = blocks.selectExpr("block", "size(ids) n_rows", "explode(prefix) shingle")
    hubs = postings.groupBy("shingle").agg(
        F.max(struct("n_rows", "block"))["block"].alias("hub")
    )
    spokes = postings.join(hubs, "shingle").where("block != hub")
    return spokes.selectExpr(
        "least(block, hub) left_block", "greatest(block, hub) right_block"
    ).distinct()


def _multiply(blocks: DataFrame, tiles: DataFrame, min_percent: int) -> DataFrame:
    """Multiply the given block pairs, and each multi-document block with itself."""
    schema = _arrow_schema(LINKS)

    def multiply_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            map(
                partial(_find_tile_edges, min_percent=min_percent),
                _iter_records(batches),
            ),
            schema,
        )

    payload = struct("twins", "ids", "sizes", "copies", "columns", "bits")
    for side in ("left", "right"):
        tiles = tiles.join(
            blocks.select(col("block").alias(f"{side}_block"), payload.alias(side)),
            f"{side}_block",
        )
    diagonal = blocks.where("size(ids) > 1 OR copies[0] > 1").select(
        payload.alias("left")
    )
    tiles = tiles.select("left", "right").unionByName(
        diagonal, allowMissingColumns=True
    )
    return _checkpoint_and_release(tiles.mapInArrow(multiply_tiles, LINKS))


def _find_tile_edges(tile: dict, min_percent: int) -> list:
    """Return each matched class's match count and the minimum id of its connected component within the tile.

    A tile without a right block lies on the diagonal. Each pair of rows belongs to exactly one tile.
    """
    sides = [block for block in (tile["left"], tile["right"]) if block]
    left, right = sides[0], sides[-1]
    overlaps = _to_incidence_matrix(left).overlaps(_to_incidence_matrix(right))
    adjacency = _meets_threshold(
        overlaps,
        np.array(left["sizes"])[:, None],
        np.array(right["sizes"]),
        min_percent,
    )
    if len(sides) == 1:
        n_links = adjacency @ np.array(left["copies"]) - adjacency.diagonal()
    else:
        n_links = np.concatenate(
            [
                adjacency @ np.array(right["copies"]),
                np.array(left["copies"]) @ adjacency,
            ]
        )

    class_keys, ids = (
        [value for block in sides for value in block[name]] for name in ("twins", "ids")
    )
    sorted_ids, nodes = np.unique(ids, return_inverse=True)
    src, dst = np.nonzero(adjacency)
    roots = local_connected_components(
        len(sorted_ids), nodes[src], nodes[dst - len(right["ids"])]
    )[nodes]
    matched = np.flatnonzero(n_links)
    return [
        [class_keys[i] for i in matched],
        sorted_ids[nodes[matched]],
        sorted_ids[roots[matched]],
        n_links[matched],
    ]


def _checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and clean up its shuffle files immediately instead of waiting for garbage collection."""
    checkpointed = checkpoint(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def _to_incidence_matrix(block: dict) -> IncidenceMatrix:
    columns = np.frombuffer(block["columns"], np.uint64)
    return IncidenceMatrix(
        len(block["ids"]),
        columns,
        np.frombuffer(block["bits"], np.uint8).reshape(len(columns), -1),
    )


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (record.as_py() for batch in batches for record in batch.to_struct_array())


def _to_record_batches(
    chunks: Iterable[list], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Coalesce small columnar chunks into record batches of a few megabytes."""
    buffer, n_bytes = [], 0
    for chunk in chunks:
        buffer.append(pa.record_batch(chunk, schema=schema))
        n_bytes += buffer[-1].get_total_buffer_size()
        if n_bytes >= BATCH_BYTES or len(buffer) == BLOCK_ROWS:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
