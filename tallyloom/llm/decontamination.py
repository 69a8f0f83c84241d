"""Find benchmark passages in a corpus with a prefix-filtered set join, using only DataFrame operations.

A window of a benchmark item can occur in a document only if all of its shingles do. With shingles ordered by corpus
frequency, it is therefore enough to join on the rarest one, the window's anchor. Each anchor match determines where
the window would start. If the window fits in the document at that position, the words are compared directly, so hash
collisions cannot affect the result. The corpus is scanned twice: once to count shingles and once for the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    zip_with,
)

from tallyloom.llm.frames import (
    explode_shingles,
    materialize_keys,
    row_key,
    shingle_hash,
    split_words,
    sanitize_text,
)
from tallyloom.parallel.generators import with_column_computed_once
from tallyloom.parallel.small import local_table
from tallyloom.parallel.workspace import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

# Words are runs of ASCII digits, ASCII letters and non-ASCII characters.
SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

SHINGLE_WORDS = 3
MAX_BROADCAST_BYTES = 64 << 20
MAX_BROADCAST_HASHES = 4_000_000
BYTES_PER_WORD = 16
SALTS = 16


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, spans`` for each ``doc_id, text`` row.

    ``benchmark`` has ``item_id`` and ``text`` columns. Text is split on ``SEPARATORS`` and ASCII letters are
    lowercased. Items are matched using sliding windows of ``window`` words; a shorter item forms a single window.
    ``spans`` are the document ranges covered by matches, as zero-based, end-exclusive word positions, and ``n_hit`` is
    their total length. ``item_ids`` lists the matched items as sorted strings.

    Null text in either table has no words. Each row is checked on its own text, even if its id is null or duplicated.
    Duplicate items count once, and items with a null id produce hits but are not listed. Extra columns are ignored.
    Long texts are not truncated. An empty corpus returns no rows, and an empty benchmark produces no hits.
    """
    windows = _benchmark_windows(benchmark, window)
    # An empty window matches every row exactly once, so the same join also returns each row's word count.
    empty = local_table(
        docs.sparkSession,
        [(None, [], b"")],
        "item_id string, window array<string>, window_id binary",
    )
    matches = _find_window_matches(docs, windows.unionByName(empty), window)
    word_counts = matches.filter("end = 0").select("row", "n_words")
    hits = matches.filter("end > 0")
    spans = hits.groupBy("row").agg(
        _merge_spans(collect_set(struct("start", "end"))).alias("spans")
    )
    matched_items = (
        hits.select("row", "window_id")
        .distinct()
        .join(windows.select("window_id", "item_id"), "window_id")
        .groupBy("row")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return word_counts.join(spans.join(matched_items, "row"), "row", "left").selectExpr(
        "row.doc_id",
        "n_words",
        "coalesce(aggregate(spans, 0L, (total, span) -> total + span.end - span.start), 0) n_hit",
        "coalesce(item_ids, array()) item_ids",
        "coalesce(spans, array()) spans",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows with no ``find_contamination`` hits, preserving all columns."""
    hits = materialize_keys(
        _find_window_matches(docs, _benchmark_windows(benchmark, window), window)
        .select("row")
        .distinct()
    )
    return docs.join(hits, row_key() == hits["row"], "anti")


def _tokenize(text: Column) -> Column:
    return split_words(sanitize_text(text), SEPARATORS, lower_ascii=True)


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return distinct ``item_id, window, window_id`` rows. Identical windows have the same id across items."""
    items = benchmark.select(
        col("item_id").cast("string"), _tokenize(col("text")).alias("words")
    )
    return checkpoint(
        items.filter("size(words) > 0")
        .selectExpr(
            "item_id",
            "words",
            f"explode(sequence(1, greatest(size(words) - {window} + 1, 1))) first",
        )
        .selectExpr("item_id", f"slice(words, first, {window}) window")
        .distinct()
        .withColumn("window_id", unhex(sha2(array_join("window", " "), 256)))
    )


def _find_window_matches(docs: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    """Return ``row, n_words, window_id, start, end`` for every occurrence of a window."""
    windows = (
        windows.drop("item_id")
        .distinct()
        .withColumn("width", least(size("window"), lit(SHINGLE_WORDS)))
    )
    widths = windows.agg(sort_array(collect_set("width"))).first()[0] or [SHINGLE_WORDS]
    keyed_docs = with_column_computed_once(
        docs.select("doc_id", "text"), "row", row_key()
    )
    shingles = explode_shingles(
        keyed_docs.select("row", _tokenize(col("text")).alias("words")), widths
    )
    estimated_bytes = F.sum(
        octet_length(array_join("window", "")) + BYTES_PER_WORD * (size("window") + 6)
    )
    anchors, metrics = checkpoint_with_metrics(
        _select_rarest_shingles(windows, shingles), size=estimated_bytes
    )

    # For each shingle, keep only the surrounding words that a window containing it could cover.
    shingles = shingles.withColumn(
        "skipped", greatest(col("position") - (window - 1), lit(0))
    ).selectExpr(
        "row",
        "shingle",
        "position",
        "skipped",
        "size(words) n_words",
        f"slice(words, skipped + 1, {2 * window}) near",
    )
    if (metrics["size"] or 0) <= MAX_BROADCAST_BYTES:
        candidates = shingles.join(broadcast(anchors), "shingle")
    else:
        # Adjacent windows share anchors, so the hashes alone may still be small enough to broadcast as a prefilter.
        salted = _prefilter_shingles(shingles, anchors).withColumn(
            "salt", pmod(F.hash("row", "position"), lit(SALTS))
        )
        replicated = anchors.withColumn(
            "salt", explode(sequence(lit(0), lit(SALTS - 1)))
        )
        candidates = salted.join(replicated, ["shingle", "salt"])
    in_bounds = "start >= 0 AND end <= n_words"
    words_match = "slice(near, start - skipped + 1, size(window)) = window"
    return checkpoint(
        candidates.selectExpr(
            "*", "position - offset start", "position - offset + size(window) end"
        )
        .filter(f"IF({in_bounds}, {words_match}, false)")
        .select("row", "n_words", "window_id", "start", "end")
    )


def _select_rarest_shingles(windows: DataFrame, shingles: DataFrame) -> DataFrame:
    """Select each window's rarest ``shingle`` and its ``offset``. Drop windows with a shingle not in the corpus."""
    lookup = windows.withColumn(
        "offset", explode(sequence(lit(0), size("window") - col("width")))
    )
    lookup = lookup.withColumn(
        "shingle",
        shingle_hash(col("window"), col("offset"), col("width"), SHINGLE_WORDS),
    )
    counts = _prefilter_shingles(shingles, lookup).groupBy("shingle").count()
    sort_key = struct(coalesce("count", lit(0)).alias("count"), "shingle", "offset")
    return (
        lookup.join(counts, "shingle", "left")
        .groupBy("window_id", "window")
        .agg(F.min(sort_key).alias("rarest"))
        .filter("rarest.count > 0")
        .select("window_id", "window", "rarest.shingle", "rarest.offset")
    )


def _prefilter_shingles(shingles: DataFrame, lookup: DataFrame) -> DataFrame:
    """Drop shingles not in ``lookup`` before any shuffle, if its distinct hashes are small enough to broadcast."""
    hashes, n_hashes = checkpoint_with_count(lookup.select("shingle").distinct())
    return (
        shingles.join(broadcast(hashes), "shingle")
        if n_hashes <= MAX_BROADCAST_HASHES
        else shingles
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and ends sorted independently, a gap occurs wherever a start is greater than the previous end.
    """
    arrays = array(
        struct(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["end"]).alias("ends"),
        )
    )

    def merge_bounds(bounds: Column) -> Column:
        starts = F.filter(
            bounds.starts,
            lambda start, i: coalesce(start > get(bounds.ends, i - 1), lit(True)),
        )
        ends = F.filter(
            bounds.ends,
            lambda end, i: coalesce(get(bounds.starts, i + 1) > end, lit(True)),
        )
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return transform(arrays, merge_bounds)[0]
