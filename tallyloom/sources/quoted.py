"""Parallel reader for CSV files with multiline quoted fields.

Spark's built-in reader assigns such a file to a single task, since a split cannot know whether it starts inside quotes.
Here each split numbers its records for both cases. A running sum over the split totals (one small row per split) then
determines which case applies. Single-line records need no further work; only multiline records are reassembled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from tallyloom.functions.parsing import (
    QUOTED_FIELD_PATTERN,
    is_full_match,
    split_csv_line,
    unquote,
)
from tallyloom.parallel.skew import lookup_join
from tallyloom.parallel.workspace import checkpoint

FIELD_PATTERN = f'(?:{QUOTED_FIELD_PATTERN}|[^",]*+)'
BYTE_ORDER_MARK_BYTES = 3


def read_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the non-empty records of UTF-8 files as ``line_no`` (1-based) and ``line``, the schema the parsers expect.

    Files are concatenated in name order, and file boundaries may fall anywhere. A line feed terminates a record if an
    even number of double quotes precedes it, and a carriage return just before it is dropped. Unterminated trailing
    text becomes the last record. A byte-order mark at the start of a file is ignored.
    """
    lines = checkpoint(_read_lines_with_quote_parity(spark, paths))
    starts_record = expr(
        "parity_before = entry AND NOT (continues AND counter = first_counter)"
    )
    is_cut = expr("is_cut AND counter = last_counter")
    is_blank_start = starts_record & col("is_blank")
    lines_with_context = lookup_join(lines, _compute_split_contexts(lines), ["split"])
    fragments = lines_with_context.filter(~is_blank_start | is_cut).select(
        (expr("n_before + n_begun[entry]") + is_blank_start.cast("int")).alias(
            "line_no"
        ),
        struct(
            "split",
            "counter",
            concat("line", when(is_cut, "").otherwise("\n")).alias("text"),
        ).alias("piece"),
        (starts_record & ~is_cut & (col("parity_after") == col("entry"))).alias(
            "is_whole"
        ),
    )
    record_text = array_join(sort_array(collect_list("piece"))["text"], "")
    records = fragments.filter("is_whole").select("line_no", "piece.text")
    records = records.union(
        fragments.filter("NOT is_whole").groupBy("line_no").agg(record_text)
    )
    return records.select(
        "line_no", regexp_replace("text", r"\r?\n\z", "").alias("line")
    )


def parse_quoted_fields(record: Column) -> Column:
    """Split a record into unquoted values. Return null if a field has a quote that is neither enclosing nor doubled."""
    return when(
        is_full_match(record, f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"),
        transform(split_csv_line(record), unquote),
    )


def _read_lines_with_quote_parity(
    spark: SparkSession, paths: str | Sequence[str]
) -> DataFrame:
    """Read lines with the parity of the split's running quote count before and after each line.

    ``n_begun`` holds the running count of non-empty records started in the split, for entry parities 0 and 1.
    """
    raw_df = spark.read.text(
        paths if isinstance(paths, str) else list(paths), lineSep="\n"
    )
    lines = raw_df.select(
        struct(
            *(f"_metadata.file_{field}" for field in ("path", "block_start", "size"))
        ).alias("split"),
        monotonically_increasing_id().alias("counter"),
        col("value").alias("line"),
        col("value").isin("", "\r").alias("is_blank"),
        (octet_length("value") - octet_length(replace("value", lit('"')))).alias(
            "n_quotes"
        ),
    )
    window = (
        Window.partitionBy("split")
        .orderBy("counter")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    quote_count = F.sum("n_quotes").over(window)
    lines = lines.withColumns(
        {
            "parity_before": (quote_count - col("n_quotes")) % 2,
            "parity_after": quote_count % 2,
        }
    )
    n_started = (
        count_if((col("parity_before") == parity) & ~col("is_blank")).over(window)
        for parity in (0, 1)
    )
    return lines.withColumn("n_begun", array(*n_started)).drop("n_quotes")


def _compute_split_contexts(lines: DataFrame) -> DataFrame:
    """Compute each split's ``entry`` quote parity and the number of records started before it.

    ``is_cut`` marks a split whose file ends partway through its last line. The next split ``continues`` that line.
    """
    agg_exprs = (
        "min(counter) first_counter",
        "max(counter) last_counter",
        "sum(octet_length(line) + 1) n_bytes",
        "max_by(parity_after, counter) parity",
        "array(max(n_begun[0]), max(n_begun[1])) n_begun",
        "min_by(is_blank, counter) starts_blank",
        "min_by(line = '', counter) starts_with_feed",
        "max_by(is_blank, counter) ends_blank",
    )
    split_window = Window.orderBy("split")
    size_diff = col("split.file_size") - F.sum("n_bytes").over(
        Window.partitionBy("split.file_path")
    )
    splits = lines.groupBy("split").agg(*map(expr, agg_exprs))
    splits = splits.withColumn(
        "lacks_feed", size_diff.isin(-1, BYTE_ORDER_MARK_BYTES - 1)
    )
    splits = splits.withColumn(
        "entry", ((F.sum("parity").over(split_window) - col("parity")) % 2).cast("int")
    )
    ends_unquoted = col("entry") == col("parity")
    terminated_by_next = ends_unquoted & lead("starts_with_feed", 1, False).over(
        split_window
    )
    splits = splits.withColumn("is_cut", col("lacks_feed") & ~terminated_by_next)
    splits = splits.withColumn("continues", lag("is_cut", 1, False).over(split_window))

    # A continuation line was counted by its split but starts no record. A carriage return cut off by EOF starts one.
    overcount = expr("int(continues AND entry = 0 AND NOT starts_blank)")
    undercount = ends_unquoted & expr(
        "is_cut AND ends_blank AND NOT (continues AND first_counter = last_counter)"
    )
    n_started = col("n_begun")[col("entry")] - overcount + undercount.cast("int")
    n_before = (F.sum(n_started).over(split_window) - n_started - overcount).alias(
        "n_before"
    )
    return splits.select(
        "split",
        "entry",
        n_before,
        "is_cut",
        "continues",
        "first_counter",
        "last_counter",
    )
