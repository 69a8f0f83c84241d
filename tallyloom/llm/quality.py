"""Text quality filters. Compression ratios of prose lie within a band, with boilerplate below and encoded data above."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    regr_count,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
)

from tallyloom.llm.batches import (
    WordBatch,
    byte_lookup_table,
    to_byte_buffers,
    map_text_batches,
    sorted_distinct,
    with_struct_fields,
)
from tallyloom.parallel.generators import with_column_computed_once

SYMBOLS = b"#*$%&|<>"

# (length in bytes, min ratio, max ratio) for prose at zstandard level 3, where ratio = compressed size / original size.
# Both bounds decrease with length, as a longer text gives the compressor more context.
PROSE_COMPRESSION_BANDS = (
    (32, 0.50, 1.60),
    (64, 0.45, 1.30),
    (128, 0.40, 1.12),
    (256, 0.35, 1.00),
    (512, 0.31, 0.88),
    (1_024, 0.27, 0.77),
    (2_048, 0.24, 0.72),
    (4_096, 0.22, 0.68),
    (16_384, 0.19, 0.62),
    (65_536, 0.16, 0.58),
    (1_048_576, 0.12, 0.56),
)

LENGTH_BITS = 32
# Floor on the standard deviation used to fit a band, since long texts from one source have nearly identical ratios.
MIN_DEVIATION = 0.008

METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, reason string, ratio double, n_chunks bigint, n_odd_chunks bigint"
)


@dataclass(frozen=True)
class QualityRules:
    """Text quality thresholds. Between the lengths listed in ``bands``, bounds are interpolated in log length."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    bands: Sequence[tuple[int, float, float]] = PROSE_COMPRESSION_BANDS
    level: int = 3
    chunk_bytes: int = 2_048
    max_odd_chunk_percent: int = 30

    def band(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum compression ratio allowed at each length."""
        lengths, min_ratios, max_ratios = np.transpose(self.bands)
        log_bytes = np.log(np.maximum(n_bytes, 1))
        log_lengths = np.log(lengths)
        return np.interp(log_bytes, log_lengths, min_ratios), np.interp(
            log_bytes, log_lengths, max_ratios
        )


def quality_metrics(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return a text's quality metrics as a ``METRICS_SCHEMA`` struct; see ``evaluate_quality``."""
    return map_text_batches(
        text, METRICS_SCHEMA, lambda: partial(_compute_metrics, rules=rules)
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``METRICS_SCHEMA`` columns for each row's ``text``, in one scan without a shuffle.

    The metrics count words, code points in words, ``SYMBOLS``, non-blank lines that duplicate an earlier line, and
    words covered by a repeated n-gram. ``base_failed`` is set if there are too few words or too many repeated ones.
    Otherwise a text is ``kept`` unless its compression ``ratio`` is outside the band for its length, or too many of its
    chunks are outliers. The chunk check catches junk that the overall ratio would hide. ``reason`` names the first
    rule that failed.

    Null or empty text has zero counts and a null ratio, and fails as too short. Rows are evaluated independently, so
    duplicates are preserved. Other columns pass through, but any with the same name as a metric are overwritten. Long
    texts are compressed in full, and empty input returns no rows.
    """
    return with_struct_fields(docs, quality_metrics(col("text"), rules), METRICS_SCHEMA)


def fit_quality_rules(
    reference_docs: DataFrame,
    rules: QualityRules = QualityRules(),
    z_score: float = 4.0,
) -> QualityRules:
    """Return ``rules`` with compression bands fitted to all the known-good ``text`` in ``reference_docs``.

    Texts are bucketed by length to the nearest power of two, and a line is fitted to each bucket's ratios. The band
    extends ``z_score`` standard deviations below it, and further for small samples. It extends twice as far above,
    because names, numbers and rare words raise the ratio of good texts. The existing band is kept unless the fitted one
    is narrower, and also for empty buckets or empty input. Duplicates count once, and texts that are null or fail the
    base rules are excluded.
    """
    evaluated = with_column_computed_once(
        reference_docs.select("text"), "measures", quality_metrics(col("text"), rules)
    )
    points = evaluated.filter("NOT measures.base_failed").selectExpr(
        "log2(octet_length(text)) length", "measures.ratio"
    )
    points = points.distinct()
    offset = col("length") - F.round("length")
    agg_funcs = (regr_count, regr_intercept, regr_slope, regr_sxy, regr_syy)
    regressions = points.groupBy(F.round("length").cast("int")).agg(
        *(func("ratio", offset) for func in agg_funcs)
    )

    bands = {
        power: tuple(map(float, rules.band(1 << power))) for power in range(LENGTH_BITS)
    }
    for power, n_texts, intercept, slope, sxy, syy in regressions.dropna().collect():
        if (dof := n_texts - 2) > 0:
            # Approximate the Student's t quantile with the same tail probability as the z-score (Wallace 1959).
            t_quantile = math.sqrt(dof * math.expm1(z_score**2 / (dof - 0.5)))
            margin = t_quantile * max(
                MIN_DEVIATION, math.sqrt(max(0, syy - slope * sxy) / dof)
            )
            fitted_band = intercept - margin, intercept + 2 * margin
            bands[power] = min(
                bands[power], fitted_band, key=lambda band: band[1] - band[0]
            )
    return replace(rules, bands=[(1 << power, *band) for power, band in bands.items()])


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> list:
    words = WordBatch.of(texts)
    data, offsets = to_byte_buffers(texts)
    n_bytes = np.diff(offsets)
    word_chars = np.bincount(
        words.owners, pc.utf8_length(words.distinct).to_numpy()[words.codes], len(texts)
    )
    n_symbols = np.diff(
        np.searchsorted(np.flatnonzero(byte_lookup_table(SYMBOLS)[data]), offsets)
    )
    n_repeated = _count_repeated_words(words, rules.repeat_window)
    ratio, n_chunks, n_outliers = _compression_stats(data, offsets, rules)
    min_ratio, max_ratio = rules.band(n_bytes)
    failures = {
        "too_short": words.lengths < rules.min_words,
        "repeated_words": 100 * n_repeated > rules.max_repeat_percent * words.lengths,
        "repetitive": ratio < min_ratio,
        "incompressible": ratio > max_ratio,
        "odd_chunks": 100 * n_outliers > rules.max_odd_chunk_percent * n_chunks,
    }
    reason = np.select(list(failures.values()), list(failures), "")
    counts = [
        words.lengths,
        word_chars.astype(np.int64),
        n_symbols,
        _count_duplicate_lines(texts),
        n_repeated,
    ]
    status = [
        failures["too_short"] | failures["repeated_words"],
        reason == "",
        pa.array(reason, mask=reason == ""),
    ]
    return [*counts, *status, pa.array(ratio, mask=n_bytes == 0), n_chunks, n_outliers]


def _count_repeated_words(words: WordBatch, ngram_size: int) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram.

    N-grams are extended one word at a time, and pruned as soon as they are unique within their text.
    """
    starts = np.flatnonzero(words.remaining() >= ngram_size)
    ngram_ids = words.owners[starts].astype(np.int64)
    for offset in range(ngram_size):
        extended_keys = pa.array(
            ngram_ids * len(words.distinct) + words.codes[starts + offset]
        )
        ngram_ids = (
            extended_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(ngram_size):
        is_covered[starts + offset] = True
    return np.bincount(words.owners[is_covered], minlength=len(words.lengths))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_indices = np.repeat(
        np.arange(len(texts)), lines_by_text.value_lengths().to_numpy()
    )[has_word]
    distinct_keys = sorted_distinct(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(text_indices, minlength=len(texts)) - np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _compression_stats(
    data: np.ndarray, offsets: np.ndarray, rules: QualityRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's compression ratio, chunk count and number of chunks outside their band.

    The last chunk overlaps the previous one if needed, so that every chunk is full size.
    """
    compress = zstandard.ZstdCompressor(
        level=rules.level, write_content_size=False
    ).compress
    size = rules.chunk_bytes
    min_bytes, max_bytes = (float(limit) * size for limit in rules.band(size))
    stats = []
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        text = data[start:stop].tobytes()
        chunk_starts = (
            [*range(0, len(text) - size, size), len(text) - size]
            if len(text) > size
            else []
        )
        n_outliers = sum(
            not min_bytes <= len(compress(text[pos : pos + size])) <= max_bytes
            for pos in chunk_starts
        )
        stats.append(
            (
                len(compress(text)) / len(text) if text else np.nan,
                len(chunk_starts),
                n_outliers,
            )
        )
    return tuple(map(np.array, zip(*stats)))
