"""Token counting with a persistent cache, so each distinct text is tokenized only once within and across runs."""

import hashlib
import json
import os
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, regexp_replace

from tallyloom.llm.batches import SliceFunction, map_text_batches
from tallyloom.llm.frames import materialize_keys, sha256, sanitize_text
from tallyloom.llm.pieces import (
    COLLAPSE_SPACE,
    BoundedCache,
    Pieces,
    supports_piecewise_encoding,
    get_stage_steps,
)
from tallyloom.parallel.skew import skew_join
from tallyloom.parallel.small import local_table
from tallyloom.parallel.workspace import checkpoint
from tallyloom.sources.files import escape_glob, list_names

CACHE_SCHEMA = "content_digest binary, n_tokens bigint"


@dataclass(frozen=True)
class TokenizerFile:
    """A Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> Self:
        """Read a local tokenizer file. It does not need to exist on the executors."""
        if Path(path).suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return cls(Path(path).suffix, Path(path).read_bytes())

    def version_digest(self) -> str:
        """Return a hash of the file contents and the library version, since either can affect token counts."""
        library = tokenizers if self.suffix == ".json" else sentencepiece
        return hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + self.content
        ).hexdigest()

    def normalize(self, text: Column) -> Column:
        """Normalize text without changing its token count: fill nulls and collapse whitespace if the tokenizer does."""
        spec = json.loads(self.content) if self.suffix == ".json" else None
        if (
            spec
            and supports_piecewise_encoding(spec)
            and COLLAPSE_SPACE in get_stage_steps(spec, "normalizer")
        ):
            return regexp_replace(sanitize_text(text), r"[ \t-\r]+", " ")
        return sanitize_text(text)

    def counter(self) -> SliceFunction:
        """Return a function that maps a batch of texts to their token counts."""
        if self.suffix == ".model":
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [
                list(map(len, model.encode(texts.to_pylist(), num_threads=1)))
            ]

        # Disable tokenizer parallelism by default because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        cache = BoundedCache(
            lambda piece: len(
                tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0]
            )
        )
        can_split = supports_piecewise_encoding(json.loads(self.content))

        def count_batch(texts: pa.Array) -> list[np.ndarray]:
            pieces = Pieces.of(texts, can_split)
            piece_counts = np.fromiter(
                map(cache.__getitem__, pieces.distinct), np.int64
            )[pieces.codes.to_numpy()]
            return [
                np.diff(np.concatenate([[0], np.cumsum(piece_counts)])[pieces.offsets])
            ]

        return count_batch


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for every row, without special tokens, truncation or padding.

    The cache is keyed by the SHA-256 of the normalized text, with one Parquet partition per tokenizer version. Cache
    misses are deduplicated, tokenized and appended before this function returns. The cache is append-only, and
    duplicate entries from a repeated or interrupted run are harmless.

    Null text is treated as empty. Rows with a null or duplicate ``doc_id`` are counted normally, and other columns are
    ignored. Long texts are counted in full. Empty input produces no rows.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile.read(tokenizer_path)
    cache_path = (
        f"{cache_dir.rstrip('/')}/tokenizer_digest={tokenizer.version_digest()}"
    )
    n_bytes = octet_length(sanitize_text(col("text"))).cast("bigint")
    texts = docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        tokenizer.normalize(col("text")).alias("content"),
    )
    texts = texts.withColumn("content_digest", sha256(col("content")))
    metadata = checkpoint(texts.drop("content"))

    misses = texts.select("content_digest", "content").dropDuplicates(
        ["content_digest"]
    )
    digests = None
    if list_names(spark, cache_path):
        # Compare digests first to avoid shuffling all texts for a few cache misses, or the entire cache for a small
        # batch.
        digests = materialize_keys(metadata.select("content_digest").distinct())
        uncached_digests = digests.join(
            _stored(spark, cache_path, digests), "content_digest", "anti"
        )
        misses = misses.join(
            materialize_keys(uncached_digests), "content_digest", "semi"
        )
    tokenizer_bc = spark.sparkContext.broadcast((tokenizer.suffix, tokenizer.content))
    result = map_text_batches(
        col("content"),
        "n_tokens bigint",
        lambda: TokenizerFile(*tokenizer_bc.value).counter(),
    )
    misses.select("content_digest", result["n_tokens"].alias("n_tokens")).write.mode(
        "append"
    ).parquet(cache_path)

    counts = (
        _stored(spark, cache_path, digests)
        .groupBy("content_digest")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )
    return skew_join(metadata, checkpoint(counts), ["content_digest"], "left").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _stored(
    spark: SparkSession, cache_path: str, digests: DataFrame | None
) -> DataFrame:
    if not list_names(spark, cache_path):
        return local_table(spark, [], CACHE_SCHEMA)
    entries = spark.read.schema(CACHE_SCHEMA).parquet(escape_glob(cache_path))
    return (
        entries if digests is None else entries.join(digests, "content_digest", "semi")
    )
