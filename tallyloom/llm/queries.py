"""Queries that run each text operator with its production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html), ``conversations`` (conv_id, turn, role, text) and ``embeddings``
(vec_id, embedding). The TOKENIZER_DIR environment variable gives the location of the tokenizer files.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, get, lit, posexplode_outer

from tallyloom.llm import archive, bpe, jaccard, sharding, whitening
from tallyloom.llm.cross_entropy import cross_entropy_difference
from tallyloom.llm.decontamination import find_contamination
from tallyloom.llm.frames import materialize_keys
from tallyloom.llm.language import fit_language_model
from tallyloom.llm.licenses import fit_license_model
from tallyloom.llm.prefix_trie import build_prefix_trie
from tallyloom.llm.quality import QualityRules, fit_quality_rules, evaluate_quality
from tallyloom.llm.token_counts import count_tokens
from tallyloom.parallel.workspace import new_scratch_path
from tallyloom.sources.files import list_names
from tallyloom.sources.tables import read_table, table_path

ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
N_SHARDS = 40
WHITENED_COMPONENTS = 4


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fit_rules_from_labels(docs: DataFrame, folder: str) -> QualityRules:
    """Fit compression bands to documents labelled high quality, or return the default rules if ``labels`` is absent."""
    if not list_names(docs.sparkSession, table_path(folder, "labels")):
        return QualityRules()
    high_quality_ids = (
        read_table(docs.sparkSession, folder, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
    return fit_quality_rules(
        docs.join(materialize_keys(high_quality_ids), "doc_id", "semi")
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    return bpe.round_trip(
        _read_documents(spark, folder), tokenizer_path(ENCODING_TOKENIZER)
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) ids_sha256",
        "sha2(decoded, 256) decoded_sha256",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by 10-grams from the benchmark, and the benchmark items matched."""
    contamination = find_contamination(
        _read_documents(spark, folder),
        read_table(spark, folder, "benchmark"),
        window=10,
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) n_items",
        "sha2(array_join(item_ids, ','), 256) items_sha256",
        "n_hit > 0 contaminated",
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens, starting from an empty cache, and flag documents that exceed the context window."""
    counts = count_tokens(
        _read_documents(spark, folder),
        tokenizer_path(COUNTING_TOKENIZER),
        new_scratch_path(spark, "token-counts"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents whose three-word shingles have a Jaccard similarity of at least 90%."""
    return jaccard.jaccard_components(
        _read_documents(spark, folder), width=3, min_percent=90
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page as a WARC record, then read the archive back and list its records."""
    archive_path = new_scratch_path(spark, "web-archive")
    archive.archive_pages(read_table(spark, folder, "pages"), archive_path)
    return archive.index_records(archive.read_archive(spark, archive_path)).select(
        archive.extract_page_id(col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        archive.extract_page_id(col("refers_to")).alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics for every document, and flag those that are too short, repetitive or incompressible."""
    docs = _read_documents(spark, folder)
    return evaluate_quality(docs, fit_rules_from_labels(docs, folder)).drop("text")


def cross_entropy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by cross-entropy difference against high-quality, non-toxic ones; lower is more similar."""
    target = read_table(spark, folder, "labels").filter("quality = 1 AND toxic = 0")
    return cross_entropy_difference(_read_documents(spark, folder), target)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the license families in each document."""
    return (
        fit_license_model(spark)
        .scan(_read_documents(spark, folder))
        .selectExpr(
            "doc_id",
            "license",
            "array_join(licenses, ',') licenses",
            "array_max(filter(findings, finding -> finding.confirmed).probability) probability",
            "bigint(size(filter(findings, finding -> finding.confirmed))) n_confirmed",
            "bigint(size(filter(findings, finding -> NOT finding.confirmed))) n_unconfirmed",
            "unknown_probability",
        )
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language classifier on 80% of the documents, and predict the language of every document."""
    docs = read_table(spark, folder, "documents")
    docs = docs.selectExpr(
        "doc_id", "crc32(cast(doc_id AS string)) % 5 = 0 held_out", "text", "lang"
    )
    return (
        fit_language_model(docs.filter("NOT held_out"))
        .transform(docs)
        .drop("text", "lang")
    )


def shared_openings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the conversation prefix trie, with the number of words saved by processing each shared prefix once."""
    return build_prefix_trie(
        read_table(spark, folder, "conversations")
    ).with_end_digests()


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document a slot in one of 40 shards of near-equal byte size, range-partitioned by ``doc_id``."""
    text = col("text")
    checksum = crc32(coalesce(text, lit(""))).alias("text_crc32")
    records = _read_documents(spark, folder).select(
        "doc_id", sharding.record_size(text).alias("size"), checksum
    )
    return sharding.assign_shards(records, N_SHARDS, size=col("size")).rows.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
        "byte_offset",
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize valid embeddings to 1/256 steps and whiten them on the distinct vectors' top 4 principal components."""
    vectors = whitening.quantize(
        read_table(spark, folder, "embeddings").select("vec_id", "embedding"), steps=256
    )
    model = whitening.fit_whitening(vectors, WHITENED_COMPONENTS)
    scored = model.transform(vectors).withColumn(
        "deviation", model.deviation(col("embedding"))
    )
    exploded = scored.select("vec_id", "deviation", posexplode_outer("whitened"))
    return exploded.filter(col("pos").isNotNull()).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.n_vectors).cast("bigint").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        lit(model.identity_error).alias("identity_error"),
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
