"""Corpus preprocessing pipeline: quality and language filtering, deduplication, decontamination and tokenization.

Each stage takes the previous stage's output and the input table directory. Its result is checkpointed as Parquet in
the session's shared directory, so losing an executor only recomputes the current stage. All stages process the full
text and return no rows for empty input, and all but the last preserve every input column, regardless of its name.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT [--stages FOLDER]
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.llm.bpe import round_trip
from tallyloom.llm.decontamination import drop_contaminated
from tallyloom.llm.jaccard import drop_near_duplicates
from tallyloom.llm.language import fit_language_model
from tallyloom.llm.quality import quality_metrics
from tallyloom.llm.queries import (
    ENCODING_TOKENIZER,
    fit_rules_from_labels,
    tokenizer_path,
)
from tallyloom.parallel.workspace import new_scratch_path
from tallyloom.session import get_session
from tallyloom.sources.files import escape_glob, list_names, write_text
from tallyloom.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.2


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null, too short, repetitive or incompressible documents. Does not deduplicate rows.

    Compression ratio bounds are fitted on the documents marked good in ``labels``, or use defaults if there are none.
    """
    return docs.filter(
        quality_metrics(col("text"), fit_rules_from_labels(docs, sf_dir))["kept"]
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on documents with a ``lang``, and drop documents that match no known language.

    Null texts and texts with no letters are always dropped. If no document has a ``lang``, all others are kept.
    Filtering uses the model's score, not the row's own ``lang``. Does not deduplicate rows.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(
        model.prediction(spark, col("text"))["score"] >= MIN_LANGUAGE_SCORE
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the lowest id in each connected component of similar documents.

    Documents are linked if their five-word shingles have a Jaccard similarity of at least 80%. Duplicate rows are
    reduced to one. Rows with no id or no words belong to no component and are always kept.
    """
    return drop_near_duplicates(docs, width=5, min_percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids with SHA-256 hashes of the ids and decoded text. Null text is treated as empty."""
    return round_trip(
        docs.select("doc_id", "text"), tokenizer_path(ENCODING_TOKENIZER)
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) ids_sha256",
        "sha2(decoded, 256) decoded_sha256",
        "token_ids",
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    return run_or_resume(spark, sf_dir, new_scratch_path(spark, "corpus"))


def run_or_resume(spark: SparkSession, sf_dir: str, stages_folder: str) -> DataFrame:
    """Like ``run``, but skip stages already checkpointed in ``stages_folder`` for the same input tables.

    Checkpoints are keyed by input path, so the tables must not change between calls. Each stage attempt writes to a
    new directory, then adds a completion marker. Output from interrupted attempts is ignored and not cleaned up.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{stages_folder}/{uuid.uuid5(uuid.NAMESPACE_URL, sf_dir.rstrip('/')).hex}/{name}"
        completed_attempts = list_names(spark, f"{stage_dir}/finished")
        attempt_id = completed_attempts[0] if completed_attempts else uuid.uuid4().hex
        if not completed_attempts:
            stage(spark, docs, sf_dir).write.parquet(
                f"{stage_dir}/{attempt_id}", compression="zstd"
            )
            write_text(spark, f"{stage_dir}/finished/{attempt_id}", "")
        docs = spark.read.parquet(escape_glob(f"{stage_dir}/{attempt_id}"))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="a folder with documents.parquet, benchmark.parquet and maybe labels.parquet",
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    parser.add_argument(
        "--stages",
        help="a shared folder for each stage's result; name it again to resume a run",
    )
    arguments = parser.parse_args()
    session = get_session()
    encoded = run_or_resume(
        session,
        arguments.tables,
        arguments.stages or new_scratch_path(session, "corpus"),
    )
    encoded.write.parquet(arguments.output)
