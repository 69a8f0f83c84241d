"""Queries on questions and answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyloom.jobs.question_clustering import run_question_clustering
from tallyloom.operators import aggregates, sampling, threads
from tallyloom.operators.clustering import integer_kmeans, questions
from tallyloom.parallel.small import collect_bounded
from tallyloom.parallel.workspace import checkpoint, new_scratch_path
from tallyloom.sources.files import write_text
from tallyloom.sources.lines import load
from tallyloom.sources.postings import parse_postings
from tallyloom.sources.tables import SCHEMAS, read_table, table_path
from tallyloom.streaming.arrivals import read_file_stream
from tallyloom.streaming.maintained import maintain_best_answers

SEED = 42
N_CLUSTERS = 45

# Typical best answer scores for low-, high- and top-scoring questions.
SCORE_TIERS = (0, 20, 400)


def qa_clustering_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the raw export's questions by language and best answer score, three clusters per language."""
    lines = read_table(spark, folder, "posting_lines")
    languages = read_table(spark, folder, "languages")
    return run_question_clustering(
        lines, languages, new_scratch_path(spark, "question-clusters")
    )


def ingest_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw export into a typed table and return one row per input line with its ``valid`` flag."""
    return load(
        parse_postings(read_table(spark, folder, "posting_lines")),
        new_scratch_path(spark, "postings"),
    ).by_line()


def key_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Key each question and answer by its thread's question ID."""
    keyed = threads.key_postings(read_table(spark, folder, "postings"))
    return keyed.select("question_id", "posting_id", "posting_type", "score")


def join_questions_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Join each question to its answers."""
    return threads.join_questions_answers(read_table(spark, folder, "postings"))


def group_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Group answers by question, in pages of 1,000."""
    return threads.group_threads(read_table(spark, folder, "postings"))


def best_answer_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest answer score and language coordinate of each answered question."""
    vectors = checkpoint(_build_question_vectors(spark, folder))
    questions.report_unknown_tags(vectors)
    return vectors


def posting_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the input vectors for question clustering."""
    return questions.question_points(
        _build_question_vectors(spark, folder)
    ).withColumnRenamed("id", "question_id")


def kmeans_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the question cluster centroids after each k-means iteration."""
    vectors = checkpoint(_build_question_vectors(spark, folder))
    languages = read_table(spark, folder, "languages")
    return questions.cluster_questions(
        vectors, languages, journal=new_scratch_path(spark, "centres")
    ).run.trace(spark)


def qa_clustering_small_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster questions with a language spread of 1, so that clusters span multiple languages."""
    vectors = checkpoint(_build_question_vectors(spark, folder, spread=1))
    languages = read_table(spark, folder, "languages")
    return questions.cluster_questions(
        vectors, languages, N_CLUSTERS, spread=1
    ).summary()


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise question clusters, using three fixed score tiers per language as centroids."""
    histogram, centroids = _build_histogram_and_tier_centroids(spark, folder)
    return _remap_cluster_ids(
        questions.summarize_clusters(histogram, list(centroids.values())),
        list(centroids),
    )


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the score tier summary as a text report and return its lines."""
    lines = checkpoint(questions.report_lines(cluster_summary(spark, folder)))
    write_text(
        spark,
        f"{new_scratch_path(spark, 'cluster-report')}/report.txt",
        questions.report_text(lines),
    )
    return lines


def integer_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign questions to the nearest fixed score tier and compute each cluster's integer centroid."""
    histogram, centroids = _build_histogram_and_tier_centroids(spark, folder)
    assigned = histogram.withColumn(
        "cluster", integer_kmeans.nearest_cluster(list(centroids.values()))
    )
    return _remap_cluster_ids(
        integer_kmeans.integer_centroids(assigned), list(centroids)
    )


def median_score_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median question score per tag."""
    tagged = threads.questions(read_table(spark, folder, "postings")).filter(
        col("tags").isNotNull()
    )
    medians = aggregates.group_median(tagged, "tags", "score")
    return medians.selectExpr("tags tag", "size n_questions", "median median_score")


def score_sum_and_max(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sum and maximum of all scores."""
    totals = aggregates.sum_and_max(read_table(spark, folder, "postings"), "score")
    return totals.selectExpr("n_rows", "total total_score", "maximum max_score")


def sample_per_language(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly sample three questions per language."""
    postings = read_table(spark, folder, "postings")
    languages = read_table(spark, folder, "languages")
    sampled = questions.sample_questions(
        postings, languages, questions.CLUSTERS_PER_LANGUAGE, SEED
    )
    return sampled.selectExpr("language", "draw", "id posting_id", "n_candidates")


def sample_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly sample 45 questions."""
    candidates = (
        threads.questions(read_table(spark, folder, "postings"))
        .selectExpr("posting_id id")
        .distinct()
    )
    sampled = sampling.sample_exact(candidates, N_CLUSTERS, SEED).selectExpr(
        "draw", "id posting_id"
    )
    return sampled.withColumn("n_candidates", candidates.agg(count("*")).scalar())


def stream_best_answer_score(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each answered question's highest answer score from a stream of postings."""
    postings = read_file_stream(
        spark, table_path(folder, "postings"), SCHEMAS["postings"]
    )
    return maintain_best_answers(
        postings, new_scratch_path(spark, "live-scores")
    ).wait()


def _build_question_vectors(
    spark: SparkSession, folder: str, spread: int = questions.LANGUAGE_SPREAD
) -> DataFrame:
    scored = threads.score_questions(read_table(spark, folder, "postings"))
    return questions.place_questions(
        scored, read_table(spark, folder, "languages"), spread
    )


def _build_histogram_and_tier_centroids(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, dict[int, integer_kmeans.Point]]:
    """Return the question point histogram and one centroid per language and tier, keyed by cluster ID."""
    languages = collect_bounded(
        read_table(spark, folder, "languages"), questions.MAX_CLUSTERS, "languages"
    )
    centroids = {
        len(SCORE_TIERS) * pos + tier: (questions.LANGUAGE_SPREAD * pos, score)
        for pos in sorted(language.pos for language in languages)
        for tier, score in enumerate(SCORE_TIERS)
    }
    return (
        questions.point_histogram(
            questions.question_points(_build_question_vectors(spark, folder))
        ),
        centroids,
    )


def _remap_cluster_ids(clusters: DataFrame, cluster_ids: list[int]) -> DataFrame:
    return clusters.withColumn(
        "cluster", lit(cluster_ids).cast("array<int>")[col("cluster")]
    )
