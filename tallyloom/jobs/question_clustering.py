"""Cluster the questions in a postings export by language and best answer score."""

from pyspark.sql import DataFrame

from tallyloom.operators.clustering.questions import (
    LANGUAGE_SPREAD,
    cluster_questions,
    place_questions,
    report_lines,
    report_text,
    report_unknown_tags,
    with_unknown_tags,
)
from tallyloom.operators.threads import score_questions
from tallyloom.parallel.workspace import checkpoint
from tallyloom.sources.files import write_text
from tallyloom.sources.lines import load
from tallyloom.sources.postings import parse_postings


def run_question_clustering(
    lines: DataFrame,
    languages: DataFrame,
    output_dir: str,
    strict: bool = False,
    n_clusters: int | None = None,
    spread: int = LANGUAGE_SPREAD,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Return one summary row per cluster, and write them to ``<output_dir>/report.txt`` by ascending median score.

    Questions whose tag matches no language are written to ``<output_dir>/unknown_tags``. Each iteration's centres are
    saved to ``<output_dir>/centres``; to resume an interrupted run, pass its centres directory as ``checkpoint_dir``.
    """
    postings = load(parse_postings(lines), f"{output_dir}/lines", strict).records
    points = checkpoint(place_questions(score_questions(postings), languages, spread))
    if strict:
        report_unknown_tags(points, strict)
    else:
        with_unknown_tags(points).write.parquet(f"{output_dir}/unknown_tags")

    checkpoint_dir = checkpoint_dir or f"{output_dir}/centres"
    summary = checkpoint(
        cluster_questions(
            points, languages, n_clusters, spread, checkpoint_dir, strict
        ).summary()
    )
    write_text(
        lines.sparkSession,
        f"{output_dir}/report.txt",
        report_text(report_lines(summary)),
    )
    return summary
