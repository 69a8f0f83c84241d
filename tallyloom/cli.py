"""Run batch jobs, ingestion, streaming jobs and built-in queries from the command line."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyloom.errors import DataQualityError
from tallyloom.jobs.question_clustering import run_question_clustering
from tallyloom.jobs.term_ranking import run_term_ranking
from tallyloom.jobs.time_use import mean_daily_hours
from tallyloom.jobs.trip_counts import count_trips
from tallyloom.model_store import load_model
from tallyloom.operators.clustering.questions import LANGUAGE_SPREAD
from tallyloom.operators.features import feature_table
from tallyloom.operators.series import THREE_HOURS
from tallyloom.operators.time_use import GROUP_COLUMNS
from tallyloom.plans.catalog import catalog
from tallyloom.session import get_session
from tallyloom.sources.articles import parse_articles
from tallyloom.sources.diaries import parse_diaries
from tallyloom.sources.lines import get_first_line, load, read_header, read_lines
from tallyloom.sources.postings import parse_postings
from tallyloom.sources.quoted import read_records
from tallyloom.sources.tables import SCHEMAS
from tallyloom.sources.trips import TripFile
from tallyloom.sources.vocabulary import LANGUAGES, vocabulary
from tallyloom.streaming import maintained
from tallyloom.streaming.arrivals import read_file_stream, read_line_stream

RECORD_PARSERS = {
    "articles": lambda lines, _: parse_articles(lines),
    "postings": lambda lines, _: parse_postings(lines),
    "diaries": parse_diaries,
    "trips": lambda lines, header: TripFile.with_own_header(lines, header).parse(),
    "trips-inferred": lambda lines, header: TripFile.with_own_header(
        lines, header
    ).parse_inferred(),
}
PATH_ERROR_MESSAGES = {
    "PATH_NOT_FOUND": "does not exist",
    "PATH_ALREADY_EXISTS": "exists already; choose a new --output",
}
STREAMING_JOBS = (
    "term-ranking",
    "best-answers",
    "time-use",
    "trip-counts",
    "assignments",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the CLI and return the exit code: 0 on success, 1 for a data quality error, 2 for a path error."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog().items():
            print(f"{name:28} {query.__doc__}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyloom").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    try:
        args.run(spark or get_session(args.master, dict(args.conf)), args).show(
            args.rows, truncate=60
        )
    except DataQualityError as error:
        print(f"tallyloom: {error}", file=sys.stderr)
        return 1
    except AnalysisException as error:
        if (message := PATH_ERROR_MESSAGES.get(error.getCondition())) is None:
            raise
        print(
            f"tallyloom: {', '.join(error.getMessageParameters().values())} {message}",
            file=sys.stderr,
        )
        return 2
    return 0


def _rank_terms(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lines = read_lines(spark, args.files)
    terms = vocabulary(spark, args.terms)
    return _stored(
        run_term_ranking(lines, terms, args.output, args.strict, args.verify),
        args.output,
    ).orderBy("rank")


def _cluster_questions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lines = read_lines(spark, args.files)
    languages = vocabulary(spark, args.terms)
    summary = run_question_clustering(
        lines,
        languages,
        args.output,
        args.strict,
        args.clusters,
        args.spread,
        args.resume,
    )
    return _stored(summary, args.output).orderBy("median_score", "cluster")


def _summarize_time_use(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lines = read_lines(spark, args.files)
    header = read_header(spark, args.files)
    means = mean_daily_hours(lines, args.output, args.strict, header)
    return _stored(means, args.output).orderBy(*GROUP_COLUMNS)


def _count_trips(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lines, header = _read_lines_and_header(spark, args)
    trip_counts = count_trips(lines, args.output, args.strict, args.minutes, header)
    return _stored(trip_counts, args.output).orderBy("bucket_start")


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lines, header = _read_lines_and_header(spark, args)
    return load(
        RECORD_PARSERS[args.kind](lines, header), args.output, args.strict
    ).records.drop("line_no")


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result = catalog()[args.name](spark, args.tables)
    return _stored(result, args.output) if args.output else result


def _predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    features = feature_table(
        spark.read.parquet(args.table), args.id, args.features, args.width
    )
    return _stored(load_model(spark, args.model).transform(features), args.output)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    sink_options = {"output": args.output, "every": args.every}
    match args.table:
        case "term-ranking":
            articles = read_file_stream(spark, args.source, SCHEMAS["articles"])
            table = maintained.maintain_term_ranking(
                articles, vocabulary(spark, args.terms), **sink_options
            )
        case "best-answers":
            table = maintained.maintain_best_answers(
                read_file_stream(spark, args.source, SCHEMAS["postings"]),
                **sink_options,
            )
        case "time-use":
            diaries = read_file_stream(
                spark, args.source, spark.read.parquet(args.source).schema
            )
            table = maintained.maintain_time_use(diaries, **sink_options)
        case "trip-counts":
            table = maintained.maintain_trip_counts(
                read_line_stream(spark, args.source), **sink_options
            )
        case _:
            if args.model is None:
                raise SystemExit("tallyloom: the assignments stream needs --model")
            model = load_model(spark, args.model)
            specimens = read_file_stream(spark, args.source, SCHEMAS["specimens"])
            features = feature_table(
                specimens, "specimen_id", "features", model.centres.shape[1]
            )
            table = maintained.maintain_assignments(features, model, **sink_options)
    return table.wait()


def _read_lines_and_header(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, str | None]:
    if args.multiline:
        records = read_records(spark, args.files)
        return records, get_first_line(records)
    return read_lines(spark, args.files), read_header(spark, args.files)


def _stored(df: DataFrame, output_dir: str) -> DataFrame:
    df.write.parquet(f"{output_dir}/result")
    return df.sparkSession.read.schema(df.schema).parquet(f"{output_dir}/result")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    session_opts, file_opts, term_opts, csv_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    session_opts.add_argument(
        "--master", help="Spark master; leave out under spark-submit"
    )
    session_opts.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for Spark",
    )
    session_opts.add_argument(
        "--rows", type=_positive_int, default=50, help="how many result rows to show"
    )
    session_opts.add_argument("--quiet", action="store_true", help="log warnings only")
    file_opts.add_argument("files", nargs="+", help="text files, folders or patterns")
    file_opts.add_argument(
        "--output", required=True, help="a new folder for everything that is written"
    )
    file_opts.add_argument(
        "--strict",
        action="store_true",
        help="stop at bad input instead of setting it aside",
    )
    term_opts.add_argument(
        "--terms",
        nargs="+",
        default=LANGUAGES,
        help="the vocabulary; 15 languages by default",
    )
    csv_opts.add_argument(
        "--multiline", action="store_true", help="quoted fields may hold line breaks"
    )

    parser = argparse.ArgumentParser(prog="tallyloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            parents=[*parents, session_opts],
        )
        subparser.set_defaults(run=handler)
        return subparser

    ranking = add_command(
        "rank-terms",
        _rank_terms,
        "rank terms by the articles of a dump",
        file_opts,
        term_opts,
    )
    ranking.add_argument(
        "--verify",
        action="store_true",
        help="check the stored index against a direct count",
    )

    clusters = add_command(
        "cluster-questions",
        _cluster_questions,
        "cluster the questions of an export",
        file_opts,
        term_opts,
    )
    clusters.add_argument(
        "--clusters", type=_positive_int, help="three per language by default"
    )
    clusters.add_argument(
        "--spread",
        type=_positive_int,
        default=LANGUAGE_SPREAD,
        help="distance between languages",
    )
    clusters.add_argument(
        "--resume", metavar="CENTRES", help="the centres folder of a stopped run"
    )

    add_command(
        "time-use",
        _summarize_time_use,
        "mean daily hours per demographic group",
        file_opts,
    )

    trips = add_command(
        "count-trips",
        _count_trips,
        "a gapless series of trip counts",
        file_opts,
        csv_opts,
    )
    trips.add_argument(
        "--minutes", type=_positive_int, default=THREE_HOURS, help="length of a bucket"
    )

    ingest = add_command(
        "ingest", _ingest, "load text files into a typed table", file_opts, csv_opts
    )
    ingest.add_argument("--kind", choices=RECORD_PARSERS, required=True)

    stream = add_command(
        "stream", _stream, "keep a table up to date as files arrive", term_opts
    )
    stream.add_argument("table", choices=STREAMING_JOBS)
    stream.add_argument(
        "source",
        help="the folder to watch: text files for trip-counts, Parquet for the others",
    )
    stream.add_argument(
        "--output",
        required=True,
        help="folder of the table and its progress; reuse it to resume",
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument("--model", help="saved k-means centres, for assignments")

    query = add_command("query", _query, "run a ready-made query")
    query.add_argument(
        "name", choices=catalog(), metavar="name", help="one of those that 'list' shows"
    )
    query.add_argument("tables", help="the folder of Parquet tables")
    query.add_argument("--output", help="a new folder for the result")

    predict = add_command(
        "predict", _predict, "apply a saved model to the rows of a Parquet table"
    )
    predict.add_argument("table")
    predict.add_argument(
        "--model",
        required=True,
        help="a model file, as saved by a query or by save_model",
    )
    predict.add_argument("--id", required=True, help="the column of unique ids")
    predict.add_argument("--features", default="features", help="the array column")
    predict.add_argument(
        "--width", type=_positive_int, required=True, help="the number of features"
    )
    predict.add_argument("--output", required=True, help="a new folder for the result")

    subparsers.add_parser("list", help="list the ready-made queries")
    return parser
