"""Run a single text operator as a Parquet-to-Parquet job: ``python -m tallyloom.llm COMMAND INPUT OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm import archive, bpe, warc
from tallyloom.llm.chat import format_chats
from tallyloom.llm.cross_entropy import cross_entropy_difference
from tallyloom.llm.decontamination import find_contamination
from tallyloom.llm.jaccard import jaccard_components, jaccard_join
from tallyloom.llm.language import fit_language_model
from tallyloom.llm.licenses import LicenseModel, fit_license_model
from tallyloom.llm.prefix_trie import build_prefix_trie
from tallyloom.llm.quality import evaluate_quality
from tallyloom.llm.sharding import assign_shards
from tallyloom.llm.token_counts import count_tokens
from tallyloom.llm.whitening import fit_whitening
from tallyloom.session import get_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command without overwriting data. Archives are appended to; any other output must be a new directory."""
    args = _build_parser().parse_args(argv)
    spark = spark or get_session()
    match args.command:
        case "archive-pages":
            archive.archive_pages(
                spark.read.parquet(args.input), args.output, args.date
            )
        case "archive-warc":
            archive.archive_records(warc.read_warc(spark, args.input), args.output)
        case "restore-warc":
            warc.write_warc(archive.read_archive(spark, args.input), args.output)
        case "fit-licenses":
            fit_license_model(spark, labelled=spark.read.parquet(args.input)).save(
                spark, args.output
            )
        case "shard":
            assign_shards(
                spark.read.parquet(args.input),
                args.shards,
                args.shard_bytes,
                args.order,
            ).write(args.output)
        case "prefix-trie":
            for name, table in (
                build_prefix_trie(spark.read.parquet(args.input))._asdict().items()
            ):
                table.write.parquet(f"{args.output}/{name}", compression="zstd")
        case _:
            _run_command(spark, args).write.parquet(args.output, compression="zstd")


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    df = spark.read.parquet(args.input)
    match args.command:
        case "quality":
            return evaluate_quality(df)
        case "languages":
            return fit_language_model(
                spark.read.parquet(args.labelled or args.input)
            ).transform(df)
        case "near-duplicates":
            return (jaccard_join if args.count_links else jaccard_components)(
                df, args.width, args.min_percent
            )
        case "contamination":
            return find_contamination(
                df, spark.read.parquet(args.benchmark), args.window
            )
        case "cross-entropy":
            return cross_entropy_difference(
                df, spark.read.parquet(args.target), args.order
            )
        case "licenses":
            return (
                LicenseModel.load(spark, args.model)
                if args.model
                else fit_license_model(spark)
            ).scan(df)
        case "encode":
            return bpe.encode(df, args.tokenizer).drop("text")
        case "decode":
            return bpe.decode(df, args.tokenizer).drop("token_ids")
        case "count-tokens":
            return count_tokens(df, args.tokenizer, args.cache)
        case "whiten":
            return fit_whitening(df, args.components, args.column).transform(
                df, args.column
            )
        case _:
            return format_chats(df, loss_role=args.loss_role)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tallyloom.llm", description="Prepare text for language models."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    tokenizer = argparse.ArgumentParser(add_help=False)
    tokenizer.add_argument(
        "--tokenizer", required=True, help="the path of a tokenizer file"
    )

    def add_command(
        name: str, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.add_argument("input")
        subparser.add_argument("output")
        return subparser

    add_command("quality", "measure each text and say whether it is kept")
    add_command(
        "fit-licenses",
        "save a licence model that has also learned from a table of text and families",
    )
    add_command("encode", "replace each text by its token ids", tokenizer)
    add_command("decode", "replace token ids by their text", tokenizer)
    add_command("archive-warc", "add the records of WARC files to an archive")
    add_command("restore-warc", "write the records of an archive as WARC files")
    add_command("prefix-trie", "find the opening turns that conversations share")

    pages = add_command(
        "archive-pages", "add a table of page_id, url and html to an archive"
    )
    pages.add_argument(
        "--date",
        required=True,
        help="when the pages were fetched, such as 2025-01-31T12:00:00Z",
    )

    licenses = add_command("licenses", "find the licence notices in each text")
    licenses.add_argument(
        "--model",
        help="a file that fit-licenses wrote; the built-in notices by default",
    )

    languages = add_command("languages", "name the language of each text")
    languages.add_argument(
        "--labelled",
        help="a table of text and lang to learn from; the input by default",
    )

    duplicates = add_command(
        "near-duplicates", "group the documents that share most of their shingles"
    )
    duplicates.add_argument("--width", type=int, default=5, help="words per shingle")
    duplicates.add_argument(
        "--min-percent",
        type=int,
        default=80,
        help="the least Jaccard similarity of a link",
    )
    duplicates.add_argument(
        "--count-links",
        action="store_true",
        help="also count the partners of each document",
    )

    contamination = add_command(
        "contamination", "find the spans of each text that repeat a benchmark"
    )
    contamination.add_argument(
        "--benchmark", required=True, help="a table of item_id and text"
    )
    contamination.add_argument(
        "--window",
        type=int,
        default=10,
        help="how many consecutive words have to agree",
    )

    entropy = add_command(
        "cross-entropy", "score how much each text resembles a target set"
    )
    entropy.add_argument(
        "--target",
        required=True,
        help="a table with the doc_id of the target documents",
    )
    entropy.add_argument("--order", type=int, default=2, help="words per n-gram")

    counts = add_command("count-tokens", "count the tokens of each text", tokenizer)
    counts.add_argument(
        "--cache",
        required=True,
        help="a shared folder of counts; name it again in later runs",
    )

    chats = add_command(
        "format-chats", "format conversations of any known layout, with a loss mask"
    )
    chats.add_argument(
        "--loss-role", default="assistant", help="the role whose texts the mask covers"
    )

    shards = add_command(
        "shard",
        "write the documents as contiguous shards of near-equal bytes, with a manifest",
    )
    size_group = shards.add_mutually_exclusive_group(required=True)
    size_group.add_argument("--shards", type=int, help="the number of shards")
    size_group.add_argument(
        "--shard-bytes", type=int, help="the most bytes that a shard holds on average"
    )
    shards.add_argument(
        "--order",
        nargs="+",
        default=["doc_id"],
        help="the columns that order the documents",
    )

    whiten = add_command(
        "whiten", "add uncorrelated scores of unit variance to each embedding"
    )
    whiten.add_argument(
        "--components",
        type=int,
        required=True,
        help="how many leading components to keep",
    )
    whiten.add_argument(
        "--column", default="embedding", help="the column that holds the vectors"
    )
    return parser


if __name__ == "__main__":
    main()
