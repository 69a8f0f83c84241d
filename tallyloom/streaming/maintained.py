"""Tables maintained incrementally by streaming queries.

Each function starts a query that stores its table and checkpoint under ``output``. Calling it again with the same
directory resumes from the checkpoint without losing or double-counting rows. By default a query processes the available
data and terminates; with a trigger interval in ``every``, such as '1 minute', it keeps running. No watermarks are used,
since late rows must never be dropped.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyloom.operators.clustering.kmeans import KMeansModel
from tallyloom.operators.series import bucket_totals
from tallyloom.operators.terms import count_terms, rank_vocabulary
from tallyloom.operators.threads import score_questions
from tallyloom.operators.time_use import GROUP_COLUMNS, HOUR_COLUMNS, summarize
from tallyloom.parallel.workspace import cached
from tallyloom.sources.lines import filter_valid_records
from tallyloom.sources.trips import TIME_COLUMN, TripFile
from tallyloom.streaming.upserts import UpsertTable

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingTable:
    """Active streaming queries and a ``read`` function that returns their output so far."""

    streams: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait for the queries to terminate, then read the table. If one fails, the others are stopped."""
        try:
            for query in self.streams:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. Committed data remains readable."""
        for query in self.streams:
            query.stop()


def maintain_term_ranking(
    articles: DataFrame, vocabulary: DataFrame, output: str, every: str | None = None
) -> StreamingTable:
    """Maintain ``term, n_articles, rank`` for the whole vocabulary."""
    counts = count_terms(articles, vocabulary)
    schema = StructType.fromDDL("term string, n_articles bigint, rank int")
    table = UpsertTable(articles.sparkSession, f"{output}/table", schema, ["term"])

    def upsert_ranking(totals: DataFrame, batch_id: int) -> None:
        with cached(totals):
            # Force a full scan: a partition commits state only once fully read, and the join skips those with no term.
            totals.count()
            table.upsert(rank_vocabulary(totals, vocabulary), batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(upsert_ranking)
    return StreamingTable(
        [_start_query(writer, f"{output}/progress", every)], table.read
    )


def maintain_best_answers(
    postings: DataFrame, output: str, every: str | None = None
) -> StreamingTable:
    """Maintain ``question_id, tag, high_score, n_answers``. Answers may arrive any time before or after their question.

    State holds a row for every question ever seen, so RocksDB is used unless the session sets another state store.
    """
    with _temporary_conf_defaults(postings.sparkSession, ROCKSDB_STATE_SETTINGS):
        return _start_upsert_stream(
            score_questions(postings), ["question_id"], output, every
        )


def maintain_time_use(
    diaries: DataFrame, output: str, every: str | None = None
) -> StreamingTable:
    """Maintain ``n_respondents`` and the unrounded mean hours for each demographic group."""
    groups = summarize(diaries).groupBy(*GROUP_COLUMNS)
    means = groups.agg(
        count("*").alias("n_respondents"),
        *(avg(name).alias(name) for name in HOUR_COLUMNS),
    )
    return _start_upsert_stream(means, GROUP_COLUMNS, output, every)


def maintain_trip_counts(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingTable:
    """Maintain ``bucket_start, n_trips`` from trip lines in the default column order, and quarantine invalid lines."""
    parsed = TripFile(lines).parse({TIME_COLUMN: "timestamp"})
    counts = bucket_totals(
        filter_valid_records(parsed), TIME_COLUMN, {"n_trips": count("*")}
    )
    table = _start_upsert_stream(counts, ["bucket_start"], output, every)
    quarantined = _start_append_stream(
        parsed.filter("NOT valid").select(lines.columns), f"{output}/quarantine", every
    )
    return StreamingTable([*table.streams, *quarantined.streams], table.read)


def maintain_assignments(
    rows: DataFrame, model: KMeansModel, output: str, every: str | None = None
) -> StreamingTable:
    """Append ``id, cluster, distance`` for each incoming row of a feature table. This query is stateless."""
    assignments = model.transform(rows).selectExpr(
        "id", "cluster", "sqrt(squared_distance) distance"
    )
    return _start_append_stream(assignments, output, every)


def _start_upsert_stream(
    agg_df: DataFrame, key_cols: Sequence[str], output: str, every: str | None
) -> StreamingTable:
    table = UpsertTable(agg_df.sparkSession, f"{output}/table", agg_df.schema, key_cols)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return StreamingTable(
        [_start_query(writer, f"{output}/progress", every)], table.read
    )


def _start_append_stream(
    rows: DataFrame, output: str, every: str | None
) -> StreamingTable:
    path = f"{output}/table"
    query = _start_query(
        rows.writeStream.format("parquet").option("path", path),
        f"{output}/progress",
        every,
    )
    return StreamingTable(
        [query], lambda: rows.sparkSession.read.schema(rows.schema).parquet(path)
    )


def _start_query(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint_path).start()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings that are unset in the session, so that a query can copy them on startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
