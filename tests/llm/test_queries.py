"""End-to-end query tests on the shared tables, checked against Python references, the tokenizer library and labels."""

import base64
import hashlib
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyloom.llm import queries, queries_sql
from tallyloom.llm.jaccard import jaccard_join
from tallyloom.llm.quality import evaluate_quality
from tallyloom.sources.tables import read_table, table_path
from tests.llm import plain
from tests.support import assert_same_table, to_sorted_pandas, collect_sorted_rows


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def read(folder):
    def read_rows(name, *columns):
        arrow_table = pq.read_table(
            table_path(folder, name), columns=list(columns)
        ).sort_by(columns[0])
        return [tuple(row.values()) for row in arrow_table.to_pylist()]

    return read_rows


@pytest.fixture(scope="module")
def docs(read):
    return read("documents", "doc_id", "text")


@pytest.fixture
def executed_plans(spark):
    """Return a function that yields the physical plan of each query executed since the test started."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList()

    prior_executions = list_executions()
    last_execution_id = (
        prior_executions.last().executionId() if prior_executions.nonEmpty() else -1
    )

    def iter_plans():
        newest_first = list_executions().reverseIterator()
        while (
            newest_first.hasNext()
            and (execution := newest_first.next()).executionId() > last_execution_id
        ):
            yield execution.physicalPlanDescription()

    return iter_plans


def assert_no_python(plans):
    assert (text := "\n".join(plans))
    assert not re.search(
        r"EvalPython|InPandas|InArrow|PythonRDD|Cartesian|NestedLoop", text
    )


def test_round_trip_digests(spark, folder, docs):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.ENCODING_TOKENIZER))
    expected = []
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(tokenizer.decode(ids, False)),
            )
        )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, folder)) == expected


def test_token_counts(spark, folder, docs):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.COUNTING_TOKENIZER))
    counts = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for _, text in docs
    ]
    expected = [
        (doc_id, len((text or "").encode()), n, n > 512)
        for (doc_id, text), n in zip(docs, counts)
    ]
    assert collect_sorted_rows(queries.token_counts(spark, folder)) == expected


def test_contamination(spark, folder, docs, read, executed_plans):
    reference_results = plain.contamination(
        [text for _, text in docs], read("benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            len(matches),
            len(items),
            sha256(",".join(items)),
            bool(matches),
        )
        for (doc_id, _), (n_words, matches, items) in zip(docs, reference_results)
    ]
    assert (
        collect_sorted_rows(queries.benchmark_contamination(spark, folder)) == expected
    )
    assert any(row[-1] for row in expected)
    assert_no_python(executed_plans())


def test_jaccard_components(spark, folder, docs):
    expected = plain.jaccard_components(docs, 3, 90)
    assert collect_sorted_rows(queries.jaccard_components(spark, folder)) == [
        row[:3] for row in expected
    ]
    assert (
        collect_sorted_rows(jaccard_join(read_table(spark, folder, "documents"), 3, 90))
        == expected
    )


def test_warc_round_trip(spark, folder, read):
    pages = [
        (page_id, (html or "").encode())
        for page_id, html in read("pages", "page_id", "html")
    ]
    latest_id_by_payload = {payload: page_id for page_id, payload in pages}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if latest_id_by_payload[payload] == page_id
            else ("revisit", latest_id_by_payload[payload])
        )
        for page_id, payload in pages
    ]
    assert collect_sorted_rows(queries.warc_round_trip(spark, folder)) == expected


def test_quality_counts_and_verdicts(spark, folder, docs):
    actual = collect_sorted_rows(queries.quality_verdicts(spark, folder))
    assert [row[:7] for row in actual] == [
        (doc_id, *plain.quality_counts(text)) for doc_id, text in docs
    ]
    rules = queries.fit_rules_from_labels(
        read_table(spark, folder, "documents"), folder
    )
    assert all(
        row[7] == (not row[6] and plain.passes_compression_bounds(text, rules))
        for row, (_, text) in zip(actual, docs)
    )


def test_default_bounds_keep_good_documents_and_fitted_bounds_reject_held_out_bad_documents(
    spark, folder
):
    labeled_df = read_table(spark, folder, "documents").join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    assert (
        evaluate_quality(labeled_df)
        .where("quality = 1 AND kept = base_failed")
        .isEmpty()
    )
    rules = queries.fit_rules_from_labels(labeled_df.where("doc_id % 4 > 0"), folder)
    held_out_df = evaluate_quality(
        labeled_df.where("doc_id % 4 = 0 OR quality = 0"), rules
    ).where("NOT base_failed")
    pass_rates = to_sorted_pandas(held_out_df, "doc_id").groupby("quality").kept.mean()
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.75


def test_good_documents_have_lower_cross_entropy(spark, folder, read):
    scores = dict(
        collect_sorted_rows(
            queries.cross_entropy_scores(spark, folder).dropna(), "doc_id", "score"
        )
    )
    labeled_scores = [
        (scores[doc_id], quality)
        for doc_id, quality in read("labels", "doc_id", "quality")
        if doc_id in scores
    ]
    bad_scores, good_scores = (
        np.array([score for score, quality in labeled_scores if quality == label])
        for label in (0, 1)
    )
    assert (good_scores[:, None] < bad_scores).mean() > 0.9


def test_detected_licenses_match_notices(spark, folder, docs, executed_plans):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = [
        ",".join(family for family, marker in markers.items() if marker in (text or ""))
        for _, text in docs
    ]
    assert (
        to_sorted_pandas(
            queries.license_scan(spark, folder), "doc_id"
        ).licenses.tolist()
        == expected
    )
    assert any(expected)
    assert_no_python(executed_plans())


def test_language_predictions_on_held_out_documents(spark, folder, read):
    predictions = to_sorted_pandas(
        queries.language_predictions(spark, folder), "doc_id"
    )
    ids, langs, texts = zip(*read("documents", "doc_id", "lang", "text"))
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in ids
    ]
    eval_mask = predictions.held_out & np.array(
        [bool(lang and text) for lang, text in zip(langs, texts)]
    )
    assert (predictions.lang_pred == np.array(langs))[eval_mask].mean() >= 0.98
    assert predictions.score.between(0, 1).all()


def test_shared_conversation_prefixes(spark, folder, read):
    conversations = plain.group_conversations(
        read("conversations", "conv_id", "turn", "role", "text")
    )
    assert collect_sorted_rows(
        queries.shared_openings(spark, folder)
    ) == plain.prefix_trie(conversations)


def test_balanced_shards(spark, folder, docs):
    records = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    positions = plain.shard_places([len(payload) + 16 for _, payload in records], 40)
    expected = [
        (
            doc_id,
            len(payload) + 16,
            zlib.crc32(payload),
            "bytes",
            shard,
            slot,
            None,
            offset,
        )
        for (doc_id, payload), (shard, slot, offset) in zip(records, positions)
    ]
    assert collect_sorted_rows(queries.balanced_shards(spark, folder)) == expected


def test_whitened_embeddings(spark, folder, read):
    rows = [row for row in read("embeddings", "vec_id", "embedding") if row[1]]
    ids, vectors = zip(
        *(row for row in rows if np.isfinite(np.array(row[1], float)).all())
    )
    quantized = np.floor(256 * np.array(vectors)).astype(int)
    distinct_vectors = np.unique(quantized, axis=0)
    variances, eigenvectors = np.linalg.eigh(np.cov(distinct_vectors.T, bias=True))
    expected = (
        (quantized - distinct_vectors.mean(axis=0))
        @ eigenvectors[:, :-5:-1]
        / np.sqrt(variances[:-5:-1])
    )

    actual = to_sorted_pandas(
        queries.whitened_embeddings(spark, folder), "vec_id", "component"
    )
    assert list(zip(actual.vec_id, actual.component)) == [
        (vec_id, component) for vec_id in ids for component in (1, 2, 3, 4)
    ]
    scores = actual.whitened.to_numpy().reshape(-1, 4)
    np.testing.assert_allclose(
        scores, expected * np.sign((scores * expected).sum(axis=0)), atol=1e-10
    )
    np.testing.assert_allclose(
        actual.explained[:4], variances[:-5:-1] / variances.sum(), rtol=1e-12
    )
    assert (
        actual.deviation[::4].tolist()
        == np.square(len(distinct_vectors) * quantized - distinct_vectors.sum(axis=0))
        .sum(axis=1)
        .tolist()
    )
    assert (
        set(actual.n) == {len(distinct_vectors)} and actual.identity_error.max() < 1e-12
    )


@pytest.mark.parametrize("name", ["balanced_shards", "shared_openings"])
def test_query_matches_reference_sql(spark, folder, name):
    connection = duckdb.connect()
    for view in ("documents", "conversations"):
        connection.execute(f"CREATE VIEW {view} AS FROM '{table_path(folder, view)}'")
    expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_table(
        getattr(queries, name)(spark, folder).select(expected.column_names).toArrow(),
        expected,
    )
