"""Test helpers for building small DataFrames and comparing results."""

import uuid
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.operators.features import feature_table
from tallyloom.parallel.small import local_table
from tallyloom.sources.tables import LINES_SCHEMA, SCHEMAS, table_path


def table(spark, rows, schema):
    return local_table(spark, rows, SCHEMAS.get(schema, schema))


def lines(spark, *texts):
    """Build a DataFrame of numbered text lines.

    Line numbers have gaps and rows are reversed, since results must not depend on contiguous numbering or row order.
    """
    return table(
        spark,
        [(10 * i, text) for i, text in enumerate(texts, start=1)][::-1],
        LINES_SCHEMA,
    )


def features(spark, points, labels=None, ids=None):
    """Build a feature table of the given points from input that also contains one of each kind of invalid array."""
    points = np.asarray(points, float)
    n_features = points.shape[1]
    ids = np.arange(len(points)) if ids is None else ids
    label_type = (
        "double"
        if labels is not None and np.asarray(labels).dtype.kind == "f"
        else "int"
    )
    rows = list(
        zip(
            ids,
            points.tolist(),
            [0] * len(points) if labels is None else np.asarray(labels).tolist(),
        )
    )
    invalid_arrays = [
        None,
        [],
        [0.0] * (n_features + 1),
        *([value] * n_features for value in (None, np.nan, np.inf, -np.inf)),
    ]
    rows += [(-i, array, 0) for i, array in enumerate(invalid_arrays, start=1)]
    raw_df = table(
        spark, rows, f"key bigint, values array<double>, target {label_type}"
    )
    return feature_table(
        raw_df, "key", "values", n_features, None if labels is None else "target"
    )


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def to_sorted_pandas(df, *sort_columns):
    """Convert to a pandas DataFrame sorted by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_with_job_count(spark, func):
    """Call ``func`` and return its result and the number of Spark jobs it triggered."""
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = func()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return result, len(
        spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id)
    )


@contextmanager
def setting(spark, key, value):
    """Override a Spark session config value for the duration of a ``with`` block."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in [*SCHEMAS, "respondents"]:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(sortable_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    for field, actual_col, expected_col in zip(
        actual.schema, actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    ):
        if pa.types.is_floating(field.type):
            assert pc.is_null(actual_col).equals(pc.is_null(expected_col)), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=field.name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], field.name
