from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyloom.sources.tables import table_path


class Sample(NamedTuple):
    """The valid rows of a table, sorted by ID."""

    ids: np.ndarray
    points: np.ndarray
    labels: np.ndarray


@pytest.fixture(scope="session")
def load(folder):
    feature_specs = {
        "specimens": ("features", 4),
        "dwellings": ("features", 13),
        "images": ("pixels", 120),
        "points": ("", 2),
    }

    def read_sample(name, label=None):
        vector_col, n_features = feature_specs[name]
        valid_rows = []
        for row in pq.read_table(table_path(folder, name)).to_pylist():
            values = row[vector_col] if vector_col else [row["x"], row["y"]]
            target = row[label] if label else 0
            if (
                values
                and len(values) == n_features
                and np.isfinite(np.array([*values, target], float)).all()
            ):
                valid_rows.append((row[f"{name[:-1]}_id"], values, target))
        return Sample(*map(np.array, zip(*sorted(valid_rows))))

    return read_sample
