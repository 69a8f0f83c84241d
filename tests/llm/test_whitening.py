import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyloom.llm.spectrum import TridiagonalMatrix, leading_eigenpairs
from tallyloom.llm.whitening import WhiteningModel, fit_whitening, quantize
from tests.llm.samples import with_conflicting_columns
from tests.support import collect_sorted_rows, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"

SPECTRA = {
    "spread": np.linspace(40, 1, 40),
    "graded": 10.0 ** -np.arange(9),
    "repeated": [5, 5, 5, 2, 2, 1],
    "all equal": [3] * 12,
    "nearly equal": [1 + 2e-13, 1 + 1e-13, 1, 1 - 1e-8, 0.5],
    "singular": [4, 1, 0, 0, 0],
    "single": [7],
}


@pytest.mark.parametrize("turned", [True, False])
@pytest.mark.parametrize("spectrum", SPECTRA.values(), ids=SPECTRA)
def test_spectrum_slicing_finds_all_eigenpairs_in_order(spectrum, turned):
    spectrum = np.array(spectrum, float)
    for seed in range(10):
        rng = np.random.default_rng(seed)
        dim = len(spectrum)
        basis = (
            np.linalg.qr(rng.normal(size=(dim, dim))).Q
            if turned
            else rng.permutation(np.eye(dim))
        )
        matrix = basis * spectrum @ basis.T
        eigenvalues, eigenvectors = leading_eigenpairs(matrix, 99)
        np.testing.assert_allclose(
            eigenvalues, spectrum[spectrum > 0], rtol=0, atol=1e-14 * spectrum.sum()
        )
        np.testing.assert_allclose(
            eigenvectors @ matrix,
            eigenvalues[:, None] * eigenvectors,
            rtol=0,
            atol=1e-13 * spectrum.sum(),
        )
        np.testing.assert_allclose(
            eigenvectors @ eigenvectors.T, np.eye(len(eigenvalues)), rtol=0, atol=1e-13
        )


def test_inertia_counts_eigenvalues_above_shift():
    matrix = np.cov(np.random.default_rng(0).normal(size=(20, 50))) / 30
    tridiagonal, _ = TridiagonalMatrix.reduce(matrix)
    for shift in [*np.linspace(-0.01, 0.1, 50), *tridiagonal.diagonal]:
        assert (
            tridiagonal.count_above(shift) == (np.linalg.eigvalsh(matrix) > shift).sum()
        )


def test_fit_ignores_duplicate_and_invalid_vectors(spark, tmp_path):
    rng = np.random.default_rng(0)
    points = np.floor(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50) + 10**11
    invalid_vectors = [
        None,
        [],
        [1.0] * 5,
        *(
            [1.0] * 5 + [invalid_value]
            for invalid_value in (None, np.nan, np.inf, -np.inf)
        ),
    ]
    rows = [
        *enumerate(points.tolist()),
        *[(0, points[0].tolist())] * 150,
        *((None, vector) for vector in invalid_vectors),
    ]
    vectors_df = quantize(
        with_conflicting_columns(
            table(spark, rows, VECTORS_SCHEMA), "vector", "whitened"
        ),
        steps=1,
    )
    fit_whitening(vectors_df, 3).save(spark, f"{tmp_path}/whitening.json")
    model = WhiteningModel.load(spark, f"{tmp_path}/whitening.json")

    centered = points - 10**11 - (points - 10**11).mean(axis=0)
    left_vectors, singular_values, _ = np.linalg.svd(centered, full_matrices=False)
    np.testing.assert_allclose(
        model.explained,
        singular_values[:3] ** 2 / (singular_values @ singular_values),
        rtol=1e-12,
    )
    assert (model.n_vectors, model.identity_error < 1e-12) == (300, True)
    actual = collect_sorted_rows(
        model.transform(vectors_df),
        "vec_id",
        "whitened",
        model.deviation(col("embedding")),
        "vector",
    )
    assert len(actual) == 450 and actual[:150] == [actual[150]] * 150
    scores = np.array([row[1] for row in actual[150:]])
    np.testing.assert_allclose(
        scores * np.sign(scores[0] * left_vectors[0, :3]),
        left_vectors[:, :3] * np.sqrt(300),
        atol=1e-10,
    )
    quantized = points.astype(int)
    assert [row[2] for row in actual[150:]] == np.square(
        300 * quantized - quantized.sum(axis=0)
    ).sum(axis=1).tolist()


def test_drops_zero_variance_components(spark):
    collinear_df = table(
        spark, [(step, [step, 2.0 * step, 7.0]) for step in range(5)], VECTORS_SCHEMA
    )
    assert fit_whitening(collinear_df, 3).explained == pytest.approx([1])
    single_row_df = collinear_df.filter("vec_id = 1")
    assert collect_sorted_rows(
        fit_whitening(single_row_df, 3).transform(single_row_df), "vec_id", "whitened"
    ) == [(1, [])]
    assert (
        fit_whitening(collinear_df.filter("false"), 3).transform(collinear_df).collect()
        == []
    )


def test_deviation_is_null_on_int64_overflow(spark):
    vectors_df = quantize(
        table(
            spark, [(1, [1e30, 0.0]), (2, [1e30, 1.0]), (3, [0.0, 0.0])], VECTORS_SCHEMA
        ),
        256,
    )
    model = fit_whitening(vectors_df, 2)
    assert model.sums == [2 * (2**63 - 1), 256]
    assert (
        collect_sorted_rows(vectors_df, model.deviation(col("embedding")))
        == [(None,)] * 3
    )
