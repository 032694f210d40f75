"""Tests comparing polar iteration and spectral splitting with NumPy's solvers, and whitening with a dense reference fit."""

import numpy as np
import pyarrow as pa
import pytest

from ticketloom.llm import whitening
from ticketloom.llm.qdwh import eigenpairs, invariant_subspaces, polar_factor
from ticketloom.llm.whitening import (
    fit_whitening,
    identity_error,
    vector_moments,
    whiten,
)

SPECTRA = {
    "spread": np.linspace(-3, 9, 64),
    "graded": 10.0 ** -np.arange(24),
    "ties": np.repeat([5.0, 2.0, 0.0], [7, 20, 5]),
    "close": 1 + 1e-13 * np.arange(16),
    "one large": np.append(1e9, np.ones(40)),
    "huge": np.arange(1.0, 9) * 1e200,
    "tiny": np.arange(1.0, 9) * 1e-200,
    "pair": np.array([2.0, 1.0]),
    "single": np.array([4.0]),
    "zero": np.zeros(5),
}


def make_matrix_with_spectrum(eigenvalues, seed=0):
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal(
            (len(eigenvalues), len(eigenvalues))
        )
    )
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


def create_embeddings_df(spark, vectors, partitions=3):
    table = pa.table({"vec_id": pa.array(range(len(vectors)), pa.int64())})
    table = table.append_column("embedding", pa.array(vectors, pa.list_(pa.float64())))
    conflicting_columns = [
        f"'clash' as {name}"
        for name in ("key", "vector", "whitened", "length", "count")
    ]
    return (
        spark.createDataFrame(table)
        .repartition(partitions, "vec_id")
        .selectExpr("*", *conflicting_columns)
    )


def collect_whitened_vectors(df, model):
    return [row.whitened for row in whiten(df, model).orderBy("vec_id").collect()]


def test_polar_factor_matches_svd():
    matrix = np.random.default_rng(1).standard_normal((40, 40))
    left, _, right = np.linalg.svd(matrix)
    assert np.abs(polar_factor(matrix) - left @ right).max() < 1e-12


def test_spectral_split_handles_median_equal_to_eigenvalue():
    matrix = np.array([[2.0, 1, 0], [1, 2, 1], [0, 1, 2]])
    upper, lower = invariant_subspaces(matrix, 1e-14)
    assert (
        np.linalg.eigvalsh(upper.T @ matrix @ upper).min()
        > np.linalg.eigvalsh(lower.T @ matrix @ lower).max()
    )


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("wanted", [None, 3])
def test_eigenpairs_are_accurate_to_double_precision(name, wanted):
    for seed in range(5):
        matrix = make_matrix_with_spectrum(SPECTRA[name], seed)
        scale = np.abs(SPECTRA[name]).max()
        eigenvalues, eigenvectors = eigenpairs(matrix, wanted)
        assert (
            np.abs(eigenvalues - np.sort(SPECTRA[name])[::-1][:wanted]).max()
            <= 1e-13 * scale
        )
        assert (
            np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
            <= 1e-13 * scale
        )
        assert (
            np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max()
            < 1e-13
        )


def test_whitening_matches_dense_reference_with_large_offset(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(
        rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12)) * 50
    )
    vectors[200:] = vectors[0]
    df = create_embeddings_df(spark, (vectors + 1e12).tolist())
    model = fit_whitening(df, 5)
    variances, components = np.linalg.eigh(np.cov(vectors.T, bias=True))
    expected = ((vectors - vectors.mean(axis=0)) @ components / np.sqrt(variances))[
        :, ::-1
    ][:, :5]
    actual = np.array(collect_whitened_vectors(df, model))
    assert np.abs(actual - expected * np.sign(actual[0] * expected[0])).max() < 1e-11
    assert model.explained == pytest.approx(
        variances[::-1][:5] / variances.sum(), rel=1e-12
    )
    assert identity_error(whiten(df, model), model) < 1e-13


def test_tree_aggregation_computes_global_moments(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MERGED_AT_ONCE", 3)
    vectors = np.random.default_rng(3).integers(-99, 99, (30, 4)).astype(float)
    moments = vector_moments(
        create_embeddings_df(spark, vectors.tolist(), partitions=14), "embedding", 4
    )
    assert (moments.count, (moments.sums + 30 * moments.origin).tolist()) == (
        30,
        vectors.sum(axis=0).tolist(),
    )
    assert moments.covariance == pytest.approx(np.cov(vectors.T, bias=True), rel=1e-12)


def test_invalid_vectors_are_excluded_from_fit_and_map_to_null(spark):
    valid = [[1.0, 0.0], [-1.0, 0.0], [0.0, 3.0], [0.0, -3.0]]
    invalid = [
        None,
        [],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0],
        [0.5] * 100_000,
    ]
    df = create_embeddings_df(spark, valid + invalid)
    actual = collect_whitened_vectors(df, fit_whitening(df))
    sqrt2 = np.sqrt(2)
    assert np.array(actual[:4]) == pytest.approx(
        np.array([[0, sqrt2], [0, -sqrt2], [sqrt2, 0], [-sqrt2, 0]])
    )
    assert actual[4:] == [None] * len(invalid)


def test_whitening_handles_equal_variances(spark):
    df = create_embeddings_df(spark, np.vstack([np.eye(6), -np.eye(6)]).tolist())
    model = fit_whitening(df)
    assert (
        model.explained == pytest.approx([1 / 6] * 6)
        and identity_error(whiten(df, model), model) < 1e-14
    )


def test_zero_variance_components_map_to_zero(spark):
    df = create_embeddings_df(spark, [[1.0, 2.0, 3.0], [3.0, 6.0, 9.0]])
    assert np.array(collect_whitened_vectors(df, fit_whitening(df))) == pytest.approx(
        np.array([[-1, 0, 0], [1, 0, 0]])
    )
    duplicates_df = create_embeddings_df(spark, [[7.0, 7.0]] * 3)
    model = fit_whitening(duplicates_df, 32)
    assert collect_whitened_vectors(duplicates_df, model) == [
        [0.0, 0.0]
    ] * 3 and model.explained.tolist() == [0, 0]


@pytest.mark.parametrize("vectors", [[], [None, []]])
def test_handles_input_without_valid_vectors(spark, vectors):
    df = create_embeddings_df(spark, vectors)
    model = fit_whitening(df)
    assert (
        collect_whitened_vectors(df, model) == [None] * len(vectors)
        and identity_error(whiten(df, model), model) == 0
    )
