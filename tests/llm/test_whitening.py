import math
from fractions import Fraction
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airlens.llm import whitening
from airlens.llm.jacobi_davidson import compute_leading_eigenpairs, minres
from airlens.llm.queries import whitened_embeddings
from airlens.llm.whitening import prepare_training_vectors, fit_whitening, whiten
from airlens.session import checkpoint
from tests.llm.support import with_clashing_columns
from tests.support import records

SPECTRA = {
    "clustered": 1 + np.linspace(0.3, 0, 400),
    "tied": [5, 5, 5, 2, 2, 1] + [0.5] * 194,
    "graded": [1e16, 1e11, 1e6, 30, 29] + [1] * 95,
    "two dimensions": [3, 1],
    "rank three": [9, 4, 1] + [0] * 97,
    "zero": [0] * 40,
}


def embeddings(vectors: list) -> pa.Table:
    ids = pa.array(range(len(vectors)), pa.int64())
    return pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )


def reference_whitening(table: pa.Table) -> dict:
    """Compute whitened embeddings from a dense eigendecomposition of the exact covariance matrix."""
    quantised = {
        row["vec_id"]: [math.floor(256 * entry) for entry in row["embedding"]]
        for row in table.to_pylist()
        if row["embedding"] is not None
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    }
    distinct_vectors = np.array(sorted(set(map(tuple, quantised.values()))), object)
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    centred = ((n * distinct_vectors - sums) / Fraction(n)).astype(float)
    eigenvalues, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / n)
    )
    rows = {}
    for vec_id, vector in quantised.items():
        scaled_deviation = n * np.array(vector, object) - sums
        for i in np.flatnonzero(eigenvalues[:4] > 1e-9 * eigenvalues[0]):
            whitened = (
                scaled_deviation.astype(float)
                / n
                @ eigenvectors[:, i]
                / math.sqrt(eigenvalues[i])
            )
            rows[vec_id, i + 1] = (
                n,
                (scaled_deviation**2).sum(),
                whitened,
                eigenvalues[i] / eigenvalues.sum(),
            )
    return rows


def assert_whitening_matches_reference(spark, data_dir: str) -> None:
    expected = reference_whitening(pq.read_table(f"{data_dir}/embeddings.parquet"))
    actual = {
        (row["vec_id"], row["component"]): row
        for row in records(whitened_embeddings(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    for component in {component for _, component in actual}:
        pairs = [
            (row, expected[key]) for key, row in actual.items() if key[1] == component
        ]
        sign = np.sign(
            sum(row["whitened"] * whitened for row, (_, _, whitened, _) in pairs)
        )
        for row, (n, deviation, whitened, explained) in pairs:
            assert (row["n"], row["deviation"]) == (n, deviation)
            assert row["whitened"] == pytest.approx(sign * whitened, abs=1e-10)
            assert (
                row["explained"] == pytest.approx(explained, rel=1e-12)
                and row["identity_error"] < 1e-12
            )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_converge_to_double_precision(name):
    spectrum = np.array(SPECTRA[name], float)
    basis = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum),) * 2)
    )[0]
    factor = np.sqrt(spectrum)[:, None] * basis.T
    eigenvalues, eigenvectors, residuals = compute_leading_eigenpairs(
        lambda block: factor.T @ (factor @ block), len(spectrum), 4
    )
    assert eigenvalues == pytest.approx(
        spectrum[spectrum > 0][:4], rel=1e-7 if name == "graded" else 1e-13
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-13
    )
    true_residuals = np.linalg.norm(
        factor.T @ (factor @ eigenvectors) - eigenvectors * eigenvalues, axis=0
    )
    assert (np.maximum(true_residuals, residuals) <= 2e-13 * spectrum[0]).all()


def test_minres_solves_indefinite_system_per_column():
    rng = np.random.default_rng(2)
    matrix, shifts = rng.standard_normal((12, 12)), np.array([0.3, -1.0, 2.0])
    matrix += matrix.T
    rhs = rng.standard_normal((12, 3)) * [1, 1, 0]
    solution = minres(lambda block: matrix @ block - block * shifts, rhs, 1e-13, 100)
    assert matrix @ solution - solution * shifts == pytest.approx(rhs, abs=1e-10)


def test_query_matches_dense_eigendecomposition(spark, corpus_dir):
    assert_whitening_matches_reference(spark, corpus_dir)


def test_drops_invalid_rows_and_fits_on_distinct_vectors_with_large_mean(
    spark, tmp_path
):
    valid = (
        np.random.default_rng(3).standard_normal((30, 3)) * [1, 2, 0] + 30_000
    ).tolist()
    invalid = [None, [1, None, 2], [1, math.nan, 2], [-math.inf, 1, 2]]
    pq.write_table(
        embeddings([*valid, *invalid, *[valid[0]] * 20]),
        tmp_path / "embeddings.parquet",
    )
    assert_whitening_matches_reference(spark, str(tmp_path))


@pytest.mark.parametrize("vectors", [[], [None], [[], []], [[0.0, 1.0], [-0.0, 1.0]]])
def test_zero_variance_input_returns_no_components(spark, tmp_path, vectors):
    pq.write_table(embeddings(vectors), tmp_path / "embeddings.parquet")
    assert not records(whitened_embeddings(spark, str(tmp_path)))


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    pq.write_table(embeddings([[1e30], [-1e30]]), tmp_path / "embeddings.parquet")
    rows = records(whitened_embeddings(spark, str(tmp_path)), "vec_id")
    assert [(row["deviation"], round(row["whitened"], 9)) for row in rows] == [
        (None, 1),
        (None, -1),
    ]


def test_pads_short_vectors_and_preserves_other_columns(spark):
    df = spark.createDataFrame(
        embeddings([[1], [1, 0], [-1, 0], [0, 1], [0, -1], [], None, [math.nan]])
    )
    df = with_clashing_columns(df, "vector", "usable", "whitened")
    model = fit_whitening(prepare_training_vectors(df))
    actual = records(whiten(df, model), "vec_id")
    assert (
        model.count == 5
        and model.explained == pytest.approx([0.5, 0.5])
        and model.identity_error < 1e-14
    )
    assert actual[0]["whitened"] == actual[1]["whitened"] and actual[5][
        "whitened"
    ] == pytest.approx([0, 0])
    assert [row["whitened"] for row in actual[6:]] == [None, None]
    assert all(
        row[name] == name for row in actual for name in ("vector", "usable", "a.b")
    )


def test_tree_aggregation_of_partial_sums_matches_reference(spark):
    vectors = np.random.default_rng(4).standard_normal((50, 5)).astype(np.float32)
    training_df = checkpoint(
        prepare_training_vectors(
            spark.createDataFrame(embeddings(vectors.tolist()))
        ).repartition(7)
    )
    with mock.patch.object(whitening, "COLLECTED_SUMS", 2):
        model = fit_whitening(training_df)
    expected = np.linalg.eigvalsh(np.cov(vectors.astype(float).T, bias=True))[::-1]
    assert model.components.values == pytest.approx(expected[:4], rel=1e-13)
