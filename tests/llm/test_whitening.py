"""Test rank-one updates and whitening against NumPy's dense eigendecomposition."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from airledger.llm import queries, whitening
from airledger.llm.spectra import Spectrum, rank_one_update
from tests.llm.texts import table
from tests.made_up import collect_tuples

pytestmark = pytest.mark.filterwarnings("error::RuntimeWarning")

MATRIX_ENTRIES = st.sampled_from([0, 1, -1, 3, 1e-7, 1e6])


def embeddings(spark, vectors):
    return table(spark, enumerate(vectors), "vec_id long, embedding array<double>")


def assert_eigendecomposition(eigenvalues, eigenvectors, matrix):
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() < 1e-12
    assert (
        np.abs(eigenvectors * eigenvalues @ eigenvectors.T - matrix).max()
        <= 1e-12 * np.abs(matrix).max()
    )
    assert (np.diff(eigenvalues) >= 0).all()


def reference_whitening(points, n_components):
    centred = (points - points[0]) - (points - points[0]).mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(points))
    variances = eigenvalues[::-1][:n_components]
    components = eigenvectors[:, ::-1][:, :n_components]
    components = components * np.sign(
        components[np.abs(components).argmax(axis=0), range(n_components)]
    )
    return centred @ components / np.sqrt(variances), variances / eigenvalues.sum()


@settings(deadline=None, max_examples=300)
@given(
    arrays(
        float, array_shapes(min_dims=2, max_dims=2, max_side=9), elements=MATRIX_ENTRIES
    )
)
def test_rank_one_update_handles_zeros_ties_and_mixed_magnitudes(rows):
    eigenvalues = np.zeros(rows.shape[1])
    eigenvectors = np.eye(rows.shape[1])
    for row in rows:
        eigenvalues, eigenvectors = rank_one_update(eigenvalues, eigenvectors, row)
    assert_eigendecomposition(eigenvalues, eigenvectors, rows.T @ rows)


@pytest.mark.parametrize("gap", [0, 1e-15, 1e-13, 1e-8, 1])
def test_eigenvectors_of_close_eigenvalues_stay_orthogonal(gap):
    rng = np.random.default_rng(0)
    eigenvalues = 1 + gap * np.arange(50)
    direction = rng.normal(size=50) * 10.0 ** rng.integers(-14, 1, 50)
    updated = rank_one_update(eigenvalues * 1.0, np.eye(50), direction)
    assert_eigendecomposition(
        *updated, np.diag(eigenvalues) + np.outer(direction, direction)
    )


def test_merging_spectra_with_different_means_matches_full_dataset():
    rng = np.random.default_rng(1)
    batches = [
        rng.normal(mean, 1, (count, 12))
        for mean, count in [(0, 1), (5, 3), (-9, 200), (2, 12)]
    ]
    left, right = (
        Spectrum.empty(12).with_rows(batches[i]).with_rows(batches[i + 1])
        for i in (0, 2)
    )
    merged = left.merged(Spectrum.from_bytes(right.count, 12, right.to_bytes()))
    all_points = np.concatenate(batches)
    assert merged.count == 216 and np.allclose(merged.mean, all_points.mean(axis=0))
    assert_eigendecomposition(
        merged.values, merged.vectors, np.cov(all_points.T, bias=True) * 216
    )


def test_whitening_handles_many_partitions_large_offset_and_duplicates(spark):
    rng = np.random.default_rng(2)
    points = np.round(rng.normal(size=(600, 24)) @ rng.normal(size=(24, 24)) * 9) + 1e12
    points[:200] = points[0]
    df = embeddings(spark, points.tolist()).repartition(20, "vec_id")
    model = whitening.fit(df, components=6, block_bytes=1)
    whitened_df, (expected, explained_ratio) = whitening.whiten(
        df, model
    ), reference_whitening(points, 6)
    assert (
        np.abs(
            np.array([vector for _, vector in collect_tuples(whitened_df)]) - expected
        ).max()
        < 1e-6
    )
    assert (
        np.allclose(model.explained, explained_ratio, rtol=1e-9)
        and whitening.identity_error(whitened_df, model) < 1e-12
    )
    assert whitening.identity_error(whitened_df.filter("vec_id >= 200"), model) > 0.1


def test_ignores_invalid_vectors_and_drops_zero_variance_components(spark):
    valid = [[0.0, 7.0, 0.0], [4.0, 7.0, 0.0], [0.0, 7.0, 2.0], [4.0, 7.0, 2.0]]
    invalid = [
        None,
        [],
        [1.0] * 100_000,
        [1.0, None, 2.0],
        [float("nan"), 0.0, 0.0],
        [float("inf")] * 3,
        [1e200] * 3,
    ]
    df = embeddings(spark, valid + invalid).withColumnRenamed("row", "whitened")
    model = whitening.fit(df)
    assert (
        model.count == 4
        and np.allclose(model.variances, [4, 1])
        and np.allclose(model.explained, [0.8, 0.2])
    )
    actual = [
        vector
        for _, vector in collect_tuples(
            whitening.whiten(df, model, keep=["vec_id", "whitened"])
        )
    ]
    assert np.allclose(actual[:4], [[-1, -1], [1, -1], [-1, 1], [1, 1]]) and actual[
        4:
    ] == [None] * len(invalid)


def test_whitening_handles_equal_variances(spark):
    df = embeddings(spark, np.vstack([np.eye(5), -np.eye(5)]).tolist())
    model = whitening.fit(df)
    assert np.allclose(model.explained, [0.2] * 5)
    assert whitening.identity_error(whitening.whiten(df, model), model) < 1e-12


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]], [[0.1, 1e6 + 0.7]] * 30])
def test_zero_variance_input_yields_empty_vectors(spark, vectors):
    df = embeddings(spark, vectors)
    model = whitening.fit(df)
    whitened_df = whitening.whiten(df, model)
    assert collect_tuples(whitened_df) == [
        (vec_id, vector and []) for vec_id, vector in enumerate(vectors)
    ]
    assert whitening.identity_error(whitened_df, model) == 0


def test_whitening_matches_reference_on_sample_data(spark, data_root):
    sample = pq.read_table(data_root / "sf0.01" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    actual = [
        vector
        for _, vector in collect_tuples(
            queries.whitened_embeddings(spark, str(data_root / "sf0.01"))
        )
    ]
    assert (
        np.abs(
            actual
            - reference_whitening(np.array(sample["embedding"].to_pylist()), 32)[0]
        ).max()
        < 1e-9
    )


def test_incremental_fit_from_saved_model_matches_full_fit(spark, tmp_path):
    rng = np.random.default_rng(3)
    # The batches differ in mean and variance, so each one rotates the principal components.
    batches = [
        rng.normal(1e6 + 3 * n, rng.uniform(1, 9, 14), (size, 14))
        for n, size in enumerate([0, 90, 0, 1, 40])
    ]
    model = None
    for batch_id, batch in enumerate(batches):
        batch_table = pa.table(
            {"embedding": pa.array([*batch.tolist(), None], pa.list_(pa.float64()))}
        )
        fitted = whitening.fit(
            spark.createDataFrame(batch_table), components=3, earlier=model
        )
        fitted.save(spark, str(tmp_path / str(batch_id)))
        model = whitening.Whitening.load(spark, str(tmp_path / str(batch_id)))
        assert (
            np.array_equal(model.components, fitted.components)
            and model.count == fitted.count
        )

    all_points = np.concatenate(batches) - 1e6
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(all_points.T, bias=True))
    assert (
        model.count == len(all_points)
        and np.abs(model.origin - 1e6 + model.offset - all_points.mean(axis=0)).max()
        < 1e-8
    )
    assert np.allclose(model.variances, eigenvalues[:-4:-1], rtol=1e-9) and np.isclose(
        model.total, eigenvalues.sum(), rtol=1e-9
    )
    assert (
        np.abs(np.abs(model.components.T @ eigenvectors[:, :-4:-1]) - np.eye(3)).max()
        < 1e-8
    )
