import numpy as np
import pytest

from tests.llm.corpus import make_embeddings_df, with_conflicting_columns
from tests.support import rows, read_input_rows
from touchline.llm import jobs
from touchline.llm.whitening import fit_whitening, identity_error, whiten

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, float("nan"), 2.0],
    [float("inf"), 0.0, 0.0],
    [5.0] * 3000,
]


def test_job_matches_eigendecomposition_of_exact_covariance(spark, sample):
    valid_rows = [
        row
        for row in read_input_rows(sample, "embeddings")
        if row["embedding"] and None not in row["embedding"]
    ]
    valid_rows.sort(key=lambda row: row["vec_id"])
    x = (
        np.floor(64 * np.array([row["embedding"] for row in valid_rows])).astype(
            np.int64
        )
        + 1_000_000
    )
    n = len(x)
    scaled_deviations = len(x) * x - x.sum(axis=0)
    variances, eigenvectors = (
        array[..., ::-1]
        for array in np.linalg.eigh(scaled_deviations.T @ scaled_deviations / n**3)
    )
    expected = scaled_deviations / n @ eigenvectors[:, :32] / np.sqrt(variances[:32])

    sort_keys = [("vec_id", "ascending"), ("component", "ascending")]
    table = jobs.whitened_embeddings(spark, sample).toArrow().sort_by(sort_keys)
    actual = {
        name: table[name].to_numpy().reshape(n, 32) for name in table.column_names
    }
    assert (actual["vec_id"].T == [row["vec_id"] for row in valid_rows]).all() and (
        actual["n"] == n
    ).all()
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["deviation"].T == (scaled_deviations**2).sum(axis=1)
    ).all()
    assert np.allclose(
        actual["whitened"] * np.sign((actual["whitened"] * expected).sum(axis=0)),
        expected,
        atol=1e-8,
    )
    assert np.allclose(
        actual["explained"], variances[:32] / variances.sum(), rtol=1e-10
    )
    assert (
        np.ptp(actual["identity_error"]) == 0 and actual["identity_error"].max() < 1e-12
    )


def test_whitens_data_with_ill_conditioned_covariance(spark):
    rng = np.random.default_rng(1)
    rotation = np.linalg.qr(rng.normal(size=(8, 8)))[0]
    scales = np.logspace(0, -11, 8)
    x = rng.normal(size=(600, 8)) * scales @ rotation
    embeddings_df = make_embeddings_df(spark, enumerate(x), "double").repartition(3)
    model = fit_whitening(embeddings_df)
    expected_variances = np.linalg.svd(x - x.mean(axis=0), compute_uv=False) ** 2 / len(
        x
    )
    assert model.passes > 2 and model.variances == pytest.approx(
        expected_variances, rel=1e-4, abs=0
    )
    assert np.linalg.eigvalsh(np.cov(x.T, bias=True))[0] != pytest.approx(
        expected_variances[-1], rel=0.5, abs=0
    )
    whitened = np.array(whiten(embeddings_df, model).toArrow()["whitened"].to_pylist())
    error = np.abs(np.cov(whitened.T, bias=True) - np.eye(8)).max()
    assert error < 1e-4 and identity_error(embeddings_df, model) == pytest.approx(
        error, abs=1e-6
    )


def test_handles_invalid_vectors_duplicates_tied_variances_and_constant_dimension(
    spark,
):
    valid_vectors = [[1, 0, 0.1], [-1, 0, 0.1], [0, 1, 0.1], [0, -1, 0.1]] * 2
    input_rows = [
        *enumerate(INVALID_VECTORS),
        *((None, v, None) for v in valid_vectors),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, input_rows, "double")
    )
    model = fit_whitening(embeddings_df)
    assert model.count == 8 and model.variances == pytest.approx([0.5, 0.5])
    result_df = whiten(embeddings_df, model)
    assert sorted(result_df.columns) == sorted(embeddings_df.columns)
    for vec_id, whitened in rows(result_df.select("vec_id", "whitened")):
        assert (
            whitened is None
            if vec_id is not None
            else np.linalg.norm(whitened) == pytest.approx(2**0.5)
        )


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0], [1.0, 2.0], [3e38, 0.0]]])
def test_zero_variance_returns_no_components(spark, tmp_path, vectors):
    make_embeddings_df(spark, enumerate(vectors)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert rows(jobs.whitened_embeddings(spark, str(tmp_path))) == []
