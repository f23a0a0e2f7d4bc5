from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from forgelens.llm import whitening
from forgelens.llm.chebyshev import leading_eigenpairs
from forgelens.llm.queries import whitened_embeddings
from forgelens.llm.whitening import fit_whitening, whiten
from tests.llm.corpus import collect_by_id, write_data_folder
from tests.support import frame

SPECTRA = {
    "nearly_flat": np.linspace(1.02, 1, 200),
    "power_law": 1 / np.arange(1, 301) ** 2,
    "two_rogue_directions": np.append([1e7, 1e5], np.linspace(1.2, 1, 126)),
    "rank_three": np.append([3, 2, 1], np.zeros(97)),
    "tied_across_the_cut": np.append(np.full(30, 2.0), np.linspace(1, 0.5, 70)),
    "sphere": np.ones(64),
    "zero": np.zeros(64),
}
INVALID_VECTORS = [None, [], [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]


def make_matrix_with_spectrum(spectrum):
    basis = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum),) * 2)
    )[0]
    return basis * spectrum @ basis.T


def vectors(spark, rows):
    return frame(
        spark, "vec_id long, embedding array<double>", enumerate(rows)
    ).repartition(5)


@pytest.mark.parametrize("name", SPECTRA)
def test_finds_leading_eigenpairs_using_thin_matrix_products(name):
    spectrum, block_widths = SPECTRA[name], []
    matrix = make_matrix_with_spectrum(spectrum)

    def matmul(block):
        block_widths.append(block.shape[1])
        return matrix @ block

    pairs = leading_eigenpairs(matmul, len(spectrum), 16)
    assert pairs.values == pytest.approx(spectrum[:16], abs=1e-12 * spectrum[0])
    assert (
        np.abs(matrix @ pairs.vectors - pairs.vectors * pairs.values).max()
        <= 1e-12 * spectrum[0]
    )
    assert pairs.vectors.T @ pairs.vectors == pytest.approx(np.eye(16), abs=1e-12)
    # Without the Chebyshev filter, the nearly flat spectrum would need over 10,000 matrix products.
    assert pairs.products == len(block_widths) < 80 and max(block_widths) < len(
        spectrum
    )


def test_raises_when_eigensolver_does_not_converge():
    with pytest.raises(ArithmeticError, match="residual"):
        leading_eigenpairs(
            make_matrix_with_spectrum(SPECTRA["nearly_flat"]).__matmul__,
            200,
            16,
            max_products=5,
        )


def test_query_matches_full_eigendecomposition_of_distinct_vectors(spark, tmp_path):
    embeddings = np.random.default_rng(0).normal(0, 0.12, (300, 48)).astype(np.float32)
    embeddings = np.vstack([embeddings, embeddings[:1].repeat(150, axis=0)])
    rows = enumerate([*embeddings.tolist(), *INVALID_VECTORS])
    result_df = whitened_embeddings(spark, write_data_folder(tmp_path, embeddings=rows))
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,"
        "explained:double,identity_error:double>"
    )
    table = result_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(450, 16) for name in result_df.columns
    }

    quantized = np.floor(64 * embeddings.astype(float)).astype(int) + 1_000_000
    scaled_deviations = 300 * quantized - quantized[:300].sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.cov(scaled_deviations[:300].T / 300, bias=True)
    )
    expected = (
        scaled_deviations
        / 300
        @ eigenvectors[:, :-17:-1]
        / np.sqrt(eigenvalues[:-17:-1])
    )
    signs = np.sign(expected[0] * actual["whitened"][0])
    assert actual["whitened"] == pytest.approx(expected * signs, abs=1e-9)
    assert actual["explained"][7] == pytest.approx(
        eigenvalues[:-17:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert (
        actual["deviation"].T == np.square(scaled_deviations).sum(axis=1)
    ).all() and (actual["n"] == 300).all()
    assert (actual["component"] == np.arange(1, 17)).all()
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and actual["identity_error"].max() < 1e-12
    )


def test_tree_aggregates_partial_sums_from_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(whitening, "_TASK_BYTES", 1000)
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    embeddings = (
        np.random.default_rng(0).standard_normal((100, 6)) * np.arange(1, 7) + 1e4
    )
    model = fit_whitening(vectors(spark, embeddings.tolist()), components=3)
    expected = np.linalg.eigvalsh(np.cov(embeddings.T, bias=True))[::-1]
    assert model.variances == pytest.approx(expected[:3], rel=1e-10)


def test_skips_invalid_vectors_and_zero_variance_components(spark):
    rows = [
        [1.0, 5.0],
        [3.0, 5.0],
        [1.0, 5.0],
        [3.0, 5.0],
        [1.0, 2.0, 3.0],
        *INVALID_VECTORS,
    ]
    input_df = vectors(spark, rows).withColumns(
        {name: lit("own") for name in ("whitened", "vector")}
    )
    result_df = whiten(input_df, fit_whitening(input_df))
    assert result_df.columns == input_df.columns
    expected = dict.fromkeys(range(len(rows))) | {0: [-1], 1: [1], 2: [-1], 3: [1]}
    assert collect_by_id(result_df, "whitened", "vec_id") == {
        k: pytest.approx(v) for k, v in expected.items()
    }


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS, [[0.1, 0.7]] * 3])
def test_input_without_variance_yields_empty_result(spark, tmp_path, rows):
    assert not len(fit_whitening(vectors(spark, rows)).variances)
    assert whitened_embeddings(
        spark, write_data_folder(tmp_path, embeddings=enumerate(rows))
    ).isEmpty()
