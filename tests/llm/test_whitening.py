from __future__ import annotations

import dataclasses
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from nightcatch.llm import whitening
from nightcatch.llm.queries import whitened_embeddings
from nightcatch.llm.subspace import leading_eigenpairs
from tests.llm.texts import with_conflicting_columns
from tests.support import make_df, values

VECTORS_SCHEMA = "vec_id bigint, vector array<double>"
SPECTRA = {
    "falling": (1 / np.arange(1.0, 301), 30),
    "nearly flat": (np.linspace(66, 60, 64), 40),
    "one dominant": (np.append(1e6, np.linspace(2, 1, 99)), 80),
    "cluster beyond the block": (np.append(np.linspace(5, 4.9999, 63), 0), 200),
    "equal": (np.full(50, 3.0), 1),
    "low rank": (np.append([4, 3, 2], np.zeros(60)), 5),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_converge_within_max_passes(name):
    spectrum, max_passes = SPECTRA[name]
    rotation = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(spectrum), len(spectrum)))
    ).Q
    matrix = rotation * spectrum @ rotation.T
    eigenpairs = leading_eigenpairs(matrix.__matmul__, len(matrix), 8, 1e-13, spare=16)
    assert eigenpairs.values == pytest.approx(
        [value for value in spectrum[:8] if value], rel=1e-9
    )
    assert (
        np.abs(
            matrix @ eigenpairs.vectors - eigenpairs.vectors * eigenpairs.values
        ).max()
        <= 1e-13 * spectrum[0]
    )
    assert eigenpairs.vectors.T @ eigenpairs.vectors == pytest.approx(
        np.eye(len(eigenpairs.values)), abs=1e-12
    )
    assert eigenpairs.passes <= max_passes


@pytest.mark.parametrize("name", ["falling", "nearly flat", "one dominant"])
def test_warm_start_reduces_passes_and_preserves_eigenvector_signs(name):
    spectrum = SPECTRA[name][0]
    rng = np.random.default_rng(1)
    rotation = np.linalg.qr(rng.normal(size=(len(spectrum), len(spectrum)))).Q
    noise = rng.normal(size=rotation.shape) * 1e-6
    matrix = rotation * spectrum @ rotation.T + noise + noise.T
    cold, warm = (
        leading_eigenpairs(matrix.__matmul__, len(matrix), 8, 1e-13, 16, start)
        for start in (None, rotation)
    )
    assert warm.passes < cold.passes and warm.values == pytest.approx(
        cold.values, rel=1e-9
    )
    assert np.diagonal(rotation.T @ warm.vectors) == pytest.approx(np.ones(8), abs=1e-3)


@pytest.mark.parametrize("risen", [0.13, 0.3, 2.0])
def test_stale_warm_start_does_not_converge_to_non_leading_eigenpairs(risen):
    spectrum = 1 / np.arange(1.0, 301)
    spectrum[200] = risen
    eigenpairs = leading_eigenpairs(
        np.diag(spectrum).__matmul__, 300, 8, 1e-13, 16, start=np.eye(300)[:, :8]
    )
    assert eigenpairs.values == pytest.approx(np.sort(spectrum)[:-9:-1], rel=1e-9)


def test_saved_model_round_trips_and_warm_starts_higher_dimensional_refit(
    spark, tmp_path
):
    points = np.random.default_rng(0).normal(size=(60, 5)) * [5, 4, 3, 2, 1]
    low_dim_df, high_dim_df = (
        make_df(spark, VECTORS_SCHEMA, *enumerate(rows.tolist()))
        for rows in (points[:50, :4], points)
    )
    model = whitening.fit(low_dim_df, 2)
    path = str(tmp_path / "model.json")
    model = dataclasses.replace(model, components=-model.components)
    model.save(spark, path)
    loaded = whitening.WhiteningModel.load(spark, path)
    assert values(whitening.whiten(loaded, low_dim_df)) == values(
        whitening.whiten(model, low_dim_df)
    )
    with pytest.raises(FileExistsError):
        model.save(spark, path)

    refit = whitening.fit(high_dim_df, 3, start=loaded)
    assert refit.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(points.T, bias=True))[:-4:-1], rel=1e-12
    )
    assert (np.diagonal(loaded.components.T @ refit.components[:4]) > 0).all()


def test_empty_model_can_be_saved_and_used_as_warm_start(spark, tmp_path):
    whitening.fit(make_df(spark, VECTORS_SCHEMA), 2).save(
        spark, str(tmp_path / "empty.json")
    )
    loaded = whitening.WhiteningModel.load(spark, str(tmp_path / "empty.json"))
    assert (loaded.rows, loaded.components.shape) == (0, (1, 0))
    assert whitening.fit(
        make_df(spark, VECTORS_SCHEMA, (1, [1.0]), (2, [5.0])), 2, start=loaded
    ).variances.tolist() == [4.0]


def test_whitening_matches_full_eigendecomposition_with_large_mean_and_invalid_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "_SUMS_COLLECTED", 1)
    noise = (
        np.round(
            np.random.default_rng(0).normal(size=(400, 30)) * np.linspace(300, 40, 30)
        )
        / 64
    )
    noise = np.vstack([noise, noise[:5]])
    invalid_rows = [(-4, None), (-3, [None]), (-2, [math.nan]), (-1, [1.0, -math.inf])]
    vectors = make_df(
        spark, VECTORS_SCHEMA, *enumerate((noise + 2.0**40).tolist()), *invalid_rows
    ).repartition(3)
    model = whitening.fit(with_conflicting_columns(vectors), 4)
    variances, eigenvectors = np.linalg.eigh(np.cov(noise.T, bias=True))
    expected = ((noise - noise.mean(axis=0)) @ eigenvectors / np.sqrt(variances))[
        :, :-5:-1
    ]
    conflicting_df = with_conflicting_columns(vectors).withColumnRenamed(
        "rank", "whitened"
    )
    actual = values(
        whitening.whiten(model, conflicting_df), "vec_id", "row", "whitened"
    )
    assert actual[:4] == [(vec_id, "extra", None) for vec_id, _ in invalid_rows]
    whitened = np.array([vector for _, _, vector in actual[4:]])
    assert whitened == pytest.approx(
        expected * np.sign(whitened[0] * expected[0]), abs=1e-9
    )
    assert model.explained == pytest.approx(
        variances[:-5:-1] / variances.sum(), rel=1e-12
    )
    assert model.rows == 405 and model.passes > 1 and model.identity_error < 1e-12


def test_drops_zero_variance_components_and_pads_short_vectors(spark):
    model = whitening.fit(
        make_df(spark, VECTORS_SCHEMA, (1, [3.0, 4.0, 0.0]), (2, [])), 16
    )
    assert (model.variances.tolist(), model.explained.tolist()) == (
        [pytest.approx(6.25)],
        [pytest.approx(1)],
    )
    actual = whitening.whiten(
        model, make_df(spark, VECTORS_SCHEMA, (1, [3.0, 4.0]), (2, [0.0] * 4))
    )
    assert values(actual, "vec_id", "whitened") == [(1, [pytest.approx(1)]), (2, None)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_fixed_point_is_exact_within_64_bits_and_raises_on_overflow(
    spark, configure, ansi
):
    def convert_vectors(*vectors):
        df = make_df(spark, VECTORS_SCHEMA, *enumerate(vectors))
        return [
            vector
            for _, vector in values(
                df.withColumn("vector", whitening.to_fixed_point("vector", 64, 10))
            )
        ]

    configure({"spark.sql.ansi.enabled": ansi})
    assert convert_vectors(
        [-0.01, 2.0**56, -(2.0**57)], [], None, [1.0, None], [math.inf]
    ) == [[9, 2**62 + 10, 10 - 2**63], [], None, None, None]
    for out_of_range in (2.0**57, -1e30):
        with pytest.raises(SparkRuntimeException, match="does not fit 64 bits"):
            convert_vectors([0.5, out_of_range])


def test_scaled_deviation_is_exact_or_null_on_overflow(spark):
    vectors = make_df(
        spark,
        "vector array<bigint>",
        ([2**62, 7],),
        ([2**62 + 1_000_000_001],),
        ([2**62, -(2**40)],),
    )
    sums = whitening.exact_sums(
        vectors.where("vector != array(4611686018427387904, -1099511627776)")
    )
    assert sums == [2**63 + 1_000_000_001, 7]
    actual = vectors.select(
        whitening.scaled_deviation("vector", 2, sums).alias("deviation")
    )
    assert values(actual, "deviation") == [None, *[1_000_000_001**2 + 49] * 2]


@pytest.mark.parametrize(
    "embeddings", [[], [[0.5, 0.25], [0.5, 0.251]]], ids=["empty", "one distinct"]
)
def test_zero_variance_embeddings_return_no_rows(spark, tmp_path, embeddings):
    columns = {
        "vec_id": np.arange(len(embeddings)),
        "embedding": pa.array(embeddings, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_whitened_embeddings_match_full_eigendecomposition_of_distinct_vectors(
    spark, sample, tmp_path
):
    sample_embeddings = pq.read_table(f"{sample}/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    valid_embeddings = [*sample_embeddings, *[sample_embeddings[0]] * 200]
    embeddings = pa.array(
        [*valid_embeddings, None, [None] * 64, [math.inf] * 64], pa.list_(pa.float32())
    )
    table = pa.table(
        {
            "vec_id": np.arange(len(embeddings)),
            "embedding": embeddings,
            "vector": embeddings,
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    actual = (
        whitened_embeddings(spark, str(tmp_path))
        .toPandas()
        .sort_values(["vec_id", "component"])
    )

    fixed_point = np.floor(64 * np.array(valid_embeddings)).astype(np.int64) + 1_000_000
    distinct = np.unique(fixed_point, axis=0)
    count, sums = len(distinct), distinct.sum(axis=0)
    variances, eigenvectors = np.linalg.eigh(
        np.cov((distinct - 1_000_000).T, bias=True)
    )
    expected = (
        (count * fixed_point - sums) / count @ eigenvectors / np.sqrt(variances)
    )[:, :-17:-1]
    columns = {
        name: actual[name].to_numpy().reshape(len(valid_embeddings), 16)
        for name in actual
    }
    assert (columns["vec_id"].T == np.arange(len(valid_embeddings))).all() and (
        columns["component"] == np.arange(1, 17)
    ).all()
    assert (columns["n"] == count).all() and (
        columns["deviation"].T == np.square(count * fixed_point - sums).sum(axis=1)
    ).all()
    assert columns["whitened"] == pytest.approx(
        expected * np.sign(columns["whitened"][0] * expected[0]), abs=1e-9
    )
    assert columns["explained"][-1] == pytest.approx(
        variances[:-17:-1] / variances.sum(), rel=1e-12
    )
    assert 0 <= actual.identity_error.min() == actual.identity_error.max() < 1e-12
