"""Whitening against numpy's eigenvectors, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import jobs, whitening

VECTORS = "vec_id long, embedding array<float>, grid string"  # one column more, with a clashing name


@pytest.mark.parametrize("spectrum", [np.linspace(0.1, 9, 40), [900.0, *np.linspace(3.9, 4, 63)], 2.0 ** -np.arange(30), [5.0] * 4 + [1.0] * 60, [2.0] * 12, [1.0] * 20 + [0.0] * 20, [0.0] * 3, [3.0]])
def test_components_are_the_strongest_eigenvectors(spectrum):
    spectrum = np.array(spectrum)
    turned, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum), len(spectrum))))
    matrix = turned * spectrum @ turned.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.strongest_components(matrix, 16)
    expected = np.sort(spectrum[spectrum > 0])[::-1][:16]
    assert values == pytest.approx(expected, rel=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11) and np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    for bound in (0.05, 1.5, 4.0, 10.0):
        assert whitening.eigenvalues_below(matrix, bound) == (spectrum < bound).sum()


def test_embeddings_match_a_plain_computation(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 20)) * rng.uniform(0.1, 2, 20)).astype(np.float32)
    vectors[100:200] = vectors[99]  # many copies count once
    odd = [(900, None), (901, []), (902, [None] + [1.0] * 19), (903, [float("nan")] * 20), (904, [float("inf")] * 20), (905, [1.0, 2.0])]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(i, v, None) for i, v in odd] + [(None, vectors[0].tolist(), None)]
    spark.createDataFrame(rows, VECTORS).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.whitened_embeddings(spark, str(tmp_path)).toPandas()

    grid = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    distinct = np.unique(grid, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 301 * 16 and (found["n"] == n).all() and found["identity_error"].max() < 1e-9
    assert set(found["vec_id"].dropna()) == set(range(300))
    for component, own in found.dropna(subset="vec_id").groupby("component"):
        own = own.sort_values("vec_id")
        expected = (grid - sums / n) @ components[:, -component] / np.sqrt(values[-component])
        sign = np.sign(expected @ own["whitened"])
        assert np.allclose(sign * own["whitened"], expected, atol=1e-9)
        assert np.allclose(own["explained"], values[-component] / values.sum())
        assert own["deviation"].tolist() == ((n * grid - sums) ** 2).sum(axis=1).tolist()


def test_tables_with_nothing_to_whiten(spark, tmp_path):
    for name, rows in {"empty": [], "null": [(1, None, None)], "equal": [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)]}.items():
        spark.createDataFrame(rows, VECTORS).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        found = jobs.whitened_embeddings(spark, f"{tmp_path}/{name}")
        assert found.columns[:3] == ["vec_id", "component", "n"] and found.count() == 0


def test_deviations_beyond_64_bits_are_null(spark):
    rows = spark.createDataFrame([(1, [3e9]), (2, [-3e9]), (3, [0.0])], "vec_id long, embedding array<double>")
    table = whitening.gridded(rows)
    fitted = whitening.fit(whitening.distinct_grids(table))
    found = table.select("vec_id", whitening.whiten(fitted, F.col("grid")).alias("w")).select("vec_id", "w.deviation").collect()
    assert dict(map(tuple, found)) == {1: None, 2: None, 3: 0}
