"""Whitened vectors against a full eigendecomposition."""

import numpy as np

from tejado.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def rows_of(table):
    return sorted(whiten(table).collect(), key=lambda r: (r.id is None, r.id))


def test_whitened_places_match_a_full_decomposition(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(900, 80)) * np.linspace(1, 3, 80) + 5).astype("float32")
    vectors[300:600] = vectors[0]  # one vector fills a third of the table
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [float("nan")] * 80, [float("inf")] * 80, [None] + [1.0] * 79, [1.0] * 3, [3e38] * 80]
    got = rows_of(spark.createDataFrame(rows + [(1000 + i, v, None) for i, v in enumerate(odd)], SCHEMA))
    assert [r.id for r in got] == list(range(900)) and {r.n for r in got} == {900}
    x = np.floor(vectors.astype(float) * 64).astype(int) + 1_000_000
    assert [r.deviation for r in got] == np.square(900 * x - x.sum(0)).sum(1).tolist()
    centred = x - x.sum(0) / 900
    covariance = centred.T @ centred / 900
    values, directions = np.linalg.eigh(covariance)
    expected = centred @ directions[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    places = np.array([r.whitened for r in got])
    assert np.abs(np.abs(places) - np.abs(expected)).max() < 1e-7
    assert np.abs(places.T @ places / 900 - np.eye(32)).max() < 1e-9 and got[0].identity_error < 1e-9
    assert np.allclose(got[0].explained, values[::-1][:32] / values.sum(), rtol=1e-9)


def test_few_directions_equal_vectors_and_no_vectors(spark):
    flat = [(i, [float(i), 2.0 * i, 7.0], "x") for i in range(5)]
    got = rows_of(spark.createDataFrame(flat + flat[:1], SCHEMA))
    assert len(got) == 6 and all(len(r.whitened) == 1 and r.n == 6 for r in got)  # all vectors lie on one line
    same = rows_of(spark.createDataFrame([(1, [1.0, 2.0], "x"), (None, [1.0, 2.0], "x")], SCHEMA))
    assert [(r.whitened, r.deviation, r.identity_error) for r in same] == [([], 0, 0.0)] * 2
    assert rows_of(spark.createDataFrame([], SCHEMA)) == []
