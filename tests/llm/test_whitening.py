"""Whitened vectors against the eigenvectors of their covariance."""

import numpy as np
from pyspark.sql import functions as F

from barlytics.llm.whitening import fit_whitening, identity_error, whiten

NAN, INFINITE = float("nan"), float("inf")


def frame(spark, vectors):
    return spark.createDataFrame([(k, v) for k, v in enumerate(vectors)], "id long, v array<double>").repartition(3)


def test_components_equal_eigenvectors(spark):
    r = np.random.default_rng(1)
    # Far from the origin, with deviations over six orders of magnitude.
    rows = r.normal(size=(400, 6)) * 10.0 ** np.arange(-3, 3) @ r.normal(size=(6, 6)) + 1000
    odd = [None, [], [1.0, None, 3.0, 4.0, 5.0, 6.0], [NAN] * 6, [INFINITE] * 6, [1.0, 2.0]]
    vectors = frame(spark, [*rows.tolist(), *odd])
    fitted = fit_whitening(vectors, "v")
    centred = rows - rows.mean(axis=0)
    _, deviations, directions = np.linalg.svd(centred, full_matrices=False)
    assert fitted.count == 400 and np.allclose(fitted.variances, deviations**2 / 400, rtol=1e-6)
    out = dict(vectors.select("id", whiten(F.col("v"), fitted, 4)).collect())
    got = np.array([out[k] for k in range(400)])
    expected = centred @ directions[:4].T / deviations[:4] * np.sqrt(400)
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-6)
    assert [out[400 + k] for k in range(len(odd))] == [None] * len(odd)
    assert identity_error(vectors, "v", fitted) < 1e-6


def test_directions_without_variance_are_left_out(spark):
    rows = [[float(k), 2.0 * k, 5.0] for k in range(10)]
    fitted = fit_whitening(frame(spark, rows), "v")
    assert len(fitted.variances) == 1 and np.isclose(fitted.variances[0], 5 * np.var(range(10)))
    for same in ([], [None], [[1.0, 2.0]] * 4):
        vectors = frame(spark, same)
        fitted = fit_whitening(vectors, "v")
        assert len(fitted.variances) == 0 and identity_error(vectors, "v", fitted) == 0
        assert all(not v for _, v in vectors.select("id", whiten(F.col("v"), fitted)).collect())
