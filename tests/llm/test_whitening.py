"""Whitened embeddings against a plain eigendecomposition."""

import numpy as np

from tests.conftest import data_dir
from zilex.llm import jobs
from zilex.llm.whitening import fit_whitening, whiten


def plain(vectors):
    x = np.floor(64 * np.array(vectors, float)).astype(int)
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    return x, ((n * x - sums) ** 2).sum(axis=1), values[::-1], centred, directions[:, ::-1]


def frame(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").repartition(5)


def test_equals_plain_eigenvectors(spark):
    table = spark.read.parquet(f"{data_dir('sf0.01')}/embeddings.parquet").toPandas()
    kept = [(i, v) for i, v in zip(table.vec_id, table.embedding, strict=True) if v is not None and np.isfinite(np.array(v, float)).all()]
    _, deviations, values, centred, directions = plain([v for _, v in kept])
    got = jobs.whiten_embeddings(spark, data_dir("sf0.01")).toPandas()
    assert len(got) == 32 * len(kept) and (got.n == len(kept)).all()
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    wide = got.pivot(index="vec_id", columns="component", values="whitened").loc[[i for i, _ in kept]].to_numpy()
    want = centred @ directions[:, :32] / np.sqrt(values[:32])
    signs = np.sign((wide * want).sum(axis=0))
    np.testing.assert_allclose(wide * signs, want, atol=1e-7)
    assert got.groupby("vec_id").deviation.first()[[i for i, _ in kept]].tolist() == deviations.tolist()
    np.testing.assert_allclose(got.groupby("component").explained.first(), values[:32] / values.sum(), rtol=1e-9)


def test_small_variances_beside_large_ones_survive(spark):
    """One Gram matrix of these rows has no digit left for the smallest direction."""
    rng = np.random.default_rng(5)
    wide = rng.integers(-(2**20), 2**20, 400)
    vectors = [[float(w), float(w) + int(s) / 64, int(t) / 64] for w, s, t in zip(wide, rng.integers(0, 2, 400), rng.integers(0, 2, 400), strict=True)]
    model = fit_whitening(frame(spark, vectors))
    assert len(model.variances) == 3 and model.identity_error < 1e-4
    # Exact arithmetic: what remains of (s, t) after removing the common part.
    s = 64 * (np.array(vectors)[:, 1] - np.array(vectors)[:, 0])
    assert np.isclose(model.variances[1:].sum(), s.var() / 2 + (64 * np.array(vectors)[:, 2]).var(), rtol=0.02)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[0.5, 1.0, 2.0], [0.25, 1.0, -2.0], [0.125, 1.0, 0.0], [0.125, 1.0, 0.0], None, [], [nan, 1.0, 1.0], [1.0, inf, 1.0],
               [None, 1.0, 1.0], [1.0]]
    rows = frame(spark, vectors).selectExpr("*", "'mine' AS deviation", "'x' AS total")
    model = fit_whitening(rows)
    assert model.n == 4 and len(model.variances) == 2  # the second entry never changes
    got = {r.vec_id: r for r in whiten(rows, model).collect()}
    assert sorted(got) == [0, 1, 2, 3] and got[2].whitened == got[3].whitened and got[0].total == "x"
    _, deviations, *_ = plain(vectors[:4])
    assert [int(got[i].deviation) for i in range(4)] == deviations.tolist()


def test_tables_without_variance(spark):
    assert fit_whitening(frame(spark, [None])) is None
    assert fit_whitening(frame(spark, [[1.0, 2.0]]).limit(0)) is None
    model = fit_whitening(frame(spark, [[1.0, 2.0]] * 3))
    assert len(model.variances) == 0
    assert [r.whitened for r in whiten(frame(spark, [[1.0, 2.0]]), model).collect()] == [[]]
