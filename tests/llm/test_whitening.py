"""Whitened vectors against a direct eigendecomposition."""

import numpy as np
import pytest

from tallyrank.llm.queries import whitened_embeddings
from tallyrank.llm.whitening import fit_whitening, whitened


def frame(spark, x):
    return spark.createDataFrame([(i, row) for i, row in enumerate(x.tolist())], "id bigint, vector array<double>").repartition(3)


@pytest.mark.parametrize("spread", ["flat", "steep"])
def test_equals_eigendecomposition(spark, spread):
    rng = np.random.default_rng(2)
    scale = np.linspace(1.3, 1, 60) if spread == "flat" else 0.6 ** np.arange(60)
    x = rng.normal(size=(900, 60)) * scale @ np.linalg.qr(rng.normal(size=(60, 60)))[0] + 1000
    model = fit_whitening(frame(spark, x), 6)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.variance == pytest.approx(values[::-1][:6], rel=1e-9)
    assert model.trace == pytest.approx(values.sum())
    assert np.abs(np.diag(model.axes.T @ axes[:, ::-1][:, :6])) == pytest.approx(np.ones(6), abs=1e-10)
    got = np.array([r.whitened for r in whitened(frame(spark, x), model).orderBy("id").collect()])
    want = (x - x.mean(0)) @ axes[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-6
    assert np.abs(np.cov(got.T, bias=True) - np.eye(6)).max() < 1e-9 and model.identity_error < 1e-9


def test_few_directions(spark):
    x = np.array([[1.0, 2, 3], [2, 4, 6], [5, 10, 15], [5, 10, 15]])
    model = fit_whitening(frame(spark, x), 8)
    assert len(model.variance) == 1 and model.n == 4
    assert fit_whitening(frame(spark, x[:0])) is None
    assert len(fit_whitening(frame(spark, x[:1])).variance) == 0


def test_whole_table(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [(i, v, 1) for i, v in enumerate(rng.normal(size=(80, 12)).tolist())]
    rows += [(90, None, 1), (91, [], 1), (92, [float("nan")] * 12, 1), (93, [None] + [0.0] * 11, 1), (94, [1.0, 2.0], 1), rows[3]]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, n int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_embeddings(spark, str(tmp_path)).collect()
    x = np.array([[int(np.floor(1024 * c)) + 100_000 for c in r[1]] for r in rows[:80] + rows[-1:]], dtype=object)
    off = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    assert len(got) == 81 * 8 and {r.component for r in got} == set(range(1, 9))
    assert {(r.vec_id, r.deviation) for r in got} == {(r[0], d) for r, d in zip(rows[:80], off)}
    values = np.linalg.eigvalsh(np.cov(x.astype(float).T, bias=True))[::-1]
    assert {r.component: r.explained for r in got} == pytest.approx({i + 1: v / values.sum() for i, v in enumerate(values[:8])})


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).count() == 0
