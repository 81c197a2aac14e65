"""Whitening against the eigenvectors of the full covariance matrix."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from circulo.llm import whitening


def usable(rows):
    return [(i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]


def check(found, rows, k=8):
    rows = usable(rows)
    width = max(len(v) for _, v in rows)
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] + [100_000] * (width - len(v)) for _, v in rows])
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    k = min(k, int((values > 1e-9 * values.sum()).sum()))
    assert len(found) == k * n
    got = {}
    for r in found:
        got.setdefault(r.vec_id, {}).setdefault(r.component, []).append(r)
    deviations = ((n * x.astype(object) - sums) ** 2).sum(1)
    for part in range(1, k + 1):
        want = centred @ vectors[:, part - 1] / np.sqrt(values[part - 1])
        have = np.array([got[i][part][0].whitened for i, _ in rows])
        gap = min(abs(values[part - 1] - v) for j, v in enumerate(values) if j != part - 1)
        if gap > 1e-6 * values[0]:  # equal values have no vectors of their own
            assert min(np.abs(have - want).max(), np.abs(have + want).max()) < 1e-8
        for (i, _), deviation in zip(rows, deviations, strict=True):
            r = got[i][part][0]
            assert r.n == n and r.deviation == deviation and r.identity_error < 1e-9
            assert r.explained == pytest.approx(values[part - 1] / np.trace(covariance), rel=1e-9)


def test_whole_tables_equal_a_full_decomposition(spark, sf0001, odd):
    for path in (sf0001, odd):
        vectors = spark.read.parquet(f"{path}/embeddings.parquet")
        rows = {r.vec_id: r.embedding for r in vectors.collect()}
        if len(rows) == vectors.count():
            check(whitening.whiten(vectors).collect(), list(rows.items()))
        else:
            assert max(r.identity_error for r in whitening.whiten(vectors).collect()) < 1e-9


def frame(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return table.select("*", *[F.lit("own").alias(c) for c in ("n", "component", "i", "value")])


def test_repeated_deviations_and_few_dimensions(spark):
    corners = [(i * 4 + j, [s * 2.0 if a == i else 0.0 for a in range(5)]) for i in range(5) for j, s in enumerate((1, -1))]
    check(whitening.whiten(frame(spark, corners)).collect(), corners)
    check(whitening.whiten(frame(spark, corners), k=2).collect(), corners, k=2)


def test_steep_deviations_settle_before_all_dimensions(spark, monkeypatch):
    random = np.random.default_rng(3)
    rows = [(i, (random.standard_normal(40) * 30.0 / 3.0 ** np.arange(40)).astype(np.float32).tolist()) for i in range(300)]
    passes = []
    summed = whitening._sum_over
    monkeypatch.setattr(whitening, "_sum_over", lambda *a: passes.append(1) or summed(*a))
    check(whitening.whiten(frame(spark, rows), k=3).collect(), rows, k=3)
    assert len(passes) < 30


def test_dimensions_that_depend_on_each_other(spark):
    random = np.random.default_rng(4).standard_normal((90, 12)).astype(np.float32)
    rows = [(i, np.repeat(r, 2).tolist()) for i, r in enumerate(random)]
    check(whitening.whiten(frame(spark, rows)).collect(), rows)


def test_odd_vectors(spark):
    nan, far = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, None), (4, [None, 1.0]), (5, [nan, 1.0]), (6, [far, 0.0]), (7, [0.5, -1.0]), (8, [])]
    check(whitening.whiten(frame(spark, rows)).collect(), rows)
    assert whitening.whiten(frame(spark, rows[2:6])).count() == 0
    assert whitening.whiten(frame(spark, [])).count() == 0
    assert whitening.whiten(frame(spark, [(1, [1.0, 2.0])] * 3)).count() == 0
    assert len(whitening.whiten(frame(spark, rows + rows)).collect()) == 2 * 2 * 4
