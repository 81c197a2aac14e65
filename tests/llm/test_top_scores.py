import math

import numpy as np
from pyspark.sql import functions as F

from circulo.llm import top_scores

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(rows, k, is_query):
    ints = {
        i: [math.floor(1024 * float(np.float32(x))) for x in v]
        for i, v in rows
        if v and all(x is not None and math.isfinite(x) for x in v)
    }
    out = set()
    for q in filter(is_query, ints):
        scores = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "VECTOR_ROWS", 500)
    monkeypatch.setattr(top_scores, "QUERY_ROWS", 7)
    monkeypatch.setattr(top_scores, "FEW", 2)
    draw = np.random.default_rng(3).normal(0, 0.2, (1500, 12))
    draw[5::50] = draw[5]  # equal vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(draw)]
    rows += [(2000, None), (2001, []), (2002, [None] * 12), (2003, [float("nan")] * 12), (2004, [float("inf")] * 12)]
    found = top_scores.top_scores(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=5)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 5, lambda i: i % 20 == 0)


def test_returns_all_others_when_there_are_few_and_nothing_for_an_empty_table(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])]
    found = top_scores.top_scores(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, k=10)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 524288), (0, 2, 2, -1048576)]
    assert top_scores.top_scores(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
