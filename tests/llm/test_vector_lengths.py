"""Vectors of an odd length, made up for the test, don't keep the others from being found."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.neighbours import nearest


def test_the_commonest_length_is_searched(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=9 if i % 3 == 0 else 8).tolist()) for i in range(60)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 9, k=5).collect()
    by_id = {i: np.array(v) for i, v in rows if i % 3}
    for query in (1, 2, 4, 5, 7, 8):
        best = sorted((-(by_id[query] @ v), i) for i, v in by_id.items() if i != query)[:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == [i for _, i in best]
    assert len(found) == 30


def test_long_vectors_are_found_in_any_direction(spark):
    rng = np.random.default_rng(5)
    v = rng.normal(size=(1500, 12)) * np.exp(2 * rng.normal(size=(1500, 1)))
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    found = nearest(rows, F.col("vec_id") % 20 == 0, compared=0.2).orderBy("query_id", "rank").collect()
    for n, query in enumerate(range(0, 1500, 20)):
        score = v @ v[query]
        score[query] = -np.inf
        assert [r.vec_id for r in found[20 * n:20 * n + 20]] == np.argsort(-score)[:20].tolist()
