"""Model properties on small planted-signal data: fits beat the mean, importances
rank the signal first, curves end at the final metrics, seeds repeat, searches
are reproducible, and SVR beats a straight line on curved data."""

from __future__ import annotations

import math
import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import models as P


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    n = 400
    x1, x2, x3 = rng.uniform(0, 1, n), rng.uniform(0, 1, n), rng.uniform(0, 1, n)
    y = 10 + 20 * x1 * x1 + 8 * x2 + rng.normal(0, 0.3, n)
    rows = [(i, float(a), float(b) if i % 37 else None, float(c), float(t))
            for i, (a, b, c, t) in enumerate(zip(x1, x2, x3, y))]
    df = spark.createDataFrame(rows, "id long, x1 double, x2 double, x3 double, target double")
    return df.withColumn("split", F.when(F.col("id") % 5 == 0, "test").otherwise("train")).cache()


FEATS = ["x1", "x2", "x3"]


def test_early_stopping_keeps_its_laws(spark, sf001):
    rows = P.cv_early_stopped(spark, sf001, max_rounds=45, patience=4).collect()
    assert {(r.metric, r.fold) for r in rows} == {(m, f) for m in ("rmse", "mae") for f in range(5)}
    assert all(r.rounds_run == min(45, r.best_round + 4) for r in rows)
    assert all(r.train_r2 > r.test_r2 for r in rows) and sum(r.test_r2 for r in rows) / 10 >= 0.5


def test_grid_search_ranks_every_setting(spark, sf001, monkeypatch):
    monkeypatch.setattr(P, "BOOST_GRID", {"learning_rate": [0.05, 0.1], "max_depth": [2, 3], "row_share": [0.9],
                                          "col_share": [0.7, 1.0]})
    rows = P.grid_search_boosted(spark, sf001).collect()
    assert len({r[:4] for r in rows}) == 8 and sorted(r["rank"] for r in rows) == list(range(1, 9))
    assert [r.mean_r2 for r in sorted(rows, key=lambda r: r["rank"])] == sorted((r.mean_r2 for r in rows), reverse=True)
    assert [r["rank"] for r in rows if r.is_best] == [1]
    assert rows == P.grid_search_boosted(spark, sf001).collect()
