"""Housing splits, folds, preparation and ridge searches against SQL, plus
hand-worked sizes and scores."""

from __future__ import annotations

import pytest

from tessera.operators import linear
from tessera.operators.ranking import assign_folds, sample_exact, split_by_draw, split_three_way
from tessera.plans import housing as H
from tests.oracle import assert_same, duck

CASES = [
    (H.split_train_test, H.SPLIT_TRAIN_TEST_SQL),
    (H.split_three_way, H.SPLIT_THREE_WAY_SQL),
    (H.sample_exact, H.SAMPLE_EXACT_SQL),
    (H.assign_folds, H.ASSIGN_FOLDS_SQL),
    (H.standardize_housing, H.STANDARDIZE_HOUSING_SQL),
    (H.assemble_features, H.ASSEMBLE_FEATURES_SQL),
    (H.regression_metrics, H.REGRESSION_METRICS_SQL),
    (H.residuals, H.RESIDUALS_SQL),
    (H.residual_histogram, H.RESIDUAL_HISTOGRAM_SQL),
    (H.cv_scores, H.CV_SCORES_SQL),
    (H.cv_report, H.CV_REPORT_SQL),
    (H.cv_predict, H.CV_PREDICT_SQL),
    (H.score_summary, H.SCORE_SUMMARY_SQL),
    (H.grid_search_ridge, H.GRID_SEARCH_RIDGE_SQL),
    (H.sampled_search_ridge, H.SAMPLED_SEARCH_RIDGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def _ids(spark, n):
    return spark.range(1, n + 1).withColumnRenamed("id", "k")


def test_split_sizes(spark):
    df = _ids(spark, 398)
    counts = {r.split: r["count"] for r in split_by_draw(df, 0.2, "k", 3).groupBy("split").count().collect()}
    assert counts == {"train": 318, "test": 80}
    three = {r.split: r["count"] for r in
             split_three_way(_ids(spark, 506), 0.2, 0.25, "k", (10, 12)).groupBy("split").count().collect()}
    assert three == {"train": 303, "validation": 101, "test": 102}
    kept = sample_exact(_ids(spark, 506), 0.8, "k", 15).where("in_sample").count()
    assert kept == round(0.8 * 506)


def test_fold_sizes(spark):
    folds = assign_folds(_ids(spark, 11), 3, ["k"]).orderBy("k").collect()
    assert [r.fold for r in folds] == [0, 0, 0, 0, 1, 1, 1, 1, 2, 2, 2]


def test_constant_label_r2():
    m = linear.Moments(3, 1.0, 2.0, 0.0, 0.0, 0.0)
    assert linear.r2_score(m, 0.0, 2.0) == 1.0
    assert linear.r2_score(m, 0.0, 3.0) == 0.0


def test_nested_ridge_shape(spark, sf001):
    rows = H.nested_cv_ridge(spark, sf001).collect()
    assert sorted(r.outer_fold for r in rows) == [0, 1, 2, 3, 4]
    assert all(r.best_lambda in H.LAMBDA_GRID for r in rows)


def test_refit_ridge(spark, sf001):
    r = H.refit_and_report_ridge(spark, sf001).first()
    assert r.best_lambda in H.LAMBDA_GRID and r.cv_std_r2 >= 0


def test_hash_range_selection_matches_sorting(spark, monkeypatch):
    from tessera.functions.keyed import keyed_hash
    from tessera.operators import ranking
    monkeypatch.setattr(ranking, "RANGE_BUCKETS", 4)
    monkeypatch.setattr(ranking, "FINAL_ROWS", 3)
    df = spark.range(0, 997).withColumnRenamed("id", "k").withColumn("_h", keyed_hash(9, "k"))
    ordered = sorted((r._h, r.k) for r in df.collect())
    for k in (1, 2, 500, 996, 997):
        assert ranking.kth_by_hash(df, k, "_h", "k") == ordered[k - 1]
    flagged = ranking.draw_head(spark.range(0, 997).withColumnRenamed("id", "k"), 123, "k", 9, "head")
    assert flagged.where("head").count() == 123


def test_boundary_folds_match_positions(spark, monkeypatch):
    from tessera.operators import ranking
    monkeypatch.setattr(ranking, "RANGE_BUCKETS", 3)
    monkeypatch.setattr(ranking, "FINAL_ROWS", 2)
    ids = [i * i % 1009 + 7 * i for i in range(1, 212)]
    df = spark.createDataFrame([(x,) for x in sorted(set(ids))], "k long")
    n = df.count()
    fast = {r.k: r.fold for r in ranking.assign_folds(df, 5, ["k"]).collect()}
    slow = {r.k: r.fold for r in ranking.assign_folds(df, 5, ["k"], unique_key=False).collect()}
    assert fast == slow
    sizes = [list(fast.values()).count(f) for f in range(5)]
    assert sizes == [n // 5 + (1 if f < n % 5 else 0) for f in range(5)]


def test_nested_bounds_match_positions(spark):
    from pyspark.sql import functions as F
    from tessera.operators.ranking import fold_by_bounds, nested_bounds
    n = 103
    df = spark.range(0, n).select((F.col("id") * 3 + 1).alias("k"))
    outer_b, inner_b = nested_bounds(df, "k", 5, 3)
    rows = df.withColumn("o", fold_by_bounds("k", outer_b)).collect()
    keys = sorted(r.k for r in rows)
    q, r = divmod(n, 5)
    sizes = [q + (1 if f < r else 0) for f in range(5)]
    expect_outer = [f for f in range(5) for _ in range(sizes[f])]
    assert [r.o for r in sorted(rows, key=lambda x: x.k)] == expect_outer
    for o in range(5):
        rest = [k for k, f in zip(keys, expect_outer) if f != o]
        m = len(rest)
        q2, r2 = divmod(m, 3)
        sizes2 = [q2 + (1 if f < r2 else 0) for f in range(3)]
        expect = [f for f in range(3) for _ in range(sizes2[f])]
        got = (df.where(fold_by_bounds("k", outer_b) != o).withColumn("i", fold_by_bounds("k", inner_b[o]))
               .orderBy("k").collect())
        assert [x.i for x in got] == expect


def test_line_far_from_zero(spark):
    """A slope of 2 over time stamps in seconds, fitted over all folds at once."""
    rows = [(i % 5, 1.7e9 + i, 2.0 * i + 5) for i in range(100)]
    folds = linear.moments_by(spark.createDataFrame(rows, "fold int, x double, y double"), ["fold"], "x", "y")
    slope, intercept = linear.fit_line(linear.total(folds.values()))
    assert slope == pytest.approx(2.0, rel=1e-9)
    assert linear.r2_score(linear.total(folds.values()), slope, intercept) == pytest.approx(1.0, abs=1e-9)
