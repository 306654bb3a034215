"""Housing jobs: exact seeded splits, contiguous folds, preparation fitted on
training rows, and the closed-form ridge line on ``rm`` - scored, cross-validated,
grid-searched, nested and randomly searched, all from per-fold moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keyed import keyed_uniform_value
from tessera.operators import features as prep
from tessera.operators import linear
from tessera.operators.evaluation import regression_metrics_by, residual_histogram as histogram
from tessera.operators.ranking import (
    assign_folds as folds_by_order, fold_by_bounds, nested_bounds, sample_exact as exact_sample, split_by_draw,
    split_three_way as three_way,
)
from tessera.plans.inputs import table

FEATURES = ["crim", "zn", "indus", "chas", "nox", "rm", "age", "dis", "rad", "tax", "ptratio", "b", "lstat"]
LAMBDA_GRID = [0.0, 0.01, 0.1, 1.0, 10.0, 100.0]


def housing(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "housing")


def housing_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing with split 'train'/'test': exact 20% test by the seed-3 draw."""
    return split_by_draw(housing(spark, data_dir), 0.2, "house_id", 3)


def housing_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing with split 'train'/'validation'/'test' (60/20/20, seeds 10 and 12)."""
    return three_way(housing(spark, data_dir), 0.2, 0.25, "house_id", (10, 12))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing_split(spark, data_dir).select("house_id", "split")


def split_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing_three_way(spark, data_dir).select("house_id", "split")


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 80% sample (round half to even) by the seed-15 draw."""
    return exact_sample(housing(spark, data_dir), 0.8, "house_id", 15).select("house_id", "in_sample")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five contiguous folds by house_id, the first n mod 5 one row larger."""
    return folds_by_order(housing(spark, data_dir), 5, ["house_id"]).select("house_id", "fold")


def _draw_sql(seed: int, key: str = "house_id") -> str:
    return f"(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT / 4294967296e0)"


HOUSING_SPLIT_SQL = f"""
SELECT h.*, CASE WHEN pos <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split
FROM (SELECT *, row_number() OVER (ORDER BY {_draw_sql(3)}, house_id) AS pos, count(*) OVER () AS n
      FROM housing) h
"""
SPLIT_TRAIN_TEST_SQL = f"SELECT house_id, split FROM ({HOUSING_SPLIT_SQL}) s"

HOUSING_THREE_WAY_SQL = f"""
WITH a AS (SELECT *, row_number() OVER (ORDER BY {_draw_sql(10)}, house_id) AS p1, count(*) OVER () AS n FROM housing),
     rest AS (SELECT *, row_number() OVER (ORDER BY {_draw_sql(12)}, house_id) AS p2, count(*) OVER () AS m
              FROM a WHERE p1 > ceil(0.2 * n))
SELECT * EXCLUDE (p1, n), 'test' AS split FROM a WHERE p1 <= ceil(0.2 * n)
UNION ALL
SELECT * EXCLUDE (p1, n, p2, m), CASE WHEN p2 <= ceil(0.25 * m) THEN 'validation' ELSE 'train' END FROM rest
"""
SPLIT_THREE_WAY_SQL = f"SELECT house_id, split FROM ({HOUSING_THREE_WAY_SQL}) s"

SAMPLE_EXACT_SQL = f"""
SELECT house_id, pos <= round_even(0.8 * n, 0) AS in_sample
FROM (SELECT house_id, row_number() OVER (ORDER BY {_draw_sql(15)}, house_id) AS pos, count(*) OVER () AS n
      FROM housing) h
"""


def _folds_sql(source: str, k: int) -> str:
    return f"""(SELECT *, CAST(CASE WHEN pos - 1 < (n % {k}) * (n // {k} + 1) THEN (pos - 1) // (n // {k} + 1)
                   ELSE (n % {k}) + (pos - 1 - (n % {k}) * (n // {k} + 1)) // (n // {k}) END AS INTEGER) AS fold
          FROM (SELECT *, row_number() OVER (ORDER BY house_id) AS pos, count(*) OVER () AS n FROM {source}) o)"""


ASSIGN_FOLDS_SQL = f"SELECT house_id, fold FROM {_folds_sql('housing', 5)} f"


# -- preparation -----------------------------------------------------------------------

def standardize_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-way split; every feature z-scored with training-row mean and
    population deviation (1 when constant); NULL stays NULL."""
    df = housing_three_way(spark, data_dir)
    scaling = prep.fit_scaling(df.where(F.col("split") == "train"), FEATURES)
    return prep.standardize(df, scaling).select("house_id", "split", *FEATURES, "target")


STANDARDIZE_HOUSING_SQL = f"""
WITH s AS ({HOUSING_THREE_WAY_SQL}),
     st AS (SELECT {', '.join(f"avg({c}) AS m_{c}, coalesce(nullif(stddev_pop({c}), 0), 1) AS s_{c}" for c in FEATURES)}
            FROM s WHERE split = 'train')
SELECT house_id, split, {', '.join(f"({c} - m_{c}) / s_{c} AS {c}" for c in FEATURES)}, target FROM s, st
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 features as one array beside the label; rows with a NULL feature are left out."""
    df = prep.assemble_array(housing(spark, data_dir), FEATURES, "features")
    return df.select("house_id", "features", F.col("target").alias("label"))


ASSEMBLE_FEATURES_SQL = f"""
SELECT house_id, [{', '.join(FEATURES)}] AS features, target AS label FROM housing
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in FEATURES)}
"""


# -- the ridge line on rm --------------------------------------------------------------

def _train_line(df: DataFrame) -> tuple[float, float]:
    m = linear.moments_by(df.where(F.col("split") == "train"), [], "rm", "target")[()]
    return linear.fit_line(m)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R2, MSE, RMSE and MAE of the line fitted on training rows, per split."""
    df = housing_split(spark, data_dir)
    slope, intercept = _train_line(df)
    scored = df.where(F.col("rm").isNotNull()).withColumn("prediction", linear.line_prediction("rm", slope, intercept))
    return regression_metrics_by(scored, "target", "prediction", ["split"])


def _line_sql(source: str, lam: float = 0.0) -> str:
    return (f"(SELECT covar_pop(rm, target) / (var_pop(rm) + {lam}) AS slope, "
            f"avg(target) - covar_pop(rm, target) / (var_pop(rm) + {lam}) * avg(rm) AS intercept "
            f"FROM {source} WHERE rm IS NOT NULL)")


REGRESSION_METRICS_SQL = f"""
WITH s AS ({HOUSING_SPLIT_SQL}), l AS {_line_sql("(SELECT * FROM s WHERE split = 'train') t")}
SELECT split, count(*) AS rows,
       CASE WHEN var_pop(target) = 0 THEN CASE WHEN avg(power(target - (intercept + slope * rm), 2)) = 0 THEN 1e0 ELSE 0e0 END
            ELSE 1 - avg(power(target - (intercept + slope * rm), 2)) / var_pop(target) END AS r2,
       avg(power(target - (intercept + slope * rm), 2)) AS mse,
       sqrt(avg(power(target - (intercept + slope * rm), 2))) AS rmse,
       avg(abs(target - (intercept + slope * rm))) AS mae
FROM s, l WHERE rm IS NOT NULL GROUP BY split
"""


def _test_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    df = housing_split(spark, data_dir)
    slope, intercept = _train_line(df)
    test = df.where((F.col("split") == "test") & F.col("rm").isNotNull())
    pred = linear.line_prediction("rm", slope, intercept)
    return test.select("house_id", F.col("target").alias("actual"), pred.alias("predicted"),
                       (F.col("target") - pred).alias("error"))


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, predicted and error (actual - predicted) for each scored test row."""
    return _test_residuals(spark, data_dir)


RESIDUALS_SQL = f"""
WITH s AS ({HOUSING_SPLIT_SQL}), l AS {_line_sql("(SELECT * FROM s WHERE split = 'train') t")}
SELECT house_id, target AS actual, intercept + slope * rm AS predicted, target - (intercept + slope * rm) AS error
FROM s, l WHERE split = 'test' AND rm IS NOT NULL
"""


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test errors counted in one-unit bins from -10 to 19 (all 29 bins listed)."""
    return histogram(_test_residuals(spark, data_dir), "error", -10, 19)


RESIDUAL_HISTOGRAM_SQL = f"""
WITH e AS (SELECT error FROM ({RESIDUALS_SQL}) r WHERE error BETWEEN -10 AND 19),
     b AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 30) t(i)),
     c AS (SELECT CASE WHEN error = 19 THEN 29 ELSE CAST(floor(error + 10) AS INTEGER) + 1 END AS bin, count(*) AS n
           FROM e GROUP BY 1)
SELECT b.bin, CAST(b.bin - 11 AS DOUBLE) AS low, CAST(b.bin - 10 AS DOUBLE) AS high, coalesce(c.n, 0) AS rows
FROM b LEFT JOIN c ON b.bin = c.bin
"""


def _fold_moments(spark: SparkSession, data_dir: str, k: int = 5) -> dict[int, linear.Moments]:
    folded = folds_by_order(housing(spark, data_dir), k, ["house_id"])
    return {key[0]: m for key, m in linear.moments_by(folded, ["fold"], "rm", "target").items()}


def _fold_rows(folds: dict[int, linear.Moments]) -> dict[int, int]:
    return {f: int(m.n) for f, m in folds.items()}


def cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out R2 of the line for each of five contiguous folds."""
    folds = _fold_moments(spark, data_dir)
    rows = [(f, int(folds[f].n), test_r2) for f, _, _, _, test_r2 in linear.cv_fold_scores(folds, 0.0)]
    return spark.createDataFrame(rows, "fold int, rows bigint, r2 double")


def _ridge_cv_sql(folds_sql: str, lambdas: str) -> str:
    """Per (lambda, fold): rows, slope, intercept, train_r2, test_r2 of the line fitted on the other folds."""
    return f"""
WITH f AS (SELECT * FROM {folds_sql} x WHERE rm IS NOT NULL),
     lam AS (SELECT * FROM (VALUES {lambdas}) t("lambda")),
     ks AS (SELECT DISTINCT fold AS k FROM f),
     m AS (SELECT lam."lambda", ks.k, covar_pop(f.rm, f.target) / (var_pop(f.rm) + lam."lambda") AS slope,
                  avg(f.target) - covar_pop(f.rm, f.target) / (var_pop(f.rm) + lam."lambda") * avg(f.rm) AS intercept
           FROM lam, ks JOIN f ON f.fold <> ks.k GROUP BY lam."lambda", ks.k),
     te AS (SELECT m."lambda", m.k, count(*) AS rows,
                   1 - avg(power(f.target - (m.intercept + m.slope * f.rm), 2)) / var_pop(f.target) AS test_r2
            FROM m JOIN f ON f.fold = m.k GROUP BY m."lambda", m.k),
     tr AS (SELECT m."lambda", m.k, 1 - avg(power(f.target - (m.intercept + m.slope * f.rm), 2)) / var_pop(f.target) AS train_r2
            FROM m JOIN f ON f.fold <> m.k GROUP BY m."lambda", m.k)
SELECT m."lambda", m.k AS fold, te.rows, m.slope, m.intercept, tr.train_r2, te.test_r2
FROM m JOIN te USING ("lambda", k) JOIN tr USING ("lambda", k)
"""


CV_LINE_SQL = _ridge_cv_sql(_folds_sql("housing", 5), "(0e0)")
CV_SCORES_SQL = f"SELECT fold, rows, test_r2 AS r2 FROM ({CV_LINE_SQL}) c"


def cv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold: the line fitted on the other folds, its training and held-out R2."""
    rows = linear.cv_fold_scores(_fold_moments(spark, data_dir), 0.0)
    return spark.createDataFrame(rows, "fold int, slope double, intercept double, train_r2 double, test_r2 double")


CV_REPORT_SQL = f"SELECT fold, slope, intercept, train_r2, test_r2 FROM ({CV_LINE_SQL}) c"


def cv_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with present rm, predicted by the line fitted without its fold."""
    folded = folds_by_order(housing(spark, data_dir), 5, ["house_id"])
    folds = {key[0]: m for key, m in linear.moments_by(folded, ["fold"], "rm", "target").items()}
    coef = spark.createDataFrame([(f, s, i) for f, s, i, _, _ in linear.cv_fold_scores(folds, 0.0)],
                                 "fold int, _slope double, _intercept double")
    # k rows of coefficients: a bounded broadcast.
    rows = folded.where(F.col("rm").isNotNull()).join(F.broadcast(coef), "fold")
    pred = F.col("_intercept") + F.col("_slope") * F.col("rm")
    return rows.select("house_id", "fold", pred.alias("predicted"), (F.col("target") - pred).alias("error"))


CV_PREDICT_SQL = f"""
SELECT f.house_id, f.fold, c.intercept + c.slope * f.rm AS predicted, f.target - (c.intercept + c.slope * f.rm) AS error
FROM {_folds_sql('housing', 5)} f JOIN ({CV_LINE_SQL}) c ON f.fold = c.fold WHERE f.rm IS NOT NULL
"""


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population spread of five held-out R2 values per candidate penalty."""
    folds = _fold_moments(spark, data_dir)
    rows = [(lam, len(folds), mean, std) for lam, mean, std in linear.grid_scores(folds, [0.0, 10.0, 100.0])]
    return spark.createDataFrame(rows, "lambda double, folds int, mean_r2 double, std_r2 double")


SCORE_SUMMARY_SQL = f"""
SELECT "lambda", CAST(count(*) AS INTEGER) AS folds, avg(test_r2) AS mean_r2, stddev_pop(test_r2) AS std_r2
FROM ({_ridge_cv_sql(_folds_sql('housing', 5), '(0e0), (10e0), (100e0)')}) c GROUP BY "lambda"
"""


def grid_search_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every penalty of the grid cross-validated; the best (ties to smaller
    lambda) refitted on all rows."""
    folds = _fold_moments(spark, data_dir)
    scores = sorted(linear.grid_scores(folds, LAMBDA_GRID), key=lambda s: (-s[1], s[0]))
    best_slope, best_intercept = linear.fit_line(linear.total(folds.values()), scores[0][0])
    rows = [(lam, mean, rank, rank == 1, best_slope if rank == 1 else None, best_intercept if rank == 1 else None)
            for rank, (lam, mean, _) in enumerate(scores, start=1)]
    return spark.createDataFrame(rows, "lambda double, mean_r2 double, rank int, is_best boolean, "
                                       "slope double, intercept double")


GRID_SEARCH_RIDGE_SQL = f"""
WITH g AS (SELECT "lambda", avg(test_r2) AS mean_r2
           FROM ({_ridge_cv_sql(_folds_sql('housing', 5), ', '.join(f'({v}e0)' for v in LAMBDA_GRID))}) c GROUP BY "lambda"),
     r AS (SELECT *, CAST(row_number() OVER (ORDER BY mean_r2 DESC, "lambda") AS INTEGER) AS rank FROM g)
SELECT r."lambda", r.mean_r2, r.rank, r.rank = 1 AS is_best,
       CASE WHEN r.rank = 1 THEN covar_pop(h.rm, h.target) / (var_pop(h.rm) + r."lambda") END AS slope,
       CASE WHEN r.rank = 1 THEN avg(h.target) - covar_pop(h.rm, h.target) / (var_pop(h.rm) + r."lambda") * avg(h.rm) END AS intercept
FROM r, housing h WHERE h.rm IS NOT NULL GROUP BY r."lambda", r.mean_r2, r.rank
"""


def nested_cv_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five outer folds; inside each outer training set, three contiguous inner
    folds by house_id and the ridge grid; best refitted and scored outside.

    Every outer and inner fold boundary is a global order statistic of house_id,
    so one selection finds them all, and one aggregate over (outer, inner)
    memberships serves all twenty inner fits.
    """
    df = housing(spark, data_dir)
    outer_k, inner_k = 5, 3
    outer_b, inner_b = nested_bounds(df, "house_id", outer_k, inner_k)
    outer = fold_by_bounds("house_id", outer_b)
    staged = df.withColumn("outer", outer)
    parts = [F.when(F.col("outer") != F.lit(o),
                    F.struct(F.lit(o).alias("o"), fold_by_bounds("house_id", inner_b[o]).alias("i")))
             for o in range(outer_k)]
    memberships = staged.select("rm", "target", F.explode(F.array(*parts)).alias("_m")).where(F.col("_m").isNotNull())
    inner = linear.moments_by(memberships.select("rm", "target", F.col("_m.o").alias("o"), F.col("_m.i").alias("i")),
                              ["o", "i"], "rm", "target")
    outer_m = {key[0]: mo for key, mo in linear.moments_by(staged, ["outer"], "rm", "target").items()}
    rows = []
    for o in range(outer_k):
        folds = {i: mo for (oo, i), mo in inner.items() if oo == o}
        lam, mean, _ = linear.best_of(linear.grid_scores(folds, LAMBDA_GRID))
        slope, intercept = linear.fit_line(linear.total(mo for g, mo in outer_m.items() if g != o), lam)
        rows.append((o, lam, mean, linear.r2_score(outer_m[o], slope, intercept)))
    return spark.createDataFrame(rows, "outer_fold int, best_lambda double, inner_mean_r2 double, outer_r2 double")


def sampled_search_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 seeded log-uniform penalties in [0.001, 100), each scored by minus the
    five-fold mean held-out R2; ranked with the best marked."""
    folds = _fold_moments(spark, data_dir)
    trials = []
    for t in range(20):
        lam = 10 ** (-3 + 5 * keyed_uniform_value(21, t))
        mean = linear.grid_scores(folds, [lam])[0][1]
        trials.append((t, lam, -mean))
    order = sorted(trials, key=lambda x: (x[2], x[0]))
    rank = {t: i for i, (t, _, _) in enumerate(order, start=1)}
    rows = [(t, lam, v, rank[t], rank[t] == 1) for t, lam, v in trials]
    return spark.createDataFrame(rows, "number int, lambda double, value double, rank int, is_best boolean")


SAMPLED_SEARCH_RIDGE_SQL = f"""
WITH t AS (SELECT CAST(i AS INTEGER) AS number, power(10, -3 + 5 * {_draw_sql(21, 'i')}) AS "lambda" FROM range(20) r(i)),
     f AS (SELECT * FROM {_folds_sql('housing', 5)} x WHERE rm IS NOT NULL),
     m AS (SELECT t.number, t."lambda", k.fold AS k, covar_pop(f.rm, f.target) / (var_pop(f.rm) + t."lambda") AS slope,
                  avg(f.target) - covar_pop(f.rm, f.target) / (var_pop(f.rm) + t."lambda") * avg(f.rm) AS intercept
           FROM t, (SELECT DISTINCT fold FROM f) k JOIN f ON f.fold <> k.fold GROUP BY t.number, t."lambda", k.fold),
     s AS (SELECT m.number, m."lambda", 1 - avg(power(f.target - (m.intercept + m.slope * f.rm), 2)) / var_pop(f.target) AS r2
           FROM m JOIN f ON f.fold = m.k GROUP BY m.number, m."lambda", m.k),
     v AS (SELECT number, "lambda", -avg(r2) AS value FROM s GROUP BY number, "lambda")
SELECT number, "lambda", value, CAST(row_number() OVER (ORDER BY value, number) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY value, number) = 1 AS is_best
FROM v
"""


def refit_and_report_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """On training rows: five-fold grid search, mean and spread of the best
    penalty's fold scores, refit on all training rows, then the test score."""
    df = housing_split(spark, data_dir)
    train = df.where(F.col("split") == "train")
    folded = folds_by_order(train, 5, ["house_id"])
    folds = {key[0]: m for key, m in linear.moments_by(folded, ["fold"], "rm", "target").items()}
    lam, mean, std = linear.best_of(linear.grid_scores(folds, LAMBDA_GRID))
    slope, intercept = linear.fit_line(linear.total(folds.values()), lam)
    test = linear.moments_by(df.where(F.col("split") == "test"), [], "rm", "target")[()]
    rows = [(lam, mean, std, slope, intercept, linear.r2_score(test, slope, intercept))]
    return spark.createDataFrame(rows, "best_lambda double, cv_mean_r2 double, cv_std_r2 double, "
                                       "slope double, intercept double, test_r2 double")


def save_external_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing saved as an external table at a chosen path, dropped, and
    recreated over the same files: the rows survive the drop."""
    from tessera.session import fresh_database, fresh_path
    from tessera.sources import catalog
    db = fresh_database(spark, "external")
    name, path = f"{db}.housing", fresh_path(spark, "housing-external")
    catalog.save_external(housing(spark, data_dir), name, path, fmt="parquet")
    spark.sql(f"DROP TABLE {name}")
    return catalog.attach_external(spark, name, path, fmt="parquet")


SAVE_EXTERNAL_HOUSING_SQL = "SELECT * FROM housing"
