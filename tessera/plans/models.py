"""Tree-model jobs on housing and cars: fits, scores, importances, boosting
curves, early stopping, named pipelines, grid, nested and random searches, trial
logs and end-to-end workflows. Single models are fitted by MLlib, boosted searches in shared passes."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import boosting, models, tuning
from tessera.operators import features as prep
from tessera.operators.ranking import assign_folds, fold_by_bounds, nested_bounds, sample_exact
from tessera.operators.relational import complement
from tessera.plans.cars import cars_split, parsed_cars
from tessera.plans.housing import FEATURES, housing, housing_split, housing_three_way
from tessera.session import fresh_database, fresh_path

SEED = 0
# The boosted-tree grid: learning rate, depth, row share, column share (72 settings).
BOOST_GRID = {"learning_rate": [0.05, 0.1], "max_depth": [3, 5, 7, 9],
              "row_share": [0.8, 0.9, 1.0], "col_share": [0.7, 0.8, 0.9]}
NESTED_GRID = {"learning_rate": [0.1], "max_depth": [3, 5, 7],
               "row_share": [0.8, 0.9, 1.0], "col_share": [0.7, 0.8, 0.9]}
# The wide forest space: trees, features, depth (None = unlimited), split and leaf minimums, bootstrap.
FOREST_SPACE = {"trees": ("int", 100, 2000, 100), "features": ("choice", ["all", "sqrt"]),
                "max_depth": ("choice", [10, 20, 30, 40, 50, 60, 70, 80, 90, 100, None]),
                "min_split": ("int", 2, 10, 1), "min_leaf": ("int", 1, 4, 1),
                "bootstrap": ("choice", [True, False])}
NARROW_FOREST_SPACE = {"trees": ("int", 200, 2000, 200),
                       "max_depth": ("choice", [5, 10, 15, 20, 25, 30, None]),
                       "min_split": ("choice", [2, 5, 10]), "min_leaf": ("int", 1, 4, 1),
                       "features": ("choice", ["all", "sqrt"]), "bootstrap": ("choice", [True, False])}
FOREST_TRIALS = 200
CAR_FEATURES = ["cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year"]


def _boost(**kw) -> models.Pipeline:
    return models.prepared(models.boosted(label="target", seed=SEED, **kw), FEATURES)


def _fitted_boost(spark: SparkSession, data_dir: str):
    df = housing_split(spark, data_dir)
    return df, _boost().fit(df.where(F.col("split") == "train"))


def fit_boosted_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 rounds of depth-3 boosted trees (rate 0.1) on training rows; test predictions."""
    df, model = _fitted_boost(spark, data_dir)
    return model.transform(df.where(F.col("split") == "test")).select("house_id", "target", "prediction")


def score_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row, both splits, scored by the model trained on the training split."""
    df, model = _fitted_boost(spark, data_dir)
    return model.transform(df).select("house_id", "split", "prediction")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted model's normalised importances by feature name, largest first."""
    _, model = _fitted_boost(spark, data_dir)
    return spark.createDataFrame(models.importances(model, FEATURES), "feature string, importance double, rank int")


def boosting_eval_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and MSE after every round on training and validation rows."""
    df = housing_three_way(spark, data_dir)
    model = _boost().fit(df.where(F.col("split") == "train"))
    rows = models.history(model, {"train": df.where(F.col("split") == "train"),
                                  "validation": df.where(F.col("split") == "validation")})
    return spark.createDataFrame(rows, "eval_set string, metric string, iteration int, value double")


PLAIN_BOOST = {"learning_rate": 0.1, "max_depth": 3, "row_share": 1.0, "col_share": 1.0}


def _valid_curves(history: np.ndarray) -> dict[str, np.ndarray]:
    """RMSE and MAE on the validation rows, by round and fit."""
    n, squared, absolute = np.moveaxis(history[:, :, boosting.VALID, :3], -1, 0)
    return {"rmse": np.sqrt(squared / n), "mae": absolute / n}


def _stopped(curves: list[np.ndarray], patience: int) -> list[bool]:
    """For each fit, whether none of its curves had a new minimum in the last ``patience`` rounds."""
    return [all(len(c) - models.stop_by_patience(c[:, fit], patience)[0] >= patience for c in curves)
            for fit in range(curves[0].shape[1])]


def fit_early_stopped(spark: SparkSession, data_dir: str, max_rounds: int = 200, patience: int = 10) -> DataFrame:
    """Boost round by round until validation RMSE has not improved for ``patience``
    rounds; the test score is that of the best round."""
    split = F.col("split")
    roles = F.when(split == "train", boosting.FIT).when(split == "validation", boosting.VALID).otherwise(boosting.HELD)
    _, history = boosting.boost(housing_three_way(spark, data_dir), FEATURES, "target", "house_id", [roles],
                                [(PLAIN_BOOST, 0)], max_rounds, SEED,
                                lambda h: _stopped([_valid_curves(h)["rmse"]], patience))
    rmse = _valid_curves(history)["rmse"][:, 0]
    best, run = models.stop_by_patience(rmse, patience)
    test_r2 = float(boosting.r2(history[best - 1])[0, boosting.HELD])
    return spark.createDataFrame([(best, run, float(rmse[best - 1]), test_r2)],
                                 "best_round int, rounds_run int, best_valid_rmse double, test_r2 double")


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 trees, all features per split, depth 5, bootstrap; test predictions."""
    df = housing_split(spark, data_dir)
    model = models.prepared(models.forest(20, "all", 5, 2, 1, True, SEED, label="target"), FEATURES).fit(
        df.where(F.col("split") == "train"))
    return model.transform(df.where(F.col("split") == "test")).select("house_id", "target", "prediction")


# -- cars ------------------------------------------------------------------------------

def _cars_ready(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str], int, int]:
    cars, quarantine = parsed_cars(spark, data_dir)
    parsed_rows, bad = cars.count(), quarantine.count()
    with_mpg = cars.where(F.col("mpg").isNotNull())
    levels = prep.fit_levels(with_mpg, "origin")
    encoded = prep.one_hot(with_mpg, "origin", levels)
    names = CAR_FEATURES + [f"origin_{lv}" for lv in levels[1:]]
    return cars_split(encoded), names, parsed_rows, bad


def _car_pipeline(names: list[str]) -> models.NamedPipeline:
    filled = [f"{c}__filled" for c in names]
    return models.NamedPipeline([
        ("imp", Imputer(inputCols=names, outputCols=filled, strategy="mean")),
        ("vec", VectorAssembler(inputCols=filled, outputCol="features")),
        ("gbt", models.boosted(label="mpg", seed=SEED)),
    ])


def fit_impute_then_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named steps 'imp' (training means) and 'gbt' (20 rounds, depth 3, rate 0.1)
    fitted together on training cars; test predictions."""
    df, names, _, _ = _cars_ready(spark, data_dir)
    pipe = _car_pipeline(names)
    model = pipe.fit(df.where(F.col("split") == "train"),
                     {"gbt__maxIter": 20, "gbt__maxDepth": 3, "gbt__stepSize": 0.1, "gbt__seed": SEED})
    return model.transform(df.where(F.col("split") == "test")).select("line_no", "mpg", "prediction")


# -- searches --------------------------------------------------------------------------

def _ranked_candidates(spark: SparkSession, settings: list[dict], scores: list[float]) -> DataFrame:
    order = sorted(range(len(settings)), key=lambda i: (-scores[i], i))
    rank = {i: r for r, i in enumerate(order, start=1)}
    rows = [(float(s["learning_rate"]), int(s["max_depth"]), float(s["row_share"]), float(s["col_share"]),
             float(scores[i]), rank[i], rank[i] == 1) for i, s in enumerate(settings)]
    return spark.createDataFrame(rows, "learning_rate double, max_depth int, row_share double, col_share double, "
                                       "mean_r2 double, rank int, is_best boolean")


def _held_out(fold: str, k: int) -> list[Column]:
    """Roles of the rows in ``k`` folds: each fold is held out once."""
    return [F.when(F.col(fold) == i, boosting.HELD).otherwise(boosting.FIT) for i in range(k)]


def grid_search_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 72 boosted settings cross-validated on three contiguous folds of the
    training rows, features filled with the means of each fold's own training rows.
    The best is fitted on all training rows and stored."""
    train = housing_split(spark, data_dir).where(F.col("split") == "train")
    folded = assign_folds(train, 3, ["house_id"])
    settings = tuning.grid(BOOST_GRID)
    scores, best = boosting.cross_validate(folded, FEATURES, "target", "house_id", _held_out("fold", 3), settings, seed=SEED)
    best.table(spark).write.parquet(fresh_path(spark, "boosted-model"))
    return _ranked_candidates(spark, settings, scores)


def nested_cv_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27-setting search scored by five outer folds, three inner folds each. The
    searches and the refits of all outer folds grow together."""
    df = housing(spark, data_dir)
    outer_b, inner_b = nested_bounds(df, "house_id", 5, 3)
    outer = fold_by_bounds("house_id", outer_b)
    roles = []
    for o in range(5):
        inner = fold_by_bounds("house_id", inner_b[o])
        roles += [F.when(outer != o, F.when(inner == i, boosting.HELD).otherwise(boosting.FIT)) for i in range(3)]
        roles.append(F.when(outer == o, boosting.HELD).otherwise(boosting.FIT))
    settings = tuning.grid(NESTED_GRID)
    fits = [(s, fold) for s in settings for fold in range(len(roles))]
    _, sums = boosting.boost(df, FEATURES, "target", "house_id", roles, fits, rounds=20, seed=SEED)
    scores = boosting.r2(sums[-1])[:, boosting.HELD].reshape(len(settings), 5, 4)
    rows = []
    for o in range(5):
        best = int(scores[:, o, :3].mean(axis=1).argmax())
        pick = settings[best]
        rows.append((o, int(pick["max_depth"]), float(pick["row_share"]), float(pick["col_share"]), float(scores[best, o, 3])))
    return spark.createDataFrame(rows, "outer_fold int, max_depth int, row_share double, col_share double, "
                                       "outer_r2 double")


def cv_early_stopped(spark: SparkSession, data_dir: str, max_rounds: int = 500, patience: int = 10) -> DataFrame:
    """Five-fold scores of boosted trees that stop once validation RMSE, or MAE, has not
    improved for ``patience`` rounds. Each fold grows round by round until both metrics have
    stopped, so nothing is fitted twice. The models, cut to their best rounds, are stored."""
    df = housing_three_way(spark, data_dir)
    folded = assign_folds(df.where(F.col("split") == "train"), 5, ["house_id"])
    rows = folded.unionByName(df.where(F.col("split") == "validation").withColumn("fold", F.lit(None).cast("int")))
    roles = [F.when(F.col("fold").isNull(), boosting.VALID).otherwise(role) for role in _held_out("fold", 5)]
    fitted, history = boosting.boost(rows, FEATURES, "target", "house_id", roles,
                                     [(PLAIN_BOOST, fold) for fold in range(5)], max_rounds, SEED,
                                     lambda h: _stopped(list(_valid_curves(h).values()), patience))
    scores, result, kept = boosting.r2(history), [], []
    for metric, curve in _valid_curves(history).items():
        for fold, model in enumerate(fitted):
            best, run = models.stop_by_patience(curve[:, fold], patience)
            train, held = scores[best - 1, fold, [boosting.FIT, boosting.HELD]].tolist()
            result.append((metric, fold, best, run, float(curve[best - 1, fold]), train, held))
            kept.append(model.table(spark, best).withColumns({"metric": F.lit(metric), "fold": F.lit(fold)}))
    reduce(DataFrame.unionByName, kept).write.parquet(fresh_path(spark, "early-stopped-models"))
    return spark.createDataFrame(result, "metric string, fold int, best_round int, rounds_run int, valid_value double, "
                                         "train_r2 double, test_r2 double")


def _forest_maker(s: dict):
    return models.prepared(models.forest(s["trees"], s["features"], s["max_depth"], s["min_split"],
                                         s["min_leaf"], s["bootstrap"], SEED, label="target"), FEATURES)


def forest_trials(spark: SparkSession, data_dir: str, trials: int = FOREST_TRIALS, seed: int = SEED):
    """Seeded random forest search on training rows, three contiguous folds.
    Returns the trial settings and values (minus mean held-out R2; None if failed)."""
    train = housing_split(spark, data_dir).where(F.col("split") == "train")
    folded = assign_folds(train, 3, ["house_id"]).cache()
    settings = [tuning.propose(seed, t, FOREST_SPACE) for t in range(trials)]
    scores = tuning.fold_scores(_forest_maker, folded, settings, "fold", 3, "target")
    folded.unpersist()
    values = [None if (m := tuning.mean_or_none(s)) is None else -m for s in scores]
    return settings, values


def sampled_search_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """200 seeded forest settings, each scored by minus its three-fold mean R2."""
    settings, values = forest_trials(spark, data_dir)
    rows = [(t, s["trees"], s["features"], s["max_depth"], s["min_split"], s["min_leaf"], s["bootstrap"], v)
            for t, (s, v) in enumerate(zip(settings, values))]
    return spark.createDataFrame(rows, "number int, trees int, features string, max_depth int, min_split int, "
                                       "min_leaf int, bootstrap boolean, value double")


def trial_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest search's trials ranked, failed ones kept with a NULL value."""
    _, values = forest_trials(spark, data_dir)
    return tuning.trial_log(spark, list(enumerate(values)))


def _best_setting(settings: list[dict], values: list[float | None]) -> dict:
    done = [(v, t) for t, v in enumerate(values) if v is not None]
    return settings[min(done)[1]]


def refit_and_report_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best forest setting: five-fold score on training rows, refit, test score."""
    settings, values = forest_trials(spark, data_dir)
    best = _best_setting(settings, values)
    df = housing_split(spark, data_dir)
    train = df.where(F.col("split") == "train")
    folded = assign_folds(train, 5, ["house_id"]).cache()
    scores = tuning.fold_scores(_forest_maker, folded, [best], "fold", 5, "target")[0]
    mean = sum(scores) / 5
    std = math.sqrt(sum((s - mean) ** 2 for s in scores) / 5)
    model = _forest_maker(best).fit(train)
    test_r2 = models.r2_on(model.transform(df.where(F.col("split") == "test")), "target")
    return spark.createDataFrame([(mean, std, test_r2)], "cv_mean_r2 double, cv_std_r2 double, test_r2 double")


def housing_forest_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored housing table -> exact 80% sample (rest as test) -> narrow 10-trial
    search on five folds -> refit -> test score. The trial log is stored as a
    table and the refitted model is saved."""
    db = fresh_database(spark, "forest")
    housing(spark, data_dir).write.format("parquet").saveAsTable(f"{db}.housing")
    stored = spark.table(f"{db}.housing")
    flagged = sample_exact(stored, 0.8, "house_id", 15)
    train = flagged.where("in_sample").drop("in_sample")
    test = complement(stored, train, ["house_id"])
    folded = assign_folds(train, 5, ["house_id"]).cache()
    settings = [tuning.propose(SEED, t, NARROW_FOREST_SPACE) for t in range(10)]
    scores = tuning.fold_scores(_forest_maker, folded, settings, "fold", 5, "target")
    values = [None if (m := tuning.mean_or_none(s)) is None else -m for s in scores]
    tuning.trial_log(spark, list(enumerate(values))).write.saveAsTable(f"{db}.forest_trials")
    best = _best_setting(settings, values)
    model = _forest_maker(best).fit(train)
    model.write().save(fresh_path(spark, "forest-model"))
    test_r2 = models.r2_on(model.transform(test), "target")
    best_value = min(v for v in values if v is not None)
    return spark.createDataFrame([(train.count(), test.count(), 10, best_value, test_r2)],
                                 "train_rows bigint, test_rows bigint, trials int, best_value double, test_r2 double")


def mpg_regression_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw car lines -> parsed (bad lines quarantined) -> split -> grid search of
    72 boosted settings on three folds -> refit -> test score. The candidate
    table and the refitted model are stored."""
    db = fresh_database(spark, "mpg")
    df, names, parsed_rows, bad = _cars_ready(spark, data_dir)
    parsed_cars(spark, data_dir)[1].write.saveAsTable(f"{db}.quarantined_lines")
    train = df.where(F.col("split") == "train")
    test = df.where(F.col("split") == "test")
    folded = assign_folds(train, 3, ["line_no"])
    settings = tuning.grid(BOOST_GRID)
    scores, best = boosting.cross_validate(folded, names, "mpg", "line_no", _held_out("fold", 3), settings, seed=SEED)
    _ranked_candidates(spark, settings, scores).write.saveAsTable(f"{db}.candidates")
    best.table(spark).write.saveAsTable(f"{db}.model")
    i = max(range(len(settings)), key=lambda j: (scores[j], -j))
    test_r2 = models.r2_on(test.withColumn("prediction", best.prediction()), "mpg")
    row = (parsed_rows, bad, train.count(), test.count(), float(settings[i]["learning_rate"]),
           int(settings[i]["max_depth"]), float(scores[i]), test_r2)
    return spark.createDataFrame([row], "parsed_rows bigint, quarantined_lines bigint, train_rows bigint, "
                                        "test_rows bigint, best_learning_rate double, best_max_depth int, "
                                        "cv_r2 double, test_r2 double")


# Stages of the stepwise search: tree shape first, then sampling, then the rate.
STEPWISE_STAGES = [
    {"max_depth": [3, 5, 7]},
    {"row_share": [0.8, 0.9, 1.0], "col_share": [0.7, 0.8, 0.9]},
    {"learning_rate": [0.05, 0.1]},
]


def stepwise_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune boosted-tree parameter groups one stage at a time on the validation
    split, carrying each stage's best forward. One row per evaluated setting:
    the stage, the setting, validation RMSE and whether it won its stage and
    the whole search."""
    df = housing_three_way(spark, data_dir)
    train = df.where(F.col("split") == "train").cache()
    valid = df.where(F.col("split") == "validation").cache()
    current = {"learning_rate": 0.1, "max_depth": 3, "row_share": 1.0, "col_share": 1.0}
    history = []
    for stage, axes in enumerate(STEPWISE_STAGES, start=1):
        candidates = [{**current, **c} for c in tuning.grid(axes)]
        pipes = [_boost(learning_rate=c["learning_rate"], max_depth=c["max_depth"], row_share=c["row_share"],
                        col_share=c["col_share"]) for c in candidates]
        results = []
        for c, p in zip(candidates, pipes):
            model = p.fit(train)
            mse = models.boosted_stage(model).evaluateEachIteration(models.prepare_only(model).transform(valid),
                                                                   "squared")[-1]
            results.append((c, math.sqrt(mse)))
        winner = min(range(len(results)), key=lambda i: (results[i][1], i))
        for i, (c, rmse) in enumerate(results):
            history.append([stage, c["learning_rate"], c["max_depth"], c["row_share"], c["col_share"], rmse,
                            i == winner, False])
        current = results[winner][0]
    last = [h for h in history if h[0] == len(STEPWISE_STAGES) and h[6]][0]
    last[7] = True
    return spark.createDataFrame([tuple(h) for h in history],
                                 "stage int, learning_rate double, max_depth int, row_share double, "
                                 "col_share double, valid_rmse double, stage_best boolean, is_best boolean")
