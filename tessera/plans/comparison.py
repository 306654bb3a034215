"""The housing models side by side: scored on the same folds, and by number of training rows.

Each fit has a role for every row, as in :mod:`tessera.operators.boosting`: learned from, held
out, or not used. All lines and all boosted trees are fitted in shared passes over the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keyed import keyed_hash
from tessera.operators import boosting, linear, models, svr
from tessera.operators import features as prep
from tessera.operators.boosting import FIT, HELD
from tessera.operators.evaluation import regression_metrics_by
from tessera.operators.ranking import assign_folds, kth_by_hash
from tessera.plans.housing import FEATURES, housing_split
from tessera.plans.models import PLAIN_BOOST, SEED
from tessera.plans.svr import C_TUNED, EPS_TUNED, as_arrays, kernel_width
from tessera.session import fresh_path

ROUNDS = 20


def fit_lines(rows: DataFrame, roles: Sequence[Column]) -> tuple[dict[int, tuple[float, float]], dict[tuple[int, int], Row]]:
    """For each role the least-squares line on ``rm`` (slope, intercept), and the scores of the
    rows learned from and held out, by (fit, role). A missing ``rm`` is the mean of the rows learned from."""
    each = F.array(*[F.struct(F.lit(i).alias("fit"), role.cast("int").alias("role")) for i, role in enumerate(roles)])
    used = rows.select("rm", "target", F.explode(each).alias("_r")).select("rm", "target", "_r.*").where("role is not null")
    means = used.where(F.col("role") == FIT).groupBy("fit").agg(F.avg("rm").alias("_mean"))
    filled = used.join(F.broadcast(means), "fit").withColumn("rm", F.coalesce("rm", "_mean"))
    lines = {fit: linear.fit_line(m) for (fit,), m in
             linear.moments_by(filled.where(F.col("role") == FIT), ["fit"], "rm", "target").items()}
    known = rows.sparkSession.createDataFrame([(i, *line) for i, line in lines.items()], "fit int, _slope double, _start double")
    scored = (filled.join(F.broadcast(known), "fit")
              .withColumn("prediction", F.col("_start") + F.col("_slope") * F.col("rm")))
    scores = regression_metrics_by(scored, "target", "prediction", ["fit", "role"]).collect()
    return lines, {(r["fit"], r["role"]): r for r in scores}


def _svr_scores(rows: DataFrame, role: Column) -> tuple[Row, DataFrame]:
    """Held-out scores of the tuned support-vector model, and the model as a table."""
    scaling = prep.fit_scaling(rows.where(role == FIT), FEATURES)
    ready = as_arrays(prep.standardize(rows.withColumn("role", role), scaling), "role").cache()
    learned = ready.where(F.col("role") == FIT)
    W, b, (theta,) = svr.fit_many(learned, "x", "target", [(C_TUNED, EPS_TUNED)], kernel_width(learned), len(FEATURES))
    scored = svr.predict(ready.where(F.col("role") == HELD), "x", W, b, theta, ["target"])
    score = regression_metrics_by(scored, "target", "prediction").first()
    ready.unpersist()
    return score, svr.model_table(rows.sparkSession, W, b, theta)


def compare_housing_models(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Line, boosted trees, forest and support-vector regression on the same folds of the
    training rows, best first, and each one's test score when fitted on all of them. The best
    model is stored."""
    split = housing_split(spark, data_dir)
    train = assign_folds(split.where(F.col("split") == "train"), folds, ["house_id"])
    rows = train.unionByName(split.where(F.col("split") == "test").withColumn("fold", F.lit(None).cast("int"))).cache()
    fold = F.col("fold")
    roles = [F.when(fold == i, HELD).when(fold.isNotNull(), FIT) for i in range(folds)]
    roles.append(F.when(fold.isNull(), HELD).otherwise(FIT))

    lines, line_scores = fit_lines(rows, roles)
    scores = {"line": [(s["r2"], s["rmse"], s["mae"]) for s in (line_scores[i, HELD] for i in range(len(roles)))]}
    boosted, sums = boosting.boost(rows, FEATURES, "target", "house_id", roles,
                                   [(PLAIN_BOOST, i) for i in range(len(roles))], ROUNDS, SEED)
    n, squared, absolute = sums[-1][:, HELD, :3].T
    scores["boosted"] = list(zip(boosting.r2(sums[-1])[:, HELD], np.sqrt(squared / n), absolute / n))
    scores["forest"], scores["svr"] = [], []
    for role in roles:
        forest = models.prepared(models.forest(20, "all", 5, 2, 1, True, SEED, label="target"), FEATURES).fit(rows.where(role == FIT))
        score = regression_metrics_by(forest.transform(rows.where(role == HELD)), "target", "prediction").first()
        scores["forest"].append((score["r2"], score["rmse"], score["mae"]))
        score, support = _svr_scores(rows, role)
        scores["svr"].append((score["r2"], score["rmse"], score["mae"]))
    rows.unpersist()

    means = {name: np.array(found[:-1], float).mean(axis=0) for name, found in scores.items()}
    ranked = sorted(scores, key=lambda name: (-means[name][0], name))
    path = fresh_path(spark, f"best-{ranked[0]}-model")
    if ranked[0] == "forest":
        forest.write().save(path)
    else:
        line = spark.createDataFrame([lines[folds]], "slope double, intercept double")
        {"line": line, "boosted": boosted[-1].table(spark), "svr": support}[ranked[0]].write.parquet(path)
    return spark.createDataFrame(
        [(name, float(means[name][0]), float(np.std([s[0] for s in scores[name][:-1]])), float(means[name][1]),
          float(means[name][2]), rank, rank == 1, float(scores[name][-1][0])) for rank, name in enumerate(ranked, start=1)],
        "model string, mean_r2 double, std_r2 double, mean_rmse double, mean_mae double, rank int, is_best boolean, "
        "test_r2 double")


def housing_learning_curve(spark: SparkSession, data_dir: str, folds: int = 5, steps: int = 5) -> DataFrame:
    """Scores of the line and of boosted trees by number of training rows.

    Each fold is held out in turn; a step learns from the first rows of the other folds in the
    order of the split's draw. All folds and steps are fitted together."""
    train = housing_split(spark, data_dir).where(F.col("split") == "train")
    rows = assign_folds(train, folds, ["house_id"]).withColumn("_draw", keyed_hash(3, "house_id")).cache()
    n = rows.count()
    sizes = [math.ceil(step * (n - math.ceil(n / folds)) / steps) for step in range(1, steps + 1)]
    roles = []
    for fold in range(folds):
        others = rows.where(F.col("fold") != fold)
        for size in sizes:
            draw, last = kth_by_hash(others, size, "_draw", "house_id")
            first = (F.col("_draw") < draw) | ((F.col("_draw") == draw) & (F.col("house_id") <= last))
            roles.append(F.when(F.col("fold") == fold, HELD).when(first, FIT))
    _, line = fit_lines(rows, roles)
    _, sums = boosting.boost(rows, FEATURES, "target", "house_id", roles,
                             [(PLAIN_BOOST, i) for i in range(len(roles))], ROUNDS, SEED)
    rows.unpersist()
    scores = {"line": np.array([[line[i, role]["r2"] for role in (FIT, HELD)] for i in range(len(roles))]),
              "boosted": boosting.r2(sums[-1])[:, [FIT, HELD]]}
    result = []
    for name, found in scores.items():
        means = found.reshape(folds, steps, 2).mean(axis=0)
        result += [(name, step, size, *map(float, means[step - 1])) for step, size in enumerate(sizes, start=1)]
    return spark.createDataFrame(result, "model string, step int, rows bigint, train_r2 double, test_r2 double")
