"""The closed-form one-feature ridge line, fitted and scored from moments.

``slope = covar_pop(x, y) / (var_pop(x) + lambda)``, ``intercept = mean(y) -
slope * mean(x)``. Every fit and every squared-error score over any union of
folds follows from six numbers a fold (rows, both means, and the sums of squares
and products around them), so a whole cross-validation, grid search or nested search is one aggregation
pass over the data; only k such rows reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Rows, means, and sums of squares and products around the means.

    Sums around the mean keep their digits when x or y lies far from zero.
    """

    n: float = 0.0
    mx: float = 0.0
    my: float = 0.0
    sxx: float = 0.0
    sxy: float = 0.0
    syy: float = 0.0

    def __add__(self, o: "Moments") -> "Moments":
        if not self.n or not o.n:
            return self if self.n else o
        n, dx, dy = self.n + o.n, o.mx - self.mx, o.my - self.my
        between = self.n * o.n / n
        return Moments(n, self.mx + dx * o.n / n, self.my + dy * o.n / n, self.sxx + o.sxx + between * dx * dx,
                       self.sxy + o.sxy + between * dx * dy, self.syy + o.syy + between * dy * dy)


def total(parts: Iterable[Moments]) -> Moments:
    out = Moments()
    for p in parts:
        out = out + p
    return out


def moments_by(df: DataFrame, keys: Sequence[str], x: str, y: str) -> dict[tuple, Moments]:
    """Per-key moments over rows where x and y are present (one aggregate pass)."""
    rows = (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
                                F.var_pop(x).alias("vx"), F.covar_pop(x, y).alias("vxy"), F.var_pop(y).alias("vy"))
            .where("n > 0").collect())
    return {tuple(r[k] for k in keys): Moments(float(r.n), r.mx, r.my, r.n * r.vx, r.n * r.vxy, r.n * r.vy)
            for r in rows}


def fit_line(m: Moments, lam: float = 0.0) -> tuple[float, float]:
    """(slope, intercept) of the ridge line from moments."""
    denom = m.sxx / m.n + lam
    slope = m.sxy / m.n / denom if denom != 0 else 0.0
    return slope, m.my - slope * m.mx


def squared_error(m: Moments, slope: float, intercept: float) -> float:
    off = m.my - intercept - slope * m.mx
    return m.syy - 2 * slope * m.sxy + slope * slope * m.sxx + m.n * off * off


def r2_score(m: Moments, slope: float, intercept: float) -> float:
    """1 - mse / var_pop(y); for a constant y, 1 if the fit is perfect else 0."""
    mse = max(squared_error(m, slope, intercept), 0.0) / m.n
    var = m.syy / m.n
    if var <= 1e-24 * max(1.0, m.my * m.my):
        return 1.0 if mse <= 1e-12 else 0.0
    return 1.0 - mse / var


def line_prediction(x: str | Column, slope: float, intercept: float) -> Column:
    c = F.col(x) if isinstance(x, str) else x
    return F.lit(intercept) + F.lit(slope) * c


def cv_fold_scores(folds: dict[int, Moments], lam: float) -> list[tuple[int, float, float, float, float]]:
    """Per fold: (fold, slope, intercept, train_r2, test_r2) with the line fitted on the other folds."""
    out = []
    for f in sorted(folds):
        train = total(m for g, m in folds.items() if g != f)
        slope, intercept = fit_line(train, lam)
        out.append((f, slope, intercept, r2_score(train, slope, intercept), r2_score(folds[f], slope, intercept)))
    return out


def mean_std(values: Sequence[float]) -> tuple[float, float]:
    """Unweighted mean and population standard deviation."""
    n = len(values)
    mean = sum(values) / n
    return mean, (sum((v - mean) ** 2 for v in values) / n) ** 0.5


def grid_scores(folds: dict[int, Moments], grid: Sequence[float]) -> list[tuple[float, float, float]]:
    """(lambda, mean held-out r2, population std) for each candidate."""
    out = []
    for lam in grid:
        scores = [s[4] for s in cv_fold_scores(folds, lam)]
        out.append((float(lam), *mean_std(scores)))
    return out


def best_of(scores: Sequence[tuple[float, float, float]]) -> tuple[float, float, float]:
    """Highest mean r2; ties to the smaller lambda."""
    return sorted(scores, key=lambda s: (-s[1], s[0]))[0]
