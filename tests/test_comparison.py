"""Housing models compared on the same folds, against least squares worked out with NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.plans import comparison
from tessera.plans.housing import housing_split


@pytest.fixture(scope="module")
def split(spark, data_root):
    """Training rows in order of their key, and test rows: rm and target."""
    rows = housing_split(spark, f"{data_root}/sf0.01").select("house_id", "rm", "target", "split").collect()
    return [np.array([(r.rm, r.target) for r in sorted(rows) if r.split == s]) for s in ("train", "test")]


def line_r2(fitted, scored) -> float:
    slope, start = np.polyfit(*fitted.T, 1)
    x, y = scored.T
    return 1 - np.mean((y - start - slope * x) ** 2) / np.var(y)


def test_models_on_the_same_folds(spark, sf001, split):
    rows = {r.model: r for r in comparison.compare_housing_models(spark, sf001).collect()}
    assert set(rows) == {"line", "boosted", "forest", "svr"} and not rows["line"].is_best
    assert all(r.mean_mae <= r.mean_rmse for r in rows.values())
    train, test = split
    parts = np.array_split(train, 5)
    scores = [line_r2(np.concatenate(parts[:i] + parts[i + 1:]), parts[i]) for i in range(5)]
    line = rows["line"]
    assert np.allclose([line.mean_r2, line.std_r2, line.test_r2], [np.mean(scores), np.std(scores), line_r2(train, test)])


def test_more_rows_help_boosted_trees(spark, sf001, split):
    rows = {(r.model, r.step): r for r in comparison.housing_learning_curve(spark, sf001).collect()}
    assert len(rows) == 10 and rows["boosted", 5].test_r2 > rows["boosted", 1].test_r2
    parts = np.array_split(split[0], 5)
    if len({len(p) for p in parts}) == 1:  # Then the last step learns from all rows of the other folds.
        scores = [line_r2(np.concatenate(parts[:i] + parts[i + 1:]), parts[i]) for i in range(5)]
        assert np.isclose(rows["line", 5].test_r2, np.mean(scores))
