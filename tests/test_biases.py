"""Rating offsets against a direct solution of the same least-squares problem."""

import numpy as np
import pytest

from revlens.operators.biases import _dealt_by_user, _spread, fit_biases, predict_biases
from revlens.operators.prepare import training_ratings
from revlens.plans import neighborhood
from tests.conftest import sf_dir


def solved_directly(train, holdout, reg_param=0.5):
    """Predictions by solving the normal equations of all offsets at once."""
    users, items = (np.unique(train[name]) for name in ("user_id", "item_id"))
    user, item = np.searchsorted(users, train["user_id"]), np.searchsorted(items, train["item_id"]) + len(users)
    mean = train["rating"].mean() if len(train) else 3.0
    size = len(users) + len(items)
    left = np.eye(size) * reg_param + np.diag(np.bincount(np.concatenate([user, item]), minlength=size))
    left[user, item] = left[item, user] = 1
    right = np.bincount(np.concatenate([user, item]), np.tile(train["rating"] - mean, 2), size)
    offsets = np.linalg.solve(left, right)
    of_user, of_item = dict(zip(users, offsets, strict=False)), dict(zip(items, offsets[len(users) :], strict=True))
    pairs = set(zip(holdout["user_id"], holdout["item_id"], strict=True))
    return {(u, i): min(5, max(1, mean + of_user.get(u, 0) + of_item.get(i, 0))) for u, i in pairs}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_predictions_equal_direct_solution(spark, sf):
    ratings, holdout = (spark.read.parquet(f"{sf_dir(sf)}/{name}.parquet") for name in ("ratings", "rating_holdout"))
    want = solved_directly(training_ratings(ratings, holdout).toPandas(), holdout.toPandas())
    found = neighborhood.rating_bias_prediction(spark, sf_dir(sf)).collect()
    assert len(found) == len(want)
    assert {(r.user_id, r.item_id): r.prediction for r in found} == pytest.approx(want, abs=5e-4)


def test_without_ratings(spark):
    empty = spark.createDataFrame([], "user_id long, item_id long, rating int")
    pairs = spark.createDataFrame([(1, 2)], "user_id long, item_id long")
    assert [tuple(row) for row in predict_biases(fit_biases(empty), pairs).collect()] == [(1, 2, 3.0)]


def test_ratings_are_not_dealt_by_user_in_every_step(spark):
    edges = _dealt_by_user(spark.range(1000).selectExpr("id % 90 AS user_id", "id AS item_id", "1.5D AS weight"))
    step = _spread(edges, spark.range(1000).selectExpr("id AS item_id", "1D AS direction"), "direction")
    plan = step._jdf.queryExecution().executedPlan().toString()
    edges.unpersist()
    # Only the sums per user are shuffled; before them, ratings are at most dealt by item.
    assert sum("hashpartitioning(user_id" in line and "ENSURE_REQUIREMENTS" in line for line in plan.splitlines()) <= 1
