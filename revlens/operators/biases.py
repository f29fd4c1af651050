"""Rating prediction from one offset per user and one per item.

The offsets minimise the squared error of mean + user offset + item offset, plus
``reg_param`` times the sum of squared offsets. Given the item offsets, each
user's follows from the user's own ratings, which leaves linear equations in
the item offsets alone. Conjugate gradients solve them: a step adds up item
values per user and user values per item, and only sums over all items reach
the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import clamp
from revlens.operators.prepare import holdout_pairs
from revlens.session import materialize


@dataclass
class Biases:
    mean: float
    users: DataFrame  # user_id, user_bias
    items: DataFrame  # item_id, item_bias


def _dealt_by_user(edges: DataFrame) -> DataFrame:
    """The ratings, kept dealt by user, so that joining values of users shuffles no ratings."""
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return edges.select("user_id", "item_id", "weight").repartition(partitions, "user_id").persist()


def _spread(edges: DataFrame, items: DataFrame, value: str) -> DataFrame:
    """For every item, the sum over its users of what ``value`` adds up to over a user's items, divided by the user's weight."""
    found = edges.select("user_id", "item_id").join(items.select("item_id", value), "item_id")
    per_user = found.groupBy("user_id").agg(F.sum(value).alias("total"))
    return edges.join(per_user, "user_id").groupBy("item_id").agg(F.sum(F.col("total") / F.col("weight")).alias("spread"))


def fit_biases(train: DataFrame, reg_param: float = 0.5, tolerance: float = 1e-4, max_steps: int = 200) -> Biases:
    """Fit offsets to rows of user_id, item_id and rating, one per pair.

    No offset is further than ``tolerance`` from the exact minimum. Without
    rows the mean is 3 and there are no offsets.
    """
    mean = train.agg(F.avg("rating")).first()[0]
    mean = 3.0 if mean is None else mean
    rows = train.select("user_id", "item_id", (F.col("rating") - F.lit(mean)).alias("error"))
    users = rows.groupBy("user_id").agg((F.count(F.lit(1)) + F.lit(reg_param)).alias("weight"), F.sum("error").alias("total"))
    edges = materialize(rows.join(users, "user_id"))

    # Per item: its equation's diagonal and right side, and the least by which the diagonal outweighs the rest of its row.
    one = F.lit(1.0) / F.col("weight")
    state = edges.groupBy("item_id").agg(
        (F.count(F.lit(1)) + F.lit(reg_param)).alias("own"),
        (F.count(F.lit(1)) + F.lit(reg_param) - F.sum(one)).alias("diagonal"),
        (F.lit(reg_param) + F.lit(reg_param) * F.sum(one)).alias("margin"),
        F.sum(F.col("error") - F.col("total") / F.col("weight")).alias("residual"),
    )
    scaled = F.col("residual") / F.col("diagonal")
    state = materialize(state.withColumn("bias", F.lit(0.0)).withColumn("direction", scaled))
    edges = _dealt_by_user(edges)

    def sums(table: DataFrame, *columns: Column) -> list[float]:
        return [value or 0.0 for value in table.agg(*columns).first()]

    worst = F.max(F.abs(F.col("residual")) / F.col("margin"))
    size, error = sums(state, F.sum(F.col("residual") * scaled), worst)
    for _ in range(max_steps):
        if error <= tolerance:
            break
        product = F.col("own") * F.col("direction") - F.col("spread")
        moved = materialize(state.join(_spread(edges, state, "direction"), "item_id").withColumn("product", product).drop("spread"))
        step = size / sums(moved, F.sum(F.col("direction") * F.col("product")))[0]
        moved = moved.withColumns(
            {"bias": F.col("bias") + step * F.col("direction"), "residual": F.col("residual") - step * F.col("product")}
        ).drop("product")
        before = size
        size, error = sums(moved, F.sum(F.col("residual") * scaled), worst)
        state = materialize(moved.withColumn("direction", scaled + F.lit(size / before) * F.col("direction")))
    else:
        if error > tolerance:
            raise RuntimeError(f"offsets are still up to {error} from the minimum after {max_steps} steps")

    items = state.select("item_id", F.col("bias").alias("item_bias"))
    others = edges.join(items, "item_id").groupBy("user_id").agg(F.sum("item_bias").alias("items"))
    own = (F.col("total") - F.col("items")) / F.col("weight")
    users = materialize(users.join(others, "user_id").select("user_id", own.alias("user_bias")))
    edges.unpersist()
    return Biases(mean, users, items)


def predict_biases(fitted: Biases, pairs: DataFrame, low: float = 1.0, high: float = 5.0) -> DataFrame:
    """Predict distinct (user_id, item_id) pairs; unseen users and items have offset 0."""
    known = holdout_pairs(pairs).join(fitted.users, "user_id", "left").join(fitted.items, "item_id", "left")
    total = F.lit(fitted.mean) + F.coalesce("user_bias", F.lit(0.0)) + F.coalesce("item_bias", F.lit(0.0))
    return known.select("user_id", "item_id", clamp(total, low, high).alias("prediction"))
