"""Neighbourhood collaborative filtering.

For each distinct held-out (user, item) pair the operators rank candidate
neighbours by Pearson weight and combine the neighbours' centred ratings:

* user-based: neighbours are other users who rated the item;
  prediction = 3 + mean_u + sum w (r_vi - loo_v) / sum |w|
* item-based: neighbours are other items the user rated;
  prediction = 3 + sum w r_uj / sum |w|

Pairs without neighbours fall back to 3 + mean_u, and users without training
ratings to 3. The top-k is a ``row_number`` window partitioned by the
(user, item) pair, which Spark evaluates with a per-partition group limit
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.columns import trunc_div
from revlens.operators.blocks import Meeting, in_order, meet_in_blocks
from revlens.operators.pairs import both_orientations, named, pearson
from revlens.operators.prepare import CENTER, holdout_pairs, user_means

TOP_K = 3


def top_k_neighbors(candidates: DataFrame, k: int = TOP_K) -> DataFrame:
    """Keep the k highest weights per (user_id, item_id).

    Ties break on the weight rounded to 9 places (descending), then on the
    neighbour id (ascending). Zero weights never qualify.
    """
    order = Window.partitionBy("user_id", "item_id").orderBy(
        F.round("weight", 9).desc(), F.col("neighbor").asc()
    )
    return (
        candidates.where(F.col("weight") != 0)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
    )


def best_neighbors(meeting: Meeting, mode: str, k: int) -> Iterator[list[np.ndarray]]:
    """For every question of a left entity about a group: the k best right entities of the group.

    Lists the entity, the group, the neighbour, its weight and its value in the group.
    """
    right = meeting.right
    group, by_group = in_order(right.group)
    begin = np.searchsorted(group, np.arange(len(meeting.groups) + 1))
    questions = np.searchsorted(meeting.asking, np.arange(len(meeting.left.ids) + 1))
    weight_of = np.zeros(len(right.ids))
    for pairs in meeting.shared_groups(2):
        weight = pearson(pairs, mode)
        found = []
        entities, start = np.unique(pairs.a, return_index=True)
        for entity, first, end in zip(entities, start, np.append(start[1:], len(pairs.a)), strict=True):
            weight_of[pairs.b[first:end]] = weight[first:end]
            for about in meeting.about[questions[entity] : questions[entity + 1]]:
                rows = by_group[begin[about] : begin[about + 1]]
                rows = rows[weight_of[right.entity[rows]] != 0]
                rounded = np.round(weight_of[right.entity[rows]], 9)
                if len(rows) > k:
                    good = rounded >= np.partition(rounded, len(rows) - k)[len(rows) - k]
                    rows, rounded = rows[good], rounded[good]
                best = rows[np.lexsort((right.ids[right.entity[rows]], -rounded))[:k]]
                other = right.entity[best]
                found.append((np.full(len(best), entity), np.full(len(best), about), other, weight_of[other], right.value[best]))
            weight_of[pairs.b[first:end]] = 0
        if found:
            entity, about, other, weight, value = (np.concatenate(column) for column in zip(*found, strict=True))
            yield [meeting.left.ids[entity], meeting.groups[about], right.ids[other], weight, value]


def nearest_candidates(train: DataFrame, holdout: DataFrame, entity: str, group: str, mode: str = "truncated", k: int = TOP_K) -> DataFrame:
    """(user_id, item_id, neighbor, weight, r_n): for every held-out pair, candidates that include its k best neighbours.

    With users as entities and items as groups, neighbours are users who rated
    the held-out item; the other way round, items that the user rated. Weights
    are looked up in the task that computes them and never stored.
    """
    rows = named(train, group, entity, "r")
    asked = holdout_pairs(holdout).select(F.col(group).alias("g"), F.col(entity).alias("e"), F.lit(None).cast("long").alias("v"))
    focus = rows.join(asked.select("e").distinct(), "e", "left_semi").select("g", "e", "v").unionByName(asked)
    columns = {entity: "e", group: "g", "neighbor": "e", "weight": "double", "r_n": "bigint"}
    found = meet_in_blocks(rows, lambda meeting: best_neighbors(meeting, mode, k), columns, focus)
    return found.select("user_id", "item_id", "neighbor", "weight", "r_n")


def directed_weights(weights: DataFrame, a: str, b: str, left: str) -> DataFrame:
    """Unordered pair weights (a < b) as directed rows (left, neighbor, weight)."""
    return both_orientations(weights, a, b, left, "neighbor")


def user_neighbor_candidates(train: DataFrame, holdout: DataFrame, weights: DataFrame) -> DataFrame:
    """(user_id, item_id, neighbor, weight, r_n): training users who rated the
    held-out item and have a non-zero weight with the user.

    ``weights`` are directed rows (user_id, neighbor, weight); they only need
    to cover the held-out users.
    """
    targets = holdout_pairs(holdout)
    raters = train.select("item_id", F.col("user_id").alias("neighbor"), F.col("r").alias("r_n"))
    return (
        targets.join(weights, "user_id")
        .where(F.col("neighbor") != F.col("user_id"))
        .join(raters, ["item_id", "neighbor"])  # never on the item alone, which may be very popular
    )


def item_neighbor_candidates(
    train: DataFrame, holdout: DataFrame, weights: DataFrame, similar_pairs: DataFrame | None = None
) -> DataFrame:
    """(user_id, item_id, neighbor, weight, r_n): items the user rated with a
    non-zero weight to the held-out item, optionally only those listed in
    ``similar_pairs`` (item_a, item_b; either order).

    ``weights`` are directed rows (item_id, neighbor, weight); they only need
    to cover the held-out items.
    """
    targets = holdout_pairs(holdout)
    rated = train.select("user_id", F.col("item_id").alias("neighbor"), F.col("r").alias("r_n"))
    if similar_pairs is not None:
        allowed = both_orientations(similar_pairs.select("item_a", "item_b"), "item_a", "item_b", "item_id", "neighbor", ())
        weights = weights.join(allowed.distinct(), ["item_id", "neighbor"], "left_semi")
    return (
        targets.join(weights, "item_id")
        .where(F.col("neighbor") != F.col("item_id"))
        .join(rated, ["user_id", "neighbor"])  # never on the user alone, who may have rated very many items
    )


def _user_baseline(train: DataFrame, mode: str) -> DataFrame:
    means = user_means(train)
    mean = F.col("mean_trunc").cast("double") if mode == "truncated" else F.col("mean_exact")
    return means.select("user_id", mean.alias("mean_u"))


def predict_user_cf(train: DataFrame, holdout: DataFrame, top: DataFrame, mode: str = "truncated") -> DataFrame:
    """User-based predictions for every distinct held-out pair.

    ``top`` is the ranked neighbour table (with r_n). The neighbour's mean
    without the target item is (total_v - r_vi) div n_v in truncated mode
    (dividing by n_v, not n_v - 1) and (total_v - r_vi) / (n_v - 1) in exact
    mode (0 when n_v = 1).
    """
    stats = user_means(train).select(F.col("user_id").alias("neighbor"), F.col("n").alias("n_v"), F.col("total").alias("t_v"))
    if mode == "truncated":
        loo = trunc_div(F.col("t_v") - F.col("r_n"), F.col("n_v")).cast("double")
    else:
        loo = F.when(F.col("n_v") > 1, (F.col("t_v") - F.col("r_n")) / (F.col("n_v") - 1)).otherwise(F.lit(0.0))
    sums = (
        top.join(stats, "neighbor")
        .withColumn("_term", F.col("weight") * (F.col("r_n") - loo))
        .groupBy("user_id", "item_id")
        .agg(F.sum("_term").alias("_num"), F.sum(F.abs("weight")).alias("_den"))
    )
    return _combine(holdout, sums, _user_baseline(train, mode), add_mean=True)


def predict_item_cf(train: DataFrame, holdout: DataFrame, top: DataFrame, mode: str = "truncated") -> DataFrame:
    """Item-based predictions for every distinct held-out pair."""
    sums = (
        top.withColumn("_term", F.col("weight") * F.col("r_n"))
        .groupBy("user_id", "item_id")
        .agg(F.sum("_term").alias("_num"), F.sum(F.abs("weight")).alias("_den"))
    )
    return _combine(holdout, sums, _user_baseline(train, mode), add_mean=False)


def _combine(holdout: DataFrame, sums: DataFrame, baseline: DataFrame, add_mean: bool) -> DataFrame:
    targets = holdout_pairs(holdout)
    joined = targets.join(sums, ["user_id", "item_id"], "left").join(baseline, "user_id", "left")
    mean_u = F.coalesce(F.col("mean_u"), F.lit(0.0))
    ratio = F.col("_num") / F.col("_den")
    if add_mean:
        pred = F.lit(float(CENTER)) + mean_u + F.coalesce(ratio, F.lit(0.0))
    else:
        pred = F.when(F.col("_den").isNotNull(), F.lit(float(CENTER)) + ratio).otherwise(F.lit(float(CENTER)) + mean_u)
    return joined.select("user_id", "item_id", pred.alias("prediction"))


def predict_user_mean(train: DataFrame, holdout: DataFrame, mode: str = "truncated") -> DataFrame:
    """Baseline: 3 + the user's mean centred rating; 3 for unseen users."""
    joined = holdout_pairs(holdout).join(_user_baseline(train, mode), "user_id", "left")
    return joined.select(
        "user_id", "item_id", (F.lit(float(CENTER)) + F.coalesce(F.col("mean_u"), F.lit(0.0))).alias("prediction")
    )


def predict_global_mean(raw_train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Baseline: the mean training rating for every held-out pair.

    The mean is one scalar from a map-side-combined aggregate; it is the only
    value that reaches the driver.
    """
    mean = raw_train.agg(F.avg("rating")).first()[0]
    return holdout_pairs(holdout).select(
        "user_id", "item_id", F.lit(mean).cast("double").alias("prediction")
    )
