"""Rating-prediction jobs: the training split, per-user statistics, Pearson
weights, neighbour lists, neighbourhood predictions, baselines and accuracy.

All of them read the ratings and rating_holdout tables. The training split is
the latest rating per (user, item) with held-out pairs removed, centred on 3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import neighborhood as N
from revlens.operators import prepare as P
from revlens.operators.biases import fit_biases, predict_biases
from revlens.operators.evaluate import evaluate_predictions
from revlens.operators.pairs import pearson_weights
from revlens.plans.common import load_training, output_dir, publish
from revlens.sources.readers import read_holdout, read_ratings
from revlens.sources.sinks import write_accuracy_report, write_triples



# --- training split and statistics -------------------------------------------------


def training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest rating per (user, item), held-out pairs removed, r = rating - 3."""
    return P.training_ratings(read_ratings(spark, data_dir), read_holdout(spark, data_dir))


def user_centered_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training user: n, total, truncated mean and exact mean of r."""
    train, _ = load_training(spark, data_dir)
    return P.user_means(train)


def neighbor_loo_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every training rating, the rater's mean without that item."""
    train, _ = load_training(spark, data_dir)
    return P.leave_one_out_means(train)


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training user: map item -> r, n and total."""
    train, _ = load_training(spark, data_dir)
    return P.rating_profiles(train, "user_id", "item_id")


def item_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training item: map user -> r, n and total."""
    train, _ = load_training(spark, data_dir)
    return P.rating_profiles(train, "item_id", "user_id")


def holdout_cold_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out pairs whose user or item has no training rating."""
    train, holdout = load_training(spark, data_dir)
    users = train.select("user_id").distinct().withColumn("user_seen", F.lit(True))
    items = train.select("item_id").distinct().withColumn("item_seen", F.lit(True))
    flagged = (
        P.holdout_pairs(holdout)
        .join(users, "user_id", "left")
        .join(items, "item_id", "left")
        .select(
            "user_id",
            "item_id",
            F.coalesce("user_seen", F.lit(False)).alias("user_seen"),
            F.coalesce("item_seen", F.lit(False)).alias("item_seen"),
        )
    )
    return flagged.where(~F.col("user_seen") | ~F.col("item_seen"))


# --- weights --------------------------------------------------------------------------


def _user_weights(train: DataFrame, mode: str = "truncated") -> DataFrame:
    return pearson_weights(train, entity="user_id", group="item_id", mode=mode).select(
        F.col("entity_a").alias("user_a"), F.col("entity_b").alias("user_b"), "n_common", "weight"
    )


def _item_weights(train: DataFrame, mode: str = "truncated") -> DataFrame:
    return pearson_weights(train, entity="item_id", group="user_id", mode=mode).select(
        F.col("entity_a").alias("item_a"), F.col("entity_b").alias("item_b"), "n_common", "weight"
    )


def user_pearson_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero truncated-mean Pearson weights of training user pairs."""
    train, _ = load_training(spark, data_dir)
    return _user_weights(train)


def item_pearson_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero truncated-mean Pearson weights of training item pairs."""
    train, _ = load_training(spark, data_dir)
    return _item_weights(train)


def user_pearson_weights_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero textbook Pearson correlations of training user pairs."""
    train, _ = load_training(spark, data_dir)
    return _user_weights(train, "exact")


# --- neighbours and predictions -------------------------------------------------------


def _top_users(train: DataFrame, holdout: DataFrame, mode: str = "truncated", k: int = N.TOP_K) -> DataFrame:
    return N.top_k_neighbors(N.nearest_candidates(train, holdout, "user_id", "item_id", mode, k), k)


def _top_items(train: DataFrame, holdout: DataFrame, mode: str = "truncated") -> DataFrame:
    return N.top_k_neighbors(N.nearest_candidates(train, holdout, "item_id", "user_id", mode))


_NEIGHBOR_COLUMNS = ["user_id", "item_id", "neighbor", "weight", "rank"]


def top_user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three most correlated other users who rated each held-out item."""
    train, holdout = load_training(spark, data_dir)
    return _top_users(train, holdout).select(*_NEIGHBOR_COLUMNS)


def top_item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three items the user rated that correlate most with the held-out item."""
    train, holdout = load_training(spark, data_dir)
    return _top_items(train, holdout).select(*_NEIGHBOR_COLUMNS)


def user_cf_predictions(spark: SparkSession, data_dir: str, mode: str = "truncated") -> DataFrame:
    train, holdout = load_training(spark, data_dir)
    return N.predict_user_cf(train, holdout, publish(_top_users(train, holdout, mode)), mode)


def item_cf_predictions(spark: SparkSession, data_dir: str, mode: str = "truncated") -> DataFrame:
    train, holdout = load_training(spark, data_dir)
    return N.predict_item_cf(train, holdout, publish(_top_items(train, holdout, mode)), mode)


def write_prediction_outputs(spark: SparkSession, predictions: DataFrame, holdout: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Publish predictions as 'user, item, prediction' lines plus the accuracy report."""
    result = publish(predictions.orderBy("user_id", "item_id"))
    base = output_dir(spark, out_dir, name)
    write_triples(result, f"{base}/predictions", ("user_id", "item_id", "prediction"))
    write_accuracy_report(evaluate_predictions(holdout, result), f"{base}/accuracy")
    return result


def user_cf_prediction_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """User-based predictions of held-out ratings (truncated means), with reports."""
    preds = user_cf_predictions(spark, data_dir)
    return write_prediction_outputs(spark, preds, read_holdout(spark, data_dir), out_dir, "user_cf")


def item_cf_prediction_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Item-based predictions of held-out ratings (truncated means), with reports."""
    preds = item_cf_predictions(spark, data_dir)
    return write_prediction_outputs(spark, preds, read_holdout(spark, data_dir), out_dir, "item_cf")


def user_cf_exact_means_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-based predictions with real-valued means everywhere."""
    return user_cf_predictions(spark, data_dir, "exact")


def item_cf_exact_means_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-based predictions with real-valued means in weights and fallback."""
    return item_cf_predictions(spark, data_dir, "exact")


# --- accuracy -------------------------------------------------------------------------


def user_cf_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error histogram and RMSE of user-based predictions."""
    return evaluate_predictions(read_holdout(spark, data_dir), user_cf_predictions(spark, data_dir))


def item_cf_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error histogram and RMSE of item-based predictions."""
    return evaluate_predictions(read_holdout(spark, data_dir), item_cf_predictions(spark, data_dir))


def baseline_user_mean_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of predicting 3 + the user's truncated mean."""
    train, holdout = load_training(spark, data_dir)
    return evaluate_predictions(holdout, N.predict_user_mean(train, holdout))


def global_mean_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of predicting the mean training rating for every pair."""
    holdout = read_holdout(spark, data_dir)
    raw = P.raw_training_rows(read_ratings(spark, data_dir), holdout)
    return evaluate_predictions(holdout, N.predict_global_mean(raw, holdout))


def user_cf_topk_sweep(spark: SparkSession, data_dir: str, max_k: int = 10) -> DataFrame:
    """Accuracy of user-based prediction (truncated means) for every neighbourhood
    size k = 1..max_k: one row per k with the scored count and RMSE.

    Neighbours are ranked once; each ranked neighbour row is fanned out to
    every k >= its rank, so a single grouped aggregate yields the sums for all
    k at once.
    """
    from revlens.functions.columns import trunc_div

    train, holdout = load_training(spark, data_dir)
    top = publish(_top_users(train, holdout, k=max_k))
    stats = P.user_means(train).select(
        F.col("user_id").alias("neighbor"), F.col("n").alias("n_v"), F.col("total").alias("t_v")
    )
    loo = trunc_div(F.col("t_v") - F.col("r_n"), F.col("n_v")).cast("double")
    sums = (
        top.join(stats, "neighbor")
        .withColumn("_term", F.col("weight") * (F.col("r_n") - loo))
        .withColumn("k", F.explode(F.sequence(F.col("rank"), F.lit(max_k))))
        .groupBy("user_id", "item_id", "k")
        .agg(F.sum("_term").alias("_num"), F.sum(F.abs("weight")).alias("_den"))
    )
    means = P.user_means(train).select("user_id", F.col("mean_trunc").cast("double").alias("mean_u"))
    targets = P.holdout_pairs(holdout).withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(max_k))))
    preds = (
        targets.join(sums, ["user_id", "item_id", "k"], "left")
        .join(means, "user_id", "left")
        .select(
            "user_id",
            "item_id",
            "k",
            (F.lit(3.0) + F.coalesce("mean_u", F.lit(0.0)) + F.coalesce(F.col("_num") / F.col("_den"), F.lit(0.0))).alias(
                "prediction"
            ),
        )
    )
    truth = holdout.select("user_id", "item_id", "rating").distinct()
    errors = truth.join(preds, ["user_id", "item_id"]).withColumn(
        "e", F.abs(F.round(F.col("prediction"), 6) - F.col("rating"))
    )
    return errors.groupBy("k").agg(
        F.count(F.lit(1)).alias("scored"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse")
    )


def rating_bias_prediction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predictions from the mean rating and one offset per user and item, with reports."""
    train, holdout = load_training(spark, data_dir)
    return write_prediction_outputs(spark, predict_biases(fit_biases(train), holdout), holdout, out_dir, "rating_bias")
