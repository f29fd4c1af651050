"""Shared preparation of rating data: deduplication, the training split,
centring, per-user statistics, rating profiles, dense indexes and baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from revlens.functions.columns import trunc_div

CENTER = 3


def latest_ratings(ratings: DataFrame, user: str = "user_id", item: str = "item_id") -> DataFrame:
    """One row per (user, item): the greatest ``ts``, then the highest rating.

    ``max(struct(ts, rating))`` is an associative, commutative reduction, so
    Spark combines it map-side and the result is the same for any order or
    batching of the input (a late row never replaces a newer one).
    """
    return (
        ratings.groupBy(user, item)
        .agg(F.max(F.struct("ts", "rating")).alias("latest"))
        .select(user, item, F.col("latest.rating").alias("rating"), F.col("latest.ts").alias("ts"))
    )


def holdout_pairs(holdout: DataFrame) -> DataFrame:
    """Distinct (user_id, item_id) pairs of the test set."""
    return holdout.select("user_id", "item_id").distinct()


def remove_holdout(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Drop training rows whose (user_id, item_id) occurs in the test set.

    A left-anti equi-join; it shuffles on the same key as the deduplication
    that precedes it, so the training side is not shuffled twice.
    """
    return train.join(holdout_pairs(holdout), ["user_id", "item_id"], "left_anti")


def center_ratings(df: DataFrame, center: int = CENTER) -> DataFrame:
    """Add r = rating - center (the star scale's midpoint)."""
    return df.withColumn("r", (F.col("rating") - F.lit(center)).cast("int"))


def training_ratings(ratings: DataFrame, holdout: DataFrame) -> DataFrame:
    """Latest rating per pair, held-out pairs removed, centred on 3.

    Columns: user_id, item_id, rating, ts, r.
    """
    return center_ratings(remove_holdout(latest_ratings(ratings), holdout)).select(
        "user_id", "item_id", "rating", "ts", "r"
    )


def raw_training_rows(ratings: DataFrame, holdout: DataFrame) -> DataFrame:
    """Every ratings row whose pair is not held out, repeats kept (the input a
    factorisation model sees)."""
    return remove_holdout(ratings.select("user_id", "item_id", "rating", "ts"), holdout)


def user_means(train: DataFrame) -> DataFrame:
    """Per training user: n, total = sum of r, truncated and exact means."""
    return (
        train.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("r").cast("long").alias("total"))
        .select(
            "user_id",
            "n",
            "total",
            trunc_div("total", "n").alias("mean_trunc"),
            (F.col("total") / F.col("n")).alias("mean_exact"),
        )
    )


def leave_one_out_means(train: DataFrame) -> DataFrame:
    """For every training rating, the rater's mean without that item.

    ``loo_trunc`` divides by n (not n - 1) with truncation toward zero;
    ``loo_exact`` divides by n - 1 and is null when n = 1. Per-user totals are
    aggregated first and joined back, so no task has to hold all of one
    user's rows.
    """
    stats = user_means(train).select("user_id", "n", "total")
    return train.select("user_id", "item_id", "r").join(stats, "user_id").select(
        "user_id",
        "item_id",
        trunc_div(F.col("total") - F.col("r"), F.col("n")).alias("loo_trunc"),
        F.when(F.col("n") > 1, (F.col("total") - F.col("r")) / (F.col("n") - 1)).alias("loo_exact"),
    )


def rating_profiles(train: DataFrame, key: str, other: str) -> DataFrame:
    """Per ``key``: a map other -> r (sorted by ``other``), n and total."""
    return train.groupBy(key).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(other), F.col("r"))))).alias("ratings"),
        F.count(F.lit(1)).alias("n"),
        F.sum("r").cast("long").alias("total"),
    )


def item_user_sets(ratings: DataFrame, item: str = "item_id", user: str = "user_id", users_col: str = "users", size_col: str = "n_users") -> DataFrame:
    """Characteristic sets: per item the ascending distinct users and their count."""
    pairs = ratings.select(item, user).distinct()
    return pairs.groupBy(item).agg(
        F.array_sort(F.collect_list(user)).alias(users_col),
        F.count(F.lit(1)).alias(size_col),
    )


def build_baskets(df: DataFrame, basket_col: str, item_col: str, items_name: str = "items", size_name: str = "n_items") -> DataFrame:
    """Basket per ``basket_col``: ascending distinct ``item_col`` values and their count."""
    pairs = df.select(basket_col, item_col).where(F.col(item_col).isNotNull()).distinct()
    return pairs.groupBy(basket_col).agg(
        F.array_sort(F.collect_list(item_col)).alias(items_name),
        F.count(F.lit(1)).alias(size_name),
    )


def dense_index(ids: DataFrame, id_col: str, idx_col: str = "idx", num_partitions: int | None = None) -> DataFrame:
    """Give each distinct id a dense 0-based index in ascending order.

    The ids are range-partitioned (so partition k holds only ids smaller than
    those of partition k+1) and reliably checkpointed to freeze the sampled
    ranges. Only the per-partition counts - one number per partition - reach
    the driver; they become offsets, and each partition numbers its sorted
    rows locally with a partitioned window. No step puts all ids in one task.
    """
    from revlens.session import materialize

    spark = ids.sparkSession
    distinct_ids = ids.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        distinct_ids.repartitionByRange(n, id_col).withColumn("_part", F.spark_partition_id())
    )
    counts = sorted((r["_part"], r["count"]) for r in ranged.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, count in counts:
        offsets.append((part, running))
        running += count
    offset_df = spark.createDataFrame(
        offsets, StructType([StructField("_part", LongType()), StructField("_offset", LongType())])
    ) if offsets else spark.createDataFrame([], "_part long, _offset long")
    from pyspark.sql import Window

    local = F.row_number().over(Window.partitionBy("_part").orderBy(id_col)) - 1
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(offset_df.withColumn("_part", F.col("_part").cast("int"))), "_part")
        .select(id_col, (F.col("_offset") + F.col("_local")).cast("long").alias(idx_col))
    )


def distinct_ids(df: DataFrame, id_col: str) -> DataFrame:
    """The distinct non-null values of one id column."""
    return df.select(id_col).where(F.col(id_col).isNotNull()).distinct()


def decode_ids(df: DataFrame, index: DataFrame, id_col: str, idx_cols: list[str]) -> DataFrame:
    """Replace dense indexes in ``idx_cols`` by the ids of ``index`` (id_col, idx)."""
    out = df
    for c in idx_cols:
        lookup = index.select(F.col("idx").alias(c), F.col(id_col).alias(f"_{c}_id"))
        out = out.join(lookup, c).drop(c).withColumnRenamed(f"_{c}_id", c)
    return out
