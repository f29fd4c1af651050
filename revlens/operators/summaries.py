"""Rating summaries per product and per brand.

Both averages are computed from per-product partial sums. The product summary
is a plain grouped mean (Spark combines map-side, so a product holding a large
share of reviews costs one partial row per task, not a hot shuffle partition).
The brand summary first reduces reviews to one (sum, count) row per product
and only then joins metadata: the join input is one row per product, so a
heavily reviewed product cannot skew it, and the result is exactly the mean
over all (review, metadata row) pairings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.columns import is_valid_brand


def valid_brand_products(meta: DataFrame) -> DataFrame:
    """Metadata rows (asin, brand) whose brand is usable, kept as stored.

    Repeated rows stay repeated and one asin may carry several brands.
    """
    return meta.select("asin", "brand").where(is_valid_brand("brand"))


def reviews_with_brand(reviews: DataFrame, meta: DataFrame) -> DataFrame:
    """Each review paired with every valid metadata row of its product.

    A review whose product has k valid metadata rows appears k times; reviews
    of products without one are dropped (inner equi-join on the exact asin).
    """
    return (
        reviews.select("asin", "overall")
        .join(valid_brand_products(meta), "asin", "inner")
        .select("asin", "brand", "overall")
    )


def product_rating_sums(reviews: DataFrame) -> DataFrame:
    """Per product: sum and count of non-null star ratings (partial aggregates)."""
    return reviews.groupBy("asin").agg(
        F.sum("overall").alias("rating_sum"),
        F.count("overall").alias("n_rated"),
    )


def avg_rating_by_product(reviews: DataFrame) -> DataFrame:
    """Mean star rating per product (null when every rating is null).

    Every review row counts, repeats included; asin is compared exactly.
    """
    return reviews.groupBy("asin").agg(F.avg("overall").alias("rating_avg"))


def brand_rating_sums(reviews: DataFrame, meta: DataFrame) -> DataFrame:
    """Per brand: sum and count of non-null ratings over all pairings."""
    per_product = product_rating_sums(reviews)
    return (
        per_product.join(valid_brand_products(meta), "asin", "inner")
        .groupBy("brand")
        .agg(F.sum("rating_sum").alias("rating_sum"), F.sum("n_rated").alias("n_rated"))
    )


def avg_rating_by_brand(reviews: DataFrame, meta: DataFrame) -> DataFrame:
    """Mean over all reviews of a brand's products (not a mean of product means)."""
    return brand_rating_sums(reviews, meta).select(
        "brand", F.try_divide(F.col("rating_sum"), F.col("n_rated")).alias("rating_avg")
    )


def category_products(meta: DataFrame) -> DataFrame:
    """Every category a product belongs to, once each: all beginnings of its category paths.

    Paths that are null, empty or contain a null are ignored.
    """
    path = F.col("categories")
    whole = meta.where((F.size(path) > 0) & F.forall(path, lambda name: name.isNotNull())).select("asin", "categories").distinct()
    beginnings = F.transform(F.sequence(F.lit(1), F.size(path)), lambda n: F.slice(path, 1, n))
    return whole.select("asin", F.explode(beginnings).alias("category")).distinct()


def top_products_by_category(reviews: DataFrame, meta: DataFrame, k: int = 10) -> DataFrame:
    """The k best-rated products of every category.

    A product's average is drawn towards the mean of its category by as many
    imagined ratings of that mean as a product of the category has on average,
    so a few good ratings don't outdo many. Ties go to the smaller asin.
    """
    rated = product_rating_sums(reviews).where(F.col("n_rated") > 0)
    members = category_products(meta).join(rated, "asin")
    totals = members.groupBy("category").agg(
        (F.sum("rating_sum") / F.sum("n_rated")).alias("mean"), F.avg("n_rated").alias("weight")
    )
    score = (F.col("weight") * F.col("mean") + F.col("rating_sum")) / (F.col("weight") + F.col("n_rated"))
    scored = members.join(totals, "category").select("category", "asin", F.col("n_rated").alias("n_ratings"), score.alias("score"))
    best_first = Window.partitionBy("category").orderBy(F.round("score", 9).desc(), "asin")
    ranked = scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("category", "rank", "asin", "n_ratings", "score")
