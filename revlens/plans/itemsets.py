"""Frequent-itemset jobs over reviewer baskets (case 1), product baskets
(case 2), brand baskets and the numeric ratings.

Default supports are fractions of the basket count: 0.5% for reviewer and
rating baskets, 1% for product and brand baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import itemsets as I
from revlens.operators.prepare import build_baskets
from revlens.operators.summaries import valid_brand_products
from revlens.plans.common import output_dir, publish
from revlens.session import materialize
from revlens.sources.readers import read_product_meta, read_ratings, read_reviews
from revlens.sources.sinks import write_itemset_report

USER_BASKET_SUPPORT = 0.005
PRODUCT_BASKET_SUPPORT = 0.01
RATED_ITEMS_SUPPORT = 0.005
BRAND_BASKET_SUPPORT = 0.01
SON_CHUNKS = 2
MIN_CONFIDENCE = 0.3

USER_BASKETS_SQL = """
SELECT reviewer_id, list_sort(list(DISTINCT asin)) AS items, count(DISTINCT asin) AS n_items
FROM reviews WHERE asin IS NOT NULL GROUP BY reviewer_id
"""

PRODUCT_BASKETS_SQL = """
SELECT asin, list_sort(list(DISTINCT reviewer_id)) AS items, count(DISTINCT reviewer_id) AS n_items
FROM reviews WHERE reviewer_id IS NOT NULL GROUP BY asin
"""

BRAND_BASKETS_SQL = """
WITH b AS (SELECT DISTINCT r.reviewer_id, m.brand FROM reviews r JOIN product_meta m ON r.asin = m.asin
           WHERE m.brand IS NOT NULL AND m.brand <> '' AND m.brand <> 'null')
SELECT reviewer_id, list_sort(list(brand)) AS brands, count(*) AS n_brands FROM b GROUP BY reviewer_id
"""

_REVIEWER_BASKET_CTES = """
WITH bi AS (SELECT DISTINCT reviewer_id AS b, asin AS i FROM reviews WHERE asin IS NOT NULL),
thr AS (SELECT greatest(1, ceil(0.005 * count(DISTINCT b)))::BIGINT AS s FROM bi),
f1 AS (SELECT i, count(*) AS support FROM bi GROUP BY i HAVING count(*) >= (SELECT s FROM thr)),
f2 AS (SELECT x.i AS item_a, y.i AS item_b, count(*) AS support
       FROM bi x JOIN bi y ON x.b = y.b AND x.i < y.i
       GROUP BY x.i, y.i HAVING count(*) >= (SELECT s FROM thr))
"""

FREQUENT_SINGLE_PRODUCTS_SQL = _REVIEWER_BASKET_CTES + "SELECT i AS asin, support FROM f1"
FREQUENT_PRODUCT_PAIRS_SQL = _REVIEWER_BASKET_CTES + "SELECT item_a, item_b, support FROM f2"
APRIORI_CANDIDATES_SIZE3_SQL = _REVIEWER_BASKET_CTES + """
SELECT [p.item_a, p.item_b, q.item_b] AS items
FROM f2 p JOIN f2 q ON p.item_a = q.item_a AND p.item_b < q.item_b
WHERE EXISTS (SELECT 1 FROM f2 r WHERE r.item_a = p.item_b AND r.item_b = q.item_b)
"""

BOUGHT_TOGETHER_SUPPORT_SQL = """
WITH listed AS (SELECT list_append(related.bought_together, asin) AS codes FROM product_meta
                WHERE related.bought_together IS NOT NULL),
bundles AS (SELECT DISTINCT list_sort(list_distinct(codes)) AS items FROM listed WHERE len(list_distinct(codes)) > 1),
members AS (SELECT items, unnest(items) AS asin FROM bundles),
bought AS (SELECT items, reviewer_id FROM members JOIN (SELECT DISTINCT reviewer_id, asin FROM reviews) USING (asin)
           GROUP BY items, reviewer_id HAVING count(*) = len(items))
SELECT items, len(items) AS size, count(reviewer_id) AS support FROM bundles LEFT JOIN bought USING (items) GROUP BY items
"""


def _stored(rows: DataFrame, basket: str, item: str) -> DataFrame:
    """Distinct (basket, item) rows, computed once for all passes over them."""
    return materialize(I.basket_items(rows, basket, item))


def _reviewer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(read_reviews(spark, data_dir), "reviewer_id", "asin")


def _product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(read_reviews(spark, data_dir), "asin", "reviewer_id")


def _brand_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    reviewed = read_reviews(spark, data_dir).select("reviewer_id", "asin").distinct()
    brands = valid_brand_products(read_product_meta(spark, data_dir)).distinct()
    return _stored(reviewed.join(brands, "asin"), "reviewer_id", "brand")


def _rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(read_ratings(spark, data_dir), "user_id", "item_id")


def _support(pairs: DataFrame, fraction: float, support: int | None) -> int:
    return support if support is not None else I.support_from_fraction(I.count_baskets(pairs), fraction)


# --- baskets ----------------------------------------------------------------------------


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket case 1: the distinct products each reviewer reviewed."""
    return build_baskets(read_reviews(spark, data_dir), "reviewer_id", "asin")


def product_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket case 2: the distinct reviewers of each product."""
    return build_baskets(read_reviews(spark, data_dir), "asin", "reviewer_id")


def brand_baskets_by_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct valid brands among the products each reviewer reviewed."""
    pairs = _brand_pairs(spark, data_dir)
    return build_baskets(pairs, "basket", "item", "brands", "n_brands").withColumnRenamed("basket", "reviewer_id")


# --- Apriori levels ---------------------------------------------------------------------


def frequent_single_products(spark: SparkSession, data_dir: str, support: int | None = None) -> DataFrame:
    """Products in at least ``support`` reviewer baskets, with their counts."""
    pairs = _reviewer_pairs(spark, data_dir)
    s = _support(pairs, USER_BASKET_SUPPORT, support)
    return I.frequent_items(pairs, s).select(F.col("item").alias("asin"), F.col("support").cast("long"))


def _frequent_pairs(spark: SparkSession, data_dir: str, support: int | None) -> DataFrame:
    pairs = _reviewer_pairs(spark, data_dir)
    s = _support(pairs, USER_BASKET_SUPPORT, support)
    found = I.apriori_itemsets(pairs, s, max_size=2).where(F.col("size") == 2)
    return found.select(F.col("items")[0].alias("item_a"), F.col("items")[1].alias("item_b"), "support")


def frequent_product_pairs(spark: SparkSession, data_dir: str, support: int | None = None) -> DataFrame:
    """Product pairs reviewed together by at least ``support`` reviewers."""
    return _frequent_pairs(spark, data_dir, support)


def apriori_candidates_size3(spark: SparkSession, data_dir: str, support: int | None = None) -> DataFrame:
    """Size-3 product sets whose three 2-subsets are all frequent pairs."""
    return I.apriori_candidates(_frequent_pairs(spark, data_dir, support))


# --- complete mining ---------------------------------------------------------------------


def frequent_itemsets_user_baskets(spark: SparkSession, data_dir: str, support: int | None = None) -> DataFrame:
    """All frequent product sets over reviewer baskets with exact supports."""
    pairs = _reviewer_pairs(spark, data_dir)
    return I.apriori_itemsets(pairs, _support(pairs, USER_BASKET_SUPPORT, support))


def frequent_itemsets_product_baskets(spark: SparkSession, data_dir: str, support: int | None = None) -> DataFrame:
    """All frequent reviewer sets over product baskets with exact supports."""
    pairs = _product_pairs(spark, data_dir)
    return I.apriori_itemsets(pairs, _support(pairs, PRODUCT_BASKET_SUPPORT, support))


def frequent_itemsets_rated_items(spark: SparkSession, data_dir: str, support: int | None = None) -> DataFrame:
    """All frequent sets of item numbers rated by the same users."""
    pairs = _rating_pairs(spark, data_dir)
    return I.apriori_itemsets(pairs, _support(pairs, RATED_ITEMS_SUPPORT, support))


def frequent_brand_itemsets(spark: SparkSession, data_dir: str, support: int | None = None) -> DataFrame:
    """Frequent sets of brands reviewed by the same reviewer."""
    pairs = _brand_pairs(spark, data_dir)
    return I.apriori_itemsets(pairs, _support(pairs, BRAND_BASKET_SUPPORT, support))


def son_chunk_candidates(spark: SparkSession, data_dir: str, support: int | None = None, chunks: int = SON_CHUNKS) -> DataFrame:
    """SON pass one over reviewer baskets: itemsets locally frequent in a chunk."""
    pairs = _reviewer_pairs(spark, data_dir)
    return I.son_candidates(pairs, _support(pairs, USER_BASKET_SUPPORT, support), chunks)


def apriori_candidate_supports(spark: SparkSession, data_dir: str, support: int | None = None) -> DataFrame:
    """Every product set that mining reviewer baskets has to count, with its support."""
    pairs = _reviewer_pairs(spark, data_dir)
    return I.candidate_supports(pairs, _support(pairs, USER_BASKET_SUPPORT, support))


# --- uses of itemsets ---------------------------------------------------------------------


def _rules(pairs: DataFrame, support: int | None, min_confidence: float) -> DataFrame:
    found = I.apriori_itemsets(pairs, _support(pairs, USER_BASKET_SUPPORT, support))
    return I.association_rules(found, I.count_baskets(pairs), min_confidence)


def association_rules(
    spark: SparkSession, data_dir: str, support: int | None = None, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Which product reviewers of some products also review, with confidence and lift."""
    return _rules(_reviewer_pairs(spark, data_dir), support, min_confidence)


def association_rule_recommendations(
    spark: SparkSession, data_dir: str, support: int | None = None, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Products that association rules suggest to every reviewer, given the products reviewed so far."""
    pairs = _reviewer_pairs(spark, data_dir)
    found = I.recommend_by_rules(pairs, materialize(_rules(pairs, support, min_confidence)))
    return found.select(F.col("basket").alias("reviewer_id"), F.col("item").alias("asin"), "confidence", "n_rules")


def bought_together_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reviewers reviewed all products of each advertised bundle."""
    listed = read_product_meta(spark, data_dir).select("asin", F.col("related.bought_together").alias("others"))
    codes = F.array_distinct(F.array_compact(F.concat("others", F.array("asin"))))
    bundles = listed.select(codes.alias("items")).where(F.size("items") > 1)
    return I.given_supports(_reviewer_pairs(spark, data_dir), bundles)


# --- reports ----------------------------------------------------------------------------


def _report(spark: SparkSession, itemsets: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    report = publish(I.itemset_report(itemsets).orderBy("size"))
    write_itemset_report(report, output_dir(spark, out_dir, name))
    return report


def _son_itemsets(pairs: DataFrame, fraction: float, support: int | None) -> DataFrame:
    wanted = _support(pairs, fraction, support)
    return I.son_itemsets(pairs, wanted, I.son_chunks(wanted, SON_CHUNKS))


def son_user_basket_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, support: int | None = None) -> DataFrame:
    """Frequent product sets over reviewer baskets as the one-line-per-size text report."""
    found = _son_itemsets(_reviewer_pairs(spark, data_dir), USER_BASKET_SUPPORT, support)
    return _report(spark, found, out_dir, "son_user_baskets")


def son_product_basket_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, support: int | None = None) -> DataFrame:
    """Frequent reviewer sets over product baskets as the one-line-per-size text report."""
    found = _son_itemsets(_product_pairs(spark, data_dir), PRODUCT_BASKET_SUPPORT, support)
    return _report(spark, found, out_dir, "son_product_baskets")
