"""Rating summary jobs: product and brand averages and their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import summaries as S
from revlens.plans.common import output_dir, publish
from revlens.sources.readers import read_product_meta, read_reviews
from revlens.sources.sinks import write_summary_csv

VALID_BRAND_PRODUCTS_SQL = """
SELECT asin, brand FROM product_meta
WHERE brand IS NOT NULL AND brand <> '' AND brand <> 'null'
"""

REVIEWS_WITH_BRAND_SQL = """
SELECT r.asin, m.brand, r.overall
FROM reviews r JOIN product_meta m ON r.asin = m.asin
WHERE m.brand IS NOT NULL AND m.brand <> '' AND m.brand <> 'null'
"""

PRODUCT_AVERAGE_SQL = """
SELECT asin, avg(overall) AS rating_avg FROM reviews GROUP BY asin ORDER BY asin
"""

BRAND_AVERAGE_SQL = """
SELECT m.brand, avg(r.overall) AS rating_avg
FROM reviews r JOIN product_meta m ON r.asin = m.asin
WHERE m.brand IS NOT NULL AND m.brand <> '' AND m.brand <> 'null'
GROUP BY m.brand ORDER BY m.brand
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = """
WITH paths AS (SELECT asin, categories, unnest(range(1, len(categories) + 1)) AS n FROM product_meta
               WHERE list_aggregate(categories, 'count') = len(categories)),
members AS (SELECT DISTINCT asin, categories[1:n] AS category FROM paths),
rated AS (SELECT asin, count(overall) AS n_ratings, sum(overall) AS total FROM reviews GROUP BY asin HAVING count(overall) > 0),
drawn AS (SELECT category, asin, n_ratings, total, avg(n_ratings) OVER c AS m, sum(total) OVER c / sum(n_ratings) OVER c AS mean
          FROM members JOIN rated USING (asin) WINDOW c AS (PARTITION BY category)),
scored AS (SELECT category, asin, n_ratings, (m * mean + total) / (m + n_ratings) AS score FROM drawn)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY round(score, 9) DESC, asin) AS rank, asin, n_ratings, score
FROM scored QUALIFY rank <= 10
"""


def valid_brand_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata rows with a usable brand, as the brand summary needs them."""
    return S.valid_brand_products(read_product_meta(spark, data_dir))


def reviews_with_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review paired with the brand of each valid metadata row of its product."""
    return S.reviews_with_brand(read_reviews(spark, data_dir), read_product_meta(spark, data_dir))


def product_average_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean star rating per product, written as a CSV folder sorted by asin."""
    result = publish(S.avg_rating_by_product(read_reviews(spark, data_dir)).orderBy("asin"))
    write_summary_csv(result, output_dir(spark, out_dir, "product_average"), order_by=["asin"])
    return result


def brand_average_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean star rating per brand, written as a CSV folder sorted by brand."""
    result = publish(
        S.avg_rating_by_brand(read_reviews(spark, data_dir), read_product_meta(spark, data_dir)).orderBy("brand")
    )
    write_summary_csv(result, output_dir(spark, out_dir, "brand_average"), order_by=["brand"])
    return result


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated products of every category and subcategory."""
    return S.top_products_by_category(read_reviews(spark, data_dir), read_product_meta(spark, data_dir))
