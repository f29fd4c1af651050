"""Ingestion jobs for the four record sets. Each reads its table with the
declared schema, writes the validated table and the quarantine below
``out_dir`` (or a fresh work folder) and returns the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.plans.common import output_dir
from revlens.sources import ingest as G
from revlens.sources.readers import read_holdout, read_json_records, read_product_meta, read_ratings, read_ratings_csv, read_reviews
from revlens.sources.schemas import PRODUCT_META_SCHEMA, REVIEWS_SCHEMA

INGEST_REVIEWS_SQL = """
SELECT * FROM reviews
WHERE asin IS NOT NULL AND trim(asin) <> '' AND overall IS NOT NULL AND overall BETWEEN 1 AND 5
"""

INGEST_PRODUCT_META_SQL = """
SELECT DISTINCT * FROM product_meta WHERE asin IS NOT NULL AND asin <> ''
"""

INGEST_RATINGS_SQL = """
SELECT user_id, item_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) AS rn
  FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 1 AND 5)
WHERE rn = 1
"""

INGEST_RATING_HOLDOUT_SQL = """
SELECT DISTINCT user_id, item_id, rating FROM rating_holdout
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5
"""


def ingest_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Usable review rows; unusable ones are quarantined with a reason."""
    base = output_dir(spark, out_dir, "reviews")
    return G.ingest_reviews(read_reviews(spark, data_dir), f"{base}/table", f"{base}/quarantine")


def ingest_product_meta(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct metadata rows; rows without asin quarantined; conflicting asins reported."""
    base = output_dir(spark, out_dir, "product_meta")
    return G.ingest_product_meta(
        read_product_meta(spark, data_dir), f"{base}/table", f"{base}/quarantine", f"{base}/conflicts"
    )


def ingest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest valid rating per (user, item), upserted into the ratings table."""
    base = output_dir(spark, out_dir, "ratings")
    return G.ingest_ratings(read_ratings(spark, data_dir), f"{base}/table", f"{base}/quarantine")


def ingest_rating_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct valid test ratings; invalid rows quarantined."""
    base = output_dir(spark, out_dir, "rating_holdout")
    return G.ingest_rating_holdout(read_holdout(spark, data_dir), f"{base}/table", f"{base}/quarantine")


# --- raw files ---------------------------------------------------------------------------


def load_reviews_json(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Add review records from JSON-lines files to the review table."""
    reviews = read_json_records(spark, path, REVIEWS_SCHEMA, keep_broken=True)
    return G.ingest_reviews(reviews, f"{out_dir}/table", f"{out_dir}/quarantine")


def load_product_meta_json(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Add product metadata from JSON-lines files to the metadata table."""
    meta = read_json_records(spark, path, PRODUCT_META_SCHEMA, keep_broken=True)
    return G.ingest_product_meta(meta, f"{out_dir}/table", f"{out_dir}/quarantine", f"{out_dir}/conflicts")


def load_ratings_csv(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Add ratings from CSV files with a header to the latest-rating table."""
    return G.ingest_ratings(read_ratings_csv(spark, path), f"{out_dir}/table", f"{out_dir}/quarantine")


def load_rating_holdout_csv(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Add test ratings from three-column CSV files to the table of test ratings."""
    return G.ingest_rating_holdout(read_ratings_csv(spark, path, with_ts=False), f"{out_dir}/table", f"{out_dir}/quarantine")
