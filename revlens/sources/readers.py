"""Readers for reviews, product metadata, ratings and similar-pair files.

Every reader declares its schema. Parquet scans keep Spark's column pruning and
filter push-down: callers select only the columns they need and Catalyst pushes
that projection into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from revlens.sources.schemas import (
    HOLDOUT_SCHEMA,
    RATINGS_SCHEMA,
    SIMILAR_PAIRS_SCHEMA,
    TABLE_SCHEMAS,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables (reviews, product_meta, ratings,
    rating_holdout) from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def read_product_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_meta")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_holdout")


def read_json_records(spark: SparkSession, path: str, schema: StructType, keep_broken: bool = False) -> DataFrame:
    """Scan JSON-lines records (reviews or metadata) with a declared schema.

    With ``keep_broken`` the text of lines that are no valid record is kept in
    an added column ``raw_line``, which is null for good lines.
    """
    if keep_broken:
        schema = StructType([*schema.fields, StructField("raw_line", StringType())])
    return spark.read.schema(schema).option("columnNameOfCorruptRecord", "raw_line").json(path)


def read_ratings_csv(spark: SparkSession, path: str, with_ts: bool = True) -> DataFrame:
    """Scan a ratings CSV with a header: four columns for training files
    (user, item, rating, ts) or three for test files (user, item, rating).

    Lines with missing, extra or unreadable fields keep their text in
    ``raw_line``, which is null for good lines.
    """
    fields = (RATINGS_SCHEMA if with_ts else HOLDOUT_SCHEMA).fields
    schema = StructType([*fields, StructField("raw_line", StringType())])
    return spark.read.schema(schema).option("header", True).option("columnNameOfCorruptRecord", "raw_line").csv(path)


def read_interactions_csv(spark: SparkSession, path: str, user_col: str = "user", item_col: str = "item") -> DataFrame:
    """Scan string (user, item, ...) rows with a header; keeps the first two
    fields as strings so that codes with leading zeros survive.

    Quoted fields may hold commas, doubled quotes and line breaks. A file can
    therefore not be split: deliver large inputs as many files.
    """
    raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    first, second = raw.columns[0], raw.columns[1]
    return raw.select(F.col(first).alias(user_col), F.col(second).alias(item_col))


def read_similar_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless 'a, b, similarity' lines as unordered, distinct pairs.

    Identifiers are parsed as exact 64-bit integers. Each line becomes the pair
    (smaller, larger); lines naming one item twice are dropped; the score is
    ignored.
    """
    lines = (
        spark.read.schema(SIMILAR_PAIRS_SCHEMA)
        .option("sep", ",")
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return (
        lines.where(F.col("item_a") != F.col("item_b"))
        .select(
            F.least("item_a", "item_b").alias("item_a"),
            F.greatest("item_a", "item_b").alias("item_b"),
        )
        .distinct()
    )

