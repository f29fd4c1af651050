"""Declared schemas of the input record sets.

Inputs are always read with these schemas, never by inference, so a drifting
source fails loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

REVIEWS_SCHEMA = StructType(
    [
        StructField("reviewer_id", StringType()),
        StructField("asin", StringType()),
        StructField("reviewer_name", StringType()),
        StructField("helpful", ArrayType(LongType())),
        StructField("review_text", StringType()),
        StructField("overall", DoubleType()),
        StructField("summary", StringType()),
        StructField("unix_review_time", LongType()),
        StructField("review_time", StringType()),
    ]
)

PRODUCT_META_SCHEMA = StructType(
    [
        StructField("asin", StringType()),
        StructField("title", StringType()),
        StructField("brand", StringType()),
        StructField("price", DoubleType()),
        StructField("categories", ArrayType(StringType())),
        StructField(
            "sales_rank",
            StructType([StructField("category", StringType()), StructField("rank", LongType())]),
        ),
        StructField(
            "related",
            StructType(
                [
                    StructField("also_bought", ArrayType(StringType())),
                    StructField("also_viewed", ArrayType(StringType())),
                    StructField("bought_together", ArrayType(StringType())),
                ]
            ),
        ),
    ]
)

RATINGS_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("rating", IntegerType()),
        StructField("ts", LongType()),
    ]
)

HOLDOUT_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("rating", IntegerType()),
    ]
)

SIMILAR_PAIRS_SCHEMA = StructType(
    [
        StructField("item_a", LongType()),
        StructField("item_b", LongType()),
        StructField("similarity", DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "reviews": REVIEWS_SCHEMA,
    "product_meta": PRODUCT_META_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "rating_holdout": HOLDOUT_SCHEMA,
}
