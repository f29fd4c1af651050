"""Reusable column expressions built from Spark's native functions."""

from revlens.functions.columns import (
    ERROR_BUCKETS,
    clamp,
    error_bucket_index,
    is_valid_brand,
    itemset_text,
    trunc_div,
)

__all__ = [
    "ERROR_BUCKETS",
    "clamp",
    "error_bucket_index",
    "is_valid_brand",
    "itemset_text",
    "trunc_div",
]
