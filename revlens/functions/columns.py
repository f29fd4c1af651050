"""Column expressions shared by the operators.

All of them are plain Catalyst expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the five absolute-error buckets of an accuracy report, in order.
ERROR_BUCKETS = [">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_brand(brand="brand") -> Column:
    """A brand is usable when it is not null, not empty and not the text 'null'.

    Values are compared as stored: no trimming and no case folding, so ' ',
    'NULL' and ' Acme ' are valid brands distinct from 'Acme'.
    """
    b = _col(brand)
    return b.isNotNull() & (b != F.lit("")) & (b != F.lit("null"))


def trunc_div(numerator, denominator) -> Column:
    """Integer division truncating toward zero (so -1 div 5 = 0, -7 div 2 = -3).

    ``a - a % b`` is an exact multiple of ``b`` because Spark's remainder takes
    the sign of the dividend, so the quotient is exact for |a| < 2**53.
    The caller guarantees a non-zero denominator.
    """
    a = _col(numerator)
    b = _col(denominator)
    return ((a - a % b) / b).cast("long")


def clamp(value, low: float = 1.0, high: float = 5.0) -> Column:
    """Limit a value to [low, high]."""
    v = _col(value)
    return F.when(v < low, F.lit(low)).when(v > high, F.lit(high)).otherwise(v)


def error_bucket_index(abs_error) -> Column:
    """Bucket 0..4 of an absolute error: [0,1), [1,2), [2,3), [3,4), [4, inf).

    NaN sorts above every number in Spark, so a NaN error lands in the last
    bucket.
    """
    e = _col(abs_error)
    return F.least(F.floor(e), F.lit(4)).cast("int")


def itemset_text(items) -> Column:
    """Render an itemset as ('a', 'b'); a singleton is ('a')."""
    quoted = F.transform(_col(items), lambda x: F.concat(F.lit("'"), x.cast("string"), F.lit("'")))
    return F.concat(F.lit("("), F.array_join(quoted, ", "), F.lit(")"))
