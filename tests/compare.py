"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(spark_df, duck_con, sql: str, digits: int = 6, columns=None):
    cols = columns or spark_df.columns
    got = Counter(tuple(_norm(v, digits) for v in row) for row in rows_of_spark(spark_df, cols))
    rel = duck_con.sql(sql)
    names = rel.columns
    index = [names.index(c) for c in cols]
    want = Counter(tuple(_norm(row[i], digits) for i in index) for row in rel.fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{len(missing)} missing, {len(extra)} extra; e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
