"""Co-occurrence statistics of entity pairs and Pearson weights.

``pair_moments`` gives, for every unordered pair of entities (users, or
items) sharing at least ``min_common`` groups (items they both rated, or users
who rated both), the count n and the sums Sa, Sb, Saa, Sbb, Sab of their
values over the shared groups. Pearson weights in either mean mode follow from
these six additive sums in one pass.

Pairs are built and summed up block by block (``operators/blocks.py``), so only
results leave a task: weights that are zero are never written or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import trunc_div
from revlens.operators.blocks import Meeting, Pairs, meet_in_blocks
from revlens.session import materialize

_SUMS = ("n", "sa", "sb", "saa", "sbb", "sab")


def named(df: DataFrame, group_col: str, entity_col: str, value_col: str) -> DataFrame:
    """Rows as g (group), e (entity) and v (value)."""
    return df.select(F.col(group_col).alias("g"), F.col(entity_col).alias("e"), F.col(value_col).cast("long").alias("v"))


def _ordered(meeting: Meeting, pairs: Pairs) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
    """Ids and sums of pairs, the smaller id first unless the pairs have a direction."""
    a, b = meeting.left.ids[pairs.a], meeting.right.ids[pairs.b]
    if meeting.directed:
        return a, b, pairs.sums
    sa, sb, saa, sbb, sab = pairs.sums
    turn = a > b
    swapped = (np.where(turn, y, x) for x, y in ((a, b), (b, a), (sa, sb), (sb, sa), (saa, sbb), (sbb, saa)))
    a, b, *sums = swapped
    return a, b, (*sums, sab)


def _focused(rows: DataFrame, focus: DataFrame | None) -> DataFrame | None:
    if focus is None:
        return None
    return rows.join(focus.select(F.col(focus.columns[0]).alias("e")).distinct(), "e", "left_semi").select(*rows.columns)


def pair_moments(
    df: DataFrame,
    group_col: str,
    entity_col: str,
    value_col: str,
    min_common: int = 2,
    focus: DataFrame | None = None,
) -> DataFrame:
    """Sums over shared groups for entity pairs with n >= ``min_common``.

    ``df`` holds one row per (entity, group) with an integral value.
    Without ``focus`` the pairs are unordered (entity_a < entity_b). With
    ``focus`` (a DataFrame whose first column lists entity ids) the pairs are
    ordered: entity_a is a focus entity and entity_b any other entity, which
    is all a prediction job needs. Returns entity_a, entity_b, n, sa, sb, saa,
    sbb, sab.
    """
    if min_common < 2:
        raise ValueError("min_common must be at least 2; pairs with one shared group carry no correlation")

    def keep(meeting: Meeting) -> Iterator[list[np.ndarray]]:
        for pairs in meeting.shared_groups(min_common):
            a, b, sums = _ordered(meeting, pairs)
            yield [a, b, pairs.n, *sums]

    rows = materialize(named(df, group_col, entity_col, value_col))
    columns = {"entity_a": "e", "entity_b": "e"} | dict.fromkeys(_SUMS, "bigint")
    return meet_in_blocks(rows, keep, columns, _focused(rows, focus))


def _deviations(mode: str, mean, n, sa, sb, saa, sbb, sab):
    """The sum of products and both sums of squares that a Pearson weight is made of, for columns or arrays.

    ``mean`` divides two whole numbers and truncates toward zero.
    """
    if mode == "truncated":
        ma, mb = mean(sa, n), mean(sb, n)
        return sab - ma * sb - mb * sa + n * ma * mb, saa - 2 * ma * sa + n * ma * ma, sbb - 2 * mb * sb + n * mb * mb
    if mode == "exact":
        return n * sab - sa * sb, n * saa - sa * sa, n * sbb - sb * sb
    raise ValueError(f"unknown mean mode {mode!r}; use 'truncated' or 'exact'")


def pearson_from_moments(m: DataFrame, mode: str = "truncated") -> DataFrame:
    """Add ``weight`` to pair moments.

    ``truncated``: the means over the shared groups are integer divisions
    truncating toward zero, m_a = Sa div n; then
    num = Sab - m_a Sb - m_b Sa + n m_a m_b,
    d_a = Saa - 2 m_a Sa + n m_a^2 (likewise d_b), all exact in 64-bit
    integers, and weight = num / (sqrt(d_a) sqrt(d_b)).
    ``exact``: textbook sample correlation,
    (n Sab - Sa Sb) / (sqrt(n Saa - Sa^2) sqrt(n Sbb - Sb^2)).
    A zero numerator (which covers zero variance and n = 1) gives weight 0.
    """
    num, da, db = _deviations(mode, trunc_div, *(F.col(c) for c in _SUMS))
    weight = F.when(num == 0, F.lit(0.0)).otherwise(num / (F.sqrt(da) * F.sqrt(db)))
    weight = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), weight))  # rounding can pass the ends
    return m.withColumn("weight", weight)


def pearson(pairs: Pairs, mode: str) -> np.ndarray:
    """The weights of ``pearson_from_moments`` for pairs within a task."""
    num, da, db = _deviations(mode, lambda total, n: np.sign(total) * (np.abs(total) // n), pairs.n, *pairs.sums)
    some = num != 0
    return np.clip(np.divide(num, np.sqrt(da) * np.sqrt(db), out=np.zeros(len(num)), where=some), -1, 1)


def pearson_weights(
    train: DataFrame,
    entity: str,
    group: str,
    mode: str = "truncated",
    focus: DataFrame | None = None,
) -> DataFrame:
    """Non-zero Pearson weights of entity pairs over shared groups.

    Unordered pairs a < b, or with ``focus`` ordered pairs (focus entity,
    other entity). Columns: entity_a, entity_b, n_common, weight.
    """

    def keep(meeting: Meeting) -> Iterator[list[np.ndarray]]:
        for pairs in meeting.shared_groups(2):
            weight = pearson(pairs, mode)
            pairs, weight = pairs.where(weight != 0), weight[weight != 0]
            a, b, _ = _ordered(meeting, pairs)
            yield [a, b, pairs.n, weight]

    rows = named(train, group, entity, "r")
    columns = {"entity_a": "e", "entity_b": "e", "n_common": "bigint", "weight": "double"}
    return meet_in_blocks(rows, keep, columns, _focused(rows, focus))


def weights_of_pairs(train: DataFrame, pairs: DataFrame, entity: str, group: str, mode: str = "truncated") -> DataFrame:
    """Non-zero Pearson weights of the given pairs (two columns of ids, in any order) only.

    Columns: entity_a, entity_b (a < b), n_common, weight.
    """
    one, two = pairs.columns[:2]
    listed = pairs.select(F.least(one, two).alias("entity_a"), F.greatest(one, two).alias("entity_b")).where("entity_a < entity_b").distinct()
    rows = named(train, group, entity, "r")
    a, b = (rows.select("g", F.col("e").alias(f"entity_{side}"), F.col("v").alias(side)) for side in "ab")
    sums = {"sa": "a", "sb": "b", "saa": "a * a", "sbb": "b * b", "sab": "a * b"}
    moments = (
        listed.join(a, "entity_a")
        .join(b, ["entity_b", "g"])
        .groupBy("entity_a", "entity_b")
        .agg(F.count(F.lit(1)).alias("n"), *(F.sum(F.expr(term)).alias(name) for name, term in sums.items()))
    )
    weights = pearson_from_moments(moments, mode).where("weight != 0")
    return weights.select("entity_a", "entity_b", F.col("n").alias("n_common"), "weight")


def both_orientations(pairs: DataFrame, a: str, b: str, left: str, right: str, value_cols=("weight",)) -> DataFrame:
    """Symmetric pairs as (left, right, values) in both orders."""
    vals = [F.col(v) for v in value_cols]
    one = pairs.select(F.col(a).alias(left), F.col(b).alias(right), *vals)
    two = pairs.select(F.col(b).alias(left), F.col(a).alias(right), *vals)
    return one.unionByName(two)


def user_pearson(train: DataFrame, mode: str = "truncated") -> DataFrame:
    """Non-zero Pearson weights of user pairs over co-rated items (user_a < user_b)."""
    return pearson_weights(train, "user_id", "item_id", mode).select(
        F.col("entity_a").alias("user_a"), F.col("entity_b").alias("user_b"), "n_common", "weight"
    )


def item_pearson(train: DataFrame, mode: str = "truncated") -> DataFrame:
    """Non-zero Pearson weights of item pairs over common raters (item_a < item_b)."""
    return pearson_weights(train, "item_id", "user_id", mode).select(
        F.col("entity_a").alias("item_a"), F.col("entity_b").alias("item_b"), "n_common", "weight"
    )
