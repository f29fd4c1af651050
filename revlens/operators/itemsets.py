"""Frequent-itemset mining: Apriori levels and the two-pass SON algorithm.

Baskets are given in long form, one row per (basket, item). Support is an
absolute basket count compared with >=.

Counting uses occurrence lists: level k keeps one row per (basket, frequent
k-itemset contained in it). Extending a row appends every frequent item of the
basket that sorts after the itemset's last item. Pairs are counted on the way,
without being stored. From size 3 on, candidates come first: only sets whose
subsets are all frequent are stored and counted. Counts are combined map-side,
so a popular itemset does not concentrate in one task. Each basket's frequent
items travel as one sorted array joined to the occurrence rows, so no step
gathers all occurrences of a basket into one task. Every level is
checkpointed, which keeps the iterative lineage short.

SON splits the baskets into chunks by a hash of the basket key. Pass one mines
each chunk with the proportional threshold (count * total_baskets >=
support * chunk_baskets) using the same level-wise procedure keyed by
(chunk, itemset); the union of local results contains every globally frequent
itemset. Pass two counts exactly those candidates over all baskets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import itemset_text
from revlens.session import materialize

#: Fewest baskets of a chunk that make a set a candidate; with one or two, nearly every set would be.
LOCAL_SUPPORT = 8


def basket_items(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Distinct (basket, item) rows with non-null keys."""
    return (
        df.select(F.col(basket_col).alias("basket"), F.col(item_col).alias("item"))
        .where(F.col("basket").isNotNull() & F.col("item").isNotNull())
        .distinct()
    )


def count_baskets(pairs: DataFrame) -> int:
    """Number of distinct baskets (one scalar to the driver)."""
    return pairs.select(F.countDistinct("basket")).first()[0]


def support_from_fraction(n_baskets: int, fraction: float) -> int:
    """Absolute support ceil(fraction * n_baskets), at least 1."""
    return max(1, int(math.ceil(fraction * n_baskets - 1e-9)))


def _check_support(support: int) -> None:
    if support < 1:
        raise ValueError("support must be an absolute basket count of at least 1")


def frequent_items(pairs: DataFrame, support: int) -> DataFrame:
    """Items found in at least ``support`` baskets: (item, support)."""
    _check_support(support)
    return pairs.groupBy("item").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= support)


def _extend(occ: DataFrame, basket_arrays: DataFrame, keys: list[str]) -> DataFrame:
    """Append each later frequent item of the basket to every occurrence row."""
    joined = occ.join(basket_arrays, keys + ["basket"])
    later = F.filter(F.col("fitems"), lambda x: x > F.element_at(F.col("items"), -1))
    return joined.select(*keys, "basket", F.explode(later).alias("_next"), "items").select(
        *keys, "basket", F.concat(F.col("items"), F.array(F.col("_next"))).alias("items")
    )


def _levels(pairs: DataFrame, threshold, keys: list[str], allowed=None, max_size: int | None = None):
    """Yield frequent itemsets level by level as DataFrames (keys..., items, support).

    ``threshold`` is an int, or a (DataFrame, column) pair giving a per-key
    threshold. ``allowed(k)`` optionally returns a DataFrame of itemsets
    (keys..., items) that may be counted at level k.
    """

    def keep(counted: DataFrame) -> DataFrame:
        if isinstance(threshold, int):
            return counted.where(F.col("support") >= threshold)
        table, column = threshold
        return counted.join(F.broadcast(table), keys).where(F.col("support") >= F.col(column)).drop(column)

    singles = pairs.select(*keys, "basket", F.array(F.col("item")).alias("items"))
    if allowed is not None:
        singles = singles.join(allowed(1), keys + ["items"], "left_semi")
    level = materialize(keep(singles.groupBy(*keys, "items").agg(F.count(F.lit(1)).alias("support"))))
    k = 1
    if level.isEmpty():
        return
    yield level
    frequent_pairs = pairs.join(
        level.select(*keys, F.col("items")[0].alias("item")), keys + ["item"], "left_semi"
    )
    basket_arrays = materialize(
        frequent_pairs.groupBy(*keys, "basket").agg(F.array_sort(F.collect_list("item")).alias("fitems"))
    )
    occ = basket_arrays.select(*keys, "basket", F.explode("fitems").alias("item")).select(
        *keys, "basket", F.array("item").alias("items")
    )
    while max_size is None or k < max_size:
        k += 1
        ext = _extend(occ, basket_arrays, keys)
        if allowed is not None or k > 2:
            candidates = grown_sets(level.select(*keys, "items"), k, keys) if allowed is None else allowed(k)
            ext = materialize(ext.join(candidates, keys + ["items"], "left_semi"))
        level = materialize(keep(ext.groupBy(*keys, "items").agg(F.count(F.lit(1)).alias("support"))))
        if level.isEmpty():
            return
        yield level
        occ = ext.join(level.select(*keys, "items"), keys + ["items"], "left_semi")


def _with_size(df: DataFrame) -> DataFrame:
    return df.select("items", F.size("items").alias("size"), F.col("support").cast("long").alias("support"))


def apriori_itemsets(pairs: DataFrame, support: int, max_size: int | None = None) -> DataFrame:
    """All frequent itemsets (items sorted ascending, size, support) by Apriori."""
    _check_support(support)
    levels = [_with_size(level) for level in _levels(pairs, support, [], max_size=max_size)]
    return _union_all(levels, pairs)


def _union_all(levels: list[DataFrame], pairs: DataFrame) -> DataFrame:
    if not levels:
        item_type = pairs.schema["item"].dataType.simpleString()
        return pairs.sparkSession.createDataFrame([], f"items array<{item_type}>, size int, support bigint")
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def assign_chunks(pairs: DataFrame, n_chunks: int) -> DataFrame:
    """Add ``chunk`` = hash of the basket key modulo ``n_chunks``."""
    return pairs.withColumn("chunk", F.pmod(F.xxhash64("basket"), F.lit(n_chunks)).cast("int"))


def son_candidates(pairs: DataFrame, support: int, n_chunks: int = 2) -> DataFrame:
    """SON pass one: distinct itemsets that are locally frequent in some chunk.

    A chunk holding b of the B baskets uses the proportional threshold: an
    itemset with local count c qualifies when c * B >= support * b. Many
    chunks at a small support make that threshold, and the pass, useless: with
    a threshold of 1 every subset of a basket qualifies. Columns: items, size.
    """
    _check_support(support)
    chunked = assign_chunks(pairs, n_chunks)
    total = count_baskets(pairs)
    sizes = chunked.groupBy("chunk").agg(F.countDistinct("basket").alias("_b"))
    thresholds = sizes.select(
        "chunk", F.ceil(F.lit(support) * F.col("_b") / F.lit(max(total, 1))).cast("long").alias("_min")
    )
    thresholds = materialize(thresholds)
    local = [level.select("items") for level in _levels(chunked, (thresholds, "_min"), ["chunk"])]
    if not local:
        item_type = pairs.schema["item"].dataType.simpleString()
        return pairs.sparkSession.createDataFrame([], f"items array<{item_type}>, size int")
    out = local[0]
    for level in local[1:]:
        out = out.unionByName(level)
    return materialize(out.distinct().select("items", F.size("items").alias("size")))


def son_itemsets(pairs: DataFrame, support: int, n_chunks: int = 2) -> DataFrame:
    """Exact frequent itemsets by SON: pass one per chunk, pass two recounts.

    The result does not depend on ``n_chunks``.
    """
    candidates = son_candidates(pairs, support, n_chunks)

    def allowed(k: int) -> DataFrame:
        return candidates.where(F.col("size") == k).select("items")

    levels = [_with_size(level) for level in _levels(pairs, support, [], allowed=allowed)]
    return _union_all(levels, pairs)


def son_chunks(support: int, most: int) -> int:
    """At most ``most`` chunks, so few that a set needs ``LOCAL_SUPPORT`` baskets of a chunk to be a candidate."""
    return max(1, min(most, support // LOCAL_SUPPORT))


def apriori_candidates(frequent_pairs: DataFrame) -> DataFrame:
    """Size-3 itemsets all of whose 2-subsets are frequent pairs.

    ``frequent_pairs`` has columns item_a < item_b. Joins pairs sharing their
    first item, then keeps those whose remaining two items also form a
    frequent pair.
    """
    p = frequent_pairs.select("item_a", "item_b")
    ab = p.select(F.col("item_a").alias("a"), F.col("item_b").alias("b"))
    ac = p.select(F.col("item_a").alias("a"), F.col("item_b").alias("c"))
    bc = p.select(F.col("item_a").alias("b"), F.col("item_b").alias("c"))
    return (
        ab.join(ac, "a")
        .where(F.col("b") < F.col("c"))
        .join(bc, ["b", "c"], "left_semi")
        .select(F.array("a", "b", "c").alias("items"))
    )


def given_supports(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Exact support of the given itemsets (column ``items``): items, size, support.

    Items are sorted, and equal sets count once; a set that no basket holds has
    support 0. Only the baskets of a set's rarest item are looked at, so a
    popular item adds no work to the sets it belongs to.
    """
    sets = materialize(candidates.select(F.array_sort(F.array_distinct("items")).alias("items")).distinct())
    popularity = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    members = sets.select("items", F.explode("items").alias("item")).join(popularity, "item", "left")
    rarest = members.groupBy("items").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "item")).getField("item").alias("item"))
    reached = rarest.join(pairs, "item").select("basket", "items", F.explode("items").alias("item"))
    held = reached.join(pairs, ["basket", "item"]).groupBy("items", "basket").agg(F.count(F.lit(1)).alias("n"))
    supports = held.where(F.col("n") == F.size("items")).groupBy("items").agg(F.count(F.lit(1)).alias("support"))
    return _with_size(sets.join(supports, "items", "left").fillna(0, "support"))


def grown_sets(frequent: DataFrame, size: int, keys: list[str] | None = None) -> DataFrame:
    """All sets of ``size`` items whose subsets of one item less are all in ``frequent``, for each of the ``keys``."""
    keys = keys or []
    head = F.slice("items", 1, size - 2)
    first = frequent.select(*keys, head.alias("head"), F.element_at("items", -1).alias("a"))
    pairs = first.join(first.withColumnRenamed("a", "b"), [*keys, "head"]).where("a < b")
    grown = pairs.select(*keys, F.concat("head", F.array("a", "b")).alias("items"))
    if size == 2:
        return grown
    # The subsets without the last or the second last item are the two that were joined.
    subsets = F.transform(F.sequence(F.lit(0), F.lit(size - 3)), lambda n: F.filter("items", lambda _, at: at != n))
    checked = grown.select(*keys, F.col("items").alias("grown"), F.explode(subsets).alias("items")).join(frequent, [*keys, "items"])
    counted = checked.groupBy(*keys, F.col("grown").alias("items")).agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") == size - 2).drop("n")


def candidate_supports(pairs: DataFrame, support: int) -> DataFrame:
    """Every set that level-wise mining has to count: items, size, support and whether it is frequent.

    These are the sets of two or more items all of whose smaller subsets are
    frequent. At least ``support`` baskets hold each single item, which bounds
    the number of items, and with it the pairs, by the mean basket size.
    """
    single = materialize(frequent_items(pairs, support).select("item"))
    of_basket = F.array_sort(F.collect_list("item")).alias("fitems")
    basket_arrays = materialize(pairs.join(single, "item", "left_semi").groupBy("basket").agg(of_basket))
    held = basket_arrays.select("basket", F.explode("fitems").alias("item")).select("basket", F.array("item").alias("items"))
    frequent, levels, size = single.select(F.array("item").alias("items")), [], 2
    while not (candidates := materialize(grown_sets(frequent, size))).isEmpty():
        held = materialize(_extend(held, basket_arrays, []).join(candidates, "items", "left_semi"))
        counts = held.groupBy("items").agg(F.count(F.lit(1)).alias("support"))
        levels.append(materialize(_with_size(candidates.join(counts, "items", "left").fillna(0, "support"))))
        frequent = levels[-1].where(F.col("support") >= support).select("items")
        held = held.join(frequent, "items", "left_semi")
        size += 1
    return _union_all(levels, pairs).withColumn("frequent", F.col("support") >= support)


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float) -> DataFrame:
    """Rules from frequent itemsets: baskets with the antecedent also hold the consequent.

    Takes all frequent sets with their supports and returns antecedent,
    consequent, support, confidence and lift of the rules whose confidence
    reaches ``min_confidence``.
    """
    known = itemsets.select("items", F.col("support").cast("double").alias("n"))
    rules = itemsets.where("size > 1").select("items", "support", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.filter("items", lambda item: item != F.col("consequent"))).drop("items")
    rules = rules.join(known.select(F.col("items").alias("antecedent"), F.col("n").alias("n_if")), "antecedent")
    rules = rules.join(known.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n").alias("n_then")), "consequent")
    confidence = F.col("support") / F.col("n_if")
    lift = F.col("support") * F.lit(float(n_baskets)) / (F.col("n_if") * F.col("n_then"))
    return rules.where(confidence >= min_confidence).select(
        "antecedent", "consequent", "support", confidence.alias("confidence"), lift.alias("lift")
    )


def itemset_report(itemsets: DataFrame) -> DataFrame:
    """One row per itemset size: all itemsets of that size as ('a', 'b') text,
    ordered by that text and separated by ', '."""
    texts = itemsets.select("size", itemset_text(F.col("items")).alias("text"))
    return texts.groupBy("size").agg(F.array_join(F.array_sort(F.collect_list("text")), ", ").alias("line"))


def recommend_by_rules(pairs: DataFrame, rules: DataFrame) -> DataFrame:
    """What association rules suggest to every basket: basket, item, confidence and n_rules.

    A rule applies to baskets that hold its whole antecedent but not its
    consequent. ``confidence`` is the highest among the ``n_rules`` that apply.
    Only items named in rules matter, so baskets are first reduced to those;
    each different rest is matched once, however many baskets share it.
    """
    named = rules.select(F.explode(F.concat("antecedent", F.array("consequent"))).alias("item")).distinct()
    held = F.array_sort(F.collect_list("item")).alias("held")
    baskets = materialize(pairs.join(named, "item", "left_semi").groupBy("basket").agg(held))
    members = materialize(baskets.select("held").distinct().select("held", F.explode("held").alias("item")))

    # A rule is looked for only where the rarest item of its antecedent is.
    popularity = members.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    parts = rules.select("antecedent", F.explode("antecedent").alias("item")).distinct().join(popularity, "item")
    rarest = parts.groupBy("antecedent").agg(F.min(F.struct("n", "item")).getField("item").alias("item"))
    found = members.join(rules.join(rarest, "antecedent"), "item").where(
        (F.size(F.array_except("antecedent", "held")) == 0) & ~F.array_contains("held", F.col("consequent"))
    )
    suggested = found.groupBy("held", F.col("consequent").alias("item")).agg(
        F.max("confidence").alias("confidence"), F.count(F.lit(1)).alias("n_rules")
    )
    return baskets.join(suggested, "held").select("basket", "item", "confidence", "n_rules")
