"""Frequent itemsets: hand-built baskets, a plain Python count, FPGrowth and SQL."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from revlens.operators import itemsets as I
from revlens.plans import itemsets as J
from tests.compare import assert_same_rows
from tests.conftest import duck, sf_dir

ROWS = [
    ("u1", "a"), ("u1", "a"), ("u1", "b"), ("u1", "c"),
    ("u2", "a"), ("u2", "b"), ("u2", "c"),
    ("u3", "a"), ("u3", "b"), ("u3", "d"),
    ("u4", "a"), ("u4", "c"),
    ("u5", "d"),
]


def _pairs(spark, case):
    df = spark.createDataFrame(ROWS, "user string, item string")
    return I.basket_items(df, "user", "item") if case == 1 else I.basket_items(df, "item", "user")


def _as_dict(df):
    return {tuple(r["items"]): r["support"] for r in df.collect()}


def python_itemsets(baskets, support):
    """Level-wise count in plain Python: the frequent sets of ``baskets``."""
    result = {}
    level = {(i,) for b in baskets for i in b}
    k = 1
    while level:
        counts = Counter()
        for b in baskets:
            for cand in level:
                if set(cand) <= b:
                    counts[cand] += 1
        frequent = {c: n for c, n in counts.items() if n >= support}
        result.update(frequent)
        k += 1
        items = sorted({i for c in frequent for i in c})
        level = {
            c for c in combinations(items, k)
            if all(tuple(s) in frequent for s in combinations(c, k - 1))
        }
    return result


def test_case1_report_text(spark):
    report = {r["size"]: r["line"] for r in I.itemset_report(I.son_itemsets(_pairs(spark, 1), 2)).collect()}
    assert report == {
        1: "('a'), ('b'), ('c'), ('d')",
        2: "('a', 'b'), ('a', 'c'), ('b', 'c')",
        3: "('a', 'b', 'c')",
    }


def test_case2_report_text(spark):
    report = {r["size"]: r["line"] for r in I.itemset_report(I.son_itemsets(_pairs(spark, 2), 2)).collect()}
    assert report == {
        1: "('u1'), ('u2'), ('u3'), ('u4')",
        2: "('u1', 'u2'), ('u1', 'u3'), ('u1', 'u4'), ('u2', 'u3'), ('u2', 'u4')",
        3: "('u1', 'u2', 'u3'), ('u1', 'u2', 'u4')",
    }


def test_supports_case1(spark):
    got = _as_dict(I.apriori_itemsets(_pairs(spark, 1), 2))
    assert got == {("a",): 4, ("b",): 3, ("c",): 3, ("d",): 2, ("a", "b"): 3, ("a", "c"): 3, ("b", "c"): 2, ("a", "b", "c"): 2}


@pytest.mark.parametrize("chunks", [1, 2, 3, 5])
def test_son_equals_apriori_for_any_chunking(spark, chunks):
    pairs = I.basket_items(spark.read.parquet(f"{sf_dir('sf0.01')}/ratings.parquet"), "user_id", "item_id")
    expected = _as_dict(I.apriori_itemsets(pairs, 40))
    got = _as_dict(I.son_itemsets(pairs, 40, n_chunks=chunks))
    assert got == expected and len(expected) > 0


def test_son_candidates_cover_frequent_sets(spark):
    pairs = I.basket_items(spark.read.parquet(f"{sf_dir('sf0.01')}/ratings.parquet"), "user_id", "item_id")
    cands = {tuple(r["items"]) for r in I.son_candidates(pairs, 40, n_chunks=4).collect()}
    frequent = set(_as_dict(I.apriori_itemsets(pairs, 40)))
    assert frequent <= cands


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_user_baskets_match_python_count(spark, sf):
    df = spark.read.parquet(f"{sf_dir(sf)}/reviews.parquet").select("reviewer_id", "asin").where("asin is not null")
    baskets = {}
    for r in df.collect():
        baskets.setdefault(r.reviewer_id, set()).add(r.asin)
    support = I.support_from_fraction(len(baskets), J.USER_BASKET_SUPPORT)
    expected = python_itemsets(list(baskets.values()), support)
    got = J.frequent_itemsets_user_baskets(spark, sf_dir(sf))
    assert _as_dict(got) == expected
    assert all(r["size"] == len(r["items"]) for r in got.collect())


def test_matches_fpgrowth(spark):
    from pyspark.ml.fpm import FPGrowth

    pairs = J._brand_pairs(spark, sf_dir("sf0.01"))
    n = I.count_baskets(pairs)
    support = I.support_from_fraction(n, J.BRAND_BASKET_SUPPORT)
    baskets = pairs.groupBy("basket").agg(F.collect_list("item").alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=(support - 0.5) / n, minConfidence=1.0).fit(baskets)
    fp = {tuple(sorted(r["items"])): r["freq"] for r in model.freqItemsets.collect() if r["freq"] >= support}
    assert _as_dict(J.frequent_brand_itemsets(spark, sf_dir("sf0.01"))) == fp


def test_candidates_and_rules_match_python_count(spark):
    pairs = _pairs(spark, 1)
    baskets = {}
    for user, item in ROWS:
        baskets.setdefault(user, set()).add(item)
    for support in (1, 2, 3):
        frequent = python_itemsets(list(baskets.values()), support)
        expected = {}
        for size in range(2, 5):
            for items in combinations("abcd", size):
                if all(part in frequent for part in combinations(items, size - 1)):
                    n = sum(set(items) <= basket for basket in baskets.values())
                    expected[items] = (size, n, n >= support)
        rows = I.candidate_supports(pairs, support).collect()
        assert {tuple(r["items"]): (r["size"], r["support"], r["frequent"]) for r in rows} == expected
        assert len(rows) == len(expected)

        rules = {}
        for items, n in frequent.items():
            for item in items if len(items) > 1 else ():
                rest = tuple(i for i in items if i != item)
                if n / frequent[rest] >= 0.75:
                    rules[rest, item] = (n, n / frequent[rest], n * len(baskets) / frequent[rest] / frequent[(item,)])
        found = I.association_rules(I.apriori_itemsets(pairs, support), len(baskets), 0.75).collect()
        assert {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, pytest.approx(r.lift)) for r in found} == rules


@pytest.mark.parametrize("sf,support", [("sf0.001", 3), ("sf0.01", 8), ("odd", 4)])
def test_rule_recommendations_equal_brute_force(spark, sf, support):
    rules = J.association_rules(spark, sf_dir(sf), support, 0.1).collect()
    baskets = {r.reviewer_id: set(r["items"]) for r in J.user_baskets(spark, sf_dir(sf)).collect()}
    want = {}
    for reviewer, held in baskets.items():
        for rule in rules:
            if held.issuperset(rule.antecedent) and rule.consequent not in held:
                want.setdefault((reviewer, rule.consequent), []).append(rule.confidence)
    found = J.association_rule_recommendations(spark, sf_dir(sf), support, 0.1).collect()
    assert want and {(r.reviewer_id, r.asin): (r.confidence, r.n_rules) for r in found} == {k: (max(v), len(v)) for k, v in want.items()}
    assert len(found) == len(want)


def test_frequent_candidates_are_the_frequent_sets(spark):
    counted = J.apriori_candidate_supports(spark, sf_dir("sf0.01"), support=8)
    frequent = J.frequent_itemsets_user_baskets(spark, sf_dir("sf0.01"), support=8).where("size > 1")
    assert _as_dict(counted.where("frequent")) == _as_dict(frequent) and not frequent.isEmpty()


def test_given_supports(spark):
    given = spark.createDataFrame([(["b", "a"],), (["a", "b", "b"],), (["c", "d"],), (["a", "new"],), (["a", "b", "c"],)], "items array<string>")
    found = _as_dict(I.given_supports(_pairs(spark, 1), given))
    assert found == {("a", "b"): 3, ("c", "d"): 0, ("a", "new"): 0, ("a", "b", "c"): 2}


def test_support_must_be_positive(spark):
    with pytest.raises(ValueError):
        I.apriori_itemsets(_pairs(spark, 1), 0)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (J.user_baskets, J.USER_BASKETS_SQL),
        (J.product_baskets, J.PRODUCT_BASKETS_SQL),
        (J.brand_baskets_by_reviewer, J.BRAND_BASKETS_SQL),
        (J.frequent_single_products, J.FREQUENT_SINGLE_PRODUCTS_SQL),
        (J.frequent_product_pairs, J.FREQUENT_PRODUCT_PAIRS_SQL),
        (J.apriori_candidates_size3, J.APRIORI_CANDIDATES_SIZE3_SQL),
        (J.bought_together_support, J.BOUGHT_TOGETHER_SUPPORT_SQL),
    ],
)
def test_jobs_match_sql(spark, sf, job, sql):
    assert_same_rows(job(spark, sf_dir(sf)), duck(sf_dir(sf)), sql)


def test_report_job_writes_text(spark, scratch_dir):
    out = f"{scratch_dir}/report"
    rows = J.son_product_basket_report(spark, sf_dir("sf0.01"), out_dir=out).collect()
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines == [r.line for r in sorted(rows, key=lambda r: r["size"])]


def test_son_uses_fewer_chunks_for_low_supports():
    assert [I.son_chunks(support, 4) for support in (1, 15, 16, 24, 1000)] == [1, 1, 2, 3, 4]
