"""Physical plans: no Cartesian products or nested-loop joins, no window
without a partition key, and pruned scans."""

import pytest

from revlens.plans import itemsets, neighborhood, similarity, summaries
from tests.conftest import sf_dir

JOBS = [
    summaries.brand_average_report,
    neighborhood.user_pearson_weights,
    neighborhood.top_user_neighbors,
    neighborhood.item_cf_accuracy,
    itemsets.frequent_product_pairs,
    itemsets.brand_baskets_by_reviewer,
    similarity.exact_jaccard_similar_items,
    similarity.top_item_neighbors_similar_only,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, job):
    plan = _plan(job(spark, sf_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    for line in plan.splitlines():
        if "- Window [" in line:
            # Functions, partition keys, ordering: an unpartitioned window has no middle group.
            assert line.count("], [") >= 2, line


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = _plan(neighborhood.top_user_neighbors(spark, sf_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_review_scan_reads_only_needed_columns(spark):
    plan = _plan(summaries.reviews_with_brand(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<asin:string,overall:double>" in plan
    assert "ReadSchema: struct<asin:string,brand:string>" in plan
    assert "PushedFilters: [IsNotNull(brand)" in plan
