"""Rating summaries against small hand-built rows and against SQL."""

import pytest
from pyspark.sql import functions as F

from revlens.operators import summaries as S
from revlens.plans import summaries as P
from tests.compare import assert_same_rows
from tests.conftest import duck, sf_dir


def _fixture(spark):
    reviews = spark.createDataFrame(
        [("p1", 5.0), ("p1", 3.0), ("p1", 4.0), ("p2", 2.0), ("p3", 1.0), ("p4", 5.0), ("p5", 4.0), ("p6", 3.0), ("p6", None)],
        "asin string, overall double",
    )
    meta = spark.createDataFrame(
        [("p1", "Acme"), ("p2", "Acme"), ("p3", ""), ("p4", "null"), ("p5", None), ("p7", "Solo"), ("p6", " Acme ")],
        "asin string, brand string",
    )
    return reviews, meta


def test_product_average(spark):
    reviews, _ = _fixture(spark)
    got = {r.asin: r.rating_avg for r in S.avg_rating_by_product(reviews).collect()}
    assert got == {"p1": 4.0, "p2": 2.0, "p3": 1.0, "p4": 5.0, "p5": 4.0, "p6": 3.0}


def test_brand_average_is_mean_over_reviews(spark):
    reviews, meta = _fixture(spark)
    got = {r.brand: r.rating_avg for r in S.avg_rating_by_brand(reviews, meta).collect()}
    # ' Acme ' is a distinct, valid brand; the Acme mean is over 4 reviews, not 2 products.
    assert got == {"Acme": 3.5, " Acme ": 3.0}


def test_repeated_metadata_multiplies_reviews(spark):
    reviews, meta = _fixture(spark)
    meta2 = meta.unionByName(spark.createDataFrame([("p2", "Acme"), ("p2", "Other")], "asin string, brand string"))
    rows = S.reviews_with_brand(reviews, meta2)
    assert rows.where("asin = 'p2'").count() == 3
    got = {r.brand: r.rating_avg for r in S.avg_rating_by_brand(reviews, meta2).collect()}
    assert got["Acme"] == pytest.approx((12 + 2 + 2) / 5)
    assert got["Other"] == 2.0


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (P.product_average_report, P.PRODUCT_AVERAGE_SQL),
        (P.brand_average_report, P.BRAND_AVERAGE_SQL),
        (P.valid_brand_products, P.VALID_BRAND_PRODUCTS_SQL),
        (P.reviews_with_brand, P.REVIEWS_WITH_BRAND_SQL),
        (P.top_products_by_category, P.TOP_PRODUCTS_BY_CATEGORY_SQL),
    ],
)
def test_jobs_match_sql(spark, sf, job, sql):
    assert_same_rows(job(spark, sf_dir(sf)), duck(sf_dir(sf)), sql)


def test_report_csv_round_trip(spark, scratch_dir):
    out = f"{scratch_dir}/brand"
    result = P.brand_average_report(spark, sf_dir("sf0.01"), out_dir=out)
    back = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema("brand string, rating_avg double")
        .csv(out)
    )
    assert back.count() == result.count()
    assert back.columns == ["brand", "rating_avg"]
    first = back.limit(1).collect()[0].brand
    assert first == result.orderBy("brand").select(F.first("brand")).collect()[0][0]


def test_few_good_ratings_do_not_outdo_many(spark):
    reviews = spark.createDataFrame([("few", 5.0)] + [("many", 5.0)] * 8 + [("many", 4.0), ("bad", 1.0), ("bad", None), ("none", None)], "asin string, overall double")
    paths = [("few", ["A", "B"]), ("few", ["A"]), ("many", ["A", "B"]), ("bad", ["A"]), ("none", ["A"]), ("many", ["C", None]), ("many", None), ("many", [])]
    best = S.top_products_by_category(reviews, spark.createDataFrame(paths, "asin string, categories array<string>"), k=2).collect()
    assert {(tuple(r.category), r.rank, r.asin, r.n_ratings) for r in best} == {
        (("A",), 1, "many", 9), (("A",), 2, "few", 1), (("A", "B"), 1, "few", 1), (("A", "B"), 2, "many", 9)
    }
