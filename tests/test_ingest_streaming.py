"""Ingestion, the merge-on-read ratings table, streaming jobs and ALS."""

import os
import random

import pytest
from pyspark.sql import functions as F
from revlens.operators.prepare import latest_ratings
from revlens.plans import ingest as J
from revlens.sources import ingest as G
from revlens.sources.readers import read_ratings_csv
from revlens.sources.schemas import REVIEWS_SCHEMA
from revlens.streaming import jobs
from tests.compare import assert_same_rows
from tests.conftest import duck, sf_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (J.ingest_reviews, J.INGEST_REVIEWS_SQL),
        (J.ingest_product_meta, J.INGEST_PRODUCT_META_SQL),
        (J.ingest_ratings, J.INGEST_RATINGS_SQL),
        (J.ingest_rating_holdout, J.INGEST_RATING_HOLDOUT_SQL),
    ],
)
def test_ingest_jobs_match_sql(spark, sf, job, sql, scratch_dir):
    assert_same_rows(job(spark, sf_dir(sf), out_dir=scratch_dir), duck(sf_dir(sf)), sql)


def test_review_quarantine_reasons_and_idempotence(spark, scratch_dir):
    # Made-up review rows covering each rejection reason.
    rows = [
        ("A1", "B000000001", None, None, "ok", 5.0, None, 1, "01 1, 2020"),
        ("A2", " \t", None, None, "blank asin", 4.0, None, 1, "01 1, 2020"),
        ("A3", None, None, None, "null asin", None, None, 1, "01 1, 2020"),
        ("A4", "B000000002", None, None, "no stars", None, None, 1, "01 1, 2020"),
        ("A5", "B000000002", None, None, "too many", 6.0, None, 1, "01 1, 2020"),
        ("A1", "B000000001", None, None, "ok", 5.0, None, 1, "01 1, 2020"),
    ]
    df = spark.createDataFrame(rows, REVIEWS_SCHEMA)
    usable, rejected = G.split_reviews(df)
    assert usable.count() == 2
    assert sorted(r.reason for r in rejected.collect()) == ["bad_asin", "bad_asin", "bad_overall", "bad_overall"]
    first = G.ingest_reviews(df, f"{scratch_dir}/t", f"{scratch_dir}/q").count()
    again = G.ingest_reviews(df, f"{scratch_dir}/t", f"{scratch_dir}/q").count()
    assert first == again == 2


def test_later_deliveries_add_to_the_table(spark, scratch_dir):
    """Two folders, in either order and one of them twice, give the table of a single load."""
    ratings = spark.read.parquet(f"{sf_dir('sf0.001')}/ratings.parquet")
    expected = sorted(map(tuple, latest_ratings(ratings).collect()))
    for part in (0, 1):
        ratings.where(F.col("user_id") % 2 == part).write.parquet(f"{scratch_dir}/in{part}/ratings.parquet")
    for order in ((0, 1, 0), (1, 0)):
        out = f"{scratch_dir}/out{len(order)}"
        for part in order:
            table = J.ingest_ratings(spark, f"{scratch_dir}/in{part}", out)
        assert sorted(map(tuple, table.collect())) == expected


def test_ratings_merge_law(spark, scratch_dir):
    ratings = spark.read.parquet(f"{sf_dir('sf0.001')}/ratings.parquet")
    expected = sorted(map(tuple, latest_ratings(ratings).collect()))
    rows = ratings.collect()
    random.Random(7).shuffle(rows)
    batches = [rows[i::3] for i in range(3)]
    table = f"{scratch_dir}/ratings"
    for i in [2, 0, 1, 0]:
        G.upsert_ratings(spark.createDataFrame(batches[i], ratings.schema), table, f"b{i}")
    assert sorted(map(tuple, G.read_latest_ratings(spark, table).collect())) == expected
    compacted = G.compact_ratings(spark, table, f"{scratch_dir}/snapshot")
    assert sorted(map(tuple, compacted.collect())) == expected


def test_ratings_csv_with_bad_lines(spark, scratch_dir):
    # Made-up lines: two good rows, then a non-number, an extra field, a missing field and a bad rating.
    bad = ["not,a,row,1", "1,10,4,100,extra", "1,10,4", "2,10,9,100"]
    with open(f"{scratch_dir}/ratings.csv", "w") as fh:
        fh.write("\n".join(["user_id,item_id,rating,ts", "1,10,4,100", "1,10,2,200", *bad]) + "\n")
    loaded = read_ratings_csv(spark, f"{scratch_dir}/ratings.csv")
    valid, rejected = G.split_ratings(loaded)
    assert {r.raw_line for r in rejected.collect()} == {*bad[:3], None}
    assert rejected.count() == 4
    assert [tuple(r) for r in J.load_ratings_csv(spark, f"{scratch_dir}/ratings.csv", f"{scratch_dir}/out").collect()] == [(1, 10, 2, 200)]
    assert [tuple(r) for r in latest_ratings(valid).collect()] == [(1, 10, 2, 200)]
    with pytest.raises(Exception):
        read_ratings_csv(spark, path).collect()


def test_product_average_stream_restart(spark, scratch_dir):
    reviews = spark.read.parquet(f"{sf_dir('sf0.001')}/reviews.parquet")
    files = reviews.repartition(3)
    staged = f"{scratch_dir}/staged"
    files.write.parquet(staged)
    parts = sorted(spark.read.parquet(staged).inputFiles())
    landing, table, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    spark.read.parquet(parts[0]).write.parquet(landing)
    jobs.run_to_completion(jobs.start_product_average_stream(spark, landing, table, ckpt, max_files_per_trigger=1))
    for p in parts[1:]:
        spark.read.parquet(p).write.mode("append").parquet(landing)
    # Restart from the same checkpoint; the first file must not count twice.
    jobs.run_to_completion(jobs.start_product_average_stream(spark, landing, table, ckpt, max_files_per_trigger=1))
    jobs.run_to_completion(jobs.start_product_average_stream(spark, landing, table, ckpt, max_files_per_trigger=1))
    got = {r.asin: (r.n_rated, r.rating_avg) for r in jobs.read_product_averages(spark, table).collect()}
    want = {
        r.asin: (r.n, r.avg)
        for r in reviews.groupBy("asin").agg(F.count("overall").alias("n"), F.avg("overall").alias("avg")).collect()
    }
    assert got.keys() == want.keys()
    for k, (n, avg) in want.items():
        assert got[k][0] == n and (avg is None and got[k][1] is None or got[k][1] == pytest.approx(avg))


@pytest.mark.parametrize("snapshot_every", [1, 2, 20])
def test_latest_ratings_stream_in_any_split(spark, scratch_dir, snapshot_every):
    ratings = spark.read.parquet(f"{sf_dir('odd')}/ratings.parquet")
    expected = sorted(map(tuple, latest_ratings(G.split_ratings(ratings)[0]).collect()))
    landing, table = f"{scratch_dir}/landing", f"{scratch_dir}/table"

    def run(checkpoint):
        path = f"{scratch_dir}/{checkpoint}"
        jobs.run_to_completion(
            jobs.start_latest_ratings_stream(spark, landing, table, path, max_files_per_trigger=1, snapshot_every=snapshot_every)
        )
        return sorted(map(tuple, jobs.read_latest_ratings_table(spark, table).collect()))

    newest_first = ratings.orderBy(F.desc("ts")).collect()
    for part in (newest_first[::2], newest_first[1::2]):  # the second part arrives after a stop
        spark.createDataFrame(part, ratings.schema).repartition(2).write.mode("append").parquet(landing)
        found = run("checkpoint")
    assert found == expected
    assert run("lost checkpoint") == expected  # all batches are replayed over the table
