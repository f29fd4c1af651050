"""Readers and sinks: round trips through a scratch folder."""

import json
from revlens.operators.prepare import decode_ids, dense_index, distinct_ids
from revlens.sources.ingest import split_reviews, store_lines
from revlens.sources.readers import read_interactions_csv, read_json_records
from revlens.sources.schemas import PRODUCT_META_SCHEMA, REVIEWS_SCHEMA


def test_json_records_with_declared_schema(spark, scratch_dir):
    path = f"{scratch_dir}/meta.json"
    # Made-up metadata records; the second has no brand, the third an extra field.
    with open(path, "w") as fh:
        for rec in [
            {"asin": "0001", "brand": "Acme", "categories": ["A", "B"], "sales_rank": {"category": "A", "rank": 3}},
            {"asin": "B0XYZ12345", "title": "thing"},
            {"asin": "0002", "brand": "null", "unknown": 1},
        ]:
            fh.write(json.dumps(rec) + "\n")
    df = read_json_records(spark, path, PRODUCT_META_SCHEMA)
    assert df.schema == PRODUCT_META_SCHEMA
    rows = {r.asin: r for r in df.collect()}
    assert rows["0001"].sales_rank.rank == 3 and rows["B0XYZ12345"].brand is None


def test_interactions_keep_leading_zeros(spark, scratch_dir):
    path = f"{scratch_dir}/inter.csv"
    with open(path, "w") as fh:
        fh.write("user_id,business_id,stars\n007,0012,5\nabc,12,3\n")
    got = sorted(tuple(r) for r in read_interactions_csv(spark, path).collect())
    assert got == [("007", "0012"), ("abc", "12")]


def test_interactions_with_quoted_fields(spark, scratch_dir):
    path = f"{scratch_dir}/quoted.csv"
    with open(path, "w") as fh:
        fh.write('user,product,summary\n" 01",0012,"a, ""b""\nc"\nU2,B0,\n')
    assert sorted(tuple(r) for r in read_interactions_csv(spark, path).collect()) == [(" 01", "0012"), ("U2", "B0")]


def test_broken_records_are_set_aside_with_their_text(spark, scratch_dir):
    with open(f"{scratch_dir}/raw.json", "w") as fh:  # made-up records; the second lacks its last brace
        fh.write('{"asin": "1", "overall": 5.0}\n{"asin": "2", "overall": 4.0\n')
    records = read_json_records(spark, f"{scratch_dir}/raw.json", REVIEWS_SCHEMA, keep_broken=True)
    table, rejected = store_lines(records, f"{scratch_dir}/stored")
    assert [r.asin for r in table.collect()] == ["1"] and table.columns == REVIEWS_SCHEMA.names
    assert [r.raw_line for r in rejected.collect()] == ['{"asin": "2", "overall": 4.0']
    usable, unusable = split_reviews(records)
    assert [r.asin for r in usable.collect()] == ["1"] and [r.reason for r in unusable.collect()] == ["broken_line"]


def test_dense_index_round_trip(spark):
    ids = spark.createDataFrame([(x,) for x in [50, 7, 7, 2**40, 3, None]], "id long")
    index = dense_index(ids, "id", num_partitions=3)
    assert sorted((r.id, r.idx) for r in index.collect()) == [(3, 0), (7, 1), (50, 2), (2**40, 3)]
    assert distinct_ids(ids, "id").count() == 4
    pairs = spark.createDataFrame([(0, 3)], "a long, b long")
    decoded = decode_ids(pairs, index, "id", ["a", "b"]).collect()[0]
    assert (decoded.a, decoded.b) == (3, 2**40)
