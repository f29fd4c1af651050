"""Every text job and pipeline stage on empty tables, and stages on columns whose names they might use."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revlens.llm import queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id string, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
JOBS = [
    queries.contaminated_documents,
    queries.archived_pages,
    queries.document_likelihood,
    queries.nearest_embeddings,
    queries.simhash_groups,
    queries.secrets_in_documents,
    queries.balanced_shards,
    queries.document_quality,
    queries.stored_token_ids,
    queries.encoded_documents,
    queries.packed_documents,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


def test_stages_keep_columns_of_any_name(spark, empty_folder):
    names = ["score", "row", "found", "spans", "_row", "stats", "fp", "id", "component_id"]
    texts = ["one two three four", None, "", "password = hunter2hunter2", "one two three four"]  # made up for the test
    docs = spark.createDataFrame([(i, text, "en", "web", 5) for i, text in enumerate(texts)], SCHEMAS["documents"])
    docs = docs.select("*", *(F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in names))
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, empty_folder)
        assert kept.columns[: len(docs.columns)] == docs.columns, name
        rows = kept.collect()
        assert {row.doc_id for row in rows} == ({0, 1, 3} if name == "near_duplicates" else set(range(5)))
        assert all(row[column] == f"{column} {row.doc_id}" for row in rows for column in names), name
