"""Clean a text corpus in five stages and encode it for training.

Each stage reads the documents its predecessor kept. The first four return the
columns of the documents table, whatever their names; the last adds the token
ids of every text. Every stage takes null and empty texts, repeated rows and an
empty table, which gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.contamination import find_benchmark_text
from revlens.llm.near_duplicates import near_duplicate_groups
from revlens.llm.pieces import encode_pieces
from revlens.llm.queries import contaminated, quality_model, table
from revlens.llm.secrets import redact, secret_spans
from revlens.session import new_work_path


def unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have yet."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below one half; without labels all stay."""
    model = quality_model(docs, table(spark, sf_dir, "labels"))
    score = unused(docs, "score")
    return docs.withColumn(score, model.score(F.col("text"))).where(F.col(score) >= 0.5).select(docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group, that with the smallest id.

    Ids may be missing or repeated, so rows are told apart by a number of their
    own, stored with them because a second reading could number them otherwise.
    """
    path, row = new_work_path(spark, "numbered"), unused(docs, "row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicate_groups(rows, shingle=3, max_bits=2, id_col=row).withColumnRenamed("doc_id", row)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(f"first.{row}"), row, "left_semi").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    name = unused(docs, "found")
    found = find_benchmark_text(docs, table(spark, sf_dir, "benchmark"), name)
    return found.where(~contaminated(F.col(name))).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    spans = unused(docs, "spans")
    found = docs.withColumn(spans, secret_spans(F.col("text")))
    clean = found.withColumn("text", redact(F.col("text"), F.col(spans)))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of every text as ``token_ids``, in place of a column of that name."""
    return docs.withColumn("token_ids", encode_pieces(F.col("text")))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_first_copies),
    ("decontamination", keep_uncontaminated),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing each result for the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
