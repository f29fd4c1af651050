"""The text operators applied to a folder of tables, one job each."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.contamination import find_benchmark_text
from revlens.llm.language_model import score_texts
from revlens.llm.near_duplicates import near_duplicate_groups
from revlens.llm.neighbours import nearest_neighbours
from revlens.llm.packing import pack_documents
from revlens.llm.pieces import decode_pieces, encode_pieces
from revlens.llm.quality import fit_quality, text_statistics
from revlens.llm.secrets import joined, secret_spans
from revlens.llm.sharding import shard_by_bytes
from revlens.llm.token_files import read_token_files, write_token_files
from revlens.llm.vector_codes import fit_codebooks
from revlens.llm.web_archives import read_packages, write_packages
from revlens.llm.whitening import fit_whitening
from revlens.session import materialize, new_work_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_fold(folds: int):
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def hex16(number):
    """A 64-bit number as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(number), 16, "0"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which.

    A document counts as contaminated when at least a twentieth of its words
    lie inside benchmark windows.
    """
    found = find_benchmark_text(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), "found")
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated(F.col("found")).alias("contaminated"),
        "found.spans",
    )


def contaminated(found):
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical documents: 3-word shingles, at most 2 differing bits."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return groups.select("doc_id", hex16(F.col("fp")).alias("fingerprint"), "component_id")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of known formats and random strings in every document."""
    found = table(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda span: span["kind"] != "random")
    return found.select(
        "doc_id",
        *(
            F.expr(f"bigint(size(filter(found, span -> span.kind = '{kind}')))").alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight contiguous shards of documents with nearly equal byte sizes."""
    dealt = shard_by_bytes(table(spark, data_dir, "documents"), shards=8)
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_model(docs: DataFrame, labels: DataFrame):
    """The quality score learned from the labelled documents outside the held-out third."""
    known = labels.select("doc_id", F.col("quality").alias("label"))
    # Statistics come before the join, so that it moves a few numbers per document and no text.
    stats = docs.where(id_fold(3) != 1).select("doc_id", text_statistics(F.col("text")).alias("stats"))
    return fit_quality(stats.join(known, "doc_id"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a document is of good quality, for every document."""
    docs = table(spark, data_dir, "documents")
    model = quality_model(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.select(
        "doc_id",
        (id_fold(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all pages in web archives and read every record back by ranges."""
    pages = table(spark, data_dir, "pages")
    packages = write_packages(pages, new_work_path(spark, "packages"), date="2024-01-01T00:00:00Z")
    records = read_packages(packages, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all others."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into binary token files and read their places and checksums back."""
    folder = new_work_path(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(table(spark, data_dir, "documents"), folder, tokenizer, end_id=2)
    return read_token_files(spark, folder, with_ids=False)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives its text back."""
    encoded = table(spark, data_dir, "documents").select("doc_id", "text", encode_pieces(F.col("text")).alias("ids"))
    same = decode_pieces(F.col("ids")) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), same.alias("round_trip"), "ids")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model that never saw the held-out seventh."""
    scored = score_texts(table(spark, data_dir, "documents"), id_fold(7) != 2)
    return scored.withColumn("held_out", id_fold(7) == 2)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(table(spark, data_dir, "documents"), 2048, tokenizer, end_id=0)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as 16 bytes, with the squared error of each and of all that share its label."""
    rows, books = fit_codebooks(table(spark, data_dir, "embeddings"), parts=16, size=64, rounds=2, scale=256)
    found = rows.select("vec_id", "label", books.encode(F.col("embedding")).alias("found"))
    coded = materialize(found.select("vec_id", "label", "found.code", "found.error"))
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    hexadecimal = F.transform("code", lambda number: F.lower(F.lpad(F.hex(number), 2, "0")))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id",
        F.array_join(hexadecimal, "").alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest whitened components of every embedding, a row each.

    ``deviation`` is null where it exceeds 64 bits, which takes millions of rows.
    """
    rows, fitted = fit_whitening(table(spark, data_dir, "embeddings"), components=8, scale=1024, shift=100_000)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], columns)
    found = rows.select("vec_id", fitted.apply(F.col("embedding")).alias("found"))
    return found.select(
        "vec_id", F.expr("try_cast(found.deviation as long)").alias("deviation"), F.posexplode("found.whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.lit(fitted.explained.tolist()), F.col("at") + 1).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
