"""Batch ingestion: declared-schema reads, validation with a quarantine, and
idempotent writes.

The ratings table is kept merge-on-read: every load writes its reduced rows
to its own ``batch=<id>`` partition (overwriting that partition, so re-running
a batch changes nothing), and readers reduce all partitions to the latest
rating per (user, item). The reduction, max over (ts, rating), is
associative, commutative and idempotent, so any split of the input into
batches, merged in any order and any number of times, yields the table a
single load would. ``compact_ratings`` folds all partitions into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.prepare import latest_ratings
from revlens.sources.schemas import PRODUCT_META_SCHEMA


def batch_name(df: DataFrame) -> str:
    """A name that depends only on a batch's rows, in any order.

    Loading the same batch again replaces it, and loading another one adds to
    the table.
    """
    rows, total = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return f"rows{rows}-{total or 0}"


def _write(df: DataFrame, path: str, batch: str) -> None:
    """Store a batch in its own partition of a table."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch}")


def _read(spark: SparkSession, path: str) -> DataFrame:
    """All batches of a table."""
    return spark.read.parquet(path).drop("batch")


def _broken(df: DataFrame) -> F.Column:
    """True for lines that a reader could not read in full."""
    return F.col("raw_line").isNotNull() if "raw_line" in df.columns else F.lit(False)


def store_lines(lines: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Store the good lines of raw files as a table and the text of all others in a quarantine.

    ``lines`` comes from a reader that keeps the text of broken lines in
    ``raw_line``. Returns both stored tables; the second has that column only.
    """
    lines.where(~_broken(lines)).drop("raw_line").write.parquet(f"{folder}/table")
    lines.where(_broken(lines)).write.parquet(f"{folder}/quarantine")
    spark = lines.sparkSession
    return spark.read.parquet(f"{folder}/table"), spark.read.parquet(f"{folder}/quarantine").select("raw_line")


# --- reviews ------------------------------------------------------------------------------


def split_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows unchanged, unusable rows with ``reason``).

    Usable: asin not null and not blank after trimming, overall not null and
    within [1, 5]. The first failing check names the reason: 'broken_line' (where
    the reader kept its text), 'bad_asin', then 'bad_overall'. Nothing is trimmed, recased or deduplicated.
    """
    bad_asin = F.col("asin").isNull() | ~F.col("asin").rlike(r"(?U)\S")
    bad_overall = F.col("overall").isNull() | ~F.col("overall").between(1.0, 5.0) | F.isnan("overall")
    reason = F.when(_broken(reviews), "broken_line").when(bad_asin, F.lit("bad_asin")).when(bad_overall, F.lit("bad_overall"))
    tagged = reviews.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason", "raw_line"), tagged.where(F.col("reason").isNotNull())


def ingest_reviews(reviews: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write usable reviews and the quarantine; returns the review table."""
    usable, rejected = split_reviews(reviews)
    batch = batch_name(reviews)
    _write(usable, table_path, batch)
    _write(rejected, quarantine_path, batch)
    return _read(reviews.sparkSession, table_path)


# --- product metadata --------------------------------------------------------------------


def split_product_meta(meta: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct usable rows, broken lines and rows without asin).

    Exact repeats - equal in every column, nested lists and struct fields
    included, nulls equal to nulls - collapse to one row.
    """
    cols = [f.name for f in PRODUCT_META_SCHEMA.fields]
    missing = F.col("asin").isNull() | (F.col("asin") == "")
    reason = F.when(_broken(meta), "broken_line").when(missing, "bad_asin")
    tagged = meta.withColumn("reason", reason)
    return tagged.where("reason IS NULL").select(*cols).distinct(), tagged.where("reason IS NOT NULL")


def ingest_product_meta(meta: DataFrame, table_path: str, quarantine_path: str, conflicts_path: str) -> DataFrame:
    """Store distinct metadata rows and a report of asins whose rows disagree.

    The report lists each asin with more than one distinct row in the whole
    table and that row count.
    """
    spark, batch = meta.sparkSession, batch_name(meta)
    usable, rejected = split_product_meta(meta)
    _write(usable, table_path, batch)
    _write(rejected, quarantine_path, batch)
    table = _read(spark, table_path).distinct()
    conflicts = table.groupBy("asin").agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")
    conflicts.write.mode("overwrite").parquet(conflicts_path)
    return table


# --- ratings ------------------------------------------------------------------------------


def _valid_rating_row(cols) -> F.Column:
    present = None
    for c in cols:
        cond = F.col(c).isNotNull()
        present = cond if present is None else present & cond
    return present & F.col("rating").between(1, 5)


def split_ratings(ratings: DataFrame, with_ts: bool = True) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with ``reason``): every field present and rating in 1..5.

    Lines that a reader marked as malformed, with their text in ``raw_line``,
    are rejected too and keep it.
    """
    cols = ["user_id", "item_id", "rating"] + (["ts"] if with_ts else [])
    ok = _valid_rating_row(cols)
    raw = F.col("raw_line") if "raw_line" in ratings.columns else F.lit(None).cast("string")
    reason = F.when(raw.isNotNull(), "malformed_line").when(~ok | ok.isNull(), "invalid_row")
    tagged = ratings.select(*cols, raw.alias("raw_line")).withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason", "raw_line"), tagged.where(F.col("reason").isNotNull())


def upsert_ratings(batch: DataFrame, table_path: str, batch_id: str) -> None:
    """Merge one batch of valid ratings into the latest-rating table.

    The batch is reduced to its latest row per pair and written to partition
    ``batch=<batch_id>``; rewriting the same batch id replaces its partition.
    """
    reduced = latest_ratings(batch.select("user_id", "item_id", "rating", "ts"))
    reduced.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch={batch_id}")


def read_latest_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest rating per (user_id, item_id) over all merged batches."""
    return latest_ratings(spark.read.parquet(table_path).select("user_id", "item_id", "rating", "ts"))


def compact_ratings(spark: SparkSession, table_path: str, snapshot_path: str) -> DataFrame:
    """Write the reduced table to ``snapshot_path`` as a single batch partition."""
    upsert_ratings(read_latest_ratings(spark, table_path), snapshot_path, "compacted")
    return read_latest_ratings(spark, snapshot_path)


def ingest_ratings(ratings: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Validate a ratings batch, quarantine bad rows, upsert the rest."""
    batch = batch_name(ratings)
    valid, rejected = split_ratings(ratings, with_ts=True)
    _write(rejected, quarantine_path, batch)
    upsert_ratings(valid, table_path, batch)
    return read_latest_ratings(ratings.sparkSession, table_path)


def ingest_rating_holdout(holdout: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Validate test ratings, quarantine bad rows, store distinct valid rows."""
    valid, rejected = split_ratings(holdout, with_ts=False)
    batch = batch_name(holdout)
    _write(valid.distinct(), table_path, batch)
    _write(rejected, quarantine_path, batch)
    return _read(holdout.sparkSession, table_path).distinct()
