"""Streaming maintenance of product and brand averages and of the latest
rating per (user, item).

Each job reads a folder of Parquet files as a stream with a declared schema
and publishes every micro-batch through ``foreachBatch`` into ``batch=<id>``
partitions of a table folder. Progress lives in the checkpoint, so a restart
resumes after the last committed batch; a batch re-run after a failure
rewrites its own partition, so nothing is lost or counted twice.

The averages keep running sums in Spark's state store (no watermark: a late row
counts in full, however old). Readers take, per key, the row of the highest
batch, which holds the cumulative value. Latest ratings need no state: the
newest of several rows is the same in any order, so every batch is stored as it
comes, and snapshots keep readers from going through all batches.

Large state: set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider on clusters, so state for many keys lives off-heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from revlens.functions.columns import is_valid_brand
from revlens.operators.prepare import latest_ratings
from revlens.sources.ingest import split_ratings, upsert_ratings
from revlens.sources.schemas import RATINGS_SCHEMA, REVIEWS_SCHEMA


def _publisher(table_path: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{table_path.rstrip('/')}/batch={batch_id}"
        )

    return publish


def _run(aggregated: DataFrame, table_path: str, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    return _start(aggregated.writeStream.outputMode("update").foreachBatch(_publisher(table_path)), checkpoint_path, available_now)


def _start(writer: DataStreamWriter, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_review_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REVIEWS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path)


def start_product_average_stream(
    spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running (n_rated, rating_sum) per asin, published after every batch."""
    reviews = read_review_stream(spark, source_path, max_files_per_trigger)
    agg = reviews.groupBy("asin").agg(
        F.count("overall").alias("n_rated"), F.sum("overall").alias("rating_sum")
    )
    return _run(agg, table_path, checkpoint_path, available_now)


def start_brand_average_stream(
    spark: SparkSession, source_path: str, meta: DataFrame, table_path: str, checkpoint_path: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running (n_rated, rating_sum) per brand: each review joins every valid
    metadata row of its asin (a stream-static inner join)."""
    reviews = read_review_stream(spark, source_path, max_files_per_trigger).select("asin", "overall")
    brands = meta.select("asin", "brand").where(is_valid_brand("brand"))
    agg = reviews.join(brands, "asin").groupBy("brand").agg(
        F.count("overall").alias("n_rated"), F.sum("overall").alias("rating_sum")
    )
    return _run(agg, table_path, checkpoint_path, available_now)


def start_latest_ratings_stream(
    spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str,
    available_now: bool = True, max_files_per_trigger: int | None = None, snapshot_every: int = 20,
) -> StreamingQuery:
    """Latest (ts, rating) per (user_id, item_id); invalid rows are skipped.

    Batches go to ``changes`` below the table folder. Every ``snapshot_every``
    batches the whole table is also stored in ``snapshots``, after which readers
    need no earlier batch.
    """
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    valid, _ = split_ratings(reader.parquet(source_path))
    table = table_path.rstrip("/")

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_ratings(batch, f"{table}/changes", str(batch_id))
        if (batch_id + 1) % snapshot_every == 0:
            # A repeated batch must not read the snapshot that it replaces.
            merged = read_latest_ratings_table(batch.sparkSession, table, before=batch_id)
            upsert_ratings(merged, f"{table}/snapshots", str(batch_id))

    return _start(valid.writeStream.outputMode("append").foreachBatch(merge), checkpoint_path, available_now)


def _last_snapshot(spark: SparkSession, table_path: str, before: int | None) -> int | None:
    """The batch after which the newest complete snapshot was stored."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table_path}/snapshots/batch=*/_SUCCESS")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    batches = (int(file.getPath().getParent().getName().removeprefix("batch=")) for file in files or [])
    return max((batch for batch in batches if before is None or batch < before), default=None)


def read_latest_ratings_table(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame:
    """The latest rating per pair: the newest snapshot merged with the batches after it.

    With ``before``, only snapshots stored before that batch are used.
    """
    table = table_path.rstrip("/")
    last = _last_snapshot(spark, table, before)
    rows = spark.read.parquet(f"{table}/changes")
    if last is not None:
        rows = rows.where(F.col("batch") > last).drop("batch")
        rows = rows.unionByName(spark.read.parquet(f"{table}/snapshots/batch={last}"))
    return latest_ratings(rows)


def _current(spark: SparkSession, table_path: str, keys: list[str], values: list[str]) -> DataFrame:
    published = spark.read.parquet(table_path)
    latest = published.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_product_averages(spark: SparkSession, table_path: str) -> DataFrame:
    cur = _current(spark, table_path, ["asin"], ["n_rated", "rating_sum"])
    return cur.select("asin", F.col("n_rated").cast("long"), F.try_divide("rating_sum", "n_rated").alias("rating_avg"))


def read_brand_averages(spark: SparkSession, table_path: str) -> DataFrame:
    cur = _current(spark, table_path, ["brand"], ["n_rated", "rating_sum"])
    return cur.select("brand", F.col("n_rated").cast("long"), F.try_divide("rating_sum", "n_rated").alias("rating_avg"))


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
