"""Contiguous shards of nearly equal byte size, from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import materialize


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents, in id order, into ``shards`` runs of nearly equal size.

    A document's size is its UTF-8 length plus one (a null text counts as
    empty). It goes to the shard that holds its middle byte, so a shard misses
    its equal share by less than the size of the documents at its two ends.

    Only ids, sizes and checksums are sorted, never texts. Each range
    partition is summed on its own; a prefix sum over the partition totals
    (one row per partition) turns local into global positions.

    Returns doc_id, size, text_crc32, shard and slot, which counts a shard's
    documents from 0. Null ids come first, repeated rows each get a slot, and
    an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    order = ["doc_id", "size", "text_crc32"]
    sized = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    # Stored, so that partition numbers stay the same for everything below.
    placed = materialize(sized.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    everything = totals.agg(F.sum("bytes").alias("all_bytes"))
    starts = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
    ).crossJoin(everything)  # one row

    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle_twice = 2 * (F.col("bytes_before") + F.sum("size").over(inside)) - F.col("size")
    dealt = (
        placed.join(F.broadcast(starts), "part")  # one row per partition
        .withColumn("middle_twice", middle_twice)
        .withColumn("position", F.col("rows_before") + F.count("*").over(inside) - 1)
        .withColumn("shard", F.expr(f"int((middle_twice * {shards}) div (2 * all_bytes))"))
    )
    first = dealt.groupBy("shard").agg(F.min("position").alias("first"))
    return dealt.join(F.broadcast(first), "shard").select(  # one row per shard
        *order, "shard", (F.col("position") - F.col("first")).alias("slot")
    )
