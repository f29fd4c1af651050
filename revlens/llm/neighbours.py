"""Nearest vectors by cross-polytope hashing with several probes and exact reranking."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import ceil, prod, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import materialize

TABLES = 12
#: Vectors that a bucket holds on average, or up to twice as many, in tables that fill one rotation.
FILL = 64
#: Buckets that a query looks into per table while one rotation is enough; they
#: grow with the square root of the number of buckets.
PROBES = 12
#: Vectors of one bucket that are compared with queries at once.
BLOCK = 4096
#: Groups that all vectors are dealt into for queries that find too little.
SPREAD = 64
SEED = 5


def rotated(vectors: np.ndarray, number: int) -> np.ndarray:
    """A pseudo-random rotation: three rounds of random signs and a fast Hadamard transform."""
    size = padded(vectors.shape[1])
    out = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    signs = np.random.default_rng([SEED, number]).choice([-1.0, 1.0], (3, size))
    for sign in signs:
        out = out * sign
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            half *= 2
    return out


def padded(length: int) -> int:
    """The power of two that a Hadamard transform of vectors of this length works on."""
    return 1 << max(1, length - 1).bit_length()


def axes_for(rows: int, length: int) -> list[int]:
    """How many axes to use of each rotation, so that buckets stay small as a table grows.

    A bucket is a signed axis in every one of these rotations. The first
    counts in full; further ones are added, the last in part, until a bucket
    holds fewer than twice ``FILL`` vectors on average.
    """
    axes = [padded(length)]
    while (crowd := rows // (FILL * prod(2 * n for n in axes))) >= 2:
        axes.append(min(axes[0], 1 << (crowd.bit_length() - 2)))
    return axes


def nearest_axes(vectors: np.ndarray, axes: list[int], count: int) -> np.ndarray:
    """Bucket numbers of every vector: in each table, the ``count`` whose signed axes are nearest."""
    found = []
    for table in range(TABLES):
        bucket = np.full((len(vectors), 1), table)
        missed = np.zeros((len(vectors), 1))
        for part, used in enumerate(axes):
            turned = rotated(vectors, table + part * TABLES)[:, :used]
            signed = np.concatenate([turned, -turned], axis=1)
            behind = signed.max(axis=1, keepdims=True) - signed
            missed = (missed[:, :, None] + behind[:, None]).reshape(len(vectors), -1)
            bucket = (bucket[:, :, None] * 2 * used + np.arange(2 * used)).reshape(len(vectors), -1)
            best = np.argsort(missed, axis=1, kind="stable")[:, :count]
            missed, bucket = np.take_along_axis(missed, best, axis=1), np.take_along_axis(bucket, best, axis=1)
        found.append(bucket)
    return np.concatenate(found, axis=1)


def buckets(vector: Column, axes: list[int], count: int) -> Column:
    at_once = max(1, (1 << 21) // (count * 2 * axes[0]))  # bounds the memory of the probes' ranking

    @F.arrow_udf("array<long>")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            vectors = np.array(batch.to_pylist(), dtype=np.float64)
            parts = (nearest_axes(vectors[at : at + at_once], axes, count).tolist() for at in range(0, len(vectors), at_once))
            yield pa.array(chain.from_iterable(parts), pa.list_(pa.int64()))

    return hashed(vector)


def usable(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def compare(stored: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """The k nearest stored vectors of each query within every bucket it probes.

    Large buckets are cut into blocks on both sides and every pair of blocks
    is one group, so neither a crowded bucket nor a common query meets in one
    task. Only k rows per query leave a group.
    """

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    sizes = blocks(stored, "stored_blocks").join(blocks(probes, "query_blocks"), "bucket")

    def dealt(rows: DataFrame, own: str, other: str, query: bool) -> DataFrame:
        return rows.join(sizes, "bucket").select(
            "bucket",
            F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
            "id",
            "vector",
            F.lit(query).alias("query"),
        )

    def rank(group: pd.DataFrame) -> pd.DataFrame:
        queries, rest = group[group["query"]], group[~group["query"]].sort_values("id")
        if queries.empty or rest.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, vectors = rest["id"].to_numpy(), np.stack(rest["vector"]).astype(np.float64)
        found = []
        for query, vector in zip(queries["id"], queries["vector"], strict=True):
            distance = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
            best = np.argsort(np.where(ids == query, np.inf, distance), kind="stable")[:k]
            found += [(query, ids[i], distance[i]) for i in best if ids[i] != query]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    both = dealt(stored, "stored_blocks", "query_blocks", False).unionByName(
        dealt(probes, "query_blocks", "stored_blocks", True)
    )
    groups = both.groupBy("bucket", "stored_blocks", "query_blocks")
    return groups.applyInPandas(rank, "query_id long, vec_id long, score double")


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The k nearest other vectors of every query row, by Euclidean distance.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller id.
    Every vector is stored under its nearest signed axis in each of twelve
    tables; a query looks under several of its nearest. Candidates are compared
    exactly. A query that finds fewer than k is compared with all vectors.

    Larger tables combine more rotations, so that buckets keep their size, and
    a query's comparisons grow with the square root of the number of vectors.

    Vectors that are null, all zero, of another length than most, or hold a
    null or non-finite component take no part, nor do rows without an id. Of equal vectors only the k + 1
    smallest ids are stored, which changes no result.
    """
    length, count = vectors.agg(F.mode(F.size(vector_col)), F.count("*")).first()
    axes = axes_for(count, length or 1)
    per_table = prod(2 * used for used in axes)
    probes_per_table = ceil(PROBES * sqrt(per_table / (2 * axes[0])))
    rows = vectors.where(usable(F.col(vector_col)) & (F.size(vector_col) == F.lit(length)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("query")
    )
    copies = Window.partitionBy("vector").orderBy("id")
    kept = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    stored = materialize(kept.select("id", "vector", F.explode(buckets(F.col("vector"), axes, 1)).alias("bucket")))
    queries = materialize(rows.where("query").select("id", "vector"))

    probes = queries.select("id", "vector", F.explode(buckets(F.col("vector"), axes, probes_per_table)).alias("bucket"))
    found = materialize(compare(stored, probes, k).distinct())
    enough = found.groupBy(F.col("query_id").alias("id")).count().where(F.col("count") >= k)
    missing = queries.join(enough, "id", "left_anti").withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    everything = stored.where(F.col("bucket") < per_table).withColumn("bucket", F.pmod(F.hash("id"), F.lit(SPREAD)))
    rest = compare(everything, missing, k)

    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.unionByName(rest).distinct().withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
