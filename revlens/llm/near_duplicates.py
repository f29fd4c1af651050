"""Near-duplicate documents by SimHash, found by meeting in the middle of a Hamming ball."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from revlens.llm.arrays import raw_texts
from revlens.session import materialize

HASH_SEED = 42
BLOCK = 1 << 16  # shingles whose bits are unpacked at once


def simhash(text: bytes, shingle: int) -> int:
    """Bits set in over half the XXH64 hashes of a text's word shingles.

    Words are separated by ASCII white space and compared without the case of
    A-Z. A text of fewer words is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    count = len(words) - width + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, BLOCK):
        part = hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """The SimHash of a text column as a signed 64-bit number; null counts as empty."""

    @F.arrow_udf("bigint")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([simhash(text, shingle) for text in raw_texts(batch)], pa.int64())

    return fingerprints(text.cast("binary"))


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (fp, root) that connect all distinct fingerprints at most ``max_bits`` apart.

    Every fingerprint emits all variants within half that distance. Two of
    them share a variant exactly when they are close enough, and all that
    share one are close to each other, so linking each to the smallest loses
    no connection and never lists the pairs of a group.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: fingerprints meet halfway")
    flips = [sum(1 << bit for bit in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    masks = F.lit([mask - (1 << 64) if mask >> 63 else mask for mask in flips]).cast("array<bigint>")
    variants = prints.select("fp", F.explode(F.transform(masks, lambda m: m.bitwiseXOR(F.col("fp")))).alias("variant"))
    links = variants.select("fp", F.min("fp").over(Window.partitionBy("variant")).alias("root"))
    return links.where((F.col("fp") != F.col("root")) & (F.bit_count(F.expr("fp ^ root")) <= max_bits)).distinct()


def connected(links: DataFrame) -> DataFrame:
    """(fp, root) with the smallest fingerprint reachable from each linked one, roots left out.

    Alternates two local steps until nothing changes: every node hands its
    larger neighbours to its smallest one, then its smaller neighbours too.
    The number of rounds grows with the logarithm of a component's length.
    """

    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("fp").agg(F.least(F.min("root"), F.col("fp")).alias("low"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("fp", "root"))).first())

    edges = materialize(links)
    before, now = None, state(edges)
    while before != now:
        both = edges.unionByName(edges.select(F.col("root").alias("fp"), F.col("fp").alias("root")))
        larger = both.join(smallest(both), "fp").where("root > fp").select(F.col("root").alias("fp"), F.col("low").alias("root"))
        larger = materialize(larger.distinct())
        lows = smallest(larger)
        smaller = larger.join(lows, "fp").where("root != low").select(F.col("root").alias("fp"), F.col("low").alias("root"))
        edges = materialize(smaller.unionByName(lows.select("fp", F.col("low").alias("root"))).distinct())
        before, now = now, state(edges)
    return edges


def near_duplicate_groups(
    docs: DataFrame, shingle: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per document: doc_id, fp (its SimHash over shingles of
    ``shingle`` words) and component_id, the smallest id in its group. Equal
    texts always share a group; null, empty and blank texts have fingerprint 0
    and are linked like any other. An empty table gives no rows.

    Copies are reduced to one fingerprint before the search, and groups are
    found by distributed label exchange, so no group meets in one task.
    """
    prints = materialize(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle).alias("fp")))
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected(close_links(first.select("fp"), max_bits))
    rooted = first.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")
