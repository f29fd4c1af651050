"""Similarity self-joins of sets: exact (prefix filtering), min-hash banding
for Jaccard similarity and random-hyperplane search for cosine similarity.

Input is long form, one row per (entity, token): an item and a user who rated
it, or a product and a reviewer. Every method scores its candidate pairs
exactly, so approximate methods can miss pairs but never add or mis-score one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from revlens.operators.blocks import Block, Meeting, meet_in_blocks
from revlens.operators.components import connected_components
from revlens.session import materialize

MERSENNE_PRIME = 2147483647  # 2**31 - 1, modulus of the linear min-hash family
MINHASH_SEED = 1234
HYPERPLANE_SEED = 4321
BITS = 60  # bits of a signature that are kept in one long
SKETCH_WORDS = 16  # longs of a set's sketch
PAIRS_AT_ONCE = 1 << 14  # pairs whose min-hash values are compared at once


def set_pairs(df: DataFrame, entity_col: str, token_col: str) -> DataFrame:
    """Distinct (entity, token) rows with non-null keys."""
    return (
        df.select(F.col(entity_col).alias("entity"), F.col(token_col).alias("token"))
        .where(F.col("entity").isNotNull() & F.col("token").isNotNull())
        .distinct()
    )


def _score(measure: str, common, size_a, size_b):
    if measure == "jaccard":
        return common / (size_a + size_b - common)
    if measure == "cosine":
        return common / F.sqrt(size_a * size_b)
    raise ValueError(f"unknown measure {measure!r}; use 'jaccard' or 'cosine'")


def entity_sizes(pairs: DataFrame) -> DataFrame:
    """Per entity: the size of its token set."""
    return pairs.groupBy("entity").agg(F.count(F.lit(1)).alias("size"))


def verify_pairs(candidates: DataFrame, pairs: DataFrame, threshold: float, measure: str) -> DataFrame:
    """Exact score of candidate pairs (entity_a < entity_b); keep score >= threshold.

    The shared tokens are counted by joins rather than by intersecting whole
    token arrays: each candidate is expanded over the tokens of its smaller
    set and probed against the larger set on (entity, token). No row ever
    holds a whole set, so an entity with a huge set costs rows spread over
    tasks, not one huge value. Columns: entity_a, entity_b, similarity,
    n_common.
    """
    sizes = entity_sizes(pairs)
    frac = _min_overlap_fraction(threshold, measure)
    # A score >= threshold needs min(|A|, |B|) >= frac * max(|A|, |B|): an
    # exact size filter that drops hopeless candidates before any expansion.
    sized = (
        candidates.select("entity_a", "entity_b")
        .distinct()
        .join(sizes.select(F.col("entity").alias("entity_a"), F.col("size").alias("na")), "entity_a")
        .join(sizes.select(F.col("entity").alias("entity_b"), F.col("size").alias("nb")), "entity_b")
        .where(F.least("na", "nb") >= F.lit(frac) * F.greatest("na", "nb") - F.lit(1e-9))
    )
    a_smaller = F.col("na") <= F.col("nb")
    probe = sized.select(
        "entity_a",
        "entity_b",
        "na",
        "nb",
        F.when(a_smaller, F.col("entity_a")).otherwise(F.col("entity_b")).alias("_small"),
        F.when(a_smaller, F.col("entity_b")).otherwise(F.col("entity_a")).alias("_big"),
    )
    small_tokens = pairs.select(F.col("entity").alias("_small"), "token")
    big_tokens = pairs.select(F.col("entity").alias("_big"), "token")
    common = (
        probe.join(small_tokens, "_small")
        .join(big_tokens, ["_big", "token"], "left_semi")
        .groupBy("entity_a", "entity_b", "na", "nb")
        .agg(F.count(F.lit(1)).alias("n_common"))
    )
    scored = common.withColumn("similarity", _score(measure, F.col("n_common"), F.col("na"), F.col("nb")))
    return scored.where(F.col("similarity") >= threshold).select("entity_a", "entity_b", "similarity", "n_common")


def _min_overlap_fraction(threshold: float, measure: str) -> float:
    # Smallest |A n B| / |A| any partner B can reach while scoring >= threshold.
    return threshold if measure == "jaccard" else threshold * threshold


def exact_similar_pairs(pairs: DataFrame, threshold: float = 0.5, measure: str = "jaccard") -> DataFrame:
    """All entity pairs scoring >= threshold, computed exactly.

    Cosine pairs are counted block by block: their sets may differ in size so
    much that three quarters of each would count as a prefix. Jaccard pairs
    come from prefix filtering.

    Tokens are ordered globally from rarest to most frequent. A set A needs
    only its first |A| - ceil(f |A|) + 1 tokens indexed (f = t for Jaccard,
    t^2 for cosine): two sets scoring >= t must share one of those prefix
    tokens. Joining on prefix tokens keeps frequent tokens (a product reviewed
    by a third of all users) out of the self-join at useful thresholds, and a
    size filter discards pairs whose sizes alone rule them out. So does a
    filter on positions: after the first token that two sets share, they can't
    share more than the shorter of their remainders. Each entity's
    tokens are numbered by a window partitioned by entity, whose buffer
    spills to disk, so no set is held as one value. Candidates are then
    scored exactly.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    if measure == "cosine":
        return counted_cosine_pairs(pairs, threshold)
    frac = _min_overlap_fraction(threshold, measure)
    freq = pairs.groupBy("token").agg(F.count(F.lit(1)).alias("freq"))
    sizes = entity_sizes(pairs)
    position = F.row_number().over(Window.partitionBy("entity").orderBy("freq", "token"))
    prefix_len = F.col("size") - F.ceil(F.col("size") * F.lit(frac) - F.lit(1e-9)) + 1
    prefixes = (
        pairs.join(freq, "token")
        .join(sizes, "entity")
        .withColumn("_pos", position)
        .where(F.col("_pos") <= prefix_len)
        .select("entity", "size", "token", (F.col("size") - F.col("_pos")).alias("rest"))
    )
    left = prefixes.select(F.col("entity").alias("entity_a"), F.col("size").alias("na"), "token", F.col("rest").alias("ra"))
    right = prefixes.select(F.col("entity").alias("entity_b"), F.col("size").alias("nb"), "token", F.col("rest").alias("rb"))
    size_ok = (F.col("nb") >= F.col("na") * F.lit(frac) - F.lit(1e-9)) & (F.col("na") >= F.col("nb") * F.lit(frac) - F.lit(1e-9))
    # Later shared tokens may fail this, but the first one of a similar pair never does.
    enough = 1 + F.least("ra", "rb") >= (F.col("na") + F.col("nb")) * F.lit(threshold / (1 + threshold)) - F.lit(1e-9)
    candidates = (
        left.join(right, "token")
        .where((F.col("entity_a") < F.col("entity_b")) & size_ok & enough)
        .select("entity_a", "entity_b")
        .distinct()
    )
    return verify_pairs(candidates, pairs, threshold, measure)


def counted_cosine_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """All entity pairs with cosine >= threshold, from the shared tokens of every pair; the others never leave their task."""

    def keep(meeting: Meeting) -> Iterator[list[np.ndarray]]:
        for met in meeting.shared_groups(1, valued=False):
            score = met.n / np.sqrt(meeting.left.sizes[met.a] * meeting.right.sizes[met.b])
            good = score >= threshold
            a, b = meeting.left.ids[met.a[good]], meeting.right.ids[met.b[good]]
            yield [np.where(a < b, a, b), np.where(a < b, b, a), score[good], met.n[good]]

    rows = materialize(pairs.select(F.col("token").alias("g"), F.col("entity").alias("e"), F.lit(1).alias("v")))
    return meet_in_blocks(rows, keep, {"entity_a": "e", "entity_b": "e", "similarity": "double", "n_common": "bigint"})


def equal_sets(pairs: DataFrame) -> DataFrame:
    """(entity, first): the smallest entity that has exactly the same tokens.

    Sets are compared by their size and two independent 64-bit sums of token
    hashes, which Spark adds up before the shuffle, so no set is gathered.
    """
    tokens = F.xxhash64("token"), F.xxhash64("token", F.lit(1))
    of_set = pairs.groupBy("entity").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(tokens[0]).alias("x"), F.sum(tokens[1].cast("decimal(38,0)")).alias("y")
    )
    of_set = materialize(of_set)
    first = of_set.groupBy("size", "x", "y").agg(F.min("entity").alias("first"))
    return of_set.join(first, ["size", "x", "y"]).select("entity", "first")


def similar_groups(pairs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Groups of entities linked by a Jaccard similarity >= threshold, over chains of any length.

    Returns entity, group_id (the smallest entity of the group) and
    group_size, for entities with at least one link. Entities with equal sets
    are one in the search, so thousands of copies cost no more than one.
    """
    copies = materialize(equal_sets(pairs))
    single = copies.where("entity = first").select("entity")
    links = exact_similar_pairs(materialize(pairs.join(single, "entity", "left_semi")), threshold, "jaccard")
    roots = connected_components(links, "entity_a", "entity_b").withColumnRenamed("member", "first")
    grouped = copies.join(roots, "first", "left").select("entity", F.coalesce("root", "first").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return grouped.join(sizes, "group_id").select("entity", "group_id", "group_size")


# --- min-hash banding ------------------------------------------------------------------


def minhash_coefficients(num_hashes: int = 120, seed: int = MINHASH_SEED) -> list[tuple[int, int]]:
    """Independent (a, b) pairs of the hash family h(x) = (a x + b) mod (2^31 - 1)."""
    rng = np.random.default_rng(seed)
    a = rng.integers(1, MERSENNE_PRIME, size=num_hashes)
    b = rng.integers(0, MERSENNE_PRIME, size=num_hashes)
    return [(int(x), int(y)) for x, y in zip(a, b)]


def _token_number(token) -> F.Column:
    """Tokens as integers in [0, 2^31 - 1): integers reduced, strings hashed."""
    return F.pmod(F.xxhash64(token), F.lit(MERSENNE_PRIME))


def minhash_signatures(pairs: DataFrame, num_hashes: int = 120, seed: int = MINHASH_SEED) -> DataFrame:
    """Per entity: ``signature``, the minimum of each hash over its tokens.

    One grouped aggregation with ``num_hashes`` min columns; Spark combines
    them map-side, so an entity with a huge set does not need one task to see
    all of its rows.
    """
    x = pairs.select("entity", _token_number(F.col("token")).alias("x"))
    mins = [
        F.min(F.pmod(F.lit(a) * F.col("x") + F.lit(b), F.lit(MERSENNE_PRIME))).alias(f"h{k}")
        for k, (a, b) in enumerate(minhash_coefficients(num_hashes, seed))
    ]
    return x.groupBy("entity").agg(*mins).select(
        "entity", F.array(*[F.col(f"h{k}") for k in range(num_hashes)]).alias("signature")
    )


def lsh_candidate_pairs(signatures: DataFrame, bands: int = 20, rows: int = 6) -> DataFrame:
    """Distinct pairs entity_a < entity_b agreeing on all ``rows`` values of some band.

    The band's values themselves form the join key (together with the band
    number), so a candidate means an exact agreement, not a hash collision.
    """
    banded = signatures.select(
        "entity",
        F.posexplode(F.array(*[F.slice("signature", b * rows + 1, rows) for b in range(bands)])).alias("band", "key"),
    )
    left = banded.select(F.col("entity").alias("entity_a"), "band", "key")
    right = banded.select(F.col("entity").alias("entity_b"), "band", "key")
    return (
        left.join(right, ["band", "key"])
        .where(F.col("entity_a") < F.col("entity_b"))
        .select("entity_a", "entity_b")
        .distinct()
    )


def jaccard_lsh_pairs(pairs: DataFrame, threshold: float = 0.5, bands: int = 20, rows: int = 6, seed: int = MINHASH_SEED) -> DataFrame:
    """Approximate Jaccard self-join: min-hash banding, then exact scores.

    A pair of similarity J is found with probability 1 - (1 - J^rows)^bands;
    identical sets always are.
    """
    sigs = materialize(minhash_signatures(pairs, bands * rows, seed))
    candidates = lsh_candidate_pairs(sigs, bands, rows)
    return verify_pairs(candidates, pairs, threshold, "jaccard")


def expected_minhash_recall(similarity: float, bands: int = 20, rows: int = 6) -> float:
    return 1.0 - (1.0 - similarity**rows) ** bands


def block_signatures(block: Block, coefficients: list[tuple[int, int]]) -> np.ndarray:
    """The min-hash values of ``minhash_signatures``, a row per entity, from a block whose values are token numbers."""
    if not len(block.ids):
        return np.zeros((0, len(coefficients)), np.int32)
    columns = (np.minimum.reduceat((a * block.value + b) % MERSENNE_PRIME, block.start[:-1]) for a, b in coefficients)
    return np.stack([column.astype(np.int32) for column in columns], axis=1)


def banding_curve(pairs: DataFrame, settings: list[tuple[int, int]], seed: int = MINHASH_SEED) -> DataFrame:
    """Recall of min-hash banding by similarity, for several (bands, rows) of one signature.

    All pairs with a common token count, in ten buckets of Jaccard similarity
    with exact edges. Returns a row per setting and bucket: bands, band_rows,
    bucket, pairs, found, recall and expected_recall, the mean of
    1 - (1 - J^rows)^bands. The pairs are built once, whatever the number of
    settings, and never leave their task, which hands on sums only.
    """
    coefficients = minhash_coefficients(max(bands * rows for bands, rows in settings), seed)

    def keep(meeting: Meeting) -> Iterator[list[np.ndarray]]:
        left, right = (block_signatures(block, coefficients) for block in (meeting.left, meeting.right))
        sums = np.zeros((len(settings), 3, 10))
        for met in meeting.shared_groups(1, valued=False):
            for start in range(0, len(met.a), PAIRS_AT_ONCE):
                a, b, common = (column[start : start + PAIRS_AT_ONCE] for column in (met.a, met.b, met.n))
                union = meeting.left.sizes[a] + meeting.right.sizes[b] - common
                bucket, j = np.minimum(10 * common // union, 9), common / union
                agreed = left[a] == right[b]
                for total, (bands, rows) in zip(sums, settings, strict=True):
                    found = agreed[:, : bands * rows].reshape(len(a), bands, rows).all(2).any(1)
                    for row, weights in zip(total, (None, found, 1 - (1 - j**rows) ** bands), strict=True):
                        row += np.bincount(bucket, weights, 10)
        for (bands, rows), (pairs, found, expected) in zip(settings, sums, strict=True):
            yield [np.full(10, bands), np.full(10, rows), np.arange(10), pairs.astype(np.int64), found.astype(np.int64), expected]

    rows = materialize(pairs.select(F.col("token").alias("g"), F.col("entity").alias("e"), _token_number(F.col("token")).alias("v")))
    names = {"bands": "int", "band_rows": "int", "bucket": "int"}
    columns = dict.fromkeys([*names, "pairs", "found"], "bigint") | {"expected": "double"}
    every = pairs.sparkSession.createDataFrame(
        [(*setting, bucket, 0, 0, 0.0) for setting in settings for bucket in range(10)], ", ".join(f"{name} {kind}" for name, kind in columns.items())
    )
    total = meet_in_blocks(rows, keep, columns).unionByName(every).groupBy(*names).agg(*(F.sum(name).alias(name) for name in ("pairs", "found", "expected")))
    return total.select(
        *(F.col(name).cast(kind).alias(name) for name, kind in names.items()),
        "pairs",
        "found",
        F.expr("try_divide(found, pairs)").alias("recall"),
        F.round(F.try_divide("expected", "pairs"), 6).alias("expected_recall"),
    )


# --- random-hyperplane search for cosine similarity -------------------------------------


def hyperplane_bits(pairs: DataFrame, num_bits: int = 100, seed: int = HYPERPLANE_SEED) -> DataFrame:
    """Per entity: ``bits``, the signs of its 0/1 vector against random hyperplanes.

    Hyperplane k gives token t the weight +1 or -1 from a bit of a seeded hash
    of t; bit k is 1 when the entity's weight sum is >= 0. One grouped
    aggregation with ``num_bits`` sum columns, which Spark combines map-side.
    """
    salts = [int(s) for s in np.random.default_rng(seed).integers(1, 2**31 - 1, size=-(-num_bits // 64))]
    hashed = pairs.select("entity", *(F.xxhash64("token", F.lit(salt)).alias(f"h{n}") for n, salt in enumerate(salts)))
    # A sum of weights is >= 0 when at least half of the hash bits are 1.
    ones = [F.sum(F.shiftright(f"h{k // 64}", k % 64).bitwiseAND(F.lit(1))).alias(f"n{k}") for k in range(num_bits)]
    sums = hashed.groupBy("entity").agg(F.count(F.lit(1)).alias("size"), *ones)
    return sums.select("entity", F.array(*((2 * F.col(f"n{k}") >= F.col("size")).cast("int") for k in range(num_bits))).alias("bits"))


def packed_bits(order: list[int]) -> Column:
    """The ``bits`` of an entity in the given order, 60 to a long; such arrays sort like bit strings."""

    def pack(places: list[int]) -> Column:
        return F.aggregate(F.lit(places), F.lit(0).cast("long"), lambda packed, at: 2 * packed + F.col("bits")[at])

    return F.array(*(pack(order[at : at + BITS]) for at in range(0, len(order), BITS)))


def set_sketches(pairs: DataFrame) -> DataFrame:
    """Per entity: the ``size`` of its set and a ``sketch`` of 64 * SKETCH_WORDS bits, of which every token sets one."""
    place = F.pmod(F.xxhash64("token", F.lit(2)), F.lit(64 * SKETCH_WORDS)).cast("int")
    placed = pairs.select("entity", place.alias("place")).select(
        "entity", F.expr("place div 64").alias("word"), F.expr("shiftleft(1L, place % 64)").alias("bit")
    )
    words = [F.bit_or(F.when(F.col("word") == word, F.col("bit")).otherwise(F.lit(0))).alias(f"w{word}") for word in range(SKETCH_WORDS)]
    sums = placed.groupBy("entity").agg(F.count(F.lit(1)).alias("size"), *words)
    return sums.select("entity", "size", F.array(*(f"w{word}" for word in range(SKETCH_WORDS))).alias("sketch"))


def most_differing_bits(threshold: float, num_bits: int) -> int:
    """Bits in which two vectors of this cosine differ at most, but for one pair in forty.

    A hyperplane parts two vectors with a probability in proportion to their
    angle; two standard deviations are added.
    """
    share = math.acos(threshold) / math.pi
    return math.floor(num_bits * share + 2 * math.sqrt(num_bits * share * (1 - share)))


def global_rank(df: DataFrame, group_col: str, order_cols: list[str], rank_col: str = "rank") -> DataFrame:
    """0-based position of each row within its ``group_col`` value, ordered by ``order_cols``.

    Rows are range-partitioned on (group, order) and checkpointed; only the
    row count of each (partition, group) reaches the driver, from which the
    starting offsets follow. Each partition then numbers its rows with a
    window partitioned by (partition, group). No task sees more than one range
    partition.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(n, group_col, *order_cols).withColumn("_part", F.spark_partition_id())
    )
    counts = sorted(
        (r[group_col], r["_part"], r["count"]) for r in ranged.groupBy(group_col, "_part").count().collect()
    )
    offsets, running, current = [], 0, None
    for group, part, count in counts:
        if group != current:
            current, running = group, 0
        offsets.append((group, part, running))
        running += count
    schema = StructType(
        [StructField(group_col, df.schema[group_col].dataType), StructField("_part", IntegerType()), StructField("_offset", LongType())]
    )
    offset_df = spark.createDataFrame(offsets, schema)
    local = F.row_number().over(Window.partitionBy("_part", group_col).orderBy(*order_cols)) - 1
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(offset_df), [group_col, "_part"])
        .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )


def near_pairs(rows: pa.Table, start: int, window: int, most: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs that may reach a cosine of ``threshold``.

    The first of a pair is one of the ``window`` entities ranked from
    ``start`` on, the second one of the ``window`` next ones after it. Their
    ``code`` differs in ``most`` bits at most. A bit that only one sketch has
    stands for a token that the other set lacks, which limits what they share.
    """
    # Without a sign, as numpy counts the bits of absolute values.
    code, sketch = (pc.list_flatten(rows[name]).to_numpy().view(np.uint64).reshape(rows.num_rows, -1) for name in ("code", "sketch"))
    rank, size = rows["rank"].to_numpy(), rows["size"].to_numpy()
    first = np.flatnonzero(rank < start + window)
    ahead = rank - rank[first, None]
    differing = sum(np.bitwise_count(word[first, None] ^ word).astype(np.int64) for word in code.T)
    one, two = np.nonzero((ahead > 0) & (ahead <= window) & (differing <= most))
    one = first[one]
    lacking = (np.bitwise_count(sketch[a] & ~sketch[b]).sum(1, dtype=np.int64) for a, b in ((one, two), (two, one)))
    common = np.minimum(*(size[side] - missing for side, missing in zip((one, two), lacking, strict=True)))
    good = common >= threshold * np.sqrt(size[one] * size[two]) - 1e-9
    return one[good], two[good]


def cosine_lsh_pairs(
    pairs: DataFrame,
    threshold: float = 0.5,
    num_bits: int = 100,
    permutations: int = 10,
    window: int = 200,
    seed: int = HYPERPLANE_SEED,
) -> DataFrame:
    """Approximate cosine self-join by sorted permuted signatures, exact scores.

    Each entity gets ``num_bits`` hyperplane bits. For each of ``permutations``
    random bit orders, entities are sorted by their permuted bit string (ties
    by entity) and every entity is paired with the next ``window`` entities.
    Entities are dealt into rank blocks of size ``window``, and each block
    meets itself and the next one in a task. Pairs whose signatures
    differ in more bits than similar vectors do are dropped there, and so are
    pairs whose sketches prove that they share too few tokens. Only the others
    are shuffled and scored exactly.
    """
    bits = materialize(hyperplane_bits(pairs, num_bits, seed).join(set_sketches(pairs), "entity"))
    rng = np.random.default_rng(seed + 1)
    orders = [rng.permutation(num_bits).tolist() for _ in range(permutations)]
    keys = F.array(*(packed_bits(order) for order in orders))
    code = packed_bits(list(range(num_bits)))
    keyed = bits.select("entity", "size", "sketch", code.alias("code"), F.posexplode(keys).alias("perm", "key"))
    ranked = global_rank(keyed, "perm", ["key", "entity"])
    blocked = ranked.withColumn("block", F.floor(F.col("rank") / window).cast("long"))
    # The first window of a block's successor comes along; its rows are only ever the second of a pair.
    rows = blocked.unionByName(blocked.withColumn("block", F.col("block") - 1).where("block >= 0"))
    most = most_differing_bits(threshold, num_bits)
    kind = dict(pairs.dtypes)["entity"]

    def near(key: tuple, rows: pa.Table) -> pa.Table:
        one, two = near_pairs(rows, key[1].as_py() * window, window, most, threshold)
        return pa.table({"one": rows["entity"].take(one), "two": rows["entity"].take(two)})

    met = rows.groupBy("perm", "block").applyInArrow(near, f"one {kind}, two {kind}")
    candidates = met.select(F.least("one", "two").alias("entity_a"), F.greatest("one", "two").alias("entity_b")).distinct()
    return verify_pairs(candidates, pairs, threshold, "cosine")


def recall_row(spark, threshold: float, exact: DataFrame, found: DataFrame) -> DataFrame:
    """One row: threshold, exact_pairs, found_pairs (true pairs found), recall."""
    n_exact = exact.count()
    n_found = found.select("entity_a", "entity_b").join(exact.select("entity_a", "entity_b"), ["entity_a", "entity_b"], "left_semi").count()
    recall = (n_found / n_exact) if n_exact else None
    return spark.createDataFrame(
        [(float(threshold), int(n_exact), int(n_found), recall)],
        "threshold double, exact_pairs bigint, found_pairs bigint, recall double",
    )
