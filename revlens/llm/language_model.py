"""A hierarchical Pitman-Yor language model, trained and applied by blocks of text.

The next word depends on the word before it, its context.
Every context is a restaurant of the Chinese-restaurant process; all of them
share one parent, whose customers are their tables, and the parent draws new
words from a uniform base. Seatings are sampled by Gibbs sweeps, and the
predictive probabilities of several sweeps are averaged.

Texts are grouped into blocks and words into buckets by hash. A block sends
each bucket the (word, context) pairs it holds, a bucket samples the seating of
its words in all restaurants, and sends back one probability per pair. Between
sweeps the buckets' tables are summed per context. Contexts are as many as
words, so these sums are a table stored by bucket, of which each task reads its
own part; only totals over all contexts reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from revlens.llm.arrays import Numbering, offsets, sum_per_item
from revlens.llm.storage import open_storage
from revlens.session import new_work_path, shuffles_dropped

BLOCK_BYTES = 4 << 20
END = b"\n"  # closes every text; no word holds a line feed
SWEEPS = 3
BURN_IN = 1
STRENGTH = 1.0  # of both levels
SEED = 7


def ranges(hashes: np.ndarray, count: int) -> Iterator[tuple[int, slice]]:
    """The slices of ascending hashes in each of ``count`` equal ranges that has any."""
    edges = np.array([(n << 64) // count for n in range(1, count)], np.uint64)
    at = [0, *np.searchsorted(hashes, edges).tolist(), len(hashes)]
    for n in np.flatnonzero(np.diff(at)).tolist():
        yield n, slice(at[n], at[n + 1])


def shortened(hashes: np.ndarray) -> bytes:
    """The upper 40 bits of each hash, enough to tell contexts apart: of 30 million words, about 400 share theirs."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def lengthened(short: bytes) -> np.ndarray:
    """Hashes from their upper 40 bits, the others zero."""
    return np.pad(np.frombuffer(short, np.uint8).reshape(-1, 5), ((0, 0), (3, 0))).view("<u8").ravel()


@dataclass
class Block:
    """The distinct (word, context) pairs of a block of texts, words ordered by hash."""

    words: np.ndarray  # hashes
    pairs: np.ndarray  # word position * number of words + position of the word before, ascending
    training: np.ndarray  # how often each pair occurs in training texts
    pair_of: np.ndarray  # the pair of every token
    bounds: np.ndarray  # first token of every text, and the end

    @classmethod
    def of(cls, texts: list[bytes], training: np.ndarray) -> Block:
        numbering = Numbering()
        numbering[END]
        tokens = [numbering.of([*text.lower().split(), END]) for text in texts]
        bounds = offsets(map(len, tokens))
        words, place = np.unique(np.array([xxh64_intdigest(w) for w in numbering], np.uint64), return_inverse=True)
        flat = np.concatenate(tokens)
        before = np.concatenate([[0], flat[:-1]])
        before[bounds[:-1]] = 0  # a text starts after an end
        pairs, pair_of = np.unique(place[flat] * len(words) + place[before], return_inverse=True)
        learned = np.repeat(training, np.diff(bounds)).astype(np.float64)
        return cls(words, pairs, np.bincount(pair_of, learned).astype(np.int64), pair_of, bounds)

    def parts(self, buckets: int) -> Iterator[tuple[int, slice, slice]]:
        """Slices of words and pairs for each bucket, a range of hashes, that has any."""
        for bucket, words in ranges(self.words, buckets):
            pairs = np.searchsorted(self.pairs, np.array([words.start, words.stop]) * len(self.words))
            yield bucket, words, slice(*pairs.tolist())


@dataclass
class Shared:
    """What all buckets know: sizes, discounts, and the tables after every sweep."""

    vocabulary: int
    tokens: int
    discounts: tuple[float, float]  # of the restaurants and of their parent
    sums: list[str] = field(default_factory=list)  # where the tables of each restaurant are stored
    tables: list[int] = field(default_factory=list)  # in all restaurants
    parent_tables: list[int] = field(default_factory=list)


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Seat customers that eat the same dish anew, one group per entry; returns their tables.

    A customer opens a table with weight ``new_table`` or joins one in
    proportion to its guests less the discount. Long queues are seated in
    steps of a sixteenth of those already seated.
    """
    tables = np.minimum(customers, 1)
    seated = 1
    waiting = np.flatnonzero(customers > 1)
    while len(waiting):
        step = np.minimum(max(1, seated // 16), customers[waiting] - seated)
        weight = new_table[waiting]
        chance = weight / (weight + seated - discount * tables[waiting])
        tables[waiting] += random.binomial(step, np.clip(chance, 0, 1))
        seated += max(1, seated // 16)
        waiting = waiting[customers[waiting] > seated]
    return tables


class Bucket:
    """All restaurants' seating of the words of one bucket."""

    def __init__(self, number: int, requests: list[dict]) -> None:
        self.number = number
        words = [np.frombuffer(r["words"], np.uint64) for r in requests]
        _, place = np.unique(np.concatenate(words), return_inverse=True)
        shift = np.split(place, np.cumsum([len(w) for w in words])[:-1])
        sizes = [np.frombuffer(r["sizes"], np.int32) for r in requests]
        self.contexts, before = np.unique(lengthened(b"".join(r["contexts"] for r in requests)), return_inverse=True)
        eaten = np.concatenate([np.repeat(s, n) for s, n in zip(shift, sizes, strict=True)])
        self.pairs, self.pair_of = np.unique(eaten * len(self.contexts) + before, return_inverse=True)
        counts = np.concatenate([np.frombuffer(r["counts"], np.int32) for r in requests])
        self.count = np.bincount(self.pair_of, counts, len(self.pairs)).astype(np.int64)
        self.word, self.context = np.divmod(self.pairs, len(self.contexts))
        self.word_count = np.bincount(self.word, self.count).astype(np.int64)
        self.word_of = place
        self.requests = requests

    def read_sums(self, shared: Shared) -> None:
        """Read the customers of this bucket's contexts, and their tables after every sweep."""
        self.held = []
        for path in shared.sums:
            files, folder = open_storage(f"{path}/bucket={self.number}")
            parts = pq.read_table(folder, filesystem=files, columns=["home", "sums"], partitioning=None).sort_by("home")
            rows = 1 if self.held else 2  # the first also has the customers
            sums = np.concatenate([np.frombuffer(part, np.int64).reshape(rows, -1) for part in parts["sums"].to_pylist()], axis=1)
            self.held.append(sums[0])
            if rows == 2:
                self.customers = sums[1]

    def sample(self, shared: Shared) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Tables per pair and per word, and the parent's word probabilities, before and after each sweep."""
        random = np.random.default_rng([SEED, self.number])
        inner, outer = shared.discounts
        tables = np.minimum(self.count, 1)
        above = np.minimum(self.word_count, 1)
        base = 1 / (shared.vocabulary + 1)
        for held, total, parent in zip(self.held, shared.tables, shared.parent_tables, strict=True):
            guests = np.bincount(self.word, tables).astype(np.int64)
            spread = STRENGTH + outer * parent
            chance = (guests - outer * above + spread * base) / (STRENGTH + total)
            yield tables, above, chance
            fresh = (STRENGTH + inner * held[self.context]) * chance[self.word]
            tables = seat(self.count, fresh, inner, random)
            above = seat(np.bincount(self.word, tables).astype(np.int64), np.full(len(above), spread * base), outer, random)
        yield tables, above, np.zeros(0)

    def probabilities(self, shared: Shared) -> np.ndarray:
        """The chance of each pair's word after its context, averaged over the sweeps after burn-in."""
        inner, total = shared.discounts[0], np.zeros(len(self.pairs))
        customers = self.customers[self.context]
        states = zip(self.sample(shared), self.held, strict=False)
        for sweep, ((tables, _, chance), held) in enumerate(states):
            if sweep >= BURN_IN:
                back_off = (STRENGTH + inner * held[self.context]) * chance[self.word]
                total += (self.count - inner * tables + back_off) / (STRENGTH + customers)
        return total / (len(shared.tables) - BURN_IN)


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model learned from the rows where ``training`` is true.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score. A
    text's tokens are its words, split at ASCII white space without the case of
    A-Z, and one end. ``score`` is the log10 probability of the text, and
    ``base_score`` that of single words with one added to every count. A word
    never seen in training counts as the one unknown word.

    Null and empty texts consist of their end. Repeated rows are scored each.
    Without training rows every score is 0; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), text.alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            yield pa.array([compress(text) for text in batch.to_pylist()], pa.binary())

    dealt = rows.select("id", "training", packed("text").alias("text"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))

    def block_of(table: pa.Table) -> Block:
        unpack = zstandard.ZstdDecompressor().decompress
        return Block.of([unpack(text) for text in table["text"].to_pylist()], table["training"].to_numpy())

    def ask(table: pa.Table) -> pa.Table:
        block, asked = block_of(table), []
        for bucket, words, pairs in block.parts(blocks):
            word, context = np.divmod(block.pairs[pairs], len(block.words))
            asked.append(
                {
                    "block": table["block"][0].as_py(),
                    "bucket": bucket,
                    "words": block.words[words].tobytes(),
                    "sizes": np.bincount(word - words.start, minlength=words.stop - words.start).astype(np.int32).tobytes(),
                    "contexts": shortened(block.words[context]),
                    "counts": block.training[pairs].astype(np.int32).tobytes(),
                }
            )
        return pa.Table.from_pylist(asked)

    request = "block long, bucket long, words binary, sizes binary, contexts binary, counts binary"
    asked = dealt.groupBy("block").applyInArrow(ask, request)

    def gather(table: pa.Table) -> pa.Table:
        columns = {name: [table[name].to_pylist()] for name in table.column_names if name != "bucket"}
        return pa.table({"bucket": table["bucket"][:1], **columns})

    # One row per bucket, stored: later passes read it without another shuffle.
    lists = "bucket long, " + ", ".join(f"{c.split()[0]} array<{c.split()[1]}>" for c in request.split(", ") if "bucket" not in c)
    path = new_work_path(docs.sparkSession, "word-buckets")
    with shuffles_dropped(docs.sparkSession):
        asked.groupBy("bucket").applyInArrow(gather, lists).write.parquet(path)
    stored = docs.sparkSession.read.schema(lists).parquet(path)
    shared = learn(stored, blocks)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in buckets_in(batches):
            bucket.read_sums(shared)
            chances = np.log10(bucket.probabilities(shared)).astype(np.float32)[bucket.pair_of]
            counts = bucket.word_count[bucket.word_of]
            pair = word = 0
            for request in bucket.requests:
                pairs, words = len(request["counts"]) // 4, len(request["words"]) // 8
                row = {
                    "block": request["block"],
                    "bucket": bucket.number,
                    "chances": chances[pair : pair + pairs].tobytes(),
                    "known": counts[word : word + words].tobytes(),
                }
                yield pa.RecordBatch.from_pylist([row])
                pair, word = pair + pairs, word + words

    answers = stored.mapInArrow(answer, "block long, bucket long, chances binary, known binary")

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        block, replies = block_of(table), replies.sort_by("bucket")
        chances = np.frombuffer(b"".join(replies["chances"].to_pylist()), np.float32).astype(np.float64)
        counts = np.frombuffer(b"".join(replies["known"].to_pylist()), np.int64)[block.pairs // len(block.words)]
        base = np.log10((counts + 1) / (shared.tokens + shared.vocabulary + 1))
        return pa.table(
            {
                "doc_id": table["id"],
                "n_tokens": np.diff(block.bounds),
                "n_known": sum_per_item((counts > 0).astype(np.int64)[block.pair_of], block.bounds),
                "train_tokens": np.full(table.num_rows, shared.tokens),
                "base_score": sum_per_item(base[block.pair_of], block.bounds),
                "score": sum_per_item(chances[block.pair_of], block.bounds),
            }
        )

    types = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, types)


def buckets_in(batches: Iterator[pa.RecordBatch]) -> Iterator[Bucket]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pydict()
            number = row.pop("bucket")[0]
            yield Bucket(number, [dict(zip(row, values, strict=True)) for values in zip(*(v[0] for v in row.values()), strict=True)])


def add_tables(table: pa.Table) -> pa.Table:
    """Sum what all buckets tell of the same contexts, and answer each in its own order."""
    contexts = [np.frombuffer(c, np.uint64) for c in table["contexts"].to_pylist()]
    _, place = np.unique(np.concatenate(contexts), return_inverse=True)
    told = [np.frombuffer(s, np.int64).reshape(-1, len(c)) for s, c in zip(table["sums"].to_pylist(), contexts, strict=True)]
    sums = np.stack([np.bincount(place, row)[place].astype(np.int64) for row in np.concatenate(told, axis=1)])
    answers = np.split(sums, np.cumsum([len(c) for c in contexts])[:-1], axis=1)
    return table.select(["bucket", "home", "totals"]).append_column("sums", pa.array([a.tobytes() for a in answers], pa.binary()))


def learn(stored: DataFrame, buckets: int) -> Shared:
    """Sample seatings sweep by sweep; only totals over all contexts return to the driver."""
    spark = stored.sparkSession

    def add_up(shared: Shared | None) -> tuple[str, list[int]]:
        def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for bucket in buckets_in(batches):
                tables, above = np.minimum(bucket.count, 1), np.minimum(bucket.word_count, 1)
                guests = np.bincount(bucket.word, tables)
                seen = [(n == times).sum() for n in (bucket.count, guests) for times in (1, 2)]
                if shared is not None:
                    bucket.read_sums(shared)
                    *_, (tables, above, _) = bucket.sample(shared)
                per_context = [tables] if shared else [tables, bucket.count]
                sums = np.stack([np.bincount(bucket.context, n).astype(np.int64) for n in per_context])
                totals = [int(n) for n in (tables.sum(), above.sum(), (bucket.word_count > 0).sum(), bucket.count.sum(), *seen)]
                for home, own in ranges(bucket.contexts, buckets):
                    row = {"bucket": bucket.number, "home": home, "totals": totals}
                    yield pa.RecordBatch.from_pylist([row | {"contexts": bucket.contexts[own].tobytes(), "sums": sums[:, own].tobytes()}])
                    totals = [0] * len(totals)  # told once

        path = new_work_path(spark, "context-tables")
        told = stored.mapInArrow(tell, "bucket long, home long, totals array<long>, contexts binary, sums binary")
        added = told.groupBy("home").applyInArrow(add_tables, "bucket long, home long, totals array<long>, sums binary")
        with shuffles_dropped(spark):
            added.repartition("bucket").write.partitionBy("bucket").parquet(path)
        sums = spark.read.schema("totals array<long>").parquet(path)  # there is no file without texts
        totals = sums.select(*(F.sum(F.col("totals")[n]) for n in range(8))).first()
        return path, [n or 0 for n in totals]

    path, totals = add_up(None)
    _, _, vocabulary, tokens, once, twice, once_above, twice_above = totals
    discounts = tuple(np.clip([once / max(1, once + 2 * twice), once_above / max(1, once_above + 2 * twice_above)], 0.05, 0.95))
    shared = Shared(vocabulary, tokens, discounts)
    for sweep in range(SWEEPS + 1):
        shared.sums.append(path)
        shared.tables.append(totals[0])
        shared.parent_tables.append(totals[1])
        if sweep < SWEEPS:
            path, totals = add_up(shared)
    return shared
