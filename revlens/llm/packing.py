"""Training sequences of fixed capacity, filled with whole documents.

Sequences are planned for lengths, not for documents: how many pieces have
each length fits in memory whatever the data size. Pieces of a length are then
numbered, and a piece's number and length lead to its place in the plan.

The plan follows the linear grouping scheme. Large lengths are sorted into
groups of equal number and rounded up to the largest of their group. For these
few sizes, a linear program finds the combinations that fill the fewest
sequences. Pieces of the true lengths take the places of the rounded ones, but
for the last in each combination. These and all small pieces then fill what is
left over, from the longest on, each in the fullest sequence that it fits.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm.secrets import SPLIT
from revlens.session import materialize

#: Groups of large lengths, and the share of the capacity from which a length is large.
GROUPS = 32
LARGE = 0.4
#: Combinations tried by the linear program; it usually ends far earlier.
COMBINATIONS = 5000
#: Bits for a piece's number among those of its length.
NUMBER_BITS = 44


class ByteTokenizer:
    """Encodes texts with a byte-level BPE tokenizers file whose ids follow the order of merges.

    tiktoken gives the same ids several times faster. It can't split very long
    blank runs, which the tokenizers library then encodes.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        # Byte-level vocabularies write printable Latin-1 characters as they are and other bytes from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = plain + [byte for byte in range(256) if byte not in plain]
        byte_of = {chr(byte if at < len(plain) else 256 + at - len(plain)): byte for at, byte in enumerate(letters)}
        special = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        ranks = {
            bytes(byte_of[letter] for letter in token): i
            for token, i in self.tokenizer.get_vocab().items()
            if token not in special
        }
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all", disallowed_special=())
        except ValueError:
            return self.tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a file, loaded once per process."""
    return ByteTokenizer(path)


def grouped(counts: np.ndarray, groups: int) -> list[list[tuple[int, int]]]:
    """Lengths from the longest on, as (length, number) in groups of nearly equal numbers of pieces."""
    bounds = [int(counts.sum()) * k // groups for k in range(1, groups + 1)]
    out: list[list[tuple[int, int]]] = [[]]
    seen = 0
    for length in np.flatnonzero(counts)[::-1].tolist():
        rest = int(counts[length])
        while rest:
            while seen >= bounds[len(out) - 1]:
                out.append([])
            some = min(rest, bounds[len(out) - 1] - seen)
            out[-1].append((length, some))
            seen, rest = seen + some, rest - some
    return [group for group in out if group]


def fullest(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size make the combination of the greatest worth that fits the capacity."""
    most = capacity // int(sizes.min())
    best, taken = np.zeros(capacity + 1), []
    for _ in range(most):
        options = np.full((len(sizes), capacity + 1), -np.inf)
        for row, size, value in zip(options, sizes.tolist(), worth, strict=True):
            row[size:] = best[: capacity + 1 - size] + value
        choice = options.argmax(axis=0)
        gain = options[choice, np.arange(capacity + 1)]
        taken.append(np.where(gain > best, choice, -1))
        best = np.maximum(gain, best)
    used, left = np.zeros(len(sizes)), capacity
    for choice in reversed(taken):
        if choice[left] >= 0:
            used[choice[left]] += 1
            left -= int(sizes[choice[left]])
    return used


def combinations(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """(number of sequences, pieces of each size in them) that hold nearly all pieces in the fewest sequences.

    Solves the linear program over all combinations, adding them one by one,
    and rounds down; a few pieces of each size may be left.
    """
    used = np.diag(np.floor(capacity / sizes))
    # Slightly different demands keep the method from going round in circles.
    demand = wanted * (1 + 1e-6 * np.random.default_rng(0).random(len(sizes)))
    for _ in range(COMBINATIONS):
        worth = np.linalg.solve(used.T, np.ones(len(sizes)))
        new = fullest(sizes, worth, capacity)
        if new @ worth <= 1 + 1e-9:
            break
        amounts, change = np.linalg.solve(used, np.column_stack([demand, new])).T
        ratio = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        used[:, ratio.argmin()] = new
    left, found = wanted.copy(), []
    for number, pieces in zip(np.linalg.solve(used, wanted), used.T.astype(np.int64), strict=True):
        number = min([int(number + 1e-6), *(left[pieces > 0] // pieces[pieces > 0]).tolist()])
        if number > 0:
            found.append((number, pieces))
            left -= number * pieces
    return found


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Where pieces go, given how many there are of each length up to the capacity.

    Rows hold length, first, sequence, together and offset: the pieces of this
    length from number ``first`` on go to sequences from ``sequence`` on,
    ``together`` of them in each, beginning at ``offset``.
    """
    capacity = len(counts) - 1
    left, numbered = counts.astype(np.int64), defaultdict(int)
    rows: list[tuple[int, int, int, int, int]] = []
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # (first sequence, number) by free places
    spaces: list[int] = []  # its keys in order
    sequences = 0

    def put(length: int, number: int, sequence: int, together: int, offset: int) -> None:
        rows.append((length, numbered[length], sequence, together, offset))
        numbered[length] += number
        left[length] -= number

    def offer(space: int, first: int, number: int) -> None:
        if space and number:
            if not free[space]:
                insort(spaces, space)
            free[space].append((first, number))

    if left[capacity]:
        sequences = int(left[capacity])
        put(capacity, sequences, 0, 1, 0)
    large = left * (np.arange(capacity + 1) > capacity * LARGE)
    if large.any():
        groups = grouped(large, GROUPS)
        sizes = np.array([group[0][0] for group in groups])
        wanted = np.array([sum(number for _, number in group) for group in groups])
        for number, pieces in combinations(sizes, wanted, capacity):
            fixed = np.repeat(np.arange(len(pieces)), pieces)[:-1]
            if not len(fixed):
                continue
            slots = [take(groups[group], number) for group in fixed]
            ends = [np.cumsum([n for _, n in slot]) for slot in slots]
            for start, end in pairwise([0, *np.unique(np.concatenate(ends)).tolist()]):
                offset = 0
                for slot, end_of in zip(slots, ends, strict=True):
                    length = slot[end_of.searchsorted(start, side="right")][0]
                    put(length, end - start, sequences + start, 1, offset)
                    offset += length
                offer(capacity - offset, sequences + start, end - start)
            sequences += number

    for length in np.flatnonzero(left)[::-1].tolist():
        while rest := int(left[length]):
            at = bisect_left(spaces, length)
            if at == len(spaces):
                new = -(-rest // (capacity // length))
                offer(capacity, sequences, new)
                sequences += new
            space = spaces[at]
            first, number = free[space].pop()
            if not free[space]:
                spaces.pop(at)
            together = min(space // length, rest)
            some = min(number, rest // together)
            put(length, some * together, first, together, capacity - space)
            offer(space - together * length, first, some)
            offer(space, first + some, number - some)
    return np.array(rows, np.int64).reshape(-1, 5)


def take(group: list[tuple[int, int]], number: int) -> list[tuple[int, int]]:
    """Remove the first ``number`` pieces of a group."""
    taken = []
    while number:
        length, there = group.pop(0)
        some = min(number, there)
        taken.append((length, some))
        if there > some:
            group.insert(0, (length, there - some))
        number -= some
    return taken


def token_pieces(
    docs: DataFrame, capacity: int, tokenizer_path: str, end_id: int, id_col: str, text_col: str, with_ids: bool
) -> DataFrame:
    """Documents as token ids with ``end_id`` behind them, cut where they exceed the capacity.

    ``nth`` numbers the pieces of each length within a task, ``part``.
    """
    kind = docs.select(F.col(id_col).alias("doc_id")).schema[0].dataType.simpleString()
    columns = ["piece", "start", "length", "ids_crc32", "nth", "part"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_path)
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows, of, kept = [], [], []
            for at, text in enumerate(batch["text"]):
                ids = np.array([*tokenizer.ids(text.as_py() or ""), end_id], "<u4")
                bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(pairwise(bounds)):
                    rows.append((piece, start, end - start, zlib.crc32(ids[start:end]), seen[end - start], part))
                    seen[end - start] += 1
                    of.append(at)
                    if with_ids:
                        kept.append(ids[start:end].astype(np.int32))
            found = dict(zip(columns, np.array(rows, np.int64).reshape(-1, len(columns)).T, strict=True))
            found = {"doc_id": batch["doc_id"].take(pa.array(of, pa.int32()))} | found
            yield pa.record_batch(found | ({"ids": pa.array(kept, pa.list_(pa.int32()))} if with_ids else {}))

    types = [f"doc_id {kind}", *(f"{name} long" for name in columns), *(["ids array<int>"] if with_ids else [])]
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(cut, ", ".join(types))


def place(length: Column, number: Column, plan: np.ndarray) -> Column:
    """The sequence of a piece and its offset there, by its length and its number among pieces of this length."""
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    keys = (plan[:, 0] << NUMBER_BITS) + plan[:, 1]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def placed(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        size, number = lengths.to_numpy(), numbers.to_numpy()
        _, first, sequence, together, offset = plan[np.searchsorted(keys, (size << NUMBER_BITS) + number, side="right") - 1].T
        after, before = np.divmod(number - first, together)
        return pa.StructArray.from_arrays([pa.array(sequence + after), pa.array(offset + before * size)], ["sequence_id", "offset"])

    return placed(length, number)


def pack_documents(
    docs: DataFrame,
    capacity: int,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Pack the token ids of all documents into few sequences of at most ``capacity`` tokens.

    Documents end with ``end_id``, so a null or empty text takes one token.
    Only those longer than a sequence are cut, into full ones behind a first
    piece that may be shorter. Returns a row per piece: doc_id, piece (from 0),
    start (tokens of the document before it), length, ids_crc32 (of its ids as
    little-endian 32-bit integers), sequence_id and offset, and its ids on
    request. Repeated rows and null ids are packed like all others; an empty
    table gives no rows.

    The driver holds the number of pieces per length, so its memory is bounded
    by the capacity. Texts are never shuffled, nor are ids unless asked for.
    """
    pieces = materialize(token_pieces(docs, capacity, tokenizer_path, end_id, id_col, text_col, with_ids))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tallies = pieces.groupBy("length", "part").count()
    before = tallies.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, number in tallies.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = number
    placed = pieces.join(before, ["length", "part"]).withColumn(
        "place", place(F.col("length"), F.col("nth") + F.col("before"), plan_sequences(counts))
    )
    columns = ["doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32", "place.sequence_id", "place.offset"]
    return placed.select(*columns, *(["ids"] if with_ids else []))


def sequences(packed: DataFrame) -> DataFrame:
    """The filled sequences, sequence_id and ids, from pieces that were packed with their ids."""
    inside = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # never more than the capacity
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(inside, lambda piece: piece["ids"])).alias("ids"))
