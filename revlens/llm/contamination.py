"""Benchmark text inside documents, found with an FM-index per batch of documents.

The phrases to find are all windows of 13 words of the benchmark items. Every
batch of documents is indexed once: a Burrows-Wheeler transform of its word
sequence in a wavelet matrix. All phrases are then searched backwards at the
same time, their occurrences located through sampled suffix positions, and
overlapping occurrences merged into removal spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from revlens.llm.arrays import characters_before, offsets, raw_texts

WINDOW = 13
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Lower-cases A-Z and turns every byte that is not part of a word into a space.
TO_WORDS = bytes(c if WORD.fullmatch(bytes([c])) else 32 for c in range(256)).lower()
SAMPLING = 8
RUNS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("word_runs", RUNS),
        ("spans", RUNS),
    ]
)


def words(text: bytes) -> list[bytes]:
    return text.translate(TO_WORDS).split()


@dataclass
class Phrases:
    """Distinct windows of some benchmark items, as rows of word numbers (from 1)."""

    vocabulary: dict[bytes, int]
    windows: np.ndarray  # one row per window, padded with 0 on the left
    lengths: np.ndarray
    owners: list[list[int]]  # items of every window
    items: list[str | None]

    @classmethod
    def of(cls, rows: list[tuple[str | None, bytes]]) -> Phrases:
        vocabulary: dict[bytes, int] = {}
        found: dict[tuple[int, ...], list[int]] = {}
        for item, (_, text) in enumerate(rows):
            ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words(text)]
            for at in range(max(1, len(ids) - WINDOW + 1) if ids else 0):
                found.setdefault(tuple(ids[at : at + WINDOW]), []).append(item)
        table = np.zeros((len(found), WINDOW), np.int64)
        for row, window in enumerate(found):
            table[row, WINDOW - len(window) :] = window
        lengths = np.array([len(window) for window in found], np.int64)
        return cls(vocabulary, table, lengths, list(found.values()), [name for name, _ in rows])


class WaveletMatrix:
    """A sequence of numbers that answers rank queries for many positions at once."""

    def __init__(self, sequence: np.ndarray, symbols: int) -> None:
        self.levels = []
        for shift in reversed(range(max(1, int(symbols - 1).bit_length()))):
            bits = (sequence >> shift & 1).astype(bool)
            packed = np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view(np.uint64)
            ones_before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((shift, packed, ones_before, len(bits) - int(bits.sum())))
            sequence = np.concatenate([sequence[~bits], sequence[bits]])
        self.first = self._descend(np.arange(symbols), np.zeros(symbols, np.int64))

    @staticmethod
    def _ones(packed: np.ndarray, ones_before: np.ndarray, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return ones_before[at >> 6] + np.bitwise_count(packed[at >> 6] & below)

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, packed, ones_before, zeros in self.levels:
            ones = self._ones(packed, ones_before, at)
            at = np.where(symbol >> shift & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        return self._descend(symbol, at) - self.first[symbol]

    def access(self, at: np.ndarray) -> np.ndarray:
        """The symbols at these positions."""
        symbol = np.zeros(len(at), np.int64)
        for shift, packed, ones_before, zeros in self.levels:
            bit = (packed[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)
            symbol |= bit << shift
            ones = self._ones(packed, ones_before, at)
            at = np.where(bit, zeros + ones, at - ones)
        return symbol


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Sorted suffixes by prefix doubling. Zeros separate runs and sort by position."""
    gaps = np.cumsum(text == 0)
    rank = np.where(text == 0, gaps, gaps[-1] + text)
    step = 1
    while True:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:]
        key = rank * (int(rank.max()) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.empty_like(rank)
        new[order] = np.cumsum(np.concatenate([[1], np.diff(key[order]) != 0]))
        if new.max() == len(text) or step * 2 >= len(text):
            return order
        rank, step = new, step * 2


class FMIndex:
    """Search in a sequence of numbers whose runs are each preceded by a 0."""

    def __init__(self, text: np.ndarray, symbols: int) -> None:
        order = suffix_array(text)
        self.transform = WaveletMatrix(text[order - 1], symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        # Every eighth position is sampled, and the first of every run, so that no walk leaves its run.
        sampled = (order % SAMPLING == 0) | (text[order - 1] == 0) | (text[order] == 0)
        self.position = np.where(sampled, order, -1)

    def search(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges that start with each phrase, by backward search."""
        low = np.zeros(len(phrases.windows), np.int64)
        high = np.full(len(phrases.windows), self.smaller[-1])
        for column in reversed(range(WINDOW)):
            live = np.flatnonzero((phrases.windows[:, column] > 0) & (low < high))
            symbol = phrases.windows[live, column]
            low[live] = self.smaller[symbol] + self.transform.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.transform.rank(symbol, high[live])
        return low, high

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back until a sampled one is met."""
        found, steps = self.position[row], np.zeros(len(row), np.int64)
        while (open_ := np.flatnonzero(found < 0)).size:
            symbol = self.transform.access(row[open_])
            row[open_] = self.smaller[symbol] + self.transform.rank(symbol, row[open_])
            steps[open_] += 1
            found[open_] = self.position[row[open_]]
        return found + steps


def occurrences(text: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(position, window) of every phrase in a sequence of word numbers; 0 is any other word.

    A phrase can lie only in a run of benchmark words as long as the shortest
    phrase, so only those runs are indexed.
    """
    stops = np.concatenate([[-1], np.flatnonzero(text == 0), [len(text)]])
    long = np.diff(stops) - 1 >= phrases.lengths.min(initial=WINDOW)
    starts, ends = stops[:-1][long], stops[1:][long]  # from the stop before a run to its end
    if not len(starts) or not len(phrases.windows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    bounds = offsets(ends - starts)
    origin = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)
    runs = text[origin]
    runs[bounds[:-1]] = 0
    index = FMIndex(runs, len(phrases.vocabulary) + 1)
    low, high = index.search(phrases)
    counts = np.maximum(high - low, 0)
    window = np.repeat(np.arange(len(counts)), counts)
    row = np.arange(counts.sum()) + np.repeat(low - offsets(counts)[:-1], counts)
    return origin[index.locate(row)], window


def character_spans(text: bytes, runs: list[dict[str, int]]) -> list[dict[str, int]]:
    """Character spans of runs of words."""
    if not runs:
        return []
    places, character = [m.span() for m in WORD.finditer(text)], characters_before(text)
    edges = [(places[run["start"]][0], places[run["end"] - 1][1]) for run in runs]
    return [{"start": int(character[a]), "end": int(character[b])} for a, b in edges]


def search_batch(texts: list[bytes], phrases: Phrases, earlier: list[dict | None]) -> list[dict]:
    """What ``FOUND`` describes for every text, joined with what earlier phrases have found."""
    known = phrases.vocabulary.get
    numbers = [np.array([known(w, 0) for w in words(text)] + [0], np.int64) for text in texts]
    bounds = offsets(map(len, numbers))
    position, window = occurrences(np.concatenate(numbers), phrases)
    change = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(change, position, 1)
    np.add.at(change, position + phrases.lengths[window], -1)

    items: list[set[str]] = [set(old["items"]) if old else set() for old in earlier]
    document = np.searchsorted(bounds, position, side="right") - 1
    for doc, which in np.unique(np.stack([document, window], axis=1), axis=0).tolist():
        items[doc].update(name for item in phrases.owners[which] if (name := phrases.items[item]) is not None)
    for start, old in zip(bounds.tolist(), earlier, strict=False):
        for run in old["word_runs"] if old else []:
            change[start + run["start"]] += 1
            change[start + run["end"]] -= 1

    hit = np.cumsum(change) > 0
    edges = np.flatnonzero(np.diff(hit, prepend=False)).reshape(-1, 2)
    runs: list[list[dict[str, int]]] = [[] for _ in texts]
    for doc, (start, end) in zip(np.searchsorted(bounds, edges[:, 0], side="right") - 1, edges, strict=True):
        runs[doc].append({"start": int(start - bounds[doc]), "end": int(end - bounds[doc])})
    return [
        {
            "n_words": len(ids) - 1,
            "n_hit": sum(run["end"] - run["start"] for run in own),
            "items": sorted(names),
            "word_runs": own,
            "spans": character_spans(text, own),
        }
        for text, ids, names, own in zip(texts, numbers, items, runs, strict=True)
    ]


def phrase_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[Phrases]:
    """The benchmark's phrases in blocks of about ``block_bytes`` of text."""
    block: list[tuple[str | None, bytes]] = []
    size = 0
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary"))
    for item, text in rows.toLocalIterator():
        block.append((item, bytes(text or b"")))
        size += len(block[-1][1])
        if size >= block_bytes:
            yield Phrases.of(block)
            block, size = [], 0
    yield Phrases.of(block)


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    output: str = "contamination",
    text_col: str = "text",
    benchmark_id: str = "item_id",
    benchmark_text: str = "text",
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Append a struct column: n_words, n_hit, items and the merged spans of benchmark text.

    ``n_hit`` counts the words inside any occurrence of a window of 13
    benchmark words (an item with fewer words is one window), ``items`` holds
    the ids of the items found, as text and sorted, and ``spans`` the character
    spans to remove. Words are compared without the case of A-Z.

    The benchmark is broadcast in blocks of ``block_bytes`` of text, one search
    per block over all documents, so its size is not limited. Null and empty
    texts have no words; items without an id count but are not listed; with an
    empty benchmark nothing is hit. Other columns pass through unchanged.
    """
    text = F.col(text_col).cast("binary")
    found = F.lit(None).cast(from_arrow_type(FOUND))
    for phrases in phrase_blocks(benchmark, benchmark_id, benchmark_text, block_bytes):
        found = search_for(docs.sparkSession.sparkContext.broadcast(phrases))(text, found)
    return docs.withColumn(output, found)


def search_for(phrases: Broadcast):
    """A column function of (text, what earlier phrases have found)."""

    @F.arrow_udf(from_arrow_type(FOUND))
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in batches:
            found = search_batch(raw_texts(texts), phrases.value, earlier.to_pylist())
            yield pa.array(found, FOUND)

    return search.asNondeterministic()  # keeps the optimizer from running the search twice
