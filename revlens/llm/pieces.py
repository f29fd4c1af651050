"""SentencePiece encoding by suffix-array matching, and decoding.

The distinct words of a batch are joined into one text and indexed by a suffix
array. Every vocabulary piece is found in it by binary search; its range of
suffixes lists all its occurrences. These are edges of a graph over text
positions, and relaxing them in order of position gives the encoding.

The vocabularies read here are of the merging kind (BPE): an encoding is not
the path of best total score but the one that merging in order of rank ends
with. It is the only path on which no two neighbours would have been merged
across their border, so an edge is relaxed only after a piece it agrees with.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.llm.arrays import offsets, raw_texts
from revlens.llm.contamination import suffix_array
from revlens.llm.word_table import PORTION, WordTable, portions

SPACE = "▁"  # stands for a space inside pieces
#: Text that pieces never cross the borders of: spaces lead a word, a line feed stands alone.
WORD = re.compile(rb" *[^ \n]+|\n| +")
NEVER = np.iinfo(np.int32).max
INDEXED = 1 << 18  # characters indexed at once


class Pieces:
    """A SentencePiece BPE vocabulary, laid out for matching."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.text = {model.id_to_piece(i): i for i in normal}
        if any("\n" in piece or re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.text):
            raise ValueError("pieces of this vocabulary cross word borders")
        self.byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)

        order = sorted((p for p in self.text if len(p) > 1), key=lambda p: -model.get_score(self.text[p]))
        #: When a piece is merged; single characters are there from the start.
        self.merged = np.full(size + 1, -1, np.int64)
        for rank, piece in enumerate(order):
            self.merged[self.text[piece]] = rank
        self._find_merges(order, size + 1)
        self._sort_pieces()

    def _find_merges(self, order: list[str], base: int) -> None:
        """The pairs that merge, and the two halves that each piece is really merged from."""
        rank_of = {piece: rank for rank, piece in enumerate(order)}
        self.left = np.full(base, -1, np.int64)
        self.right = np.full(base, -1, np.int64)
        pairs = {}
        self.base = base
        for piece in order:
            for cut in range(1, len(piece)):
                a, b = self.text.get(piece[:cut]), self.text.get(piece[cut:])
                if a is not None and b is not None:
                    pairs[a * base + b] = rank_of[piece]
            symbols = list(piece)
            while len(symbols) > 1:
                rank, at = min((rank_of.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)))
                if rank == NEVER:
                    break
                halves = symbols[at : at + 2]
                symbols[at : at + 2] = ["".join(halves)]
            if len(symbols) == 1 and all(half in self.text for half in halves):
                self.left[self.text[piece]], self.right[self.text[piece]] = (self.text[half] for half in halves)
            else:
                del self.text[piece]  # merging never ends with this piece
        keys = np.array(sorted(pairs), np.int64)
        self.pair_keys, self.pair_ranks = keys, np.array([pairs[k] for k in keys.tolist()], np.int64)

    def _sort_pieces(self) -> None:
        self.ids = np.array(list(self.text.values()), np.int64)
        self.lengths = np.array([len(p) for p in self.text], np.int64)
        self.characters = np.zeros((len(self.ids), int(self.lengths.max())), np.int64)
        for row, piece in enumerate(self.text):
            self.characters[row, : len(piece)] = [ord(c) + 1 for c in piece]

    def agree(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of neighbours as they are.

        Undoes the merges on both sides of the border from the last to the
        first. At every stage the two symbols at the border must not have a
        merge of their own that comes before the next one on either side.
        """
        good = np.ones(len(first), bool)
        at = np.arange(len(first))
        a, b = first.copy(), second.copy()
        next_a = next_b = np.full(len(first), NEVER, np.int64)
        while len(at):
            keys = a * self.base + b
            slot = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            rank = np.where(self.pair_keys[slot] == keys, self.pair_ranks[slot], NEVER)
            crossed = (rank < next_a) & (rank <= next_b)
            good[at[crossed]] = False
            time_a, time_b = self.merged[a], self.merged[b]
            undo_a = time_a > time_b
            more = ~crossed & ((time_a >= 0) | (time_b >= 0))
            next_a, next_b = np.where(undo_a, time_a, next_a)[more], np.where(undo_a, next_b, time_b)[more]
            a, b = np.where(undo_a, self.right[a], a)[more], np.where(undo_a, b, self.left[b])[more]
            at = at[more]
        return good

    def find(self, text: np.ndarray, order: np.ndarray, after_equal: bool) -> np.ndarray:
        """Binary search of all pieces among the suffixes: where their ranges start or end."""
        low, high = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), len(order))
        width = np.arange(self.characters.shape[1])
        inside = width < self.lengths[:, None]
        padded = np.concatenate([text, np.zeros(len(width), np.int64)])
        while (open_ := low < high).any():
            middle = np.minimum((low + high) // 2, len(order) - 1)
            differs = np.where(inside, padded[order[middle][:, None] + width] - self.characters, 0)
            first = differs[np.arange(len(differs)), (differs != 0).argmax(axis=1)]
            before = (first < 0) | (after_equal & (first == 0))
            low = np.where(open_ & before, middle + 1, low)
            high = np.where(open_ & ~before, middle, high)
        return low

    def encode(self, words: list[bytes]) -> Iterator[list[int]]:
        """Ids of words, indexed together in portions of bounded length."""
        portion: list[str] = []
        size = 0
        for word in words:
            portion.append(word.decode("utf-8", "replace").replace(" ", SPACE))
            size += len(portion[-1]) + 1
            if size > INDEXED:
                yield from self._encode_portion(portion)
                portion, size = [], 0
        if portion:
            yield from self._encode_portion(portion)

    def _encode_portion(self, words: list[str]) -> Iterator[list[int]]:
        joined = "\0".join(["", *words]).encode("utf-32-le", "surrogatepass")
        text = np.frombuffer(joined, "<u4").astype(np.int64) + 1
        starts = offsets(len(word) + 1 for word in words)[:-1]
        text[starts] = 0
        order = suffix_array(text)
        low, high = self.find(text, order, False), self.find(text, order, True)
        count = high - low
        piece = np.repeat(np.arange(len(count)), count)
        start = order[np.arange(count.sum()) + np.repeat(low - offsets(count)[:-1], count)]

        # A character without a piece is an edge of its own, spelled in bytes later.
        spelled = len(self.merged) - 1
        covered = np.zeros(len(text), bool)
        covered[start[self.lengths[piece] == 1]] = True
        covered[starts] = True
        alone = np.flatnonzero(~covered)
        ids = np.concatenate([self.ids[piece], np.full(len(alone), spelled)])
        end = np.concatenate([start + self.lengths[piece], alone + 1])
        start = np.concatenate([start, alone])

        # Edges in order of the place where they end, counted from the start of their word.
        word_start = np.repeat(starts, np.diff(np.append(starts, len(text)))) + 1
        place = end - word_start[start]
        by_place = np.argsort(place, kind="stable")
        start, end, ids = start[by_place], end[by_place], ids[by_place]
        last = np.full(len(text) + 1, -1, np.int64)  # the piece that ends here, and where it starts
        origin = np.zeros(len(text) + 1, np.int64)
        first = start == word_start[start]
        for a, b in zip(*(lambda e: (e[:-1].tolist(), e[1:].tolist()))(offsets(np.bincount(place))), strict=True):
            s, i, begins = start[a:b], ids[a:b], first[a:b]
            reached = np.flatnonzero(begins | (last[s] >= 0))
            inner = reached[~begins[reached]]
            fits = begins.copy()
            fits[inner] = self.agree(last[s[inner]], i[inner])
            e = end[a:b][fits]
            last[e], origin[e] = i[fits], s[fits]

        for word, at in zip(words, starts.tolist(), strict=True):
            stop = at + 1 + len(word)
            found: list[int] = []
            while stop > at + 1:
                token = int(last[stop])
                begin = int(origin[stop])
                if token == spelled:
                    found += reversed(self.byte[list(word[begin - at - 1].encode())].tolist())
                else:
                    found.append(token)
                stop = begin
            yield found[::-1]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> tuple[Pieces, WordTable]:
    """The pieces of a model file and the process's table of encoded words."""
    pieces = Pieces(path)
    return pieces, WordTable(pieces.encode)


@lru_cache(maxsize=2)
def spellings(path: str) -> pa.Array:
    """The bytes that every id of a model file stands for; all that decoding needs."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def spelled(i: int) -> bytes:
        if model.is_control(i):
            return b""
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(SPACE, " ").encode()

    return pa.array([spelled(i) for i in range(model.vocab_size())], pa.binary())


def model_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(text: Column, model_path: str | None = None) -> Column:
    """The SentencePiece ids of a text column; null and empty texts give an empty array.

    ``model_path`` names a BPE model that every executor can open; by default
    piece_bpe_32k.model in the folder ``TOKENIZER_DIR``.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _, table = vocabulary(model_file(model_path))
        for batch in batches:
            found = []
            for texts in portions(raw_texts(batch)):
                # A leading space marks the first word of a text.
                ids, bounds = table.ids([WORD.findall(b" " + text) if text else [] for text in texts])
                found.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)))
            yield pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    return encode.asNondeterministic()(text.cast("binary"))


def decode_pieces(ids: Column, model_path: str | None = None) -> Column:
    """The text of an array of SentencePiece ids; null gives an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = spellings(model_file(model_path))
        for batch in batches:
            filled = pc.fill_null(batch, []) if batch.null_count else batch
            texts = []
            for at in range(0, len(filled), PORTION):
                rows = filled[at : at + PORTION]
                spelled = pieces.take(rows.flatten())
                texts.append(pc.binary_join(pa.ListArray.from_arrays(pc.subtract(rows.offsets, rows.offsets[0]), spelled), b""))
            joined = [text.removeprefix(b" ").decode("utf-8", "replace") for part in texts for text in part.to_pylist()]
            yield pa.array(joined, pa.string())

    return decode(ids)
