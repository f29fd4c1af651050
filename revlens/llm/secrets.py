"""Secrets in text: known key formats, and random strings that cost too many tokens.

A vocabulary of byte pairs learned from natural text spells a random string
with short tokens. Long unbroken strings with few characters per token are
therefore likely keys or passwords, once digests and identifiers of known
formats are set aside.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from revlens.llm.arrays import characters_before, raw_texts

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_WORDS = (b"passw", b"secret", b"token", b"api")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
MIN_VALUE, MIN_ACCESS, MIN_HEX = 6, 20, 24

#: Characters of a string that may be a key, and the shortest that is tested.
IN_KEY = np.array([bool(re.fullmatch(rb"[A-Za-z0-9+/_=-]", bytes([c]))) for c in range(256)])
MIN_RUN = 20
#: A string with fewer characters per token than this counts as random.
MAX_RATIO = 2.0
#: Parts between separators; one this long with so many characters per token is an ordinary word.
PART = re.compile(rb"[A-Za-z0-9]+")
MIN_WORD, WORD_RATIO = 4, 3.0
#: Not secret: digests in hexadecimal (MD5 to SHA-512), UUIDs, and plain numbers.
KNOWN = re.compile(
    rb"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    rb"|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|[0-9+/_=-]+)"
)
#: How tiktoken splits text before it merges bytes, for the vocabulary files read here.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> tiktoken.Encoding:
    """The tokenizer of a .tiktoken rank file, loaded once per process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def long_runs(text: bytes) -> list[tuple[int, int]]:
    """Spans of unbroken key characters, at least ``MIN_RUN`` long."""
    stops = np.flatnonzero(~IN_KEY[np.frombuffer(text, np.uint8)])
    edges = np.concatenate([[-1], stops, [len(text)]])
    at = np.flatnonzero(np.diff(edges) > MIN_RUN)
    return list(zip((edges[at] + 1).tolist(), edges[at + 1].tolist(), strict=True))


def random_parts(run: bytes, tokens: tiktoken.Encoding) -> list[tuple[int, int]]:
    """Spans of the random strings in an unbroken run of key characters.

    Names and folders beside a key would hide it in the average of the run, so
    ordinary words and the sign after a name end a string. A string that holds
    less clear words is tested by its parts, and a run without any random
    string as a whole.
    """

    def cost(start: int, end: int) -> int:
        return len(tokens.encode_ordinary(run[start:end].decode()))

    def is_random(start: int, end: int) -> bool:
        long = end - start >= MIN_RUN and not KNOWN.fullmatch(run, start, end)
        return long and end - start < MAX_RATIO * cost(start, end)

    strings: list[list[tuple[int, int]]] = [[]]
    for part in PART.finditer(run):
        start, end = part.span()
        if run[start - 1 : start] == b"=":
            strings.append([])
        if end - start >= max(MIN_WORD, WORD_RATIO * cost(start, end)):
            strings.append([])
        else:
            strings[-1].append((start, end))
    found = []
    for parts in filter(None, strings):
        start, end = parts[0][0], parts[-1][1]
        found += [(start, end)] if is_random(start, end) else [part for part in parts if is_random(*part)]
    return found or [(0, len(run))] * is_random(0, len(run))


def find_secrets(text: bytes, tokens: tiktoken.Encoding) -> list[dict]:
    """All spans of one text in characters, by start and then kind.

    Spans of the known formats may overlap each other; a random string is
    reported only where none of them lies.
    """
    found: list[tuple[int, int, int]] = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_VALUE]
    if b"AKIA" in text:
        found += [(*m.span(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    runs = long_runs(text)
    for start, end in runs:
        found += [(*m.span(), 2) for m in HEX.finditer(text, start, end) if len(m[0]) >= MIN_HEX]
    known = sorted(found)
    starts = [start for start, _, _ in known]
    reach = list(accumulate((end for _, end, _ in known), max, initial=0))  # furthest end of the first n known spans
    for start, end in runs:
        for first, last in random_parts(text[start:end], tokens):
            if reach[bisect_left(starts, start + last)] <= start + first:
                found.append((start + first, start + last, 3))
    character = characters_before(text) if found else []
    ordered = sorted(found, key=lambda span: (span[0], span[2]))
    return [{"kind": KINDS[kind], "start": int(character[a]), "end": int(character[b])} for a, b, kind in ordered]


def secret_spans(text: Column, vocabulary_path: str | None = None) -> Column:
    """Spans (kind, start, end) of the secrets in a text column, in characters.

    Kinds: ``assign`` (a named password, token or key with its value),
    ``access`` (AKIA key ids), ``hex`` (24 or more hexadecimal digits) and
    ``random`` (found by its cost in tokens). A null or empty text has none.
    ``vocabulary_path`` names a .tiktoken rank file that every executor can
    open; by default byte_bpe_50k.tiktoken in the folder ``TOKENIZER_DIR``.
    """

    @F.arrow_udf(from_arrow_type(SPANS))
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = vocabulary(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        for batch in batches:
            found = [find_secrets(text, tokens) for text in raw_texts(batch)]
            yield pa.array(found, SPANS)

    return spans.asNondeterministic()(text.cast("binary"))  # evaluated once, however often it is used


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def without_spans(text: str, spans: list[dict], mark: str) -> str:
    """A text with spans, ordered by start, replaced by a mark."""
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at : span["start"]], mark]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by a mark; overlapping spans become one mark."""

    @F.arrow_udf("string")
    def replace(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            rows = zip(texts, found, strict=True)
            yield pa.array([t.as_py() and without_spans(t.as_py(), s.as_py(), mark) for t, s in rows], pa.string())

    some = F.size(spans) > 0
    return F.when(some, replace(F.when(some, text), spans)).otherwise(text)
