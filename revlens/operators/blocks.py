"""Sums over shared groups for pairs of entities, finished inside the tasks that build them.

Users who rated the same items, or items rated by the same users, form many
more pairs than there are ratings, and most pairs are of no use. So pairs are
never shuffled. Entities are dealt into blocks, every two blocks meet in one
task, and the task hands on only what its caller keeps. What is shuffled are
the ratings, once per block, and the blocks grow in number only when a block
would hold more than ``BLOCK_ROWS`` rows.

Popular groups. Most pairs share only one popular group. Two entities that share
two groups also meet in a group that isn't the most popular one of both. So
where at least two shared groups are asked for, rows aren't paired in the group
that is the most popular one of both; it is added to the pairs found elsewhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a block, and the fewest blocks, which keep all tasks busy.
BLOCK_ROWS, FEWEST_BLOCKS = 4_000_000, 6
#: Rows compressed together before they are shuffled.
PACKED_ROWS = 1 << 20
#: Row pairs built at once.
PAIRS_AT_ONCE = 1 << 20


@dataclass
class Block:
    """Rows of some entities, ordered by entity; entities and groups are numbered."""

    ids: np.ndarray
    start: np.ndarray  # first row of every entity, and the number of rows
    entity: np.ndarray
    group: np.ndarray
    value: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.start)


@dataclass
class Pairs:
    """Pairs of a left and a right entity, ordered by both, with their sums over shared groups."""

    a: np.ndarray
    b: np.ndarray
    n: np.ndarray
    sums: tuple[np.ndarray, ...]  # of a's values, b's, their squares and their products

    def where(self, wanted: np.ndarray) -> Pairs:
        return Pairs(self.a[wanted], self.b[wanted], self.n[wanted], tuple(column[wanted] for column in self.sums))


def in_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys (not negative) and the places they come from; one sort of plain numbers is the fastest way."""
    bits = len(keys).bit_length()
    both = np.sort(keys.astype(np.int64) << bits | np.arange(len(keys)))
    return both >> bits, both & ((1 << bits) - 1)


def runs(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers from ``start`` on, ``length`` of them, for every element."""
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


def numbered(columns: list[pa.ChunkedArray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct values of some columns, and each column as places in them."""
    chunks = [chunk for column in columns for chunk in column.chunks]
    coded = pa.chunked_array(chunks, columns[0].type).combine_chunks().dictionary_encode()
    ends = np.cumsum([len(column) for column in columns])[:-1]
    return coded.dictionary.to_numpy(zero_copy_only=False), np.split(coded.indices.to_numpy(), ends)


def block_of(ids: np.ndarray, entity: np.ndarray, group: np.ndarray, value: np.ndarray) -> Block:
    entity, order = in_order(entity)
    return Block(ids, np.searchsorted(entity, np.arange(len(ids) + 1)), entity, group[order], value[order])


def popular(block: Block, degree: np.ndarray) -> np.ndarray:
    """The row of every entity whose group has the highest degree."""
    if not len(block.ids):
        return np.zeros(0, np.int64)
    score = degree[block.group] * len(degree) + block.group
    best = np.maximum.reduceat(score, block.start[:-1])
    return np.flatnonzero(score == np.repeat(best, block.sizes))


def shared_groups(left: Block, right: Block, groups: int, min_common: int, valued: bool = True) -> Iterator[Pairs]:
    """Every left and right entity with at least ``min_common`` shared groups, some left entities at a time.

    Both blocks have one row per entity and group. Without ``valued`` there are no sums.
    """
    degree = np.bincount(right.group, minlength=groups)
    last_a, last_b = popular(left, degree), popular(right, degree)
    left_out = np.zeros(len(right.group), bool)
    length = degree[left.group]
    if min_common > 1:
        left_out[last_b] = True
        length[last_a] -= np.bincount(right.group[last_b], minlength=groups)[left.group[last_a]]
    # Within a group, the rows left out come last.
    _, by_group = in_order(right.group.astype(np.int64) * 2 + left_out)
    begin = np.cumsum(degree) - degree
    other, other_value = right.entity[by_group], right.value[by_group]

    done = np.concatenate([[0], np.cumsum(length)])[left.start]
    first = 0
    while first < len(left.ids):
        end = int(np.searchsorted(done, done[first] + PAIRS_AT_ONCE, "right")) - 1
        end = min(max(end, first + 1), first + (1 << 16), len(left.ids))
        rows = np.arange(left.start[first], left.start[end])
        mine = np.repeat(rows, length[rows])
        theirs = runs(begin[left.group[rows]], length[rows])
        key, order = in_order((left.entity[mine] - first) * len(right.ids) + other[theirs])
        start = np.flatnonzero(np.diff(key, prepend=-1))
        n = np.diff(start, append=len(key))
        a, b = first + key[start] // len(right.ids), key[start] % len(right.ids)
        first = end
        same = left.group[last_a[a]] == right.group[last_b[b]] if min_common > 1 else np.zeros(len(a), bool)
        keep = n + same >= min_common
        if not keep.any():
            continue
        order = order[np.repeat(keep, n)]
        a, b, n, same = a[keep], b[keep], n[keep], same[keep]
        sums = ()
        if valued:
            x, y = left.value[mine[order]], other_value[theirs[order]]
            x_last, y_last = left.value[last_a[a]] * same, right.value[last_b[b]] * same
            at = np.cumsum(n) - n
            terms = ((x, x_last), (y, y_last), (x * x, x_last**2), (y * y, y_last**2), (x * y, x_last * y_last))
            sums = tuple(np.add.reduceat(term, at) + more for term, more in terms)
        yield Pairs(a, b, n + same, sums)


def packer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one block as one compressed value, in the order of their groups, so that equal numbers lie side by side."""

    def packed(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting).sort_by([("block", "ascending"), ("g", "ascending"), ("e", "ascending")])
        blocks, start = np.unique(table["block"].to_numpy(), return_index=True)
        rows = table.select(["e", "g", "v"]).combine_chunks()
        parts = [in_bytes(rows.slice(first, end - first)) for first, end in pairwise([*start.tolist(), table.num_rows])]
        return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(parts, pa.binary())], ["block", "rows"])

    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= PACKED_ROWS:
            yield packed(waiting)
            waiting, size = [], 0
    if size:
        yield packed(waiting)


def in_bytes(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(rows)
    return sink.getvalue().to_pybytes()


def from_bytes(parts: pa.ChunkedArray) -> pa.Table:
    return pa.concat_tables(pa.ipc.open_stream(part.as_buffer()).read_all() for part in parts)


@dataclass
class Meeting:
    """Two blocks in one task, and the groups that left entities ask about."""

    left: Block
    right: Block
    groups: np.ndarray
    asking: np.ndarray  # left entities, ordered
    about: np.ndarray  # the groups they ask about
    directed: bool
    itself: bool  # both blocks are the same one

    def shared_groups(self, min_common: int, valued: bool = True) -> Iterator[Pairs]:
        """Pairs of different entities, each pair once; with ``focus``, from its entities to all others."""
        for pairs in shared_groups(self.left, self.right, len(self.groups), min_common, valued):
            a, b = self.left.ids[pairs.a], self.right.ids[pairs.b]
            wanted = a != b if self.directed else a < b if self.itself else None
            yield pairs if wanted is None else pairs.where(wanted)


def meeting(left: pa.Table, right: pa.Table, directed: bool, itself: bool) -> Meeting:
    e, g, v = ([side[name] for side in (left, right)] for name in ("e", "g", "v"))
    groups, (group_a, group_b) = numbered(g)
    question = v[0].is_null().to_numpy()
    told = pa.array(~question)
    # Entities that only ask have no rows, so they share nothing. They get the last numbers.
    known, (entity_a,) = numbered([e[0].filter(told)])
    every, (_, asking) = numbered([e[0].filter(told), e[0].filter(pa.array(question))])
    about = group_a[question][asking < len(known)]
    asking, order = in_order(asking[asking < len(known)])
    ids_b, (entity_b,) = numbered(e[1:])
    return Meeting(
        block_of(known, entity_a, group_a[~question], v[0].filter(told).to_numpy()),
        block_of(ids_b, entity_b, group_b, v[1].to_numpy()),
        groups,
        asking,
        about[order],
        directed,
        itself,
    )


def meet_in_blocks(rows: DataFrame, keep: Callable[[Meeting], Iterator[list[np.ndarray]]], columns: dict[str, str], focus: DataFrame | None = None) -> DataFrame:
    """Bring every two blocks of entities together and return the columns that ``keep`` makes of them.

    ``rows`` has g (group), e (entity) and v (a whole number), one row per
    entity and group. Without ``focus`` every two blocks meet once. With it,
    blocks of ``focus``, which has the same columns, meet all of ``rows``; its
    rows without a value ask about their group. ``columns`` gives the name and
    the type of what ``keep`` returns: bigint, double, or e and g for ids.
    """
    blocks = max(FEWEST_BLOCKS, -(-rows.count() // BLOCK_ROWS))
    directed = focus is not None

    def packed(table: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("e"), F.lit(blocks)).cast("int").alias("block")
        known = table.where("e is not null and g is not null")
        return known.select(block, "e", "g", F.col("v").cast("long").alias("v")).mapInArrow(packer, "block int, rows binary")

    start, last = F.lit(0), F.lit(blocks - 1)
    left = packed(focus if directed else rows).withColumn("other", F.explode(F.sequence(start if directed else F.col("block"), last)))
    right = packed(rows).withColumn("other", F.explode(F.sequence(start, last if directed else F.col("block"))))
    left = left.select((F.col("block") * blocks + F.col("other")).alias("cell"), "rows")
    right = right.select((F.col("other") * blocks + F.col("block")).alias("cell"), "rows")
    kinds = dict(rows.dtypes)
    schema = ", ".join(f"{name} {kinds.get(kind, kind)}" for name, kind in columns.items())

    ids = rows.select("e", "g").limit(0).toArrow().schema
    types = {"bigint": pa.int64(), "double": pa.float64()} | {field.name: field.type for field in ids}
    types = pa.schema([(name, types[kind]) for name, kind in columns.items()])

    def meet(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            itself = key[0].as_py() % (blocks + 1) == 0
            for values in keep(meeting(from_bytes(left["rows"]), from_bytes(right["rows"]), directed, itself)):
                arrays = [pa.array(column, field.type) for column, field in zip(values, types, strict=True)]
                found.append(pa.RecordBatch.from_arrays(arrays, schema=types))
        return pa.Table.from_batches(found, types)

    return left.groupBy("cell").cogroup(right.groupBy("cell")).applyInArrow(meet, schema)
