"""Small numpy helpers for batches of texts and vectors inside tasks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def raw_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a batch of texts; a null text is an empty one."""
    return [text or b"" for text in column.to_pylist()]


def characters_before(text: bytes) -> Sequence[int]:
    """For every byte of a UTF-8 text, and for its end, the number of characters before it."""
    if text.isascii():
        return range(len(text) + 1)
    starts = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    return np.concatenate([[0], np.cumsum(starts)])


def offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Start of every item in the concatenation, and the total length at the end."""
    sizes = lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    return np.concatenate([[0], np.cumsum(sizes)])


def sum_per_item(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``; empty items give zero."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


class Numbering(defaultdict):
    """Numbers distinct keys from 0 in order of first use."""

    def __init__(self) -> None:
        super().__init__(count().__next__)

    def of(self, keys: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int64, len(keys))


def equal_vectors(rows: DataFrame, vector: Column) -> tuple[DataFrame, int]:
    """The rows whose vector can be computed with, and the length of these vectors.

    Left out are vectors that are null, empty, hold a null or non-finite
    component, or have another length than most (in a tie, than the longest).
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = rows.where(finite & (F.size(vector) > 0))
    lengths = kept.groupBy(F.size(vector).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = most["length"] if most else 0
    return kept.where(F.size(vector) == length), length


def matrix(column: pa.Array) -> np.ndarray:
    """A batch of equally long vectors as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def sum_of_batches(rows: DataFrame, vector: Column, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | int:
    """Add up ``part(vectors)``, an array of fixed size, over all batches of vectors.

    Tasks add up their own batches, executors those of tasks. Without rows the sum is 0.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix(batch["vector"])) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"kind": [total.dtype.str], "total": [total.tobytes()]})

    sums = rows.select(vector.alias("vector")).mapInArrow(partial, "kind string, total binary")
    return sums.rdd.map(lambda row: np.frombuffer(row["total"], row["kind"])).treeAggregate(0, np.add, np.add)
