"""Short codes for vectors: each part of a vector is replaced by the number of a codebook entry.

Components are fixed-point integers and distances are exact, so a result
doesn't depend on how rows are spread over tasks or on the order of sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.arrays import equal_vectors, matrix, sum_of_batches

#: Bits of the low limb of an integer; the high limb holds the rest.
LIMB = 15


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` for integers below 2^30 in size, exact in 64 bits.

    Matrix products are fast only for floating-point numbers, which are exact
    up to 2^53. Each integer is split into two limbs, so that the products of
    limbs stay below that for up to 2^22 columns.
    """
    low = (1 << LIMB) - 1
    a_high, a_low, b_high, b_low = (x.astype(np.float64) for x in (a >> LIMB, a & low, (b >> LIMB).T, (b & low).T))
    high, middle, rest = a_high @ b_high, a_high @ b_low + a_low @ b_high, a_low @ b_low
    return (high.astype(np.int64) << 2 * LIMB) + (middle.astype(np.int64) << LIMB) + rest.astype(np.int64)


@dataclass
class Codebooks:
    """Entries by part of the vector, number and position, and the scale of their integers."""

    entries: np.ndarray
    scale: int

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors as integers, by part, row and position."""
        return parts_of(vectors, self.scale, len(self.entries))

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By part and row: the nearest entry, the first of equally near ones, and its squared distance."""
        numbers, distances = [], []
        for part, entries in zip(parts, self.entries, strict=True):
            distance = (entries**2).sum(axis=1) - 2 * exact_products(part, entries)
            best = distance.argmin(axis=1)
            numbers.append(best)
            distances.append(distance[np.arange(len(part)), best] + (part**2).sum(axis=1))
        return np.array(numbers), np.array(distances)

    def encode(self, vector: Column) -> Column:
        """The code of a vector, one entry number per part, and its squared distance to what the code stands for."""
        kind = pa.struct([("code", pa.list_(pa.int32())), ("error", pa.int64())])

        @F.arrow_udf("struct<code: array<int>, error: long>")
        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                if not len(batch):
                    yield pa.array([], kind)
                    continue
                numbers, distances = self.nearest(self.parts(matrix(batch)))
                ends = np.arange(len(batch) + 1, dtype=np.int32) * len(numbers)
                codes = pa.ListArray.from_arrays(ends, pa.array(numbers.T.ravel().astype(np.int32)))
                yield pa.StructArray.from_arrays([codes, pa.array(distances.sum(axis=0))], fields=list(kind))

        return encoded(vector)

    def decode(self, code: Column) -> Column:
        """The vector that a code stands for."""
        entries = F.lit((self.entries / self.scale).tolist())
        return F.flatten(F.transform(code, lambda number, part: entries[part][number]))


def parts_of(vectors: np.ndarray, scale: int, parts: int) -> np.ndarray:
    whole = np.floor(vectors.astype(np.float64) * scale)
    if np.abs(whole).max(initial=0) * np.sqrt(vectors.shape[1]) >= 1 << 30:
        raise ValueError("components are too large for exact 64-bit distances")
    return whole.astype(np.int64).reshape(len(vectors), parts, vectors.shape[1] // parts).transpose(1, 0, 2)


def fit_codebooks(
    vectors: DataFrame, parts: int, size: int, rounds: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> tuple[DataFrame, Codebooks]:
    """Learn a codebook of ``size`` entries for each of ``parts`` equal parts of the vectors.

    Components become integers, floor(scale * x). Entries start as the parts
    of the rows with the smallest ids (null ids last; of repeated ids, the
    smaller vector first) and move to the rounded-down mean of their parts in
    every round; those that no part is nearest to stay. With fewer rows than
    ``size`` there are as many entries as rows, without rows none.

    Returns the rows that have a code, with all their columns, and the
    codebooks. Vectors that are null, empty, hold null or non-finite components
    or have another length than most have none. Raises ValueError if the
    length isn't a multiple of ``parts`` or components are too large for
    exact distances. Only entries and their sums reach the driver.
    """
    kept, length = equal_vectors(vectors, F.col(vector_col))
    if length % parts:
        raise ValueError(f"vectors of {length} components don't divide into {parts} equal parts")
    first = kept.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    first = first.orderBy(F.col("id").asc_nulls_last(), "vector").limit(size).collect()
    start = np.array([row["vector"] for row in first]).reshape(len(first), length)
    books = Codebooks(parts_of(start, scale, parts), scale)
    for _ in range(rounds if first else 0):

        def sums(batch: np.ndarray, books: Codebooks = books) -> np.ndarray:
            """By part and entry: the number of its parts, and their sum."""
            found = books.parts(batch)
            total = np.zeros((*books.entries.shape[:2], 1 + found.shape[2]), np.int64)
            for part, number, own in zip(found, books.nearest(found)[0], total, strict=True):
                np.add.at(own, number, np.insert(part, 0, 1, axis=1))
            return total.ravel()

        total = sum_of_batches(kept, F.col(vector_col), sums).reshape(parts, len(first), -1)
        count = total[:, :, :1]
        means = total[:, :, 1:] // np.maximum(count, 1)
        books = Codebooks(np.where(count > 0, means, books.entries), scale)
    return kept, books
