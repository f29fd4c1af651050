"""A text-quality score: kernel ridge regression on document statistics, calibrated.

Random Fourier features approximate a Gaussian kernel over a dozen statistics
of a text. Ridge regression on them needs only sums over the labelled rows,
which partitions add up on their own. Isotonic regression then turns raw
scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.arrays import raw_texts
from revlens.session import materialize

FEATURES = 256
RIDGE = 1e-3
SEED = 11
BINS = 1000  # raw scores are calibrated by their mean label in this many steps


def statistics(text: bytes) -> list[float]:
    """Length, character classes, word and line repetition of a text."""
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = max(1, len(text))
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    punctuation = count[33:48].sum() + count[58:65].sum() + count[91:97].sum() + count[123:127].sum()
    sentence = count[[39, 44, 46]].sum()  # apostrophe, comma, full stop
    return [
        np.log1p(len(words)),
        count[65:91].sum() / size,
        count[97:123].sum() / size,
        count[128:].sum() / size,
        count[48:58].sum() / size,
        sentence / n,
        (punctuation - sentence) / n,
        count[124] / n,  # vertical bars, as in tables
        (count[:32].sum() - count[10]) / size,
        len(text) / n / 10,
        len(set(words)) / n * np.log1p(n) / 5,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        sum(word.isupper() for word in words) / n,
        len(set(lines)) / len(lines),
        np.log1p(n / len(lines)),
    ]


def text_statistics(text: Column) -> Column:
    """The statistics of a text column as an array; null counts as empty."""

    @F.arrow_udf("array<double>")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([statistics(text) for text in raw_texts(batch)], pa.list_(pa.float64()))

    return compute(text.cast("binary"))


@dataclass
class QualityModel:
    """Parameters of a fitted score; a few thousand numbers, whatever the data size."""

    center: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_steps: np.ndarray
    probabilities: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos((stats - self.center) / self.scale @ self.frequencies + self.phases)
        return np.hstack([waves * np.sqrt(2 / FEATURES), np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, 0, 1)

    def probability(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated score; a hundredth of the raw one keeps the order within a step."""
        raw = self.raw(stats)
        return 0.99 * np.interp(raw, self.raw_steps, self.probabilities) + 0.01 * raw

    def score(self, text: Column) -> Column:
        """The probability of good quality for a text column, between 0 and 1."""

        @F.arrow_udf("double")
        def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                stats = np.array([statistics(text) for text in raw_texts(batch)])
                yield pa.array(self.probability(stats) if len(stats) else [], pa.float64())

        return compute.asNondeterministic()(text.cast("binary"))  # evaluated once per row


def partition_sums(rows: DataFrame, sums: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up ``sums(statistics, labels)`` over all partitions, pairwise on the executors."""

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            sums(np.stack(batch["stats"].to_numpy(zero_copy_only=False)), batch["label"].to_numpy())
            for batch in batches
            if batch.num_rows
        )
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"total": [total.ravel().tolist()]})

    parts = rows.mapInArrow(partition, "total array<double>").rdd.map(lambda row: np.array(row[0]))
    return parts.treeReduce(np.add)


def fit_quality(labelled: DataFrame, stats_col: str = "stats", label_col: str = "label") -> QualityModel:
    """Fit the score on rows with text statistics and a label of 0 or 1; other labels are left out.

    All labelled rows count. Without any, every text scores one half. The
    driver sees only sums of fixed size.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(stats_col).alias("stats"), F.col(label_col).cast("double").alias("label")
    )
    rows = materialize(rows)
    if rows.isEmpty():
        size, half = len(statistics(b"")), np.full(2, 0.5)
        undecided = np.append(np.zeros(FEATURES), 0.5)
        waves = np.zeros((size, FEATURES)), np.zeros(FEATURES)
        return QualityModel(np.zeros(size), np.ones(size), *waves, undecided, np.array([0.0, 1.0]), half)
    moments = partition_sums(rows, lambda x, _: np.stack([np.full(x.shape[1], len(x)), x.sum(0), (x * x).sum(0)]))
    n, first, second = moments.reshape(3, -1)
    center = first / n
    scale = np.sqrt(np.maximum(second / n - center**2, 1e-9))
    random = np.random.default_rng(SEED)
    model = QualityModel(
        center,
        scale,
        random.normal(size=(len(center), FEATURES)) / np.sqrt(len(center)),
        random.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1),
        np.array([0.0, 1.0]),
        np.array([0.0, 1.0]),
    )

    def normal_equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return z.T @ np.column_stack([z, y])

    sums = partition_sums(rows, normal_equations).reshape(FEATURES + 1, FEATURES + 2)
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * np.eye(FEATURES + 1), sums[:, -1])
    model.raw_steps, model.probabilities = calibrate(rows, model)
    return model


def calibrate(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of the label on the raw score, over at most ``BINS`` weighted steps."""

    @F.arrow_udf("double")
    def raw(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            stats = np.array(batch.to_pylist())
            yield pa.array(model.raw(stats) if len(stats) else [], pa.float64())

    steps = (
        rows.withColumn("step", F.round(raw("stats") * BINS))
        .groupBy("step")
        .agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
        .withColumn("features", array_to_vector(F.array(F.col("step") / BINS)))
    )
    fitted = IsotonicRegression(weightCol="weight").fit(steps)
    return np.array(fitted.boundaries), np.array(fitted.predictions)
