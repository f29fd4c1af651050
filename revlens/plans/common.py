"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators.prepare import training_ratings
from revlens.session import materialize, new_work_path
from revlens.sources.readers import read_holdout, read_ratings


def output_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_work_path(spark, name)


def load_training(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(training ratings, holdout rows) as every neighbourhood job uses them.

    The training split is materialised once because the weight, neighbour
    and mean computations all read it.
    """
    holdout = read_holdout(spark, data_dir)
    train = materialize(training_ratings(read_ratings(spark, data_dir), holdout))
    return train, holdout


def publish(df: DataFrame) -> DataFrame:
    """Compute a result once so that writing it and returning it share work."""
    return materialize(df)
