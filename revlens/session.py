"""Shared working folders of a session.

Jobs that cut lineage or publish intermediate tables write below the folder the
cluster names in ``spark.checkpoint.dir``, or below ``spark.sql.warehouse.dir``
where that is unset. Both are shared storage, so every executor and a
restarted driver can read what was written there.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, without a trailing slash."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", f"{warehouse}/revlens-checkpoints"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/revlens-work/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of every query in this block as soon as it ends.

    For results that are stored: nothing reads their shuffles again, and they
    would fill the disks until the driver collects its garbage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and cut its lineage.

    Used where a result feeds several later stages or where a long iterative
    lineage (Apriori levels) would otherwise be recomputed after an executor
    loss. The checkpoint is reliable (written to shared storage), so a lost
    executor does not force recomputation from the start.
    """
    checkpoint_root(df.sparkSession)
    with shuffles_dropped(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # the setting holds for new queries only
