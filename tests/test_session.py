"""Stored results keep no shuffle files."""

import tempfile
import time
from pathlib import Path

from revlens.session import materialize


def _shuffle_files() -> set[Path]:
    return set(Path(tempfile.gettempdir()).glob("blockmgr-*/*/shuffle_*.data"))


def test_shuffles_of_a_stored_table_are_deleted(spark):
    before = _shuffle_files()
    shuffled = spark.range(1000).repartition(4, "id")
    assert shuffled.count() == 1000 and _shuffle_files() - before  # kept for other queries
    kept = _shuffle_files()
    stored = materialize(shuffled)
    end = time.monotonic() + 20
    while _shuffle_files() - kept and time.monotonic() < end:
        time.sleep(0.1)
    assert not _shuffle_files() - kept
    assert stored.count() == 1000
