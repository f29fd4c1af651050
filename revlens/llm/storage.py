"""Files on shared storage, opened from inside tasks."""

from __future__ import annotations

import re

from pyarrow.fs import FileSystem, LocalFileSystem


def open_storage(uri: str) -> tuple[FileSystem, str]:
    """The file system of a folder that all executors share, and the path in it.

    Takes what Spark takes: hdfs, s3, gs or file URIs, or an absolute path.
    Files on a mounted file system are memory-mapped for reading.
    """
    files, path = FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
    return (LocalFileSystem(use_mmap=True) if isinstance(files, LocalFileSystem) else files), path
