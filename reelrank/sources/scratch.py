"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized result has truncated lineage, survives executor loss and gives the optimizer accurate size statistics.
Each application creates its own subdirectory, which is deleted when the application exits.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.filesystem import SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class _ScratchFolder(SharedPath):
    """A temporary directory with a unique random name. This library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: object, prefix: str = "reelrank"):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self.create_folder()
        self._system.deleteOnExit(self._path)


_lock = threading.Lock()
_application_folders: dict[tuple[str, str | None], _ScratchFolder] = {}
_scope: ContextVar[_ScratchFolder | None] = ContextVar("scratch_scope", default=None)
_table_folders: WeakKeyDictionary[DataFrame, _ScratchFolder] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the temp directory in local mode only."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
    )


def _get_application_folder(spark: SparkSession) -> _ScratchFolder:
    sc = spark.sparkContext
    key = (sc.applicationId, spark.conf.get(CHECKPOINT_DIR_KEY, None))
    with _lock:
        if key not in _application_folders:
            folder = _application_folders[key] = _ScratchFolder(
                spark, get_checkpoint_dir(spark)
            )
            folder.remove_at_exit()
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(str(folder))
        return _application_folders[key]


def _new_scratch_folder(spark: SparkSession, prefix: str) -> _ScratchFolder:
    return _ScratchFolder(spark, _scope.get() or _get_application_folder(spark), prefix)


def new_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path in the shared scratch space."""
    return str(_new_scratch_folder(spark, prefix))


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), compact: bool = False
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back. ``compact`` trades write speed for smaller files."""
    folder = _new_scratch_folder(df.sparkSession, "table")
    # Dictionary encoding slows the write by a third and makes the file size underestimate the in-memory size.
    options = (
        {"compression": "zstd"} if compact else {"parquet.enable.dictionary": False}
    )
    df.write.options(**options).partitionBy(*partition_by).parquet(str(folder))
    table = df.sparkSession.read.schema(df.schema).parquet(str(folder))
    _table_folders[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete scratch tables returned by :func:`materialize`. They must not be read afterwards."""
    for table in tables:
        _table_folders.pop(table).remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block on exit. Long-running jobs need this to free storage."""
    folder = _ScratchFolder(spark, _get_application_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()
