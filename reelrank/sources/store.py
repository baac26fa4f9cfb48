"""Table storage with atomic, idempotent writes.

Data is written to a hidden staging directory and then renamed, so any visible directory is complete.
Nothing is overwritten or deleted. Requires a file system with atomic directory renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.joins import lookup_join
from reelrank.operators.ranking import top_k
from reelrank.sources.filesystem import SharedPath
from reelrank.sources.scratch import scratch_scope
from reelrank.sources.tables import create_empty_table

# Compact once a minimum number of pending batches reach the snapshot's size, or there are too many to list.
MIN_BATCHES_TO_COMPACT = 8
MAX_PENDING_BATCHES = 64


def write_atomically(target: SharedPath, write: Callable[[SharedPath], None]) -> bool:
    """Call ``write`` on a staging directory and rename it to ``target``. Skip and return False if ``target`` exists.

    Scratch tables created by ``write`` are deleted when it finishes.
    """
    if target.exists():
        return False
    staging_dir = target.parent / f".draft-{uuid.uuid4().hex}"
    with scratch_scope(target.spark):
        write(staging_dir)
    staging_dir.rename(target)
    return True


def load_or_build_table(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the table at ``path``, building and writing it first if it doesn't exist."""
    reader = spark.read

    def write(staging_dir: SharedPath) -> None:
        df = build()
        df.write.partitionBy(*partition_by).parquet(str(staging_dir))
        reader.schema(df.schema)

    write_atomically(SharedPath(spark, path), write)
    return reader.parquet(path)


class BatchTable:
    """An append-only table that writes each batch at most once, to a ``batch=<name>`` directory."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = SharedPath(spark, path)
        self.schema = schema

    def batches(self) -> list[str]:
        return [name.removeprefix("batch=") for name in self.folder.names("batch=")]

    def __contains__(self, batch_id: object) -> bool:
        return (self.folder / f"batch={batch_id}").exists()

    def append(self, batch_id: object, rows: DataFrame) -> bool:
        """Append a batch. Return False if it was already committed."""
        return write_atomically(
            self.folder / f"batch={batch_id}",
            lambda staging_dir: rows.write.parquet(str(staging_dir)),
        )

    def read(self, batch_ids: Sequence[object] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = [
            f"{self.folder}/batch={batch_id}"
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return create_empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


def keep_latest_version(
    key: str, version_column: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a ``combine`` function that keeps the row with the highest ``version_column`` for each key."""
    return lambda rows: top_k(rows, [rows[version_column].desc()], 1, [key]).drop(
        "rank"
    )


class MergedTable:
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    A merge writes only the batch's rows. Reads apply pending batches to the latest snapshot, passing
    unaffected keys through unchanged. Periodic compaction writes that result as the next snapshot.

    ``combine`` reduces rows with this table's schema to the current rows for each ``key``. Its result must
    not depend on how the rows are grouped into calls. If it is omitted, batches are simply appended.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.combine = combine
        self.changes = BatchTable(spark, f"{path}/changes", schema)
        self._snapshots = SharedPath(spark, f"{path}/snapshots")

    def start_from(self, rows: DataFrame) -> DataFrame:
        """Write the initial snapshot and read it back. ``rows`` must already be combined."""
        return self._read_snapshot(self._write_snapshot(rows, []))

    def merge(self, batch_id: object, rows: DataFrame) -> bool:
        """Upsert a batch, compacting if needed. Return False if it was already committed."""
        is_new = self.changes.append(batch_id, rows)
        snapshot, pending = self._state(self.changes.batches())
        if len(pending) >= MIN_BATCHES_TO_COMPACT:
            pending_bytes = sum(
                (self.changes.folder / f"batch={name}").size() for name in pending
            )
            if (
                len(pending) >= MAX_PENDING_BATCHES
                or snapshot is None
                or pending_bytes >= snapshot.size()
            ):
                self.compact()
        return is_new

    def compact(self) -> None:
        """Compact all committed batches into a new snapshot."""
        batch_ids = self.changes.batches()
        self._write_snapshot(self._read(batch_ids), batch_ids)

    def read(self, filter_keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``filter_keys`` on its key columns."""
        return self._read(self.changes.batches(), filter_keys)

    def _read(
        self, batch_ids: list[str], filter_keys: DataFrame | None = None
    ) -> DataFrame:
        def apply_key_filter(rows: DataFrame) -> DataFrame:
            return (
                rows
                if filter_keys is None
                else lookup_join(rows, filter_keys, filter_keys.columns, "left_semi")
            )

        snapshot, pending = self._state(batch_ids)
        changes = apply_key_filter(self.changes.read(pending))
        if snapshot is None:
            return self.combine(changes) if self.combine else changes
        base = apply_key_filter(self._read_snapshot(snapshot))
        if not pending or not self.combine:
            return base.unionByName(changes)
        affected_rows = lookup_join(base, changes, self.key, "left_semi").unionByName(
            changes
        )
        return lookup_join(base, changes, self.key, "left_anti").unionByName(
            self.combine(affected_rows)
        )

    def _state(self, batch_ids: list[str]) -> tuple[SharedPath | None, list[str]]:
        """Return the latest snapshot, if any, and the IDs of the batches not yet compacted into it."""
        versions = self._snapshots.names("version=")
        if not versions:
            return None, batch_ids
        snapshot = self._snapshots / versions[-1]
        compacted_ids = set((snapshot / "_batches.json").read_json())
        return snapshot, [
            batch_id for batch_id in batch_ids if batch_id not in compacted_ids
        ]

    def _write_snapshot(self, rows: DataFrame, batch_ids: list[str]) -> SharedPath:
        def write(staging_dir: SharedPath) -> None:
            rows.write.parquet(str(staging_dir))
            (staging_dir / "_batches.json").write_json(batch_ids)

        snapshot = self._snapshots / f"version={len(batch_ids):09d}"
        write_atomically(snapshot, write)
        return snapshot

    def _read_snapshot(self, snapshot: SharedPath) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(str(snapshot))
