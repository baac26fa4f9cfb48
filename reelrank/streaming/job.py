"""Shared streaming job infrastructure: file sources, checkpointing and replay."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from reelrank.sources.scratch import materialize, scratch_scope
from reelrank.sources.tables import SCHEMAS

# Without a watermark, state outgrows the heap, so default to RocksDB unless the session overrides it.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


def read_table_stream(
    spark: SparkSession, input_dir: str, name: str, **options
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the named input table's schema."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(recursiveFileLookup=True, **options)
        .parquet(input_dir)
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first occurs. Requires ``update`` output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial aggregation reduces
    them before the shuffle. The timestamp is constant within a micro-batch and is preserved on replay.
    """
    grouped = stream.withColumn("seen", current_timestamp()).groupBy(*stream.columns)
    return (
        grouped.agg((F.min("seen") == F.max("seen")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


class StreamJob(ABC):
    """Base class for jobs that write a stream to tables, stored in one directory along with the checkpoint.

    On restart, Spark replays the uncommitted micro-batch with the same ID and rows. ``store`` commits
    under that ID, so output committed before the restart is not written twice.
    """

    keeps_state = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations before the ``foreachBatch`` sink."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch to the output tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output tables."""

    def start(
        self, stream: DataFrame, partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the query with the given Spark trigger, such as ``processingTime="1 minute"``.

        The number of state ``partitions`` is fixed on the first run and defaults to the session's shuffle partitions.
        """
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._handle)
        )
        with _override_startup_settings(self.spark, partitions):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, partitions, availableNow=True).awaitTermination()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            # Spark commits state while computing the batch, so evaluate it fully and only once, even on replay.
            self.store(
                materialize(batch_df) if self.keeps_state else batch_df, batch_id
            )


@contextmanager
def _override_startup_settings(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Override session settings while a query starts, then restore them. The query keeps its own copy."""
    with _query_start_lock:
        settings = {
            name: spark.conf.get(name, default)
            for name, default in _STATE_STORE_DEFAULTS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
