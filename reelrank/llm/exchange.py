"""Shuffle helpers that send packed arrays instead of rows, for jobs that emit a record every few bytes of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.llm.arrays import (
    duplicate_mask,
    mix64,
    is_run_start,
    pack_by_group,
    make_records,
    rebatch,
    unpack_all,
)
from reelrank.llm.texts import blocks, total_text_bytes
from reelrank.operators.joins import shuffle_partition_count
from reelrank.sources.scratch import materialize

RECORDS_PER_GROUP = 10**6

# Delete shuffle files as soon as the result is materialised, and send text to Python workers in small Arrow
# batches, because their buffers are allocated outside the heap that Spark manages.
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
}


def store(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame with a low disk and memory footprint, then restore the session config."""
    conf = df.sparkSession.conf
    original_conf = {key: conf.get(key) for key in _LOW_FOOTPRINT_CONF}
    try:
        for key, value in _LOW_FOOTPRINT_CONF.items():
            conf.set(key, value)
        return materialize(df)
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)


def sort_within_partitions(docs: DataFrame) -> DataFrame:
    """Sort each partition by ``doc_id``, so that a retried task combines and routes its records deterministically."""
    return docs.sortWithinPartitions("doc_id")


def choose_group_count(spark: SparkSession, total_size: float, group_size: int) -> int:
    """Return the number of groups needed to stay within ``group_size``, with at least one per shuffle partition."""
    return max(int(total_size // group_size) + 1, shuffle_partition_count(spark))


def find_duplicate_key_records(
    docs: DataFrame,
    extract: Callable[[pa.RecordBatch], np.ndarray],
    record_dtype: np.dtype,
    bytes_per_record: float,
) -> DataFrame:
    """Return the non-key fields of records whose 64-bit hash ``key`` occurs more than once in the corpus.

    ``extract`` converts a block of documents to records of ``record_dtype``, about one per ``bytes_per_record``
    of text. There are no false negatives, but only half of each key is shuffled, so about one unique record in
    four thousand is a false positive. Duplicates within a task are flagged map-side and salted to avoid key skew.
    """
    n_groups = choose_group_count(
        docs.sparkSession, total_text_bytes(docs) / bytes_per_record, RECORDS_PER_GROUP
    )
    fields = [
        (name, record_dtype[name]) for name in record_dtype.names if name != "key"
    ]
    shuffle_dtype = np.dtype([("tag", "u4"), ("settled", "?"), *fields])

    def partition_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in rebatch(map(extract, blocks(batches)), RECORDS_PER_GROUP):
            keys = records["key"].copy()
            order = np.argsort(keys)
            sorted_keys = keys[order]
            repeat_rows = order[~is_run_start(sorted_keys)]
            keys[repeat_rows] = mix64(
                keys[repeat_rows] + mix64(keys.sum() + repeat_rows.astype(np.uint64))
            )
            payload = make_records(
                shuffle_dtype,
                tag=keys.astype(np.uint32),
                **{name: records[name] for name, _ in fields},
            )
            payload["settled"][order[duplicate_mask(sorted_keys)]] = True
            yield pa.record_batch(
                list(pack_by_group(payload, (keys >> 32) * n_groups >> 32)),
                ["group", "records"],
            )

    def select_duplicates(group: pa.Table) -> pa.Table:
        records = unpack_all(group["records"], shuffle_dtype)
        tag_and_index = np.sort(
            records["tag"].astype(np.uint64) << 32
            | np.arange(len(records), dtype=np.uint64)
        )
        records["settled"][
            tag_and_index[duplicate_mask(tag_and_index >> 32)].astype(np.uint32)
        ] = True
        return pa.table({name: records[name][records["settled"]] for name, _ in fields})

    schema = from_arrow_schema(
        pa.schema([(name, pa.from_numpy_dtype(dtype)) for name, dtype in fields])
    )
    packed = sort_within_partitions(docs).mapInArrow(
        partition_records, "group bigint, records binary"
    )
    return packed.groupBy("group").applyInArrow(select_duplicates, schema)
