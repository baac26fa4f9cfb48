"""Incremental suffix array index that detects long duplicate substrings across batches of documents.

The index uses the logarithmic method (Bentley and Saxe, 1980). Level k holds the suffixes of 2^k batches. Each
new batch gets its own suffix array, is merge-scanned against every level, and is then merged with levels of
equal size, like a carry in a binary counter. Each suffix is therefore rewritten only O(log n) times.

Full suffix arrays would be several times the size of the text, so these are sparse (Grabowski and Raniszewski,
2015). Each window of ``min_bytes`` selects one anchor suffix based only on its content. Identical windows
therefore select anchors with identical prefixes (the ``head`` field), and no duplicate is missed. The arrays are
sorted by prefix and sharded by prefix hash. Duplicate prefixes are reported, then deduplicated to prevent skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelrank.llm import arrays
from reelrank.llm.exchange import choose_group_count, sort_within_partitions, store
from reelrank.llm.texts import (
    blocks,
    sliding_uint64,
    hash_ranges,
    select_id_and_text,
    to_utf8_buffers,
)
from reelrank.sources.filesystem import SharedPath
from reelrank.sources.scratch import release
from reelrank.sources.store import write_atomically

PREFIX_BYTES = 32
SUFFIXES_PER_SHARD = 50_000
SUFFIXES_PER_RUN = 400_000
LEVEL_SCHEMA = "shard bigint, suffixes binary, matches binary"
MATCHES_SCHEMA = "doc_id bigint, start int, n_windows int, seed bigint"

_SUFFIX_DTYPE = np.dtype(
    [
        ("head", f"S{PREFIX_BYTES}"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("n_windows", "i4"),
        ("reported", "?"),
    ]
)
_NEW_BATCH_LEVEL = -1


class SuffixIndex:
    """Leveled suffix index in shared scratch storage. The total text size, ``expected_bytes``, sets the shard count."""

    def __init__(self, spark: SparkSession, expected_bytes: int, min_bytes: int = 200):
        if min_bytes < PREFIX_BYTES:
            raise ValueError(f"Repeats must be {PREFIX_BYTES} bytes long at least.")
        self._spark, self.min_bytes = spark, min_bytes
        self.n_shards = choose_group_count(
            spark,
            2 * expected_bytes / (min_bytes - PREFIX_BYTES + 2),
            SUFFIXES_PER_SHARD,
        )
        self.levels: dict[int, DataFrame] = {}
        self._in_scratch: set[int] = set()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SuffixIndex:
        """Load a saved index to resume indexing. The saved files are never modified."""
        metadata = SharedPath(spark, f"{path}/index.json").read_json()
        index = cls(spark, 0, metadata["min_bytes"])
        index.n_shards = metadata["n_shards"]
        for level in metadata["levels"]:
            index.levels[level] = spark.read.schema(LEVEL_SCHEMA).parquet(
                f"{path}/level-{level}"
            )
        return index

    def save(self, path: str) -> None:
        """Write the index to a new directory, so a later run can add batches without rereading earlier texts."""

        def write(staging_dir: SharedPath) -> None:
            for level, level_df in self.levels.items():
                level_df.drop("matches").write.parquet(f"{staging_dir}/level-{level}")
            metadata = {
                "min_bytes": self.min_bytes,
                "n_shards": self.n_shards,
                "levels": list(self.levels),
            }
            (staging_dir / "index.json").write_json(metadata)

        if not write_atomically(SharedPath(self._spark, path), write):
            raise FileExistsError(
                f"{path} already exists, and an index is never overwritten."
            )

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return the duplicate anchors it reveals, from this batch or earlier ones.

        An anchor represents ``n_windows`` windows starting at byte ``start`` of document ``doc_id``. Matching
        anchors share the same ``seed``. An anchor from an earlier batch may be returned more than once.
        """
        target_level = next(level for level in count() if level not in self.levels)
        runs = self._sorted_runs(select_id_and_text(docs)).withColumn(
            "level", lit(_NEW_BATCH_LEVEL)
        )
        for level, df in self.levels.items():
            runs = runs.unionByName(
                df.drop("matches").withColumn("level", lit(level)),
                allowMissingColumns=True,
            )

        def insert(shard: pa.Table) -> pa.Table:
            return _insert_into_shard(shard, target_level)

        target_df = store(runs.groupBy("shard").applyInArrow(insert, LEVEL_SCHEMA))
        merged_levels = {level: self.levels.pop(level) for level in range(target_level)}
        release(
            *(df for level, df in merged_levels.items() if level in self._in_scratch)
        )
        self.levels[target_level] = target_df
        self._in_scratch.add(target_level)
        return store(
            target_df.select("matches").mapInArrow(_unpack_matches, MATCHES_SCHEMA)
        )

    def _sorted_runs(self, docs: DataFrame) -> DataFrame:
        """Sort each task's suffixes into per-shard runs. Matches within a run are spread evenly across shards."""
        min_bytes = self.min_bytes
        n_shards = self.n_shards

        def build_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            anchors = (
                _select_anchors(block, min_bytes) for block in blocks(batches, 2**17)
            )
            for suffixes in arrays.rebatch(anchors, SUFFIXES_PER_RUN):
                run, matches = _merge([suffixes])
                shards, blobs = arrays.pack_by_group(
                    run, _hash_prefixes(run) % n_shards
                )
                yield pa.record_batch(
                    {
                        "shard": shards,
                        "suffixes": blobs,
                        "matches": pa.nulls(len(blobs), blobs.type),
                    }
                )
                shards, blobs = arrays.pack_by_group(
                    matches, arrays.mix64(matches["doc_id"].view("u8")) % n_shards
                )
                yield pa.record_batch(
                    {
                        "shard": shards,
                        "suffixes": pa.nulls(len(blobs), blobs.type),
                        "matches": blobs,
                    }
                )

        return sort_within_partitions(docs).mapInArrow(build_runs, LEVEL_SCHEMA)


def _select_anchors(block: pa.RecordBatch, min_bytes: int) -> np.ndarray:
    """Select the minimum-hash suffix (minimizer) of each window. Adjacent windows usually share the same one."""
    data, offsets = to_utf8_buffers(block["text"])
    window_starts = arrays.concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - min_bytes + 1, 0)
    )
    if not len(window_starts):
        return np.empty(0, _SUFFIX_DTYPE)
    text = data.tobytes()
    anchor_starts = arrays.sliding_argmin(
        sliding_uint64(text) * arrays.GOLDEN_RATIO_64, min_bytes - PREFIX_BYTES + 1
    )[window_starts]
    run_starts, n_windows = arrays.find_runs(anchor_starts)
    doc_indices = np.searchsorted(offsets, window_starts[run_starts], side="right") - 1
    return arrays.make_records(
        _SUFFIX_DTYPE,
        head=arrays.sliding_byte_windows(text, PREFIX_BYTES)[anchor_starts[run_starts]],
        doc_id=block["doc_id"].to_numpy()[doc_indices],
        start=window_starts[run_starts] - offsets[doc_indices],
        n_windows=n_windows,
    )


def _hash_prefixes(suffixes: np.ndarray) -> np.ndarray:
    lengths = np.full(len(suffixes), PREFIX_BYTES)
    return hash_ranges(
        suffixes["head"].tobytes(), arrays.sizes_to_offsets(lengths)[:-1], lengths
    )


def _merge(runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged suffix array, deduplicated by prefix, and the duplicate suffixes not yet reported.

    The stable sort detects runs that are already sorted and merges them in linear time.
    """
    suffixes = np.concatenate(runs)
    suffixes = suffixes.take(np.argsort(suffixes["head"], kind="stable"))
    is_first = arrays.is_run_start(suffixes["head"])
    is_duplicate = ~is_first | np.roll(~is_first, -1)
    matches = suffixes.compress(is_duplicate & ~suffixes["reported"])
    suffixes["reported"] |= is_duplicate
    return suffixes.compress(is_first), matches


def _merge_scan(batch: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Match two sorted suffix arrays on prefix and return the unreported matches from both sides."""
    positions = np.searchsorted(level["head"], batch["head"])
    hits = np.flatnonzero(positions < len(level))
    hits = hits[level["head"][positions[hits]] == batch["head"][hits]]
    matches = np.concatenate([batch.take(hits), level.take(positions[hits])])
    batch["reported"][hits] = True
    return matches.compress(~matches["reported"])


def _insert_into_shard(shard: pa.Table, target_level: int) -> pa.Table:
    """Build a shard's suffix array for the new batch, scan it against all levels and merge those below the target."""

    def unpack_level(level: int) -> np.ndarray:
        return arrays.unpack_all(
            shard["suffixes"].filter(pc.equal(shard["level"], level)), _SUFFIX_DTYPE
        )

    batch, intra_batch_matches = _merge([unpack_level(_NEW_BATCH_LEVEL)])
    levels = {
        level: unpack_level(level)
        for level in sorted(set(shard["level"].to_pylist()) - {_NEW_BATCH_LEVEL})
    }
    matches = [arrays.unpack_all(shard["matches"], _SUFFIX_DTYPE), intra_batch_matches]
    matches += [_merge_scan(batch, suffixes) for suffixes in levels.values()]
    merged, _ = _merge(
        [
            batch,
            *(suffixes for level, suffixes in levels.items() if level < target_level),
        ]
    )
    packed_columns = {
        "suffixes": [arrays.pack(merged)],
        "matches": [arrays.pack(np.concatenate(matches))],
    }
    return pa.table({"shard": shard["shard"][:1], **packed_columns})


def _unpack_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches = arrays.unpack_all(batch["matches"], _SUFFIX_DTYPE)
        columns = {name: matches[name] for name in ("doc_id", "start", "n_windows")}
        yield pa.record_batch(
            columns | {"seed": _hash_prefixes(matches).view(np.int64)}
        )
