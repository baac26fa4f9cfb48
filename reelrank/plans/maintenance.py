"""Incremental maintenance of persisted tables.

Each job writes an initial snapshot to ``output_dir``, then applies any batches not yet processed there.
Jobs are idempotent: they can be interrupted at any point and rerun, including after new batches arrive.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, struct, when, xxhash64

from reelrank.concurrency import run_concurrently, map_concurrently
from reelrank.operators import running_stats
from reelrank.operators.catalog import join_credits
from reelrank.operators.joins import union_all
from reelrank.operators.ratings import (
    USER_ITEM_KEYS,
    RATING_COLUMNS,
    RATINGS_SCHEMA,
    latest_per_pair,
)
from reelrank.operators.similarity import INDEX_BUILDERS, ContentIndex
from reelrank.plans.inputs import Inputs
from reelrank.sources import exports, ingest
from reelrank.sources.indexes import NeighborTable
from reelrank.sources.scratch import materialize, new_scratch_path
from reelrank.sources.store import BatchTable, MergedTable, keep_latest_version
from reelrank.sources.tables import SCHEMAS

# Export table names, oldest first.
EXPORTS = ("metadata_files", "later_metadata_files")


def _iter_rating_batches(new_ratings: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(batch_no, batch)`` in ascending order, after partitioning the input by batch in a single pass."""
    partitioned = materialize(new_ratings, partition_by=["batch_no"])
    for (batch_no,) in (
        partitioned.select("batch_no").distinct().orderBy("batch_no").toLocalIterator()
    ):
        yield batch_no, partitioned.filter(col("batch_no") == batch_no)


def append_new_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each batch to the persisted training table exactly once, without modifying any rows."""
    inputs = Inputs(spark, data_dir)
    table = BatchTable(spark, output_dir or new_scratch_path(spark), RATINGS_SCHEMA)
    table.append("initial", inputs.table("ratings").select(*RATING_COLUMNS))
    for batch_no, batch in _iter_rating_batches(inputs.table("new_ratings")):
        table.append(batch_no, batch.select(*RATING_COLUMNS))
    return table.read()


def upsert_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest rating per user and movie, with ``action`` showing the change from the initial snapshot."""
    inputs = Inputs(spark, data_dir)
    table = MergedTable(
        spark,
        output_dir or new_scratch_path(spark),
        SCHEMAS["ratings"],
        USER_ITEM_KEYS,
        latest_per_pair,
    )
    initial = table.start_from(latest_per_pair(inputs.ratings()))
    for batch_no, batch in _iter_rating_batches(inputs.new_ratings()):
        table.merge(batch_no, latest_per_pair(batch))

    value = struct("rating", "ts")
    action = (
        when(col("before").isNull(), "inserted")
        .when(col("before") == value, "kept")
        .otherwise("updated")
    )
    joined = table.read().join(
        initial.select(*USER_ITEM_KEYS, value.alias("before")), USER_ITEM_KEYS, "left"
    )
    return joined.withColumn("action", action).drop("before")


def merge_item_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update per-movie rating counts and means without rescanning the rating log.

    Also record the batch in which a movie reaches the minimum rating count.
    """
    inputs = Inputs(spark, data_dir)
    table_dir = output_dir or new_scratch_path(spark)
    table = MergedTable(
        spark,
        table_dir,
        running_stats.SCHEMA,
        ["item_id"],
        keep_latest_version("item_id", "n_ratings"),
    )
    table.start_from(running_stats.start(inputs.ratings()))
    for batch_no, batch in _iter_rating_batches(inputs.new_ratings()):
        if batch_no not in table.changes:
            table.merge(
                batch_no,
                running_stats.update_stats(
                    table.read(batch.select("item_id")), batch, batch_no
                ),
            )
    return running_stats.finalize_stats(table.read())


def _fingerprint_export(files: DataFrame) -> str:
    """Return a deterministic export ID by hashing the file names and contents."""
    digest = files.agg(F.hex(bit_xor(xxhash64("file_name", "body")))).first()[0]
    return f"export-{digest or 'empty'}"


class _ExportedTable:
    """A persisted ``catalog`` or ``credits`` table, upserted with each movie's latest valid export record."""

    def __init__(self, inputs: Inputs, base_dir: str, kind: str):
        self._inputs = inputs
        self._folder = base_dir
        self._kind = kind
        schema = f"{SCHEMAS[f'movie_{kind}']}, export_no int"
        deduplicate = keep_latest_version("item_id", "export_no")
        self.table = MergedTable(
            inputs.spark, f"{base_dir}/{kind}", schema, ["item_id"], deduplicate
        )
        self.start = self.table.start_from(
            inputs.table(f"movie_{kind}").withColumn("export_no", lit(0))
        )

    def merge(self, export: str) -> None:
        """Merge an export unless it has already been applied, and quarantine its invalid records."""
        files = self._inputs.export_files(self._kind, export)
        parse = {"catalog": exports.parse_catalog, "credits": exports.parse_credits}[
            self._kind
        ]
        export_id = _fingerprint_export(files)
        columns = self.start.columns[:-1]
        output_path = f"{self._folder}/{export_id}/{self._kind}"
        records = ingest.load(
            self._inputs.spark,
            output_path,
            lambda: parse(files),
            columns,
            one_per="item_id",
        )
        self.table.merge(
            export_id, records.withColumn("export_no", lit(self.n_exports + 1))
        )

    @property
    def n_exports(self) -> int:
        return len(self.table.changes.batches())


def merge_catalog_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_tables: Sequence[str] = EXPORTS[:1],
) -> DataFrame:
    """Upsert exports into the persisted catalog. Each movie's latest valid record replaces its entire row."""
    catalog = _ExportedTable(
        Inputs(spark, data_dir), output_dir or new_scratch_path(spark), "catalog"
    )
    for export in export_tables:
        catalog.merge(export)

    action = (
        when(col("export_no") == 0, "kept")
        .when(col("known"), "updated")
        .otherwise("inserted")
    )
    joined = catalog.table.read().join(
        catalog.start.select("item_id", lit(True).alias("known")), "item_id", "left"
    )
    return joined.select(*exports.CATALOG_COLUMNS, action.alias("action"))


def merge_successive_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert both exports in order. The later one takes precedence; movies only in the earlier one are retained."""
    return merge_catalog_export(spark, data_dir, output_dir, EXPORTS)


def refresh_neighbor_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_tables: Sequence[str] = EXPORTS[:1],
) -> DataFrame:
    """Incrementally refresh the plot and metadata neighbor tables from exports, matching a full rebuild.

    The catalog and credits are also persisted in ``output_dir``, so exports apply cumulatively.
    Only neighbor lists that an export can affect are recomputed, which for metadata is a small subset.
    Plot TF-IDF weights depend on the whole corpus, so adding movies invalidates every plot neighbor list.
    """
    inputs = Inputs(spark, data_dir)
    base_dir = output_dir or new_scratch_path(spark)
    sources = map_concurrently(
        spark, partial(_ExportedTable, inputs, base_dir), ["catalog", "credits"]
    )
    tables = {
        kind: NeighborTable(spark, f"{base_dir}/{kind}") for kind in INDEX_BUILDERS
    }

    def refresh_table(kind: str) -> None:
        def build_index() -> ContentIndex:
            movies = join_credits(
                *(source.table.read().drop("export_no") for source in sources)
            )
            return INDEX_BUILDERS[kind](materialize(movies), inputs.table("stop_words"))

        tables[kind].update(
            "exports-{}-{}".format(*(source.n_exports for source in sources)),
            build_index,
        )

    map_concurrently(spark, refresh_table, tables)
    for export in export_tables:
        run_concurrently(spark, *(partial(source.merge, export) for source in sources))
        map_concurrently(spark, refresh_table, tables)
    return union_all(
        table.read().select(lit(kind).alias("neighbors_by"), "*")
        for kind, table in tables.items()
    )


def refresh_over_successive_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh both neighbor tables after each of the two exports. The result matches a full rebuild."""
    return refresh_neighbor_tables(spark, data_dir, output_dir, EXPORTS)
