"""Nearest-neighbor lists, stored with their source vectors to support incremental refresh."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.similarity import NEIGHBORS_SCHEMA, ContentIndex
from reelrank.sources.filesystem import SharedPath
from reelrank.sources.store import write_atomically


class NeighborTable:
    """A versioned table of each movie's nearest neighbors, stored in ``version=<number>-<name>`` directories."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = SharedPath(spark, path)

    def update(self, name: str, build_index: Callable[[], ContentIndex]) -> None:
        """Write a new version for the updated movies, unless a version with this name already exists."""
        versions = self._versions()
        if name in (version.partition("-")[2] for version in versions):
            return

        def write(staging_dir: SharedPath) -> None:
            index = build_index()
            neighbors = (
                index.refresh(self.read(), self._index())
                if versions
                else index.neighbors()
            )
            for table_name, df in {
                "ids": index.ids,
                "vectors": index.vectors,
                "neighbors": neighbors,
            }.items():
                df.write.parquet(f"{staging_dir}/{table_name}")

        write_atomically(self._folder / f"version={len(versions):09d}-{name}", write)

    def read(self) -> DataFrame:
        """Read the neighbor lists from the latest version."""
        return self._newest("neighbors", NEIGHBORS_SCHEMA)

    def _index(self) -> ContentIndex:
        vectors = self._newest("vectors", "id bigint, term string, weight double")
        return ContentIndex(self._newest("ids", "id bigint"), vectors)

    def _newest(self, table_name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            f"{self._folder}/{self._versions()[-1]}/{table_name}"
        )

    def _versions(self) -> list[str]:
        return self._folder.names("version=")
