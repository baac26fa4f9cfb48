"""A minimal wrapper around the Hadoop FileSystem API, for any file system that Spark can access."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessible to all executors. ``str()`` returns the path and ``/`` a child path."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._text}/{name}")

    @property
    def parent(self) -> SharedPath:
        return SharedPath(
            self.spark, self._system.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def create_folder(self) -> None:
        self._system.mkdirs(self._path)

    def rename(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def write_json(self, value: object) -> None:
        """Write ``value`` to a small JSON file. Fails if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def read_json(self):
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
