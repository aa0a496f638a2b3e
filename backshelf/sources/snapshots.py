"""Catalog snapshots: every run writes a new folder, readers take the newest complete one.

Overwriting the Parquet folder a DataFrame was read from deletes the data
before it is read, so the catalog is never rewritten in place. Each version
goes to ``<root>/<number>``; the output committer writes the ``_SUCCESS``
marker only after every task has committed, so a folder without it is an
interrupted write and is never read. Folder listing goes through the Hadoop
FileSystem of the path, so the same code works on local disk, HDFS or an
object store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from backshelf.schemas import BACKLIST

MARKER = "_SUCCESS"


def file_system(spark: SparkSession, path: str):
    """The file system of a path, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def touch(spark: SparkSession, path: str) -> None:
    fs, p = file_system(spark, path)
    fs.create(p, False).close()


@dataclass
class SnapshotStore:
    """Numbered catalog snapshots under ``root``."""

    spark: SparkSession
    root: str
    schema: object = BACKLIST

    def _versions(self) -> list[int]:
        return sorted(int(n) for n in list_dirs(self.spark, self.root) if n.isdigit())

    def path(self, version: int) -> str:
        return f"{self.root.rstrip('/')}/{version:06d}"

    def is_complete(self, version: int) -> bool:
        return path_exists(self.spark, f"{self.path(version)}/{MARKER}")

    def complete_versions(self) -> list[int]:
        return [v for v in self._versions() if self.is_complete(v)]

    def incomplete_versions(self) -> list[int]:
        """Folders left by interrupted writes; they are skipped, never read or reused."""
        return [v for v in self._versions() if not self.is_complete(v)]

    def latest_version(self) -> int | None:
        done = self.complete_versions()
        return done[-1] if done else None

    def read(self, version: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path(version))

    def read_latest(self) -> DataFrame:
        """The newest complete snapshot, or a typed empty catalog on the first run."""
        version = self.latest_version()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.read(version)

    def next_version(self) -> int:
        """The number the next snapshot gets: after every folder, complete or not."""
        versions = self._versions()
        return versions[-1] + 1 if versions else 0

    def write_new(self, catalog: DataFrame) -> int:
        """Write ``catalog`` as a new snapshot after every existing folder; return its number.

        The number also skips incomplete folders, so a rerun never writes
        into, or over, the remains of an interrupted one.
        """
        version = self.next_version()
        target = self.path(version)
        catalog.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(target)
        if not self.is_complete(version):
            # Committers configured not to mark success: mark it now that the job has committed.
            touch(self.spark, f"{target}/{MARKER}")
        return version


def scan_catalog(spark: SparkSession, root: str) -> DataFrame:
    return SnapshotStore(spark, root).read_latest()


def write_catalog(catalog: DataFrame, root: str) -> DataFrame:
    """Store ``catalog`` as a new snapshot under ``root`` and return it as read back."""
    store = SnapshotStore(catalog.sparkSession, root)
    return store.read(store.write_new(catalog))
