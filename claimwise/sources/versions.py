"""Versioned folders: feature snapshots and models.

Each version is written once into its own folder ``<root>/version=<n>`` and
never overwritten, so readers of an older version are never disturbed.  A
version counts only once its writer has committed (Spark's ``_SUCCESS``
marker for tables, a ``_COMMITTED`` marker for models), so readers always
see the newest *complete* version.  Paths go through Hadoop's FileSystem
API, so the same code works on local disk, HDFS or object stores.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION_DIR = re.compile(r"^version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def path_state(spark: SparkSession, path: str) -> str:
    """A text that changes when the file, or a file of the folder, at ``path`` does."""
    fs, p, _ = _fs(spark, path)
    return ",".join(sorted(f"{s.getPath().getName()}:{s.getLen()}:{s.getModificationTime()}" for s in fs.listStatus(p)))


def touch(spark: SparkSession, path: str) -> None:
    fs, p, _ = _fs(spark, path)
    fs.create(p, True).close()


def committed_versions(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> list[int]:
    """Versions under ``root`` whose folder holds the commit marker."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        m = _VERSION_DIR.match(name)
        if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)):
            out.append(int(m.group(1)))
    return sorted(out)


def next_version(spark: SparkSession, root: str) -> int:
    """One past every version folder, so a folder that a failed write left behind blocks nothing."""
    fs, p, _ = _fs(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return max([int(m.group(1)) for m in map(_VERSION_DIR.match, names) if m], default=0) + 1


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version:06d}"


class SnapshotStore:
    """Feature snapshots as numbered Parquet versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def versions(self) -> list[int]:
        return committed_versions(self.spark, self.root)

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def write(self, snapshot: DataFrame) -> int:
        """Write a new version and return its number."""
        version = next_version(self.spark, self.root)
        snapshot.write.mode("errorifexists").parquet(version_path(self.root, version))
        return version

    def read(self, version: int | None = None) -> DataFrame:
        if version is None:
            version = self.latest_version()
        if version is None:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        return self.spark.read.parquet(version_path(self.root, version))
