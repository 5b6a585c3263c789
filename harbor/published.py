"""Tables that change together.

A new version of a table is written beside the old one and becomes visible when a
manifest that names it is published.  A manifest is one small file that lists the current
version of every table, so several tables change in one step, readers never see half a
load, and what a result still reads is never overwritten.  Each version is stamped with
the state of its sources, which tells whether it has to be built again.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from harbor.session import state_dir
from harbor.sources.tables import table_path

_MANIFEST = "version int, name string, path string, stamp string"


def source_stamp(spark: SparkSession, paths: list[str], *settings: object) -> str:
    """A digest of names, sizes and times of the files at ``paths``, and of settings."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    found = [repr(s) for s in settings]
    for path in paths:
        place = hadoop.Path(path)
        files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(place)
        found += sorted(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in files)
    return hashlib.sha256("\n".join(found).encode()).hexdigest()


class PublishedTables:
    """The tables below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def manifest(self) -> dict[str, tuple[str, str]]:
        """Path and stamp of the current version of every table."""
        try:
            rows = self.spark.read.schema(_MANIFEST).parquet(self.folder + "/manifests")
        except AnalysisException:
            return {}
        newest = rows.agg(F.max("version")).first()[0]
        return {r["name"]: (r["path"], r["stamp"]) for r in rows.where(F.col("version") == newest).collect()}

    def read(self, name: str) -> DataFrame | None:
        entry = self.manifest().get(name)
        return self.spark.read.parquet(entry[0]) if entry else None

    def write(self, name: str, rows: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write a version that nobody sees yet; returns its path."""
        path = f"{self.folder}/{name}/{uuid.uuid4().hex}"
        rows.write.partitionBy(*(partition_by or [])).parquet(path)
        return path

    def publish(self, versions: dict[str, tuple[str, str]]) -> None:
        """Make new versions (path and stamp by name) current, all at once."""
        try:
            last = self.spark.read.schema(_MANIFEST).parquet(self.folder + "/manifests").agg(F.max("version")).first()[0]
        except AnalysisException:
            last = 0
        rows = [(last + 1, name, *entry) for name, entry in (self.manifest() | versions).items()]
        self.spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("append").parquet(self.folder + "/manifests")

    def replace(self, name: str, rows: DataFrame, stamp: str = "", partition_by: list[str] | None = None) -> DataFrame:
        """Write and publish a version of one table, and read it."""
        path = self.write(name, rows, partition_by)
        self.publish({name: (path, stamp)})
        return self.spark.read.parquet(path)

    def current_or(self, name: str, stamp: str, build: Callable[[], DataFrame],
                   partition_by: list[str] | None = None) -> DataFrame:
        """The current version if it has this stamp, else a new one."""
        entry = self.manifest().get(name)
        if entry and entry[1] == stamp:
            return self.spark.read.parquet(entry[0])
        return self.replace(name, build(), stamp, partition_by)


def job_table(spark: SparkSession, data_dir: str, name: str, sources: list[str], build: Callable[[], DataFrame],
              *settings: object, partition_by: list[str] | None = None) -> DataFrame:
    """A table that a job keeps for ``data_dir``, built again when one of the raw tables
    in ``sources`` or a setting has changed."""
    stamp = source_stamp(spark, [table_path(data_dir, s) for s in sources], *settings)
    return PublishedTables(spark, state_dir(spark, name, data_dir)).current_or(name, stamp, build, partition_by)
