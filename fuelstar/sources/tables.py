"""Reading the raw tables and keeping written tables as numbered versions.

A versioned table is a folder of complete Parquet snapshots, ``v=000001``,
``v=000002`` and so on. A writer always creates a new snapshot folder, never
touching the one it read; Spark writes ``_SUCCESS`` only after every task has
committed, so readers take the newest folder that has it. A crashed write leaves
a folder without the marker, which readers skip and the next writer numbers past.

File-system calls go through Hadoop's ``FileSystem`` so the same code works on
HDFS, object stores and local disks.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = (
    "region_seed",
    "area_weights",
    "series_catalog",
    "observations",
    "landed_extracts",
    "api_pages",
    "report_files",
    "listing_pages",
    "file_ledger",
    "storage_members",
    "storage_files",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the raw tables of one data folder: ``Tables(spark, folder).observations``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as Spark's readers write it, with the scheme of its file system."""
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


_VERSION = re.compile(r"^v=(\d+)$")


class VersionedTable:
    """A table kept as numbered, immutable snapshot folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _numbers(self) -> list[int]:
        found = []
        for name in list_children(self.spark, self.root):
            match = _VERSION.match(name)
            if match:
                found.append(int(match.group(1)))
        return sorted(found)

    def _folder(self, number: int) -> str:
        return f"{self.root}/v={number:06d}"

    def latest_version(self) -> int | None:
        """Number of the newest complete snapshot, or None."""
        for number in reversed(self._numbers()):
            if path_exists(self.spark, f"{self._folder(number)}/_SUCCESS"):
                return number
        return None

    def read(self, version: int | None = None) -> DataFrame | None:
        number = self.latest_version() if version is None else version
        if number is None:
            return None
        return self.spark.read.parquet(self._folder(number))

    def write(self, df: DataFrame, *partitions: str) -> int:
        """Write ``df`` as a new snapshot, in a folder for each value of ``partitions``, and return its number."""
        numbers = self._numbers()
        number = (numbers[-1] + 1) if numbers else 1
        df.write.mode("errorifexists").partitionBy(*partitions).parquet(self._folder(number))
        return number


class YearlyTable(VersionedTable):
    """A versioned table of dated rows in which a version holds only the years that it changes.

    A version is complete for each year it has, so the table as of a version is made
    of every year's newest folder up to then. There are as many folders to look
    through as years and versions, never one per row.
    """

    def __init__(self, spark: SparkSession, root: str, date: str = "period"):
        super().__init__(spark, root)
        self.date = date

    def folders(self, version: int | None = None) -> dict[int, str]:
        """Year -> the folder that holds its rows as of ``version`` (by default the newest complete one)."""
        found: dict[int, str] = {}
        for number in self._numbers():
            folder = self._folder(number)
            if (version is None or number <= version) and path_exists(self.spark, f"{folder}/_SUCCESS"):
                years = [name for name in list_children(self.spark, folder) if name.startswith("year=")]
                found.update({int(name[5:]): f"{folder}/{name}" for name in years})
        return found

    def read(self, version: int | None = None) -> DataFrame | None:
        folders = self.folders(version)
        return self.rows(folders) if folders else None

    def rows(self, folders: dict[int, str]) -> DataFrame:
        """The rows in some of the ``folders`` of a version."""
        return self.spark.read.parquet(*folders.values()).where(F.col(self.date).isNotNull())

    def write_years(self, df: DataFrame, years: list[int]) -> int:
        """Write ``df``, all rows of ``years``, as a new version; a year without rows becomes empty."""
        # One row of nulls keeps a folder for every year, which tells readers that the year's older rows are gone.
        marks = self.spark.createDataFrame([(year,) for year in years], "year int")
        rows = df.withColumn("year", F.year(self.date)).unionByName(marks, allowMissingColumns=True)
        return self.write(rows, "year")


class BatchLog:
    """An append-only table whose rows arrive in batches, one folder per batch id.

    Rewriting a batch replaces only its own folder, so replaying a batch after a
    crash leaves exactly one copy of its rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: str) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def has(self, batch_id: str) -> bool:
        return path_exists(self.spark, f"{self.root}/batch={batch_id}/_SUCCESS")

    def read(self) -> DataFrame | None:
        done = [
            f"{self.root}/{name}"
            for name in sorted(list_children(self.spark, self.root))
            if name.startswith("batch=") and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS")
        ]
        if not done:
            return None
        return self.spark.read.option("basePath", self.root).parquet(*done)
