"""Scanning raw files from a landing folder into the one-row-per-file shape the loaders read.

The loaders take DataFrames of ``(path, modified, body)``; this module builds
them from files on any Hadoop file system. Files are read whole (one row each)
with the ``binaryFile`` source, which lists the folder in parallel and skips
hidden (``_`` or ``.`` prefixed) files, and decoded with an explicit encoding:
``UTF-8`` for JSON extracts, ``ISO-8859-1`` for fixed-width reports, where any
byte is accepted and keeps one character per column.

Files can carry what is known about them in their own names: ``archive_name``
makes such a name and ``read_archive`` reads it back. A folder of these files is
all that is needed to rebuild a store.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.sources.named_files import open_folder

# Folders per source of an archive; enough to keep each small, few enough to name them all.
ARCHIVE_FOLDERS = 1024


def scan_files(spark: SparkSession, folder: str, encoding: str = "UTF-8", pattern: str | None = None,
               recursive: bool = False) -> DataFrame:
    """``(path, modified, length, body)`` for every regular file in ``folder`` (optionally matching ``pattern``)."""
    reader = spark.read.format("binaryFile")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(folder)
    return files.select(
        "path",
        F.col("modificationTime").alias("modified"),
        "length",
        F.decode("content", encoding).alias("body"),
    )


def landed_extract_files(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Landed JSON extracts under ``folder`` as loader input: ``path, source, series_id, modified, body``.

    The series is the name of the file's parent folder (``.../<series>/<file>.txt``).
    """
    files = scan_files(spark, folder, "UTF-8", recursive=True)
    series = F.element_at(F.split("path", "/"), -2)
    return files.select("path", F.lit(source).alias("source"), series.alias("series_id"), "modified", "body")


def report_download_files(spark: SparkSession, folder: str, product: str) -> DataFrame:
    """Downloaded report files under ``folder`` as loader input (status 200, fetched at the file's time)."""
    files = scan_files(spark, folder, "ISO-8859-1", recursive=True)
    return files.select(
        F.col("path").alias("url"),
        F.element_at(F.split("path", "/"), -1).alias("name"),
        F.lit(product).alias("product"),
        F.col("modified").alias("fetched_at"),
        F.lit(200).alias("status"),
        "body",
    )


def archive_name(source: Column, series_id: Column, landed_at: Column, path: Column) -> Column:
    """A file name below an archive folder that says where a file came from: ``source/folder/series~time~path``.

    Each part is URL-encoded, so any text fits, but a file system may limit a name
    to 255 bytes. Reports, which belong to no series, have a null ``series_id``. A
    hash deals the files out to a fixed number of folders.
    """
    part = lambda text: F.url_encode(text.cast("string"))
    name = F.concat_ws("~", F.coalesce(part(series_id), F.lit("-")), part(landed_at), part(path))
    return F.concat_ws("/", part(source), F.pmod(F.xxhash64(name), F.lit(ARCHIVE_FOLDERS)).cast("string"), name)


class _Archive:
    """Lists and reads the files of one source, inside the tasks."""

    def __init__(self, folder: str):
        self.folder, self.opened = folder, None

    def open(self):
        self.opened = self.opened or open_folder(self.folder)
        return self.opened

    def names(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The path below the source's folder of every file in the folders asked for."""
        files, root = self.open()
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                found = files.get_file_info(FileSelector(f"{root}/{folder}", allow_not_found=True))
                names = [f"{folder}/{entry.base_name}" for entry in found if entry.type == FileType.File]
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["file"])

    def content(self, name: str) -> bytes:
        files, root = self.open()
        with files.open_input_stream(f"{root}/{name}") as file:
            return file.read()


def read_archive(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """The files of one ``source`` below an archive folder: ``source, series_id, path, modified, body``.

    ``modified`` and ``path`` are the landing time and path that the name keeps. A
    source without files gives no rows. Tasks list the folders and read the files, so
    the number of files is no matter; a query that needs no bodies reads names alone.
    """
    archive = _Archive(f"{folder.rstrip('/')}/{source}")
    tasks = min(4 * spark.sparkContext.defaultParallelism, ARCHIVE_FOLDERS)
    files = spark.range(0, ARCHIVE_FOLDERS, 1, tasks).mapInArrow(archive.names, "file string")
    name = F.split(F.element_at(F.split("file", "/"), -1), "~")
    # Row by row, so that a task holds few bodies at once.
    content = F.udf(archive.content, "binary", useArrow=False)
    return files.select(
        F.lit(source).alias("source"),
        F.url_decode(name[0]).alias("series_id"),
        F.url_decode(name[2]).alias("path"),
        F.url_decode(name[1]).cast("timestamp_ntz").alias("modified"),
        F.decode(content("file"), "UTF-8").alias("body"),
    )


def report_downloads(archived: DataFrame) -> DataFrame:
    """Archived reports in the shape of downloads: each was answered with status 200."""
    return archived.select(
        F.col("path").alias("url"),
        F.element_at(F.split("path", "/"), -1).alias("name"),
        F.col("source").alias("product"),
        F.col("modified").alias("fetched_at"),
        F.lit(200).alias("status"),
        "body",
    )
