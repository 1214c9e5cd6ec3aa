"""The fact store a load reads and writes: versioned facts, a ledger log, rejects and the region dimension.

A store starts from the raw tables of a data folder (``observations``,
``file_ledger``, ``region_seed``), or from nothing but the regions
(``EmptyStart``), and keeps everything it writes under its own root in the shared
work folder: ``facts/v=N/year=Y``, ``regions/v=N``, ``ledger/batch=ID`` and
``rejects/batch=ID``. A version of the facts holds only the years that it changes;
reads see the newest rows of each year plus every completed ledger batch.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar import __version__
from fuelstar.operators.merge import FACT_COLUMNS, FACT_VALUE_TYPE, only_changes, upsert
from fuelstar.session import work_dir
from fuelstar.sources.tables import BatchLog, Tables, VersionedTable, YearlyTable


def store_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable folder for ``job`` over ``data_dir`` inside the shared work folder.

    The package version is part of the path: a restarted job of the same
    release resumes its own state, while a new release starts from the raw
    tables instead of trusting snapshots written by older code.
    """
    tag = re.sub(r"[^A-Za-z0-9_.-]+", "_", data_dir.rstrip("/").split("/")[-1]) or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{work_dir(spark)}/fuelstar/{__version__}/{job}/{tag}-{digest}"


@dataclass
class EmptyStart:
    """The tables a store starts from when no load has ever run: regions, but no facts and no ledger."""

    region_seed: DataFrame

    @property
    def observations(self) -> DataFrame:
        columns = f"series_id string, region_key int, period date, value {FACT_VALUE_TYPE}"
        return self.region_seed.sparkSession.createDataFrame([], columns)

    @property
    def file_ledger(self) -> DataFrame:
        return self.region_seed.sparkSession.createDataFrame([], "source string, path string")


@dataclass
class FactStore:
    spark: SparkSession
    tables: Tables | EmptyStart
    root: str

    @property
    def facts(self) -> YearlyTable:
        return YearlyTable(self.spark, f"{self.root}/facts")

    @property
    def regions_table(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/regions")

    @property
    def ledger_log(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.root}/ledger")

    @property
    def published_log(self) -> BatchLog:
        """Marks of what the newest fact snapshots already cover."""
        return BatchLog(self.spark, f"{self.root}/published")

    @property
    def calendar(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/calendar")

    def rejects_log(self, source: str) -> BatchLog:
        return BatchLog(self.spark, f"{self.root}/rejects/source={source}")

    def current_facts(self, version: int | None = None, years: list[int] | None = None) -> DataFrame:
        """All facts, or those of some ``years``, as of a ``version`` (0: before the first write; by default the newest)."""
        start = self.tables.observations.select(
            "series_id", F.col("region_key").cast("int"), "period", F.col("value").cast(FACT_VALUE_TYPE)
        ).select(*FACT_COLUMNS)
        year, folders = F.year("period"), self.facts.folders(version)
        if years is not None:
            start = start.where(year.isin(years))
        if folders:
            start = start.where(~year.isin(list(folders)))
        written = {y: folder for y, folder in folders.items() if years is None or y in years}
        return start.unionByName(self.facts.rows(written).select(*FACT_COLUMNS)) if written else start

    def replace_years(self, facts: DataFrame, years: list[int]) -> None:
        """Write ``facts``, all that is to remain of ``years``, as a new version."""
        self.facts.write_years(facts.select(*FACT_COLUMNS), years)

    def merge(self, winners: DataFrame) -> bool:
        """Upsert ``winners`` as a new version of the years in which they change anything; tells whether they do."""
        changes = only_changes(self.current_facts(), winners).persist()
        # As many rows as the calendar has years.
        years = [row.year for row in changes.select(F.year("period").alias("year")).distinct().collect()]
        if years:
            self.replace_years(upsert(self.current_facts(years=years), changes), years)
        changes.unpersist()
        return bool(years)

    def current_regions(self) -> DataFrame:
        written = self.regions_table.read()
        if written is not None:
            return written
        return self.tables.region_seed.select("region_key", "region_name", "region_code")

    def current_ledger(self) -> DataFrame:
        """(source, path, status): the raw ledger (status ``seen``) plus every batch this store appended."""
        base = self.tables.file_ledger.select("source", "path", F.lit("seen").alias("status"))
        appended = self.ledger_log.read()
        if appended is None:
            return base
        return base.unionByName(appended.select("source", "path", "status"))


def batch_id(candidates: DataFrame, prefix: str) -> str | None:
    """A deterministic id for a set of candidate (source, path) pairs; None when the set is empty.

    The same candidates always get the same id, so a replay after a crash
    overwrites its own reject and ledger folders instead of adding copies.
    """
    row = candidates.select(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("source", "path")).alias("x"),
        F.bit_xor(F.xxhash64(F.concat_ws("\u0001", "path", "source"))).alias("y"),
    ).first()
    if row is None or row.n == 0:
        return None
    return f"{prefix}-{row.n}-{(row.x or 0) & 0xFFFFFFFFFFFFFFFF:016x}{(row.y or 0) & 0xFFFFFFFFFFFFFFFF:016x}"
