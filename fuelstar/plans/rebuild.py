"""Rebuild the fact store from raw files alone, as on a first run or after the store is lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fuelstar.operators.weighting import load_weights
from fuelstar.plans.dimensions import calendar
from fuelstar.plans.loads import commit_new, report_load, series_load
from fuelstar.plans.store import EmptyStart, FactStore
from fuelstar.sources.files import read_archive, report_downloads

SERIES_SOURCES = ("price", "storage")
REPORT_PRODUCTS = ("heating", "cooling")


def rebuild_facts(
    spark: SparkSession, archive: str, root: str, catalog: DataFrame, regions: DataFrame, area_weights: DataFrame
) -> DataFrame:
    """Load every file of the folder ``archive`` into a store at ``root`` that starts without facts and ledger.

    The folder holds files named by ``archive_name``, in one folder per source:
    price and storage extracts, heating and cooling reports. Files are judged and
    merged by the rules of the scheduled loads, which don't depend on the order in
    which they are read. The calendar and the region dimension are stored first,
    then rejected files with their reasons, the facts, and the ledger of all files.
    A second run only looks at file names, finds them in the ledger and writes nothing.
    """
    store = FactStore(spark, EmptyStart(regions), root)
    if store.calendar.latest_version() is None:
        store.calendar.write(calendar(spark))
    if store.regions_table.latest_version() is None:
        store.regions_table.write(regions.select("region_key", "region_name", "region_code"))
    ledger, known, weights = store.current_ledger(), store.current_regions(), load_weights(area_weights)
    steps = [
        (source, series_load(ledger, read_archive(spark, archive, source), catalog, known, source))
        for source in SERIES_SOURCES
    ]
    steps += [
        (product, report_load(ledger, report_downloads(read_archive(spark, archive, product)), weights, catalog, known, product))
        for product in REPORT_PRODUCTS
    ]
    return commit_new(store, steps, "rebuild")
