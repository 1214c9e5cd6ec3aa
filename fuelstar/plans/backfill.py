"""Open new regions: load the history that earlier runs had no region for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.functions.dates import in_calendar
from fuelstar.functions.numbers import round_half_away
from fuelstar.operators.constraints import region_keys
from fuelstar.operators.merge import FACT_COLUMNS, FACT_VALUE_TYPE
from fuelstar.plans.dimensions import extend_regions
from fuelstar.plans.extracts import resolve_revisions
from fuelstar.plans.publish import publish
from fuelstar.plans.reports import last_report_per_week
from fuelstar.plans.store import FactStore, store_root
from fuelstar.sources.extracts import accepted_records, judge_extracts
from fuelstar.sources.tables import Tables


def series_history(extracts: DataFrame, series: DataFrame) -> DataFrame:
    """Current value of every period that valid files have for ``series`` (series_id, region_key), processed before or not."""
    # Files of other series are left out before any body is parsed.
    judged = judge_extracts(extracts.join(series, "series_id", "left_semi"))
    inside = judged.where(~F.exists("records", lambda r: ~in_calendar(r["period"])))
    records = accepted_records(inside, "path", "series_id", "modified", "source")
    return resolve_revisions(records).join(series, "series_id").select(*FACT_COLUMNS)


def report_history(weekly: DataFrame, series: DataFrame) -> DataFrame:
    """Whole weekly values of ``series`` (series_id, source, region_code, region_key) from each week's last report."""
    valued = weekly.where(F.col("mean").isNotNull()).withColumnRenamed("product", "source")
    return valued.join(series, ["source", "region_code"]).select(
        "series_id",
        F.col("week_end").alias("period"),
        round_half_away(F.col("mean")).cast(FACT_VALUE_TYPE).alias("value"),
        "region_key",
    ).select(*FACT_COLUMNS)


def backfill_new_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give unseeded regions their keys and load the whole history of their series; returns the loaded rows.

    Loads reject files whose region is unknown, and the ledger then keeps them from
    being read again. So no ledger is asked here. The region dimension is written
    before the facts. A second run finds both as they should be and writes no version.
    """
    t = Tables(spark, data_dir)
    store = FactStore(spark, t, store_root(spark, "backfill_new_regions", data_dir))
    if store.regions_table.latest_version() is None:
        store.regions_table.write(extend_regions(t.region_seed, t.series_catalog, t.area_weights))
    new = region_keys(store.current_regions()).join(t.region_seed, "region_code", "left_anti")
    series = t.series_catalog.join(new, "region_code").select("series_id", "source", "region_code", "region_key")
    landed = series.where(F.col("source").isin("price", "storage")).select("series_id", "region_key")
    loaded = series_history(t.landed_extracts, landed).unionByName(
        report_history(last_report_per_week(spark, data_dir), series)
    )
    loaded = publish(spark, loaded, "backfill_new_regions", data_dir, "loaded")
    store.merge(loaded)
    return loaded.select("series_id", "region_key", "period", "value")
