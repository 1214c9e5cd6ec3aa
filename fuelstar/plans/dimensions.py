"""Dimension jobs: the region dimension and the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelstar.functions.dates import CALENDAR_END, CALENDAR_START
from fuelstar.operators.calendar import dim_date
from fuelstar.sources.tables import Tables


def extend_regions(regions: DataFrame, catalog: DataFrame, weights: DataFrame) -> DataFrame:
    """Seeded regions plus one new row per unseen region code, keyed after the current maximum.

    New codes are sorted and numbered in one ordered window: they are region
    codes, a dimension, so the window holds a handful of rows. Codes already
    present never get a second row, so running the job on its output adds nothing.
    """
    used = (
        catalog.select("region_code")
        .unionByName(weights.select("region_code"))
        .where(F.col("region_code").isNotNull())
        .distinct()
    )
    new = used.join(regions.select("region_code"), "region_code", "left_anti")
    top = regions.agg(F.coalesce(F.max("region_key"), F.lit(0))).first()[0]
    keyed = new.select(
        (F.lit(top) + F.row_number().over(Window.orderBy("region_code"))).cast("int").alias("region_key"),
        F.col("region_code").alias("region_name"),
        "region_code",
    )
    return regions.select("region_key", "region_name", "region_code").unionByName(keyed)


def seed_dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region dimension extended with every region code the catalog and weights use."""
    from fuelstar.plans.publish import publish

    t = Tables(spark, data_dir)
    return publish(spark, extend_regions(t.region_seed, t.series_catalog, t.area_weights), "seed_dim_region", data_dir, "dim_region")


SEED_DIM_REGION_SQL = """
with used as (
  select distinct region_code from (select region_code from series_catalog union all select region_code from area_weights)
  where region_code is not null and region_code not in (select region_code from region_seed)),
top as (select coalesce(max(region_key), 0) as top from region_seed)
select region_key, region_name, region_code from region_seed
union all
select cast(top + row_number() over (order by region_code) as integer), region_code, region_code from used, top
"""


def calendar(spark: SparkSession) -> DataFrame:
    """The date dimension over exactly the days that the loads accept."""
    return dim_date(spark.range(1).select(*[F.lit(day).cast("date").alias(name) for day, name in ((CALENDAR_START, "first"), (CALENDAR_END, "last"))]))


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored days' calendar: every day that a fact row can have, with what the store has of each."""
    stored = Tables(spark, data_dir).observations.groupBy(F.col("period").alias("date")).agg(F.count("*").alias("n_facts"))
    return calendar(spark).join(stored, "date", "left").fillna(0, ["n_facts"])
