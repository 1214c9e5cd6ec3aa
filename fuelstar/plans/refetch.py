"""What to request again: the fewest date ranges that close holes, refresh stale series and repeat failed requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelstar.functions.dates import parse_iso_date
from fuelstar.plans.api import judge_requests
from fuelstar.plans.series import AS_OF, series_freshness, series_gap_detection
from fuelstar.sources.tables import Tables

REASONS = ("failed", "gap", "stale")


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges (series_id, start, end, reason) of one series that overlap or adjoin.

    Ranges with the same start are combined first, which leaves at most one row
    per calendar day and series for the ordered pass.
    """
    by_start = ranges.where(F.col("end") >= F.col("start")).groupBy("series_id", "start").agg(
        F.max("end").alias("end"), *[F.max(F.col("reason") == r).alias(r) for r in REASONS]
    )
    order = Window.partitionBy("series_id").orderBy("start")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= F.date_add(reached, 1), 0).otherwise(1)
    numbered = by_start.withColumn("opens", opens).withColumn("range", F.sum("opens").over(order))
    merged = numbered.groupBy("series_id", "range").agg(
        F.min("start").alias("start_period"), F.max("end").alias("end_period"), *[F.max(r).alias(r) for r in REASONS]
    )
    return merged.select(
        "series_id", "start_period", "end_period",
        (F.datediff("end_period", "start_period") + 1).cast("int").alias("days"),
        F.concat_ws(",", *[F.when(F.col(r), F.lit(r)) for r in REASONS]).alias("reasons"),
    )


def plan_refetch(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The fewest date ranges to fetch again for each price and storage series, with the reasons for each."""
    t = Tables(spark, data_dir)
    catalog = t.series_catalog.where(F.col("source").isin("price", "storage")).select("series_id", "first_period")
    gaps = series_gap_detection(spark, data_dir).select(
        "series_id", F.date_add("gap_after", 1).alias("start"), F.date_sub("gap_before", 1).alias("end"),
        F.lit("gap").alias("reason"),
    )
    stale = series_freshness(spark, data_dir, as_of).where("stale").join(catalog, "series_id").select(
        "series_id", F.coalesce(F.date_add("last_stored", 1), "first_period").alias("start"),
        F.lit(as_of).cast("date").alias("end"), F.lit("stale").alias("reason"),
    )
    failed = judge_requests(t.api_pages).where(F.col("reason").isNotNull()).select(
        "series_id", parse_iso_date(F.col("start_period")).alias("start"), parse_iso_date(F.col("end_period")).alias("end"),
        F.lit("failed").alias("reason"),
    )
    ranges = gaps.unionByName(stale).unionByName(failed)
    return merge_ranges(ranges.join(catalog, "series_id", "left_semi"))
