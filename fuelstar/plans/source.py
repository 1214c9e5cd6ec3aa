"""The paged API reader as a job: replay every recorded backfill request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelstar.sources.paged_api import RecordedPages, read_requests
from fuelstar.sources.tables import Tables


def whole_series(read: DataFrame) -> DataFrame:
    """Drop every series of which any request failed."""
    failed = F.max(F.col("pos").isNull()).over(Window.partitionBy("series_id"))
    return read.withColumn("_failed", failed).where(~F.col("_failed")).drop("_failed")


def paged_series_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every backfill request of the recorded API pages in parallel, page by page."""
    requests = Tables(spark, data_dir).api_pages.where(F.col("mode") == "backfill").select(
        "series_id", F.col("start_period").alias("start"), F.col("end_period").alias("end"), F.col("page_length").alias("length")
    ).distinct()
    return whole_series(read_requests(requests, RecordedPages(f"{data_dir.rstrip('/')}/api_pages.parquet")))
