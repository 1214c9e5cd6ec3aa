"""Keeping series current by polling a paged API: each series is asked only for what is new, plus a lookback.

What has been got so far is kept as one folder of rows per poll. A series' progress,
the latest period got, follows from these rows, so values and progress can never
disagree, and a poll that stops half-way counts as if it had not begun.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.operators.merge import FACT_KEYS
from fuelstar.sources.paged_api import Fetch, read_requests
from fuelstar.sources.tables import BatchLog

# Days before the latest period that are asked for again, because values are still revised.
LOOKBACK_DAYS = {"daily": 21, "weekly": 28}
PAGE_LENGTH = 5000
FIRST_PERIOD = "0001-01-01"


class SeriesPoll:
    """Polls of the ``series`` (series_id, frequency) with their results under ``root``."""

    def __init__(self, spark: SparkSession, root: str, series: DataFrame, page_length: int = PAGE_LENGTH):
        self.spark, self.series, self.page_length = spark, series, page_length
        self.log = BatchLog(spark, f"{root.rstrip('/')}/polls")

    def rows(self) -> DataFrame:
        """Every row that a poll got: series_id, period, value, polled_at."""
        got = self.log.read()
        if got is None:
            return self.spark.createDataFrame(
                [], "series_id string, period date, value decimal(18,6), polled_at timestamp_ntz"
            )
        return got.drop("batch")

    def requests(self, end: str) -> DataFrame:
        """What to ask next: each series from its latest period less the lookback, or from the beginning."""
        latest = self.rows().groupBy("series_id").agg(F.max("period").alias("latest"))
        days = F.create_map(*[F.lit(x) for pair in LOOKBACK_DAYS.items() for x in pair])
        start = F.date_sub("latest", F.coalesce(F.try_element_at(days, F.col("frequency")), F.lit(max(LOOKBACK_DAYS.values()))))
        return self.series.join(latest, "series_id", "left").select(
            "series_id", F.coalesce(start.cast("string"), F.lit(FIRST_PERIOD)).alias("start"), F.lit(end).alias("end")
        )

    def poll(self, at: dt.datetime, fetch: Fetch) -> None:
        """Ask all series at the moment ``at``, unless that poll was finished before.

        A series of which any page fails keeps its values and progress as they were.
        """
        name = at.strftime("%Y%m%dT%H%M%S")
        if self.log.has(name):
            return
        answered = read_requests(self.requests(at.date().isoformat()), fetch, self.page_length).where(F.col("pos").isNotNull())
        rows = answered.select(
            "series_id",
            F.try_to_date("period", "yyyy-M-d").alias("period"),
            F.col("value").try_cast("decimal(18,6)").alias("value"),
            F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz").alias("polled_at"),
        )
        self.log.write(rows.where(F.col("period").isNotNull()), name)

    def values(self) -> DataFrame:
        """The value of every period ever got from the latest poll that got it, and how many polls did."""
        return self.rows().groupBy(*FACT_KEYS).agg(
            F.max_by("value", "polled_at").alias("value"),
            F.max("polled_at").alias("polled_at"),
            F.count_distinct("polled_at").cast("int").alias("fetches"),
        )


def run_polls(poll: SeriesPoll, moments: list[dt.datetime], fetch_at: Callable[[dt.datetime], Fetch]) -> DataFrame:
    """Make all polls of a schedule that have not been made yet, in order, and return the values got so far."""
    for at in sorted(moments):
        poll.poll(at, fetch_at(at))
    return poll.values()
