"""Jobs that read stored series the way the extract API serves them, and check their shape.

Per-series windows partition by ``series_id``. A series holds at most one row
per calendar day, so each window partition is bounded by the calendar span
(about 11,600 days), however much the store grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelstar.functions.dates import week_end_friday
from fuelstar.sources.tables import Tables

AS_OF = "2026-12-31"
BENCHMARK_SERIES = "HUBPX-D-0001"
# Lookback of the incremental fetch per frequency: (days back, most rows returned).
LOOKBACK = {"daily": (21, 21), "weekly": (28, 4)}
# Spacing beyond which consecutive periods leave a hole, per frequency.
GAP_DAYS = {"daily": 4, "weekly": 7}
# Days without a new period before a series counts as stale, per frequency.
STALE_DAYS = {"daily": 7, "weekly": 14}


def _per_frequency(mapping: dict, index: int | None = None):
    col = None
    for freq, val in mapping.items():
        v = val[index] if index is not None else val
        col = (F.when(F.col("frequency") == freq, v)) if col is None else col.when(F.col("frequency") == freq, v)
    return col


def trailing_window_extract(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Newest stored rows of each price and storage series inside its lookback window as of ``as_of``."""
    t = Tables(spark, data_dir)
    catalog = t.series_catalog.where(F.col("source").isin("price", "storage")).select(
        "series_id", _per_frequency(LOOKBACK, 0).alias("days"), _per_frequency(LOOKBACK, 1).alias("limit")
    )
    day = F.lit(as_of).cast("date")
    rows = t.observations.join(catalog, "series_id").where(
        F.col("period").between(F.date_sub(day, F.col("days")), day)
    )
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("series_id").orderBy(F.desc("period"))))
    return ranked.where(F.col("rank") <= F.col("limit")).select("series_id", "period", "value", F.col("rank").cast("int"))


TRAILING_WINDOW_EXTRACT_SQL = """
with cat as (
  select series_id,
         case frequency when 'daily' then 21 when 'weekly' then 28 end as days,
         case frequency when 'daily' then 21 when 'weekly' then 4 end as lim
  from series_catalog where source in ('price', 'storage')
), r as (
  select o.series_id, o.period, o.value, c.lim,
         row_number() over (partition by o.series_id order by o.period desc) as rank
  from observations o join cat c using (series_id)
  where o.period between date '2026-12-31' - c.days * interval 1 day and date '2026-12-31'
)
select series_id, period, value, cast(rank as integer) as rank from r where rank <= lim
"""


def latest_n_per_series(spark: SparkSession, data_dir: str, n: int = 21) -> DataFrame:
    """The newest ``n`` stored rows of every series, newest first (rank 1)."""
    obs = Tables(spark, data_dir).observations
    ranked = obs.withColumn("rank", F.row_number().over(Window.partitionBy("series_id").orderBy(F.desc("period"))))
    return ranked.where(F.col("rank") <= n).select("series_id", "period", "value", F.col("rank").cast("int"))


LATEST_N_PER_SERIES_SQL = """
select series_id, period, value, cast(rank as integer) as rank from (
  select series_id, period, value, row_number() over (partition by series_id order by period desc) as rank
  from observations) where rank <= 21
"""


def offset_page(
    spark: SparkSession, data_dir: str, series: str = BENCHMARK_SERIES, offset: int = 10, length: int = 5000
) -> DataFrame:
    """Rows ``offset+1 .. offset+length`` of one series in newest-first order, with 0-based ``pos``."""
    obs = Tables(spark, data_dir).observations.where(F.col("series_id") == series)
    ranked = obs.withColumn("pos", (F.row_number().over(Window.partitionBy("series_id").orderBy(F.desc("period"))) - 1))
    return ranked.where((F.col("pos") >= offset) & (F.col("pos") < offset + length)).select(
        F.col("pos").cast("int"), "period", "value"
    )


OFFSET_PAGE_SQL = """
select cast(pos as integer) as pos, period, value from (
  select period, value, row_number() over (order by period desc) - 1 as pos
  from observations where series_id = 'HUBPX-D-0001') where pos >= 10 and pos < 5010
"""


def series_range_filter(
    spark: SparkSession, data_dir: str, series: str = BENCHMARK_SERIES, start: str = "2020-01-01", end: str = AS_OF
) -> DataFrame:
    """One series' stored rows with period in [start, end]; the filters reach the Parquet scan."""
    obs = Tables(spark, data_dir).observations
    return obs.where(
        (F.col("series_id") == series) & F.col("period").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    ).select("period", "value")


SERIES_RANGE_FILTER_SQL = """
select period, value from observations
where series_id = 'HUBPX-D-0001' and period between date '2020-01-01' and date '2026-12-31'
"""


def non_friday_weekly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weekly-series rows whose period is not a Friday, with the Friday that ends their week."""
    t = Tables(spark, data_dir)
    weekly = t.series_catalog.where(F.col("frequency") == "weekly").select("series_id")
    rows = t.observations.join(weekly, "series_id", "left_semi").where(F.dayofweek("period") != 6)
    return rows.select(
        "series_id", "period", F.date_format("period", "EEEE").alias("weekday"),
        week_end_friday(F.col("period")).alias("expected_period"),
    )


NON_FRIDAY_WEEKLY_ROWS_SQL = """
select o.series_id, o.period, dayname(o.period) as weekday,
       cast(o.period + ((5 - dayofweek(o.period) + 7) % 7) * interval 1 day as date) as expected_period
from observations o join series_catalog c using (series_id)
where c.frequency = 'weekly' and dayofweek(o.period) <> 5
"""


def series_freshness(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """How current each catalogued series is in the store and in the landed files, and whether it is stale."""
    t = Tables(spark, data_dir)
    stored = t.observations.groupBy("series_id").agg(F.max("period").alias("last_stored"))
    landed = t.landed_extracts.groupBy("series_id").agg(F.max("modified").alias("last_landed"))
    rows = t.series_catalog.select("series_id", "frequency").join(stored, "series_id", "left").join(
        landed, "series_id", "left"
    )
    lag = F.datediff(F.lit(as_of).cast("date"), F.col("last_stored"))
    return rows.select(
        "series_id", "frequency", "last_stored", lag.cast("int").alias("lag_days"), "last_landed",
        (F.col("last_stored").isNull() | F.coalesce(lag > _per_frequency(STALE_DAYS), F.lit(False))).alias("stale"),
    )


SERIES_FRESHNESS_SQL = """
with s as (select series_id, max(period) as last_stored from observations group by 1),
     l as (select series_id, max(modified) as last_landed from landed_extracts group by 1)
select c.series_id, c.frequency, s.last_stored,
       cast(date '2026-12-31' - s.last_stored as integer) as lag_days, l.last_landed,
       s.last_stored is null
         or coalesce((date '2026-12-31' - s.last_stored) >
                     case c.frequency when 'daily' then 7 when 'weekly' then 14 end, false) as stale
from series_catalog c left join s using (series_id) left join l using (series_id)
"""


def series_gap_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in every stored series wider than its normal spacing."""
    t = Tables(spark, data_dir)
    rows = t.observations.join(t.series_catalog.select("series_id", "frequency"), "series_id")
    nxt = F.lead("period").over(Window.partitionBy("series_id").orderBy("period"))
    pairs = rows.select("series_id", "frequency", F.col("period").alias("gap_after"), nxt.alias("gap_before"))
    span = F.datediff("gap_before", "gap_after")
    return pairs.where(span > _per_frequency(GAP_DAYS)).select(
        "series_id", "gap_after", "gap_before", (span - 1).cast("int").alias("missing_days")
    )


SERIES_GAP_DETECTION_SQL = """
with p as (
  select o.series_id, c.frequency, o.period as gap_after,
         lead(o.period) over (partition by o.series_id order by o.period) as gap_before
  from observations o join series_catalog c using (series_id))
select series_id, gap_after, gap_before, cast(gap_before - gap_after - 1 as integer) as missing_days
from p where (gap_before - gap_after) > case frequency when 'daily' then 4 when 'weekly' then 7 end
"""
