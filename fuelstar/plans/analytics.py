"""Analysis jobs over the fact store: weekly roll-ups, changes, seasons, anomalies and fitted models.

Every job reads ``observations`` and ``series_catalog``. Windows partition by
series (bounded by the calendar, see ``fuelstar.plans.series``); models are fitted
from sufficient statistics that aggregate map-side, so only a handful of sums per
series ever meet in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelstar.functions.dates import week_end_friday, week_of_year
from fuelstar.plans.series import BENCHMARK_SERIES
from fuelstar.sources.tables import Tables

VALUE = "decimal(18,6)"


def _series(t: Tables, *sources: str, frequency: str | None = None) -> DataFrame:
    cat = t.series_catalog.where(F.col("source").isin(*sources))
    if frequency:
        cat = cat.where(F.col("frequency") == frequency)
    return cat.select("series_id", "region_code", "source", "frequency")


def series_values(t: Tables, *sources: str, frequency: str | None = None) -> DataFrame:
    """Non-null observations of the catalog series of ``sources``, with their catalog columns."""
    return t.observations.where(F.col("value").isNotNull()).join(_series(t, *sources, frequency=frequency), "series_id")


def _safe_corr(x: str, y: str) -> Column:
    """Pearson correlation, null when either side has no variance."""
    return F.when((F.var_samp(x) > 0) & (F.var_samp(y) > 0), F.corr(x, y))


# --- weekly price -----------------------------------------------------------------


def weekly_prices(t: Tables) -> DataFrame:
    rows = t.observations.join(_series(t, "price", frequency="daily"), "series_id")
    weekly = rows.groupBy("series_id", week_end_friday(F.col("period")).alias("week_end")).agg(
        F.avg(F.col("value").cast("double")).alias("avg_value"),
        F.count("value").cast("int").alias("days"),
        F.count(F.when(F.col("value").isNull(), 1)).cast("int").alias("null_days"),
    )
    return weekly.where(F.col("days") > 0)


def weekly_price_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily price series rolled up to Saturday-to-Friday weeks keyed by the Friday."""
    return weekly_prices(Tables(spark, data_dir))


WEEKLY_PRICE_AVERAGE_SQL = """
select o.series_id,
       cast(o.period + ((5 - dayofweek(o.period) + 7) % 7) * interval 1 day as date) as week_end,
       avg(cast(o.value as double)) as avg_value,
       cast(count(o.value) as integer) as days,
       cast(count(*) filter (where o.value is null) as integer) as null_days
from observations o join series_catalog c using (series_id)
where c.source = 'price' and c.frequency = 'daily'
group by 1, 2 having count(o.value) > 0
"""


def weekly_price_changes(t: Tables) -> DataFrame:
    w = Window.partitionBy("series_id").orderBy("week_end")
    weekly = weekly_prices(t).select(
        "series_id", "week_end", "avg_value",
        F.lag("avg_value").over(w).alias("prev"), F.lag("week_end").over(w).alias("prev_week"),
    )
    consecutive = F.datediff("week_end", "prev_week") == 7
    change = F.when(consecutive, F.col("avg_value") - F.col("prev"))
    return weekly.select(
        "series_id", "week_end", "avg_value", change.alias("change"),
        F.when(consecutive & (F.col("prev") != 0), change / F.col("prev") * 100).alias("pct_change"),
    )


def price_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week movement of each daily price series' weekly average."""
    return weekly_price_changes(Tables(spark, data_dir))


PRICE_WEEKLY_CHANGE_SQL = f"""
with w as ({WEEKLY_PRICE_AVERAGE_SQL}),
l as (select *, lag(avg_value) over (partition by series_id order by week_end) as prev,
             lag(week_end) over (partition by series_id order by week_end) as prev_week from w)
select series_id, week_end, avg_value,
       case when week_end - prev_week = 7 then avg_value - prev end as change,
       case when week_end - prev_week = 7 and prev <> 0 then (avg_value - prev) / prev * 100 end as pct_change
from l
"""


# --- the weekly panel -----------------------------------------------------------------


def energy_panel(t: Tables) -> DataFrame:
    """Storage level and change, regional HDD and benchmark weekly price per storage series and Friday."""
    storage = series_values(t, "storage")
    w = Window.partitionBy("series_id").orderBy("period")
    levels = storage.select(
        "series_id", "region_code", "period", F.col("value").alias("level"),
        (F.col("value") - F.lag("value").over(w)).cast(VALUE).alias("change"),
    ).where(F.dayofweek("period") == 6)
    hdd = t.observations.where(F.col("value").isNotNull() & F.col("series_id").startswith("HDD-")).select(
        F.col("series_id").alias("hdd_series"), F.col("period"), F.col("value").alias("hdd")
    )
    price = (
        t.observations.where((F.col("series_id") == BENCHMARK_SERIES) & F.col("value").isNotNull())
        .groupBy(week_end_friday(F.col("period")).alias("period"))
        .agg(F.avg(F.col("value").cast("double")).alias("price"))
    )
    joined = levels.withColumn("hdd_series", F.concat(F.lit("HDD-"), F.col("region_code"))).join(
        hdd, ["hdd_series", "period"]
    ).join(price, "period")
    return joined.select(
        "series_id", "region_code", F.col("period").alias("week_end"), "level", "change",
        F.col("hdd").cast(VALUE).alias("hdd"), "price",
    )


def weekly_energy_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage level and change, regional heating degree days and benchmark weekly price on each Friday."""
    return energy_panel(Tables(spark, data_dir))


WEEKLY_ENERGY_PANEL_SQL = """
with s as (
  select o.series_id, c.region_code, o.period, o.value as level,
         o.value - lag(o.value) over (partition by o.series_id order by o.period) as change
  from observations o join series_catalog c using (series_id)
  where c.source = 'storage' and o.value is not null),
h as (select series_id, period, value from observations where value is not null),
p as (select cast(period + ((5 - dayofweek(period) + 7) % 7) * interval 1 day as date) as week_end,
             avg(cast(value as double)) as price
      from observations where series_id = 'HUBPX-D-0001' and value is not null group by 1)
select s.series_id, s.region_code, s.period as week_end, s.level,
       cast(s.change as decimal(18,6)) as change, h.value as hdd, p.price
from s join h on h.series_id = 'HDD-' || s.region_code and h.period = s.period
       join p on p.week_end = s.period
where dayofweek(s.period) = 5
"""


def storage_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each storage level minus the previous stored level, with the day gap between them."""
    rows = series_values(Tables(spark, data_dir), "storage")
    w = Window.partitionBy("series_id").orderBy("period")
    return rows.select(
        "series_id", "period", "value",
        (F.col("value") - F.lag("value").over(w)).cast(VALUE).alias("change"),
        F.datediff("period", F.lag("period").over(w)).cast("int").alias("gap_days"),
    )


STORAGE_WEEKLY_CHANGE_SQL = """
select o.series_id, o.period, o.value,
       cast(o.value - lag(o.value) over (partition by o.series_id order by o.period) as decimal(18,6)) as change,
       cast(o.period - lag(o.period) over (partition by o.series_id order by o.period) as integer) as gap_days
from observations o join series_catalog c using (series_id)
where c.source = 'storage' and o.value is not null
"""


def _panel_pairs(t: Tables) -> DataFrame:
    """Panel rows with a storage change, plus the price change against the row 7 days earlier."""
    panel = energy_panel(t)
    prior = panel.select("series_id", F.date_add("week_end", 7).alias("week_end"), F.col("price").alias("prior_price"))
    pairs = panel.where(F.col("change").isNotNull()).join(prior, ["series_id", "week_end"], "left")
    return pairs.select(
        "series_id", "week_end", F.col("hdd").cast("double").alias("hdd"), F.col("change").cast("double").alias("change"),
        (F.col("price") - F.col("prior_price")).alias("price_change"),
    )


def hdd_draw_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per storage series: correlation and slope of storage change on HDD, and HDD against price change."""
    pairs = _panel_pairs(Tables(spark, data_dir))
    priced = F.col("price_change").isNotNull()
    stats = pairs.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"),
        _safe_corr("hdd", "change").alias("corr_hdd_change"),
        F.regr_slope("change", "hdd").alias("slope_change_on_hdd"),
        F.count(F.when(priced, 1)).alias("n_price"),
        F.when(
            (F.var_samp(F.when(priced, F.col("hdd"))) > 0) & (F.var_samp("price_change") > 0),
            F.corr(F.when(priced, F.col("hdd")), F.col("price_change")),
        ).alias("corr_hdd_price"),
    )
    return stats.where(F.col("n") >= 10).select(
        "series_id", "n", "corr_hdd_change", "slope_change_on_hdd", "n_price",
        F.when(F.col("n_price") >= 10, F.col("corr_hdd_price")).alias("corr_hdd_price"),
    )


def _ols2(y: str, x1: str, x2: str) -> list[Column]:
    """Aggregates whose combination (see ``_ols2_solve``) gives an OLS fit of y on x1, x2 with intercept."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("my"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"),
        F.covar_pop(x1, x1).alias("s11"), F.covar_pop(x2, x2).alias("s22"), F.covar_pop(x1, x2).alias("s12"),
        F.covar_pop(x1, y).alias("s1y"), F.covar_pop(x2, y).alias("s2y"), F.covar_pop(y, y).alias("syy"),
    ]


def _ols2_solve() -> list[Column]:
    s11, s22, s12, s1y, s2y, syy = (F.col(c) for c in ("s11", "s22", "s12", "s1y", "s2y", "syy"))
    det = s11 * s22 - s12 * s12
    regular = (det > F.lit(1e-12) * s11 * s22) & (s11 > 0) & (s22 > 0)
    b1 = (s22 * s1y - s12 * s2y) / det
    b2 = (s11 * s2y - s12 * s1y) / det
    intercept = F.col("my") - b1 * F.col("m1") - b2 * F.col("m2")
    r2 = F.when(syy > 0, (b1 * s1y + b2 * s2y) / syy)
    return [
        F.when(regular, intercept).alias("intercept"),
        F.when(regular, b1).alias("b_hdd"),
        F.when(regular, b2).alias("b_price"),
        F.when(regular, r2).alias("r2"),
    ]


def storage_draw_regression(spark: SparkSession, data_dir: str, min_rows: int = 20) -> DataFrame:
    """OLS of weekly storage change on regional HDD and the week's price change, per storage series."""
    pairs = _panel_pairs(Tables(spark, data_dir)).where(F.col("price_change").isNotNull())
    stats = pairs.groupBy("series_id").agg(*_ols2("change", "hdd", "price_change"))
    return stats.where(F.col("n") >= min_rows).select("series_id", "n", *_ols2_solve())


LAGS = (0, 1, 2, 3, 4)


def draw_price_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each region's HDD with the benchmark's weekly price change 0 to 4 weeks later."""
    t = Tables(spark, data_dir)
    hdd = series_values(t, "heating").select("region_code", "period", F.col("value").cast("double").alias("hdd"))
    lagged = hdd.select("region_code", "period", "hdd", F.explode(F.array(*[F.lit(k) for k in LAGS])).alias("lag_weeks"))
    moves = weekly_price_changes(t).where(
        (F.col("series_id") == BENCHMARK_SERIES) & F.col("change").isNotNull()
    ).select("week_end", "change")
    pairs = lagged.withColumn("week_end", F.date_add("period", F.col("lag_weeks") * 7)).join(moves, "week_end")
    stats = pairs.groupBy("region_code", "lag_weeks").agg(
        F.count(F.lit(1)).alias("n"), _safe_corr("hdd", "change").alias("corr")
    )
    # Every heating region and lag appears, with n = 0 when nothing pairs up.
    base = _series(t, "heating").select(
        "region_code", F.explode(F.array(*[F.lit(k) for k in LAGS])).alias("lag_weeks")
    ).distinct()
    joined = base.join(stats, ["region_code", "lag_weeks"], "left")
    return joined.select(
        "region_code", F.col("lag_weeks").cast("int"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("n") >= 10, F.col("corr")).alias("corr"),
    )


# --- degree-day climatology -----------------------------------------------------------


def _degree_days(t: Tables) -> DataFrame:
    return series_values(t, "heating", "cooling").withColumn("week_of_year", week_of_year(F.col("period")))


def degree_day_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, count and extremes of every degree-day series for each week of the year."""
    rows = _degree_days(Tables(spark, data_dir))
    return rows.groupBy("series_id", "week_of_year").agg(
        F.avg(F.col("value").cast("double")).alias("normal"),
        F.count(F.lit(1)).cast("int").alias("years"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


DEGREE_DAY_NORMALS_SQL = """
select o.series_id, cast((dayofyear(o.period) - 1) // 7 + 1 as integer) as week_of_year,
       avg(cast(o.value as double)) as normal, cast(count(*) as integer) as years,
       min(o.value) as min_value, max(o.value) as max_value
from observations o join series_catalog c using (series_id)
where c.source in ('heating', 'cooling') and o.value is not null
group by 1, 2
"""


def degree_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure of each degree-day week from its week-of-year normal, as a value and a z-score."""
    rows = _degree_days(Tables(spark, data_dir))
    group = Window.partitionBy("series_id", "week_of_year")
    v = F.col("value").cast("double")
    scored = rows.select(
        "series_id", "period", "value",
        (v - F.avg(v).over(group)).alias("anomaly"),
        F.stddev_samp(v).over(group).alias("sd"),
        F.count(F.lit(1)).over(group).alias("k"),
    )
    z = F.when((F.col("k") >= 2) & (F.col("sd") > 0), F.col("anomaly") / F.col("sd"))
    return scored.select(
        "series_id", "period", "value", "anomaly", z.alias("z"), F.coalesce(F.abs(z) >= 2, F.lit(False)).alias("unusual")
    )


DEGREE_DAY_ANOMALIES_SQL = """
with r as (
  select o.series_id, o.period, o.value, (dayofyear(o.period) - 1) // 7 + 1 as woy
  from observations o join series_catalog c using (series_id)
  where c.source in ('heating', 'cooling') and o.value is not null),
s as (
  select *, cast(value as double) - avg(cast(value as double)) over (partition by series_id, woy) as anomaly,
         stddev_samp(cast(value as double)) over (partition by series_id, woy) as sd,
         count(*) over (partition by series_id, woy) as k from r)
select series_id, period, value, anomaly,
       case when k >= 2 and sd > 0 then anomaly / sd end as z,
       coalesce(abs(case when k >= 2 and sd > 0 then anomaly / sd end) >= 2, false) as unusual
from s
"""


def storage_vs_five_year_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each storage level against the same week's average over the five previous calendar years."""
    rows = series_values(Tables(spark, data_dir), "storage").select(
        "series_id", "period", "value", week_of_year(F.col("period")).alias("woy"), F.year("period").alias("year")
    )
    frame = Window.partitionBy("series_id", "woy").orderBy("year").rangeBetween(-5, -1)
    v = F.col("value").cast("double")
    scored = rows.select(
        "series_id", "period", "value", F.avg(v).over(frame).alias("avg_5y"), F.count(v).over(frame).alias("years_used")
    )
    avg5 = F.when(F.col("years_used") > 0, F.col("avg_5y"))
    diff = F.col("value").cast("double") - avg5
    return scored.select(
        "series_id", "period", "value", avg5.alias("avg_5y"), F.col("years_used").cast("int"),
        diff.alias("diff"), F.when(avg5 != 0, diff / avg5 * 100).alias("pct"),
    )


STORAGE_VS_FIVE_YEAR_AVERAGE_SQL = """
with r as (
  select o.series_id, o.period, o.value, (dayofyear(o.period) - 1) // 7 + 1 as woy, year(o.period) as yr
  from observations o join series_catalog c using (series_id)
  where c.source = 'storage' and o.value is not null),
a as (
  select x.series_id, x.period, avg(cast(y.value as double)) as avg_5y, count(y.value) as years_used
  from r x left join r y on y.series_id = x.series_id and y.woy = x.woy and y.yr between x.yr - 5 and x.yr - 1
  group by 1, 2)
select r.series_id, r.period, r.value, case when a.years_used > 0 then a.avg_5y end as avg_5y,
       cast(a.years_used as integer) as years_used,
       cast(r.value as double) - case when a.years_used > 0 then a.avg_5y end as diff,
       case when a.years_used > 0 and a.avg_5y <> 0
            then (cast(r.value as double) - a.avg_5y) / a.avg_5y * 100 end as pct
from r join a using (series_id, period)
"""


# --- price behaviour -----------------------------------------------------------------


def price_rolling_volatility(spark: SparkSession, data_dir: str, window: int = 20) -> DataFrame:
    """Twenty-day rolling volatility of each daily price series from daily log returns."""
    rows = series_values(Tables(spark, data_dir), "price", frequency="daily").where(F.col("value") > 0)
    order = Window.partitionBy("series_id").orderBy("period")
    rets = rows.select(
        "series_id", "period", F.ln(F.col("value").cast("double") / F.lag("value").over(order).cast("double")).alias("ret")
    )
    frame = order.rowsBetween(-(window - 1), 0)
    vol = F.when(F.count("ret").over(frame) == window, F.stddev_samp("ret").over(frame))
    scored = rets.select("series_id", "period", "ret", vol.alias("vol_20"))
    return scored.select("*", (F.col("vol_20") * math.sqrt(252)).alias("annualised"))


PRICE_ROLLING_VOLATILITY_SQL = """
with r as (
  select o.series_id, o.period,
         ln(cast(o.value as double) / cast(lag(o.value) over (partition by o.series_id order by o.period) as double)) as ret
  from observations o join series_catalog c using (series_id)
  where c.source = 'price' and c.frequency = 'daily' and o.value > 0),
v as (
  select *, case when count(ret) over w = 20 then stddev_samp(ret) over w end as vol_20
  from r window w as (partition by series_id order by period rows between 19 preceding and current row))
select series_id, period, ret, vol_20, vol_20 * sqrt(252) as annualised from v
"""


def monthly_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly open, high, low, close, mean and count of every price series."""
    rows = series_values(Tables(spark, data_dir), "price")
    return rows.groupBy("series_id", F.trunc("period", "month").alias("month")).agg(
        F.min_by("value", "period").alias("first_value"),
        F.max_by("value", "period").alias("last_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg(F.col("value").cast("double")).alias("avg_value"),
        F.count(F.lit(1)).cast("int").alias("n"),
    )


MONTHLY_PRICE_SUMMARY_SQL = """
select o.series_id, cast(date_trunc('month', o.period) as date) as month,
       arg_min(o.value, o.period) as first_value, arg_max(o.value, o.period) as last_value,
       min(o.value) as min_value, max(o.value) as max_value, avg(cast(o.value as double)) as avg_value,
       cast(count(*) as integer) as n
from observations o join series_catalog c using (series_id)
where c.source = 'price' and o.value is not null
group by 1, 2
"""


def price_spike_days(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Days on which a price series moved more than ``threshold`` percent from its previous stored value."""
    rows = series_values(Tables(spark, data_dir), "price")
    order = Window.partitionBy("series_id").orderBy("period")
    prev = rows.select(
        "series_id", "period", "value", F.lag("period").over(order).alias("prev_period"),
        F.lag("value").over(order).alias("prev_value"),
    )
    pct = (F.col("value").cast("double") - F.col("prev_value").cast("double")) / F.col("prev_value").cast("double") * 100
    moved = prev.where(F.col("prev_value").isNotNull() & (F.col("prev_value") != 0)).select(
        "series_id", "period", "prev_period", "value", pct.alias("pct_change")
    )
    return moved.where(F.abs("pct_change") > threshold)


PRICE_SPIKE_DAYS_SQL = """
with p as (
  select o.series_id, o.period, o.value,
         lag(o.period) over (partition by o.series_id order by o.period) as prev_period,
         lag(o.value) over (partition by o.series_id order by o.period) as prev_value
  from observations o join series_catalog c using (series_id)
  where c.source = 'price' and o.value is not null),
q as (select series_id, period, prev_period, value,
             (cast(value as double) - cast(prev_value as double)) / cast(prev_value as double) * 100 as pct_change
      from p where prev_value is not null and prev_value <> 0)
select * from q where abs(pct_change) > 10
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate yearly median and 90th percentile of every price series (rank error 1/accuracy)."""
    rows = series_values(Tables(spark, data_dir), "price")
    q = rows.groupBy("series_id", F.year("period").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", [0.5, 0.9], accuracy).alias("q")
    )
    return q.select(
        "series_id", F.col("year").cast("int"), "n",
        F.col("q")[0].cast(VALUE).alias("p50"), F.col("q")[1].cast(VALUE).alias("p90"),
    )


# --- heating seasons --------------------------------------------------------------------


def _heating_season(day: Column) -> Column:
    """Season year of a heating season (Nov 1 to Mar 31); null outside one."""
    m = F.month(day)
    return F.when(m >= 11, F.year(day)).when(m <= 3, F.year(day) - 1)


def heating_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and heating season: total HDD, the peak week and the benchmark's mean price."""
    t = Tables(spark, data_dir)
    hdd = series_values(t, "heating").withColumn("season", _heating_season(F.col("period"))).where(F.col("season").isNotNull())
    seasons = hdd.groupBy("region_code", "season").agg(
        F.count(F.lit(1)).cast("int").alias("weeks"),
        F.sum("value").cast("decimal(28,6)").alias("total_hdd"),
        F.min_by("period", F.struct(-F.col("value"), F.col("period"))).alias("peak_week"),
    )
    price = (
        t.observations.where((F.col("series_id") == BENCHMARK_SERIES) & F.col("value").isNotNull())
        .withColumn("season", _heating_season(F.col("period")))
        .where(F.col("season").isNotNull())
        .groupBy("season")
        .agg(F.avg(F.col("value").cast("double")).alias("avg_price"))
    )
    return seasons.join(price, "season", "left").select(
        "region_code", F.col("season").cast("int"), "weeks", "total_hdd", "peak_week", "avg_price"
    )


HEATING_SEASON_SUMMARY_SQL = """
with h as (
  select c.region_code, o.period, o.value,
         case when month(o.period) >= 11 then year(o.period) when month(o.period) <= 3 then year(o.period) - 1 end as season
  from observations o join series_catalog c using (series_id)
  where c.source = 'heating' and o.value is not null),
s as (select region_code, season, cast(count(*) as integer) as weeks, cast(sum(value) as decimal(28,6)) as total_hdd,
             arg_min(period, (-value, period)) as peak_week
      from h where season is not null group by 1, 2),
p as (select case when month(period) >= 11 then year(period) when month(period) <= 3 then year(period) - 1 end as season,
             avg(cast(value as double)) as avg_price
      from observations where series_id = 'HUBPX-D-0001' and value is not null group by 1)
select s.region_code, cast(s.season as integer) as season, s.weeks, s.total_hdd, s.peak_week, p.avg_price
from s left join p using (season)
"""


def coldest_weeks_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest heating degree-day weeks of every heating series (ties: earlier period first)."""
    rows = series_values(Tables(spark, data_dir), "heating")
    rank = F.row_number().over(Window.partitionBy("series_id").orderBy(F.desc("value"), F.asc("period")))
    return rows.select("series_id", rank.alias("rank"), "period", "value").where(F.col("rank") <= k).select(
        "series_id", F.col("rank").cast("int"), "period", "value"
    )


COLDEST_WEEKS_TOP10_SQL = """
select series_id, cast(rank as integer) as rank, period, value from (
  select o.series_id, o.period, o.value,
         row_number() over (partition by o.series_id order by o.value desc, o.period) as rank
  from observations o join series_catalog c using (series_id)
  where c.source = 'heating' and o.value is not null) where rank <= 10
"""


def cumulative_season_hdd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running HDD total of each heating series since July 1 of its heating year."""
    rows = series_values(Tables(spark, data_dir), "heating")
    start_year = F.when(F.month("period") >= 7, F.year("period")).otherwise(F.year("period") - 1)
    with_start = rows.withColumn("season_start", F.make_date(start_year, F.lit(7), F.lit(1)))
    frame = Window.partitionBy("series_id", "season_start").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return with_start.select(
        "series_id", "period", "season_start", "value", F.sum("value").over(frame).cast("decimal(28,6)").alias("cumulative")
    )


CUMULATIVE_SEASON_HDD_SQL = """
with h as (
  select o.series_id, o.period, o.value,
         make_date(case when month(o.period) >= 7 then year(o.period) else year(o.period) - 1 end, 7, 1) as season_start
  from observations o join series_catalog c using (series_id)
  where c.source = 'heating' and o.value is not null)
select series_id, period, season_start, value,
       cast(sum(value) over (partition by series_id, season_start order by period
                             rows between unbounded preceding and current row) as decimal(28,6)) as cumulative
from h
"""


def degree_days_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each degree-day week against the same series 364 days earlier."""
    t = Tables(spark, data_dir)
    rows = series_values(t, "heating", "cooling").select("series_id", "period", "value")
    prior = t.observations.select(
        "series_id", F.date_add("period", 364).alias("period"), F.col("value").alias("prior_value")
    )
    joined = rows.join(prior, ["series_id", "period"], "left")
    return joined.select(
        "series_id", "period", "value", "prior_value", (F.col("value") - F.col("prior_value")).cast(VALUE).alias("change")
    )


DEGREE_DAYS_YEAR_OVER_YEAR_SQL = """
select o.series_id, o.period, o.value, p.value as prior_value, cast(o.value - p.value as decimal(18,6)) as change
from observations o join series_catalog c using (series_id)
left join observations p on p.series_id = o.series_id and p.period = o.period - 364
where c.source in ('heating', 'cooling') and o.value is not null
"""
