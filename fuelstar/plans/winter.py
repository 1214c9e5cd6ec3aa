"""Winter studies: how rare a cold week is, what cold does to storage and prices, and what is left in spring.

A week is cold when its degree days exceed the normal of its series for that
week of the year; winter runs from November to March.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelstar.functions.dates import week_of_year
from fuelstar.plans.analytics import DEGREE_DAY_NORMALS_SQL, WEEKLY_PRICE_AVERAGE_SQL, series_values, weekly_prices
from fuelstar.plans.reports import state_weekly_values
from fuelstar.plans.series import BENCHMARK_SERIES
from fuelstar.sources.tables import Tables


def _in_winter(day: Column) -> Column:
    return F.month(day).isin(11, 12, 1, 2, 3)


def heating_departures(t: Tables) -> DataFrame:
    """Every heating degree-day value of a winter week with its departure from the normal of that week of the year."""
    rows = series_values(t, "heating").withColumn("degree_days", F.col("value").cast("double"))
    normal = F.avg("degree_days").over(Window.partitionBy("series_id", week_of_year(F.col("period"))))
    return rows.select(
        "series_id", "region_code", "period", (F.col("degree_days") - normal).alias("excess")
    ).where(_in_winter(F.col("period")))


def cold_spells(t: Tables) -> DataFrame:
    """Runs of two or more cold weeks, each exactly seven days after the last.

    The weeks of a run share a weekday, so a stray value in between, reported on
    another day, does not break it. Stepping back seven days for every earlier
    cold week of that weekday lands on the same day for all weeks of a run.
    """
    cold = heating_departures(t).where(F.col("excess") > 0)
    order = Window.partitionBy("series_id", F.dayofweek("period")).orderBy("period")
    run = F.date_sub("period", (F.row_number().over(order) * 7).cast("int"))
    return (
        cold.withColumn("run", run)
        .groupBy("series_id", "region_code", "run")
        .agg(
            F.min("period").alias("start_week"),
            F.max("period").alias("end_week"),
            F.count(F.lit(1)).cast("int").alias("weeks"),
            F.sum("excess").alias("excess_hdd"),
        )
        .where(F.col("weeks") >= 2)
        .drop("run")
        .withColumn("before", F.date_sub("start_week", 7))
    )


def cold_spell_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every winter cold spell with the change of storage and benchmark price from the week before it to its end.

    Only storage series with a level on both days count. Where there are none, or
    a price is missing, the change is null.
    """
    t = Tables(spark, data_dir)
    spells = cold_spells(t)
    levels = series_values(t, "storage").select(F.col("series_id").alias("store"), "region_code", "period", "value")
    at_end = levels.select("store", "region_code", F.col("period").alias("end_week"), F.col("value").alias("end_level"))
    earlier = levels.select("store", F.col("period").alias("before"), F.col("value").alias("old_level"))
    storage = (
        spells.select("series_id", "region_code", "start_week", "end_week", "before")
        .join(at_end, ["region_code", "end_week"])
        .join(earlier, ["store", "before"])
        .groupBy("series_id", "start_week")
        .agg(
            F.count(F.lit(1)).cast("int").alias("storage_series"),
            (F.sum("end_level") - F.sum("old_level")).cast("decimal(28,6)").alias("storage_change"),
        )
    )
    price = weekly_prices(t).where(F.col("series_id") == BENCHMARK_SERIES)
    end_price = price.select(F.col("week_end").alias("end_week"), F.col("avg_value").alias("end_price"))
    old_price = price.select(F.col("week_end").alias("before"), F.col("avg_value").alias("old_price"))
    return (
        spells.join(storage, ["series_id", "start_week"], "left")
        .join(end_price, "end_week", "left")
        .join(old_price, "before", "left")
        .select(
            "series_id", "region_code", "start_week", "end_week", "weeks", "excess_hdd",
            F.coalesce("storage_series", F.lit(0)).alias("storage_series"), "storage_change",
            (F.col("end_price") - F.col("old_price")).alias("price_change"),
        )
    )


COLD_SPELL_IMPACT_SQL = f"""
with n as ({DEGREE_DAY_NORMALS_SQL}),
p as (select week_end, avg_value from ({WEEKLY_PRICE_AVERAGE_SQL}) where series_id = 'HUBPX-D-0001'),
cold as (
  select o.series_id, c.region_code, o.period, cast(o.value as double) - n.normal as excess
  from observations o join series_catalog c using (series_id)
  join n on n.series_id = o.series_id and n.week_of_year = (dayofyear(o.period) - 1) // 7 + 1
  where c.source = 'heating' and month(o.period) in (11, 12, 1, 2, 3) and o.value > n.normal),
firsts as (
  select series_id, region_code, period as start_week from cold a
  where not exists (select 1 from cold b where b.series_id = a.series_id and b.period = a.period - 7)),
ends as (
  select f.series_id, f.region_code, f.start_week, min(e.period) as end_week
  from firsts f join cold e on e.series_id = f.series_id and e.period >= f.start_week
       and (e.period - f.start_week) % 7 = 0
  where not exists (select 1 from cold b where b.series_id = e.series_id and b.period = e.period + 7)
  group by 1, 2, 3 having min(e.period) > f.start_week),
spells as (
  select s.series_id, s.region_code, s.start_week, s.end_week, cast(count(*) as integer) as weeks, sum(c.excess) as excess_hdd
  from ends s join cold c on c.series_id = s.series_id and c.period between s.start_week and s.end_week
       and (c.period - s.start_week) % 7 = 0
  group by 1, 2, 3, 4),
levels as (
  select o.series_id, c.region_code, o.period, o.value from observations o join series_catalog c using (series_id)
  where c.source = 'storage' and o.value is not null)
select s.series_id, s.region_code, s.start_week, s.end_week, s.weeks, s.excess_hdd,
       (select cast(count(*) as integer) from levels e join levels b on b.series_id = e.series_id and b.period = s.start_week - 7
        where e.region_code = s.region_code and e.period = s.end_week) as storage_series,
       (select cast(sum(e.value - b.value) as decimal(28,6)) from levels e
        join levels b on b.series_id = e.series_id and b.period = s.start_week - 7
        where e.region_code = s.region_code and e.period = s.end_week) as storage_change,
       e.avg_value - b.avg_value as price_change
from spells s left join p e on e.week_end = s.end_week left join p b on b.week_end = s.start_week - 7
"""


def regional_basis_in_cold_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each regional weekly price parts from the benchmark in cold winter weeks and in mild ones."""
    t = Tables(spark, data_dir)
    weekly = weekly_prices(t).select("series_id", "week_end", "avg_value")
    benchmark = weekly.where(F.col("series_id") == BENCHMARK_SERIES).select("week_end", F.col("avg_value").alias("national"))
    regional = weekly.where(F.col("series_id") != BENCHMARK_SERIES).join(
        t.series_catalog.select("series_id", "region_code"), "series_id"
    )
    weather = heating_departures(t).select(
        F.col("series_id").alias("heating_series"), F.col("period").alias("week_end"), (F.col("excess") > 0).alias("cold")
    )
    weeks = (
        regional.withColumn("heating_series", F.concat(F.lit("HDD-"), "region_code"))
        .join(weather, ["heating_series", "week_end"])
        .join(benchmark, "week_end")
        .withColumn("basis", F.col("avg_value") - F.col("national"))
    )
    cold, mild = F.when(F.col("cold"), F.col("basis")), F.when(~F.col("cold"), F.col("basis"))
    return (
        weeks.groupBy("series_id", "region_code")
        .agg(
            F.count(cold).cast("int").alias("cold_weeks"),
            F.count(mild).cast("int").alias("mild_weeks"),
            F.avg(cold).alias("cold_basis"),
            F.avg(mild).alias("mild_basis"),
        )
        .withColumn("premium", F.col("cold_basis") - F.col("mild_basis"))
    )


REGIONAL_BASIS_IN_COLD_WEEKS_SQL = f"""
with n as ({DEGREE_DAY_NORMALS_SQL}),
p as ({WEEKLY_PRICE_AVERAGE_SQL}),
w as (
  select p.series_id, c.region_code, p.avg_value - b.avg_value as basis, h.value > n.normal as cold
  from p join series_catalog c using (series_id)
  join p b on b.series_id = 'HUBPX-D-0001' and b.week_end = p.week_end
  join observations h on h.series_id = 'HDD-' || c.region_code and h.period = p.week_end and h.value is not null
  join n on n.series_id = h.series_id and n.week_of_year = (dayofyear(h.period) - 1) // 7 + 1
  where p.series_id <> 'HUBPX-D-0001' and month(p.week_end) in (11, 12, 1, 2, 3))
select series_id, region_code, cast(count(*) filter (where cold) as integer) as cold_weeks,
       cast(count(*) filter (where not cold) as integer) as mild_weeks,
       avg(basis) filter (where cold) as cold_basis, avg(basis) filter (where not cold) as mild_basis,
       avg(basis) filter (where cold) - avg(basis) filter (where not cold) as premium
from w group by 1, 2
"""


def _since_when(weeks: pd.DataFrame) -> pd.DataFrame:
    """One member's weeks with the latest earlier week that was at least as cold."""
    weeks = weeks.sort_values("week_end", ignore_index=True)
    # Earlier weeks colder than all after them, so the last one to reach a value is the answer.
    colder: list[tuple] = []
    since = []
    for week, value in zip(weeks["week_end"], weeks["value"]):
        while value is not None and colder and colder[-1][1] < value:
            colder.pop()
        since.append(colder[-1][0] if colder and value is not None else None)
        if value is not None:
            colder.append((week, value))
    return weeks.assign(since=pd.Series(since, dtype=object), earlier_weeks=range(len(weeks)))


def since_as_cold(weeks: DataFrame) -> DataFrame:
    """Add ``since``, the latest earlier week with an equal or higher value, and ``earlier_weeks`` to ``weeks``.

    ``weeks`` has one row per member and week_end, so a member's history is no longer
    than the calendar and is read in one pass. A week without a value has no
    ``since`` and is never one.
    """
    columns = "member string, week_end date, value decimal(6,2), since date, earlier_weeks int"
    return weeks.select("member", "week_end", "value").groupBy("member").applyInPandas(_since_when, columns)


def coldest_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Since when every state has not had a week as cold; no such week but earlier ones mean a record."""
    return since_as_cold(state_weekly_values(spark, data_dir).where(F.col("product") == "heating"))


def _years_before(day: str, years: str) -> Column:
    return F.add_months(day, -12 * F.col(years))


def winter_end_storage_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each storage series will hold on March 31 if the rest of the season goes as in earlier years.

    The level of a day is the newest one of the seven days up to it. Every earlier
    year with a level on both days gives one possible change until the season's end.
    """
    levels = series_values(Tables(spark, data_dir), "storage").select("series_id", "period", "value")
    latest = levels.groupBy("series_id").agg(
        F.min("period").alias("first"), F.max("period").alias("now"), F.max_by("value", "period").alias("level")
    )
    march = F.make_date(F.year("now"), F.lit(3), F.lit(31))
    seasons = latest.withColumn("season_end", F.when(F.col("now") <= march, march).otherwise(F.add_months(march, 12)))
    years = seasons.withColumn("ago", F.explode(F.sequence(F.lit(0), F.year("now") - F.year("first")))).where("ago > 0")
    days = years.select(
        "series_id",
        "ago",
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("at_end"), _years_before("season_end", "ago").alias("day")),
                F.struct(F.lit(False).alias("at_end"), _years_before("now", "ago").alias("day")),
            )
        ).alias("d"),
    )
    known = days.select(
        "series_id", "ago", "d.at_end", F.explode(F.sequence(F.date_sub("d.day", 6), F.col("d.day"))).alias("period")
    ).join(levels, ["series_id", "period"])
    newest = lambda at_end: F.max_by("value", F.when(F.col("at_end") == at_end, F.col("period")))
    changes = known.groupBy("series_id", "ago").agg((newest(True) - newest(False)).alias("change")).where("change is not null")
    spread = changes.groupBy("series_id").agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        F.min("change").alias("least"),
        F.avg(F.col("change").cast("double")).alias("usual"),
        F.max("change").alias("most"),
    )
    return seasons.join(spread, "series_id").select(
        "series_id",
        F.col("now").alias("period"),
        F.col("level").cast("decimal(18,6)").alias("level"),
        "season_end",
        "years",
        (F.col("level") + F.col("least")).cast("decimal(28,6)").alias("low"),
        (F.col("level").cast("double") + F.col("usual")).alias("mean"),
        (F.col("level") + F.col("most")).cast("decimal(28,6)").alias("high"),
    )


WINTER_END_STORAGE_OUTLOOK_SQL = """
with v as (
  select o.series_id, o.period, o.value from observations o join series_catalog c using (series_id)
  where c.source = 'storage' and o.value is not null),
l as (select series_id, max(period) as period, arg_max(value, period) as level from v group by 1),
s as (
  select *, make_date(year(period) + case when period > make_date(year(period), 3, 31) then 1 else 0 end, 3, 31) as season_end from l),
k as (
  select s.*, cast(season_end - to_years(cast(n as integer)) as date) as then_end, cast(period - to_years(cast(n as integer)) as date) as then_now
  from s, range(1, 100) r(n)),
c as (
  select series_id, period, level, season_end,
         (select arg_max(v.value, v.period) from v where v.series_id = k.series_id and v.period between k.then_end - 6 and k.then_end)
       - (select arg_max(v.value, v.period) from v where v.series_id = k.series_id and v.period between k.then_now - 6 and k.then_now) as change
  from k)
select series_id, period, level, season_end, cast(count(*) as integer) as years,
       cast(level + min(change) as decimal(28,6)) as low, level + avg(change) as mean, cast(level + max(change) as decimal(28,6)) as high
from c where change is not null group by series_id, period, level, season_end
"""
