"""Model jobs: a weekly benchmark price forecast and a seasonal decomposition of every series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelstar.functions.dates import week_of_year
from fuelstar.plans.analytics import series_values, weekly_prices
from fuelstar.plans.publish import publish
from fuelstar.plans.series import BENCHMARK_SERIES
from fuelstar.sources.tables import Tables

HORIZONS = (1, 2, 3, 4)
FEATURES = ("momentum", "hdd_anomaly", "storage_change")
NATIONAL_HDD = "HDD-N"
# Price changes a model needs before it is fitted.
MIN_WEEKS = 26


def weekly_features(t: Tables) -> DataFrame:
    """One row per benchmark week: price, last week's move, national HDD anomaly and total storage change.

    Every feature rests on values of that week and earlier ones only; the anomaly
    is taken from the average of the same week in the years so far.
    """
    price = weekly_prices(t).where(F.col("series_id") == BENCHMARK_SERIES).select("week_end", F.col("avg_value").alias("price"))
    years_so_far = Window.partitionBy(week_of_year(F.col("period"))).orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    degree_days = F.col("value").cast("double")
    hdd = t.observations.where((F.col("series_id") == NATIONAL_HDD) & F.col("value").isNotNull()).select(
        F.col("period").alias("week_end"), (degree_days - F.avg(degree_days).over(years_so_far)).alias("hdd_anomaly")
    )
    previous = F.lag("value").over(Window.partitionBy("series_id").orderBy("period"))
    change = (
        series_values(t, "storage")
        .select(F.col("period").alias("week_end"), (F.col("value") - previous).alias("change"))
        .groupBy("week_end")
        .agg(F.sum("change").cast("double").alias("storage_change"))
    )
    # The benchmark has one row per week over the calendar span, so this ordered window is bounded.
    w = Window.orderBy("week_end")
    return price.join(hdd, "week_end", "left").join(change, "week_end", "left").select(
        "week_end", "price",
        F.coalesce(F.col("price") - F.lag("price").over(w), F.lit(0.0)).alias("momentum"),
        F.coalesce("hdd_anomaly", F.lit(0.0)).alias("hdd_anomaly"),
        F.coalesce("storage_change", F.lit(0.0)).alias("storage_change"),
    )


def walk_forward(frame: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """For every week and horizon, the price forecast that was possible in that week.

    A least-squares model predicts the price change over the horizon from
    ``FEATURES``. It is fitted anew each week on the changes complete by then; with
    fewer than ``min_weeks`` of them (``n``) the forecast is the current price.
    ``actual`` is the price reached, null if there is none. A group is one
    series' weekly history, which the calendar bounds.
    """
    later = frame.select("week_end", F.col("price").alias("actual"))
    rows = frame.withColumn("horizon", F.explode(F.array(*[F.lit(h) for h in HORIZONS]))).join(
        later.withColumnRenamed("week_end", "target_week"),
        F.date_add("week_end", F.col("horizon") * 7) == F.col("target_week"), "left",
    )

    def fit(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("day", ignore_index=True)
        day, price = history["day"].to_numpy(), history["price"].to_numpy()
        x = np.column_stack([np.ones(len(history)), history[list(FEATURES)].to_numpy()])
        change = history["actual"].to_numpy(dtype=float) - price
        known = ~np.isnan(change)
        x_known = x * known[:, None]
        squares = np.cumsum(x_known[:, :, None] * x_known[:, None, :], axis=0)
        products = np.cumsum(x_known * np.where(known, change, 0.0)[:, None], axis=0)
        counts = np.cumsum(known)
        complete = np.searchsorted(day, day - 7 * history["horizon"].to_numpy(), side="right") - 1
        n = np.where(complete >= 0, counts[complete], 0)
        forecast = price.copy()
        for i in np.flatnonzero(n >= min_weeks):
            size = np.sqrt(np.diag(squares[complete[i]]))
            size[size == 0] = 1.0
            weights = np.linalg.lstsq(squares[complete[i]] / np.outer(size, size), products[complete[i]] / size, rcond=1e-10)[0]
            forecast[i] += x[i] @ (weights / size)
        return history[["week_end", "horizon", "price", "actual"]].assign(forecast=forecast, n=n)

    return rows.withColumn("day", F.unix_date("week_end")).drop("target_week").groupBy("horizon").applyInPandas(
        fit, "week_end date, horizon int, price double, actual double, forecast double, n int"
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error per horizon of the forecast and of assuming that the price stays as it is."""
    return forecasts.where(F.col("actual").isNotNull()).groupBy("horizon").agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col("price") - F.col("actual"))).alias("no_change_error"),
    )


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark weekly price 1 to 4 weeks ahead of the newest week, with the errors that such forecasts had so far."""
    forecasts = walk_forward(weekly_features(Tables(spark, data_dir)))
    newest = forecasts.groupBy("horizon").agg(F.max_by(F.struct("week_end", "price", "forecast", "n"), "week_end").alias("f"))
    return newest.join(forecast_errors(forecasts), "horizon", "left").orderBy("horizon").select(
        "horizon", F.col("f.week_end").alias("origin_week"), F.date_add("f.week_end", F.col("horizon") * 7).alias("target_week"),
        F.col("f.price").alias("origin_price"), "f.forecast", "f.n", "forecast_error", "no_change_error",
    )


def price_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past forecast beside the price reached and the price at its origin; writes the mean errors per horizon."""
    forecasts = walk_forward(weekly_features(Tables(spark, data_dir)))
    past = publish(spark, forecasts.where(F.col("actual").isNotNull()), "price_forecast_backtest", data_dir, "forecasts")
    publish(spark, forecast_errors(past), "price_forecast_backtest", data_dir, "errors")
    return past.select(F.col("week_end").alias("origin"), "horizon", "actual", F.col("price").alias("no_change"), "forecast")


def _decompose_pass(rows: DataFrame, seasonal: str | None, half_window: int) -> DataFrame:
    base = F.col("v") if seasonal is None else F.col("v") - F.col(seasonal)
    trend_frame = Window.partitionBy("series_id").orderBy("day").rangeBetween(-half_window, half_window)
    with_trend = rows.withColumn("trend", F.avg(base).over(trend_frame))
    by_week = Window.partitionBy("series_id", "woy")
    raw = with_trend.withColumn("_s", F.avg(F.col("v") - F.col("trend")).over(by_week))
    centred = raw.withColumn("seasonal", F.col("_s") - F.avg("_s").over(Window.partitionBy("series_id")))
    return centred.drop("_s")


def seasonal_decomposition(spark: SparkSession, data_dir: str, passes: int = 2, half_window: int = 182) -> DataFrame:
    """Trend, yearly seasonal and residual parts of every stored series, by repeated smoothing.

    Each pass takes the trend as a centred one-year moving average of the
    series minus its current seasonal part, then the seasonal part as the
    week-of-year mean of what the trend leaves, centred on zero. So
    value = trend + seasonal + residual on every row. Windows run per series,
    whose length the calendar bounds.
    """
    obs = Tables(spark, data_dir).observations.where(F.col("value").isNotNull())
    rows = obs.select(
        "series_id", "period", "value", F.col("value").cast("double").alias("v"),
        F.unix_date("period").alias("day"), week_of_year(F.col("period")).alias("woy"),
    )
    current = _decompose_pass(rows, None, half_window)
    for _ in range(passes - 1):
        current = _decompose_pass(current.withColumnRenamed("seasonal", "prev_seasonal").drop("trend"), "prev_seasonal", half_window).drop("prev_seasonal")
    return current.select(
        "series_id", "period", "value", "trend", "seasonal", (F.col("v") - F.col("trend") - F.col("seasonal")).alias("residual")
    )
