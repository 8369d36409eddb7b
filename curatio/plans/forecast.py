"""Daily demand forecast per country from the ABT's daily series.

Model: seasonal mean by weekday. For each series, the forecast for a future
day is the mean quantity of the same weekday over the last ``weeks`` weeks of
history, days without sales counting as zero. It is computed with one
aggregate over the history window and a join to the generated future days,
so it scales with the number of series, not their length.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.sources.checkpoints import materialize


def weekday_mean_forecast(
    series: DataFrame, key: str, date: str, value: str, horizon: int = 28, weeks: int = 8
) -> DataFrame:
    """(key, forecast_date, forecast) for ``horizon`` days after the last date.

    ``series`` holds one row per key and date (null keys or dates are
    ignored). The history window is the ``weeks`` * 7 days ending on the last
    date present in the whole series.
    """
    clean = series.where(F.col(key).isNotNull() & F.col(date).isNotNull())
    end = clean.agg(F.max(date)).scalar()
    start = F.date_sub(end, weeks * 7 - 1)
    window = clean.where((F.col(date) >= start) & (F.col(date) <= end))
    per_weekday = window.groupBy(key, F.dayofweek(date).alias("_dow")).agg(
        (F.sum(value) / F.lit(float(weeks))).alias("forecast")
    )
    keys = clean.select(key).distinct()
    future = keys.select(
        key, F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon))).alias("forecast_date")
    ).withColumn("_dow", F.dayofweek("forecast_date"))
    out = future.join(per_weekday, [key, "_dow"], "left")
    return out.select(key, "forecast_date", F.coalesce(F.col("forecast"), F.lit(0.0)).alias("forecast"))


def forecast_country_demand(daily: DataFrame, horizon: int = 28, weeks: int = 8) -> DataFrame:
    """Forecast daily quantity per country from (CountryName, order_date, quantity)."""
    return weekday_mean_forecast(daily, "CountryName", "order_date", "quantity", horizon, weeks).withColumnRenamed(
        "forecast", "forecast_quantity"
    )


def forecast_country_demand_job(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Forecast from the ABT built over this run's curated feeds."""
    from curatio import jobs

    return forecast_country_demand(jobs.daily_country_quantity(spark, landing, run_ts))


def typical_demand_forecast(history: DataFrame, last: dt.date, horizon: int = 28, weeks: int = 8) -> DataFrame:
    """(CountryName, date, forecast) for the ``horizon`` days after ``last``, made to keep absolute errors low.

    ``history`` has ``CountryName, order_date, quantity``, one row per country and
    day with sales, none after ``last``. The forecast is the median of the same
    weekday over the last ``weeks`` weeks, which single bulk orders don't move. Where
    that isn't positive, because sales are rare, it is the usual size of a day's
    positive sales times the share of days that have any.
    """
    size = F.when(F.col("quantity") > 0, F.col("quantity"))
    rare = history.groupBy("CountryName").agg(
        F.coalesce(F.median(size) * F.count(size) / (F.datediff(F.lit(last), F.min("order_date")) + 1), F.lit(0.0)).alias("rare")
    )
    day = F.explode(F.sequence(F.lit(last - dt.timedelta(7 * weeks - 1)), F.lit(last)))
    recent = rare.select("CountryName", day.alias("order_date")).join(history, ["CountryName", "order_date"], "left").fillna(0, ["quantity"])
    usual = recent.groupBy("CountryName", F.dayofweek("order_date").alias("weekday")).agg(F.median("quantity").alias("usual"))
    ahead = F.explode(F.sequence(F.lit(last + dt.timedelta(1)), F.lit(last + dt.timedelta(horizon))))
    days = rare.select("CountryName", "rare", ahead.alias("date")).withColumn("weekday", F.dayofweek("date"))
    forecast = F.when(F.col("usual") > 0, F.col("usual")).otherwise(F.col("rare"))
    return days.join(usual, ["CountryName", "weekday"]).select("CountryName", "date", forecast.cast("double").alias("forecast"))


def backtest(daily: DataFrame, known_until: dt.date, horizon: int = 28) -> DataFrame:
    """Forecast the last ``horizon`` known days from the days before, beside what was sold and what a week earlier would have said.

    ``daily`` is as in :func:`forecast_country_demand`; rows without country or date
    and days after ``known_until`` are left out. Returns ``CountryName, date, actual,
    baseline, forecast`` for each country that sold anything before those days.
    ``baseline`` repeats the last week of history. Without sales there is no row.
    """
    known = materialize(daily.where(F.col("CountryName").isNotNull() & (F.col("order_date") <= F.lit(known_until))))
    last = known.agg(F.max("order_date")).first()[0] or known_until
    start = last - dt.timedelta(horizon)
    sold = known.select("CountryName", F.col("order_date").alias("date"), F.col("quantity").alias("actual"))
    week = known.where((F.col("order_date") > F.lit(start - dt.timedelta(7))) & (F.col("order_date") <= F.lit(start))).select(
        "CountryName", F.dayofweek("order_date").alias("weekday"), F.col("quantity").alias("baseline")
    )
    forecast = typical_demand_forecast(known.where(F.col("order_date") <= F.lit(start)), start, horizon)
    return (
        forecast.withColumn("weekday", F.dayofweek("date"))
        .join(sold, ["CountryName", "date"], "left")
        .join(week, ["CountryName", "weekday"], "left")
        .fillna(0, ["actual", "baseline"])
        .select("CountryName", "date", "actual", "baseline", "forecast")
    )


def forecast_backtest(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """The backtest of demand per country up to the day on which the last sales landed."""
    from curatio import jobs

    landed = jobs.read_feed(spark, landing, "sale_feed").agg(F.max("landed_at").cast("date")).first()[0]
    return backtest(jobs.daily_country_quantity(spark, landing, run_ts), landed or dt.date.today())
