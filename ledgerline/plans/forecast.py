"""Daily order forecast.

The forecast for each of the next days is a mean over the whole history in
which a day counts half as much for every four weeks of its age: the recent
level, times the weekday's usual share of it. Days without orders count as zero.
Everything is computed on the daily series, which has one row per calendar
day however many orders there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.times import parse_order_time, utc_day


def daily_order_counts(orders: DataFrame) -> DataFrame:
    """Order rows per readable UTC order day."""
    d = orders.select(utc_day(parse_order_time("order_date")).alias("order_day"))
    return (d.where(F.col("order_day").isNotNull()).groupBy("order_day")
            .agg(F.count(F.lit(1)).alias("orders")))


def daily_order_forecast(orders: DataFrame, horizon_days: int = 7,
                         half_life_days: int = 28) -> DataFrame:
    """Forecast order counts for the ``horizon_days`` after the last order day.

    Columns: forecast_day, weekday (1 = Sunday ... 7 = Saturday),
    forecast_orders, history_days (same-weekday days averaged). A weekday that
    the history lacks gets the level of all days."""
    daily = daily_order_counts(orders)
    span = daily.agg(F.min("order_day").alias("first_day"), F.max("order_day").alias("last_day")).where(
        "last_day is not null")
    days = (span.select("last_day", F.explode(F.sequence("first_day", "last_day")).alias("order_day"))
            .join(daily, "order_day", "left")
            .select(F.dayofweek("order_day").alias("weekday"), F.coalesce("orders", F.lit(0)).alias("orders"),
                    F.pow(F.lit(0.5), F.datediff("last_day", "order_day") / half_life_days).alias("weight")))
    mean = F.sum(F.col("orders") * F.col("weight")) / F.sum("weight")
    by_weekday = days.groupBy("weekday").agg(mean.alias("usual"), F.count("*").alias("history_days"))
    horizon = span.select(F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days)))
                          .alias("forecast_day"))
    return (horizon.withColumn("weekday", F.dayofweek("forecast_day")).join(by_weekday, "weekday", "left")
            .crossJoin(days.agg(mean.alias("level")))  # one row
            .select("forecast_day", "weekday", F.round(F.coalesce("usual", "level"), 2).alias("forecast_orders"),
                    F.coalesce("history_days", F.lit(0)).cast("bigint").alias("history_days"))
            .orderBy("forecast_day"))
