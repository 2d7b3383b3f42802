"""Forecasting the plays of each hour of the coming week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions import time as T
from cadenza.operators.filters import plays
from cadenza.operators.keys import stage
from cadenza.sources.tables import read_input

WEEK = 168


def hourly_plays(log: DataFrame) -> DataFrame:
    """(hour, plays) for every hour since the first play until the end of the last play's UTC date.

    ``hour`` counts from 1970.  An hour without plays has 0.
    """
    hour = F.floor(F.col("ts") / T.MS_PER_HOUR)
    counts = stage(plays(log).where("ts IS NOT NULL").groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("plays")), "hourly-plays")
    # Without plays there is no first hour, hence no row.
    hours = counts.agg(F.min("hour").alias("first"), (F.floor(F.max("hour") / 24) * 24 + 23).alias("last")).where(
        "first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("hour"))
    return hours.join(counts, "hour", "left").fillna(0, "plays")


def forecast_week(hours: DataFrame, start: int, weeks: int = 4) -> DataFrame:
    """(hour, forecast) for the week from ``start`` on, learned from the earlier rows of ``hours`` only.

    The forecast lies between the count of the same hour one week ago and its mean
    over the last ``weeks`` weeks.  How far it leans to either is what would have
    fitted the earlier weeks best.  Hours without an earlier week get the mean of
    all earlier hours, or 0 if there are none.
    """
    past = hours.where(F.col("hour") < start)
    ahead = hours.sparkSession.range(start, start + WEEK).select(F.col("id").alias("hour"), F.lit(None).cast("bigint").alias("plays"))
    same_hour = Window.partitionBy(F.col("hour") % WEEK).orderBy("hour")
    known = past.unionByName(ahead).select(
        "hour", "plays", F.lag("plays").over(same_hour).alias("last"),
        F.avg("plays").over(same_hour.rowsBetween(-weeks, -1)).alias("mean"))
    step = F.col("last") - F.col("mean")
    # Least squares for plays = mean + lean * (last - mean).
    learned = known.agg(F.sum((F.col("plays") - F.col("mean")) * step).alias("up"),
                        F.sum(F.when(F.col("plays").isNotNull(), step * step)).alias("down"), F.avg("plays").alias("usual"))
    lean = F.when(F.col("down") > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("up") / F.col("down")))).otherwise(0.0)
    return known.where(F.col("hour") >= start).crossJoin(F.broadcast(learned)).select(
        "hour", F.coalesce(F.col("mean") + lean * step, "usual", F.lit(0.0)).alias("forecast"))


def forecast_traffic(log: DataFrame) -> DataFrame:
    """(hour_start, forecast, plays) for the last known week, as a test, and for the coming one.

    The test week's forecasts come from the hours before it.  ``plays`` is what really
    happened, and NULL in the coming week.  A log without plays gives no rows.
    """
    hours = stage(hourly_plays(log), "hours")
    last = hours.agg(F.max("hour")).first()[0]
    end = 0 if last is None else last + 1
    forecasts = forecast_week(hours, end - WEEK).unionByName(forecast_week(hours, end)).where(F.lit(last is not None))
    real = F.when(F.col("hour") < end, F.coalesce("plays", F.lit(0).cast("bigint")))
    return forecasts.join(hours, "hour", "left").select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "forecast", real.alias("plays"))


def traffic_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    return forecast_traffic(read_input(spark, input_dir, "play_log"))
