"""Load trends, projections and capacity summaries.

Every job first reduces records to counts per UTC hour (a partial aggregation, so
its cost is one pass over the records); the trend work then runs on that hourly
series, whose size depends on the time span covered and not on traffic volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.logtime import (hour_of_day, iso_weekday, month_start, utc_day, utc_hour,
                                        week_start)


def _one_hour() -> Column:
    return F.expr("INTERVAL 1 HOUR")


def hourly_counts(timed: DataFrame, by: tuple[str, ...] = (), time_col: str = "eventTime") -> DataFrame:
    """Requests and bytes per UTC hour (``window_start``) and optional keys."""
    return (timed.groupBy(utc_hour(F.col(time_col)).alias("window_start"), *by)
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes")))


def filled_series(hourly: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Hourly requests from the first to the last hour of ``hourly``, zero-filled.

    With keys, every key gets every hour of the whole span.  ``x`` is the hour's
    index from 0.  The span's bounds are scalar subqueries, and each key's hours
    are generated from them, so no join multiplies rows.  ``hourly`` is read
    several times; pass a checkpointed table.
    """
    lo = hourly.select(F.min("window_start")).scalar()
    hi = hourly.select(F.max("window_start")).scalar()
    base = hourly.select(*by).distinct() if by else hourly.agg(F.count(F.lit(1)).alias("_rows"))
    grid = base.select(*by, F.explode(F.sequence(lo, hi, _one_hour())).alias("window_start"))
    on = ["window_start", *by]
    return (grid.join(hourly.select(*on, "requests"), on, "left")
            .select(*by, "window_start",
                    ((F.unix_seconds(F.col("window_start")) - F.unix_seconds(lo)) / 3600).cast("long").alias("x"),
                    F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests")))


def projection(series: DataFrame, lookback: int = 24, horizon: int = 6, by: tuple[str, ...] = ()) -> DataFrame:
    """Least-squares line over the trailing ``lookback`` hours, projected ``horizon`` hours ahead.

    Adds ``slope``, ``intercept`` and ``projected``; with a single point in the
    window all three are null.
    """
    w = Window.partitionBy(*by).orderBy("x").rowsBetween(-(lookback - 1), 0)
    y, x = F.col("requests").cast("double"), F.col("x").cast("double")
    return (series.withColumn("slope", F.regr_slope(y, x).over(w))
            .withColumn("intercept", F.regr_intercept(y, x).over(w))
            .withColumn("projected", F.col("intercept") + F.col("slope") * (F.col("x") + horizon)))


def warnings(projected: DataFrame, capacity: float) -> DataFrame:
    """Hours whose current or projected requests reach ``capacity``, with a reason."""
    now = F.col("requests") >= F.lit(capacity)
    ahead = F.coalesce(F.col("projected") >= F.lit(capacity), F.lit(False))
    reason = F.when(now & ahead, "both").when(now, "current").otherwise("projected")
    return projected.filter(now | ahead).withColumn("reason", reason)


def _period_start(period: str, day: Column) -> Column:
    if period == "day":
        return day
    if period == "week":
        return week_start(day)
    if period == "month":
        return month_start(day)
    raise ValueError("period must be 'day', 'week' or 'month'")


def _previous(period: str, start: Column) -> Column:
    if period == "day":
        return F.date_sub(start, 1)
    if period == "week":
        return F.date_sub(start, 7)
    return F.add_months(start, -1)


def capacity_trends(hourly: DataFrame, period: str, name: str) -> DataFrame:
    """Per calendar period: requests, bytes, peak hour (ties to the earliest), and
    growth over the previous calendar period (null when that period is empty)."""
    start = _period_start(period, utc_day(F.col("window_start")))
    peak_key = F.struct(F.col("requests"), -F.unix_seconds(F.col("window_start")))
    per = (hourly.withColumn(name, start).groupBy(name)
           .agg(F.sum("requests").cast("long").alias("requests"),
                F.sum("bytes").cast("long").alias("bytes"),
                F.max_by(F.col("window_start"), peak_key).alias("peak_start"),
                F.max("requests").cast("long").alias("peak_requests")))
    prev = per.select(F.col(name).alias("_prev"), F.col("requests").alias("_prev_requests"))
    return (per.join(prev, _previous(period, F.col(name)) == F.col("_prev"), "left")
            .withColumn("growth", F.col("requests") / F.col("_prev_requests") - 1)
            .select(name, "requests", "bytes", "peak_start", "peak_requests", "growth"))


def weekly_profile(hourly: DataFrame) -> DataFrame:
    """Mean and max requests per ISO weekday and UTC hour of day, counting empty hours as 0.

    The calendar runs over whole UTC days from the first to the last day holding
    a record.
    """
    days = hourly.agg(F.min(utc_day(F.col("window_start"))).alias("d0"),
                      F.max(utc_day(F.col("window_start"))).alias("d1"))
    first = F.timestamp_seconds(F.unix_date(F.col("d0")).cast("long") * 86400)
    last = F.timestamp_seconds(F.unix_date(F.col("d1")).cast("long") * 86400 + 23 * 3600)
    grid = days.select(F.explode(F.sequence(first, last, _one_hour())).alias("window_start"))
    filled = (grid.join(hourly.select("window_start", "requests"), "window_start", "left")
              .withColumn("requests", F.coalesce(F.col("requests"), F.lit(0))))
    return (filled.groupBy(iso_weekday(utc_day(F.col("window_start"))).alias("weekday"),
                           hour_of_day(F.col("window_start")).alias("hour"))
            .agg(F.avg("requests").alias("mean_requests"), F.max("requests").cast("long").alias("max_requests")))
