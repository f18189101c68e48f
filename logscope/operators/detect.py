"""Threshold anomaly detection: requests that were too large or too slow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default limits on response size (bytes) and response time; both are strict.
SIZE_LIMIT = 100000
TIME_LIMIT = 100000


def over_size(size_limit: int = SIZE_LIMIT) -> Column:
    return F.coalesce(F.col("bytes") > F.lit(size_limit), F.lit(False))


def over_time(time_limit: int = TIME_LIMIT) -> Column:
    return F.coalesce(F.col("responseTime") > F.lit(time_limit), F.lit(False))


def anomaly_flag(size_limit: int = SIZE_LIMIT, time_limit: int = TIME_LIMIT) -> Column:
    """True when bytes or responseTime is over its limit; a null side never flags.

    Written as a plain disjunction so that, as a filter, it reaches the Parquet
    scan; it is null (never true) when neither side flags and one is null, so use
    :func:`anomaly_label` where a non-null boolean is needed.
    """
    return (F.col("bytes") > F.lit(size_limit)) | (F.col("responseTime") > F.lit(time_limit))


def anomaly_label(size_limit: int = SIZE_LIMIT, time_limit: int = TIME_LIMIT) -> Column:
    """:func:`anomaly_flag` as a non-null boolean."""
    return F.coalesce(anomaly_flag(size_limit, time_limit), F.lit(False))


def threshold_anomalies(df: DataFrame, size_limit: int = SIZE_LIMIT,
                        time_limit: int = TIME_LIMIT) -> DataFrame:
    """Rows whose bytes or responseTime exceed the limits; columns unchanged.

    Works on any table with ``bytes`` and ``responseTime`` columns (integer or
    long), batch or streaming.  Status plays no part and a row over both limits
    appears once.
    """
    return df.filter(anomaly_flag(size_limit, time_limit))
