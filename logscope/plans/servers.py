"""Watching and planning for single servers: silences, incidents, load and failures ahead."""

from __future__ import annotations

import zlib

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.functions.logtime import hour_of_day, iso_weekday, utc_day
from logscope.operators.capacity import hourly_counts
from logscope.operators.detect import anomaly_flag
from logscope.operators.explain import error_combinations
from logscope.operators.in_flight import peak_in_flight
from logscope.operators.level_shifts import level_shifts
from logscope.operators.sessions import joined_slots, slot
from logscope.operators.traffic import status_between, with_event_time
from logscope.plans.records import DEFAULT_RECIPIENT, DEFAULT_SENDER
from logscope.plans.sqltext import ANOMALY_SQL, event_time_sql
from logscope.session import checkpoint_root, materialize
from logscope.sinks.outbox import add_incident_alerts
from logscope.sinks.tables import path_exists
from logscope.sources.tables import read_table


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_event_time(read_table(spark, data_dir, "access_records"))


def _own_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder in which ``job`` keeps what later runs over the same ``data_dir`` find again."""
    return f"{checkpoint_root(spark)}/logscope/{job}/{zlib.crc32(data_dir.rstrip('/').encode()):08x}"


def silent_servers(spark: SparkSession, data_dir: str, min_expected: float = 7) -> DataFrame:
    """Stretches of hours in which a server logged nothing although it usually would have.

    A server's usual load at an hour of day is its mean count over all its hours with that hour
    of day.  A silence is returned when the usual loads of its hours add up to ``min_expected``;
    it is ``ongoing`` when it lasts to the end of the records.
    """
    hourly = materialize(hourly_counts(_timed(spark, data_dir), ("server",)).select("server", "window_start", "requests"),
                         "server-hours")
    last = hourly.select(F.max("window_start")).scalar()
    empty = (hourly.groupBy("server").agg(F.min("window_start").alias("first"))
             .select("server", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 HOUR"))).alias("window_start"),
                     F.lit(0).cast("long").alias("requests")))
    filled = hourly.unionByName(empty).groupBy("server", "window_start").agg(F.sum("requests").alias("requests"))
    # All windows run over a server's hours, of which there are as many as the time covered has.
    usual = F.avg("requests").over(Window.partitionBy("server", hour_of_day(F.col("window_start"))))
    busy_before = F.count_if(F.col("requests") > 0).over(Window.partitionBy("server").orderBy("window_start"))
    return (filled.withColumn("usual", usual).withColumn("after", busy_before).filter("requests = 0")
            .groupBy("server", "after")
            .agg(F.min("window_start").alias("silent_from"), F.max("window_start").alias("final"), F.sum("usual").alias("expected"))
            .filter(F.col("expected") >= min_expected)
            .select("server", "silent_from", (F.col("final") + F.expr("INTERVAL 1 HOUR")).alias("silent_until"), "expected",
                    (F.col("final") == last).alias("ongoing")))


def anomaly_incidents(spark: SparkSession, data_dir: str, gap_minutes: int = 30, sender: str = DEFAULT_SENDER,
                      recipient: str = DEFAULT_RECIPIENT, outbox: str | None = None) -> DataFrame:
    """Each server's threshold anomalies folded into incidents, with one alert per incident.

    Anomalies at most ``gap_minutes`` apart belong to one incident.  Alerts go to the table
    ``outbox``; an incident that has its alert there already gets no other.
    """
    gap = gap_minutes * 60
    flagged = _timed(spark, data_dir).filter(anomaly_flag()).withColumn("slot", slot(F.col("eventTime"), gap))
    slowest = F.struct(F.coalesce("responseTime", F.lit(-1 << 31)).alias("time"), (-F.col("record_id")).alias("id"))
    by_client = materialize(flagged.groupBy("server", "slot", "ipAddress")
                            .agg(F.min("eventTime").alias("started_at"), F.max("eventTime").alias("ended_at"),
                                 F.count(F.lit(1)).alias("anomalies"), F.max(slowest).alias("worst")), "anomalies")
    slots = by_client.groupBy("server", "slot").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"))
    runs = joined_slots(slots, ["server"], gap).select(F.col("server").alias("of"), F.col("slot").alias("in"), "run_start")
    same = F.col("server").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("in"))
    incidents = (by_client.drop("started_at").join(runs, same).groupBy("server", F.col("run_start").alias("started_at"))
                 .agg(F.max("ended_at").alias("ended_at"), F.sum("anomalies").alias("anomalies"),
                      F.count_distinct("ipAddress").alias("clients"), (-F.max("worst")["id"]).alias("worst_record_id")))
    incidents = materialize(incidents, "incidents")
    add_incident_alerts(incidents, outbox or _own_folder(spark, "incident-alerts", data_dir), sender, recipient)
    return incidents


def forecast_server_load(spark: SparkSession, data_dir: str, cutoff: str = "2025-03-10", days: int = 21,
                         history: int = 28) -> DataFrame:
    """Each server's expected requests per day from ``cutoff`` on, next to what came.

    A server's mean over the last ``history`` days is spread over the week as the whole fleet's
    load is, and grows as the fleet grew over twice that time.  Only records before the cutoff
    take part in a forecast.
    """
    start = F.lit(cutoff).cast("date")
    daily = materialize(_timed(spark, data_dir).groupBy("server", utc_day(F.col("eventTime")).alias("day"))
                        .agg(F.count(F.lit(1)).alias("requests")), "server-days")
    ago = F.date_diff(start, F.col("day"))  # 1 for the day before the cutoff
    fleet = daily.filter(ago.between(1, 2 * history)).groupBy("day").agg(F.sum("requests").alias("requests"))
    weeks = (fleet.groupBy(F.floor((ago - 1) / 7).alias("week"))
             .agg(F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("days")).filter("days = 7"))
    growth = weeks.agg(F.regr_slope(F.log("requests"), -F.col("week") * 7.0)).first()[0] or 0.0
    week = {r.weekday: r.requests for r in fleet.filter(ago <= history).groupBy(iso_weekday(F.col("day")).alias("weekday"))
            .agg(F.avg("requests").alias("requests")).collect()}
    mean = sum(week.values()) / max(len(week), 1)
    shape = F.array(*[F.lit(week.get(d, mean) / mean if mean else 1.0) for d in range(1, 8)])

    # One row per server, with its daily counts from the cutoff on (at most ``days`` of them).
    later = F.when(ago.between(1 - days, 0), F.struct("day", "requests"))
    servers = (daily.groupBy("server")
               .agg(F.sum(F.when(ago.between(1, history), F.col("requests")).otherwise(0)).alias("recent"),
                    F.max(F.when(ago > 0, ago)).alias("age"), F.map_from_entries(F.collect_list(later)).alias("later"))
               .filter("age is not null").withColumn("span", F.least("age", F.lit(history))))
    ahead = F.date_diff(F.col("day"), start) + F.col("span") / 2 + 0.5
    forecast = F.col("recent") / F.col("span") * F.get(shape, iso_weekday(F.col("day")) - 1) * F.exp(F.lit(growth) * ahead)
    return (servers.withColumn("day", F.explode(F.sequence(start, F.date_add(start, days - 1))))
            .select("server", "day", forecast.alias("forecast"),
                    F.coalesce(F.try_element_at("later", F.col("day")), F.lit(0)).cast("long").alias("actual")))


FAILING_SHARE = 0.1
SIGNS = ["share_today", "share_week", "log_requests"]


def predict_server_failures(spark: SparkSession, data_dir: str, cutoff: str = "2025-03-17",
                            model_path: str | None = None) -> DataFrame:
    """The chance that a tenth of a server's requests fail on the next day, for each day from ``cutoff`` on.

    The model is trained on the days before the cutoff when ``model_path`` holds none yet, and
    is saved there, so that daily runs only predict.  It reads the share of failed requests of
    the day and of the week up to it, and the number of requests.
    """
    start = F.lit(cutoff).cast("date")
    daily = (_timed(spark, data_dir).groupBy("server", utc_day(F.col("eventTime")).alias("day"))
             .agg(F.count(F.lit(1)).alias("requests"), F.count_if(status_between(500, 599)).alias("errors")))
    in_order = Window.partitionBy("server").orderBy(F.unix_date("day"))
    week = in_order.rangeBetween(-6, 0)
    share = F.col("errors") / F.col("requests")
    next_share = F.when(F.lead("day").over(in_order) == F.date_add("day", 1), F.lead(share).over(in_order))
    days = materialize(daily.select(
        "server", "day", (next_share >= FAILING_SHARE).alias("failed"), share.alias("share_today"),
        (F.sum("errors").over(week) / F.sum("requests").over(week)).alias("share_week"),
        F.log1p("requests").alias("log_requests")), "server-days")

    path = model_path or f"{_own_folder(spark, 'failure-model', data_dir)}-{cutoff}"
    ahead = days.filter(F.col("day") >= start)
    if path_exists(spark, path):
        model = PipelineModel.load(path)
    else:
        known = (days.filter((F.col("day") < F.date_sub(start, 1)) & F.col("failed").isNotNull())
                 .withColumn("label", F.col("failed").cast("double")))
        if known.isEmpty():
            return ahead.select("server", "day", "failed", F.lit(0.0).alias("probability"))
        model = Pipeline(stages=[VectorAssembler(inputCols=SIGNS, outputCol="features"),
                                 LogisticRegression(regParam=0.05)]).fit(known)
        model.save(path)
    return model.transform(ahead).select("server", "day", "failed", vector_to_array("probability")[1].alias("probability"))


def peak_requests_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most requests that each server handled at once in every hour, to size workers and connections."""
    return peak_in_flight(_timed(spark, data_dir))


def service_level_shifts(spark: SparkSession, data_dir: str, shortest: int = 7) -> DataFrame:
    """Days on which a server's requests, median response time or share of errors moved to a new level.

    A level lasts for ``shortest`` days with records at least.
    """
    days = (_timed(spark, data_dir).groupBy("server", utc_day(F.col("eventTime")).alias("day"))
            .agg(F.count(F.lit(1)).cast("double").alias("requests"), F.percentile("responseTime", F.lit(0.5)).alias("response_time"),
                 (F.count_if(status_between(500, 599)) / F.count(F.lit(1))).alias("error_share")))
    series = days.unpivot(["server", "day"], ["requests", "response_time", "error_share"], "metric", "value")
    return level_shifts(series.filter(F.col("value").isNotNull()), shortest)


def explain_error_spike(spark: SparkSession, data_dir: str, min_errors: int = 3, min_share: float = 0.05) -> DataFrame:
    """Combinations of server, path, method and client network that failed more than usual on the worst day.

    Digits in paths are replaced by '#'; a network is the first half of an IPv4 address.  The highest
    ``score`` explains the day best.
    """
    path = F.regexp_replace(F.substring_index("endpoint", "?", 1), "[0-9]+", "#")
    records = _timed(spark, data_dir).select(
        utc_day(F.col("eventTime")).alias("day"), F.coalesce(status_between(500, 599), F.lit(False)).alias("error"), "server",
        path.alias("path"), F.upper("request").alias("method"), F.substring_index("ipAddress", ".", 2).alias("network"))
    return error_combinations(records, ["server", "path", "method", "network"], min_errors, min_share)


# Reference SQL (DuckDB over the landed tables) for the jobs above.
SILENT_SERVERS_SQL = f"""
WITH hours AS (SELECT server, date_trunc('hour', {event_time_sql()}) AS h FROM access_records WHERE {event_time_sql()} IS NOT NULL),
spans AS (SELECT server, min(h) AS lo, (SELECT max(h) FROM hours) AS hi FROM hours GROUP BY server),
grid AS (SELECT server, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h, hi FROM spans),
filled AS (SELECT g.server, g.h, g.hi, count(hours.h) AS n FROM grid g LEFT JOIN hours ON hours.server = g.server AND hours.h = g.h
           GROUP BY ALL),
loads AS (SELECT *, avg(n) OVER (PARTITION BY server, hour(h)) AS usual,
                 sum(CASE WHEN n > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY server ORDER BY h) AS run FROM filled)
SELECT server, min(h) AS silent_from, max(h) + INTERVAL 1 HOUR AS silent_until, sum(usual) AS expected, max(h) = max(hi) AS ongoing
FROM loads WHERE n = 0 GROUP BY server, run HAVING sum(usual) >= 7
"""

ANOMALY_INCIDENTS_SQL = f"""
WITH timed AS (SELECT *, {event_time_sql()} AS et FROM access_records WHERE {ANOMALY_SQL}),
marked AS (SELECT *, CASE WHEN et - lag(et) OVER (PARTITION BY server ORDER BY et, record_id) <= INTERVAL 30 MINUTE
                          THEN 0 ELSE 1 END AS fresh FROM timed WHERE et IS NOT NULL),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY server ORDER BY et, record_id ROWS UNBOUNDED PRECEDING) AS incident
             FROM marked)
SELECT server, min(et) AS started_at, max(et) AS ended_at, count(*) AS anomalies, count(DISTINCT ipAddress) AS clients,
       arg_min(record_id, (-coalesce(responseTime, -2147483648)::BIGINT, record_id)) AS worst_record_id
FROM numbered GROUP BY server, incident
"""

PEAK_REQUESTS_IN_FLIGHT_SQL = f"""
WITH requests AS (SELECT server, epoch_ms(et) AS s, epoch_ms(et) + greatest(responseTime, 1) AS e
                  FROM (SELECT *, {event_time_sql()} AS et FROM access_records) WHERE et IS NOT NULL AND responseTime >= 0),
hours AS (SELECT server, h, greatest(s, h * 3600000) AS s, least(e, (h + 1) * 3600000) AS e
          FROM (SELECT *, unnest(range(s // 3600000, (e - 1) // 3600000 + 1)) AS h FROM requests)),
loads AS (SELECT a.server, a.h, a.s, count(*) AS load FROM (SELECT DISTINCT server, h, s FROM hours) a
          JOIN hours b ON a.server = b.server AND a.h = b.h AND b.s <= a.s AND b.e > a.s GROUP BY ALL)
SELECT server, make_timestamp(h * 3600000000) AS window_start, max(load) AS peak,
       make_timestamp(arg_min(s, (-load, s)) * 1000) AS peak_at,
       (SELECT CAST(sum(e - s) AS BIGINT) FROM hours WHERE hours.server = loads.server AND hours.h = loads.h) AS busy_ms
FROM loads GROUP BY server, h
"""

EXPLAIN_ERROR_SPIKE_SQL = f"""
WITH r AS (SELECT CAST(et AS DATE) AS day, CAST(status BETWEEN 500 AND 599 AS INTEGER) AS error, server,
                  regexp_replace(split_part(endpoint, '?', 1), '[0-9]+', '#', 'g') AS path, upper(request) AS method,
                  CASE WHEN ipAddress LIKE '%.%' THEN array_to_string(string_split(ipAddress, '.')[1:2], '.') ELSE ipAddress END AS network
           FROM (SELECT *, {event_time_sql()} AS et FROM access_records) WHERE et IS NOT NULL),
s AS (SELECT avg(error) AS s FROM r),
worst AS (SELECT day AS worst, sum(error) AS failed FROM r GROUP BY day
          ORDER BY sum(error) * (SELECT count(*) FROM r) - count(*) * (SELECT sum(error) FROM r) DESC, day LIMIT 1),
c AS (SELECT server, path, method, network, count(*) FILTER (WHERE day = worst) AS requests,
             CAST(coalesce(sum(error) FILTER (WHERE day = worst), 0) AS BIGINT) AS errors, any_value(failed) AS failed,
             count(*) FILTER (WHERE day <> worst) AS others, coalesce(sum(error) FILTER (WHERE day <> worst), 0) AS other_errors
      FROM r, worst GROUP BY CUBE (server, path, method, network) HAVING grouping(server, path, method, network) < 15),
e AS (SELECT *, requests * (other_errors + 10 * s) / (others + 10) AS expected FROM c, s WHERE errors >= 3 AND errors / failed >= 0.05)
SELECT server, path, method, network, requests, errors, expected, errors * ln(errors / expected) - errors + expected AS score
FROM e WHERE errors > expected
"""
