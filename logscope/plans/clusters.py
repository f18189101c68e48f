"""Cluster-detector jobs over landed records and saved cluster models.

Saved models live in a centroid table with the layout of ``model_centroids``
(model_id, trained_at, k, cluster, status, bytes, responseTime).
"""

from __future__ import annotations

import zlib

from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.operators import clustering as km
from logscope.operators import isolation
from logscope.operators.detect import anomaly_label
from logscope.operators.traffic import with_event_time
from logscope.plans.sqltext import event_time_sql
from logscope.schema import RECORD_COLUMNS
from logscope.session import checkpoint_root, materialize
from logscope.sinks.tables import overwrite_partitions, path_exists
from logscope.sources.tables import read_table, spread

DEFAULT_MODEL = "km-2025-02-16"
# Stands for the model that the last refresh kept.
CURRENT_MODEL = "current"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_records")


def saved_centroids(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    return (read_table(spark, data_dir, "model_centroids").filter(F.col("model_id") == model_id)
            .select("cluster", "status", "bytes", "responseTime"))


def _scored(spark: SparkSession, data_dir: str, model_id: str) -> DataFrame:
    centroids = km.read_centroids(saved_centroids(spark, data_dir, model_id))
    return km.score(_records(spark, data_dir), centroids)


def model_store(spark: SparkSession) -> str:
    """The shared folder where jobs save models and later ones find them."""
    return f"{checkpoint_root(spark)}/logscope/models"


def save_model(spark: SparkSession, centroids: DataFrame, store: str, model_id: str, k: int) -> None:
    """Write a fitted model's centroids to the centroid table at ``store``, replacing one of that name."""
    rows = centroids.select(F.lit(model_id).alias("model_id"), F.current_timestamp().alias("trained_at"),
                            F.lit(k).alias("k"), "cluster", "status", "bytes", "responseTime")
    overwrite_partitions(rows, store, ["model_id"])


def load_model(spark: SparkSession, store: str, model_id: str) -> DataFrame | None:
    """A model's centroids from the centroid table at ``store``, or None if absent."""
    if not path_exists(spark, store):
        return None
    rows = (spark.read.parquet(store).filter(F.col("model_id") == model_id)
            .select("cluster", "status", "bytes", "responseTime"))
    return rows if not rows.isEmpty() else None


def current_model(spark: SparkSession, store: str) -> str:
    """Name of the model that the last refresh kept, else the default model's."""
    kept = f"{store}-kept"
    if not path_exists(spark, kept):
        return DEFAULT_MODEL
    return spark.read.parquet(kept).agg(F.max_by("model_id", "kept_at")).first()[0]


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """[status, bytes, responseTime] as doubles for each complete record."""
    return km.assemble_features(_records(spark, data_dir))


def fit_clusters(spark: SparkSession, data_dir: str, k: int = km.DEFAULT_K, seed: int = km.DEFAULT_SEED,
                 model_id: str = "fitted", store: str | None = None) -> DataFrame:
    """Fit k-means on all complete records, save it under ``model_id`` and return its centroids."""
    model = km.fit_kmeans(_records(spark, data_dir), k, seed)
    centroids = km.model_centroids(spark, model)
    save_model(spark, centroids, store or model_store(spark), model_id, k)
    return centroids


def load_or_fit_model(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                      store: str | None = None, k: int = km.DEFAULT_K) -> DataFrame:
    """The centroids saved under ``model_id``; fitted and saved only when none exist.

    The given ``model_centroids`` table is looked up first, then the job's own
    centroid ``store``.  The name 'current' stands for the model that the last refresh kept.
    """
    store = store or model_store(spark)
    if model_id == CURRENT_MODEL:
        model_id = current_model(spark, store)
    given = saved_centroids(spark, data_dir, model_id)
    if not given.isEmpty():
        return given
    stored = load_model(spark, store, model_id)
    if stored is not None:
        return stored
    return fit_clusters(spark, data_dir, k, model_id=model_id, store=store)


def refresh_cluster_model(spark: SparkSession, data_dir: str, cutoff: str = "2025-03-24", k: int = km.DEFAULT_K,
                          store: str | None = None) -> DataFrame:
    """Refit the detector on the records before ``cutoff`` and keep the model that fits later ones best.

    The new model, saved as ``km-<cutoff>``, and all models saved before the cutoff are judged by
    the mean squared distance of the later records to their nearest centroid.  Later runs load
    the kept model under the name 'current'.
    """
    store = store or model_store(spark)
    start = F.to_timestamp(F.lit(f"{cutoff}T00:00:00Z"))
    timed = with_event_time(_records(spark, data_dir)).filter(km.complete())
    new_id = f"km-{cutoff}"
    fitted = km.model_centroids(spark, km.fit_kmeans(timed.filter(F.col("eventTime") < start), k))
    save_model(spark, fitted, store, new_id, k)

    saved = read_table(spark, data_dir, "model_centroids").filter(F.col("trained_at") < start).select("model_id").distinct()
    models = {r.model_id: km.read_centroids(saved_centroids(spark, data_dir, r.model_id)) for r in saved.collect()}
    models[new_id] = km.read_centroids(fitted)
    names = sorted(models)
    judged = (timed.filter(F.col("eventTime") >= start)
              .agg(F.count(F.lit(1)), *[F.avg(km.nearest(models[n])[1]) for n in names]).first())
    distances = dict(zip(names, judged[1:]))
    kept = min(names, key=lambda n: (distances[n] is None, distances[n] or 0.0, n))
    (spark.createDataFrame([(kept,)], "model_id string").withColumn("kept_at", F.current_timestamp())
     .write.mode("append").parquet(f"{store}-kept"))
    return spark.createDataFrame([(n, judged[0], distances[n], n == kept) for n in names],
                                 "model_id string, records long, mean_distance double, kept boolean")


def assign_clusters(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Nearest saved centroid of each complete record."""
    return _scored(spark, data_dir, model_id).filter(F.col("prediction").isNotNull()).select("record_id", "prediction")


def centroid_distance(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Nearest saved centroid and squared distance to it, per complete record."""
    return (_scored(spark, data_dir, model_id).filter(F.col("prediction").isNotNull())
            .select("record_id", "prediction", "distance"))


def cluster_anomalies(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                      limit: float = km.DISTANCE_LIMIT) -> DataFrame:
    """Complete records farther than ``limit`` (squared) from their nearest saved centroid."""
    return (km.cluster_anomalies(_scored(spark, data_dir, model_id), limit)
            .select("record_id", *RECORD_COLUMNS, "prediction", "distance"))


def scored_records(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Every record with its cluster and distance (null when incomplete); one row per record."""
    return _scored(spark, data_dir, model_id)


def _arrival_batches(spark: SparkSession, data_dir: str, model_id: str) -> DataFrame:
    scored = _scored(spark, data_dir, model_id)
    return scored.withColumn("batch_start", F.timestamp_seconds(F.unix_seconds(F.col("ingested_at"))))


def batch_counts(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Per one-second arrival batch: scored records and cluster anomalies."""
    return km.batch_counts(_arrival_batches(spark, data_dir, model_id), "batch_start")


def anomaly_digest(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Per one-second arrival batch: the report text of its cluster anomalies."""
    return km.anomaly_digest(_arrival_batches(spark, data_dir, model_id), "batch_start")


def cluster_profiles(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Per saved cluster: size, mean features, far records and largest distance."""
    return km.profiles(_scored(spark, data_dir, model_id))


def detector_agreement(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """How often the threshold and cluster detectors agree on complete records."""
    scored = _scored(spark, data_dir, model_id).filter(F.col("prediction").isNotNull())
    return (scored.groupBy(anomaly_label().alias("threshold_flag"), km.cluster_flag().alias("cluster_flag"))
            .agg(F.count(F.lit(1)).alias("records")))


def fit_scaled_clusters(spark: SparkSession, data_dir: str, k: int = km.DEFAULT_K, seed: int = km.DEFAULT_SEED,
                        limit: float = 9.0) -> DataFrame:
    """Fit the detector on standardized features and profile it with a squared-distance ``limit``.

    Each feature is centred and divided by its standard deviation before
    fitting; ``limit`` is then in standard deviations squared (9.0: a radius of
    three).  One row per cluster: its centroid in original units, its records
    and those farther than the limit.
    """
    records = _records(spark, data_dir)
    doubles = records.filter(km.complete()).select(
        *[F.col(c).cast("double").alias(c) for c in km.FEATURES])
    vectors = VectorAssembler(inputCols=list(km.FEATURES), outputCol="raw").transform(doubles)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vectors)
    mean = [float(m) for m in scaler.mean]
    std = [float(s) if s > 0 else 1.0 for s in scaler.std]
    scaled = scaler.transform(vectors).select("features").persist()
    try:
        if scaled.isEmpty():
            return spark.createDataFrame([], "cluster int, status double, bytes double, responseTime double, "
                                             "records long, anomalies long")
        model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6).fit(scaled)
    finally:
        scaled.unpersist()
    centres = [(i, *[float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]
    z = [(F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, m, s in zip(km.FEATURES, mean, std)]
    prediction, distance = km.nearest(centres, z)
    scored = records.select(prediction.alias("prediction"), distance.alias("distance")).filter(
        F.col("prediction").isNotNull())
    counts = (scored.groupBy("prediction")
              .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("distance") > limit).alias("anomalies")))
    original = spark.createDataFrame(
        [(i, *[float(c * s + m) for c, m, s in zip(centre, mean, std)]) for i, *centre in centres],
        "cluster int, status double, bytes double, responseTime double")
    return original.join(counts.withColumnRenamed("prediction", "cluster"), "cluster", "left") \
        .fillna(0, ["records", "anomalies"])


def score_with_model_in_force(spark: SparkSession, data_dir: str, limit: float = km.DISTANCE_LIMIT) -> DataFrame:
    """Score every record with the saved model that was the latest when the request happened.

    So an audit of past alerts judges them by what was known then; a model trained later changes nothing.
    """
    records = with_event_time(read_table(spark, data_dir, "access_records")).select("record_id", "eventTime", *km.FEATURES)
    return km.score_by_history(records, read_table(spark, data_dir, "model_centroids"), limit).select(
        "record_id", "model_id", "prediction", "distance", "anomaly")


def isolation_anomalies(spark: SparkSession, data_dir: str, share: float = 0.02, model_path: str | None = None) -> DataFrame:
    """Score how easily each complete record is isolated, and flag the ``share`` that is easiest.

    Needs no distance limit and no scaling.  The forest is saved in ``model_path``; later runs over the
    same tables, and streams, load it from there.
    """
    path = model_path or f"{checkpoint_root(spark)}/logscope/isolation/{zlib.crc32(data_dir.rstrip('/').encode()):08x}"
    records = _records(spark, data_dir).filter(km.complete())
    if not path_exists(spark, f"{path}/_SUCCESS"):
        isolation.grow_forest(records).write.mode("append").parquet(path)
    scored = materialize(spread(records).select("record_id", isolation.isolation_score(spark.read.parquet(path)).alias("score")), "isolation")
    return isolation.most_isolated(scored, share)


# Reference SQL (DuckDB over the landed tables) for the jobs above.  The oracle
# pairs every record with every centroid; fine for a test, not for a job.
def _sq(a: str, b: str) -> str:
    return f"(CAST(r.{a} AS DOUBLE) - c.{b}) * (CAST(r.{a} AS DOUBLE) - c.{b})"


_NEAREST_SQL = f"""
SELECT r.record_id, CAST(arg_min(c.cluster, ({_sq('status', 'status')} + {_sq('bytes', 'bytes')}
         + {_sq('responseTime', 'responseTime')}, c.cluster)) AS INTEGER) AS prediction,
       min({_sq('status', 'status')} + {_sq('bytes', 'bytes')} + {_sq('responseTime', 'responseTime')}) AS distance
FROM access_records r, (SELECT * FROM model_centroids WHERE model_id = '{DEFAULT_MODEL}') c
WHERE r.bytes IS NOT NULL AND r.responseTime IS NOT NULL
GROUP BY r.record_id
"""

ASSEMBLE_FEATURES_SQL = """
SELECT record_id, [CAST(status AS DOUBLE), CAST(bytes AS DOUBLE), CAST(responseTime AS DOUBLE)] AS features
FROM access_records WHERE bytes IS NOT NULL AND responseTime IS NOT NULL
"""

ASSIGN_CLUSTERS_SQL = f"SELECT record_id, prediction FROM ({_NEAREST_SQL})"

CENTROID_DISTANCE_SQL = _NEAREST_SQL

CLUSTER_ANOMALIES_SQL = f"""
SELECT a.record_id, ipAddress, dateTime, request, endpoint, protocol, status, bytes, referrer, userAgent,
       responseTime, prediction, distance
FROM access_records a JOIN ({_NEAREST_SQL}) n ON n.record_id = a.record_id WHERE distance > 100000
"""

SCORED_RECORDS_SQL = f"""
SELECT a.*, n.prediction, n.distance FROM access_records a LEFT JOIN ({_NEAREST_SQL}) n ON n.record_id = a.record_id
"""

BATCH_COUNTS_SQL = f"""
SELECT date_trunc('second', CAST(ingested_at AS TIMESTAMP)) AS batch_start, count(distance) AS scored,
       count(*) FILTER (WHERE distance > 100000) AS anomalies
FROM ({SCORED_RECORDS_SQL}) GROUP BY 1
"""

CLUSTER_PROFILES_SQL = f"""
SELECT prediction, count(*) AS records, avg(CAST(status AS DOUBLE)) AS mean_status,
       avg(CAST(bytes AS DOUBLE)) AS mean_bytes, avg(CAST(responseTime AS DOUBLE)) AS mean_response_time,
       count(*) FILTER (WHERE distance > 100000) AS anomalies, max(distance) AS max_distance
FROM ({SCORED_RECORDS_SQL}) WHERE prediction IS NOT NULL GROUP BY 1
"""

DETECTOR_AGREEMENT_SQL = f"""
SELECT coalesce(bytes > 100000 OR responseTime > 100000, false) AS threshold_flag,
       distance > 100000 AS cluster_flag, count(*) AS records
FROM ({SCORED_RECORDS_SQL}) WHERE prediction IS NOT NULL GROUP BY 1, 2
"""

ANOMALY_DIGEST_SQL = f"""
SELECT batch_start, count(*) FILTER (WHERE distance > 100000) AS anomalies,
       CASE WHEN count(*) FILTER (WHERE distance > 100000) > 0
            THEN 'Anomalies detected: ' || chr(10) || string_agg(line, chr(10) ORDER BY line)
                                                     FILTER (WHERE distance > 100000)
            ELSE 'No anomaly detected' END AS digest
FROM (SELECT date_trunc('second', CAST(ingested_at AS TIMESTAMP)) AS batch_start, distance,
             '[' || concat_ws(',', coalesce(ipAddress, 'null'), coalesce(dateTime, 'null'),
                   coalesce(request, 'null'), coalesce(endpoint, 'null'), coalesce(protocol, 'null'),
                   coalesce(CAST(status AS VARCHAR), 'null'), coalesce(CAST(bytes AS VARCHAR), 'null'),
                   coalesce(referrer, 'null'), coalesce(userAgent, 'null'),
                   coalesce(CAST(responseTime AS VARCHAR), 'null')) || ']' AS line
      FROM ({SCORED_RECORDS_SQL}))
GROUP BY 1
"""

SCORE_WITH_MODEL_IN_FORCE_SQL = f"""
WITH r AS (SELECT record_id, status, bytes, responseTime, {event_time_sql()} AS et FROM access_records),
m AS (SELECT model_id, max(trained_at) AS since FROM model_centroids GROUP BY model_id),
f AS (SELECT record_id, arg_max(m.model_id, (since, m.model_id)) AS model_id FROM r LEFT JOIN m ON since <= et WHERE et IS NOT NULL GROUP BY 1),
d AS (SELECT record_id, c.cluster, (r.status - c.status) * (r.status - c.status) + (r.bytes - c.bytes) * (r.bytes - c.bytes)
             + (r.responseTime - c.responseTime) * (r.responseTime - c.responseTime) AS distance
      FROM r JOIN f USING (record_id) JOIN model_centroids c USING (model_id) WHERE r.bytes IS NOT NULL AND r.responseTime IS NOT NULL)
SELECT record_id, any_value(model_id) AS model_id, CAST(arg_min(cluster, (distance, cluster)) AS INTEGER) AS prediction,
       min(distance) AS distance, min(distance) > 100000 AS anomaly
FROM f LEFT JOIN d USING (record_id) GROUP BY record_id
"""
