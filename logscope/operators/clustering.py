"""The cluster detector: k-means over (status, bytes, responseTime).

Records with both bytes and responseTime are scored; features are the three
values as doubles, unscaled unless scaling is asked for.  A model is a small set
of centroids (k rows).  Scoring never joins records to centroids: the centroids
are read once (their count is checked against a fixed bound) and compiled into
the query as literals, so the nearest centroid and its squared distance are
plain generated expressions, evaluated row by row without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.schema import RECORD_COLUMNS
from logscope.workers import ship_with_tasks

FEATURES = ("status", "bytes", "responseTime")
# Largest model that is compiled into a scoring expression.
MAX_CENTROIDS = 1024
# Squared-distance limit above which a record is a cluster anomaly (radius ~316.2).
DISTANCE_LIMIT = 100000.0
# The most records near the borders of clusters that are read without a Spark job.
NEAR_ROWS = 50_000
DEFAULT_K = 10
DEFAULT_SEED = 1

CENTROID_COLUMNS = T.StructType([
    T.StructField("cluster", T.IntegerType()),
    T.StructField("status", T.DoubleType()),
    T.StructField("bytes", T.DoubleType()),
    T.StructField("responseTime", T.DoubleType()),
])


def complete() -> Column:
    """Records that can be scored: all three features present."""
    return F.col("bytes").isNotNull() & F.col("responseTime").isNotNull() & F.col("status").isNotNull()


def assemble_features(records: DataFrame, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """``features`` = [status, bytes, responseTime] as doubles, for complete records."""
    arr = F.array(*[F.col(c).cast("double") for c in FEATURES])
    return records.filter(complete()).select(*keep, arr.alias("features"))


@dataclass
class FittedClusters:
    """A converged model: its centroids and the number of records nearest to each."""

    centres: np.ndarray
    records: np.ndarray

    def clusterCenters(self) -> list[np.ndarray]:
        return list(self.centres)

    def explained(self) -> float:
        """The squares of all records less the model's cost, so the best of several models has the most."""
        return float(self.records @ (self.centres**2).sum(axis=1))


def _add_up(frames: Iterator[pd.DataFrame], centres: np.ndarray, reach: np.ndarray | None = None) -> Iterator[pd.DataFrame]:
    """Sums of the records by their nearest centroid.

    A row of ``frames`` and of the result is a record (``cluster`` -1) or the sum of ``n`` records
    that belong to ``cluster``.  With a ``reach`` for each centroid, records that could change
    their cluster while no centroid moves farther than its reach stay as they are.
    """
    columns, total = ["cluster", "n", *FEATURES], np.zeros((len(centres), 4))
    for frame in frames:
        rows = frame.to_numpy(np.float64)
        added = rows[:, 0] >= 0
        np.add.at(total, rows[added, 0].astype(np.int64), rows[added, 1:])
        rows = rows[~added]
        away = sum((rows[:, i + 2, None] - centres[:, i]) ** 2 for i in range(len(FEATURES)))
        nearest = away.argmin(axis=1)
        if reach is not None:
            own = (np.arange(len(rows)), nearest)
            away = np.sqrt(away)
            limit = away[own] + reach[nearest]
            away -= reach
            away[own] = np.inf
            sure = away.min(axis=1) > limit
            yield pd.DataFrame(rows[~sure], columns=columns)
            rows, nearest = rows[sure], nearest[sure]
        for i in range(total.shape[1]):
            total[:, i] += np.bincount(nearest, rows[:, i + 1], len(centres))
    yield pd.DataFrame(np.column_stack([np.arange(len(centres)), total]), columns=columns)


def _converge(points: DataFrame, centres: np.ndarray, tol: float) -> FittedClusters:
    """Lloyd iterations over all records until no centroid moves more than ``tol``.

    The nearer the centroids come to their final places, the fewer records can still change their
    cluster.  The others are added up once, so most iterations read only those few; up to
    ``NEAR_ROWS`` of them are read without a Spark job.
    """
    def add_up(rows: DataFrame, reach: np.ndarray | None = None) -> DataFrame:
        at = centres
        return rows.mapInPandas(lambda frames: _add_up(frames, at, reach), rows.schema)

    near, few, origin, reach = points, None, centres, np.zeros(len(centres))
    while True:
        sums = next(_add_up(iter([few]), centres)) if few is not None else add_up(near).toPandas()
        total = sums.groupby("cluster").sum().to_numpy()
        n = total[:, :1]
        means = np.where(n > 0, total[:, 1:] / np.maximum(n, 1), centres)
        moved = np.linalg.norm(means - centres, axis=1)
        centres = means
        if moved.max() > tol and (np.linalg.norm(centres - origin, axis=1) <= reach).all():
            continue
        if near is not points:
            near.unpersist()
        if moved.max() <= tol:
            return FittedClusters(centres, n[:, 0])
        origin, reach = centres, 16 * np.maximum(moved, moved.max() / 100)
        near = add_up(points, reach).persist()
        few = near.toPandas() if near.count() <= NEAR_ROWS else None


def fit_kmeans(records: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED,
               tol: float = 1e-4, restarts: int = 2) -> FittedClusters | None:
    """Fit k-means on the complete records, or return None when there are none.

    k-means|| initialisation can settle in a local optimum (two true clusters
    sharing a centroid), so the fit is run from ``restarts`` seeds (``seed``,
    ``seed + 1``, ...) and the model with the lowest cost is kept.  The restarts
    are independent Spark jobs over the same persisted features and run
    concurrently.  Lloyd iterations run until no centroid moves more than ``tol``.
    """
    ship_with_tasks()
    doubles = records.filter(complete()).select(*[F.col(c).cast("double").alias(c) for c in FEATURES])
    points = doubles.select(F.lit(-1.0).alias("cluster"), F.lit(1.0).alias("n"), *FEATURES).persist()
    try:
        if points.isEmpty():
            return None
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(points).select("features")

        def fit(attempt: int) -> FittedClusters:
            first = KMeans(k=k, seed=seed + attempt, maxIter=1, initSteps=5, featuresCol="features").fit(vectors)
            return _converge(points, np.array(first.clusterCenters()), tol)

        with ThreadPoolExecutor(max_workers=max(1, restarts)) as pool:
            return max(pool.map(fit, range(max(1, restarts))), key=FittedClusters.explained)
    finally:
        points.unpersist()


def model_centroids(spark: SparkSession, model: FittedClusters | None) -> DataFrame:
    """The model's centroids as ``cluster, status, bytes, responseTime`` rows."""
    if model is None:
        return spark.createDataFrame([], CENTROID_COLUMNS)
    rows = [(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, CENTROID_COLUMNS)


def read_centroids(centroids: DataFrame) -> list[tuple[int, float, float, float]]:
    """The centroid rows, ordered by cluster, after checking the model's size."""
    small = centroids.select("cluster", *[F.col(c).cast("double") for c in FEATURES])
    rows = small.orderBy("cluster").limit(MAX_CENTROIDS + 1).collect()
    if len(rows) > MAX_CENTROIDS:
        raise ValueError(f"a model may hold at most {MAX_CENTROIDS} centroids")
    return [(int(r[0]), float(r[1]), float(r[2]), float(r[3])) for r in rows]


def nearest(centroids: list[tuple[int, float, float, float]],
            features: list[Column] | None = None) -> tuple[Column, Column]:
    """``prediction`` and squared ``distance`` of the nearest centroid (ties to the lowest cluster).

    ``features`` defaults to the unscaled (status, bytes, responseTime).  Null for
    rows without complete features, or when the model is empty.
    """
    if not centroids:
        return F.lit(None).cast("int"), F.lit(None).cast("double")
    x = features or [F.col(c).cast("double") for c in FEATURES]
    candidates = []
    for cluster, *centre in centroids:
        d = None
        for xi, ci in zip(x, centre):
            term = (xi - F.lit(ci)) * (xi - F.lit(ci))
            d = term if d is None else d + term
        candidates.append(F.struct(d.alias("distance"), F.lit(cluster).alias("prediction")))
    best = F.array_min(F.array(*candidates))
    return (F.when(complete(), best["prediction"]).cast("int"), F.when(complete(), best["distance"]).cast("double"))


def score(records: DataFrame, centroids: list[tuple[int, float, float, float]]) -> DataFrame:
    """All record columns plus ``prediction`` and ``distance`` (null when incomplete)."""
    prediction, distance = nearest(centroids)
    return records.select("*", prediction.alias("prediction"), distance.alias("distance"))


def cluster_flag(limit: float = DISTANCE_LIMIT) -> Column:
    return F.coalesce(F.col("distance") > F.lit(limit), F.lit(False))


def cluster_anomalies(scored: DataFrame, limit: float = DISTANCE_LIMIT) -> DataFrame:
    """Scored rows farther than ``limit`` (squared) from their nearest centroid."""
    return scored.filter(cluster_flag(limit))


def batch_counts(scored: DataFrame, batch_col: str, limit: float = DISTANCE_LIMIT) -> DataFrame:
    """Per batch: complete (scored) records and cluster anomalies."""
    return (scored.groupBy(batch_col)
            .agg(F.count("distance").alias("scored"), F.count_if(cluster_flag(limit)).alias("anomalies")))


def digest_line() -> Column:
    """A record as '[f1,...,f10]' with null printed as 'null'."""
    return F.format_string("[" + ",".join(["%s"] * len(RECORD_COLUMNS)) + "]",
                           *[F.col(c) for c in RECORD_COLUMNS])


def anomaly_digest(scored: DataFrame, batch_col: str, limit: float = DISTANCE_LIMIT) -> DataFrame:
    """One report text per batch: its anomalies as sorted lines, or 'No anomaly detected'.

    The report of a batch is one value, so its lines are gathered into one task;
    the text grows with the batch's anomalies (there is no cap).
    """
    flag = cluster_flag(limit)
    per = (scored.groupBy(batch_col)
           .agg(F.count_if(flag).alias("anomalies"),
                F.array_sort(F.collect_list(F.when(flag, digest_line()))).alias("_lines")))
    text = F.when(F.col("anomalies") > 0,
                  F.concat(F.lit("Anomalies detected: \n"), F.array_join("_lines", "\n")))
    return per.select(batch_col, "anomalies", F.coalesce(text, F.lit("No anomaly detected")).alias("digest"))


def profiles(scored: DataFrame, limit: float = DISTANCE_LIMIT) -> DataFrame:
    """Per cluster: records, mean features, far records and the largest distance."""
    return (scored.filter(F.col("prediction").isNotNull()).groupBy("prediction")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.avg(F.col("status").cast("double")).alias("mean_status"),
                 F.avg(F.col("bytes").cast("double")).alias("mean_bytes"),
                 F.avg(F.col("responseTime").cast("double")).alias("mean_response_time"),
                 F.count_if(cluster_flag(limit)).alias("anomalies"),
                 F.max("distance").alias("max_distance")))


def score_by_history(records: DataFrame, models: DataFrame, limit: float = DISTANCE_LIMIT) -> DataFrame:
    """Score each record with the latest model trained by its ``eventTime``.

    ``models`` holds the centroids of all models, with ``model_id`` and ``trained_at``.  Adds
    ``model_id``, ``prediction``, ``distance`` and ``anomaly``, which are null where no model is that old;
    the last three also for incomplete records.

    A model is joined by the days on which it is in force.  All days after the newest model's first
    share one key, so there are as many keys as days between the first model and the last.
    """
    centre = F.struct("cluster", *[F.col(c).cast("double").alias(c) for c in FEATURES])
    history = models.groupBy("model_id").agg(F.max("trained_at").alias("since"), F.collect_list(centre).alias("centres"))
    newest = history.agg(F.max(F.unix_seconds("since"))).first()[0] or 0
    in_order = Window.orderBy("since", "model_id")  # one row per model
    history = history.withColumn("until", F.lead("since").over(in_order))

    def day(at: str) -> Column:
        return F.least(F.floor(F.unix_seconds(at) / 86400), F.lit(newest // 86400 + 1))
    last_day = F.coalesce(day("until"), F.lit(newest // 86400 + 1))
    history = history.select("model_id", "since", "until", "centres", F.explode(F.sequence(day("since"), last_day)).alias("day"))
    in_force = (F.col("eventTime") >= F.col("since")) & (F.col("until").isNull() | (F.col("eventTime") < F.col("until")))
    found = records.withColumn("r_day", day("eventTime")).join(history, (F.col("r_day") == F.col("day")) & in_force, "left")

    def distance(c: Column) -> Column:
        terms = [(F.col(f).cast("double") - c[f]) * (F.col(f).cast("double") - c[f]) for f in FEATURES]
        return terms[0] + terms[1] + terms[2]
    best = F.array_min(F.transform("centres", lambda c: F.struct(distance(c).alias("distance"), c["cluster"].alias("cluster"))))
    found = found.withColumn("best", F.when(complete(), best))
    return found.select(*[records[c] for c in records.columns], "model_id", F.col("best.cluster").alias("prediction"),
                        F.col("best.distance").alias("distance"), (F.col("best.distance") > limit).alias("anomaly"))
