"""The anomaly store: one document per anomaly, partitioned by batch and log date.

Documents are written per batch; rewriting a batch replaces all its documents and no
others, so a restarted or replayed batch adds no copies.  The store can also be keyed by
topic coordinate, for jobs that see a message more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.schema import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA
from logscope.sinks import versions

STORE_SCHEMA = T.StructType(list(DOCUMENT_SCHEMA.fields) + [
    T.StructField("batch_id", T.LongType()),
    T.StructField("log_date", T.DateType()),
])
KEYED_STORE_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
    + list(DOCUMENT_SCHEMA.fields) + [T.StructField("log_date", T.DateType())])


def with_store_date(documents: DataFrame) -> DataFrame:
    """Add ``log_date``, the calendar date of ``logDateTime`` (null when that is null)."""
    return documents.withColumn("log_date", F.to_date(F.col("logDateTime")))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_anomaly_store(spark: SparkSession, name: str, path: str | None = None) -> DataFrame:
    """Create the store table with the document schema if it does not exist.

    Partitioned by ``batch_id`` and ``log_date``.  With ``path`` the table is
    external at that location; otherwise it is managed by the catalog.
    """
    location = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(STORE_SCHEMA)}) USING parquet "
              f"PARTITIONED BY (batch_id, log_date){location}")
    return spark.table(name)


def add_to_anomaly_store(documents: DataFrame, name: str, batch_id: int) -> DataFrame:
    """Write one batch of documents to the store table ``name`` and return that batch.

    The batch replaces all documents stored under its number before, and no others.
    """
    rows = with_store_date(documents.select(*DOCUMENT_COLUMNS))
    spark = documents.sparkSession
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (batch_id = {int(batch_id)}, log_date) SELECT * FROM {{rows}}",
              rows=rows)
    return spark.table(name).filter(F.col("batch_id") == batch_id)


def drop_anomaly_store(spark: SparkSession, name: str) -> bool:
    """Drop the store's catalog entry if present; returns whether it existed.

    A managed store loses its files with it; an external store keeps its files,
    which belong to whoever named the location.
    """
    existed = spark.catalog.tableExists(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return existed


def write_anomaly_store(documents: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch of documents; they replace all that the batch held before."""
    versions.replace_partition(with_store_date(documents.select(*DOCUMENT_COLUMNS)), path, "batch_id", batch_id, ("log_date",))


def read_anomaly_store(spark: SparkSession, path: str) -> DataFrame:
    """All stored documents, with ``batch_id`` and ``log_date``."""
    return versions.read(spark, path, STORE_SCHEMA, unit="batch_id")


def upsert_anomaly_store(documents: DataFrame, path: str) -> None:
    """Store documents keyed by (partition, offset), partitioned by log date.

    A document for a stored coordinate replaces it; the latest ``timeStamp`` wins
    within one call.
    """
    rows = with_store_date(documents.select("partition", "offset", *DOCUMENT_COLUMNS))
    versions.upsert(rows, path, ["partition", "offset"], "timeStamp")


def read_keyed_store(spark: SparkSession, path: str) -> DataFrame:
    return versions.read(spark, path, KEYED_STORE_SCHEMA, keys=["partition", "offset"])


def find_anomalies(documents: DataFrame, value: str, limit: int = 1, field: str = "ipAddress",
                   tiebreak: tuple[str, ...] = ()) -> DataFrame:
    """Documents whose ``field`` equals ``value`` exactly, earliest log time first.

    Ordered by ``logDateTime`` ascending with nulls last, then the ``tiebreak``
    columns, and cut at ``limit``.  ``rank`` numbers the rows from 1.
    """
    order = [F.col("logDateTime").asc_nulls_last(), *[F.col(c).asc() for c in tiebreak]]
    top = documents.filter(F.col(field) == F.lit(value)).orderBy(*order).limit(limit)
    # At most ``limit`` rows reach this single-partition window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *[c for c in documents.columns])
