"""Repeatable writes of partitioned Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` so that exactly the partitions it holds are replaced.

    Writing the same rows again leaves the table unchanged; other partitions are
    never touched.  Rows are rebalanced by the partition columns first, so each
    partition gets few files; adaptive execution splits a partition value that
    holds too many rows for one task.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: list[str] = (), before: list[str] = ()) -> None:
    """Write one (micro-)batch under ``batch_id=<n>``, replacing an earlier attempt.

    Its folders lie in those of the columns ``before`` and hold those of ``partition_cols``.
    """
    overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("long")), path,
                         [*before, "batch_id", *partition_cols])
