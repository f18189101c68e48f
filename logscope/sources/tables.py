"""Landed Parquet tables, read as batch or as a stream of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The path of a table for a stream, whether it is one file or a folder of part files.

    It is a pattern that only the table matches, because a stream takes a single file by no other path.
    """
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that is read as a single split over all cores before costly per-row work.

    Such an input holds less than ``spark.sql.files.maxPartitionBytes``; a larger
    one arrives in several splits and is left as it is.
    """
    if df.rdd.getNumPartitions() == 1:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a stream: every file landing as it or in its folder is one input.

    The schema is taken from the landed files, never inferred per batch.
    """
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(data_dir, name))
