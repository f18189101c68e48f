"""Folders of access-log files as tables of lines.

Every line keeps its file, its 1-based line number and its text exactly as
stored: blank lines, leading spaces, carriage returns and undecodable bytes
included.  Lines end at ``\n`` only, so a ``\r`` stays part of its line.  The
schema is the fixed one-column text schema, never inferred.

Large files are split over many tasks like in any text scan, and lines are
numbered from per-split line counts.  The stream hands over the names of landed
files; each micro-batch then reads its files in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.session import materialize

_TEXT_SCHEMA = "value STRING"

# Splits per read up to which the split table (one row of path and three longs
# per split, about 120 bytes) is broadcast to the line scan: 500k splits is
# about 60 MB and covers some 60 TB of logs in 128 MB splits.  Larger reads
# join by shuffling on the split.
MAX_BROADCAST_SPLITS = 500_000


def _relative_file(folder: str, path: Column) -> Column:
    root = folder.rstrip("/")
    for scheme in ("file://", "file:"):
        if root.startswith(scheme):
            root = root[len(scheme):]
    # The metadata path is a URI; keep the part after the folder that was read.
    relative = F.regexp_extract(path, "^.*?\\Q" + root + "/\\E(.*)$", 1)
    return F.when(relative != "", relative).otherwise(path)


def read_log_files(spark: SparkSession, folder: str, files: list[str] | None = None) -> DataFrame:
    """All files under ``folder`` (recursively), or ``files`` of it, as ``file, line_no, value``.

    ``file`` is the path relative to ``folder``.  An empty file gives no rows.

    Within one scan task the lines of a split arrive in file order with
    consecutive row ids, so a line's number is the count of lines in the
    file's earlier splits plus its offset from the first id of its split.  One
    pass counts lines per split into a small table (one row per split); a
    second pass numbers the lines against it.  Both passes scan the same file
    listing, so they see the same splits and ids.
    """
    lines = (spark.read.schema(_TEXT_SCHEMA).format("text")
             .option("lineSep", "\n").option("recursiveFileLookup", "true")
             .load(files or folder)
             .select(F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_block_start").alias("_split"),
                     F.monotonically_increasing_id().alias("_id"), "value"))
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = materialize(
        lines.groupBy("_path", "_split")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
        .select("_path", "_split", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")),
        "log-splits")
    if splits.count() <= MAX_BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    return (lines.join(splits, ["_path", "_split"])
            .select(_relative_file(folder, F.col("_path")).alias("file"),
                    (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "value"))


def stream_log_files(spark: SparkSession, folder: str, max_files_per_trigger: int = 10_000) -> DataFrame:
    """Files landing under ``folder`` as a stream of ``folder, path``, without their content.

    Each file is picked up once; with a checkpoint, a restart does not read a processed file
    again.  :func:`lines_of_batch` reads the files of a micro-batch.
    """
    files = (spark.readStream.schema("path STRING, modificationTime TIMESTAMP, length LONG, content BINARY")
             .format("binaryFile").option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", str(max_files_per_trigger)).load(folder))
    return files.select(F.lit(folder).alias("folder"), "path")


def lines_of_batch(batch: DataFrame) -> DataFrame | None:
    """The lines of the files in a micro-batch of :func:`stream_log_files`, or None without files.

    A micro-batch lists no more files than the stream allows per trigger.
    """
    files = batch.collect()
    return read_log_files(batch.sparkSession, files[0].folder, [f.path for f in files]) if files else None
