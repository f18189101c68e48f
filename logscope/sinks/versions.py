"""Partitioned tables that a job can stop writing at any moment.

    table/write=000000000007-replace/log_date=2025-01-06/part-....parquet

Every write gets a folder of its own and counts once it is complete, when Spark has marked it
with ``_SUCCESS``.  An ``add`` adds its rows to the partitions it holds; a ``replace`` takes the
place of all earlier rows of its partitions.  Nothing stored before is changed or deleted, so a
write that stops halfway loses and repeats no row, and readers never see a part of it.  One job
writes to a table at a time.  Folders that a later ``replace`` superseded can be deleted once no
reader needs them.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.session import materialize

# Files of a compacted partition are about this large.
FILE_BYTES = 128 << 20


def _matches(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, from the session's Hadoop file system."""
    glob = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(glob)
    return [status.getPath().toString() for status in found or []]


def _current(spark: SparkSession, path: str, unit: str) -> dict[str, list[str]]:
    """For each partition, the folders that hold its rows now, oldest first."""
    complete = {p.rsplit("/", 2)[1] for p in _matches(spark, f"{path}/write=*/_SUCCESS")}
    folders: dict[str, list[str]] = defaultdict(list)
    for folder in sorted(_matches(spark, f"{path}/write=*/{unit}=*")):
        write, partition = folder.rsplit("/", 2)[1:]
        if write in complete:
            if write.endswith("replace"):
                folders[partition].clear()
            folders[partition].append(folder)
    return folders


def _write(rows: DataFrame, path: str, kind: str, unit: str, within: tuple[str, ...] = ()) -> str:
    used = [int(p.rsplit("=", 1)[1].split("-")[0]) for p in _matches(rows.sparkSession, f"{path}/write=*")]
    folder = f"{path}/write={max(used, default=-1) + 1:012d}-{kind}"
    rows.write.partitionBy(unit, *within).parquet(folder)
    return folder


def add(rows: DataFrame, path: str, unit: str = "log_date") -> None:
    """Add rows to the table; each partition gets few files."""
    _write(rows.hint("rebalance", unit), path, "add", unit)


def upsert(updates: DataFrame, path: str, keys: list[str], order_col: str, unit: str = "log_date") -> None:
    """Add rows that take the place of stored ones with equal keys when the table is read with these keys.

    Of several updates with one key the row with the largest ``order_col`` counts.  A key always
    belongs to the same partition.
    """
    latest = F.max_by(F.struct(*[c for c in updates.columns if c not in keys]), order_col)
    add(updates.groupBy(*keys).agg(latest.alias("_row")).select(*keys, "_row.*"), path, unit)


def replace_partition(rows: DataFrame, path: str, unit: str, value: int, within: tuple[str, ...] = ()) -> None:
    """Make ``rows`` the only rows of the partition ``unit = value``, also if there are none."""
    folder = _write(rows.withColumn(unit, F.lit(value).cast("long")), path, "replace", unit, within)
    jvm = rows.sparkSession.sparkContext._jvm
    partition = jvm.org.apache.hadoop.fs.Path(f"{folder}/{unit}={value}")
    partition.getFileSystem(rows.sparkSession.sparkContext._jsc.hadoopConfiguration()).mkdirs(partition)


def _read(spark: SparkSession, path: str, schema: T.StructType, folders: list[str]) -> DataFrame:
    """The rows of some folders, with the name of their ``write``."""
    if not folders:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("write", T.StringType())]))
    whole = T.StructType([*schema.fields, T.StructField("write", T.StringType())])
    return spark.read.schema(whole).option("basePath", path).parquet(*folders)


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    rest = [c for c in rows.columns if c not in (*keys, "write")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "write").alias("_row")).select(*keys, "_row.*")


def read(spark: SparkSession, path: str, schema: T.StructType, unit: str = "log_date",
         keys: list[str] | None = None) -> DataFrame:
    """The table's rows, in the columns of ``schema``, which includes the partition columns.

    With ``keys``, a row that was added later takes the place of an earlier one with equal keys.
    Only partitions with rows from several writes are grouped for that.
    """
    current = _current(spark, path, unit).values()
    single = _read(spark, path, schema, [f for folders in current for f in folders if len(folders) == 1 or not keys])
    several = [f for folders in current for f in folders if len(folders) > 1 and keys]
    names = [f.name for f in schema.fields]
    if not several:
        return single.select(*names)
    return single.select(*names).unionByName(_latest(_read(spark, path, schema, several), keys).select(*names))


def merge(updates: DataFrame, path: str, keys: list[str], unit: str = "log_date") -> None:
    """Store one row per key: ``updates`` replace stored rows with equal keys and add the others.

    Rewrites the partitions that get rows, so it suits small tables.  A key always belongs to the same partition.
    """
    spark = updates.sparkSession
    updates = materialize(updates.dropDuplicates(keys), "updates")
    current = _current(spark, path, unit)
    touched = updates.select(F.col(unit).alias("_unit")).distinct()
    folders = [f for held in current.values() for f in held]
    stored = _read(spark, path, updates.schema, folders).drop("write")
    stored = stored.join(touched, F.col(unit).eqNullSafe(F.col("_unit")), "left_semi")
    kept = stored.join(updates.select(*keys), keys, "left_anti").select(*updates.columns)
    _write(kept.unionByName(updates).hint("rebalance", unit), path, "replace", unit)


def files(spark: SparkSession, path: str, schema: T.StructType, unit: str = "log_date") -> DataFrame:
    """For each partition: ``files`` and ``bytes`` that hold its rows now, from the listing alone."""
    folders = [f for held in _current(spark, path, unit).values() for f in held]
    if not folders:
        return spark.createDataFrame([], T.StructType([schema[unit]])).withColumns(
            {"files": F.lit(0).cast("long"), "bytes": F.lit(0).cast("long")})
    listed = spark.read.format("binaryFile").option("basePath", path).option("pathGlobFilter", "*.parquet").load(folders)
    return (listed.groupBy(F.col(unit).cast(schema[unit].dataType).alias(unit))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))


def compact(spark: SparkSession, path: str, schema: T.StructType, unit: str = "log_date",
            keys: list[str] | None = None, file_bytes: int = FILE_BYTES) -> None:
    """Rewrite partitions that have more files than their size needs, each file about ``file_bytes`` large.

    A partition below that size ends in one file.  Partitions that are compact already are left alone.
    """
    parts = F.greatest(F.ceil(F.col("bytes") / file_bytes), F.lit(1)).cast("int")
    loose = files(spark, path, schema, unit).withColumn("parts", parts).filter("files > parts")
    loose = materialize(loose.select(F.col(unit).alias("_unit"), "parts"), "loose-partitions")
    if loose.isEmpty():
        return
    rows = read(spark, path, schema, unit, keys)
    columns = rows.columns
    rows = rows.join(F.broadcast(loose), F.col(unit).eqNullSafe(F.col("_unit")))
    part = F.pmod(F.xxhash64(*[c for c in columns if c != unit]), F.col("parts"))
    _write(rows.withColumn("_part", part).repartition(unit, "_part").select(*columns), path, "replace", unit)


def compact_and_report(spark: SparkSession, path: str, schema: T.StructType, unit: str = "log_date") -> DataFrame:
    """Compact the table; returns each partition's ``records``, ``files_before`` and ``files_after``."""
    before = materialize(files(spark, path, schema, unit).select(F.col(unit), F.col("files").alias("files_before")), "files")
    compact(spark, path, schema, unit)
    after = files(spark, path, schema, unit).select(F.col(unit), F.col("files").alias("files_after"))
    records = read(spark, path, schema, unit).groupBy(unit).agg(F.count(F.lit(1)).alias("records"))
    # Each of the three has one row per partition; unlike a join, grouping also matches the partition of null.
    rows = records.unionByName(before, allowMissingColumns=True).unionByName(after, allowMissingColumns=True)
    return rows.groupBy(unit).agg(*[F.max(c).alias(c) for c in ("records", "files_before", "files_after")])
