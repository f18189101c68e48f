"""Lines set aside, and recovering some of them later.

A quarantine is kept in numbered versions: each recovery writes what is still rejected as a new
version and leaves earlier ones as they are, so a run that stops halfway loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logscope.operators.parse import parse_access_logs, rejected_lines
from logscope.sinks.tables import path_exists

LINE = ["file", "line_no"]
REJECTED = "file string, line_no long, value string, reason string"


def versions(spark: SparkSession, path: str) -> tuple[int | None, int]:
    """The latest complete version of the quarantine at ``path``, and the first unused number."""
    latest, number = None, 0
    while path_exists(spark, f"{path}/{number}"):
        if path_exists(spark, f"{path}/{number}/_SUCCESS"):
            latest = number
        number += 1
    return latest, number


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The lines that are still rejected."""
    latest, _ = versions(spark, path)
    return spark.read.schema(REJECTED).parquet(f"{path}/{latest}")


def recover_lines(spark: SparkSession, root: str, rejects: Callable[[], DataFrame], pattern: str) -> DataFrame:
    """Parse the lines in ``root/quarantine`` again with ``pattern``.

    Lines that it accepts are appended to ``root/records``, unless they are there already, and
    the others stay in quarantine.  A missing quarantine is filled with ``rejects()``.  Returns
    the record table.
    """
    quarantine, records = f"{root}/quarantine", f"{root}/records"
    latest, unused = versions(spark, quarantine)
    if latest is None:
        rejects().write.parquet(f"{quarantine}/{unused}")
        unused += 1
    lines = read_quarantine(spark, quarantine)
    found = parse_access_logs(lines, pattern=pattern)
    schema = found.schema
    if path_exists(spark, records):
        found = found.join(spark.read.schema(schema).parquet(records).select(*LINE), LINE, "left_anti")
    found.write.mode("append").parquet(records)
    rejected_lines(lines, pattern=pattern).write.parquet(f"{quarantine}/{unused}")
    return spark.read.schema(schema).parquet(records)
