"""Values that make up a large share of a table's rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counters of the sketch for each value that can reach the support.
COUNTERS = 100


def frequent_values(df: DataFrame, column: str, support: float = 0.01) -> DataFrame:
    """Values that at least ``support`` of all rows hold, with estimated counts, in one pass.

    At most 2 / support values can reach half the support, so the sketch's list is never cut short
    of a wanted value.  Values down to three quarters of the support may be returned as well.
    """
    k = math.ceil(2 / support)
    top = df.select(F.col(column).cast("string").alias(column)).agg(
        F.expr(f"approx_top_k({column}, {k}, {k * COUNTERS // 2})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (top.select("n", F.explode("top").alias("t")).filter(F.col("t.count") >= 0.75 * support * F.col("n"))
            .select(F.col("t.item").alias(column), F.col("t.count").cast("long").alias("estimate")))
