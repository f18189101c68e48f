"""Keeping the rows that pass an expensive test, computing the test once.

A filter on a computed column is pushed by the optimizer below the projection
that computes it, and the filter then evaluates the expression again, without
sharing work between its parts (a JSON parse or a regex match referenced by
several checks is repeated per check).  Here the test and the output columns
are computed in one projection, where common subexpressions are evaluated once
per row; rows are emitted by an outer generator (which infers no filter to push
down) and the rows that failed are dropped by a filter on a generated column,
which cannot move below the generator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """``df.filter(condition).select(*columns)``, with ``condition`` and
    ``columns`` evaluated together (each output column must be aliased)."""
    gated = F.when(condition, F.array(F.struct(F.lit(True).alias("_kept"), *columns)))
    return (df.select(gated.alias("_rows")).select(F.inline_outer("_rows"))
            .filter(F.col("_kept").isNotNull()).drop("_kept"))
