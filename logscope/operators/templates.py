"""Templates that many lines of text share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.session import materialize


def line_templates(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Group lines (``file, line_no, value``) by the longest beginning that is common among them.

    In a line's shape every run of letters is an ``a`` and every run of digits a ``0``.  A sequence of
    words is common when ``min_share`` of the lines, and at least two, begin with it.  Returns each
    ``template`` (``*`` stands for further words) with its ``lines`` and the first of them as ``example``.

    Lines of one shape are counted together first.  Beginnings are counted by their hashes, so the
    result does not depend on how the lines are partitioned.
    """
    shape = F.regexp_replace(F.regexp_replace("value", "[A-Za-z]+", "a"), "[0-9]+", "0")
    words = F.filter(F.split(shape, r"[\x09-\x0D\x20]+"), lambda w: w != "")
    shapes = materialize(lines.select("file", "line_no", "value", words.alias("words")).groupBy("words").agg(
        F.count(F.lit(1)).alias("lines"), F.min(F.struct("file", "line_no", "value")).alias("first")), "line-shapes")
    total = shapes.agg(F.sum("lines")).first()[0] or 0

    hashes = F.transform(F.sequence(F.lit(1), F.size("words")), lambda n: F.xxhash64(n, F.slice("words", F.lit(1), n)))
    begun = shapes.filter(F.size("words") > 0).select("words", "lines", F.posexplode(hashes).alias("i", "beginning"))
    common = (begun.groupBy("beginning").agg(F.sum("lines").alias("n"))
              .filter((F.col("n") >= 2) & (F.col("n") / F.lit(max(total, 1)) >= min_share)).select("beginning"))
    longest = begun.join(common, "beginning").groupBy("words").agg((F.max("i") + 1).alias("known"))
    known = F.coalesce("known", F.lit(0))
    more = F.when(F.size("words") > known, F.array(F.lit("*"))).otherwise(F.array().cast("array<string>"))
    template = F.array_join(F.concat(F.slice("words", F.lit(1), known), more), " ")
    return (shapes.join(longest, "words", "left").groupBy(template.alias("template"))
            .agg(F.sum("lines").alias("lines"), F.min("first").alias("first"))
            .select("template", "lines", F.col("first.value").alias("example")))
