"""Auditing a landed topic: copies, gaps, validity and lateness of messages.

A coordinate is (topic, partition, offset).  Rows sharing a coordinate are copies
of one broker record landed more than once; distinct offsets with equal values
are different records (producer retries) and are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COORDINATE = ["topic", "partition", "offset"]


def dedupe_messages(dump: DataFrame) -> DataFrame:
    """One row per coordinate."""
    return dump.dropDuplicates(COORDINATE)


def duplicate_deliveries(dump: DataFrame) -> DataFrame:
    """Coordinates landed more than once, with their number of copies."""
    return (dump.groupBy(*COORDINATE).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def offset_gaps(dump: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Maximal runs of absent offsets between each partition's first and last offset.

    A gap starts after a present offset whose successor is absent, and ends
    before a present offset whose predecessor is absent.  Both ends are found
    with anti-joins on the coordinate, so no partition is sorted as a whole.
    Starts and ends alternate along the offsets, so the k-th start pairs with the
    k-th end; ranks are counted per block of ``block`` offsets and prefixed over
    blocks, so even a compacted partition with gaps everywhere is ranked in
    pieces of at most one block.
    """
    keys = ["topic", "partition"]
    present = dump.select(*COORDINATE).distinct()
    bounds = present.groupBy(*keys).agg(F.max("offset").alias("_last"))
    after = present.select(*keys, (F.col("offset") + 1).alias("offset"))
    before = present.select(*keys, (F.col("offset") - 1).alias("offset"))
    starts = (after.join(present, COORDINATE, "left_anti")
              .join(bounds, keys).filter(F.col("offset") <= F.col("_last"))
              .select(*keys, F.col("offset").alias("gap_start")))
    firsts = present.groupBy(*keys).agg(F.min("offset").alias("_first"))
    ends = (before.join(present, COORDINATE, "left_anti")
            .join(firsts, keys).filter(F.col("offset") >= F.col("_first"))
            .select(*keys, F.col("offset").alias("gap_end")))
    s = _rank_by_blocks(starts, keys, "gap_start", block)
    e = _rank_by_blocks(ends, keys, "gap_end", block)
    return (s.join(e, [*keys, "_n"])
            .select(*keys, "gap_start", "gap_end",
                    (F.col("gap_end") - F.col("gap_start") + 1).alias("missing")))


def _rank_by_blocks(df: DataFrame, keys: list[str], col: str, block: int) -> DataFrame:
    """Add ``_n``, the 1-based rank of distinct ``col`` values within ``keys``.

    Rows are ranked within blocks of ``block`` values and offset by the count of
    rows in earlier blocks; the prefix runs over one row per block.
    """
    rows = df.withColumn("_blk", F.floor(F.col(col) / F.lit(block)))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = (rows.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_c"))
              .select(*keys, "_blk", F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_before")))
    inner = Window.partitionBy(*keys, "_blk").orderBy(col)
    return (rows.withColumn("_r", F.row_number().over(inner))
            .join(prefix, [*keys, "_blk"])
            .select(*df.columns, (F.col("_before") + F.col("_r")).alias("_n")))


def latest_before(df: DataFrame, order_col: str, value_col: str, bucket_seconds: int = 3600) -> DataFrame:
    """Add ``_prior_max``: the largest ``value_col`` among rows with a strictly
    smaller ``order_col`` (a timestamp), null for the earliest rows.

    Rows at the same instant share one answer, so the rows are first reduced to
    one per distinct instant (a map-side combined aggregate).  A bucket of
    ``bucket_seconds`` then holds at most as many rows as the clock has ticks in
    it, however many rows arrive in that time.  The running maximum works in two
    levels over the instants: a prefix over bucket maxima, combined with a
    running maximum within each bucket.  The answer joins back to the rows on
    the instant; a hot instant is one key that the skew-join handling splits.
    """
    bucket_micros = bucket_seconds * 1_000_000
    rows = df.withColumn("_t", F.unix_micros(F.col(order_col)))
    instants = (rows.groupBy("_t").agg(F.max(value_col).alias("_t_max"))
                .filter(F.col("_t").isNotNull())
                .withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_micros))))
    per_bucket = instants.groupBy("_bucket").agg(F.max("_t_max").alias("_bucket_max"))
    # One row per bucket (an hour), so this single-partition prefix stays small.
    prefix = per_bucket.select(
        "_bucket",
        F.max("_bucket_max").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before_bucket"))
    inner = Window.partitionBy("_bucket").orderBy("_t").rowsBetween(Window.unboundedPreceding, -1)
    prior = (instants.withColumn("_within", F.max("_t_max").over(inner))
             .join(prefix, "_bucket")
             .select("_t", F.greatest(F.col("_within"), F.col("_before_bucket")).alias("_prior_max")))
    return rows.join(prior, "_t", "left").drop("_t")
