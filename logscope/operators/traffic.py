"""Traffic aggregates behind the dashboards: windows over the event instant of
each request, grouped by optional keys.

All aggregates are partial-aggregated before the shuffle, so a hot key (a
crawler address, a busy hour) only costs one partial row per task.  Exact
percentiles of integer response times use Spark's frequency-map percentile,
whose state grows with the number of distinct values, not with rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.logtime import event_instant
from logscope.operators.detect import anomaly_flag
from logscope.session import materialize


def with_event_time(records: DataFrame, source: str = "dateTime", name: str = "eventTime") -> DataFrame:
    """Add the event instant of each record and keep only records that have one."""
    return records.withColumn(name, event_instant(F.col(source))).filter(F.col(name).isNotNull())


def status_between(lo: int, hi: int) -> Column:
    return F.col("status").between(lo, hi)


def metric_columns(errors: bool = True, anomalies: bool = True, mean: bool = True,
                   p95: str | None = "exact") -> list[Column]:
    """Aggregates of one traffic row.

    ``p95`` is 'exact' (continuous percentile), 'approx' (a value of the group
    within 1/10000 rank error) or None.
    """
    cols = [F.count(F.lit(1)).alias("requests"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes")]
    if errors:
        cols += [F.count_if(status_between(400, 499)).alias("errors_4xx"),
                 F.count_if(status_between(500, 599)).alias("errors_5xx")]
    if anomalies:
        cols.append(F.count_if(anomaly_flag()).alias("anomalies"))
    if mean:
        cols.append(F.avg("responseTime").alias("mean_response_time"))
    if p95 == "exact":
        cols.append(F.percentile(F.col("responseTime"), F.lit(0.95)).alias("p95_response_time"))
    elif p95 == "approx":
        cols.append(F.percentile_approx("responseTime", 0.95, 10000).cast("double").alias("p95_response_time"))
    return cols


def windowed_traffic(records: DataFrame, duration: str = "1 hour", slide: str | None = None,
                     by: tuple[str, ...] = (), time_col: str = "eventTime", **metrics) -> DataFrame:
    """Traffic per event-time window (UTC-aligned) and optional keys.

    ``records`` must carry ``time_col`` (see :func:`with_event_time`).  Sliding
    windows (``slide``) count each record in every window that holds it.  Works
    on streams with a watermark on ``time_col``.
    """
    win = F.window(F.col(time_col), duration, slide) if slide else F.window(F.col(time_col), duration)
    return (records.groupBy(win.alias("w"), *by)
            .agg(*metric_columns(**metrics))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *by, *[c for c in _metric_names(**metrics)]))


def _metric_names(errors: bool = True, anomalies: bool = True, mean: bool = True,
                  p95: str | None = "exact") -> list[str]:
    names = ["requests", "bytes"]
    if errors:
        names += ["errors_4xx", "errors_5xx"]
    if anomalies:
        names.append("anomalies")
    if mean:
        names.append("mean_response_time")
    if p95:
        names.append("p95_response_time")
    return names


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                  rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    Spark applies the limit within each task before the shuffle, so a group with
    many rows sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_name) <= k))


def exact_percentiles(df: DataFrame, group: list[str], value: str,
                      quantiles: dict[str, float], buckets: int = 64,
                      stored: bool = False) -> DataFrame:
    """Continuous percentiles of a high-cardinality value per group, exactly.

    For sorted values v0..vn-1 the q-percentile is the value at position q(n-1),
    linear between neighbours.  No group is sorted as a whole, so a group holding
    a large share of all rows does not land in one task:

    1. approximate cut points split each group's values into about ``buckets``
       value ranges (the cuts only balance the work; exactness comes from counts);
       a value equal to a cut point, as a heavily repeated value is, gets a
       range of its own;
    2. exact counts, minima and maxima per (group, range) give each range's
       first rank;
    3. a range holding a wanted rank answers it directly when it holds one
       distinct value; otherwise it alone is sorted to read the value at that
       rank.  A repeated value is therefore never sorted, however many rows
       carry it.

    The (group, value) pairs are read three times, so they are written once to
    the session's checkpoint folder instead of recomputing whatever produced
    them; pass ``stored=True`` when ``df`` is already such a stored table.  Rows
    with a null value are ignored; groups without values are absent;
    group keys must not be null.
    """
    vals = df.filter(F.col(value).isNotNull()).select(*group, F.col(value).cast("double").alias("_v"))
    if not stored:
        vals = materialize(vals, "percentile-input")
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = vals.groupBy(*group).agg(F.percentile_approx("_v", fractions, 1000).alias("_cuts"))
    below = F.size(F.filter("_cuts", lambda c: c <= F.col("_v")))
    on_cut = (below > 0) & (F.element_at(F.col("_cuts"), F.greatest(below, F.lit(1))) == F.col("_v"))
    binned = (vals.join(cuts, group)
              .select(*group, "_v", (below * 2 + F.when(on_cut, 0).otherwise(1)).alias("_b")))
    counts = binned.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_c"),
                                              F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.select(*group, "_b", "_c", "_min", "_max",
                           F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_start"),
                           F.sum("_c").over(Window.partitionBy(*group)).alias("_n"))
    bounds = _rank_bounds(quantiles)

    def within(idx: Column) -> Column:
        return (idx >= F.col("_start")) & (idx < F.col("_start") + F.col("_c"))

    holds = F.lit(False)
    for lo, hi, _ in bounds.values():
        holds = holds | within(lo) | within(hi)
    wanted = ranges.filter(holds)

    single = wanted.filter(F.col("_min") == F.col("_max"))
    from_single = single.groupBy(*group).agg(
        F.max("_n").alias("_n"),
        *[F.max(F.when(within(idx), F.col("_min"))).alias(f"_{name}_{end}")
          for name, (lo, hi, _) in bounds.items() for end, idx in (("lo", lo), ("hi", hi))])

    sorted_ranges = wanted.filter(F.col("_min") < F.col("_max")).select(*group, "_b", "_start", "_n")
    in_range = Window.partitionBy(*group, "_b").orderBy("_v")
    ranked = (binned.join(sorted_ranges, [*group, "_b"])
              .select(*group, "_v", "_n", (F.col("_start") + F.row_number().over(in_range) - 1).alias("_i")))
    from_sorted = ranked.filter(_any_index(bounds)).groupBy(*group).agg(
        F.max("_n").alias("_n"),
        *[F.max(F.when(F.col("_i") == idx, F.col("_v"))).alias(f"_{name}_{end}")
          for name, (lo, hi, _) in bounds.items() for end, idx in (("lo", lo), ("hi", hi))])

    picked = from_single.unionByName(from_sorted).groupBy(*group).agg(
        *[F.max(c).alias(c) for c in from_single.columns if c not in group])
    return picked.select(*group, *[
        (F.col(f"_{n}_lo") + (F.col(f"_{n}_hi") - F.col(f"_{n}_lo")) * frac).alias(n)
        for n, (_, _, frac) in bounds.items()])


def _rank_bounds(quantiles: dict[str, float]) -> dict[str, tuple[Column, Column, Column]]:
    """Per quantile: the ranks below and above position q(n-1) and the fraction between."""
    bounds = {}
    for name, q in quantiles.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        lo = F.floor(pos)
        bounds[name] = (lo, F.ceil(pos), pos - lo)
    return bounds


def _any_index(bounds: dict) -> Column:
    cond = F.lit(False)
    for lo, hi, _ in bounds.values():
        cond = cond | (F.col("_i") == lo) | (F.col("_i") == hi)
    return cond
