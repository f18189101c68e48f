"""Which combinations of attributes explain a rise in errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Other days count as if they held this many more records with the usual share of errors.
USUAL = 10


def error_combinations(records: DataFrame, attributes: list[str], min_errors: int = 3, min_share: float = 0.05) -> DataFrame:
    """Combinations of attribute values that failed more than usual on the worst day.

    ``records`` holds ``day``, ``error`` (boolean) and the attributes.  The worst day has the most
    errors above the overall share.  A combination must hold ``min_errors`` and ``min_share`` of that day's
    errors.  So must each of its values, and no attribute has more than ``1 / min_share`` of those; all
    other values are left out before combinations are counted.
    """
    days = records.groupBy("day").agg(F.count(F.lit(1)).alias("records"), F.count_if("error").alias("errors")).collect()
    total, failed = sum(d.records for d in days), sum(d.errors for d in days)
    worst = max(days, key=lambda d: (d.errors * total - failed * d.records, -d.day.toordinal()), default=None)
    share = failed / total if total else 0.0
    day, errors = (worst.day, worst.errors) if worst else (None, 0)

    on_day = F.col("day") == F.lit(day)
    supported = (F.col("errors") >= min_errors) & (F.col("errors") / F.lit(errors) >= min_share) if errors else F.lit(False)
    values = (records.filter(on_day & F.col("error"))
              .select(F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])).alias("v"))
              .groupBy("v.attribute", "v.value").agg(F.count(F.lit(1)).alias("errors")).filter(supported).collect())
    frequent = {a: [v.value for v in values if v.attribute == a and v.value is not None] for a in attributes}

    kept = records.select("error", on_day.alias("on_day"), *[F.when(F.col(a).isin(frequent[a]), F.col(a)).alias(a) for a in attributes])
    counted = kept.groupBy("on_day", *attributes).agg(F.count(F.lit(1)).alias("n"), F.count_if("error").alias("failed"))

    def of(column: str, day: bool):
        return F.coalesce(F.sum(F.when(F.col("on_day") == day, F.col(column))), F.lit(0))
    combined = counted.cube(*attributes).agg(
        *[F.grouping(a).alias(f"any_{a}") for a in attributes], of("n", True).alias("requests"), of("failed", True).alias("errors"),
        of("n", False).alias("other_requests"), of("failed", False).alias("other_errors"))
    named, some = F.lit(True), F.lit(False)
    for a in attributes:
        named, some = named & ((F.col(f"any_{a}") == 1) | F.col(a).isNotNull()), some | (F.col(f"any_{a}") == 0)
    expected = F.col("requests") * (F.col("other_errors") + USUAL * F.lit(share)) / (F.col("other_requests") + USUAL)
    score = F.col("errors") * F.log(F.col("errors") / F.col("expected")) - F.col("errors") + F.col("expected")
    return (combined.filter(named & some & supported).withColumn("expected", expected)
            .filter(F.col("errors") > F.col("expected")).select(*attributes, "requests", "errors", "expected", score.alias("score")))
