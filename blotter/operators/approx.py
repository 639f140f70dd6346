"""Approximate summaries: distinct counts, frequent values, quantiles.

All are single aggregations with mergeable sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles), so per-task
partial sketches are combined after one small shuffle and a hot group
never concentrates rows in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

# HyperLogLog++ relative standard deviation: 1%, well inside a 5% bound.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/10000 of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct(df: DataFrame, group: str, value: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL `value`s per `group` (NULL a group)."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias(name))


def frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Values of `column` (NULL a value) held by at least `share` of rows,
    with their counts.

    Counting uses partial aggregation, so the shuffle carries one row per
    distinct value per task; the row total is a one-row aggregate. The
    counts returned are exact, which satisfies any lower-bound tolerance.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total")).first()["total"]
    threshold = math.ceil(share * total - 1e-9)
    return counts.where(F.col("n") >= F.lit(max(threshold, 1)))


def approx_quantiles(df: DataFrame, group: str, value: str, probs: dict[str, float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group, values whose rank is within 1/accuracy of each quantile."""
    names = list(probs)
    q = F.percentile_approx(value, [probs[n] for n in names], accuracy).alias("__q")
    agg = df.where(F.col(value).isNotNull()).groupBy(group).agg(q)
    return agg.select(group, *[F.col("__q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])
