"""Counting, ordering, ranking and top-k over grouped counts.

Counts use Spark's partial aggregation, so each task combines its rows
before the shuffle and a hot key costs one row per task, not one per
incident. The canonical order is count descending, then key ascending by
code point with NULL first (Spark compares strings as UTF-8 bytes, which
is code-point order). Top-k plans as a TakeOrderedAndProject: every task
keeps its k best and only those are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from blotter.operators.ordering import positions

DEFAULT_TOP_K = 25


def count_by(df: DataFrame, *keys: str | Column, names: tuple[str, ...] | None = None) -> DataFrame:
    """One row per distinct key combination (NULL a group) with n BIGINT."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    if names:
        cols = [c.alias(nm) for c, nm in zip(cols, names)]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


def count_order(key: str = "key", descending: bool = True) -> list[Column]:
    n = F.col("n").desc() if descending else F.col("n").asc()
    return [n, F.col(key).asc_nulls_first()]


def with_positions(counts: DataFrame, key: str = "key", descending: bool = True) -> DataFrame:
    """Every count row with its zero-based position in the count order;
    tied counts get different positions, broken by key."""
    return positions(counts, count_order(key, descending))


def sorted_with_positions(counts: DataFrame, key: str = "key", descending: bool = True) -> DataFrame:
    """Rows in count order with their position, returned in that order."""
    return with_positions(counts, key, descending).orderBy("position")


def top_k(counts: DataFrame, k: int = DEFAULT_TOP_K, key: str = "key", descending: bool = True) -> DataFrame:
    """The first k rows in count order (all if fewer), cutting through ties,
    with zero-based positions. The window runs over the k kept rows only."""
    order = count_order(key, descending)
    kept = counts.orderBy(*order).limit(k)
    return kept.withColumn("position", (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint"))


def top_k_per_group(counts: DataFrame, group: str, k: int, key: str = "key", salt: int = 64) -> DataFrame:
    """The first k rows of each group in count order, with positions.

    A group's keys are first split by a hash of the key into `salt`
    sub-groups and only each sub-group's first k rows are kept; a group's
    first k rows are among those candidates, since the order is total. The
    final ranking then sees at most k x salt rows per group, however many
    keys the group holds, so no group's keys are gathered into one task.
    """
    order = count_order(key)
    sub = F.pmod(F.xxhash64(F.col(key)), F.lit(salt))
    first_in_sub = F.row_number().over(Window.partitionBy(F.col(group), sub).orderBy(*order))
    candidates = counts.withColumn("__r", first_in_sub).where(F.col("__r") <= k).drop("__r")
    w = Window.partitionBy(group).orderBy(*order)
    ranked = candidates.withColumn("position", (F.row_number().over(w) - 1).cast("bigint"))
    return ranked.where(F.col("position") < k)
