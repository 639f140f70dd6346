"""Positions of rows in a sort order, computed without a single-task window.

`row_number()` over a window with no partition (or over a hot partition)
moves every row of the group into one task. Here rows are range-partitioned
on the full sort order, sorted inside each partition, and numbered with
`monotonically_increasing_id`, which is consecutive within a partition. A
small table of (partition, group) first ids and row counts, at most
partitions x groups rows, gives each partition's offset within its group,
and is broadcast back. The numbered rows are checkpointed first so both
uses see the same partitions even if tasks are retried or partitions are
coalesced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def positions(df: DataFrame, order: list[Column], group_cols: tuple[str, ...] = (),
              position_col: str = "position", num_partitions: int | None = None) -> DataFrame:
    """`df` plus a zero-based BIGINT position of each row within its group
    (all rows when no group) in `order`.

    `order` should be a total order (end with a unique column) for the
    positions to be reproducible; tied rows still get distinct positions.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    full_order = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    numbered = (
        df.repartitionByRange(n, *full_order)
        .sortWithinPartitions(*full_order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__seq", F.monotonically_increasing_id())
    )
    numbered = _checkpointed(numbered)
    stats = numbered.groupBy("__part", *group_cols).agg(
        F.min("__seq").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy(*group_cols).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(
        F.col("__part").alias("__s_part"),
        *[F.col(g).alias(f"__s_{i}") for i, g in enumerate(group_cols)],
        "__first",
        F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"),
    )
    conds = [F.col("__part") == F.col("__s_part")] + [
        F.col(g).eqNullSafe(F.col(f"__s_{i}")) for i, g in enumerate(group_cols)]
    joined = numbered.join(F.broadcast(stats), reduce(lambda a, b: a & b, conds), "inner")
    pos = (F.col("__offset") + F.col("__seq") - F.col("__first")).cast("bigint")
    return joined.select(*df.columns, pos.alias(position_col))
