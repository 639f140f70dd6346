"""What was known before each row, for keys of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def greatest_before(df: DataFrame, key: str, order: list[Column], value: Column, name: str, most: int = 100_000) -> DataFrame:
    """`df` with a column `name`: the greatest `value` among the earlier rows (in
    `order`) with the same `key`, NULL for the first.

    A key of up to `most` rows is worked through in one task, so one shuffle by
    key serves all of them. Only larger keys are spread over tasks."""
    df = df.checkpoint()
    sizes = df.where(F.col(key).isNotNull()).groupBy(key).count()
    large = [row[0] for row in sizes.where(F.col("count") > most).collect()]
    earlier = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    if not large:
        return df.withColumn(name, F.max(value).over(earlier))
    is_large = F.coalesce(F.col(key).isin(*large), F.lit(False))
    usual = df.where(~is_large).withColumn(name, F.max(value).over(earlier))
    return usual.unionByName(_greatest_before_in_parts(df.where(is_large), key, order, value, name))


def _greatest_before_in_parts(df: DataFrame, key: str, order: list[Column], value: Column, name: str) -> DataFrame:
    """As greatest_before, for keys with very many rows.

    Rows are dealt out by key and order together, so each key is spread over
    tasks. What the earlier tasks hold of it is one value each; only keys on the
    border of two tasks need it."""
    dealt = df.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    rows = dealt.withColumns({"_part": F.spark_partition_id(), "_value": value}).checkpoint()
    earlier = Window.partitionBy("_part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn(name, F.max("_value").over(earlier))

    parts = rows.groupBy("_part").agg(F.min(key).alias("low"), F.max(key).alias("high")).orderBy("_part").collect()
    split = {a.high for a, b in zip(parts, parts[1:], strict=False) if a.high == b.low}
    if split:
        whole = rows.where(F.col(key).isin(*split)).groupBy("_part", key).agg(F.max("_value").alias("_whole"))
        parts_before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        ahead = whole.select("_part", key, F.max("_whole").over(parts_before).alias("_ahead"))
        # NULL is the lowest of all, so the greater of the two is right without a check.
        found = found.join(F.broadcast(ahead), ["_part", key], "left").withColumn(name, F.greatest(name, "_ahead"))
    return found.select(*df.columns, name)
