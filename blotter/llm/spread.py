"""Joins whose keys may hold any share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from blotter.llm.columns import free_name

#: Keys dealt out over tasks at once, and the most tasks for one of them.
HOT_KEYS = PARTS = 1_000


def spread_join(many: DataFrame, few: DataFrame, on: list[str], how: str = "inner", sizes: DataFrame | None = None, most: int = 1_000) -> DataFrame:
    """`many` joined with `few` on the columns `on`, where one key may hold a
    large share of `many`.

    The rows of keys with over `most` rows are dealt out over several tasks,
    and their rows of `few` go to each. Only the HOT_KEYS most frequent keys are
    looked up, so the list is small; no other key can have more than one in
    HOT_KEYS of all rows. `sizes` (the keys and `count`) saves counting them."""
    sizes = many.groupBy(*on).count() if sizes is None else sizes.select(*on, "count")
    hot = sizes.where(F.col("count") > most).orderBy(F.desc("count")).limit(HOT_KEYS).collect()
    if not hot:
        return many.join(few, on, how)
    part, parts = free_name(many.join(few, on), "part"), free_name(many.join(few, on), "parts")
    dealt = many.sparkSession.createDataFrame(hot, sizes.schema).select(*on, F.least(F.ceil(F.col("count") / most), F.lit(PARTS)).cast("int").alias(parts))
    own = F.pmod(F.xxhash64(*(F.col(f"`{name}`") for name in many.columns)), F.coalesce(parts, F.lit(1))).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.coalesce(parts, F.lit(1)) - 1))
    left = many.join(F.broadcast(dealt), on, "left").withColumn(part, own).drop(parts)
    right = few.join(F.broadcast(dealt), on, "left").withColumn(part, every).drop(parts)
    return left.join(right, [*on, part], how).drop(part)


def among(rows: DataFrame, number: Column, numbers: DataFrame) -> DataFrame:
    """The `rows` whose `number`, 0 or more, is one of `numbers` (one column).

    Each of these goes to every task as a single bit, so `rows` are not shuffled.
    They take least room if they lie close together."""
    def bit(of: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), (of % 64).cast("int"))

    named, number = F.col(f"`{numbers.columns[0]}`").cast("bigint"), number.cast("bigint")
    words = numbers.groupBy(F.shiftright(named, 6).alias("__word")).agg(F.bit_or(bit(named)).alias("__bits"))
    met = rows.withColumns({"__own": F.shiftright(number, 6), "__bit": bit(number)}).join(F.broadcast(words), F.col("__own") == F.col("__word"))
    return met.where(F.col("__bits").bitwiseAND(F.col("__bit")) != 0).select(*(F.col(f"`{name}`") for name in rows.columns))
