"""Lookup health: keys that find no partner and keys held twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from blotter.functions import text_key


def _keyed_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per exact-text key, NULL and '' folded into one key ('')."""
    return df.groupBy(text_key(F.col(key)).alias("key")).agg(F.count(F.lit(1)).alias("n"))


def unmatched_keys(incidents: DataFrame, lookups: dict[str, tuple[str, DataFrame, str]]) -> DataFrame:
    """(lookup, side, key, n): incident keys with no lookup row (n incident
    rows) and lookup keys no incident uses (n lookup rows).

    `lookups` maps a lookup's name to (incident key, lookup table, lookup key).
    Each incident gives all its keys at once, so incidents are read once, and
    rows are counted before keys of both sides meet. The NULL/'' key is
    reported as NULL when only NULLs held it, else as ''.
    """
    own = F.array(*[F.struct(F.lit(name).alias("lookup"), F.col(key).alias("text"))
                    for name, (key, _, _) in lookups.items()])
    sides = [incidents.select(F.explode(own).alias("k")).select("k.lookup", F.lit("incident").alias("side"), "k.text")]
    sides += [table.select(F.lit(name).alias("lookup"), F.lit("lookup").alias("side"), F.col(key).alias("text"))
              for name, (_, table, key) in lookups.items()]
    rows = reduce(DataFrame.unionByName, sides).withColumn("key", text_key(F.col("text")))
    met = rows.groupBy("lookup", "key").agg(
        F.min("side").alias("side"), F.max("side").alias("_other"), F.count(F.lit(1)).alias("n"),
        F.max(F.col("text").isNotNull()).alias("_seen_text"))
    shown = F.when((F.col("key") == "") & ~F.col("_seen_text"), F.lit(None).cast("string")).otherwise(F.col("key"))
    return met.where(F.col("side") == F.col("_other")).select("lookup", "side", shown.alias("key"), "n")


def duplicate_keys(incidents: DataFrame, incident_key: str, lookup: DataFrame, lookup_key: str,
                   lookup_name: str) -> DataFrame:
    """(lookup, key, lookup_rows, incidents, extra_rows) for every lookup key
    held by two or more rows; extra_rows is how many rows the join adds."""
    dup = (lookup.groupBy(text_key(F.col(lookup_key)).alias("key"))
           .agg(F.count(F.lit(1)).alias("lookup_rows"), F.max(F.col(lookup_key).isNotNull()).alias("_seen_text"))
           .where(F.col("lookup_rows") >= 2))
    inc = _keyed_counts(incidents, incident_key).withColumnRenamed("n", "incidents")
    joined = dup.join(inc, "key", "left")
    n_inc = F.coalesce(F.col("incidents"), F.lit(0)).cast("bigint")
    shown = F.when((F.col("key") == "") & ~F.col("_seen_text"), F.lit(None).cast("string")).otherwise(F.col("key"))
    return joined.select(
        F.lit(lookup_name).alias("lookup"), shown.alias("key"), F.col("lookup_rows"),
        n_inc.alias("incidents"), (n_inc * (F.col("lookup_rows") - 1)).alias("extra_rows"))
