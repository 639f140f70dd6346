"""Folder-per-bin datasets.

Rows are rebalanced by their bin before the write, so a bin gets few files of
sensible size however many tasks read the input, and a large bin is split over
tasks. A NULL bin goes to Spark's default-partition folder. Reading back with an explicit schema
keeps the bin's type, and a filter on the bin column prunes folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T


def write_binned(df: DataFrame, path: str, bin_col: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write every row of `df` into the folder of its `bin_col` value."""
    df.hint("rebalance", F.col(bin_col)).write.mode(mode).partitionBy(bin_col).format(fmt).save(path)


def read_binned(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a binned dataset back with an explicit schema (bin column included)."""
    reader = spark.read.schema(schema).format(fmt)
    # A carriage return is part of a line: only line feeds end one.
    return (reader.option("lineSep", "\n") if fmt == "text" else reader).load(path)


def write_year_partitions(df: DataFrame, path: str, bucket_col: str = "year_bucket", year_col: str = "year",
                          tie_col: str | None = "row_no", fmt: str = "parquet", mode: str = "errorifexists",
                          num_partitions: int | None = None) -> None:
    """Write rows into one folder per year bucket, each file in ascending
    year (NULL first).

    Rows are hash-partitioned on (bucket, year, tie column), so even a
    bucket that holds most rows is spread over every task, and each task
    sorts its rows by (bucket, year, tie). The sort satisfies the writer's
    ordering, so every file it writes holds one bucket in year order. No
    range sampling is needed, so the input is computed once. Without a tie
    column a hash of the whole row spreads the rows instead.
    """
    tie = F.col(tie_col) if tie_col else F.xxhash64(*[F.col(c) for c in df.columns])
    keys = [F.col(bucket_col), F.col(year_col), tie]
    spread_rows = df.repartition(num_partitions, *keys) if num_partitions else df.repartition(*keys)
    order = [F.col(bucket_col).asc_nulls_first(), F.col(year_col).asc_nulls_first(), tie.asc_nulls_first()]
    (spread_rows.sortWithinPartitions(*order)
     .write.mode(mode).partitionBy(bucket_col).format(fmt).save(path))
