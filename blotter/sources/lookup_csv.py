"""Lookup files written as CSV: key in the first field, then the payload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.functions import csv_record
from blotter.schema import text_struct


def write_lookup_csv(lookup: DataFrame, path: str) -> None:
    """Write a lookup as CSV text: one record per row, fields quoted with
    doubled quotes where they hold a comma, quote or line break, NULL as
    the empty field, white space kept."""
    lookup.select(csv_record(lookup.columns).alias("value")).write.mode("errorifexists").text(path)


def read_lookup_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV lookup back into named text columns.

    The schema is explicit (no inference); quoted line breaks are allowed,
    which makes each file one split, fine for lookups that do not grow.
    Empty fields, quoted or not, are NULL and nothing is trimmed.
    """
    raw = (
        spark.read.schema(text_struct(columns))
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return raw.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in columns])
