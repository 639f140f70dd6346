"""Text layouts the jobs write: enriched lines and count lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from blotter.functions import csv_record
from blotter.schema import CODE_PREFIXED, DISTRICT_PREFIXED, INCIDENT_FIELDS

REFUSED_REASON = "tab_or_line_break"


def _any_not_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols])


def joined_text_lines(enriched: DataFrame, keep: tuple[str, ...] = ("row_no",), table: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(keep + line, refused rows with keep + reason).

    A line is `district CSV <TAB> incident CSV <TAB> offence CSV`; a side
    with no matched lookup row is an empty segment. The layout cannot hold
    a tab or line break inside a field, so rows holding one are refused
    rather than written corrupt.

    With `table`, all lines are first written there with a `refused` flag and
    both results are read from it, so a caller that uses both has the rows
    enriched and put together once.
    """
    district = F.when(_any_not_null(DISTRICT_PREFIXED), csv_record(DISTRICT_PREFIXED)).otherwise(F.lit(""))
    code = F.when(_any_not_null(CODE_PREFIXED), csv_record(CODE_PREFIXED)).otherwise(F.lit(""))
    line = F.concat_ws("\t", district, csv_record(INCIDENT_FIELDS), code)
    staged = enriched.select(*keep, line.alias("line"))
    # Fields holding a line break are quoted, and tabs pass through
    # unchanged, so a row is unwritable exactly when its line has a line
    # break or more than the two separator tabs.
    broken = (F.regexp_count(F.col("line"), F.lit("\t")) != 2) | F.col("line").contains("\n")
    marked = staged.withColumn("refused", broken)
    if table:
        marked.write.mode("errorifexists").parquet(table)
        marked = enriched.sparkSession.read.schema(marked.schema).parquet(table)
    good = marked.where(~F.col("refused")).select(*keep, "line")
    refused = marked.where(F.col("refused")).select(*keep, F.lit(REFUSED_REASON).alias("reason"))
    return good, refused


def count_lines_text(counts: DataFrame, key: str = "key", value_cols: tuple[str, ...] = ("n",)) -> Column:
    """`key <TAB> n [<TAB> position]` in decimal, NULL key as empty, no quoting."""
    return F.concat_ws("\t", F.coalesce(F.col(key), F.lit("")), *[F.col(c).cast("string") for c in value_cols])


def write_text_lines(df: DataFrame, path: str, column: str = "line", mode: str = "errorifexists") -> None:
    """Write one text line per row of `column`."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def write_counts(counts: DataFrame, path: str, key: str = "key", value_cols: tuple[str, ...] = ("n",)) -> DataFrame:
    """Write counts twice under `path`: `table/` as Parquet and `text/` as
    `key <TAB> n [...]` lines (NULL key empty). The text is derived from
    the written table, so the counts are computed once. Returns the table,
    read back."""
    counts.write.mode("errorifexists").parquet(f"{path}/table")
    written = counts.sparkSession.read.schema(counts.schema).parquet(f"{path}/table")
    write_text_lines(written.select(count_lines_text(written, key, value_cols).alias("line")), f"{path}/text")
    return written
