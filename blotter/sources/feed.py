"""Incident CSV lines: parse them into named text columns and set aside the
structurally broken ones.

A record is comma-separated; a field may be quoted with '"' and a doubled
quote inside stands for one quote. Fields are taken by position in export
order; an empty field is NULL, nothing is trimmed, missing trailing fields
are NULL and fields past the last known one are ignored. A line is
malformed when its quotes do not pair up, or when it has too few fields to
reach the year field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from blotter.functions import csv_field, csv_split, parse_long, quote_count_is_odd
from blotter.schema import INCIDENT_FIELDS, MIN_INCIDENT_FIELDS

REASON_UNBALANCED = "unbalanced_quotes"
REASON_TOO_FEW = "too_few_fields"


def malformed_reason(record: Column, fields: Column) -> Column:
    """First reason that applies to a CSV record, NULL when well formed."""
    return (
        F.when(quote_count_is_odd(record), F.lit(REASON_UNBALANCED))
        .when(F.size(fields) < MIN_INCIDENT_FIELDS, F.lit(REASON_TOO_FEW))
    )


def incident_field_columns(fields: Column, prefix: str = "") -> list[Column]:
    """The named incident columns of a csv_split array; incident_id as BIGINT."""
    cols = []
    for i, name in enumerate(INCIDENT_FIELDS):
        value = csv_field(fields, i)
        if name == "incident_id":
            value = parse_long(value)
        cols.append(value.alias(prefix + name))
    return cols


def raw_header_flag(fields: Column, date_pos: int = 3, year_pos: int = 18) -> Column:
    """Header test on the raw (still quoted) fields. Unquoting cannot add or
    remove a 'Date' or 'Year' substring, so this equals the test on the
    values, and keeps filters from repeating the full field decoding."""
    in_date = F.coalesce(F.get(fields, date_pos).contains("Date"), F.lit(False))
    in_year = F.coalesce(F.get(fields, year_pos).contains("Year"), F.lit(False))
    return in_date | in_year


def computed_once(df: DataFrame, keep: list, columns: dict[str, Column]) -> DataFrame:
    """`keep` columns of `df` plus `columns`, each evaluated once per row.

    The values come out of a one-element `inline` generator. The optimizer
    does not push filters below a generator for conditions on what it
    generates, so a later filter on these values reads them instead of
    re-running the (regular-expression) work that made them.
    """
    one = F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))
    return df.select(*keep, F.inline(one))


def parse_incident_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line with its incident columns, a `reason` (NULL if well formed)
    and `is_header`. `keep` names input columns carried in front."""
    staged = computed_once(lines, [*keep, F.col(line_col).alias("_line")], {"_fields": csv_split(F.col(line_col))})
    reason = malformed_reason(F.col("_line"), F.col("_fields"))
    return staged.select(
        *keep,
        F.col("_line").alias(line_col),
        reason.alias("reason"),
        (reason.isNull() & raw_header_flag(F.col("_fields"))).alias("is_header"),
        *incident_field_columns(F.col("_fields")),
    )


def split_incident_lines(lines: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no")) -> tuple[DataFrame, DataFrame]:
    """(good incident rows, rejected lines with reason).

    Good rows are well formed and not headers; rejects keep `keep` columns,
    the line text and the reason. Both come from one parse, so a caller
    that writes both reads the input once per output.
    """
    parsed = parse_incident_lines(lines, "line", keep)
    good = parsed.where(F.col("reason").isNull() & ~F.col("is_header")).select(*keep, *INCIDENT_FIELDS)
    rejects = parsed.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")
    return good, rejects
