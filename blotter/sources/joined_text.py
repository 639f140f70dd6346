"""Enriched text lines: `district CSV <TAB> incident CSV <TAB> offence CSV`.

An unmatched lookup is an empty segment. A line is malformed when it does
not have exactly three segments, or when its incident record is malformed
as an incident CSV line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from blotter.functions import csv_field, csv_split
from blotter.schema import CODE_PREFIXED, DISTRICT_PREFIXED, INCIDENT_FIELDS
from blotter.sources.feed import computed_once, incident_field_columns, malformed_reason, raw_header_flag

REASON_BAD_SEGMENTS = "bad_segments"
SEGMENT_SEPARATOR = "\t"


def parse_joined_lines(lines: DataFrame, keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Every line with its three segments parsed, `reason` (NULL if well
    formed), `is_header`, and `no_district` / `no_code` for empty segments."""
    segments = F.split(F.col("line"), SEGMENT_SEPARATOR, -1)
    seg = lines.select(*keep, "line", segments.alias("_seg")).select(
        *keep, "line", F.size("_seg").alias("_n_seg"),
        F.get("_seg", 0).alias("_district"), F.get("_seg", 1).alias("_incident"), F.get("_seg", 2).alias("_code"))
    staged = computed_once(seg, [*keep, "line", "_n_seg", "_district", "_incident", "_code"], {
        "_df": csv_split("_district"), "_if": csv_split("_incident"), "_cf": csv_split("_code")})
    reason = F.when(F.col("_n_seg") != 3, F.lit(REASON_BAD_SEGMENTS)).otherwise(
        malformed_reason(F.col("_incident"), F.col("_if")))
    parsed = staged.select(
        *keep, "line", reason.alias("reason"),
        (reason.isNull() & raw_header_flag(F.col("_if"))).alias("is_header"),
        (F.col("_district") == "").alias("no_district"),
        (F.col("_code") == "").alias("no_code"),
        *[csv_field("_df", i).alias(n) for i, n in enumerate(DISTRICT_PREFIXED)],
        *incident_field_columns(F.col("_if")),
        *[csv_field("_cf", i).alias(n) for i, n in enumerate(CODE_PREFIXED)],
    )
    return parsed


JOINED_COLUMNS = list(DISTRICT_PREFIXED) + list(INCIDENT_FIELDS) + list(CODE_PREFIXED)


def split_joined_lines(lines: DataFrame, keep: tuple[str, ...] = ("source_file",)) -> tuple[DataFrame, DataFrame]:
    """(good rows with `line` and all segment columns, rejected lines with reason)."""
    parsed = parse_joined_lines(lines, keep)
    good = parsed.where(F.col("reason").isNull() & ~F.col("is_header")).select(*keep, "line", *JOINED_COLUMNS)
    rejects = parsed.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")
    return good, rejects
