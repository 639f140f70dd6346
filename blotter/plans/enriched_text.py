"""Jobs over enriched text lines and saved count lines, the files the
enrichment and counting jobs hand to the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter import storage
from blotter.functions import arrest_label, month_bin, parse_year, year_bucket
from blotter.operators.frequency import DEFAULT_TOP_K, count_by, top_k
from blotter.sinks.text import write_counts
from blotter.sources import Tables, parse_count_lines, parse_joined_lines, split_joined_lines
from blotter.sources.feed import REASON_TOO_FEW, REASON_UNBALANCED
from blotter.sources.joined_text import REASON_BAD_SEGMENTS


def valid_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    good, _ = split_joined_lines(Tables(spark, data_dir).joined_lines())
    return good


def scan_joined_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enriched lines as district, incident and offence columns; malformed
    lines are written with their reason to `<out_dir>/quarantine`, and
    header lines are skipped."""
    out = out_dir or storage.run_folder(spark, "joined_text_quarantine")
    good, rejects = split_joined_lines(Tables(spark, data_dir).joined_lines())
    rejects.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return good.drop("line")


def enriched_text_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enriched file: lines, malformed lines by reason, headers and
    lines lacking a code or district match."""
    parsed = parse_joined_lines(Tables(spark, data_dir).joined_lines())

    def n(cond):
        return F.count(F.when(cond, F.lit(1))).cast("bigint")

    fine = F.col("reason").isNull() & ~F.col("is_header")
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        n(F.col("reason") == REASON_BAD_SEGMENTS).alias("bad_segments"),
        n(F.col("reason") == REASON_UNBALANCED).alias("unbalanced_quotes"),
        n(F.col("reason") == REASON_TOO_FEW).alias("too_few_fields"),
        n(F.col("is_header")).alias("headers"),
        n(fine & F.col("no_code")).alias("no_code"),
        n(fine & F.col("no_district")).alias("no_district"),
    )


def count_locations_from_enriched(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid enriched lines per location description (field 8), written as
    `location <TAB> n` lines under `<out_dir>/text`; returns the counts."""
    out = out_dir or storage.run_folder(spark, "location_counts")
    return write_counts(count_by(valid_joined(spark, data_dir), "location"), out, key="location")


def area_counts_from_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by(valid_joined(spark, data_dir), "area_id", names=("key",))


def rank_areas_from_enriched(spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K,
                             out_dir: str | None = None) -> DataFrame:
    """The k areas (field 13) with the most valid enriched lines. All area
    counts are written as `key <TAB> n` lines under `<out_dir>/counts`, and
    the ranking, taken from the written counts, as `key <TAB> n <TAB>
    position` lines under `<out_dir>/top`."""
    out = out_dir or storage.run_folder(spark, "area_ranking")
    counts = write_counts(area_counts_from_enriched(spark, data_dir), f"{out}/counts")
    return write_counts(top_k(counts, k), f"{out}/top", value_cols=("n", "position"))


def tally_domestic_arrests_from_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domestic arrest tally over valid enriched lines."""
    return count_by(valid_joined(spark, data_dir), arrest_label(), names=("label",))


def month_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_joined(spark, data_dir).select("line", month_bin().alias("month_bin"))


def year_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    year = parse_year()
    return valid_joined(spark, data_dir).select("line", year.alias("year"), year_bucket(year).alias("year_bucket"))


def scan_counts_tsv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saved key and count lines; blank lines skipped, lines without a tab
    or with a count that is not an integer reported with source_file, text
    and reason under `<out_dir>/rejects`."""
    out = out_dir or storage.run_folder(spark, "count_line_rejects")
    good, rejects = parse_count_lines(Tables(spark, data_dir).count_lines())
    rejects.write.mode("errorifexists").parquet(f"{out}/rejects")
    return good


def count_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved count lines with no tab or a count that is not an integer."""
    _, rejects = parse_count_lines(Tables(spark, data_dir).count_lines())
    return rejects


def rank_saved_counts(spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The first k saved count lines by count, with positions; each line is
    its own row (repeated keys are not summed)."""
    good, _ = parse_count_lines(Tables(spark, data_dir).count_lines())
    return top_k(good.select("key", "n"), k)


# Reference SQL (DuckDB dialect) over tables registered under their names;
# tests compare the exact jobs above with their statements.
_COUNT_LINES = (
    "(SELECT source_file, line, strpos(line, chr(9)) > 0 AS has_tab, "
    "nullif(split_part(line, chr(9), 1), '') AS key, substr(line, strpos(line, chr(9)) + 1) AS count_text "
    "FROM count_lines WHERE trim(line) <> '')")
_GOOD_COUNTS = (
    "(SELECT source_file, key, try_cast(count_text AS BIGINT) AS n FROM " + _COUNT_LINES + " "
    "WHERE has_tab AND regexp_full_match(count_text, '-?[0-9]+') AND try_cast(count_text AS BIGINT) IS NOT NULL)")
SCAN_COUNTS_TSV_SQL = "SELECT * FROM " + _GOOD_COUNTS
RANK_SAVED_COUNTS_SQL = (
    "SELECT key, n, CAST(row_number() OVER (ORDER BY n DESC, key ASC NULLS FIRST) - 1 AS BIGINT) AS position "
    "FROM " + _GOOD_COUNTS + " QUALIFY position < 25")
