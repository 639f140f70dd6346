"""Jobs over the incident export: derived fields, filters, projections.

All of them drop the header rows that repeat inside the export first, and
are single scans with no shuffle unless noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter import storage
from blotter.functions import (
    domestic_known_arrest, event_date, hour_bin, masked_label, month_bin, parse_year, year_bucket,
)
from blotter.functions.calendar import DEFAULT_BUCKET_YEARS
from blotter.functions.calendar import (
    EVENT_DATE_SQL, HOUR_BIN_SQL, MONTH_BIN_SQL, YEAR_BUCKET_SQL, YEAR_SQL,
)
from blotter.functions.predicates import NOT_HEADER_SQL
from blotter.functions.text import MASKED_LABEL_SQL
from blotter.operators.frequency import DEFAULT_TOP_K, count_by, top_k
from blotter.operators.ordering import positions
from blotter.sinks.partitioned import read_binned
from blotter.sources import Tables


def filter_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows without the header rows repeated inside the export."""
    return Tables(spark, data_dir).incidents()


def filter_domestic_known_arrest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domestic incidents whose arrest flag has a recognised spelling."""
    return Tables(spark, data_dir).incidents().where(domestic_known_arrest())


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interpreted fields (export positions 3, 5, 8, 9, 10, 12, 13, 18)."""
    return Tables(spark, data_dir).incidents().select(
        "row_no", "date_text", "iucr", "location", "arrest", "domestic", "district_id", "area_id", "year_text")


def mask_quoted_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location with its masked label: quoted, inner quotes doubled and
    commas turned into pipes when it holds a comma or quote."""
    return Tables(spark, data_dir).incidents().select(
        "row_no", "location", masked_label("location").alias("masked_location"))


def derive_month_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based month of each incident's date."""
    return Tables(spark, data_dir).incidents().select("row_no", "date_text", month_bin().alias("month_bin"))


def derive_hour_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """12-hour bin label of each incident's time of day."""
    return Tables(spark, data_dir).incidents().select("row_no", "date_text", hour_bin().alias("hour_bin"))


def parse_year_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year field of each incident as an integer."""
    return Tables(spark, data_dir).incidents().select("row_no", "year_text", parse_year().alias("year"))


def derive_year_bucket(spark: SparkSession, data_dir: str, years=DEFAULT_BUCKET_YEARS) -> DataFrame:
    """Year and year bucket of each incident (bucket years default 2001-2004)."""
    year = parse_year()
    return Tables(spark, data_dir).incidents().select(
        "row_no", year.alias("year"), year_bucket(year, years).alias("year_bucket"))


def derive_incident_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event date, month bin, hour bin, year and year bucket of every row."""
    year = parse_year()
    return Tables(spark, data_dir).incidents().select(
        "row_no", event_date().alias("event_date"), month_bin().alias("month_bin"),
        hour_bin().alias("hour_bin"), year.alias("year"), year_bucket(year).alias("year_bucket"))


def year_field_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents whose year field disagrees with the year of their date."""
    df = Tables(spark, data_dir).incidents().select(
        "row_no", "incident_id", F.year(event_date()).alias("date_year"), parse_year().alias("year"))
    return df.where(F.col("date_year") != F.col("year"))


def sort_within_year_bucket(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each incident's place within its year bucket, ordered by year
    (NULL first) then row number, written as the year split writes it: one
    folder per bucket under `out_dir`, every file in year order.

    The overflow bucket takes every other year, so it can hold most rows.
    Rows are range-partitioned on (bucket, year, row_no), sorted and
    numbered within each task; per-task offsets give the places. A last sort
    within tasks keeps every file in year order even where it spills, and no
    bucket is gathered into one task.
    """
    out = out_dir or storage.run_folder(spark, "year_split")
    year = parse_year()
    df = Tables(spark, data_dir).incidents().select(
        "row_no", year.alias("year"), year_bucket(year).alias("year_bucket"))
    order = [F.col("year").asc_nulls_first(), F.col("row_no").asc()]
    ranked = positions(df, order, group_cols=("year_bucket",), position_col="rank")
    in_order = ranked.sortWithinPartitions("year_bucket", "year", "row_no")
    in_order.write.mode("errorifexists").partitionBy("year_bucket").parquet(out)
    return read_binned(spark, out, ranked.schema).select("row_no", "year", "year_bucket", "rank")


def top_offence_codes(spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k offence codes held by the most incident rows (exact text; NULL
    and '' are separate groups here, since no join is involved)."""
    counts = count_by(Tables(spark, data_dir).incidents(), "iucr", names=("key",))
    return top_k(counts, k)


# Reference SQL (DuckDB dialect) over tables registered under their names;
# tests compare each job above with its statement.
_KEPT = "(SELECT * FROM incidents WHERE " + NOT_HEADER_SQL + ")"
_YEAR = YEAR_SQL.format(c="year_text")
_BUCKET = YEAR_BUCKET_SQL.format(y=_YEAR)

FILTER_HEADER_ROWS_SQL = "SELECT * FROM " + _KEPT
FILTER_DOMESTIC_KNOWN_ARREST_SQL = (
    "SELECT * FROM " + _KEPT + " WHERE arrest IN ('TRUE', 'FALSE', 'True', 'False') AND lower(domestic) = 'true'")
PROJECT_FIELDS_SQL = (
    "SELECT row_no, date_text, iucr, location, arrest, domestic, district_id, area_id, year_text FROM " + _KEPT)
MASK_QUOTED_COMMAS_SQL = (
    "SELECT row_no, location, " + MASKED_LABEL_SQL.format(c="location") + " AS masked_location FROM " + _KEPT)
DERIVE_MONTH_BIN_SQL = "SELECT row_no, date_text, " + MONTH_BIN_SQL.format(c="date_text") + " AS month_bin FROM " + _KEPT
DERIVE_HOUR_BIN_SQL = "SELECT row_no, date_text, " + HOUR_BIN_SQL.format(c="date_text") + " AS hour_bin FROM " + _KEPT
PARSE_YEAR_SQL = "SELECT row_no, year_text, " + _YEAR + " AS year FROM " + _KEPT
DERIVE_YEAR_BUCKET_SQL = "SELECT row_no, " + _YEAR + " AS year, " + _BUCKET + " AS year_bucket FROM " + _KEPT
DERIVE_INCIDENT_CALENDAR_SQL = (
    "SELECT row_no, " + EVENT_DATE_SQL.format(c="date_text") + " AS event_date, "
    + MONTH_BIN_SQL.format(c="date_text") + " AS month_bin, " + HOUR_BIN_SQL.format(c="date_text") + " AS hour_bin, "
    + _YEAR + " AS year, " + _BUCKET + " AS year_bucket FROM " + _KEPT)
YEAR_FIELD_MISMATCH_SQL = (
    "SELECT * FROM (SELECT row_no, incident_id, CAST(year(" + EVENT_DATE_SQL.format(c="date_text")
    + ") AS INTEGER) AS date_year, " + _YEAR + " AS year FROM " + _KEPT + ") WHERE date_year <> year")
SORT_WITHIN_YEAR_BUCKET_SQL = (
    "SELECT row_no, year, year_bucket, CAST(row_number() OVER (PARTITION BY year_bucket "
    "ORDER BY year ASC NULLS FIRST, row_no) - 1 AS BIGINT) AS rank FROM ("
    "SELECT row_no, " + _YEAR + " AS year, " + _BUCKET + " AS year_bucket FROM " + _KEPT + ")")
TOP_OFFENCE_CODES_SQL = (
    "SELECT key, n, CAST(row_number() OVER (ORDER BY n DESC, key ASC NULLS FIRST) - 1 AS BIGINT) AS position "
    "FROM (SELECT iucr AS key, count(*) AS n FROM " + _KEPT + " GROUP BY 1) QUALIFY position < 25")
