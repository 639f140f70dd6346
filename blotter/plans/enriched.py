"""Jobs over enriched incidents: incidents joined to offence codes and
districts, then counted, ranked, tallied and binned.

Enrichment keeps every non-header incident, multiplies it by repeated
lookup keys and broadcasts the (size-checked) lookups, so the incident
side is scanned once and shuffled only by the final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.functions import arrest_label, event_date, hour_bin, masked_label, month_bin, parse_year, year_bucket
from blotter.functions.calendar import (
    EVENT_DATE_SQL, HOUR_BIN_SQL, MONTH_BIN_SQL, YEAR_BUCKET_SQL, YEAR_SQL,
)
from blotter.functions.predicates import ARREST_FLAG_SQL, ARREST_LABEL_SQL, NOT_HEADER_SQL, arrest_flag
from blotter.functions.text import MASKED_LABEL_SQL
from blotter.operators.enrich import districts_right_join_coded, enrich
from blotter.operators.frequency import (
    DEFAULT_TOP_K, count_by, sorted_with_positions, top_k, top_k_per_group, with_positions,
)
from blotter.schema import ENRICHED_COLUMNS
from blotter.sources import Tables

AREA_KEY = "area_id"


def enriched_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-header incidents with offence-code and district details."""
    t = Tables(spark, data_dir)
    return enrich(t.incidents(), t.offence_codes(), t.districts())


def enrich_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident with its code and district details, unmatched kept."""
    return enriched_incidents(spark, data_dir).select(*ENRICHED_COLUMNS)


def join_districts_to_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts right-joined to incidents already paired with codes."""
    t = Tables(spark, data_dir)
    return districts_right_join_coded(t.incidents(), t.offence_codes(), t.districts()).select(*ENRICHED_COLUMNS)


def area_counts(spark: SparkSession, data_dir: str, key: str = AREA_KEY) -> DataFrame:
    return count_by(enriched_incidents(spark, data_dir), key, names=("key",))


def count_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched incidents per location description, every location kept."""
    return count_by(enriched_incidents(spark, data_dir), "location")


def count_by_area(spark: SparkSession, data_dir: str, key: str = AREA_KEY) -> DataFrame:
    """Enriched incidents per area id: the field the "by district" ranking
    groups on. Pass key='district_id' for police districts."""
    return area_counts(spark, data_dir, key)


def count_by_district_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched incidents per police district id and matched district name."""
    return count_by(enriched_incidents(spark, data_dir), "district_id", "district_name")


def count_domestic_arrests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domestic arrest tally: recognised spellings apart, others Unknown."""
    return count_by(enriched_incidents(spark, data_dir), arrest_label(), names=("label",))


def count_by_month_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched incidents per zero-based month, pooled over years."""
    return count_by(enriched_incidents(spark, data_dir), month_bin(), names=("month_bin",))


def count_by_hour_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched incidents per hour-of-day bin."""
    return count_by(enriched_incidents(spark, data_dir), hour_bin(), names=("hour_bin",))


def count_by_year_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched incidents per year bucket and year."""
    year = parse_year()
    return count_by(enriched_incidents(spark, data_dir), year_bucket(year), year, names=("year_bucket", "year"))


def count_by_location_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched incidents per masked location label (quoted, commas as pipes), the
    label earlier count files use for locations."""
    return count_by(enriched_incidents(spark, data_dir), masked_label("location"), names=("label",))


def count_by_offence_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched incidents per offence primary type from the code lookup."""
    return count_by(enriched_incidents(spark, data_dir), "code_primary_type")


def count_by_community_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched incidents per community area (exact text, NULL a group)."""
    return count_by(enriched_incidents(spark, data_dir), "community_area")


def arrest_rate_by_offence_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offence primary type of the code lookup (NULL when no code
    matched): enriched rows, rows whose arrest flag reads as yes or no, the
    yes rows among them, and their share (NULL when no row has a flag)."""
    flag = arrest_flag()
    agg = enriched_incidents(spark, data_dir).groupBy("code_primary_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count(flag).alias("flagged"),
        F.coalesce(F.sum(flag), F.lit(0)).cast("bigint").alias("arrests"))
    rate = F.when(F.col("flagged") > 0, F.col("arrests") / F.col("flagged"))
    return agg.select("code_primary_type", "rows", "flagged", "arrests", rate.alias("arrest_rate"))


def arrest_rate_by_district_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident district id (NULL a group) and year bucket: enriched
    rows, rows whose arrest flag reads as yes or no, the yes rows, and
    their share (NULL when no row has a flag)."""
    flag = arrest_flag()
    agg = enriched_incidents(spark, data_dir).groupBy(
        "district_id", year_bucket(parse_year()).alias("year_bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(flag).alias("flagged"),
        F.coalesce(F.sum(flag), F.lit(0)).cast("bigint").alias("arrests"))
    rate = F.when(F.col("flagged") > 0, F.col("arrests") / F.col("flagged"))
    return agg.select("district_id", "year_bucket", "rows", "flagged", "arrests", rate.alias("arrest_rate"))


def arrest_tally_by_year_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domestic arrest tally split by year bucket."""
    return count_by(enriched_incidents(spark, data_dir), year_bucket(parse_year()), arrest_label(),
                    names=("year_bucket", "label"))


def arrest_tally_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domestic arrest tally split by the incident's district id."""
    return count_by(enriched_incidents(spark, data_dir), "district_id", arrest_label(),
                    names=("district_id", "label"))


def monthly_counts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched incidents per area id and month bin."""
    return count_by(enriched_incidents(spark, data_dir), "area_id", month_bin(), names=("area_id", "month_bin"))


def hourly_counts_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched incidents per location description and hour bin."""
    return count_by(enriched_incidents(spark, data_dir), "location", hour_bin(), names=("location", "hour_bin"))


def daily_counts_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched incidents per event date and district id."""
    return count_by(enriched_incidents(spark, data_dir), event_date(), "district_id",
                    names=("event_date", "district_id"))


def rank_by_count(spark: SparkSession, data_dir: str, key: str = AREA_KEY) -> DataFrame:
    """Every area count numbered from zero by descending count, ties by key."""
    return with_positions(area_counts(spark, data_dir, key))


def sort_by_count(spark: SparkSession, data_dir: str, key: str = AREA_KEY) -> DataFrame:
    """Area counts in descending count order, with the order as a position."""
    return sorted_with_positions(area_counts(spark, data_dir, key))


def sort_by_count_ascending(spark: SparkSession, data_dir: str, key: str = AREA_KEY) -> DataFrame:
    """Area counts in ascending count order, then key."""
    return sorted_with_positions(area_counts(spark, data_dir, key), descending=False)


def top_districts(spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K, key: str = AREA_KEY) -> DataFrame:
    """The k area ids with the most enriched incidents, positions from 0."""
    return top_k(area_counts(spark, data_dir, key), k)


def top_locations(spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k location descriptions with the most enriched incidents."""
    return top_k(count_by(enriched_incidents(spark, data_dir), "location", names=("key",)), k)


def top_areas_per_year_bucket(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k area ids with the most enriched incidents within each bucket."""
    counts = count_by(enriched_incidents(spark, data_dir), year_bucket(parse_year()), "area_id",
                      names=("year_bucket", "key"))
    return top_k_per_group(counts, "year_bucket", k).select("year_bucket", "key", "n", "position")


# Reference SQL (DuckDB dialect) over tables registered under their names;
# tests compare each job above with its statement.
ENRICHED_ROWS_SQL = (
    "WITH enriched AS (SELECT k.*, c.iucr AS code_iucr, c.primary_type AS code_primary_type, "
    "c.description AS code_description, c.index_code AS code_index_code, d.district_id AS dist_district_id, "
    "d.district_name, d.address, d.phone "
    "FROM (SELECT * FROM incidents WHERE " + NOT_HEADER_SQL + ") k "
    "LEFT JOIN offence_codes c ON coalesce(k.iucr, '') = coalesce(c.iucr, '') "
    "LEFT JOIN districts d ON coalesce(k.district_id, '') = coalesce(d.district_id, '')) "
)
_YEAR = YEAR_SQL.format(c="year_text")
_BUCKET = YEAR_BUCKET_SQL.format(y=_YEAR)
_MONTH = MONTH_BIN_SQL.format(c="date_text")
_HOUR = HOUR_BIN_SQL.format(c="date_text")
_AREA_COUNTS = "(SELECT area_id AS key, count(*) AS n FROM enriched GROUP BY 1)"


def _ranked(source: str, descending: bool = True, k: int | None = None) -> str:
    order = "n DESC" if descending else "n ASC"
    sql = ("SELECT key, n, CAST(row_number() OVER (ORDER BY " + order + ", key ASC NULLS FIRST) - 1 AS BIGINT) "
           "AS position FROM " + source)
    return sql + (f" QUALIFY position < {k}" if k is not None else "")


ENRICH_INCIDENTS_SQL = ENRICHED_ROWS_SQL + "SELECT * FROM enriched"
COUNT_BY_LOCATION_SQL = ENRICHED_ROWS_SQL + "SELECT location, count(*) AS n FROM enriched GROUP BY 1"
COUNT_BY_AREA_SQL = ENRICHED_ROWS_SQL + "SELECT * FROM " + _AREA_COUNTS
COUNT_BY_DISTRICT_ID_SQL = (
    ENRICHED_ROWS_SQL + "SELECT district_id, district_name, count(*) AS n FROM enriched GROUP BY 1, 2")
COUNT_DOMESTIC_ARRESTS_SQL = ENRICHED_ROWS_SQL + "SELECT " + ARREST_LABEL_SQL + " AS label, count(*) AS n FROM enriched GROUP BY 1"
COUNT_BY_MONTH_BIN_SQL = ENRICHED_ROWS_SQL + "SELECT " + _MONTH + " AS month_bin, count(*) AS n FROM enriched GROUP BY 1"
COUNT_BY_HOUR_BIN_SQL = ENRICHED_ROWS_SQL + "SELECT " + _HOUR + " AS hour_bin, count(*) AS n FROM enriched GROUP BY 1"
COUNT_BY_YEAR_BUCKET_SQL = (
    ENRICHED_ROWS_SQL + "SELECT " + _BUCKET + " AS year_bucket, " + _YEAR + " AS year, count(*) AS n "
    "FROM enriched GROUP BY 1, 2")
COUNT_BY_LOCATION_AS_REPORTED_SQL = (
    ENRICHED_ROWS_SQL + "SELECT " + MASKED_LABEL_SQL.format(c="location") + " AS label, count(*) AS n "
    "FROM enriched GROUP BY 1")
COUNT_BY_COMMUNITY_AREA_SQL = ENRICHED_ROWS_SQL + "SELECT community_area, count(*) AS n FROM enriched GROUP BY 1"
ARREST_RATE_BY_OFFENCE_TYPE_SQL = (
    ENRICHED_ROWS_SQL + "SELECT code_primary_type, count(*) AS rows, count(f) AS flagged, "
    "coalesce(sum(f), 0)::BIGINT AS arrests, CASE WHEN count(f) > 0 THEN sum(f) / count(f) END AS arrest_rate "
    "FROM (SELECT *, " + ARREST_FLAG_SQL + " AS f FROM enriched) GROUP BY 1")
ARREST_RATE_BY_DISTRICT_AND_YEAR_SQL = (
    ENRICHED_ROWS_SQL + "SELECT district_id, " + _BUCKET + " AS year_bucket, count(*) AS rows, count(f) AS flagged, "
    "coalesce(sum(f), 0)::BIGINT AS arrests, CASE WHEN count(f) > 0 THEN sum(f) / count(f) END AS arrest_rate "
    "FROM (SELECT *, " + ARREST_FLAG_SQL + " AS f FROM enriched) GROUP BY 1, 2")
COUNT_BY_OFFENCE_TYPE_SQL = ENRICHED_ROWS_SQL + "SELECT code_primary_type, count(*) AS n FROM enriched GROUP BY 1"
ARREST_TALLY_BY_YEAR_BUCKET_SQL = (
    ENRICHED_ROWS_SQL + "SELECT " + _BUCKET + " AS year_bucket, " + ARREST_LABEL_SQL + " AS label, count(*) AS n "
    "FROM enriched GROUP BY 1, 2")
ARREST_TALLY_BY_DISTRICT_SQL = (
    ENRICHED_ROWS_SQL + "SELECT district_id, " + ARREST_LABEL_SQL + " AS label, count(*) AS n FROM enriched GROUP BY 1, 2")
MONTHLY_COUNTS_BY_AREA_SQL = (
    ENRICHED_ROWS_SQL + "SELECT area_id, " + _MONTH + " AS month_bin, count(*) AS n FROM enriched GROUP BY 1, 2")
HOURLY_COUNTS_BY_LOCATION_SQL = (
    ENRICHED_ROWS_SQL + "SELECT location, " + _HOUR + " AS hour_bin, count(*) AS n FROM enriched GROUP BY 1, 2")
DAILY_COUNTS_BY_DISTRICT_SQL = (
    ENRICHED_ROWS_SQL + "SELECT " + EVENT_DATE_SQL.format(c="date_text") + " AS event_date, district_id, count(*) AS n "
    "FROM enriched GROUP BY 1, 2")
RANK_BY_COUNT_SQL = ENRICHED_ROWS_SQL + _ranked(_AREA_COUNTS)
SORT_BY_COUNT_SQL = RANK_BY_COUNT_SQL + " ORDER BY position"
SORT_BY_COUNT_ASCENDING_SQL = ENRICHED_ROWS_SQL + _ranked(_AREA_COUNTS, descending=False) + " ORDER BY position"
TOP_DISTRICTS_SQL = ENRICHED_ROWS_SQL + _ranked(_AREA_COUNTS, k=25)
TOP_LOCATIONS_SQL = ENRICHED_ROWS_SQL + _ranked("(SELECT location AS key, count(*) AS n FROM enriched GROUP BY 1)", k=25)
TOP_AREAS_PER_YEAR_BUCKET_SQL = (
    ENRICHED_ROWS_SQL + "SELECT year_bucket, key, n, CAST(row_number() OVER (PARTITION BY year_bucket "
    "ORDER BY n DESC, key ASC NULLS FIRST) - 1 AS BIGINT) AS position FROM (SELECT " + _BUCKET
    + " AS year_bucket, area_id AS key, count(*) AS n FROM enriched GROUP BY 1, 2) QUALIFY position < 5")
