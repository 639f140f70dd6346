"""Reference SQL (DuckDB dialect) for the jobs over text lines, built from
the CSV expressions in `blotter.functions.text`; tests compare the jobs
with these statements over tables registered under their names."""

from __future__ import annotations

from blotter.functions.predicates import ARREST_LABEL_SQL
from blotter.functions.calendar import EVENT_DATE_SQL, MONTH_BIN_SQL, UPDATE_SORT_KEY_SQL, YEAR_BUCKET_SQL, YEAR_SQL
from blotter.functions.predicates import NOT_HEADER_SQL
from blotter.functions.text import CSV_FIELD_SQL, CSV_SPLIT_SQL, MALFORMED_REASON_SQL, PARSE_LONG_SQL
from blotter.schema import CODE_PREFIXED, DISTRICT_PREFIXED, INCIDENT_FIELDS


def _fields(names, array: str) -> str:
    cols = []
    for i, name in enumerate(names):
        value = CSV_FIELD_SQL.format(f=f"{array}[{i + 1}]")
        if name == "incident_id":
            value = PARSE_LONG_SQL.format(v=value)
        cols.append(f"{value} AS {name}")
    return ", ".join(cols)


_HEADER = "(coalesce(contains(date_text, 'Date'), false) OR coalesce(contains(year_text, 'Year'), false))"

# Every feed line with its reason (NULL if well formed), header flag and fields.
FEED_PARSED = (
    "(SELECT source_file, line_no, line, reason, reason IS NULL AND " + _HEADER + " AS is_header, "
    + ", ".join(INCIDENT_FIELDS) + " FROM (SELECT source_file, line_no, line, "
    + MALFORMED_REASON_SQL.format(c="line", l="f") + " AS reason, " + _fields(INCIDENT_FIELDS, "f")
    + " FROM (SELECT *, " + CSV_SPLIT_SQL.format(c="line") + " AS f FROM incident_feed)))"
)
FEED_GOOD = "(SELECT * FROM " + FEED_PARSED + " WHERE reason IS NULL AND NOT is_header)"

# Every enriched text line with its reason, header flag, empty-side flags and fields.
JOINED_PARSED = (
    "(SELECT source_file, line, reason, reason IS NULL AND " + _HEADER + " AS is_header, "
    "no_district, no_code, " + ", ".join(DISTRICT_PREFIXED + INCIDENT_FIELDS + CODE_PREFIXED) + " FROM ("
    "SELECT source_file, line, CASE WHEN len(seg) <> 3 THEN 'bad_segments' ELSE "
    + MALFORMED_REASON_SQL.format(c="seg[2]", l="fi") + " END AS reason, "
    "seg[1] = '' AS no_district, seg[3] = '' AS no_code, "
    + _fields(DISTRICT_PREFIXED, "fd") + ", " + _fields(INCIDENT_FIELDS, "fi") + ", " + _fields(CODE_PREFIXED, "fc")
    + " FROM (SELECT *, " + CSV_SPLIT_SQL.format(c="seg[1]") + " AS fd, " + CSV_SPLIT_SQL.format(c="seg[2]")
    + " AS fi, " + CSV_SPLIT_SQL.format(c="seg[3]") + " AS fc FROM (SELECT source_file, line, "
    "string_split(line, chr(9)) AS seg FROM joined_lines))))"
)
JOINED_GOOD = "(SELECT * FROM " + JOINED_PARSED + " WHERE reason IS NULL AND NOT is_header)"

_CODE_COLS = ("c.iucr AS code_iucr, c.primary_type AS code_primary_type, c.description AS code_description, "
              "c.index_code AS code_index_code")
_DIST_COLS = "d.district_id AS dist_district_id, d.district_name, d.address, d.phone"

ENRICHED_FEED = (
    "(SELECT g.source_file, g.line_no, " + ", ".join(f"g.{c}" for c in INCIDENT_FIELDS) + ", " + _CODE_COLS
    + ", " + _DIST_COLS + " FROM " + FEED_GOOD + " g "
    "LEFT JOIN offence_codes c ON coalesce(g.iucr, '') = coalesce(c.iucr, '') "
    "LEFT JOIN districts d ON coalesce(g.district_id, '') = coalesce(d.district_id, ''))"
)

_YEAR = YEAR_SQL.format(c="year_text")


def _quality(cols: str, source: str) -> str:
    return "SELECT source_file, " + cols + " FROM " + source + " GROUP BY source_file"


def _n(cond: str) -> str:
    return f"count(*) FILTER (WHERE {cond})"


SCAN_INCIDENTS_CSV_SQL = "SELECT source_file, line_no, " + ", ".join(INCIDENT_FIELDS) + " FROM " + FEED_GOOD
FILTER_MALFORMED_ROWS_SQL = "SELECT source_file, line_no, line, reason FROM " + FEED_PARSED + " WHERE reason IS NOT NULL"
FEED_QUALITY_SUMMARY_SQL = _quality(
    "count(*) AS lines, " + _n("is_header") + " AS headers, " + _n("reason = 'unbalanced_quotes'")
    + " AS unbalanced_quotes, " + _n("reason = 'too_few_fields'") + " AS too_few_fields, "
    + _n("reason IS NULL AND NOT is_header") + " AS good", FEED_PARSED)
ENRICH_INCIDENT_FILES_SQL = "SELECT * FROM " + ENRICHED_FEED
FEED_LATE_ARRIVALS_SQL = (
    "SELECT source_file, line_no, received_at, " + EVENT_DATE_SQL.format(c="date_text") + " AS event_date, "
    + ", ".join(INCIDENT_FIELDS + CODE_PREFIXED + DISTRICT_PREFIXED) + " FROM " + ENRICHED_FEED + " JOIN (SELECT DISTINCT source_file, "
    "line_no, received_at FROM incident_feed) USING (source_file, line_no) WHERE received_at::DATE > event_date + INTERVAL 1 YEAR")
FEED_COUNTS_BY_AREA_SQL = "SELECT area_id, count(*) AS n FROM " + ENRICHED_FEED + " GROUP BY 1"
FEED_ARREST_TALLY_SQL = "SELECT " + ARREST_LABEL_SQL + " AS label, count(*) AS n FROM " + ENRICHED_FEED + " GROUP BY 1"
FEED_MONTH_BINS_SQL = ("SELECT source_file, line_no, " + MONTH_BIN_SQL.format(c="date_text") + " AS month_bin FROM "
                       + ENRICHED_FEED)

SCAN_JOINED_TEXT_SQL = "SELECT source_file, " + ", ".join(DISTRICT_PREFIXED + INCIDENT_FIELDS + CODE_PREFIXED) + \
    " FROM " + JOINED_GOOD
ENRICHED_TEXT_QUALITY_SUMMARY_SQL = _quality(
    "count(*) AS lines, " + _n("reason = 'bad_segments'") + " AS bad_segments, "
    + _n("reason = 'unbalanced_quotes'") + " AS unbalanced_quotes, " + _n("reason = 'too_few_fields'")
    + " AS too_few_fields, " + _n("is_header") + " AS headers, "
    + _n("reason IS NULL AND NOT is_header AND no_code") + " AS no_code, "
    + _n("reason IS NULL AND NOT is_header AND no_district") + " AS no_district", JOINED_PARSED)
COUNT_LOCATIONS_FROM_ENRICHED_SQL = "SELECT location, count(*) AS n FROM " + JOINED_GOOD + " GROUP BY 1"
RANK_AREAS_FROM_ENRICHED_SQL = (
    "SELECT key, n, CAST(row_number() OVER (ORDER BY n DESC, key ASC NULLS FIRST) - 1 AS BIGINT) AS position "
    "FROM (SELECT area_id AS key, count(*) AS n FROM " + JOINED_GOOD + " GROUP BY 1) QUALIFY position < 25")
TALLY_DOMESTIC_ARRESTS_FROM_ENRICHED_SQL = (
    "SELECT " + ARREST_LABEL_SQL + " AS label, count(*) AS n FROM " + JOINED_GOOD + " GROUP BY 1")
SPLIT_ENRICHED_BY_MONTH_SQL = "SELECT line, " + MONTH_BIN_SQL.format(c="date_text") + " AS month_bin FROM " + JOINED_GOOD
SPLIT_ENRICHED_BY_YEAR_SQL = (
    "SELECT line, " + _YEAR + " AS year, " + YEAR_BUCKET_SQL.format(y=_YEAR) + " AS year_bucket FROM " + JOINED_GOOD)



def _reports(rows: str) -> str:
    """The five reports over enriched rows `rows`, as (report, key, n, position)."""
    area = f"(SELECT area_id AS key, count(*) AS n FROM {rows} GROUP BY 1)"
    return (
        f"SELECT 'location' AS report, location AS key, count(*) AS n, CAST(NULL AS BIGINT) AS position "
        f"FROM {rows} GROUP BY 2 UNION ALL "
        f"SELECT 'area', key, n, CAST(NULL AS BIGINT) FROM {area} UNION ALL "
        f"SELECT 'top_area', key, n, position FROM (SELECT key, n, CAST(row_number() OVER "
        f"(ORDER BY n DESC, key ASC NULLS FIRST) - 1 AS BIGINT) AS position FROM {area} QUALIFY position < 25) "
        f"UNION ALL SELECT 'arrest', {ARREST_LABEL_SQL}, count(*), CAST(NULL AS BIGINT) FROM {rows} GROUP BY 2 "
        f"UNION ALL SELECT 'month_bin', CAST({MONTH_BIN_SQL.format(c='date_text')} AS VARCHAR), count(*), "
        f"CAST(NULL AS BIGINT) FROM {rows} GROUP BY 2"
    )


INCIDENT_REPORTS_END_TO_END_SQL = _reports(ENRICHED_FEED)
INCIDENT_REPORTS_RERUN_AFTER_STOP_SQL = _reports(JOINED_GOOD)

_UPSERT_FIELDS = ", ".join(INCIDENT_FIELDS)
UPSERT_FEED_INTO_INCIDENTS_SQL = (
    "SELECT " + _UPSERT_FIELDS + ", origin, origin_row FROM ("
    "SELECT " + _UPSERT_FIELDS + ", 'export' AS origin, CAST(row_no AS VARCHAR) AS origin_row FROM incidents "
    "WHERE " + NOT_HEADER_SQL + " UNION ALL "
    "SELECT " + _UPSERT_FIELDS + ", 'feed', source_file || ':' || CAST(line_no AS VARCHAR) FROM " + FEED_GOOD
    + ") WHERE incident_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY "
    + UPDATE_SORT_KEY_SQL.format(c="updated_on") + " DESC NULLS LAST, origin = 'feed' DESC, origin_row DESC) = 1"
)

CURRENT_RECORD_REPORTS_SQL = _reports(
    "(SELECT r.* FROM (" + UPSERT_FEED_INTO_INCIDENTS_SQL + ") r "
    "LEFT JOIN offence_codes c ON coalesce(r.iucr, '') = coalesce(c.iucr, '') "
    "LEFT JOIN districts d ON coalesce(r.district_id, '') = coalesce(d.district_id, ''))")
