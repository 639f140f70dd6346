"""Calendar fields derived from the incident's text dates.

The export writes event dates as ``M/d/yyyy h:mm:ss AM`` and update times as
``MM/dd/yyyy hh:mm:ss AM``. Everything here parses text with patterns and
Spark's strict date resolver, so impossible dates (30 February, month 13),
two-digit years, ISO dates and leading spaces give NULL instead of rolling
over. Times are read as written: no time-zone shift is applied.
"""

from pyspark.sql import Column, functions as F

# Years that get buckets of their own, in bucket order; every other year,
# and a missing one, goes to the overflow bucket len(years).
DEFAULT_BUCKET_YEARS = (2001, 2002, 2003, 2004)

# Whole-value patterns end in \z, not $, which the JVM also lets match
# before a final line break.
_EVENT_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_UPDATE_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
_CLOCK = r"^(0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)\z"
_UPDATE_STAMP = r"^([0-9]{2}/[0-9]{2}/[0-9]{4}) (0[1-9]|1[0-2]):([0-5][0-9]):([0-5][0-9]) (AM|PM)\z"
_YEAR = r"^\s*([+-]?[0-9]+)\s*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_part(date_text="date_text") -> Column:
    """Text before the first space."""
    return F.substring_index(_col(date_text), " ", 1)


def event_date(date_text="date_text") -> Column:
    """The event date when the part before the first space is a real
    calendar date written M/d/yyyy, else NULL."""
    part = date_part(date_text)
    return F.when(part.rlike(_EVENT_DATE), F.try_to_date(part, "M/d/yyyy"))


def month_bin(date_text="date_text") -> Column:
    """Zero-based month (0..11) of the event date, pooled over years."""
    return F.month(event_date(date_text)) - 1


def hour_bin(date_text="date_text") -> Column:
    """Hour-of-day label '12am', '01am', ..., '11pm' from the time written
    after the first space, which must be exactly h:mm:ss AM|PM; else NULL."""
    c = _col(date_text)
    rest = F.when(F.instr(c, " ") > 0, F.substring(c, F.instr(c, " ") + 1, F.lit(1 << 30)))
    hour = F.regexp_extract(rest, _CLOCK, 1)
    half = F.regexp_extract(rest, _CLOCK, 2)
    label = F.concat(F.lpad(hour.cast("int").cast("string"), 2, "0"),
                     F.when(half == "AM", F.lit("am")).otherwise(F.lit("pm")))
    return F.when(rest.rlike(_CLOCK), label)


def parse_year(year_text="year_text") -> Column:
    """The year field as an integer: surrounding white space removed, then a
    base-10 integer, else NULL ('2001.0', 'abc', '20O3', '' give NULL)."""
    c = _col(year_text)
    return F.when(c.rlike(_YEAR), F.regexp_extract(c, _YEAR, 1).try_cast("int"))


def year_bucket(year, years=DEFAULT_BUCKET_YEARS) -> Column:
    """Index of the year in `years`, else len(years) (NULL included)."""
    y = _col(year)
    first, last = years[0], years[-1]
    contiguous = list(years) == list(range(first, last + 1))
    if contiguous:
        inside = y.between(first, last)
        return F.when(F.coalesce(inside, F.lit(False)), (y - first).cast("int")).otherwise(F.lit(len(years)))
    expr = F.lit(len(years))
    for i, yr in reversed(list(enumerate(years))):
        expr = F.when(y == yr, F.lit(i)).otherwise(expr)
    return expr.cast("int")


def update_date(updated_on="updated_on") -> Column:
    """Date of the update stamp (MM/dd/yyyy part), else NULL."""
    part = date_part(updated_on)
    return F.when(part.rlike(_UPDATE_DATE), F.try_to_date(part, "MM/dd/yyyy"))


def update_sort_key(updated_on="updated_on") -> Column:
    """Orderable key yyyyMMddHHmmss of a full update stamp
    MM/dd/yyyy hh:mm:ss AM|PM, NULL when unreadable.

    Built from the text rather than a session-zone timestamp, so daylight
    saving gaps cannot reorder versions.
    """
    c = _col(updated_on)
    day = F.try_to_date(F.regexp_extract(c, _UPDATE_STAMP, 1), "MM/dd/yyyy")
    hour12 = F.regexp_extract(c, _UPDATE_STAMP, 2).cast("int")
    minute = F.regexp_extract(c, _UPDATE_STAMP, 3).cast("int")
    second = F.regexp_extract(c, _UPDATE_STAMP, 4).cast("int")
    pm = F.regexp_extract(c, _UPDATE_STAMP, 5) == "PM"
    hour24 = (hour12 % 12) + F.when(pm, 12).otherwise(0)
    key = (
        F.date_format(day, "yyyyMMdd").cast("bigint") * 1000000
        + hour24 * 10000 + minute * 100 + second
    )
    return F.when(c.rlike(_UPDATE_STAMP) & day.isNotNull(), key.cast("bigint"))


# Reference SQL (DuckDB dialect) for the same derivations, used by tests to
# check the Spark expressions; `{c}` is the source column.
EVENT_DATE_SQL = (
    "CASE WHEN regexp_full_match(split_part({c}, ' ', 1), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN try_cast(regexp_extract(split_part({c}, ' ', 1), '/([0-9]{{4}})$', 1) || '-' "
    "|| lpad(regexp_extract(split_part({c}, ' ', 1), '^([0-9]+)/', 1), 2, '0') || '-' "
    "|| lpad(regexp_extract(split_part({c}, ' ', 1), '/([0-9]+)/', 1), 2, '0') AS DATE) END"
)
MONTH_BIN_SQL = "CAST(month(" + EVENT_DATE_SQL + ") - 1 AS INTEGER)"
HOUR_BIN_SQL = (
    "CASE WHEN position(' ' IN {c}) > 0 AND regexp_full_match(substr({c}, position(' ' IN {c}) + 1), "
    "'(0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') "
    "THEN lpad(CAST(CAST(regexp_extract(substr({c}, position(' ' IN {c}) + 1), '^([0-9]+):', 1) AS INTEGER) "
    "AS VARCHAR), 2, '0') || lower(right({c}, 2)) END"
)
YEAR_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') "
    "THEN try_cast(regexp_extract({c}, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) END"
)
YEAR_BUCKET_SQL = "CAST(CASE WHEN ({y}) BETWEEN 2001 AND 2004 THEN ({y}) - 2001 ELSE 4 END AS INTEGER)"
UPDATE_DATE_SQL = (
    "CASE WHEN regexp_full_match(split_part({c}, ' ', 1), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
    "THEN try_strptime(split_part({c}, ' ', 1), '%m/%d/%Y')::DATE END"
)
UPDATE_SORT_KEY_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') "
    "THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') END"
)
