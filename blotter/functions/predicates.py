"""Row predicates and labels of the incident reports."""

from pyspark.sql import Column, functions as F

# Header markers: a header row repeats the column titles in every cell.
HEADER_DATE_MARKER = "Date"
HEADER_YEAR_MARKER = "Year"

# Arrest spellings the domestic arrest tally recognises, case-sensitive.
KNOWN_ARREST_SPELLINGS = ["TRUE", "FALSE", "True", "False"]
UNKNOWN_LABEL = "Unknown"

# Arrest spellings read as a yes or a no by the arrest-rate report and the
# arrest model; anything else (blank, NULL, other text) is no answer. The list
# is wider than the tally's: a rate needs what a flag means, the tally how it
# is spelled.
ARREST_YES_SPELLINGS = ["TRUE", "True", "true", " True", "Y"]
ARREST_NO_SPELLINGS = ["FALSE", "False", "false", "N"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_header(date_text="date_text", year_text="year_text") -> Column:
    """A repeated header row: date text contains 'Date' or year text contains
    'Year' (case-sensitive). NULL cells do not make a header."""
    in_date = F.coalesce(_col(date_text).contains(HEADER_DATE_MARKER), F.lit(False))
    in_year = F.coalesce(_col(year_text).contains(HEADER_YEAR_MARKER), F.lit(False))
    return in_date | in_year


def not_header(date_text="date_text", year_text="year_text") -> Column:
    return ~is_header(date_text, year_text)


# The domestic flag lower-cased equals 'true' exactly when it is these four
# letters in any case: no other character lower-cases to t, r, u or e.
_TRUE_ANY_CASE = r"^[tT][rR][uU][eE]\z"


def domestic_known_arrest(arrest="arrest", domestic="domestic") -> Column:
    """Domestic incident (lower-cased flag equals 'true', no trimming) whose
    arrest flag has one of the four recognised spellings. Never NULL."""
    return F.coalesce(
        _col(arrest).isin(KNOWN_ARREST_SPELLINGS) & _col(domestic).rlike(_TRUE_ANY_CASE),
        F.lit(False),
    )


def arrest_label(arrest="arrest", domestic="domestic") -> Column:
    """Tally label: the arrest spelling for recognised domestic rows, else
    'Unknown'."""
    return F.when(domestic_known_arrest(arrest, domestic), _col(arrest)).otherwise(F.lit(UNKNOWN_LABEL))


def arrest_flag(arrest="arrest") -> Column:
    """1 for a yes spelling of the arrest flag, 0 for a no, else NULL."""
    c = _col(arrest)
    return F.when(c.isin(ARREST_YES_SPELLINGS), F.lit(1)).when(c.isin(ARREST_NO_SPELLINGS), F.lit(0))


# Reference SQL (DuckDB dialect) for the same predicates, used by tests.
NOT_HEADER_SQL = (
    "NOT (coalesce(contains(date_text, 'Date'), false) OR coalesce(contains(year_text, 'Year'), false))"
)
ARREST_LABEL_SQL = (
    "CASE WHEN arrest IN ('TRUE', 'FALSE', 'True', 'False') AND lower(domestic) = 'true' "
    "THEN arrest ELSE 'Unknown' END"
)
ARREST_FLAG_SQL = (
    "CASE WHEN arrest IN ('TRUE', 'True', 'true', ' True', 'Y') THEN 1 "
    "WHEN arrest IN ('FALSE', 'False', 'false', 'N') THEN 0 END"
)
