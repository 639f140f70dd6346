"""The five join modes applied to incidents and offence codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.predicates import NOT_HEADER_SQL
from blotter.operators.enrich import attach_codes
from blotter.schema import CODE_PREFIXED, INCIDENT_COLUMNS
from blotter.sources import Tables

_COLUMNS = INCIDENT_COLUMNS + CODE_PREFIXED


def incidents_with_codes(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    """Non-header incidents joined to offence codes on iucr in mode `how`
    (inner, left, right, full or symmetric_anti)."""
    t = Tables(spark, data_dir)
    return attach_codes(t.incidents(), t.offence_codes(), how).select(*_COLUMNS)


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching incident and code pairs only."""
    return incidents_with_codes(spark, data_dir, "inner")


def join_left_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs plus incidents with no code row."""
    return incidents_with_codes(spark, data_dir, "left")


def join_right_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs plus code rows no incident uses."""
    return incidents_with_codes(spark, data_dir, "right")


def join_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs plus the unmatched rows of both sides."""
    return incidents_with_codes(spark, data_dir, "full")


def join_symmetric_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the unmatched rows of both sides."""
    return incidents_with_codes(spark, data_dir, "symmetric_anti")


# Reference SQL (DuckDB dialect) over tables registered under their names;
# tests compare each job above with its statement.
_KEPT = "(SELECT * FROM incidents WHERE " + NOT_HEADER_SQL + ")"
_CODE_COLS = ("c.iucr AS code_iucr, c.primary_type AS code_primary_type, c.description AS code_description, "
              "c.index_code AS code_index_code")
_ON = " ON coalesce(k.iucr, '') = coalesce(c.iucr, '')"


def _join_sql(kind: str) -> str:
    return ("SELECT k.*, " + _CODE_COLS + " FROM " + _KEPT + " k " + kind
            + " JOIN (SELECT *, true AS matched FROM offence_codes) c" + _ON)


JOIN_INNER_SQL = _join_sql("INNER")
JOIN_LEFT_OUTER_SQL = _join_sql("LEFT")
JOIN_RIGHT_OUTER_SQL = _join_sql("RIGHT")
JOIN_FULL_OUTER_SQL = _join_sql("FULL")
JOIN_SYMMETRIC_ANTI_SQL = (
    "SELECT k.* EXCLUDE (kept), " + _CODE_COLS + " FROM (SELECT *, true AS kept FROM " + _KEPT + ") k "
    "FULL JOIN (SELECT *, true AS matched FROM offence_codes) c" + _ON
    + " WHERE k.kept IS NULL OR c.matched IS NULL")
