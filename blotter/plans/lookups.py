"""Lookup health reports over incidents, offence codes and districts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.functions.predicates import NOT_HEADER_SQL
from blotter.operators.lookups import duplicate_keys, unmatched_keys
from blotter.schema import CODE_COLUMNS, DISTRICT_COLUMNS
from blotter.sources import Tables, read_lookup_csv

# Column layout of each lookup file, key first.
LOOKUP_LAYOUTS = {"offence_codes": CODE_COLUMNS, "districts": DISTRICT_COLUMNS}


def unmatched_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join keys that find no partner, on either side of either lookup join."""
    t = Tables(spark, data_dir)
    inc = t.incidents().select("iucr", "district_id")
    return unmatched_keys(inc, {"offence_codes": ("iucr", t.offence_codes(), "iucr"),
                                "districts": ("district_id", t.districts(), "district_id")})


def duplicate_lookup_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys held by more than one row and the incident rows each multiplies."""
    t = Tables(spark, data_dir)
    inc = t.incidents().select("iucr", "district_id")
    return duplicate_keys(inc, "iucr", t.offence_codes(), "iucr", "offence_codes").unionByName(
        duplicate_keys(inc, "district_id", t.districts(), "district_id", "districts"))


def scan_lookup_files(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Lookup CSV files read back into text columns, each row tagged with
    its lookup: (lookup, key, f1, f2, f3). `files` maps a lookup name
    ('offence_codes' or 'districts') to its folder or file."""
    frames = []
    for name, path in files.items():
        cols = LOOKUP_LAYOUTS[name]
        df = read_lookup_csv(spark, path, cols)
        frames.append(df.select(F.lit(name).alias("lookup"), F.col(cols[0]).alias("key"),
                                *[F.col(c).alias(f"f{i}") for i, c in enumerate(cols[1:], 1)]))
    return reduce(lambda a, b: a.unionByName(b), frames)


# Reference SQL (DuckDB dialect) over tables registered under their names;
# tests compare each job above with its statement.
_KEPT = "(SELECT * FROM incidents WHERE " + NOT_HEADER_SQL + ")"


def _keyed(col: str, source: str) -> str:
    return (f"(SELECT coalesce({col}, '') AS k, bool_or({col} IS NOT NULL) AS seen, count(*) AS n "
            f"FROM {source} GROUP BY 1)")


def _shown() -> str:
    return "CASE WHEN k = '' AND NOT seen THEN NULL ELSE k END"


def _unmatched(lookup: str, col: str) -> str:
    inc, lk = _keyed(col, _KEPT), _keyed(col, lookup)
    return (f"SELECT '{lookup}' AS lookup, 'incident' AS side, {_shown()} AS key, n FROM {inc} i "
            f"WHERE k NOT IN (SELECT k FROM {lk}) UNION ALL "
            f"SELECT '{lookup}' AS lookup, 'lookup' AS side, {_shown()} AS key, n FROM {lk} l "
            f"WHERE k NOT IN (SELECT k FROM {inc})")


def _duplicates(lookup: str, col: str) -> str:
    inc, lk = _keyed(col, _KEPT), _keyed(col, lookup)
    return (f"SELECT '{lookup}' AS lookup, CASE WHEN l.k = '' AND NOT l.seen THEN NULL ELSE l.k END AS key, "
            f"l.n AS lookup_rows, coalesce(i.n, 0) AS incidents, coalesce(i.n, 0) * (l.n - 1) AS extra_rows "
            f"FROM {lk} l LEFT JOIN {inc} i ON i.k = l.k WHERE l.n >= 2")


UNMATCHED_KEYS_REPORT_SQL = _unmatched("offence_codes", "iucr") + " UNION ALL " + _unmatched("districts", "district_id")
DUPLICATE_LOOKUP_KEYS_REPORT_SQL = (
    _duplicates("offence_codes", "iucr") + " UNION ALL " + _duplicates("districts", "district_id"))
