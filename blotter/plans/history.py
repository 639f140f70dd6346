"""Every version that an incident's record has had."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from blotter import storage
from blotter.functions.calendar import UPDATE_SORT_KEY_SQL, update_sort_key
from blotter.functions.predicates import NOT_HEADER_SQL
from blotter.operators.ordering import positions
from blotter.schema import INCIDENT_FIELDS
from blotter.sources import Tables

#: Fields whose change makes a new version.
VERSIONED = [name for name in INCIDENT_FIELDS if name not in ("incident_id", "updated_on")]
HISTORY_COLUMNS = ["incident_id", "version", "row_no", "valid_from", "valid_to", "is_current", "changed", *VERSIONED]
#: An incident with more rows than this is not one task's work.
MOST_ROWS = 10_000


def version_history(incidents: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """One row per version of each incident: when it held, and which fields
    differ from the version before.

    An incident's rows are compared in one task, unless they are over `most_rows`."""
    rows = incidents.where("incident_id is not null").select("incident_id", update_sort_key().alias("updated"), "row_no", *VERSIONED)
    often = rows.groupBy("incident_id").count().where(F.col("count") > most_rows).select("incident_id").checkpoint()
    if often.isEmpty():
        return _in_windows(rows)
    often = F.broadcast(often)  # few, as each stands for so many rows
    return _in_windows(rows.join(often, "incident_id", "left_anti")).union(_by_position(rows.join(often, "incident_id", "left_semi")))


def _differing(before: str) -> Column:
    return F.concat_ws(",", *(F.when(~F.col(name).eqNullSafe(F.col(f"{before}.{name}")), F.lit(name)) for name in VERSIONED))


def _in_windows(rows: DataFrame) -> DataFrame:
    """The versions of incidents whose rows fit in a task each."""
    order = Window.partitionBy("incident_id").orderBy(F.col("updated").asc_nulls_first(), "row_no")
    compared = rows.withColumn("before", F.lag(F.struct(*VERSIONED)).over(order))
    compared = compared.withColumn("changed", F.when(F.col("before").isNotNull(), _differing("before")))
    starts = compared.where("changed is null or changed <> ''").drop("before")
    numbered = starts.select("*", F.row_number().over(order).cast("bigint").alias("version"), F.lead(F.struct("updated")).over(order).alias("next"))
    return numbered.select("incident_id", "version", "row_no", _time("updated").alias("valid_from"), _time("next.updated").alias("valid_to"),
                           F.col("next").isNull().alias("is_current"), "changed", *VERSIONED)


def _by_position(rows: DataFrame) -> DataFrame:
    """The versions of incidents with any number of rows.

    All rows are numbered in one order of incident, update time and row, so
    the row before is found by its number. No task needs all rows of an
    incident, however often it was sent."""
    order = [F.col("incident_id"), F.col("updated").asc_nulls_first(), F.col("row_no")]
    placed = positions(rows, order, position_col="place")
    before = placed.select((F.col("place") + 1).alias("place"), F.struct("incident_id", *VERSIONED).alias("before"))
    follows = F.col("before.incident_id").eqNullSafe(F.col("incident_id"))
    compared = placed.join(before, "place", "left").withColumn("changed", F.when(follows, _differing("before")))
    starts = compared.where("changed is null or changed <> ''").drop("place", "before")

    versions = positions(starts, order, position_col="place")
    first = versions.where("changed is null").select("incident_id", F.col("place").alias("first"))
    after = versions.where("changed is not null").select((F.col("place") - 1).alias("place"), F.col("updated").alias("ended"), F.lit(True).alias("replaced"))
    numbered = versions.join(after, "place", "left").join(first, "incident_id")
    return numbered.select(
        "incident_id", (F.col("place") - F.col("first") + 1).alias("version"), "row_no", _time("updated").alias("valid_from"),
        _time("ended").alias("valid_to"), F.col("replaced").isNull().alias("is_current"), "changed", *VERSIONED)


def _time(key: str):
    """The time that a number yyyyMMddHHmmss stands for, in UTC."""
    parts = [F.floor(F.col(key) / 10**low) % 10**digits for low, digits in ((10, 4), (8, 2), (6, 2), (4, 2), (2, 2), (0, 2))]
    return F.make_timestamp(*(part.cast("int") for part in parts), F.lit("UTC"))


def incident_version_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The full history of every incident, written as a table at `table` (a
    fresh folder under the checkpoint root by default) and read back."""
    table = table or storage.run_folder(spark, "incident_history")
    version_history(Tables(spark, data_dir).incidents()).write.mode("errorifexists").parquet(table)
    return spark.read.parquet(table)


# Reference SQL (DuckDB dialect) over tables registered under their names.
_CONTENT = ", ".join(VERSIONED)
INCIDENT_VERSION_HISTORY_SQL = f"""
WITH kept AS (SELECT *, {UPDATE_SORT_KEY_SQL.format(c="updated_on")} AS updated FROM incidents
              WHERE {NOT_HEADER_SQL} AND incident_id IS NOT NULL),
compared AS (SELECT *, row_number() OVER w AS place,
    concat_ws(',', {", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in VERSIONED)}) AS differs
  FROM kept WINDOW w AS (PARTITION BY incident_id ORDER BY updated NULLS FIRST, row_no)),
starts AS (SELECT * FROM compared WHERE place = 1 OR differs <> '')
SELECT incident_id, row_number() OVER v AS version, row_no, updated AS valid_from, lead(updated) OVER v AS valid_to,
  lead(row_no) OVER v IS NULL AS is_current, CASE WHEN place > 1 THEN differs END AS changed, {_CONTENT}
FROM starts WINDOW v AS (PARTITION BY incident_id ORDER BY place)"""
