"""What every incoming feed line did to its incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter import storage
from blotter.functions.calendar import UPDATE_SORT_KEY_SQL
from blotter.functions.predicates import NOT_HEADER_SQL
from blotter.operators.running import greatest_before
from blotter.plans.feed import export_candidates, feed_candidates, quarantine_malformed, upsert_order
from blotter.plans.text_sql import FEED_GOOD
from blotter.schema import INCIDENT_FIELDS
from blotter.sources import Tables

LOG_COLUMNS = ["source_file", "line_no", "received_at", "incident_id", "previous_origin", "previous_row", "effect", "changed"]


def change_log(export: DataFrame, lines: DataFrame) -> DataFrame:
    """One row for each feed line with an incident id: the record that was
    current when it came, whether the line replaced it, and the fields that differ.

    `export` are the candidates that were there from the start, `lines` those of
    the feed with source_file, line_no and received_at. Lines come by time, then
    file and number. Text counts as written; a missing field equals an empty one."""
    lines = lines.where("incident_id is not null")
    known = export.join(lines.select("incident_id").distinct(), "incident_id", "left_semi")
    rows = lines.unionByName(known, allowMissingColumns=True)
    stamp, *ties = upsert_order()
    version = [F.coalesce(stamp, F.lit(-1)).alias("stamp"), *(tie.alias(f"tie_{k}") for k, tie in enumerate(ties))]
    # A row's fields are carried once, in the form in which they are compared.
    records = rows.select("incident_id", "received_at", "source_file", "line_no", F.struct(*version, "origin", *INCIDENT_FIELDS).alias("record"))
    order = [F.when(F.col("record.origin") == "feed", 1).otherwise(0), F.col("received_at"), F.col("source_file"), F.col("line_no")]
    seen = greatest_before(records, "incident_id", order, F.col("record"), "previous").where("record.origin = 'feed'")

    def rank(of: str):
        return F.struct(*(F.col(f"{of}.{name}") for name in ("stamp", "tie_0", "tie_1")))

    effect = F.when(F.col("previous").isNull(), "new").when(rank("record") > rank("previous"), "accepted").otherwise("ignored")

    def text(column: str):
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    differing = F.concat_ws(",", *(F.when(text(f"record.{name}") != text(f"previous.{name}"), F.lit(name)) for name in INCIDENT_FIELDS))
    return seen.withColumns({
        "previous_origin": F.col("previous.origin"), "previous_row": F.col("previous.tie_1"), "effect": effect,
        "changed": F.when(F.col("previous").isNotNull(), differing),
    }).select(*LOG_COLUMNS)


def feed_change_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The log of all feed lines, written as a table to `<out_dir>/log` and read
    back; malformed lines go to `<out_dir>/quarantine`."""
    t, out = Tables(spark, data_dir), out_dir or storage.run_folder(spark, "feed_change_log")
    feed = t.incident_feed().dropDuplicates(["source_file", "line_no"])
    good = quarantine_malformed(spark, feed, f"{out}/quarantine", ("source_file", "line_no", "received_at"))
    # Several steps use the lines, so they are parsed and freed of copies once for all.
    lines = feed_candidates(good, "source_file", "line_no", "received_at").checkpoint()
    change_log(export_candidates(t.incidents()), lines).write.mode("errorifexists").parquet(f"{out}/log")
    return spark.read.parquet(f"{out}/log")


# Reference SQL (DuckDB dialect) over tables registered under their names.
_FIELDS = ", ".join(INCIDENT_FIELDS)
FEED_CHANGE_LOG_SQL = f"""
WITH candidates AS (
  SELECT {_FIELDS}, 'export' AS origin, CAST(row_no AS VARCHAR) AS origin_row, NULL AS source_file, NULL AS line_no, NULL AS received_at
  FROM incidents WHERE {NOT_HEADER_SQL}
  UNION ALL SELECT {_FIELDS}, 'feed', source_file || ':' || CAST(line_no AS VARCHAR), source_file, line_no, received_at
  FROM (SELECT DISTINCT * FROM {FEED_GOOD}) JOIN (SELECT DISTINCT source_file, line_no, received_at FROM incident_feed) USING (source_file, line_no)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY {UPDATE_SORT_KEY_SQL.format(c="updated_on")} NULLS FIRST, origin = 'feed', origin_row) AS place
  FROM candidates WHERE incident_id IS NOT NULL),
arrived AS (SELECT *, max(place) OVER (PARTITION BY incident_id ORDER BY origin = 'feed', received_at, source_file, line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best FROM ranked)
SELECT a.source_file, a.line_no, a.received_at, a.incident_id, p.origin, p.origin_row,
  CASE WHEN p.place IS NULL THEN 'new' WHEN a.place > p.place THEN 'accepted' ELSE 'ignored' END,
  CASE WHEN p.place IS NOT NULL THEN concat_ws(',', {", ".join(f"CASE WHEN coalesce(CAST(a.{c} AS VARCHAR), '') <> coalesce(CAST(p.{c} AS VARCHAR), '') THEN '{c}' END" for c in INCIDENT_FIELDS)}) END
FROM arrived a LEFT JOIN ranked p ON p.incident_id = a.incident_id AND p.place = a.best WHERE a.origin = 'feed'"""
