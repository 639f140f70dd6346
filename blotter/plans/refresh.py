"""Analysis reports kept right as feed files arrive.

The reports count each incident's current record only. A run takes in the
landed files that no earlier run has, finds the records that become current,
and changes the stored counts by them and by the records they replace. It
never counts the others again.

All state lies in one folder, where `run-<number>/` holds what one run adds:

- `records/` the records that became current, each with what it replaced,
  in folders by incident id, so that a later run opens only those it needs;
- `counts/` by how much each report's counts change;
- `files/` the landed files taken in, and `quarantine/` their malformed lines.

A run is published with one rename, so a stopped run adds nothing and its files
are taken in by the next. `base-<number>/` sums up all runs up to its number;
readers then need none of them. There is one writer at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from blotter import storage
from blotter.functions import text_key
from blotter.operators.joins import join_on_text_key
from blotter.operators.versions import latest_by
from blotter.plans.feed import FEED_KEEP, export_candidates, feed_candidates, upsert_order
from blotter.plans.incremental import landed_folders, read_landed
from blotter.plans.reports import report_pairs, reports_from_counts
from blotter.schema import INCIDENT_FIELDS
from blotter.sources import split_incident_lines

#: Ids that share a folder of records, and the most folders of one run.
IDS_PER_FOLDER, FOLDERS = 1_000_000, 1_000
#: Fields that the reports count by.
COUNTED = ["location", "area_id", "arrest", "domestic", "date_text"]
RECORD = [*INCIDENT_FIELDS, "origin", "origin_row", "weight"]
_TEXTS = ", ".join(f"{name} string" for name in [*INCIDENT_FIELDS[1:], "origin", "origin_row"])
REPLACED = f"struct<{', '.join(f'{c}: string' for c in COUNTED)}, weight: bigint>"
SCHEMAS = {
    "records": f"incident_id bigint, {_TEXTS}, weight bigint, replaced {REPLACED}, folder int",
    "counts": "report string, key string, n bigint",
    "files": "name string",
    "quarantine": "source_file string, line_no bigint, line string, reason string",
}


def _committed(spark: SparkSession, state_dir: str) -> tuple[int, list[str]]:
    """(number of the last run, the folders that make up the state)."""
    named = [name.split("-") for name in storage.list_children(spark, state_dir) if name.startswith(("run-", "base-"))]
    base = max((number for kind, number in named if kind == "base"), default="")
    folders = [f"{state_dir}/base-{base}"] if base else []
    folders += [f"{state_dir}/run-{number}" for kind, number in named if kind == "run" and number > base]
    return max((int(number) for _, number in named), default=-1), folders


def _read(spark: SparkSession, state_dir: str, part: str) -> DataFrame:
    parts = (spark.read.schema(SCHEMAS[part]).parquet(f"{folder}/{part}") for folder in _committed(spark, state_dir)[1])
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], SCHEMAS[part]))


def _version() -> Column:
    """Comparable across records: an unreadable update time ranks lowest."""
    stamp, *rest = upsert_order()
    return F.struct(F.coalesce(stamp, F.lit(-1)).alias("stamp"), *(c.alias(f"tie_{k}") for k, c in enumerate(rest)))


def _weighed(records: DataFrame, offence_codes: DataFrame, districts: DataFrame) -> DataFrame:
    """Records with the number of rows that enrichment makes of each, which is
    over one where a lookup key is repeated."""
    for lookup, key, own in ((offence_codes, "iucr", "codes"), (districts, "district_id", "areas")):
        times = lookup.groupBy(text_key(F.col(key)).alias(f"{own}_key")).agg(F.count("*").alias(own))
        records = join_on_text_key(records, times, key, f"{own}_key", "left")
    weight = F.coalesce("codes", F.lit(1)) * F.coalesce("areas", F.lit(1))
    return records.withColumn("weight", weight.cast("bigint")).select(*RECORD)


def _newer(spark: SparkSession, state_dir: str, incoming: DataFrame) -> DataFrame:
    """The incoming records that are newer than the stored ones, with those they replace."""
    incoming = incoming.checkpoint()
    touched = [row.folder for row in incoming.select("folder").distinct().collect()]
    known = _read(spark, state_dir, "records").where(F.col("folder").isin(*touched))
    known = known.join(incoming.select("incident_id"), "incident_id", "left_semi").groupBy("incident_id").agg(
        F.max(F.struct(_version().alias("version"), F.struct(*COUNTED, "weight").alias("replaced"))).alias("known"))
    newer = F.col("known").isNull() | (_version() > F.col("known.version"))
    return incoming.join(known, "incident_id", "left").where(newer).select(*RECORD, "known.replaced", "folder")


def _publish_run(spark: SparkSession, state_dir: str, candidates: DataFrame, offence_codes: DataFrame, districts: DataFrame,
                 rejects: DataFrame | None = None, files: tuple[str, ...] = ()) -> None:
    number, state = _committed(spark, state_dir)
    folder = F.pmod(F.floor(F.col("incident_id") / IDS_PER_FOLDER), F.lit(FOLDERS)).cast("int")
    latest = latest_by(candidates, "incident_id", upsert_order(), RECORD[:-1])
    incoming = _weighed(latest, offence_codes, districts).withColumn("folder", folder)
    current = _newer(spark, state_dir, incoming) if state else incoming.select(*RECORD, F.lit(None).alias("replaced"), "folder")
    current = current.withColumn("replaced", F.col("replaced").cast(REPLACED))

    def write(path: str) -> None:
        current.hint("rebalance", "folder").write.partitionBy("folder").parquet(f"{path}/records")
        saved = spark.read.schema(SCHEMAS["records"]).parquet(f"{path}/records")
        count_changes(saved).write.parquet(f"{path}/counts")
        spark.createDataFrame([(name,) for name in files], SCHEMAS["files"]).write.parquet(f"{path}/files")
        (spark.createDataFrame([], SCHEMAS["quarantine"]) if rejects is None else rejects).write.parquet(f"{path}/quarantine")

    storage.publish(spark, write, f"{state_dir}/run-{number + 1:08d}")


def count_changes(records: DataFrame) -> DataFrame:
    """By how much each report's counts change with new current records: each
    counts where it belongs, and the record it replaced no longer does. The
    records are read once for both."""
    gone = F.struct(*(F.col(f"replaced.{c}").alias(c) for c in COUNTED), (-F.col("replaced.weight")).alias("weight"))
    counted = records.select(F.inline(F.array(F.struct(*COUNTED, "weight"), gone))).where("weight is not null")
    return _summed(counted.select("weight", F.inline(report_pairs())), "weight")


def _summed(counts: DataFrame, n: str = "n") -> DataFrame:
    return counts.groupBy("report", "key").agg(F.sum(n).alias("n")).where("n <> 0")


def start_reports(spark: SparkSession, incidents: DataFrame, offence_codes: DataFrame, districts: DataFrame, state_dir: str) -> None:
    """Begin a new state folder with the current records of the export."""
    if _committed(spark, state_dir)[1]:
        raise RuntimeError(f"{state_dir} holds reports already")
    _publish_run(spark, state_dir, export_candidates(incidents), offence_codes, districts)


def take_in_files(spark: SparkSession, landing_dir: str, offence_codes: DataFrame, districts: DataFrame, state_dir: str, sum_up_after: int = 50) -> int:
    """Bring the stored reports up to date with all landed files, and return how
    many of them were new. After `sum_up_after` runs their state is summed up."""
    done = {row.name for row in _read(spark, state_dir, "files").collect()}
    pending = [name for name in landed_folders(spark, landing_dir) if name not in done]
    if not pending:
        return 0
    good, rejects = split_incident_lines(read_landed(spark, landing_dir, pending), FEED_KEEP)
    _publish_run(spark, state_dir, feed_candidates(good), offence_codes, districts, rejects, tuple(pending))
    if len(_committed(spark, state_dir)[1]) > sum_up_after:
        sum_up(spark, state_dir)
    return len(pending)


def sum_up(spark: SparkSession, state_dir: str) -> None:
    """Write the whole state as one base. Runs that it covers stay in place for
    readers that have begun; nothing reads them afterwards."""
    number, _ = _committed(spark, state_dir)
    parts = {
        "records": current_records(spark, state_dir).withColumn("replaced", F.lit(None)),
        "counts": _summed(_read(spark, state_dir, "counts")),
        "files": _read(spark, state_dir, "files"),
        "quarantine": _read(spark, state_dir, "quarantine"),
    }

    def write(path: str) -> None:
        for part, rows in parts.items():
            shaped = rows.select(*(F.col(f.name).cast(f.dataType) for f in spark.createDataFrame([], SCHEMAS[part]).schema))
            writer = shaped.hint("rebalance", "folder").write.partitionBy("folder") if part == "records" else shaped.write
            writer.parquet(f"{path}/{part}")

    storage.publish(spark, write, f"{state_dir}/base-{number:08d}")


def current_records(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each incident's current record, with its `weight` in the reports."""
    return latest_by(_read(spark, state_dir, "records"), "incident_id", upsert_order(), [*RECORD, "folder"])


def quarantined_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """The malformed lines of all files taken in, with the reason."""
    return _read(spark, state_dir, "quarantine")


def current_reports(spark: SparkSession, state_dir: str) -> DataFrame:
    """The five reports as they stand: (report, key, n, position)."""
    return reports_from_counts(_summed(_read(spark, state_dir, "counts")))
