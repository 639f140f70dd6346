"""Whole report runs: enrichment followed by the five analyses.

The five analyses are: count per location, count per area, the 25 first
areas, the domestic arrest tally and the count per month bin. Each run
writes the enriched rows once as a table, and counts every report in one
pass over it (one aggregate over (report, key) pairs), so parsing, joining
and scanning happen once however many reports follow.
Reports share one shape: (report, key, n, position), position set only for
the top-area ranking.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from blotter import storage
from blotter.functions import arrest_label, month_bin, parse_year, year_bucket
from blotter.operators.frequency import DEFAULT_TOP_K, top_k
from blotter.plans.feed import run_enrich_incident_files
from blotter.sinks.partitioned import write_binned, write_year_partitions
from blotter.sinks.text import count_lines_text, write_text_lines
from blotter.sources import Tables, split_joined_lines

REPORT_NAMES = ("location", "area", "top_area", "arrest", "month_bin")
REPORT_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("position", T.LongType()),
])


class RunStopped(RuntimeError):
    """Raised when a run is told to stop after a number of outputs."""


def _shaped(name: str, df: DataFrame, key: str, with_position: bool = False) -> DataFrame:
    position = F.col("position").cast("bigint") if with_position else F.lit(None).cast("bigint")
    return df.select(F.lit(name).alias("report"), F.col(key).cast("string").alias("key"),
                     F.col("n").cast("bigint").alias("n"), position.alias("position"))


# The key each count report groups on, as text.
def _report_keys() -> dict:
    return {
        "location": F.col("location"),
        "area": F.col("area_id"),
        "arrest": arrest_label(),
        "month_bin": month_bin().cast("string"),
    }


def report_pairs(names=REPORT_NAMES) -> Column:
    """The (report, key) pair that a row counts under in each of the count
    reports among `names`, as an array. The ranking needs the area counts, so
    asking for `top_area` includes them."""
    keys = _report_keys()
    wanted = [n for n in keys if n in names or (n == "area" and "top_area" in names)]
    return F.array(*[F.struct(F.lit(n).alias("report"), keys[n].alias("key")) for n in wanted])


def report_counts(rows: DataFrame, names=REPORT_NAMES) -> DataFrame:
    """(report, key, n) for the count reports among `names` in one pass over
    `rows`: each row yields one (report, key) pair per report, counted by an
    aggregate whose map side combines pairs inside each task before the one
    shuffle."""
    return rows.select(F.inline(report_pairs(names))).groupBy("report", "key").agg(F.count(F.lit(1)).alias("n"))


def report_from_counts(name: str, counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """One report in the shared shape, taken from `report_counts` output."""
    if name == "top_area":
        area = counts.where(F.col("report") == "area").select("key", "n")
        return _shaped(name, top_k(area, k), "key", with_position=True)
    if name in _report_keys():
        return _shaped(name, counts.where(F.col("report") == name), "key")
    raise ValueError(f"unknown report {name!r}")


def reports_from_counts(counts: DataFrame) -> DataFrame:
    """All five reports in the shared shape, taken from `report_counts` output."""
    return reduce(DataFrame.unionByName, (report_from_counts(name, counts) for name in REPORT_NAMES))


def report(name: str, rows: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """One of the five reports over enriched rows (incident columns named)."""
    return report_from_counts(name, report_counts(rows, (name,)), k)


def write_report(df: DataFrame, path: str, ranked: bool = False) -> None:
    """A report as a table plus its text lines: key, n and, for a ranking,
    position."""
    df.write.mode("errorifexists").parquet(f"{path}/table")
    cols = ("n", "position") if ranked else ("n",)
    write_text_lines(df.select(count_lines_text(df, "key", cols).alias("line")), f"{path}/text")


def read_reports(spark: SparkSession, out_dir: str, names=REPORT_NAMES) -> DataFrame:
    frames = [spark.read.schema(REPORT_SCHEMA).parquet(f"{out_dir}/{n}/table") for n in names]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def run_incident_reports(spark: SparkSession, feed: DataFrame, offence_codes: DataFrame, districts: DataFrame,
                         out_dir: str) -> DataFrame:
    """Enrich raw lines and write every output under `out_dir`: quarantine,
    enriched text, the enriched table, the five reports (`reports/table`
    and `reports/text`, a folder per report), month bins and year buckets.
    Returns the five reports as one table, read back."""
    rows = run_enrich_incident_files(spark, feed, offence_codes, districts, f"{out_dir}/enrich")
    counts = write_counts_table(report_counts(rows), f"{out_dir}/_counts")
    write_reports_together(reports_from_counts(counts), f"{out_dir}/reports")
    write_binned(rows.withColumn("month_bin", month_bin()), f"{out_dir}/month_bins", "month_bin")
    year = parse_year()
    write_year_partitions(rows.withColumn("year", year).withColumn("year_bucket", year_bucket(year)),
                          f"{out_dir}/year_buckets", tie_col="line_no")
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{out_dir}/reports/table").select(*REPORT_SCHEMA.fieldNames())


def write_reports_together(reports: DataFrame, path: str) -> None:
    """All reports as one table and one set of text lines, each in a folder
    per report (`report=<name>/`): two writes however many reports. The
    ranking's lines carry its position."""
    reports.write.mode("errorifexists").partitionBy("report").parquet(f"{path}/table")
    table = reports.sparkSession.read.schema(REPORT_SCHEMA).parquet(f"{path}/table")
    plain = count_lines_text(table, "key", ("n",))
    ranked = count_lines_text(table, "key", ("n", "position"))
    line = F.when(F.col("report") == "top_area", ranked).otherwise(plain)
    table.select("report", line.alias("value")).write.mode("errorifexists").partitionBy("report").text(f"{path}/text")


def write_counts_table(counts: DataFrame, path: str) -> DataFrame:
    """Materialise report counts once, so every report read from them costs
    a scan of the small counts table, not of the enriched rows."""
    counts.write.mode("errorifexists").parquet(path)
    return counts.sparkSession.read.schema(counts.schema).parquet(path)


def incident_reports_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrichment on raw feed lines, then all five analyses as one table."""
    t = Tables(spark, data_dir)
    out_dir = storage.run_folder(spark, "incident_reports")
    return run_incident_reports(spark, t.incident_feed(), t.offence_codes(), t.districts(), out_dir)


def build_reports_resumable(spark: SparkSession, joined_lines: DataFrame, out_dir: str,
                            stop_after: int | None = None) -> DataFrame:
    """Build the five reports from enriched text under `out_dir`, reusing
    every report already published there and redoing the rest.

    Each report is written to staging and published with one rename, so a
    stopped run leaves finished reports whole and unfinished ones absent.
    `stop_after` stops the run after that many newly published reports.
    """
    rows, _ = split_joined_lines(joined_lines)
    for name in REPORT_NAMES:
        final = f"{out_dir}/{name}"
        if storage.exists(spark, final) and not storage.is_complete(spark, final):
            raise RuntimeError(f"{final} exists without its commit marker; it was not written by a publish")
    missing = [n for n in REPORT_NAMES if not storage.is_complete(spark, f"{out_dir}/{n}")]
    if not missing:
        return read_reports(spark, out_dir)
    if stop_after is not None and stop_after == 0:
        raise RunStopped(f"stopped before report {missing[0]}")
    # Only the reports not yet published are counted, in one pass.
    counts = write_counts_table(report_counts(rows, missing), storage.run_folder(spark, "report_counts"))
    for done_now, name in enumerate(missing):
        if stop_after is not None and done_now >= stop_after:
            raise RunStopped(f"stopped before report {name}")
        storage.publish(spark, lambda path, n=name: write_report(report_from_counts(n, counts), path,
                                                                 ranked=n == "top_area"), f"{out_dir}/{name}")
    return read_reports(spark, out_dir)


def incident_reports_rerun_after_stop(spark: SparkSession, data_dir: str, stop_after: int = 2) -> DataFrame:
    """A report run stopped after `stop_after` reports, then rerun: the rerun
    reuses the published reports and builds only the missing ones."""
    lines = Tables(spark, data_dir).joined_lines()
    out_dir = storage.run_folder(spark, "incident_reports_rerun")
    try:
        build_reports_resumable(spark, lines, out_dir, stop_after=stop_after)
    except RunStopped:
        pass
    return build_reports_resumable(spark, lines, out_dir)
