"""Jobs that write datasets: enriched text, count lines and folder-per-bin
splits. Each writes into a fresh folder under the checkpoint root (or the
folder given) and returns what it wrote, read back from the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from blotter import storage
from blotter.functions import hour_bin, month_bin, parse_year, year_bucket
from blotter.operators.frequency import with_positions
from blotter.functions.calendar import HOUR_BIN_SQL, MONTH_BIN_SQL, YEAR_BUCKET_SQL, YEAR_SQL
from blotter.functions.text import CSV_QUOTE_SQL
from blotter.schema import CODE_PREFIXED, DISTRICT_PREFIXED, INCIDENT_FIELDS
from blotter.plans.enriched import ENRICHED_ROWS_SQL, area_counts, enriched_incidents
from blotter.plans.enriched_text import month_split_rows, year_split_rows
from blotter.schema import ENRICHED_COLUMNS
from blotter.sinks.partitioned import read_binned, write_binned, write_year_partitions
from blotter.sinks.text import count_lines_text, joined_text_lines, write_text_lines


def _folder(spark: SparkSession, label: str, out_dir: str | None) -> str:
    return out_dir or storage.run_folder(spark, label)


def sink_joined_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write enriched incidents as tab-separated text segments to `text/`; rows
    the layout cannot hold are refused and written to `refused/`. Both come from
    `rows/`, a table of all lines."""
    out = _folder(spark, "sink_joined_text", out_dir)
    lines, refused = joined_text_lines(enriched_incidents(spark, data_dir), keep=("row_no",), table=f"{out}/rows")
    refused.write.mode("errorifexists").parquet(f"{out}/refused")
    write_text_lines(lines, f"{out}/text")
    return lines


def sink_counts_tsv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ranked area counts as `key<TAB>n<TAB>position` lines."""
    out = _folder(spark, "sink_counts_tsv", out_dir)
    ranked = with_positions(area_counts(spark, data_dir))
    rows = ranked.select("key", count_lines_text(ranked, "key", ("n", "position")).alias("line"))
    rows.write.mode("errorifexists").parquet(f"{out}/rows")
    written = spark.read.parquet(f"{out}/rows")
    write_text_lines(written, f"{out}/text")
    return written


def sink_month_bins(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every enriched incident into the folder of its month (0-11,
    pooled over years; NULL bin in the default folder)."""
    out = _folder(spark, "sink_month_bins", out_dir)
    df = enriched_incidents(spark, data_dir).select(*ENRICHED_COLUMNS, month_bin().alias("month_bin"))
    write_binned(df, out, "month_bin")
    return read_binned(spark, out, df.schema).select("row_no", "month_bin")


def sink_hour_bins(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every enriched incident into one of 24 hour folders (12am..11pm)."""
    out = _folder(spark, "sink_hour_bins", out_dir)
    df = enriched_incidents(spark, data_dir).select(*ENRICHED_COLUMNS, hour_bin().alias("hour_bin"))
    write_binned(df, out, "hour_bin")
    return read_binned(spark, out, df.schema).select("row_no", "hour_bin")


def sink_year_partitions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every enriched incident into five year-bucket folders, files
    ordered by year (NULL first); year comes from the year field."""
    out = _folder(spark, "sink_year_partitions", out_dir)
    year = parse_year()
    df = enriched_incidents(spark, data_dir).select(*ENRICHED_COLUMNS, year.alias("year"),
                                                    year_bucket(year).alias("year_bucket"))
    write_year_partitions(df, out)
    return read_binned(spark, out, df.schema).select("row_no", "year", "year_bucket")


def split_enriched_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid enriched lines unchanged into month folders under
    `<out_dir>/bins` and the row count of each bin to `<out_dir>/bin_counts`;
    returns the lines with their bin, read back from the folders."""
    lines, _ = split_enriched_by_month_with_counts(spark, data_dir, out_dir)
    return lines


def split_enriched_by_month_with_counts(spark: SparkSession, data_dir: str,
                                        out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """As split_enriched_by_month, plus the row count of each bin, counted
    from the written folders."""
    out = _folder(spark, "split_enriched_by_month", out_dir)
    write_binned(month_split_rows(spark, data_dir), f"{out}/bins", "month_bin", fmt="text")
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("month_bin", T.IntegerType())])
    lines = read_binned(spark, f"{out}/bins", schema, fmt="text").select(F.col("value").alias("line"), "month_bin")
    lines.groupBy("month_bin").agg(F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(
        f"{out}/bin_counts")
    return lines, spark.read.parquet(f"{out}/bin_counts")


def split_enriched_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid enriched lines unchanged into five year-bucket folders,
    each file in ascending year (NULL first); returns the lines read back
    with their year (re-read from the incident segment) and bucket."""
    out = _folder(spark, "split_enriched_by_year", out_dir)
    write_year_partitions(year_split_rows(spark, data_dir).select("line", "year", "year_bucket"),
                          out, tie_col="line", fmt="parquet")
    schema = T.StructType([T.StructField("line", T.StringType()), T.StructField("year", T.IntegerType()),
                           T.StructField("year_bucket", T.IntegerType())])
    return read_binned(spark, out, schema)


# Reference SQL (DuckDB dialect) over tables registered under their names:
# the rows each sink writes, as it returns them.
SINK_MONTH_BINS_SQL = (ENRICHED_ROWS_SQL + "SELECT row_no, " + MONTH_BIN_SQL.format(c="date_text")
                       + " AS month_bin FROM enriched")
SINK_HOUR_BINS_SQL = (ENRICHED_ROWS_SQL + "SELECT row_no, " + HOUR_BIN_SQL.format(c="date_text")
                      + " AS hour_bin FROM enriched")
SINK_YEAR_PARTITIONS_SQL = (
    ENRICHED_ROWS_SQL + "SELECT row_no, " + YEAR_SQL.format(c="year_text") + " AS year, "
    + YEAR_BUCKET_SQL.format(y=YEAR_SQL.format(c="year_text")) + " AS year_bucket FROM enriched")
SINK_COUNTS_TSV_SQL = (
    ENRICHED_ROWS_SQL + "SELECT key, coalesce(key, '') || chr(9) || CAST(n AS VARCHAR) || chr(9) "
    "|| CAST(row_number() OVER (ORDER BY n DESC, key ASC NULLS FIRST) - 1 AS VARCHAR) AS line "
    "FROM (SELECT area_id AS key, count(*) AS n FROM enriched GROUP BY 1)")


def _record_sql(cols) -> str:
    return " || ',' || ".join(CSV_QUOTE_SQL.format(v=f"CAST({c} AS VARCHAR)") for c in cols)


def _segment_sql(cols) -> str:
    matched = " OR ".join(f"{c} IS NOT NULL" for c in cols)
    return f"CASE WHEN {matched} THEN {_record_sql(cols)} ELSE '' END"


SINK_JOINED_TEXT_SQL = (
    ENRICHED_ROWS_SQL + "SELECT row_no, line FROM (SELECT row_no, " + _segment_sql(DISTRICT_PREFIXED)
    + " || chr(9) || " + _record_sql(INCIDENT_FIELDS) + " || chr(9) || " + _segment_sql(CODE_PREFIXED)
    + " AS line FROM enriched) WHERE length(line) - length(replace(line, chr(9), '')) = 2 "
    "AND NOT contains(line, chr(10))")
