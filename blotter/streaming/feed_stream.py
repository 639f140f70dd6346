"""Streaming jobs over incoming feed files.

The source is a folder where Parquet files of feed lines (source_file,
line_no, received_at, line) arrive; files are taken in arrival order, at
most `files_per_batch` per micro-batch. Lookups are static tables joined
to each micro-batch (broadcast after a size check). Every job keeps its
progress and state in a checkpoint folder, so a stopped job restarted on
the same folder continues where it stopped, with no line lost or counted
twice: the file source replays exactly the files of an unfinished batch,
state stores restore running counts, and sinks are either Spark's
exactly-once file sink or per-batch folders overwritten on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.functions import arrest_label, event_date, month_bin
from blotter.operators.enrich import enrich
from blotter.schema import FEED_SCHEMA, FILE_ENRICHED_COLUMNS
from blotter.sources import split_incident_lines

FEED_KEEP = ("source_file", "line_no")
PARTITIONS = "spark.sql.shuffle.partitions"
#: Counts per area, label or day are few.
COUNT_PARTITIONS = 12
LATE_COLUMNS = [*FEED_KEEP, "received_at", "event_date", *FILE_ENRICHED_COLUMNS[len(FEED_KEEP):]]


def read_feed_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Feed lines as a stream, oldest files first."""
    return (spark.readStream.schema(FEED_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .parquet(source_dir))


def enrich_stream(lines: DataFrame, offence_codes: DataFrame, districts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(enriched rows, malformed lines) of a stream of feed lines; header
    lines are dropped and repeats kept, as in the batch enrichment."""
    good, rejects = split_incident_lines(lines, FEED_KEEP)
    return enrich(good, offence_codes, districts).select(*FILE_ENRICHED_COLUMNS), rejects


def late_arrivals(enriched: DataFrame) -> DataFrame:
    """Rows that arrived more than a year after their event date; for 29
    February the year ends on 28 February."""
    dated = enriched.withColumn("event_date", event_date())
    return dated.where(F.to_date("received_at") > F.add_months("event_date", 12)).select(*LATE_COLUMNS)


def _run(writer, available_now: bool, timeout_s: float | None, state_partitions: int | None = None):
    """Start the stream. Each partition of its state costs a task and a file in
    every batch, so a stream with few keys asks for `state_partitions` at most."""
    writer = writer.trigger(availableNow=True) if available_now else writer
    conf = SparkSession.active().conf
    given = conf.get(PARTITIONS)
    if state_partitions:
        conf.set(PARTITIONS, str(min(int(given), state_partitions)))
    try:
        query = writer.start()  # takes its own copy of the settings
    finally:
        conf.set(PARTITIONS, given)
    if available_now:
        query.awaitTermination(timeout_s)
        if query.exception():
            raise query.exception()
    return query


def stream_enrich_feed(spark: SparkSession, source_dir: str, offence_codes: DataFrame, districts: DataFrame,
                       out_dir: str, checkpoint_dir: str, files_per_batch: int = 1,
                       available_now: bool = True, timeout_s: float | None = None):
    """Enrich feed lines as they arrive. Each micro-batch writes its enriched
    rows to `out_dir/enriched/batch=<id>`, those of them that arrived over a
    year late also to `out_dir/late/batch=<id>`, and its malformed lines to
    `out_dir/quarantine/batch=<id>`, overwriting on replay, so a batch
    re-run after a stop replaces its own partial output. No watermark: late
    event dates are kept."""
    lines = read_feed_stream(spark, source_dir, files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        good, rejects = split_incident_lines(batch, FEED_KEEP + ("received_at",))
        enriched = enrich(good, offence_codes, districts).select(*FILE_ENRICHED_COLUMNS, "received_at")
        written = f"{out_dir}/enriched/batch={batch_id}"
        enriched.write.mode("overwrite").parquet(written)
        late = late_arrivals(batch.sparkSession.read.schema(enriched.schema).parquet(written))
        late.write.mode("overwrite").parquet(f"{out_dir}/late/batch={batch_id}")
        rejects.drop("received_at").write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now, timeout_s)


def read_stream_enriched(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{out_dir}/enriched").select(*FILE_ENRICHED_COLUMNS)


def read_late_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/late").select(*LATE_COLUMNS)


def running_counts(spark: SparkSession, source_dir: str, offence_codes: DataFrame, districts: DataFrame,
                   key, key_name: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1,
                   available_now: bool = True, timeout_s: float | None = None):
    """Running count of enriched feed rows per `key`, kept in the state
    store. Each micro-batch appends the keys it changed with their new
    totals (update mode) to `out_dir/updates/batch=<id>`, overwritten if the
    batch is replayed after a stop."""
    lines = read_feed_stream(spark, source_dir, files_per_batch)
    enriched, _ = enrich_stream(lines, offence_codes, districts)
    counts = enriched.groupBy(key.alias(key_name)).agg(F.count(F.lit(1)).alias("n"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out_dir}/updates/batch={batch_id}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, available_now, timeout_s, COUNT_PARTITIONS)


def latest_counts(spark: SparkSession, out_dir: str, key_name: str) -> DataFrame:
    """Current totals: for each key, the count of the last batch that changed it."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    best = F.max_by(F.col("n"), F.col("batch_id")).alias("n")
    return updates.groupBy(key_name).agg(best)


def stream_counts_by_area(spark, source_dir, offence_codes, districts, out_dir, checkpoint_dir, **kw):
    """Running enriched row counts per area id."""
    return running_counts(spark, source_dir, offence_codes, districts, F.col("area_id"), "area_id",
                          out_dir, checkpoint_dir, **kw)


def stream_domestic_arrest_tally(spark, source_dir, offence_codes, districts, out_dir, checkpoint_dir, **kw):
    """Running domestic arrest tally over enriched feed rows."""
    return running_counts(spark, source_dir, offence_codes, districts, arrest_label(), "label",
                          out_dir, checkpoint_dir, **kw)


def stream_month_bins(spark: SparkSession, source_dir: str, offence_codes: DataFrame, districts: DataFrame,
                      out_dir: str, checkpoint_dir: str, files_per_batch: int = 1,
                      available_now: bool = True, timeout_s: float | None = None):
    """Append enriched feed rows to one folder per month bin with Spark's
    file sink, whose commit log makes every batch's files appear once."""
    lines = read_feed_stream(spark, source_dir, files_per_batch)
    enriched, _ = enrich_stream(lines, offence_codes, districts)
    writer = (enriched.withColumn("month_bin", month_bin()).writeStream.format("parquet")
              .partitionBy("month_bin").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    return _run(writer, available_now, timeout_s)


def stream_dedupe_lines(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        lateness: str | None = None, files_per_batch: int = 1,
                        available_now: bool = True, timeout_s: float | None = None):
    """Pass each (source_file, line_no) on once, however late a copy comes.

    By default the state holds every line id seen, so no first copy is ever
    dropped; the state grows with the number of distinct lines and belongs
    in a disk-backed state store (RocksDB) on a large feed. A resent copy
    carries the original's received_at, so when the feed guarantees that
    first copies arrive within `lateness` of the newest arrival, passing
    `lateness` keys the dedupe on the arrival time as well and lets the
    state forget lines older than that allowance."""
    lines = read_feed_stream(spark, source_dir, files_per_batch)
    if lateness is None:
        unique = lines.dropDuplicates(["source_file", "line_no"])
    else:
        unique = (lines.withColumn("__arrival", F.col("received_at").cast("timestamp"))
                  .withWatermark("__arrival", lateness)
                  .dropDuplicates(["source_file", "line_no", "__arrival"])
                  .drop("__arrival"))
    writer = (unique.writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return _run(writer, available_now, timeout_s)


def stream_daily_counts(spark: SparkSession, source_dir: str, offence_codes: DataFrame, districts: DataFrame,
                        out_dir: str, checkpoint_dir: str, lateness: str = "30 days", files_per_batch: int = 1,
                        available_now: bool = True, timeout_s: float | None = None):
    """Count enriched feed rows per event day. A day is closed and written
    once the event-time watermark passes its end plus `lateness`; rows for
    days already closed are dropped as late."""
    lines = read_feed_stream(spark, source_dir, files_per_batch)
    enriched, _ = enrich_stream(lines, offence_codes, districts)
    days = (enriched.withColumn("event_ts", F.to_timestamp(event_date()))
            .where(F.col("event_ts").isNotNull())
            .withWatermark("event_ts", lateness)
            .groupBy(F.window("event_ts", "1 day").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.to_date(F.col("day.start")).alias("event_date"), "n"))
    writer = (days.writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return _run(writer, available_now, timeout_s, COUNT_PARTITIONS)
