"""Incremental enrichment of feed files, exactly once across stops.

Feed files arrive in a landing folder, one subfolder `source_file=<name>`
each. State lives in another folder:

- `batches/batch=<id>/` enriched rows of one run, and
  `quarantine/batch=<id>/` its malformed lines;
- `ledger/batch=<id>/` the subfolders that run completed, written last.

A run lists the landing folder, reads only subfolders that no ledger entry
names, writes their rows under a new batch id and publishes its ledger entry.
Readers take only batches with a ledger entry, so a run stopped at any point
adds nothing, and the next run does its files again, whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, types as T

from blotter import storage
from blotter.plans.feed import enriched_feed
from blotter.schema import FEED_SCHEMA

LEDGER_SCHEMA = T.StructType([T.StructField("folder", T.StringType())])


def land_feed(feed: DataFrame, landing_dir: str) -> None:
    """Add feed lines to the landing folder, each file in its own subfolder."""
    feed.hint("rebalance", "source_file").write.mode("append").partitionBy("source_file").parquet(landing_dir)


def landed_folders(spark: SparkSession, landing_dir: str) -> list[str]:
    """The subfolder of each landed file."""
    return [name for name in storage.list_children(spark, landing_dir) if name.startswith("source_file=")]


def read_landed(spark: SparkSession, landing_dir: str, folders: list[str]) -> DataFrame:
    """The lines of some landed files; the others are not opened."""
    return spark.read.schema(FEED_SCHEMA).option("basePath", landing_dir).parquet(*[f"{landing_dir}/{name}" for name in folders])


def committed_batches(spark: SparkSession, state_dir: str) -> list[str]:
    """Batch ids with a ledger entry (one per run, never per row)."""
    return [name.split("=", 1)[1] for name in storage.list_children(spark, f"{state_dir}/ledger")
            if name.startswith("batch=")]


def completed_folders(spark: SparkSession, state_dir: str) -> set[str]:
    """Names of the subfolders done: as many as a listing of them holds."""
    batches = committed_batches(spark, state_dir)
    if not batches:
        return set()
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(*[f"{state_dir}/ledger/batch={b}" for b in batches])
    return {row["folder"] for row in ledger.collect()}


def run_increment(spark: SparkSession, landing_dir: str, offence_codes: DataFrame, districts: DataFrame,
                  state_dir: str) -> int:
    """Enrich the landed files not yet completed and commit them. Returns how
    many there were."""
    done = completed_folders(spark, state_dir)
    pending = [name for name in landed_folders(spark, landing_dir) if name not in done]
    if not pending:
        return 0
    batch = uuid.uuid4().hex[:16]
    feed = read_landed(spark, landing_dir, pending)
    enriched, rejects = enriched_feed(feed, offence_codes, districts)
    enriched.write.mode("errorifexists").parquet(f"{state_dir}/batches/batch={batch}")
    rejects.write.mode("errorifexists").parquet(f"{state_dir}/quarantine/batch={batch}")
    entry = spark.createDataFrame([(name,) for name in pending], LEDGER_SCHEMA)
    storage.publish(spark, entry.write.parquet, f"{state_dir}/ledger/batch={batch}")
    return len(pending)


def accumulated_output(spark: SparkSession, state_dir: str, schema: T.StructType) -> DataFrame:
    """Enriched rows of every committed batch."""
    batches = committed_batches(spark, state_dir)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{state_dir}/batches/batch={b}" for b in batches])


def accumulated_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """Malformed lines of every committed batch, of which there must be one."""
    batches = committed_batches(spark, state_dir)
    return spark.read.parquet(*[f"{state_dir}/quarantine/batch={b}" for b in batches])
