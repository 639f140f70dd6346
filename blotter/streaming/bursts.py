"""Alerts when a police district suddenly sees far more incidents than before.

Every day of a district is judged once, 35 days after it, when most reports of
it are in: its last week against the four weeks before. A timer judges it even if
the district sends no further line. A district's incidents are dealt out over
several keys, so that a busy one is not one task's work; each key counts its own,
and the alerts add the counts up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.functions import event_date
from blotter.shipping import ship_package
from blotter.sources import split_incident_lines
from blotter.streaming.feed_stream import _run, read_feed_stream

WEEK, BEFORE, PATIENCE = 7, 28, 35
#: A burst has so many incidents at least, and over so many times an earlier week's.
FEWEST, TIMES = 4, 3
SHARES = 16
#: A few hundred keys need no more partitions of state.
STATE_PARTITIONS = 48
DAY_MS = 86_400_000
COUNTS = "district_id string, share int, day int, n bigint, before bigint"


def judged_days(known: np.ndarray, first: int, last: int) -> list[tuple[int, int, int]]:
    """(day, n, before) of the days from `first` to `last` with any incident in
    their five weeks. known: rows of incident, event day and day of arrival."""
    span, counts = max(last - first + 1, 0), []
    for start, end in ((0, WEEK), (WEEK, WEEK + BEFORE)):
        # A report counts on a stretch of days, unless another report of its incident does so there already.
        low = np.maximum(np.maximum(known[:, 1] + start, known[:, 2] - PATIENCE + 1), first) - first
        high = np.minimum(known[:, 1] + end - 1, last) - first
        some = low <= high
        incident = np.unique(known[some, 0], return_inverse=True)[1] * span
        low, high = low[some] + incident, high[some] + incident  # incidents one after another on one line
        order = np.argsort(low)
        low, high, incident = low[order], high[order], incident[order]
        low = np.maximum(low, np.append(0, np.maximum.accumulate(high)[:-1] + 1)[: len(low)])
        some = low <= high
        changes = np.bincount((low - incident)[some], minlength=span + 1) - np.bincount((high - incident)[some] + 1, minlength=span + 1)
        counts.append(np.cumsum(changes)[:span])
    return [(first + int(k), int(counts[0][k]), int(counts[1][k])) for k in np.flatnonzero(counts[0] + counts[1])]


def _count(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    # The watermark is a day behind the newest arrival, so days up to then are complete.
    due = state.getCurrentWatermarkMs() // DAY_MS + 1 - PATIENCE
    ids, days, arrived, judged = state.get if state.exists else ([], [], [], due)
    old = np.array([ids, days, arrived], np.int64).reshape(3, -1).T
    new = [batch[["incident_id", "day", "arrived"]].to_numpy(np.int64) for batch in batches]
    known = np.concatenate([old, *new])
    known = known[np.lexsort(known.T[::-1])]
    first = np.append(True, np.any(known[1:, :2] != known[:-1, :2], axis=1))[: len(known)]
    known = known[first & (known[:, 1] > judged - WEEK - BEFORE + 1)]  # the first report of each; older ones no longer count

    if len(known):
        found = judged_days(known, max(judged + 1, int(known[:, 1].min())), min(due, int(known[:, 1].max()) + WEEK + BEFORE - 1))
        if found:
            yield pd.DataFrame([(*key, *row) for row in found], columns=["district_id", "share", "day", "n", "before"])
    judged = max(judged, due)
    known = known[known[:, 1] > judged - WEEK - BEFORE + 1]
    if len(known):
        state.update((*(column.tolist() for column in known.T), judged))
        state.setTimeoutTimestamp((max(judged + 1, int(known[:, 1].min())) + PATIENCE - 1) * DAY_MS - 1)
    elif state.exists:
        state.remove()


def stream_day_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1,
                      available_now: bool = True, timeout_s: float | None = None):
    """Count each district's incidents as feed lines come in arrival order, and
    write the counts of every day whose time has come to `out_dir`.

    A line counts if it has an incident id and a valid date. Repeated lines, and
    lines that come after a day was judged, change nothing."""
    ship_package(spark)
    lines = read_feed_stream(spark, source_dir, files_per_batch)
    good, _ = split_incident_lines(lines, ("received_at",))
    arrived = F.unix_date(F.to_date("received_at"))
    # Whole days, so that neither the session's time zone nor the order within a day matters.
    rows = good.select("district_id", "incident_id", F.unix_date(event_date()).alias("day"), arrived.alias("arrived"), F.timestamp_seconds(arrived.cast("bigint") * 86_400).alias("at"))
    # Lines that don't count still tell the time.
    rows = rows.withWatermark("at", "1 day").where("incident_id is not null and day is not null")
    keyed = rows.withColumn("share", F.pmod(F.xxhash64("incident_id"), F.lit(SHARES)).cast("int"))
    counts = keyed.groupBy("district_id", "share").applyInPandasWithState(
        _count, COUNTS, "ids array<bigint>, days array<bigint>, arrived array<bigint>, judged bigint", "append", "EventTimeTimeout")
    writer = counts.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir).outputMode("append")
    return _run(writer, available_now, timeout_s, STATE_PARTITIONS)


def burst_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(district_id, event_date, n, before): the first day of each burst judged so far."""
    days = spark.read.schema(COUNTS).parquet(out_dir).groupBy("district_id", "day").agg(F.sum("n").alias("n"), F.sum("before").alias("before"))
    bursts = days.where((F.col("n") >= FEWEST) & (F.col("n") * (BEFORE // WEEK) > F.col("before") * TIMES))
    earlier = bursts.select(F.col("district_id").alias("district"), (F.col("day") + 1).alias("next"))
    starts = bursts.join(earlier, F.col("district_id").eqNullSafe(F.col("district")) & (F.col("day") == F.col("next")), "left_anti")
    return starts.select("district_id", F.date_from_unix_date("day").alias("event_date"), "n", "before")
