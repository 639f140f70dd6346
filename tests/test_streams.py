"""Streams that fail inside a batch, and days that close."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from blotter.schema import FEED_SCHEMA, INCIDENT_FIELDS
from blotter.sources import Tables
from blotter.streaming import feed_stream as S


def test_days_close_after_the_allowance(spark, sf0001, fresh_dir):
    # Made up: the fourth file brings a row for a day that closed two files before.
    files = [["1/1/2003"] * 3 + ["3/15/2003"], ["3/1/2003"] * 2, ["3/2/2003"], ["1/1/2003"], ["6/1/2003"], ["6/2/2003"]]
    t = Tables(spark, sf0001)
    codes, districts = t.offence_codes(), t.districts()
    for k, days in enumerate(files):
        rows = [(f"f{k}", n, datetime(2003, 7, 1), ",".join(f"{day} 01:00:00 AM" if c == "date_text" else "" for c in INCIDENT_FIELDS)) for n, day in enumerate(days)]
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{fresh_dir}/source/part-{k}")
        S.stream_daily_counts(spark, f"{fresh_dir}/source/*", codes, districts, f"{fresh_dir}/out", f"{fresh_dir}/checkpoint")
    got = {row.event_date: row.n for row in spark.read.parquet(f"{fresh_dir}/out").collect()}
    assert got == {date(2003, 1, 1): 3, date(2003, 3, 1): 2, date(2003, 3, 2): 1, date(2003, 3, 15): 1}


@pytest.mark.parametrize("start", [S.stream_counts_by_area, S.stream_domestic_arrest_tally, S.stream_daily_counts])
def test_few_counts_keep_few_partitions_of_state(spark, sf0001, fresh_dir, start):
    t = Tables(spark, sf0001)
    t.incident_feed().coalesce(1).write.parquet(f"{fresh_dir}/source/part-0")
    given = spark.conf.get(S.PARTITIONS)
    spark.conf.set(S.PARTITIONS, "30")
    try:
        start(spark, f"{fresh_dir}/source/*", t.offence_codes(), t.districts(), f"{fresh_dir}/out", f"{fresh_dir}/checkpoint")
        assert spark.conf.get(S.PARTITIONS) == "30"
    finally:
        spark.conf.set(S.PARTITIONS, given)
    assert len([name for name in os.listdir(f"{fresh_dir}/checkpoint/state/0") if name.isdigit()]) == S.COUNT_PARTITIONS
