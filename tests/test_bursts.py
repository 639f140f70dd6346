"""Burst alerts from a stream that is stopped and started again."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np

from blotter.schema import FEED_SCHEMA, INCIDENT_FIELDS
from blotter.sources import Tables
from blotter.streaming import bursts

START = date(2003, 1, 1)


def made_lines() -> list[tuple]:
    """Made up: (arrival, incident, event day, district) of half a year. District 7
    has a burst and then falls silent; some lines are late, resent or incomplete."""
    pick = random.Random(31)
    rows = [(day + pick.choice([0, 1, 3, 20, 34, 35, 50]), pick.randrange(900), day, pick.choice(["1", "1", "2", None])) for day in range(0, 170, 2) for _ in range(3)]
    rows += [(40 + k % 3, 2_000 + k, 40 + k % 3, "7") for k in range(9)] + [(80, 2_000, 40, "7"), (42, 2_050, 41, "7"), (42, None, 41, "7"), (42, 2_060, None, "7")]
    rows += [(100 + k, 3_000 + k, 100, "1") for k in (0, 1, 2, 3, 4, 34, 35)]
    return sorted(rows + rows[::9], key=lambda row: row[0])


def plain(rows: list[tuple]) -> set[tuple]:
    """Each day judged on the lines that came within 35 days, if any came later."""
    newest, found = max(row[0] for row in rows), {}
    by_district = defaultdict(list)
    for arrival, incident, day, district in rows:
        if incident is not None and day is not None:
            by_district[district].append((arrival, incident, day))
    for district, known in by_district.items():
        for day in range(-1, newest - 34):
            seen = [(i, d) for arrival, i, d in known if arrival < day + 35]
            n, before = (len({i for i, d in seen if low < d <= high}) for low, high in ((day - 7, day), (day - 35, day - 7)))
            if n >= 4 and 4 * n > 3 * before:
                found[district, day] = (n, before)
    return {(district, START + timedelta(day), *counts) for (district, day), counts in found.items() if (district, day - 1) not in found}


def test_alerts_are_those_of_a_plain_reading(spark, fresh_dir):
    rows = made_lines()
    lines = []
    for k, (arrival, incident, day, district) in enumerate(rows):
        fields = {"incident_id": incident, "district_id": district, "date_text": None if day is None else f"{START + timedelta(day):%m/%d/%Y} 01:00:00 AM"}
        text = ",".join(str(fields.get(name) or ("" if fields.get(name) is None else fields[name])) for name in INCIDENT_FIELDS)
        lines.append(("feed", k, datetime(2003, 1, 1) + timedelta(arrival, k), text))
    cuts = [0, 60, 61, 200, len(lines)]
    for part, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)):
        spark.createDataFrame(lines[low:high], FEED_SCHEMA).coalesce(1).write.parquet(f"{fresh_dir}/source/part-{part}")
        if part != 1:  # two parts at once, the others each after a new start
            bursts.stream_day_counts(spark, f"{fresh_dir}/source/*", f"{fresh_dir}/out", f"{fresh_dir}/checkpoint")
    want = plain(rows)
    got = bursts.burst_alerts(spark, f"{fresh_dir}/out").collect()
    assert any(row[0] == "7" for row in want) and len(got) == len(want)
    assert set(map(tuple, got)) == want


def test_incidents_are_counted_once_a_day():
    # Made up: incident 1 was moved by two days, 2 came late, 3 is of the weeks before.
    known = np.array([[1, 100, 101], [1, 102, 103], [2, 101, 137], [3, 95, 96]])
    assert bursts.judged_days(known, 101, 104) == [(101, 2, 0), (102, 1, 1), (103, 2, 1), (104, 2, 1)]


def test_districts_keep_few_partitions_of_state(spark, sf0001, fresh_dir, monkeypatch):
    monkeypatch.setattr(bursts, "STATE_PARTITIONS", 3)
    Tables(spark, sf0001).incident_feed().coalesce(1).write.parquet(f"{fresh_dir}/source/part-0")
    bursts.stream_day_counts(spark, f"{fresh_dir}/source/*", f"{fresh_dir}/out", f"{fresh_dir}/checkpoint")
    assert len([name for name in os.listdir(f"{fresh_dir}/checkpoint/state/0") if name.isdigit()]) == 3
