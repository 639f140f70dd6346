"""Incident series against a comparison of all pairs, and district forecasts."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from blotter.models import forecast


def by_pairs(rows: list[tuple]) -> dict[int, tuple[int, int, int]]:
    """incident_id: (links, series_id, series_size), from every pair of rows."""
    links = {a[0]: {b[0] for b in rows if a[0] != b[0] and a[1] == b[1] and abs((a[2] - b[2]).days) <= 14
                    and (a[3] - b[3]) ** 2 + (a[4] - b[4]) ** 2 <= 1000**2} for a in rows}
    found, seen = {}, set()
    for start in sorted(links):
        if start not in seen:
            group, todo = {start}, [start]
            while todo:
                todo += (new := links[todo.pop()] - group)
                group |= new
            seen |= group
            found |= {k: (len(links[k]), start, len(group)) for k in group if links[k]}
    return found


def test_forecast_follows_weekdays_and_the_latest_weeks(spark):
    # Made up: twice as many incidents at weekends, and three times as many in the last eight weeks.
    start = date(2009, 1, 1)
    rows = []
    for back in range(1, 400):
        day = start - timedelta(back)
        rows += [(d, day, size * (1 + (day.weekday() > 4)) * (3 if back <= 56 else 1)) for d, size in (("1", 20), ("2", 5))]
    got = forecast.forecast(spark.createDataFrame(rows, "district_id string, event_date date, n bigint"), start).collect()
    assert len(got) == 56 and {r.event_date for r in got} == {start + timedelta(k) for k in range(28)}
    for r in got:
        assert r.expected == pytest.approx((20 if r.district_id == "1" else 5) * 3 * (1 + (r.event_date.weekday() > 4)), rel=0.05)


def test_forecast_is_no_worse_than_the_average(spark, sf001):
    rows = forecast.forecast_district_incidents(spark, sf001)
    assert rows.where("expected < 0 or isnan(expected) or expected is null").count() == 0
    errors = rows.select("model_error", "baseline_error").distinct().collect()
    assert len(errors) == 1 and errors[0].model_error <= 1.05 * errors[0].baseline_error
    nothing = forecast.forecast_district_incidents(spark, sf001, date(1950, 1, 1))
    assert nothing.count() == 0
    early = rows.where(F.col("event_date") < "2009-01-01").count()
    assert early == 0
