"""State tables, upserts, incremental and resumable runs."""

from __future__ import annotations

import datetime
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from blotter import storage
from blotter.plans import enriched_text as ET, reports as R
from blotter.schema import INCIDENT_FIELDS
from blotter.sources import Tables
from tests import brute
from tests.conftest import as_bag

_STAMP = re.compile(r"[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)")


def stamp_key(text):
    if text is None or not _STAMP.fullmatch(text):
        return None
    try:
        return datetime.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
    except ValueError:
        return None


def greatest(rows, order):
    best = {}
    for r in rows:
        k = r["incident_id"]
        if k is None:
            continue
        key = order(r)
        if k not in best or key > best[k][0]:
            best[k] = (key, r)
    return [r for _, r in best.values()]


def low_first(v):
    return (v is not None, v if v is not None else 0)


def enriched_brute(spark, folder):
    t = Tables(spark, folder)
    codes, dists = {}, {}
    for r in t.offence_codes().collect():
        codes.setdefault(r["iucr"] or "", []).append(tuple(r))
    for r in t.districts().collect():
        dists.setdefault(r["district_id"] or "", []).append(tuple(r))
    out = []
    for r in t.incident_feed().collect():
        if brute.reason(r["line"]) is not None:
            continue
        v = brute.incident_values(r["line"])
        if brute.is_header(v):
            continue
        for c in codes.get(v["iucr"] or "", [(None,) * 4]):
            for d in dists.get(v["district_id"] or "", [(None,) * 4]):
                out.append((r["source_file"], r["line_no"], *[v[k] for k in INCIDENT_FIELDS], *c, *d))
    return as_bag(out)


@pytest.mark.parametrize("stop_after", [0, 1, 3])
def test_report_rerun_after_stop_equals_one_run(spark, odd_dir, fresh_dir, stop_after):
    lines = Tables(spark, odd_dir).joined_lines()
    stopped = f"{fresh_dir}/stopped"
    with pytest.raises(R.RunStopped):
        R.build_reports_resumable(spark, lines, stopped, stop_after=stop_after)
    published = [n for n in storage.list_children(spark, stopped) if not n.startswith("_")]
    assert len(published) == stop_after
    rerun = as_bag(R.build_reports_resumable(spark, lines, stopped).collect())
    whole = as_bag(R.build_reports_resumable(spark, lines, f"{fresh_dir}/whole").collect())
    assert rerun == whole
    loc = as_bag(r[1:3] for r in rerun if r[0] == "location")
    assert loc == as_bag(ET.count_locations_from_enriched(spark, odd_dir, out_dir=f"{fresh_dir}/l").collect())


def test_end_to_end_reports_sum_to_the_enriched_rows(spark, odd_dir):
    reports = R.incident_reports_end_to_end(spark, odd_dir)
    total = len(enriched_brute(spark, odd_dir))
    sums = {r["report"]: r["s"] for r in reports.groupBy("report").agg(F.sum("n").alias("s")).collect()}
    assert all(sums[name] == total for name in ("location", "area", "arrest", "month_bin"))
    top = reports.where("report = 'top_area'").orderBy("position").collect()
    assert [r["position"] for r in top] == list(range(len(top)))
    from collections import Counter
    rows = enriched_brute(spark, odd_dir)
    at = {name: 2 + INCIDENT_FIELDS.index(name) for name in ("area_id", "location", "date_text")}
    areas = Counter(r[at["area_id"]] for r in rows)
    assert as_bag(r[1:3] for r in reports.where("report = 'area'").collect()) == as_bag(areas.items())
    months = Counter(None if brute.month_bin(r[at["date_text"]]) is None else str(brute.month_bin(r[at["date_text"]]))
                     for r in rows)
    assert as_bag(r[1:3] for r in reports.where("report = 'month_bin'").collect()) == as_bag(months.items())
    order = sorted(areas.items(), key=lambda kv: (-kv[1], kv[0] is not None, kv[0] or ""))[:25]
    assert [(r["key"], r["n"]) for r in top] == order


def test_publish_refuses_an_existing_output(spark, fresh_dir):
    final = f"{fresh_dir}/out"
    storage.publish(spark, lambda p: spark.range(3).write.parquet(p), final)
    assert storage.is_complete(spark, final) and spark.read.parquet(final).count() == 3
    with pytest.raises(RuntimeError):
        storage.publish(spark, lambda p: spark.range(5).write.parquet(p), final)
    assert spark.read.parquet(final).count() == 3
