"""Physical plans: broadcasts, top-k, pruning, and no Python on rows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from blotter.plans import enriched as E
from blotter.sinks.partitioned import read_binned
from blotter.plans import splits as S


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_enrichment_broadcasts_both_lookups_and_shuffles_only_the_counts(spark, sf001):
    plan = plan_of(E.top_districts(spark, sf001))
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.M)) == 2
    assert "SortMergeJoin" not in plan
    assert len(re.findall(r"^\(\d+\) Exchange$", plan, re.M)) == 1
    assert "partial_count" in plan


def test_top_k_plans_as_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(E.top_districts(spark, sf001))
    assert "TakeOrderedAndProject" in plan_of(E.top_locations(spark, sf001))


def test_scan_reads_only_the_needed_columns(spark, sf001):
    plan = plan_of(E.top_districts(spark, sf001))
    incident_scan = [l for l in plan.splitlines() if l.startswith("ReadSchema") and "area_id" in l][0]
    for unused in ("description", "location", "block", "latitude", "updated_on"):
        assert unused not in incident_scan


def test_month_bin_reads_prune_folders(spark, golden_dir, fresh_dir):
    out = f"{fresh_dir}/months"
    S.sink_month_bins(spark, golden_dir, out).collect()
    schema = spark.read.parquet(out).schema
    one = read_binned(spark, out, schema).where("month_bin = 6")
    plan = plan_of(one)
    assert re.search(r"PartitionFilters: \[.*month_bin", plan)
    assert sorted(r["incident_id"] for r in one.collect()) == [6, 8]
