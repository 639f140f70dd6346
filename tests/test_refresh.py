"""Reports that are kept up to date file by file."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.operators.enrich import enrich
from blotter.plans import refresh
from blotter.plans.incremental import land_feed
from blotter.plans.reports import report_counts, reports_from_counts
from blotter.sources import Tables
from tests.conftest import as_bag


def recounted(spark, state, codes, districts):
    """All reports counted anew from the stored current records."""
    return as_bag(reports_from_counts(report_counts(enrich(refresh.current_records(spark, state).drop("folder"), codes, districts))).collect())


def test_files_taken_in_again_change_nothing(spark, odd_dir, fresh_dir):
    t = Tables(spark, odd_dir)
    codes, districts = t.offence_codes(), t.districts()
    state = f"{fresh_dir}/state"
    refresh.start_reports(spark, t.incidents().limit(500), codes, districts, state)
    with pytest.raises(RuntimeError):
        refresh.start_reports(spark, t.incidents(), codes, districts, state)
    for landing in ("first", "again"):  # the second time under a new name, as if resent
        feed = t.incident_feed().where("line_no < 9").withColumn("source_file", F.concat(F.lit("" if landing == "first" else "a/"), "source_file"))
        land_feed(feed, f"{fresh_dir}/{landing}")
        assert refresh.take_in_files(spark, f"{fresh_dir}/{landing}", codes, districts, state) > 0
        reports = as_bag(refresh.current_reports(spark, state).collect())
        if landing == "first":
            first = reports
    assert reports == first


def test_first_records_are_not_compared(spark, sf0001, fresh_dir, monkeypatch):
    def refuse(self, *args, **kw):
        raise AssertionError("there is nothing yet to compare with")

    t = Tables(spark, sf0001)
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", refuse)
    refresh.start_reports(spark, t.incidents(), t.offence_codes(), t.districts(), f"{fresh_dir}/state")
    assert refresh.current_records(spark, f"{fresh_dir}/state").count() == t.incidents().where("incident_id is not null").select("incident_id").distinct().count()


def test_count_changes_read_the_records_once(spark, fresh_dir):
    kept = {"location": "STREET", "area_id": None, "arrest": "True", "domestic": "true", "date_text": "1/2/2003 4:05:06 AM", "weight": 2}
    rows = [
        {**kept, "replaced": None},
        {**kept, "location": None, "replaced": {**kept, "area_id": "7", "weight": 3}},
        {**kept, "replaced": kept},  # nothing that is counted has changed
        {**dict.fromkeys(kept), "weight": 1, "replaced": {**dict.fromkeys(kept), "weight": 5}},
    ]
    spark.createDataFrame(rows, refresh.SCHEMAS["records"]).write.parquet(f"{fresh_dir}/records")
    changes = refresh.count_changes(spark.read.schema(refresh.SCHEMAS["records"]).parquet(f"{fresh_dir}/records"))
    assert changes._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1

    want = Counter()
    for row in rows:
        for record, sign in ((row, 1), (row["replaced"], -1)):
            if record:
                month, label = "0" if record["date_text"] else None, record["arrest"] or "Unknown"
                for key in (("location", record["location"]), ("area", record["area_id"]), ("arrest", label), ("month_bin", month)):
                    want[key] += sign * record["weight"]
    assert as_bag(changes.collect()) == as_bag((*key, n) for key, n in want.items() if n)
