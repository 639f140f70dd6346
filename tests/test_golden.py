"""Hand-derived results on the eight-incident golden fixture."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest

from blotter.plans import enriched as E, incidents as I, joins as J, splits as S
from tests.conftest import as_bag


def ids(df):
    return sorted((r["incident_id"] for r in df.select("incident_id").collect()), key=lambda v: (v is None, v))


def test_inner_join_pairs_every_match(spark, golden_dir):
    assert ids(J.join_inner(spark, golden_dir)) == [1, 2, 3, 4, 7, 7, 8]


def test_left_join_keeps_unmatched_incidents(spark, golden_dir):
    assert ids(J.join_left_outer(spark, golden_dir)) == [1, 2, 3, 4, 5, 6, 7, 7, 8]


def test_right_join_keeps_unused_codes(spark, golden_dir):
    df = J.join_right_outer(spark, golden_dir)
    assert ids(df) == [1, 2, 3, 4, 7, 7, 8, None]
    assert df.where("incident_id IS NULL").select("code_iucr").collect()[0][0] == "5000"


def test_full_join_keeps_both_sides(spark, golden_dir):
    assert ids(J.join_full_outer(spark, golden_dir)) == [1, 2, 3, 4, 5, 6, 7, 7, 8, None]


def test_symmetric_anti_join_keeps_only_lonely_rows(spark, golden_dir):
    df = J.join_symmetric_anti(spark, golden_dir)
    assert ids(df) == [5, 6, None]
    assert [r[0] for r in df.where("incident_id IS NULL").select("code_iucr").collect()] == ["5000"]


def test_enrichment_keeps_every_incident_and_multiplies_repeated_keys(spark, golden_dir):
    df = E.enrich_incidents(spark, golden_dir)
    assert ids(df) == [1, 2, 3, 4, 5, 6, 7, 7, 8]
    no_district = sorted(r[0] for r in df.where("dist_district_id IS NULL").select("incident_id").collect())
    assert no_district == [6, 7, 7, 8]
    assert sorted(r[0] for r in df.where("incident_id = 7").select("code_primary_type").collect()) == [
        "GAMMA", "GAMMA BIS"]


def test_count_by_location(spark, golden_dir):
    got = as_bag(E.count_by_location(spark, golden_dir).collect())
    assert got == as_bag([("STREET", 3), ("RESIDENCE", 2), (None, 2), ("SCHOOL, PUBLIC", 1), ("ALLEY", 1)])


def test_count_by_area(spark, golden_dir):
    got = as_bag(E.count_by_area(spark, golden_dir).collect())
    assert got == as_bag([("10", 3), ("20", 2), (None, 2), ("30", 1), ("40", 1)])


def test_top_k_cuts_through_ties_by_key_with_null_first(spark, golden_dir):
    got = [tuple(r) for r in E.top_districts(spark, golden_dir, k=4).orderBy("position").collect()]
    assert got == [("10", 3, 0), (None, 2, 1), ("20", 2, 2), ("30", 1, 3)]


def test_domestic_arrest_tally(spark, golden_dir):
    got = as_bag(E.count_domestic_arrests(spark, golden_dir).collect())
    assert got == as_bag([("True", 1), ("False", 3), ("TRUE", 1), ("FALSE", 1), ("Unknown", 3)])


def test_month_bins(spark, golden_dir):
    got = as_bag(E.count_by_month_bin(spark, golden_dir).collect())
    assert got == as_bag([(0, 2), (1, 2), (6, 2), (11, 3)])


def test_hour_bins_with_midnight_and_noon(spark, golden_dir):
    got = as_bag(E.count_by_hour_bin(spark, golden_dir).collect())
    assert got == as_bag([("12am", 1), ("09am", 3), ("12pm", 1), ("01pm", 1), ("06pm", 2), ("11pm", 1)])


def test_masked_location_label(spark, golden_dir):
    got = dict((r["location"], r["masked_location"]) for r in I.mask_quoted_commas(spark, golden_dir).collect())
    assert got["SCHOOL, PUBLIC"] == '"SCHOOL| PUBLIC"'
    assert got["STREET"] == "STREET"
    assert got[None] is None


def test_header_rows_are_dropped(spark, golden_dir):
    assert I.filter_header_rows(spark, golden_dir).where("row_no = 100").count() == 0
    assert I.filter_header_rows(spark, golden_dir).count() == 8


def _bucket_files(out_dir):
    files = {}
    for path in glob.glob(os.path.join(out_dir, "year_bucket=*", "*.parquet")):
        bucket = int(os.path.basename(os.path.dirname(path)).split("=")[1])
        files.setdefault(bucket, []).append(pq.read_table(path).to_pydict())
    return files


def test_year_partitions_hold_buckets_in_year_order(spark, golden_dir, fresh_dir):
    out = os.path.join(fresh_dir, "years")
    S.sink_year_partitions(spark, golden_dir, out).collect()
    files = _bucket_files(out)
    by_bucket = {b: sorted(i for f in fs for i in f["incident_id"]) for b, fs in files.items()}
    assert by_bucket == {0: [1, 7, 7], 1: [2], 2: [3], 3: [4, 8], 4: [5, 6]}
    for fs in files.values():
        for f in fs:
            years = [int(y) for y in f["year_text"]]
            assert years == sorted(years)
    # Within any file of the overflow bucket, 2000 comes before 2005.
    for f in files[4]:
        if len(f["incident_id"]) == 2:
            assert f["incident_id"] == [6, 5]


def test_hour_bin_folders_are_named_by_label(spark, golden_dir, fresh_dir):
    out = os.path.join(fresh_dir, "hours")
    S.sink_hour_bins(spark, golden_dir, out).collect()
    names = sorted(d.split("=")[1] for d in os.listdir(out) if d.startswith("hour_bin="))
    assert names == sorted(["12am", "09am", "12pm", "01pm", "06pm", "11pm"])


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_rank_positions_do_not_depend_on_partitioning(spark, golden_dir, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = sorted((tuple(r) for r in E.rank_by_count(spark, golden_dir).collect()), key=lambda t: t[2])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == [("10", 3, 0), (None, 2, 1), ("20", 2, 2), ("30", 1, 3), ("40", 1, 4)]
