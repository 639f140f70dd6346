"""Laws between the jobs, on the odd tables and a scale folder."""

from __future__ import annotations

from functools import reduce
from operator import or_

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter.operators.enrich import code_lookup
from blotter.operators.joins import join_on_text_key
from blotter.plans import enriched as E, joins as J
from blotter.schema import CODE_PREFIXED
from blotter.sources import Tables
from tests.conftest import as_bag


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, odd_dir, sf001):
    return odd_dir if request.param == "odd" else sf001


def test_full_join_is_inner_plus_symmetric_anti(spark, folder):
    full = as_bag(J.join_full_outer(spark, folder).collect())
    parts = as_bag(J.join_inner(spark, folder).unionByName(J.join_symmetric_anti(spark, folder)).collect())
    assert full == parts


def test_left_join_mirrors_right_join(spark, folder):
    t = Tables(spark, folder)
    inc, codes = t.incidents(), code_lookup(t.offence_codes())
    left = join_on_text_key(inc, codes, "iucr", "code_iucr", "left")
    right = join_on_text_key(codes, inc, "code_iucr", "iucr", "right").select(*left.columns)
    assert as_bag(left.collect()) == as_bag(right.collect())


@pytest.mark.parametrize("how", ["inner", "left", "right", "full", "symmetric_anti"])
def test_shuffle_and_broadcast_strategies_agree(spark, odd_dir, how):
    t = Tables(spark, odd_dir)
    inc, codes = t.incidents(), code_lookup(t.offence_codes())
    small = join_on_text_key(inc, codes, "iucr", "code_iucr", how, broadcast_right=True)
    big = join_on_text_key(inc, codes, "iucr", "code_iucr", how, broadcast_right=False)
    assert as_bag(small.collect()) == as_bag(big.collect())


def test_unknown_join_mode_is_an_error(spark, golden_dir):
    t = Tables(spark, golden_dir)
    with pytest.raises(ValueError):
        join_on_text_key(t.incidents(), code_lookup(t.offence_codes()), "iucr", "code_iucr", "sideways")


def test_enrichment_row_count_law(spark, folder):
    t = Tables(spark, folder)
    inc = t.incidents()
    codes = t.offence_codes().groupBy(F.coalesce("iucr", F.lit("")).alias("k")).count()
    dists = t.districts().groupBy(F.coalesce("district_id", F.lit("")).alias("k")).count()
    expected = (inc.join(codes, F.coalesce(inc.iucr, F.lit("")) == codes.k, "left")
                .select(inc.district_id, F.coalesce(codes["count"], F.lit(1)).alias("c"))
                .join(dists, F.coalesce(F.col("district_id"), F.lit("")) == dists.k, "left")
                .select((F.col("c") * F.coalesce(dists["count"], F.lit(1))).alias("m"))
                .agg(F.sum("m")).first()[0])
    assert E.enrich_incidents(spark, folder).count() == expected


@pytest.mark.parametrize("job", [E.count_by_location, E.count_by_area, E.count_domestic_arrests,
                                 E.count_by_month_bin, E.count_by_hour_bin, E.count_by_offence_type,
                                 E.count_by_community_area])
def test_counts_sum_to_the_enriched_rows(spark, folder, job):
    total = E.enrich_incidents(spark, folder).count()
    assert job(spark, folder).agg(F.sum("n")).first()[0] == total


def test_enrichment_two_ways_agree(spark, folder):
    a = as_bag(E.enrich_incidents(spark, folder).collect())
    b = as_bag(E.join_districts_to_coded(spark, folder).collect())
    assert a == b


def test_symmetric_anti_rows_are_unmatched(spark, folder):
    df = J.join_symmetric_anti(spark, folder)
    assert df.where(F.col("row_no").isNotNull() & reduce(or_, [F.col(c).isNotNull() for c in CODE_PREFIXED])
                    ).count() == 0


def test_broadcast_needs_a_measured_small_side(spark, sf001):
    from blotter.operators.joins import fits_broadcast, measured_size
    t = Tables(spark, sf001)
    codes = t.offence_codes()
    rows, size = measured_size(codes, 10)
    assert rows == codes.count() and size > 0
    assert fits_broadcast(codes)
    assert not fits_broadcast(codes, max_rows=rows - 1)
    assert not fits_broadcast(codes, max_bytes=size - 1)
    assert measured_size(t.incidents(), 10, max_scan_bytes=1024) is None


def test_a_lookup_that_grows_in_place_is_measured_again(spark, fresh_dir):
    from blotter.operators.joins import fits_broadcast
    path = f"{fresh_dir}/lookup"
    spark.range(1).coalesce(1).write.parquet(path)
    assert fits_broadcast(spark.read.parquet(path), max_rows=10)
    spark.range(5_000).coalesce(1).write.mode("overwrite").parquet(path)
    assert not fits_broadcast(spark.read.parquet(path), max_rows=10)


def test_year_files_stay_in_order_when_the_sort_spills(spark, sf001, fresh_dir):
    from blotter.plans.incidents import sort_within_year_bucket
    conf, key = spark.sparkContext._jsc.sc().conf(), "spark.shuffle.spill.numElementsForceSpillThreshold"
    conf.set(key, "500")
    try:
        sort_within_year_bucket(spark, sf001, f"{fresh_dir}/years")
    finally:
        conf.remove(key)
    files = spark.read.parquet(f"{fresh_dir}/years").inputFiles()
    assert len(files) >= 5
    for file in files:
        years = [row.year for row in pq.read_table(file.removeprefix("file://"), columns=["year"]).to_pandas().itertuples()]
        years = [-1 if year != year or year is None else year for year in years]
        assert years == sorted(years)


def test_unmatched_keys_read_incidents_once(spark, sf001):
    from blotter.plans.lookups import unmatched_keys_report
    plan = unmatched_keys_report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 3  # incidents and two lookups


def test_revisions_of_an_incident_stay_on_one_side_of_the_holdout(spark, sf001):
    from blotter.models import arrest, offence_type
    from blotter.operators.enrich import enrich
    t = Tables(spark, sf001)
    frame = arrest.features_frame(enrich(t.incidents(), t.offence_codes(), t.districts()))
    sides = frame.where("incident_id is not null").groupBy("incident_id").agg(F.count_distinct("holdout").alias("n"))
    assert sides.where("n > 1").count() == 0
    assert offence_type.text_frame(enrich(t.incidents(), t.offence_codes(), t.districts())).where("holdout").count() > 0


@pytest.mark.parametrize("salt", [1, 3, 64])
def test_top_k_per_group_matches_a_full_sort(spark, salt):
    import random
    from blotter.operators.frequency import top_k_per_group
    rng = random.Random(3)
    # One group holds most keys; counts repeat so ties are broken by key.
    rows = [(0 if i % 10 else 1, f"k{i:04d}" if i % 97 else None, rng.randint(1, 20)) for i in range(3000)]
    rows = list({(g, k): (g, k, n) for g, k, n in rows}.values())
    df = spark.createDataFrame(rows, "g INT, key STRING, n BIGINT")
    got = sorted((tuple(r) for r in top_k_per_group(df, "g", 7, salt=salt).select("g", "key", "n", "position")
                  .collect()), key=lambda t: (t[0], t[3]))
    want = []
    for g in (0, 1):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1] is not None, r[1] or ""))
        want += [(g, key, n, i) for i, (_, key, n) in enumerate(members[:7])]
    assert got == want


def test_year_files_are_each_in_year_order(spark, sf001, fresh_dir):
    import glob
    import os
    import pyarrow.parquet as pq
    from blotter.plans import splits as S
    S.sink_year_partitions(spark, sf001, f"{fresh_dir}/rows").count()
    S.split_enriched_by_year(spark, sf001, f"{fresh_dir}/lines").count()
    for out in ("rows", "lines"):
        files = glob.glob(os.path.join(fresh_dir, out, "year_bucket=*", "*.parquet"))
        assert files
        for path in files:
            years = pq.read_table(path, columns=["year"]).column("year").to_pylist()
            keys = [(y is not None, y or 0) for y in years]
            assert keys == sorted(keys), path


@pytest.mark.parametrize("job", [E.arrest_rate_by_offence_type, E.arrest_rate_by_district_and_year])
def test_arrest_rates_are_consistent(spark, folder, job):
    df = job(spark, folder)
    assert df.agg(F.sum("rows")).first()[0] == E.enrich_incidents(spark, folder).count()
    assert df.where("arrests > flagged OR flagged > rows").count() == 0
    assert df.where("(flagged = 0 AND arrest_rate IS NOT NULL) OR arrest_rate < 0 OR arrest_rate > 1").count() == 0
