"""Feed, enriched-text and count-line jobs against plain-Python readings."""

from __future__ import annotations

from collections import Counter

import pytest

from blotter.plans import enriched_text as ET
from blotter.schema import CODE_PREFIXED, DISTRICT_PREFIXED, INCIDENT_FIELDS
from blotter.sources import Tables
from tests import brute
from tests.conftest import as_bag


@pytest.fixture(params=["odd", "sf0.01", "sf0.1"])
def folder(request, odd_dir, sf001):
    import os
    from tests.conftest import data_root
    return {"odd": odd_dir, "sf0.01": sf001, "sf0.1": os.path.join(data_root(), "sf0.1")}[request.param]


def feed_rows(spark, folder):
    return Tables(spark, folder).incident_feed().collect()


def joined(spark, folder):
    return Tables(spark, folder).joined_lines().collect()


def valid_joined(spark, folder):
    out = []
    for r in joined(spark, folder):
        if brute.joined_reason(r["line"]) is None:
            values = brute.joined_values(r["line"])
            if not brute.is_header(values):
                out.append((r, values))
    return out


def test_scan_joined_text(spark, folder, fresh_dir):
    cols = DISTRICT_PREFIXED + INCIDENT_FIELDS + CODE_PREFIXED
    want = [(r["source_file"], *[v[c] for c in cols]) for r, v in valid_joined(spark, folder)]
    got = ET.scan_joined_text(spark, folder, out_dir=fresh_dir).collect()
    assert as_bag(got) == as_bag(want)
    rejects = [(r["source_file"], r["line"], brute.joined_reason(r["line"])) for r in joined(spark, folder)
               if brute.joined_reason(r["line"]) is not None]
    assert as_bag(spark.read.parquet(f"{fresh_dir}/quarantine").collect()) == as_bag(rejects)


def test_enriched_text_quality_summary(spark, folder):
    per_file: dict = {}
    for r in joined(spark, folder):
        c = per_file.setdefault(r["source_file"], Counter())
        c["lines"] += 1
        why = brute.joined_reason(r["line"])
        if why:
            c[why] += 1
            continue
        values = brute.joined_values(r["line"])
        if brute.is_header(values):
            c["headers"] += 1
            continue
        c["no_code"] += values["no_code"]
        c["no_district"] += values["no_district"]
    want = [(f, c["lines"], c["bad_segments"], c["unbalanced_quotes"], c["too_few_fields"], c["headers"],
             c["no_code"], c["no_district"]) for f, c in per_file.items()]
    assert as_bag(ET.enriched_text_quality_summary(spark, folder).collect()) == as_bag(want)


def test_counts_from_enriched_text(spark, folder, fresh_dir):
    rows = valid_joined(spark, folder)
    locations = Counter(v["location"] for _, v in rows)
    got = ET.count_locations_from_enriched(spark, folder, out_dir=f"{fresh_dir}/loc").collect()
    assert as_bag(got) == as_bag(locations.items())
    text = [r[0] for r in spark.read.text(f"{fresh_dir}/loc/text").collect()]
    assert sorted(text) == sorted(f"{k or ''}\t{n}" for k, n in locations.items())

    labels = Counter(brute.arrest_label(v) for _, v in rows)
    assert as_bag(ET.tally_domestic_arrests_from_enriched(spark, folder).collect()) == as_bag(labels.items())

    areas = Counter(v["area_id"] for _, v in rows)
    order = sorted(areas.items(), key=lambda kv: (-kv[1], kv[0] is not None, kv[0] or ""))
    want_top = [(k, n, i) for i, (k, n) in enumerate(order[:25])]
    got_top = ET.rank_areas_from_enriched(spark, folder, out_dir=f"{fresh_dir}/areas").collect()
    assert sorted((tuple(r) for r in got_top), key=lambda t: t[2]) == want_top
    top_text = sorted(r[0] for r in spark.read.text(f"{fresh_dir}/areas/top/text").collect())
    assert top_text == sorted(f"{k or ''}\t{n}\t{i}" for k, n, i in want_top)
    all_text = sorted(r[0] for r in spark.read.text(f"{fresh_dir}/areas/counts/text").collect())
    assert all_text == sorted(f"{k or ''}\t{n}" for k, n in areas.items())


def test_month_and_year_splits_of_enriched_text(spark, folder, fresh_dir):
    from blotter.plans import splits as S
    rows = valid_joined(spark, folder)
    months = S.split_enriched_by_month(spark, folder, out_dir=f"{fresh_dir}/m").collect()
    assert as_bag(months) == as_bag([(r["line"], brute.month_bin(v["date_text"])) for r, v in rows])
    counts = Counter(brute.month_bin(v["date_text"]) for _, v in rows)
    assert as_bag(spark.read.parquet(f"{fresh_dir}/m/bin_counts").collect()) == as_bag(counts.items())
    years = S.split_enriched_by_year(spark, folder, out_dir=f"{fresh_dir}/y").collect()
    want = []
    for r, v in rows:
        y = brute.year(v["year_text"])
        want.append((r["line"], y, brute.year_bucket(y)))
    assert as_bag(years) == as_bag(want)


def test_saved_count_lines(spark, folder, fresh_dir):
    good, bad = [], []
    for r in Tables(spark, folder).count_lines().collect():
        line = r["line"]
        if line.strip(" \t\n\x0b\f\r") == "":
            continue
        if "\t" not in line:
            bad.append((r["source_file"], line, "no_tab"))
            continue
        key, count = line.split("\t", 1)
        n = brute.to_long(count)
        if n is None:
            bad.append((r["source_file"], line, "bad_count"))
        else:
            good.append((r["source_file"], key or None, n))
    assert as_bag(ET.scan_counts_tsv(spark, folder, out_dir=fresh_dir).collect()) == as_bag(good)
    assert as_bag(spark.read.parquet(f"{fresh_dir}/rejects").collect()) == as_bag(bad)
    order = sorted(((k, n) for _, k, n in good), key=lambda kv: (-kv[1], kv[0] is not None, kv[0] or ""))
    got = sorted((tuple(r) for r in ET.rank_saved_counts(spark, folder).collect()), key=lambda t: t[2])
    assert [(k, n) for k, n, _ in got] == order[:25]
    assert [p for _, _, p in got] == list(range(len(got)))
