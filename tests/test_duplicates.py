"""Reports of one event under two ids, planted among others."""

from __future__ import annotations

import datetime
import random
from itertools import combinations

import pytest

from blotter.models import duplicates

COLUMNS = ["block", "iucr", "description", "location", "beat", "domestic", "x_coord", "y_coord"]


def made_reports() -> list[dict]:
    """Made up: events of two months, every tenth reported again with two fields
    lost or wrong. A third of all rows have one kind, beat and place name."""
    pick = random.Random(21)
    rows = []
    for k in range(1_500):
        usual = k % 3 == 0
        rows.append({
            "incident_id": k, "block": f"{pick.randrange(900)} HIGH ST", "iucr": "0486" if usual else str(pick.randrange(200)), "description": f"D{pick.randrange(90)}",
            "location": "STREET" if usual else f"L{pick.randrange(40)}", "beat": "11" if usual else str(pick.randrange(60)), "domestic": pick.choice(["true", "false", None]),
            "x_coord": str(pick.randrange(4_000)), "y_coord": str(pick.randrange(4_000)), "day": pick.choice([None, *[pick.randrange(60)] * 30])})
    for row in rows[::10]:
        again = row | {"incident_id": -1 - row["incident_id"], "day": None if row["day"] is None else row["day"] + pick.choice([-1, 0, 1])}
        for field in pick.sample(["block", "iucr", "description", "location", "x_coord"], 2):
            again[field] = pick.choice([None, "", pick.choice(rows)[field]])
        rows.append(again)
    for row in rows:
        day = row.pop("day")
        row["date_text"] = "unknown" if day is None else f"{datetime.date(2003, 5, 1) + datetime.timedelta(day):%m/%d/%Y} 01:00:00 PM"
    return rows


@pytest.fixture(scope="module")
def reports(spark):
    return spark.createDataFrame(made_reports(), f"incident_id bigint, date_text string, {', '.join(f'{c} string' for c in COLUMNS)}")


def test_second_reports_are_found_and_others_left_alone(reports):
    found = duplicates.probable_duplicates(reports).collect()
    right = sum(row.duplicate_id == -1 - row.incident_id for row in found)
    assert right >= 0.9 * 150 and right >= 0.95 * len(found)
    assert all(0.5 <= row.probability <= 1 and row.incident_id > row.duplicate_id for row in found)
    assert len({(row.incident_id, row.duplicate_id) for row in found}) == len(found)


def test_compared_pairs_are_those_that_share_a_set_of_fields(reports):
    prepared = duplicates._prepared(reports)
    got = {(row.a, row.b): row.agrees for row in duplicates.candidate_pairs(prepared).collect()}
    rows = [(row.incident_id, row.day, row.fields.asDict()) for row in prepared.collect()]
    want = {}
    for (a, day, one), (b, other, two) in combinations(sorted(rows, reverse=True, key=lambda row: row[0]), 2):
        near = day is None and other is None or None not in (day, other) and abs(day - other) <= 1
        if near and any(all(one[f] is not None and one[f] == two[f] for f in fields) for fields in duplicates.MEETING):
            want[a, b] = [None if None in (one[f], two[f]) else int(one[f] == two[f]) for f in duplicates.FIELDS]
    assert got == want


def test_reports_meet_without_their_fields(reports, whole_plan):
    plan = whole_plan(duplicates.candidate_pairs(duplicates._prepared(reports)))
    carried = [line.rsplit("], false, [", 1)[0].rsplit("[", 1)[1] for line in plan.splitlines() if "Generate explode" in line]
    assert carried and not any("fields" in columns for columns in carried)


def test_no_reports_give_no_pairs(reports):
    assert duplicates.probable_duplicates(reports.limit(0)).collect() == []


def test_rare_agreement_counts_more():
    patterns = {(1, 1): 100, (1, 0): 5, (0, 1): 3_000, (0, 0): 7_000, (None, 1): 10}
    chance = {(a, b): {1: 0.001, 0: 0.999, None: 1}[a] * {1: 0.3, 0: 0.7}[b] for a, b in patterns}
    found = duplicates.learn(patterns, chance, 10_115)
    assert found[1, 1] > 0.9 > 0.1 > found[0, 1] > found[0, 0]


def test_fields_that_go_together_count_once(reports):
    prepared = duplicates._prepared(reports)
    together, _ = duplicates._together(prepared)
    kinds = [row.fields.asDict() for row in prepared.collect()]
    pairs = [tuple(one[f] == two[f] for f in duplicates.KIND) for one, two in zip(kinds[:1_500] * 40, random.Random(3).choices(kinds[:1_500], k=60_000), strict=True) if None not in [*(one[f] for f in duplicates.KIND), *(two[f] for f in duplicates.KIND)]]
    for pattern in [(1, 0, 1, 1), (0, 0, 0, 0), (0, 1, 0, 0), (1, 1, 1, 1)]:
        whole = dict.fromkeys(duplicates.FIELDS) | dict(zip(duplicates.KIND, pattern, strict=True))
        assert duplicates.by_chance(tuple(whole.values()), together) == pytest.approx(pairs.count(pattern) / len(pairs), abs=0.01)
