"""The space-time scan against a direct search and shuffled dates."""

from __future__ import annotations

import bisect
import datetime
import math
import random
from collections import Counter

import pytest

from blotter.plans import clusters

END = datetime.date(2008, 12, 31)


def made_incidents(planted: int) -> list[tuple]:
    """Made up: incidents spread over a year and a few places, and `planted` more
    in two neighbouring cells in the last week."""
    pick = random.Random(8)
    centres = [(pick.randrange(60_000), pick.randrange(60_000)) for _ in range(12)]
    rows = []
    for _ in range(900):
        x, y = pick.choice(centres)
        rows.append((pick.randrange(370), x + pick.randrange(4_000), y + pick.randrange(4_000)))
    rows += [(pick.randrange(7), 22_000 + pick.choice([0, 4_000]), 31_000) for _ in range(planted)]
    return [(END - datetime.timedelta(age), x, y) for age, x, y in rows]


def scored(rows: list[tuple]) -> list[tuple]:
    """(-score, reach, days, cell_x, cell_y, n, expected) of all zones and windows."""
    rows = [((END - day).days, x // 5_000, y // 5_000) for day, x, y in rows if (END - day).days < 364]
    total, found = len(rows), []
    in_window = [sum(age < days for age, _, _ in rows) for days in range(29)]
    for cx, cy in {(x, y) for _, x, y in rows}:
        for reach in range(4):
            ages = sorted(age for age, x, y in rows if abs(x - cx) <= reach and abs(y - cy) <= reach)
            for days in range(1, 29):
                n, expected = bisect.bisect_left(ages, days), len(ages) * in_window[days] / total
                if n > expected:
                    rest = (total - n) * math.log((total - n) / (total - expected)) if total > n else 0
                    found.append((-round(n * math.log(n / expected) + rest, 6), reach, days, cx, cy, n, expected))
    return sorted(f for f in found if f[0] < 0)


@pytest.mark.parametrize("planted", [0, 12])
def test_clusters_are_those_of_a_direct_search(spark, planted):
    rows, want = made_incidents(planted), []
    for zone in scored(rows):
        if all(max(abs(zone[3] - t[3]), abs(zone[4] - t[4])) > zone[1] + t[1] for t in want):
            want.append(zone)
    frame = spark.createDataFrame(rows, "event_date date, x bigint, y bigint")
    got = clusters.find_clusters(frame, END, shuffles=200).orderBy("position").collect()
    assert [(-r.score, r.reach, r.days, r.cell_x, r.cell_y, r.n) for r in got] == [zone[:6] for zone in want]
    assert [r.expected for r in got] == pytest.approx([zone[6] for zone in want])
    assert [r.position for r in got] == list(range(len(want)))

    # The chance against plainly shuffled dates.
    pick, dates, highest = random.Random(9), [day for day, _, _ in rows if (END - day).days < 364], []
    inside = [row for row in rows if (END - row[0]).days < 364]
    for _ in range(40):
        pick.shuffle(dates)
        highest.append(-scored([(day, x, y) for day, (_, x, y) in zip(dates, inside, strict=True)])[0][0])
    assert got[0].p_value == pytest.approx(sum(h >= got[0].score for h in highest) / 40, abs=0.25)
    assert (got[0].p_value < 0.05) == bool(planted)


def test_no_incidents_give_no_clusters(spark):
    frame = spark.createDataFrame([(END - datetime.timedelta(400), 7, 7)], "event_date date, x bigint, y bigint")
    assert clusters.find_clusters(frame, END, shuffles=5).collect() == []


def test_cells_count_each_window(spark):
    rows = made_incidents(3)
    cells = clusters.cell_counts(spark.createDataFrame(rows, "event_date date, x bigint, y bigint"), END).collect()
    held = Counter((x // 5_000, y // 5_000) for day, x, y in rows if (END - day).days < 364)
    assert {(c.cell_x, c.cell_y): c.total for c in cells} == held
    assert sum(c.recent[6] for c in cells) == sum((END - day).days < 7 for day, _, _ in rows)
