"""Nearest places against all distances, and ranked search against a direct count."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from blotter.operators.nearest import nearest_places, nearest_rows
from blotter.plans.search import search
from tests.conftest import as_bag


def test_nearest_places_are_those_of_all_distances(spark, monkeypatch):
    pick = random.Random(41)
    among = [(pick.randrange(1, 400), pick.randrange(1, 400)) for _ in range(150)] + [(999_999_999, 1), (2**29 - 1, 2**29), (2**29, 2**29)]
    places = [(pick.randrange(1, 500), pick.randrange(1, 500)) for _ in range(60)] + [(1, 999_999_999), (2**29 + 5, 2**29), among[0], among[0]]
    want = set()
    for x, y in places:
        apart = {(a, b): (x - a) ** 2 + (y - b) ** 2 for a, b in among}
        want |= {(x, y, *near, d) for near, d in apart.items() if d == min(apart.values())}
    frames = [spark.createDataFrame(rows, "x bigint, y bigint") for rows in (places, among)]
    assert as_bag(nearest_places(*frames).select("x", "y", "near_x", "near_y", "squared").collect()) == as_bag(want)
    monkeypatch.setattr("blotter.operators.nearest.fits_broadcast", lambda df: False)  # the way beyond the size limit
    assert as_bag(nearest_places(*frames).select("x", "y", "near_x", "near_y", "squared").collect()) == as_bag(want)


def test_ties_go_to_the_smallest_id(spark):
    rows = spark.createDataFrame([(1, 10, 10), (2, None, None), (3, 10, 10)], "id int, x bigint, y bigint")
    among = spark.createDataFrame([(9, "a", 10, 13), (5, "b", 13, 10), (7, "c", 10, 7), (5, "b", 13, 10), (1, "d", 50, 50)], "own int, name string, x bigint, y bigint")
    got = nearest_rows(rows, among, ["own", "name"], "own").select("id", "near_own", "near_name", "distance")
    assert as_bag(got.collect()) == as_bag([(1, 5, "b", 3.0), (3, 5, "b", 3.0), (2, None, None, None)])
    nobody = nearest_rows(rows, among.limit(0), ["own", "name"], "own").select("id", "near_own", "distance")
    assert as_bag(nobody.collect()) == as_bag([(1, None, None), (2, None, None), (3, None, None)])


def test_scores_are_those_of_a_direct_count(spark):
    pick = random.Random(42)
    words = ["Theft", "theft,", "ARMED", "knife", "Ödem", "2nd", "over $500", "no-one", "rare"]
    documents = [(k, pick.choice([None, "", "--", " ".join(pick.choices(words[:8], k=pick.randrange(1, 7)))])) for k in range(300)] + [(900, "rare " * 400), (901, "rare")]
    phrases = ["armed theft", "THEFT armed", "knife 500 knife", "rare ödem", "nothing here", "", None, "armed theft"]

    def terms(text: str | None) -> list[str]:
        return [t.lower() for t in re.findall(r"[^\W_]+", text or "")]

    counts = {k: Counter(terms(text)) for k, text in documents if terms(text)}
    n, usual = len(counts), sum(c.total() for c in counts.values()) / len(counts)
    held, want = Counter(term for c in counts.values() for term in c), []
    for phrase in set(phrases):
        scores = {}
        for k, count in counts.items():
            both = set(terms(phrase)) & set(count)
            if both:
                scores[k] = round(sum(math.log(1 + (n - held[t] + 0.5) / (held[t] + 0.5)) * 2.2 * count[t] / (count[t] + 0.3 + 0.9 * count.total() / usual) for t in sorted(both)), 6)
        best = sorted(scores, key=lambda k: (-scores[k], k))[:10]
        want += [(phrase, place, k, scores[k]) for place, k in enumerate(best)]
    frames = spark.createDataFrame(documents, "incident_id bigint, description string"), spark.createDataFrame([(p,) for p in phrases], "phrase string")
    assert as_bag(search(*frames).collect()) == as_bag(want)
    assert search(frames[0].limit(0), frames[1]).collect() == []
