"""Runs of words against a direct search."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from blotter.llm import periodic
from blotter.shipping import ship_package


def direct(words: list, shortest: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start:start + length]
            if end > start and length >= max(shortest, 2 * period) and not any(run[p:] == run[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_are_those_of_a_direct_search():
    pick = random.Random(2)
    for _ in range(1_500):
        words = [pick.randrange(pick.choice([1, 2, 3])) for _ in range(pick.randrange(50))]
        for _ in range(pick.randrange(8)):
            words += words[-pick.randrange(1, 9):]
        shortest = pick.choice([2, 5, 12])
        assert periodic.runs(words, shortest) == direct(words, shortest)


def test_a_long_text_with_a_run_inside_a_run():
    pick = random.Random(4)
    part = [pick.randrange(9_000) for _ in range(7_000)] + [1, 2, 3] * 40
    words = [0, 5, *part * 4, *part[:10], 7]
    inner = [(2 + k * len(part) + 7_000, 120, 3) for k in range(4)]
    assert periodic.runs(words) == [(2, 4 * len(part) + 10, len(part)), *inner]
    assert periodic.collapse(words, periodic.runs(words)) == [0, 5, *part[:7_003], 7]


def test_report_of_odd_rows(spark):
    ship_package(spark)
    # Made up: texts that repeat at once, and some that don't.
    texts = [None, "", " \n", "one", "x " * 12, "x " * 11, "in  a b\tc a b c a b c a b c out", "A a " * 6]
    frame = spark.createDataFrame([(k, t, k) for k, t in enumerate([*texts, texts[4]])] + [(None, texts[4], 0)], "doc_id bigint, text string, runs int")
    got = [tuple(row) for row in periodic.run_report(frame).orderBy(F.asc_nulls_last("doc_id")).collect()]

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    empty, none = (None,) * 4, digest("")
    twelve = (1, 0, 12, 1, 12_000, digest("0,12,1\n"), digest("x"))
    assert got == [
        (0, 0, *empty, none, none), (1, 0, *empty, none, none), (2, 0, *empty, none, none), (3, 0, *empty, none, digest("one")),
        (4, *twelve), (5, 0, *empty, none, digest(" ".join("x" * 11))), (6, 1, 1, 12, 3, 4_000, digest("1,12,3\n"), digest("in a b c out")),
        (7, 1, 0, 12, 2, 6_000, digest("0,12,2\n"), digest("A a")), (8, *twelve), (None, *twelve)]
    assert periodic.run_report(frame.limit(0)).collect() == []
