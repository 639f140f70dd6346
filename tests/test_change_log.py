"""What was known before each row, and the log of feed lines built on it."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from blotter.operators.running import greatest_before
from blotter.plans.change_log import feed_change_log
from tests.conftest import as_bag


def test_greatest_before_with_a_key_of_most_rows(spark):
    pick = random.Random(1)
    rows = [(pick.choice([1, 1, 1, 1, 2, 3, k]), k, pick.choice([None, pick.randrange(1_000)])) for k in range(900)]
    best, want = {}, []
    for key, at, value in rows:
        want.append((key, at, value, best.get(key)))
        if value is not None:
            best[key] = max(value, best.get(key, value))
    frame = spark.createDataFrame(rows, "key int, at int, value int").repartition(5)
    for most in (1_000, 100, 1):  # no key is large, some are, nearly all are
        got = greatest_before(frame, "key", [F.col("at")], F.col("value"), "before", most)
        assert as_bag(got.collect()) == as_bag(want)
    assert greatest_before(frame.limit(0), "key", [F.col("at")], F.col("value"), "before").collect() == []


def test_rows_without_a_key_belong_together(spark):
    frame = spark.createDataFrame([(None, k, 9 - k) for k in range(4)] + [(1, 4, 0)], "key int, at int, value int")
    for most in (10, 1):
        got = greatest_before(frame, "key", [F.col("at")], F.col("value"), "before", most).select("at", "before")
        assert as_bag(got.collect()) == as_bag([(0, None), (1, 9), (2, 9), (3, 9), (4, None)])


def test_rows_are_shuffled_once_by_key(spark, whole_plan):
    frame = spark.range(50).selectExpr("id % 7 AS key", "id AS at", "id % 5 AS value")
    plan = whole_plan(greatest_before(frame, "key", [F.col("at")], F.col("value"), "before"))
    assert plan.count("Exchange") == 1 and "rangepartitioning" not in plan
