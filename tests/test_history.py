"""Version histories of incidents with few and with many rows."""

from __future__ import annotations

import random

import pytest

from blotter.plans import history
from blotter.schema import INCIDENT_COLUMNS, INCIDENTS_SCHEMA
from blotter.sources import Tables
from tests.conftest import as_bag


def test_rows_are_shuffled_once(spark, sf0001, whole_plan):
    plan = whole_plan(history.version_history(Tables(spark, sf0001).incidents()))
    assert plan.count("Exchange hashpartitioning") == 1 and "Exchange rangepartitioning" not in plan


def made_rows() -> list[tuple]:
    """Made up: five incidents of up to some thirty rows, some of them repeats."""
    pick = random.Random(5)
    rows = []
    for row_no in range(60):
        fields = {"row_no": row_no, "incident_id": pick.choice([None, 1, 1, 1, 2, 2, 3, 4, 5]), "block": pick.choice(["A", "B", None]),
                  "updated_on": pick.choice([None, "01/02/2003 01:00:00 AM", "01/02/2003 01:00:00 PM", "03/04/2004 12:00:00 PM"])}
        rows.append(tuple(fields.get(name) for name in INCIDENT_COLUMNS))
    return rows


@pytest.mark.parametrize("most_rows", [0, 1, 6])
def test_incidents_with_many_rows_have_the_same_history(spark, most_rows):
    incidents = spark.createDataFrame(made_rows(), INCIDENTS_SCHEMA)
    want = as_bag(history.version_history(incidents).collect())
    assert len(want) > 15
    assert as_bag(history.version_history(incidents, most_rows).collect()) == want
