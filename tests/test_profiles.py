"""Approximate profiles within their stated error, and the learned models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.functions import event_date, month_bin
from blotter.models import arrest, hotspots, offence_type
from blotter.sources import Tables


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, odd_dir, sf001):
    return odd_dir if request.param == "odd" else sf001


def within(est, exact, rel=0.05, absolute=2):
    return abs(est - exact) <= max(rel * exact, absolute)


def _planted_rows(n=2000):
    """Made-up incidents whose offence code decides the arrest flag nine
    times in ten and whose description words name the offence type."""
    rows = []
    for i in range(n):
        kind = i % 3
        noise = (i * 7919) % 10 == 0
        arrest_flag = ("True" if kind == 0 else "False") if not noise else ("False" if kind == 0 else "True")
        rows.append((i, i, f"000{kind}", ["THEFT", "BATTERY", "FRAUD"][kind],
                     f"{['PURSE', 'FIST', 'CHEQUE'][kind]} WORD{i % 17} {['POCKET', 'KICK', 'FORGED'][kind]}",
                     ["STREET", "RESIDENCE", "ALLEY", "PARK"][i % 4], str(i % 5 + 1),
                     f"{i % 12 + 1}/{i % 28 + 1}/2003 0{i % 9 + 1}:00:00 AM", arrest_flag))
    return rows


PLANTED_SCHEMA = ("row_no BIGINT, incident_id BIGINT, iucr STRING, code_primary_type STRING, description STRING, "
                  "location STRING, district_id STRING, date_text STRING, arrest STRING")


def test_arrest_model_learns_a_planted_signal(spark):
    df = spark.createDataFrame(_planted_rows(), PLANTED_SCHEMA)
    scored, auc = arrest.train_and_score(arrest.features_frame(df))
    assert auc > 0.8
    assert scored.count() == df.count()


def test_offence_type_model_learns_a_planted_signal(spark):
    df = spark.createDataFrame(_planted_rows(), PLANTED_SCHEMA).withColumn("primary_type", F.lit(None).cast("string"))
    scored, accuracy = offence_type.train_and_predict(offence_type.text_frame(df))
    assert accuracy > 0.95
    assert scored.count() == df.count()


def test_offence_type_model_learns_from_equal_rows_at_once(spark):
    # Made up: four texts, two of them with the same words.
    rows = [(text, kind) for text, kind in (("KNIFE STREET", "A"), ("street, knife", "A"), ("FORGERY BANK", "B"), ("KNIFE BANK", "B")) for _ in range(50)]
    train = spark.createDataFrame(rows, "text string, primary_type string")
    assert sorted(row.weight for row in offence_type.weighted_rows(train).collect()) == [50, 50, 100]
    model = offence_type.fit(train)
    assert (model.stages[-1].numFeatures, model.stages[-1].numClasses) == (4, 2)
    assert model.transform(train).where("label <> prediction").count() == 0
    unseen = spark.createDataFrame([("knife street", None), ("knife street", "C")], "text string, primary_type string")
    assert [row.prediction for row in model.transform(unseen).collect()] == [0, 0]


def test_models_score_every_incident_row(spark, sf001):
    df = arrest.arrest_outcome_model(spark, sf001)
    assert 0.0 <= df.select("holdout_auc").first()[0] <= 1.0
    assert df.where("arrest_probability < 0 OR arrest_probability > 1").count() == 0
    typed = offence_type.offence_type_from_description(spark, sf001)
    assert 0.0 <= typed.select("holdout_accuracy").first()[0] <= 1.0
    assert typed.where("predicted_type IS NULL").count() == 0


def test_hotspot_clusters_cover_every_located_incident(spark, sf001):
    got = hotspots.location_hotspot_clusters(spark, sf001)
    points = hotspots.coordinates(Tables(spark, sf001).incidents()).count()
    assert got.agg(F.sum("n")).first()[0] == points
    assert got.count() <= hotspots.DEFAULT_CLUSTERS
