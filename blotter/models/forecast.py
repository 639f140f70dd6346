"""Daily incident forecasts per police district."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.functions import event_date
from blotter.operators.versions import latest_by
from blotter.plans.quality import version_order
from blotter.sources import Tables

#: Days to forecast, and days to learn from: whole weeks, so that each weekday counts alike.
AHEAD, LEARNED = 28, 364


def factors(totals: list[int]) -> list[float]:
    """How far each total lies above or below the average, drawn towards 1 as
    far as chance alone explains the differences."""
    mean = sum(totals) / len(totals)
    spread = sum((n - mean) ** 2 for n in totals) / mean if mean else 0
    trust = max(0.0, 1 - (len(totals) - 3) / spread) if spread else 0.0
    return [1 + trust * (n / mean - 1) if mean else 1.0 for n in totals]


def forecast(counts: DataFrame, start: date) -> DataFrame:
    """(district_id, event_date, expected, average) for AHEAD days from `start`.

    counts: district_id, event_date, n. A district's average day in the last
    LEARNED days is scaled by the weekday and by the latest four weeks, both
    taken from all districts together."""
    age = F.datediff(F.lit(start), "event_date")
    learned = counts.where(age.between(1, LEARNED))

    def totals(group, size: int) -> list[int]:
        found = {row["k"]: row["n"] for row in learned.groupBy(group.alias("k")).agg(F.sum("n").alias("n")).collect()}
        return [found.get(k, 0) for k in range(size)]

    weekday = factors(totals(F.weekday("event_date"), 7))
    latest = factors(totals(F.floor((age - 1) / AHEAD), LEARNED // AHEAD))[0]
    days = F.sequence(F.lit(start), F.lit(start + timedelta(days=AHEAD - 1)))
    average = learned.groupBy("district_id").agg((F.sum("n") / LEARNED).alias("average"))
    ahead = average.select("district_id", F.explode(days).alias("event_date"), "average")
    scale = F.get(F.array(*map(F.lit, weekday)), F.weekday("event_date")) * latest
    return ahead.select("district_id", "event_date", (F.col("average") * scale).alias("expected"), "average")


def forecast_district_incidents(spark: SparkSession, data_dir: str, start: date = date(2009, 1, 1)) -> DataFrame:
    """Expected incidents per district for the 28 days from `start`. Each row
    also holds the mean squared error that the same forecast made 28 days
    earlier, and that of a plain average."""
    current = latest_by(Tables(spark, data_dir).incidents(), "incident_id", version_order(), ["incident_id", "district_id", "date_text"])
    dated = current.select("district_id", event_date().alias("event_date")).where("district_id is not null")
    dated = dated.where(F.datediff(F.lit(start), "event_date").between(1, LEARNED + AHEAD))
    counts = dated.groupBy("district_id", "event_date").agg(F.count("*").alias("n")).checkpoint()

    tried = forecast(counts, start - timedelta(days=AHEAD)).join(counts, ["district_id", "event_date"], "left").na.fill(0, ["n"])
    errors = tried.agg(*(F.avg((F.col(c) - F.col("n")) * (F.col(c) - F.col("n"))) for c in ("expected", "average"))).first()
    return forecast(counts, start).select(
        "district_id", "event_date", "expected", *(F.lit(e).cast("double").alias(name) for name, e in zip(("model_error", "baseline_error"), errors, strict=True)))
