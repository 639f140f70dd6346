"""Places where incidents have recently piled up (a space-time scan).

The grid is cut into square cells. A zone is a square of cells around an
occupied one, a window the last days of the period. A zone and window score by
how far their incidents exceed what the zone's share of the period and the
window's share of all places explain. Shuffling the dates among the incidents
keeps both, so the highest scores of many shuffles tell how often chance alone
reaches a score.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from blotter.operators.ordering import positions
from blotter.plans.series import located_incidents
from blotter.shipping import ship_package

CELL, REACH, DAYS, PERIOD = 5_000, 3, 28, 364
#: Shuffles of the dates: a chance is then off by more than 0.05 in one of 500 cases.
SHUFFLES = 999
#: Occupied cells that a shuffle can hold. A grid this size covers a continent.
MOST_CELLS = 1_000_000


def cell_counts(incidents: DataFrame, end: datetime.date) -> DataFrame:
    """(cell_x, cell_y, total, recent) of the cells with incidents (event_date, x,
    y) in the period that ends with `end`. recent[d] counts the last d + 1 days."""
    age = F.datediff(F.lit(end), "event_date")
    cells = [F.floor(F.col(axis) / CELL).alias(f"cell_{axis}") for axis in ("x", "y")]
    recent = F.array(*(F.count_if(F.col("age") < days) for days in range(1, DAYS + 1)))
    return incidents.select(*cells, age.alias("age")).where(f"age between 0 and {PERIOD - 1}").groupBy("cell_x", "cell_y").agg(
        F.count("*").alias("total"), recent.alias("recent"))


def _score(n: Column, expected: Column, total: int) -> Column:
    def part(count: Column, usual: Column) -> Column:
        return F.when(count > 0, count * F.ln(count / usual)).otherwise(0.0)

    return F.round(F.when(n > expected, part(n, expected) + part(total - n, total - expected)), 6)


def scored_zones(cells: DataFrame, total: int, recent: list[int]) -> DataFrame:
    """The best window of each zone: cell_x, cell_y, reach, days, n, expected and
    score. Zones that no window raises above what is expected are left out."""
    steps = [(x, y) for x in range(-REACH, REACH + 1) for y in range(-REACH, REACH + 1)]
    step = F.explode(F.array(*(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.lit(max(abs(x), abs(y))).alias("ring")) for x, y in steps)))
    around = cells.select("*", step.alias("step")).select(
        (F.col("cell_x") + F.col("step.x")).alias("cell_x"), (F.col("cell_y") + F.col("step.y")).alias("cell_y"),
        F.explode(F.sequence("step.ring", F.lit(REACH))).alias("reach"), "total", "recent")
    occupied = around.join(cells.select("cell_x", "cell_y"), ["cell_x", "cell_y"], "left_semi")
    sums = F.array(*(F.sum(F.col("recent")[d]) for d in range(DAYS)))
    zones = occupied.groupBy("cell_x", "cell_y", "reach").agg(F.sum("total").alias("held"), sums.alias("recent"))
    windows = zones.select("*", F.posexplode("recent").alias("day", "n"))
    expected = F.col("held") * F.get(F.lit(recent), F.col("day")) / F.lit(float(total))
    scored = windows.withColumn("expected", expected).withColumn("score", _score(F.col("n"), F.col("expected"), total)).where("score > 0")
    best = F.min(F.struct((-F.col("score")).alias("order"), (F.col("day") + 1).alias("days"), "n", "expected"))
    return scored.groupBy("cell_x", "cell_y", "reach").agg(best.alias("best")).select(
        "cell_x", "cell_y", F.col("reach").cast("bigint").alias("reach"), F.col("best.days").cast("bigint").alias("days"), "best.n", "best.expected", (-F.col("best.order")).alias("score"))


def apart_from_better(zones: DataFrame) -> DataFrame:
    """The zones that are left when the best is taken again and again, and every
    zone that shares a cell with it dropped.

    All zones that are the best in each of their cells can be taken at once, so
    there are few rounds. Each works on what the one before left."""
    order = F.struct((-F.col("score")).alias("score"), "reach", "days", "cell_x", "cell_y")
    left, taken = zones.withColumn("rank", order).checkpoint(), zones.limit(0)
    while not left.isEmpty():
        across, up = (F.explode(F.sequence(F.col(c) - F.col("reach"), F.col(c) + F.col("reach"))) for c in ("cell_x", "cell_y"))
        covers = left.select("rank", "cell_y", "reach", across.alias("x")).select("rank", "x", up.alias("y")).checkpoint()
        first = covers.groupBy("x", "y").agg(F.min("rank").alias("first"))
        best = covers.join(first, ["x", "y"]).groupBy("rank").agg(F.every(F.col("rank") == F.col("first")).alias("best")).where("best").select("rank").checkpoint()
        met = covers.join(covers.join(best, "rank", "left_semi").select("x", "y"), ["x", "y"], "left_semi").select("rank").distinct()
        taken = taken.union(left.join(best, "rank", "left_semi").drop("rank")).checkpoint()
        left = left.join(met, "rank", "left_anti").checkpoint()
    return taken


def highest_scores(cells: np.ndarray, totals: np.ndarray, per_day: np.ndarray, seeds: list[int]) -> list[float]:
    """For each seed, the highest score of any zone and window once the dates are
    shuffled: each day's incidents are drawn anew from all that are left."""
    size, total = len(totals), int(totals.sum())
    steps = [(x, y) for x in range(-REACH, REACH + 1) for y in range(-REACH, REACH + 1)]
    place = {tuple(cell): k for k, cell in enumerate(cells.tolist())}
    near = {step: np.array([place.get((x + step[0], y + step[1]), size) for x, y in cells.tolist()]) for step in steps}

    def by_reach(counts: np.ndarray) -> Iterator[np.ndarray]:
        padded, held = np.concatenate([counts, np.zeros_like(counts[:1])]), np.zeros_like(counts)
        for reach in range(REACH + 1):
            for step, places in near.items():
                if max(map(abs, step)) == reach:
                    held = held + padded[places]
            yield held

    found, zones = [], list(by_reach(totals))
    for seed in seeds:
        rng, left, drawn = np.random.default_rng(seed), totals.copy(), np.zeros((size, DAYS), np.int64)
        for day, count in enumerate(per_day.tolist()):
            drawn[:, day] = rng.multivariate_hypergeometric(left, count, method="marginals")
            left -= drawn[:, day]
        highest = 0.0
        for held, n in zip(zones, by_reach(np.cumsum(drawn, axis=1)), strict=True):
            expected = held[:, None] * np.cumsum(per_day) / total
            above = n > expected
            n, expected = n[above], expected[above]
            rest = total - n
            scores = n * np.log(n / expected) + rest * np.log(np.where(rest > 0, rest, 1) / np.where(rest > 0, total - expected, 1))
            highest = max(highest, float(scores.max(initial=0.0)))
        found.append(round(highest, 6))
    return found


def _shuffled(cells: DataFrame, recent: list[int], shuffles: int) -> list[float]:
    """The highest score of each of `shuffles` shuffles, made in parallel tasks.
    Each task gets all cells: there are as many as the area has, however many
    incidents there are."""
    rows = cells.select("cell_x", "cell_y", "total").orderBy("cell_x", "cell_y").limit(MOST_CELLS + 1).toPandas().to_numpy(np.int64)
    if len(rows) > MOST_CELLS:
        raise ValueError(f"over {MOST_CELLS:,} cells hold incidents; the scan is meant for the area of one force")
    spark = cells.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((rows[:, :2], rows[:, 2], np.diff(np.array([0, *recent], np.int64))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"score": highest_scores(*shared.value, batch["id"].to_pylist())})

    return [row.score for row in spark.range(0, shuffles, numPartitions=min(shuffles, 64)).mapInArrow(run, "score double").collect()]


def find_clusters(incidents: DataFrame, end: datetime.date, shuffles: int = SHUFFLES) -> DataFrame:
    """One row per cluster of incidents (event_date, x, y), the highest score
    first: position, cell_x, cell_y, reach, days, n, expected, score, p_value.
    No two clusters share a cell."""
    cells = cell_counts(incidents, end).checkpoint()
    sums = cells.agg(F.sum("total"), *(F.sum(F.col("recent")[d]) for d in range(DAYS))).first()
    total, recent = sums[0] or 0, [n or 0 for n in sums[1:]]
    clusters = apart_from_better(scored_zones(cells, total or 1, recent))
    chance = F.lit(_shuffled(cells, recent, shuffles) if total else []).cast("array<double>")
    reached = F.size(F.filter(chance, lambda score: score >= F.col("score")))
    order = [F.desc("score"), F.col("reach"), F.col("days"), F.col("cell_x"), F.col("cell_y")]
    return positions(clusters, order).select(
        "position", "cell_x", "cell_y", "reach", "days", "n", "expected", "score", ((reached + 1) / F.lit(shuffles + 1.0)).alias("p_value"))


def emerging_clusters(spark: SparkSession, data_dir: str, end: datetime.date = datetime.date(2008, 12, 31)) -> DataFrame:
    """Clusters of the last 28 days up to `end`, measured against the 364 days before it."""
    return find_clusters(located_incidents(spark, data_dir), end)
