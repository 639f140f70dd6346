"""Incidents that were probably reported twice, under different ids.

Two reports of one event agree in most fields, others only by chance. How often
chance makes a field agree follows from how its values are spread; how often two
reports of one event do is learned from the pairs themselves, which are told
apart and measured in turns until both settle. A field then counts by how much
likelier its agreement is between two reports of one event. What kind of event
it was and where go together, so their agreement by chance is counted jointly.

Only pairs that could reach a verdict are compared: dates at most a day apart,
and the same place, the same block, or the same kind of event on one beat.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.functions import event_date

#: Fields that say something of their own. Others follow from one of them, as the
#: district does from the beat, and would count the same agreement twice.
FIELDS = {
    "block": "block", "iucr": "iucr", "description": "description", "location": "location", "beat": "beat",
    "domestic": "lower(domestic)", "place": "concat(nullif(x_coord, ''), ',', nullif(y_coord, ''))", "day": "cast(day AS string)",
}
#: Fields of which one set must agree for a pair to be compared.
KIND = ("iucr", "description", "location", "beat")
MEETING = (("place",), ("block",), KIND)
ROUNDS = 50


def _prepared(incidents: DataFrame) -> DataFrame:
    dated = incidents.withColumn("day", F.unix_date(event_date()))
    return dated.select("incident_id", "day", F.struct(*(F.expr(f"nullif({value}, '')").alias(name) for name, value in FIELDS.items())).alias("fields"))


def candidate_pairs(prepared: DataFrame) -> DataFrame:
    """(a, b, agrees): pairs of reports, and for each field 1 if it agrees, 0 if
    not, null where either lacks it."""
    keys = [F.when(F.forall(F.array(*(F.col(f"fields.{f}") for f in fields)), lambda v: v.isNotNull()), F.xxhash64(F.lit(k), *(F.col(f"fields.{f}") for f in fields)))
            for k, fields in enumerate(MEETING)]
    # A report meets those of its day and the next; one without a date those without.
    days = F.when(F.col("day").isNull(), F.array(F.lit(None).cast("int"))).otherwise(F.array("day", F.col("day") + 1))
    keyed = prepared.select("incident_id", "day", F.explode(F.array_compact(F.array(*keys))).alias("key")).select("*", F.explode(days).alias("near"))
    # Reports meet by their ids alone; only pairs that have met are given their fields.
    keyed = keyed.select(F.xxhash64("key", "near").alias("key"), "incident_id")
    a, b = (keyed.select("key", F.col("incident_id").alias(side)) for side in "ab")
    met = a.join(b, "key").where("a > b").select("a", "b").distinct()
    for side in "ab":
        met = met.join(prepared.select(F.col("incident_id").alias(side), F.col("fields").alias(f"{side}_fields")), side)
    agrees = F.array(*((F.col(f"a_fields.{name}") == F.col(f"b_fields.{name}")).cast("int") for name in FIELDS))
    return met.select("a", "b", agrees.alias("agrees"))


def _together(prepared: DataFrame) -> tuple[dict[frozenset, float], float]:
    """How often sets of fields agree, all of a set at once, between two reports a
    day apart at most, and how many such pairs there are. The sets are single
    fields, and all those of KIND."""
    fields, found = prepared.select("day", "fields.*"), {frozenset(): 1.0}
    for cube in (KIND, *((name,) for name in FIELDS if name not in (*KIND, "day"))):
        known = [(F.grouping(name) == 1) | F.col(name).isNotNull() for name in cube]
        left_out = F.array_compact(F.array(*(F.when(F.grouping(name) == 1, F.lit(name)) for name in cube)))
        spread = fields.select(*cube).cube(*cube).agg(F.count("*").cast("double").alias("n"), left_out.alias("left_out"), reduce(and_, known).alias("known"))
        for row in spread.where("known").groupBy("left_out").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares")).collect():
            found[frozenset(cube) - frozenset(row.left_out)] = row.squares / row.n**2
    days = prepared.groupBy(F.col("day").alias("on")).agg(F.count("*").cast("double").alias("n"))
    after = days.select((F.col("on") - 1).alias("on"), F.col("n").alias("next"))
    same, near = days.join(after, "on", "left").agg(F.sum(F.col("n") * (F.col("n") - 1) / 2), F.sum(F.col("n") * F.col("next"))).first()
    pairs = (same or 0.0) + (near or 0.0)
    found[frozenset(["day"])] = (same or 0.0) / pairs if pairs else 0.5
    return found, pairs


def by_chance(pattern: tuple, together: dict[frozenset, float]) -> float:
    """How likely two different events agree in just this pattern."""
    fields, chance = dict(zip(FIELDS, pattern, strict=True)), 1.0
    for name in FIELDS:
        if name not in KIND and fields[name] is not None:
            once = together.get(frozenset([name]), 0.5)
            chance *= once if fields[name] else 1 - once
    agree, differ = (frozenset(name for name in KIND if fields[name] == value) for value in (1, 0))
    joint = sum((-1) ** k * together.get(agree | frozenset(some), 0.0) for k in range(len(differ) + 1) for some in combinations(differ, k))
    return max(chance * joint, 1e-300)


def learn(patterns: dict[tuple, int], chance: dict[tuple, float], pairs: float) -> dict[tuple, float]:
    """For each pattern of agreement the probability that such a pair is one event.

    `patterns` counts the compared pairs, `chance` is how likely two different
    events give each; all `pairs` that could be compared tell how rare repeated
    reports are."""
    agree = [0.9] * len(next(iter(patterns), ()))
    share = min(0.5, max(sum(patterns.values()), 1) / 2 / max(pairs, 1.0))

    def probability(pattern: tuple) -> float:
        event = sum(math.log(m if agrees else 1 - m) for agrees, m in zip(pattern, agree, strict=True) if agrees is not None)
        odds = math.log(share / (1 - share)) + event - math.log(chance[pattern])
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))

    for _ in range(ROUNDS):
        found = {pattern: n * probability(pattern) for pattern, n in patterns.items()}
        share = min(0.5, max(sum(found.values()), 1e-3) / max(pairs, 1.0))
        for k in range(len(agree)):
            seen = sum(n for pattern, n in found.items() if pattern[k] is not None)
            agree[k] = (sum(n for pattern, n in found.items() if pattern[k]) + 0.5) / (seen + 1)
    return {pattern: probability(pattern) for pattern in patterns}


def probable_duplicates(incidents: DataFrame) -> DataFrame:
    """One row for each pair of `incidents` (one row per id) that is likelier one
    event than two: incident_id (the larger id), duplicate_id and probability."""
    prepared = _prepared(incidents).checkpoint()
    pairs = candidate_pairs(prepared).checkpoint()
    # Each field agrees, differs or is missing, so there are few patterns, however many pairs.
    patterns = {tuple(row.agrees): row["count"] for row in pairs.groupBy("agrees").count().collect()}
    together, possible = _together(prepared)
    learned = learn(patterns, {pattern: by_chance(pattern, together) for pattern in patterns}, possible)
    judged = [(list(pattern), p) for pattern, p in learned.items() if p >= 0.5]
    verdicts = incidents.sparkSession.createDataFrame(judged, "agrees array<int>, probability double")
    # Text, as arrays that hold a null never equal each other in a join.
    by_text = [df.withColumn("pattern", F.to_json("agrees")).drop("agrees") for df in (pairs, verdicts)]
    return by_text[0].join(F.broadcast(by_text[1]), "pattern").select(F.col("a").alias("incident_id"), F.col("b").alias("duplicate_id"), "probability")
