"""Similar documents against all pairs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from blotter.llm import jaccard
from blotter.shipping import ship_package
from blotter.llm.spread import among, spread_join


def sets_of(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))) if words else frozenset()


def made_texts() -> list[str | None]:
    """Made up: random words, copies, and chains in which each text changes a little of the one before."""
    pick = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    texts = [None, None, "", " \n", "one", "ONE", "one two", "a b c", "a  b\tc"]
    for length in (9, 14, 40, 130, 700):
        chain = pick.choices(words, k=length)
        for _ in range(25):
            texts.append(" ".join(chain))
            chain[pick.randrange(length)] = pick.choice(words)
            if length > 100:
                chain[pick.randrange(length)] = pick.choice(words)
    return [*texts, *texts[-3:], " ".join(pick.choices(words, k=150_000))]


def test_similar_sets_always_meet():
    rng = np.random.default_rng(3)
    for percent in (80, 90, 95):
        for _ in range(700):
            union = int(rng.integers(5, 1_500))
            differ = union * (100 - percent) // 100
            hashes = np.unique(rng.integers(0, 2**63, union, dtype=np.uint64))
            own = int(rng.integers(0, differ + 1))
            a, b = np.concatenate([hashes[:own], hashes[differ:]]), hashes[own:]
            if differ:
                assert set(jaccard.meeting_keys(a, percent).tolist()) & set(jaccard.meeting_keys(b, percent).tolist())


def test_components_are_those_of_all_pairs(spark):
    ship_package(spark)
    texts = made_texts()
    sets, root = [sets_of(t) for t in texts], list(range(len(texts)))

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 90 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    frame = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id bigint, text string, keys int")
    want = [(k, len(sets[k]), find(k)) for k in range(len(texts))]
    for most in (2_000_000, 900):  # one task for each group, and large groups in parts
        assert sorted(map(tuple, jaccard.similar_documents(frame, most=most).collect())) == want


def test_rows_with_null_and_equal_ids(spark):
    ship_package(spark)
    rows = [(None, "a b c d"), (7, "A B C D"), (7, "a b c d"), (7, "other words"), (None, "alone"), (None, None), (3, None), (7, "other words")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(map(tuple, jaccard.similar_documents(frame).collect()), key=str)
    assert got == sorted([(None, 2, 7), (7, 2, 7), (7, 2, 7), (7, 1, 7), (None, 1, None), (None, 0, None), (3, 0, 3), (7, 1, 7)], key=str)
    assert jaccard.similar_documents(frame.limit(0)).collect() == []


def test_spread_join_equals_a_plain_join(spark):
    many = spark.range(5_000).select("id", F.when(F.col("id") % 3 > 0, F.lit(1)).when(F.col("id") % 7 > 0, F.col("id") % 50).alias("key"), F.lit(0).alias("part"))
    few = spark.range(40).select(F.col("id").alias("key"), (F.col("id") * 2).alias("value"))
    for how in ("inner", "left"):
        got = spread_join(many, few, ["key"], how, most=100)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, many.join(few, ["key"], how).collect()), key=str)


def test_rows_are_found_by_their_bits_without_a_shuffle(spark):
    wanted = {0, 1, 7, 8, 32_767, 32_768, 32_769, 65_536, (3 << 33) + 5}
    rows = spark.createDataFrame([(n + k,) for n in sorted(wanted) for k in range(3)], "row bigint")
    found = among(rows, rows.row, spark.createDataFrame([(n,) for n in wanted], "node bigint"))
    assert sorted(r.row for r in found.collect()) == sorted(n + k for n in wanted for k in range(3) if n + k in wanted)
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
