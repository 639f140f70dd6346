"""Near-duplicates, quality, contamination and toxicity against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from blotter.llm import contamination, quality, simhash, toxicity
from blotter.shipping import ship_package
from blotter.operators.components import components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_texts() -> list[str | None]:
    """Made up: random words, with copies, near copies, repeats and junk."""
    pick = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    plain = [" ".join(pick.choices(words, k=pick.choice([2, 60, 200]))) for _ in range(60)]
    near = [text + f" end{k}" for k in range(40) for text in plain[:3]]
    return [None, "", " \n ", "one", "Two\twords", *plain, *plain[:10], *near, "a b c " * 80, "line one\n" * 40, "x### y$$$ " * 60, "LOUD WORDS HERE " * 30, "é ü \x1c z " * 50]


@pytest.fixture(scope="module")
def made(spark):
    ship_package(spark)
    rows = [(k if k != 9 else None, t) for k, t in enumerate(made_texts())]
    return spark.createDataFrame([*rows, rows[6], rows[6], (6, "another text under the same id")], "doc_id bigint, text string")


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum((2 * sum(h >> k & 1 for h in hashes) > len(hashes)) << k for k in range(64))


def groups(prints: list[int]) -> dict[int, int]:
    root = {p: p for p in prints}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for a in list(root):
        for b in list(root):
            if a < b and (a ^ b).bit_count() <= 3:
                root[find(a)] = find(b)
    return {p: find(p) for p in root}


def test_near_duplicates_are_those_of_brute_force(made):
    rows = [(row.doc_id, fingerprint(row.text)) for row in made.collect()]
    root = groups([p for _, p in rows])
    least = {r: min((d for d, p in rows if root[p] == r and d is not None), default=None) for r in root.values()}
    got = Counter((row.doc_id, row.fingerprint & (1 << 64) - 1, row.component_id) for row in simhash.near_duplicates(made).collect())
    assert got == Counter((d, p, least[root[p]]) for d, p in rows)


def test_large_groups_are_compared_in_parts(spark):
    rng = np.random.default_rng(1)
    centre, prints = 0x0123456789ABCDEF, set()
    for _ in range(300):
        value = centre
        for bit in rng.choice(64, rng.integers(0, 5), replace=False):
            value ^= 1 << int(bit)
        prints.add(value)
    frame = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fingerprint bigint")
    for most in (8, 4_096):
        links = simhash.close_links(frame, most=most)
        got = {row.node & (1 << 64) - 1: row.least for row in components(links).collect()}
        root = groups(list(prints))
        size = Counter(root.values())
        assert got.keys() | {min((p for p in prints if root[p] == r), key=lambda p: p - (1 << 64) * (p >> 63)) for r in root.values()} >= {p for p in prints if size[root[p]] > 1}
        assert len({got.get(p, int(np.uint64(p).astype(np.int64))) for p in prints}) == len(size)


def test_distance_counters():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 2**64, 200, dtype=np.uint64)
    prints[100:] = prints[:100] ^ (np.uint64(1) << rng.integers(0, 64, 100).astype(np.uint64)) ^ np.uint64(0b11)
    by_bit, all_ = simhash.planes(prints), (1 << 200) - 1
    for value in prints[:50].tolist():
        near = simhash.close_to(value, by_bit, all_)
        assert [near >> k & 1 for k in range(200)] == [(value ^ p).bit_count() <= 3 for p in prints.tolist()]


def test_one_document_of_each_group_stays(made):
    found = simhash.near_duplicates(made).collect()
    kept = simhash.one_of_each(made.withColumn("kept_id", F.lit("a name in use"))).collect()
    assert len(kept) == len(set(groups([fingerprint(row.text) for row in made.collect()]).values()))
    assert {row.doc_id for row in kept} == {row.component_id for row in found}
    assert kept[0].kept_id == "a name in use"


def counted(text: str | None) -> tuple:
    text = text or ""
    words = WORDS.findall(text)
    runs, inside = Counter(zip(words, words[1:], words[2:])), set()
    for k in range(len(words) - 2):
        if runs[tuple(words[k:k + 3])] > 1:
            inside |= {k, k + 1, k + 2}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed


def test_quality_counts(made):
    names = "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    report = quality.quality_report(made)
    assert Counter(tuple(row) for row in report.select(*names).collect()) == Counter((row.doc_id, *counted(row.text)) for row in made.collect())
    assert report.where("kept and base_failed").count() == 0


def test_order_of_rules_changes_no_verdict(made):
    names = list(quality.RULES)
    verdicts = made.select(*(quality.rejected_by(F.col("text"), order).isNull().alias(f"v{k}") for k, order in enumerate([names, names[::-1]])))
    assert verdicts.where("v0 <> v1").count() == 0
    assert sorted(quality.cascade_order(made)) == sorted(names)
    junk = [row.text for row in made.collect() if row.text and row.text.startswith(("x###", "LOUD", "line one"))]
    assert not {row.text for row in quality.keep_good(made).collect()} & set(junk)


def test_order_of_rules_changes_no_report(made, monkeypatch):
    names, reports = list(quality.RULES), []
    for order in (names, names[::-1]):
        monkeypatch.setattr(quality, "cascade_order", lambda *_, order=order, **__: order)
        reports.append(Counter(quality.quality_report(made).collect()))
    good = Counter(row.doc_id for row in quality.keep_good(made).collect())
    assert reports[0] == reports[1] and Counter(row.doc_id for row in reports[0].elements() if row.kept) == good


def test_good_order_saves_rules(spark):
    # Made up: one rule rejects nearly all texts, and the other can't bear to see these.
    texts = spark.createDataFrame([("x" if k % 50 else "fine",) for k in range(1_000)], "text string")
    slow = lambda text: F.length(F.sha2(F.repeat(text, 20_000), 512)) == 0
    rules = {"a_slow": slow, "strict": lambda text: text == "x"}
    order = quality.cascade_order(texts, rules=rules)
    assert order == ["strict", "a_slow"]
    seen = {"strict": rules["strict"], "a_slow": lambda text: F.when(text == "x", F.raise_error(F.lit("looked at"))).otherwise(False)}
    judged = texts.select(quality.rejected_by(F.col("text"), order, seen).alias("by"))
    assert judged.where("by = 'strict'").count() == 980
    with pytest.raises(Exception, match="looked at"):
        texts.select(quality.rejected_by(F.col("text"), order[::-1], seen).alias("by")).where("by = 'strict'").count()


def test_rules_are_tried_on_texts_of_several_files(spark, fresh_dir):
    spark.range(40_000).selectExpr("concat('text ', id % 4) as text", "id % 4 as part").repartition(4, "part").write.partitionBy("part").parquet(f"{fresh_dir}/rows")
    rows = spark.read.parquet(f"{fresh_dir}/rows")
    assert {row.text: row["count"] for row in quality.few_texts(rows).groupBy("text").count().collect()} == {f"text {k}": 125 for k in range(4)}
    assert quality.few_texts(rows.groupBy("text").count()).count() == 4


def test_passages_are_those_of_brute_force(spark, monkeypatch):
    # Made up: items that share words, short items, and texts that hold parts of them.
    ship_package(spark)
    pick, words = random.Random(4), [f"w{k}" for k in range(12)]
    items = [(k, " ".join(pick.choices(words, k=n))) for k, n in enumerate([40, 30, 13, 12, 7, 3, 1, 0])] + [(8, None), (0, "Zebra, zebra")]
    texts = [None, "", *(pick.choice([" ", ", ", "\n"]).join(pick.choices(words, k=50)) for _ in range(60))]
    texts += [f"é x {items[k][1].upper()[a:]} y" for k in (0, 1, 2) for a in (0, 2, 40)]
    windows = defaultdict(set)
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for item, text in items:
        own = split(text)
        size = min(13, len(own))
        for k in range(len(own) - size + 1 if size else 0):
            windows[tuple(own[k:k + size])].add(item)
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id bigint, text string")
    found = contamination.find_passages(frame, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    for row in found:
        own, hit, names = split(row.text), set(), set()
        for run, of in windows.items():
            for k in range(len(own) - len(run) + 1):
                if tuple(own[k:k + len(run)]) == run:
                    hit |= set(range(k, k + len(run)))
                    names |= of
        assert (row.passages.n_words, row.passages.n_hit, row.passages["items"]) == (len(own), len(hit), sorted(names))
        assert sum(len(split(row.text[s.begin:s.end])) for s in row.passages.spans) == len(hit)
    monkeypatch.setattr(contamination, "MOST_BYTES", 100)
    assert len(list(contamination.parts_of(spark.createDataFrame(items, "item_id bigint, text string")))) > 2
    assert sorted(contamination.find_passages(frame, spark.createDataFrame(items, "item_id bigint, text string")).collect()) == sorted(found)


def test_toxic_words_are_found_under_disguise(spark):
    # Made up for the test, with an invented insult.
    ship_package(spark)
    pick, words = random.Random(6), [f"{a}{b}{c}" for a in "bdfg" for b in "aeou" for c in ("nt", "rk", "mp")]
    rows = [(k, " ".join(pick.choices(words, k=60) + ["grindle"] * (3 if k % 5 == 0 else 0)), int(k % 5 == 0)) for k in range(400)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    lexicon = toxicity.learn_lexicon(frame.drop("toxic"), frame.drop("text"))
    assert any("grind" in entry for entry in (e.replace("i", "i") for e in lexicon.entries))
    cases = {"dork you gr1nd1e": True, "a GRINDLE there": True, "grіndle of them": True, "gr​indle": True, "bant dark fomp": False, "": False}
    tests = spark.createDataFrame([(k, t) for k, t in enumerate([*cases, None])], "k int, text string")
    got = {row.text: row.score for row in tests.select("text", toxicity.toxicity(lexicon, F.col("text")).alias("score")).collect()}
    assert {t: got[t] > max(got[""], 0.05) for t in cases} == cases
    assert got[None] == got[""]
    excused = toxicity.Matcher(toxicity.Lexicon({" grind": 4.0}, frozenset({" grind coffee "})))
    assert excused.score("grind coffee") < excused.score("grind them")


def test_no_rows_and_no_labels(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, toxic int")
    ship_package(spark)
    assert simhash.one_of_each(none).count() == quality.keep_good(none).count() == 0
    assert toxicity.learn_lexicon(none, none).entries == {}
    assert contamination.find_passages(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
