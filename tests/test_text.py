"""CSV fields inside lines, reject reasons, and text round trips."""

from __future__ import annotations

import csv
import io
import random

from pyspark.sql import functions as F

from blotter.functions import csv_field, csv_record, csv_split, masked_label
from blotter.schema import CODE_PREFIXED, DISTRICT_PREFIXED, INCIDENT_FIELDS, text_struct
from blotter.plans import splits
from blotter.sinks.text import joined_text_lines
from blotter.sources import (
    parse_count_lines, parse_incident_lines, parse_joined_lines, read_lookup_csv, split_incident_lines,
    write_lookup_csv,
)
from blotter.operators.enrich import enrich
from blotter.sources import Tables
from tests.conftest import as_bag

# Characters that stress CSV handling: separators, quotes, spaces, a carriage
# return, accents and a tab.
ALPHABET = list("abcXYZ019 ,\"'|\té\r") + ["ü", "  "]


def _csv_line(fields) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(["" if f is None else f for f in fields])
    return out.getvalue()


def _random_fields(rng: random.Random, n: int):
    fields = []
    for _ in range(n):
        k = rng.choice([0, 0, 1, 3, 8])
        fields.append("".join(rng.choice(ALPHABET) for _ in range(k)) or None)
    return fields


def test_csv_split_matches_python_csv_reader(spark):
    rng = random.Random(11)
    rows = [(i, _csv_line(_random_fields(rng, rng.choice([19, 23, 25])))) for i in range(300)]
    df = spark.createDataFrame(rows, "i INT, line STRING")
    got = df.select("i", csv_split("line").alias("f")).select(
        "i", F.size("f").alias("n"), *[csv_field("f", j).alias(f"c{j}") for j in range(25)]).collect()
    for r in got:
        line = rows[r["i"]][1]
        want = next(csv.reader([line]))
        assert r["n"] == len(want), line
        for j, value in enumerate(want):
            assert r[f"c{j}"] == (value or None), (line, j)


def test_csv_record_round_trips_through_split(spark):
    rng = random.Random(5)
    rows = [tuple(_random_fields(rng, 4)) for _ in range(200)]
    df = spark.createDataFrame(rows, text_struct(["a", "b", "c", "d"]))
    back = df.select("*", csv_split(csv_record(["a", "b", "c", "d"])).alias("f")).select(
        "a", "b", "c", "d", *[csv_field("f", j).alias(f"r{j}") for j in range(4)])
    for r in back.collect():
        assert (r["a"], r["b"], r["c"], r["d"]) == (r["r0"], r["r1"], r["r2"], r["r3"])


def _feed(spark, lines):
    rows = [("f1", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file STRING, line_no BIGINT, line STRING")


def _fields(values: dict) -> list:
    return [values.get(c) for c in INCIDENT_FIELDS]


GOOD = _csv_line(_fields({"incident_id": "10", "date_text": "01/02/2003 10:00:00 AM", "iucr": "0486",
                          "description": 'SAYS "HI", LOUD', "location": "STREET", "year_text": "2003"}))
HEADER = _csv_line(["ID", "Case Number", "Channel", "Date Reported"] + ["x"] * 14 + ["Year"] + ["y"] * 4)


def test_incident_line_reasons(spark):
    # Made-up dirty lines, one of each kind the feed holds.
    lines = [GOOD, HEADER, "9,a,b", "", GOOD + ',"open', GOOD + ",extra", GOOD + "\r",
             ",".join(["abc"] + ["v"] * 18)]
    parsed = parse_incident_lines(_feed(spark, lines), "line", ("line_no",)).orderBy("line_no").collect()
    assert [r["reason"] for r in parsed] == [None, None, "too_few_fields", "too_few_fields",
                                             "unbalanced_quotes", None, None, None]
    assert [r["is_header"] for r in parsed] == [False, True, False, False, False, False, False, False]
    assert parsed[0]["description"] == 'SAYS "HI", LOUD'
    assert parsed[0]["incident_id"] == 10
    assert parsed[5]["point_text"] is None
    assert parsed[6]["point_text"] == "\r"
    assert parsed[7]["incident_id"] is None and parsed[7]["updated_on"] is None


def test_split_incident_lines_drops_headers_and_sets_rejects_aside(spark):
    good, rejects = split_incident_lines(_feed(spark, [GOOD, HEADER, "9,a,b", GOOD]))
    assert good.count() == 2
    assert as_bag(rejects.select("line_no", "reason").collect()) == [(3, "too_few_fields")]


def test_joined_line_reasons(spark):
    district = _csv_line(["1", "North", "1 Main St, Chicago", None])
    code = _csv_line(["0486", "BATTERY", "DOMESTIC, SIMPLE", "I"])
    # Made-up enriched lines covering every reject reason and both empty sides.
    lines = [
        f"{district}\t{GOOD}\t{code}",
        f"\t{GOOD}\t",
        GOOD,
        f"{district}\t{GOOD}\t{code}\textra",
        f"{district}\t{GOOD},\"open\t{code}",
        f"{district}\t9,a,b\t{code}",
        f"{district}\t{HEADER}\t{code}",
        "",
    ]
    rows = spark.createDataFrame([("j", i, l) for i, l in enumerate(lines)], "source_file STRING, i INT, line STRING")
    parsed = parse_joined_lines(rows, ("i",)).orderBy("i").collect()
    assert [r["reason"] for r in parsed] == [None, None, "bad_segments", "bad_segments", "unbalanced_quotes",
                                             "too_few_fields", None, "bad_segments"]
    assert parsed[0]["address"] == "1 Main St, Chicago" and parsed[0]["code_description"] == "DOMESTIC, SIMPLE"
    assert parsed[1]["no_district"] and parsed[1]["no_code"] and parsed[1]["district_name"] is None
    assert parsed[6]["is_header"]


def test_count_line_parsing(spark):
    # Made-up saved count lines, good and bad.
    lines = ["a\t12", "\t5", "a\tn/a", "a\t", "a\t 12", "a\t99999999999999999999", "", "   ",
             "noTab", "a\t-3", "a\t+3", "b\t9223372036854775807", "k\tv\t3"]
    df = spark.createDataFrame([("c", l) for l in lines], "source_file STRING, line STRING")
    good, rejects = parse_count_lines(df)
    assert as_bag(good.select("key", "n").collect()) == as_bag(
        [("a", 12), (None, 5), ("a", -3), ("b", 9223372036854775807)])
    reasons = {r["line"]: r["reason"] for r in rejects.collect()}
    assert reasons == {"a\tn/a": "bad_count", "a\t": "bad_count", "a\t 12": "bad_count",
                       "a\t99999999999999999999": "bad_count", "noTab": "no_tab", "a\t+3": "bad_count",
                       "k\tv\t3": "bad_count"}


def test_masked_label(spark):
    df = spark.createDataFrame([('a,b"c',), ("plain",), (None,), ("x|y",), ('"q"',)], "v STRING")
    got = [r[0] for r in df.select(masked_label("v")).collect()]
    assert got == ['"a|b""c"', "plain", None, "x|y", '"""q"""']


def test_enriched_text_reads_back_to_the_same_fields(spark, golden_dir):
    t = Tables(spark, golden_dir)
    rows = enrich(t.incidents(), t.offence_codes(), t.districts())
    lines, refused = joined_text_lines(rows, keep=("row_no",))
    assert refused.count() == 0
    back = parse_joined_lines(lines.withColumn("source_file", F.lit("t")), ("row_no",))
    assert back.where("reason IS NOT NULL OR is_header").count() == 0
    cols = DISTRICT_PREFIXED + INCIDENT_FIELDS + CODE_PREFIXED
    assert as_bag(back.select("row_no", *cols).collect()) == as_bag(rows.select("row_no", *cols).collect())


def test_rows_with_tabs_or_line_breaks_are_refused(spark):
    schema = text_struct(INCIDENT_FIELDS[1:])
    base = {c: "v" for c in INCIDENT_FIELDS[1:]}
    rows = [dict(base), dict(base, description="tab\there"), dict(base, location="two\nlines")]
    df = spark.createDataFrame([tuple(r[c] for c in INCIDENT_FIELDS[1:]) for r in rows], schema)
    df = df.select(F.monotonically_increasing_id().alias("row_no"), F.lit(None).cast("bigint").alias("incident_id"),
                   *INCIDENT_FIELDS[1:], *[F.lit(None).cast("string").alias(c) for c in CODE_PREFIXED + DISTRICT_PREFIXED])
    lines, refused = joined_text_lines(df)
    assert lines.count() == 1 and refused.count() == 2


def test_lookup_csv_round_trip_keeps_spaces_and_quotes(spark, fresh_dir):
    rows = [("5000 ", "A, B", 'say "x"', "I"), ("", "empty key", None, "N"), ("0820", "two\nlines", "d", " ")]
    df = spark.createDataFrame(rows, text_struct(["iucr", "primary_type", "description", "index_code"]))
    write_lookup_csv(df, f"{fresh_dir}/codes")
    back = read_lookup_csv(spark, f"{fresh_dir}/codes", ["iucr", "primary_type", "description", "index_code"])
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    assert as_bag(back.collect()) == as_bag(want)


def test_carriage_returns_survive_text_files(spark, fresh_dir):
    from blotter.sinks.partitioned import read_binned, write_binned
    # Made-up lines, as files with Windows line ends leave them.
    lines = spark.createDataFrame([("a,b\r", 1), ("\r", 1), ("c\rd", 2)], "value STRING, month_bin INT")
    write_binned(lines, f"{fresh_dir}/bins", "month_bin", fmt="text")
    assert sorted(read_binned(spark, f"{fresh_dir}/bins", lines.schema, fmt="text").collect()) == sorted(lines.collect())


def test_trailing_carriage_return_stays_in_the_value(spark):
    # Made-up values ending in a carriage return, as lines from files with
    # Windows line ends carry it.
    df = spark.createDataFrame([('a,"(1, 2)"\r',), ('a,"x"',), ("a,x\r",)], "line STRING")
    got = [r[0] for r in df.select(csv_field(csv_split("line"), 1)).collect()]
    assert got == ['"(1, 2)"\r', "x", "x\r"]


def test_carriage_return_breaks_whole_value_patterns(spark):
    from blotter.functions import domestic_known_arrest, hour_bin, month_bin, parse_long
    df = spark.createDataFrame([("True", "true\r", "01/02/2003 10:00:00 AM\r", "12\r"),
                                ("True", "true", "01/02/2003 10:00:00 AM", "12")],
                               "arrest STRING, domestic STRING, date_text STRING, n STRING")
    got = [tuple(r) for r in df.select(domestic_known_arrest(), hour_bin(), month_bin(), parse_long("n")).collect()]
    assert got == [(False, None, 0, None), (True, "10am", 0, 12)]


def test_text_and_refusals_come_from_one_enrichment(spark, sf0001, fresh_dir, monkeypatch):
    t, data, out = Tables(spark, sf0001), f"{fresh_dir}/tables", f"{fresh_dir}/out"
    a, b, c, *_ = (row.row_no for row in t.incidents().orderBy("row_no").limit(6).collect())
    # The tab, the line break and the missing code are made up for this test.
    changed = t.incidents().orderBy("row_no").limit(6).withColumns({
        "description": F.when(F.col("row_no") == a, "tab\there").otherwise(F.col("description")),
        "block": F.when(F.col("row_no") == b, "two\nlines").otherwise(F.col("block")),
        "iucr": F.when(F.col("row_no") != c, F.col("iucr"))})
    for name, table in (("incidents", changed.union(changed)), ("offence_codes", t.offence_codes()), ("districts", t.districts())):
        table.write.parquet(f"{data}/{name}.parquet")

    sources = []

    def noted(*args, **kw):
        results = joined_text_lines(*args, **kw)
        sources.extend(file for result in results for file in result.inputFiles())
        return results

    want, refused = joined_text_lines(splits.enriched_incidents(spark, data))
    monkeypatch.setattr(splits, "joined_text_lines", noted)
    lines = splits.sink_joined_text(spark, data, out)
    assert sources and not any(data in file for file in sources)
    assert as_bag(lines.collect()) == as_bag(want.collect()) and want.count() >= 8
    assert as_bag(spark.read.text(f"{out}/text").collect()) == as_bag(want.select("line").collect())
    assert as_bag(spark.read.parquet(f"{out}/refused").collect()) == as_bag(refused.collect()) and refused.count() >= 4
