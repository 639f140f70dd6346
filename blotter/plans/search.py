"""Ranked search over incident descriptions, many phrases at once (BM25).

Many incidents have one description, which has one score for a phrase. So texts
are scored, not incidents, and only the first incidents of the best texts are
looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from blotter.operators.joins import fits_broadcast
from blotter.operators.versions import latest_by
from blotter.plans.quality import LATEST_INCIDENT_VERSIONS_SQL, version_order
from blotter.sources import Tables

#: How fast repeated terms stop counting, and how much long texts count less.
REPEATS, LENGTHS = 1.2, 0.75


def terms(text: Column) -> Column:
    """The runs of letters and digits of a text, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def search(documents: DataFrame, phrases: DataFrame, best: int = 10) -> DataFrame:
    """(phrase, position, incident_id, score): the `best` documents (incident_id,
    description) for each distinct `phrase`, by descending score, then id.

    Rare terms count more than frequent ones. Documents without any term are not
    searched, and those that share no term with a phrase are no match."""
    texts = documents.groupBy("description").agg(F.count("*").alias("times"), F.min("incident_id").alias("first"))
    texts = texts.select("description", "times", "first", terms(F.col("description")).alias("terms")).withColumn("length", F.size("terms")).where("length > 0").checkpoint()
    n, length = texts.agg(F.sum("times"), F.sum(F.col("times") * F.col("length"))).first()
    wanted = phrases.select("phrase").distinct().select("phrase", F.explode(F.array_distinct(terms(F.col("phrase")))).alias("term")).checkpoint()
    wanted = F.broadcast(wanted) if fits_broadcast(wanted) else wanted

    postings = texts.select("first", "times", "length", F.explode("terms").alias("term")).join(wanted.select("term").distinct(), "term", "left_semi")
    postings = postings.groupBy("first", "times", "length", "term").agg(F.count("*").alias("tf")).checkpoint()
    held = postings.groupBy("term").agg(F.sum("times").alias("df"))
    rarity = F.ln(1 + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weights = wanted.join(held.select("term", rarity.alias("rarity")), "term")
    weights = F.broadcast(weights) if fits_broadcast(wanted) else weights
    usual = F.lit((length or 1) / (n or 1))
    part = F.col("rarity") * (REPEATS + 1) * F.col("tf") / (F.col("tf") + REPEATS * (1 - LENGTHS) + REPEATS * LENGTHS * F.col("length") / usual)
    scored = postings.join(weights, "term").groupBy("phrase", "first").agg(F.round(F.sum(part), 6).alias("score"))

    def leading(rows: DataFrame, group: str, *order: Column) -> DataFrame:
        return rows.withColumn("position", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("position") <= best)

    # A text's first document stands before its others, so no more texts than documents are needed.
    chosen = leading(scored, "phrase", F.desc("score"), F.col("first")).drop("position").checkpoint()
    met = documents.join(texts.join(chosen.select("first").distinct(), "first").select("description", "first"), "description")
    documents = leading(met.select("first", "incident_id"), "first", F.col("incident_id")).drop("position")
    ranked = leading(chosen.join(documents, "first"), "phrase", F.desc("score"), F.col("incident_id"))
    return ranked.select("phrase", (F.col("position") - 1).cast("bigint").alias("position"), "incident_id", "score")


def search_incident_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten current incidents that match each offence description best."""
    t = Tables(spark, data_dir)
    current = latest_by(t.incidents(), "incident_id", version_order(), ["incident_id", "description"])
    return search(current, t.offence_codes().select(F.col("description").alias("phrase")))


# Reference SQL (DuckDB dialect) over tables registered under their names.
_TERMS = "list_transform(regexp_extract_all({c}, '[\\p{{L}}\\p{{Nd}}]+'), lambda t: lower(t))"
SEARCH_INCIDENT_DESCRIPTIONS_SQL = f"""
WITH docs AS (SELECT incident_id, {_TERMS.format(c="description")} AS terms FROM ({LATEST_INCIDENT_VERSIONS_SQL})),
kept AS (SELECT *, len(terms) AS length FROM docs WHERE len(terms) > 0),
totals AS (SELECT count(*) AS n, avg(length) AS usual FROM kept),
postings AS (SELECT incident_id, length, term, count(*) AS tf FROM (SELECT incident_id, length, unnest(terms) AS term FROM kept) GROUP BY ALL),
held AS (SELECT term, count(*) AS df FROM postings GROUP BY 1),
wanted AS (SELECT DISTINCT phrase, unnest({_TERMS.format(c="phrase")}) AS term FROM (SELECT DISTINCT description AS phrase FROM offence_codes)),
scored AS (SELECT phrase, incident_id, round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 0.3 + 0.9 * length / usual)), 6) AS score
  FROM wanted JOIN postings USING (term) JOIN held USING (term), totals GROUP BY ALL)
SELECT phrase, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, incident_id) - 1 AS position, incident_id, score FROM scored QUALIFY position < 10"""
