"""Districts for incidents that lack one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.operators.nearest import nearest_rows
from blotter.operators.versions import latest_by
from blotter.plans.quality import LATEST_INCIDENT_VERSIONS_SQL, version_order
from blotter.sources import Tables


def missing_districts(incidents: DataFrame, districts: DataFrame) -> DataFrame:
    """(incident_id, district_id, nearest_id, distance) of each incident without a
    district: that of the nearest incident whose district the lookup knows."""
    axes = (("x", "x_coord"), ("y", "y_coord"))
    numbers = {axis: F.when(F.col(c).rlike(r"^[0-9]{1,9}\z"), F.nullif(F.col(c).try_cast("bigint"), F.lit(0).cast("bigint"))) for axis, c in axes}
    placed = incidents.select("incident_id", "district_id", *(value.alias(axis) for axis, value in numbers.items())).checkpoint()
    lacking = placed.where("coalesce(district_id, '') = ''").select("incident_id", *(F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), F.col(axis)).alias(axis) for axis in "xy"))
    known = placed.where("district_id <> '' and x is not null and y is not null").join(districts.select("district_id").distinct(), "district_id", "left_semi")
    found = nearest_rows(lacking, known, ["incident_id", "district_id"], "incident_id")
    return found.select("incident_id", F.col("near_district_id").alias("district_id"), F.col("near_incident_id").alias("nearest_id"), "distance")


def infer_missing_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A district for every current incident record that has none."""
    t = Tables(spark, data_dir)
    current = latest_by(t.incidents(), "incident_id", version_order(), ["incident_id", "district_id", "x_coord", "y_coord"])
    return missing_districts(current, t.districts())


# Reference SQL (DuckDB dialect) over tables registered under their names.
INFER_MISSING_DISTRICTS_SQL = f"""
WITH placed AS (SELECT incident_id, district_id, CASE WHEN ok THEN CAST(x_coord AS BIGINT) END AS x, CASE WHEN ok THEN CAST(y_coord AS BIGINT) END AS y
  FROM (SELECT *, coalesce(regexp_full_match(x_coord, '[0-9]{{1,9}}') AND regexp_full_match(y_coord, '[0-9]{{1,9}}')
    AND try_cast(x_coord AS BIGINT) > 0 AND try_cast(y_coord AS BIGINT) > 0, false) AS ok FROM ({LATEST_INCIDENT_VERSIONS_SQL}))),
known AS (SELECT * FROM placed WHERE x IS NOT NULL AND district_id <> '' AND district_id IN (SELECT district_id FROM districts)),
met AS (SELECT a.incident_id, b.district_id, b.incident_id AS nearest_id, (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS apart
  FROM placed a LEFT JOIN known b ON a.x IS NOT NULL WHERE coalesce(a.district_id, '') = '')
SELECT incident_id, district_id, nearest_id, sqrt(apart) FROM met QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY apart, nearest_id) = 1"""
