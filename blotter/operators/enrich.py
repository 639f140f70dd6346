"""Enrichment: attach offence-code and district details to incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from blotter.functions import text_key
from blotter.operators.joins import fits_broadcast, join_on_text_key, prefixed
from blotter.schema import CODE_PREFIXED, DISTRICT_PREFIXED


def code_lookup(offence_codes: DataFrame) -> DataFrame:
    return prefixed(offence_codes, CODE_PREFIXED)


def district_lookup(districts: DataFrame) -> DataFrame:
    return prefixed(districts, DISTRICT_PREFIXED)


def attach_codes(incidents: DataFrame, offence_codes: DataFrame, how: str = "left") -> DataFrame:
    """Incidents paired with offence-code rows on iucr (columns code_*)."""
    return join_on_text_key(incidents, code_lookup(offence_codes), "iucr", "code_iucr", how)


def attach_districts(coded: DataFrame, districts: DataFrame) -> DataFrame:
    """Rows paired with district rows on district_id (dist_district_id, ...)."""
    return join_on_text_key(coded, district_lookup(districts), "district_id", "dist_district_id", "left")


def enrich(incidents: DataFrame, offence_codes: DataFrame, districts: DataFrame) -> DataFrame:
    """Every incident with its offence-code and district details.

    Both joins are left joins on exact-text keys, so incidents without a
    match stay (lookup columns NULL), unused lookup rows are dropped and a
    repeated lookup key multiplies the incident. With small lookups both
    joins broadcast and the incidents are never shuffled.
    """
    return attach_districts(attach_codes(incidents, offence_codes), districts)


def districts_right_join_coded(incidents: DataFrame, offence_codes: DataFrame, districts: DataFrame) -> DataFrame:
    """The two-step enrichment with districts as the outer side: districts right-joined
    to the coded incidents. As a bag this equals `enrich`.

    The district side is the preserved side's partner here, so a small
    district table is broadcast as the build side of the right join.
    """
    coded = attach_codes(incidents, offence_codes)
    lookup = district_lookup(districts)
    small = fits_broadcast(lookup)
    keyed = lookup.withColumn("__dk", text_key(F.col("dist_district_id")))
    keyed = F.broadcast(keyed) if small else keyed
    coded_keyed = coded.withColumn("__ck", text_key(F.col("district_id")))
    joined = keyed.join(coded_keyed, F.col("__dk") == F.col("__ck"), "right")
    return joined.select(*coded.columns, *DISTRICT_PREFIXED)
