"""The eight-incident golden fixture, written as Parquet tables.

Every row is made up for the tests. Rows 1 and 2 cover midnight and noon;
3 quoted commas and doubled quotes; 4 a leap day; 5 an unknown code and a
late year; 6 keys equal only as numbers, an unpadded date, a lower-case
flag and an early year; 7 a duplicated lookup key and empty fields; 8 an
unknown district and an empty flag. A header row repeats the titles.
"""

from __future__ import annotations

from blotter.schema import CODE_COLUMNS, DISTRICT_COLUMNS, INCIDENT_COLUMNS, INCIDENT_FIELDS, text_struct
from pyspark.sql import types as T

# (id, date_text, iucr, description, location, arrest, domestic, district_id, area_id, year_text, updated_on)
GOLDEN = [
    (1, "01/15/2001 12:05:00 AM", "0110", None, "STREET", "True", "True", "1", "10", "2001", "x"),
    (2, "01/31/2002 12:30:00 PM", "0110", None, "STREET", "False", "True", "1", "10", "2002", "x"),
    (3, "02/28/2003 01:00:00 PM", "0486", 'A "B", C', "SCHOOL, PUBLIC", "TRUE", "TRUE", "2", "10", "2003", "(1, 2)"),
    (4, "02/29/2004 11:59:00 PM", "0486", None, "RESIDENCE", "FALSE", "true", "2", "20", "2004", "x"),
    (5, "12/01/2005 09:00:00 AM", "9999", None, "RESIDENCE", "True", "False", "1", "20", "2005", "x"),
    (6, "7/4/2000 09:15:00 AM", "486", None, "STREET", "true", "True", "2.0", "30", "2000", "x"),
    (7, "12/31/2001 06:00:00 PM", "0820", None, None, "False", "True", None, None, "2001", "x"),
    (8, "07/04/2004 09:45:00 AM", "0110", None, "ALLEY", None, "False", "99", "40", "2004", "x"),
]

CODES = [
    ("0110", "ALPHA", "ALPHA", "I"),
    ("0486", "BETA, MINOR", "BETA, MINOR", "I"),
    ("0820", "GAMMA", "GAMMA", "N"),
    ("0820", "GAMMA BIS", "GAMMA BIS", "N"),
    ("5000", "UNUSED", "UNUSED", "N"),
]

DISTRICTS = [("1", "North", None, None), ("2", "South", None, None), ("3", "Unused", None, None)]

INCIDENT_SCHEMA = T.StructType(
    [T.StructField("row_no", T.LongType()), T.StructField("incident_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in INCIDENT_FIELDS[1:]]
)


def incident_row(row_no, values: dict):
    return tuple([row_no] + [values.get(c) for c in INCIDENT_FIELDS])


def golden_incidents() -> list[tuple]:
    rows = []
    for g in GOLDEN:
        rid, date, iucr, desc, loc, arrest, dom, dist, area, year, upd = g
        rows.append(incident_row(rid, {
            "incident_id": rid, "date_text": date, "iucr": iucr, "description": desc, "location": loc,
            "arrest": arrest, "domestic": dom, "district_id": dist, "area_id": area, "year_text": year,
            "updated_on": upd, "case_number": f"C{rid}",
        }))
    header = {c: c.replace("_", " ").title() for c in INCIDENT_FIELDS}
    header.update({"incident_id": None, "date_text": "Date Reported", "year_text": "Year"})
    rows.append(incident_row(100, header))
    return rows


def write_tables(spark, folder: str, incidents=None, codes=None, districts=None, feed=None,
                 joined=None, counts=None) -> str:
    """Write the given rows (golden ones by default) as `<name>.parquet`."""
    spark.createDataFrame(incidents if incidents is not None else golden_incidents(), INCIDENT_SCHEMA) \
        .write.parquet(f"{folder}/incidents.parquet")
    spark.createDataFrame(codes if codes is not None else CODES, text_struct(CODE_COLUMNS)) \
        .write.parquet(f"{folder}/offence_codes.parquet")
    spark.createDataFrame(districts if districts is not None else DISTRICTS, text_struct(DISTRICT_COLUMNS)) \
        .write.parquet(f"{folder}/districts.parquet")
    if feed is not None:
        schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
                               T.StructField("received_at", T.TimestampNTZType()),
                               T.StructField("line", T.StringType())])
        spark.createDataFrame(feed, schema).write.parquet(f"{folder}/incident_feed.parquet")
    for name, rows in (("joined_lines", joined), ("count_lines", counts)):
        if rows is not None:
            spark.createDataFrame(rows, text_struct(["source_file", "line"])).write.parquet(f"{folder}/{name}.parquet")
    return folder


assert len(INCIDENT_COLUMNS) == len(INCIDENT_SCHEMA.fields)
