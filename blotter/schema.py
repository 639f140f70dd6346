"""Column layouts of the incident export, the lookups and derived tables."""

from pyspark.sql import types as T

# Incident fields in export order (CSV position 0 is incident_id).
INCIDENT_FIELDS = [
    "incident_id", "case_number", "intake_channel", "date_text", "block", "iucr",
    "primary_type", "description", "location", "arrest", "domestic", "beat",
    "district_id", "area_id", "community_area", "fbi_code", "x_coord", "y_coord",
    "year_text", "updated_on", "latitude", "longitude", "point_text",
]

# Columns of the incidents table: the export row number, then the fields.
INCIDENT_COLUMNS = ["row_no"] + INCIDENT_FIELDS

# A CSV record needs at least this many fields to reach year_text (position 18).
MIN_INCIDENT_FIELDS = 19

# Offence-code lookup and the names its columns take after a join.
CODE_COLUMNS = ["iucr", "primary_type", "description", "index_code"]
CODE_PREFIXED = ["code_iucr", "code_primary_type", "code_description", "code_index_code"]

# District lookup and the names its columns take after a join.
DISTRICT_COLUMNS = ["district_id", "district_name", "address", "phone"]
DISTRICT_PREFIXED = ["dist_district_id", "district_name", "address", "phone"]

ENRICHED_COLUMNS = INCIDENT_COLUMNS + CODE_PREFIXED + DISTRICT_PREFIXED
FILE_ENRICHED_COLUMNS = ["source_file", "line_no"] + INCIDENT_FIELDS + CODE_PREFIXED + DISTRICT_PREFIXED


def text_struct(names):
    """An all-text schema: every field a nullable STRING."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


FEED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("received_at", T.TimestampNTZType(), True),
    T.StructField("line", T.StringType(), True),
])

TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), True),
    T.StructField("line", T.StringType(), True),
])


# Schemas of the six Parquet tables, applied on read so no file footer is
# consulted to infer them.
INCIDENTS_SCHEMA = T.StructType(
    [T.StructField("row_no", T.LongType(), True), T.StructField("incident_id", T.LongType(), True)]
    + [T.StructField(n, T.StringType(), True) for n in INCIDENT_FIELDS[1:]]
)
TABLE_SCHEMAS = {
    "incidents": INCIDENTS_SCHEMA,
    "offence_codes": text_struct(CODE_COLUMNS),
    "districts": text_struct(DISTRICT_COLUMNS),
    "incident_feed": FEED_SCHEMA,
    "joined_lines": TEXT_LINES_SCHEMA,
    "count_lines": TEXT_LINES_SCHEMA,
}
