"""Sources: the Parquet tables and the text layouts the jobs exchange."""

from blotter.sources.tables import Tables
from blotter.sources.feed import parse_incident_lines, split_incident_lines, REASON_UNBALANCED, REASON_TOO_FEW
from blotter.sources.joined_text import parse_joined_lines, split_joined_lines, REASON_BAD_SEGMENTS
from blotter.sources.counts import parse_count_lines
from blotter.sources.lookup_csv import read_lookup_csv, write_lookup_csv

__all__ = [
    "Tables", "parse_incident_lines", "split_incident_lines", "parse_joined_lines",
    "split_joined_lines", "parse_count_lines", "read_lookup_csv", "write_lookup_csv",
    "REASON_UNBALANCED", "REASON_TOO_FEW", "REASON_BAD_SEGMENTS",
]
