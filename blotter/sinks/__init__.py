"""Sinks: enriched text, count lines and folder-per-bin datasets."""

from blotter.sinks.text import count_lines_text, joined_text_lines, write_text_lines
from blotter.sinks.partitioned import write_binned, read_binned, write_year_partitions

__all__ = ["count_lines_text", "joined_text_lines", "write_text_lines", "write_binned", "read_binned",
           "write_year_partitions"]
