"""Access to the Parquet tables of one data folder.

Each accessor selects its columns explicitly, so Spark prunes the Parquet
scan to what a job uses and predicates on them are pushed into the reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from blotter.functions import not_header
from blotter.schema import CODE_COLUMNS, DISTRICT_COLUMNS, INCIDENT_COLUMNS, TABLE_SCHEMAS


@dataclass(frozen=True)
class Tables:
    """The tables of one data folder (`<folder>/<name>.parquet`)."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """The table with its known schema applied (no inference); other
        tables are read with the schema their files carry."""
        reader = self.spark.read
        if name in TABLE_SCHEMAS:
            reader = reader.schema(TABLE_SCHEMAS[name])
        return reader.parquet(self.path(name))

    def incidents_raw(self) -> DataFrame:
        """Every exported row, header rows included."""
        return self.read("incidents").select(*INCIDENT_COLUMNS)

    def incidents(self) -> DataFrame:
        """Exported incident rows without the repeated header rows."""
        return self.incidents_raw().where(not_header())

    def offence_codes(self) -> DataFrame:
        return self.read("offence_codes").select(*CODE_COLUMNS)

    def districts(self) -> DataFrame:
        return self.read("districts").select(*DISTRICT_COLUMNS)

    def incident_feed(self) -> DataFrame:
        return self.read("incident_feed").select("source_file", "line_no", "received_at", "line")

    def joined_lines(self) -> DataFrame:
        return self.read("joined_lines").select("source_file", "line")

    def count_lines(self) -> DataFrame:
        return self.read("count_lines").select("source_file", "line")
