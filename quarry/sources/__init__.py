"""Readers and writers: Parquet tables, CSV files and folders, text lines, literal records."""

from quarry.sources.csv import (
    parse_csv_lines,
    read_clean_csv,
    read_csv,
    read_raw_csv,
    write_csv,
)
from quarry.sources.records import from_ranges, from_records
from quarry.sources.schemas import (
    POINT_CSV_SCHEMA,
    RETAIL_SCHEMA,
    WEATHER_SCHEMA,
    YEARLY_REPORT_SCHEMA,
)
from quarry.sources.tables import read_table
from quarry.sources.text import read_lines

__all__ = [
    "POINT_CSV_SCHEMA",
    "RETAIL_SCHEMA",
    "WEATHER_SCHEMA",
    "YEARLY_REPORT_SCHEMA",
    "from_ranges",
    "from_records",
    "parse_csv_lines",
    "read_clean_csv",
    "read_csv",
    "read_lines",
    "read_raw_csv",
    "read_table",
    "write_csv",
]
