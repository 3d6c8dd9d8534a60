"""Readers and writers for the four telemetry logs."""

from playlytics.sources.schemas import RAW_SCHEMAS, REQUIRED_COLUMNS, MissingColumnsError
from playlytics.sources.tables import GameTables, read_table, read_game_tables
from playlytics.sources.csv import write_csv, read_csv

__all__ = [
    "RAW_SCHEMAS",
    "REQUIRED_COLUMNS",
    "MissingColumnsError",
    "GameTables",
    "read_table",
    "read_game_tables",
    "write_csv",
    "read_csv",
]
