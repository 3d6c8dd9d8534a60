"""Headed CSV export and re-import.

Values holding the delimiter or quotes are quoted, quotes are doubled
(RFC 4180), nulls are written as empty fields and empty strings as ``""``.
Reading back with the declared schema restores values and types; the text
``NA`` is an ordinary value and never becomes null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Whitespace is kept on both sides: the writer would otherwise trim leading
# and trailing spaces, turning a country of " US" into "US".
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] = ()) -> str:
    """Write a DataFrame as a headed CSV folder without a row-number column;
    with ``partition_by``, one sub-folder per value (``status=Potential``)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.options(**CSV_OPTIONS).option("dateFormat", "yyyy-MM-dd").option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss"
    ).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` with its schema."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
