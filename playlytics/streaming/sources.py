"""Streaming readers of the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlytics.sources.schemas import RAW_SCHEMAS
from playlytics.sources.tables import conform


_GLOB_CHARS = set("*?[]{}")


def as_glob(path: str) -> str:
    """The same path written as a glob pattern matching only itself.

    A file stream over a plain path treats it as the base folder of the
    table, which fails for a single-file table; a glob path is listed instead,
    whether it names one file or a folder of part files.
    """
    path = path.rstrip("/")
    if any(ch in _GLOB_CHARS for ch in path) or not path:
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw log read as a Parquet file stream with its declared schema.

    Files are taken oldest first; ``max_files_per_trigger`` bounds the size of
    a micro-batch.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(as_glob(path)), name)
