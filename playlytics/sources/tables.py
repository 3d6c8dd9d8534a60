"""Loading the raw telemetry logs by column name with a declared schema."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.sources.csv import CSV_OPTIONS
from playlytics.sources.schemas import RAW_SCHEMAS, REQUIRED_COLUMNS, MissingColumnsError


class GameTables:
    """The four raw logs of one delivery, each read on first use.

    Reading a table resolves its file listing and footer schema on the
    driver; a job that needs two logs does not pay for the other two.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self._spark = spark
        self._root = root
        self._fmt = fmt

    def _read(self, name: str) -> DataFrame:
        return read_table(self._spark, table_path(self._root, name, self._fmt), name, self._fmt)

    @cached_property
    def users(self) -> DataFrame:
        return self._read("users")

    @cached_property
    def sessions(self) -> DataFrame:
        return self._read("sessions")

    @cached_property
    def iaps(self) -> DataFrame:
        return self._read("iaps")

    @cached_property
    def spendevents(self) -> DataFrame:
        return self._read("spendevents")

    def as_read(self) -> dict[str, DataFrame]:
        """The tables with the columns and types that the delivery has."""
        return {name: read_raw(self._spark, table_path(self._root, name, self._fmt), self._fmt) for name in RAW_SCHEMAS}

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "users": self.users,
            "sessions": self.sessions,
            "iaps": self.iaps,
            "spendevents": self.spendevents,
        }


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of one raw table under a delivery folder."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Bind a raw DataFrame to the declared schema of table ``name`` by column
    name: cast every declared column, fill absent optional ones with nulls and
    fail when a required column is missing.  Extra columns are dropped."""
    schema = RAW_SCHEMAS[name]
    present = set(df.columns)
    missing = [c for c in REQUIRED_COLUMNS[name] if c not in present]
    if missing:
        raise MissingColumnsError(f"table {name} lacks required columns {missing}")
    types = dict(df.dtypes)
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = F.col(field.name)
            if types[field.name] != field.dataType.simpleString():
                src = src.try_cast(field.dataType)
            cols.append(src.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One raw table as it is.  CSV columns are text: a missing cell is ``NA``, and
    an empty one is empty text, quoted or not.  Text may hold line breaks, so one task reads
    a CSV file; deliver large logs as folders of many files."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        table = spark.read.options(**CSV_OPTIONS).options(multiLine="true").csv(path)
        cell = lambda c: F.nullif(F.coalesce(F.col(f"`{c}`"), F.lit("")), F.lit("NA"))
        return table.select(*(cell(c).alias(c) for c in table.columns))
    raise ValueError(f"unsupported format {fmt!r}")


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table (Parquet, or headed CSV) and conform it to its schema."""
    return conform(read_raw(spark, path, fmt), name)


def read_game_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> GameTables:
    """The four raw logs of a delivery folder, each read when first used."""
    return GameTables(spark, root, fmt)
