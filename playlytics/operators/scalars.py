"""Whole-table values used in every row.

A global aggregate (``df.agg(...)`` without grouping keys) always holds
exactly one row, whatever the input size.  Attaching it to a table is a join
against that one row: it is broadcast to every task, adds no shuffle of the
table and cannot multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of the one-row global aggregate ``scalars`` to every
    row of ``df``."""
    return df.crossJoin(F.broadcast(scalars))
