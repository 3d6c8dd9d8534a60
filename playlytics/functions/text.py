"""Text expressions: splitting ids, labels for numbers, code normalization."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col) -> Column:
    """Accept a column name or a Column."""
    return F.col(col) if isinstance(col, str) else col


def first_parts(col, sep: str = "_", n: int = 3) -> Column:
    """Split on every ``sep``, keep the first ``n`` parts, pad missing parts
    with the empty string and join them back with ``sep``.

    ``iap_2_gems_3`` gives ``iap_2_gems``; ``value_pack`` gives ``value_pack_``
    and the empty string gives ``__``.  Null stays null.
    """
    c = as_column(col)
    parts = F.split(c, _regex_literal(sep), -1)
    pieces = [F.coalesce(F.get(parts, i), F.lit("")) for i in range(n)]
    joined = pieces[0]
    for p in pieces[1:]:
        joined = F.concat(joined, F.lit(sep), p)
    return F.when(c.isNotNull(), joined)


def before_first(col, sep: str = ",") -> Column:
    """The part of the text before the first ``sep``; all of it when absent."""
    return F.substring_index(as_column(col), sep, 1)


def decimal_label(col, scale: int = 6) -> Column:
    """A number written as a decimal rounded half up to ``scale`` places, with
    trailing zeros and a trailing point removed (``0.0`` gives ``0``, ``15.5``
    gives ``15.5``)."""
    text = as_column(col).cast(f"decimal(38,{scale})").cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")


def normalize_codes(col, bad: Iterable[str], unknown: str = "NA") -> Column:
    """Turn null, the empty string and the listed junk codes into ``unknown``;
    keep every other value exactly."""
    c = as_column(col)
    bad = list(bad)
    return F.when(c.isNull() | (c == "") | c.isin(bad), F.lit(unknown)).otherwise(c)


def fill_null_text(col, fill: str = "NA") -> Column:
    """Replace a null text cell by ``fill``."""
    return F.coalesce(as_column(col), F.lit(fill))


def _regex_literal(sep: str) -> str:
    specials = set(r".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in specials else ch for ch in sep)
