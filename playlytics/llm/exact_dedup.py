"""Exact duplicates with two passes of a Bloom filter.

The first pass counts how many rows hit each cell of a filter over the texts'
hashes and keeps the cells that were hit more than once.  The second pass
tests every row where it lies: a text whose cells aren't all among them is
unique and goes straight through.  Only the others are shuffled and grouped,
by their full digest, so a false alarm costs a little work and changes nothing.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.llm.tables import BITMAP_CELLS, is_set, join_group_summary, number_of_bitmaps, written

CELLS_PER_ROW = 16


def text_digest(text: Column) -> Column:
    """SHA-256 in lowercase hex of a text with A-Z lower-cased; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), 256)


def _cells(digest: Column) -> list[Column]:
    """Two cells within the bitmap of a digest."""
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(BITMAP_CELLS)) for i in (1, 2)]


def maybe_repeated(digests: DataFrame, bitmaps: int) -> DataFrame:
    """``digests`` with ``repeated``: false only where no other row has the same text_sha256."""
    placed = digests.withColumn("bitmap", F.pmod(F.xxhash64("text_sha256"), F.lit(bitmaps)))
    hit_again = (
        placed.select("bitmap", F.explode(F.array(*_cells(F.col("text_sha256")))).alias("cell"))
        .groupBy("bitmap", "cell")
        .count()
        .where("count > 1")
    )
    filters = hit_again.groupBy("bitmap").agg(F.bitmap_construct_agg("cell").alias("cells"))
    tested = placed.join(F.broadcast(filters), "bitmap", "left")
    first, second = (is_set(F.col("cells"), c) for c in _cells(F.col("text_sha256")))
    return tested.select(*digests.columns, F.coalesce(first & second, F.lit(False)).alias("repeated"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id (the largest doc_id among
    equal texts), group_size, kept and text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty.  A row without a doc_id counts in its group but stays only if the
    whole group has none.  Repeated rows of the doc_id that stays all stay.
    """
    digests = written(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "exact_duplicates")
    bitmaps = number_of_bitmaps(digests.count() * CELLS_PER_ROW)
    tested = written(maybe_repeated(digests, bitmaps), "exact_duplicates")
    again = tested.where("repeated").drop("repeated")
    groups = again.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    grouped = join_group_summary(again, groups, "text_sha256", "group_size")
    unique = tested.where("not repeated").withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    return grouped.unionByName(unique.drop("repeated")).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
