"""Shared plumbing: written intermediate tables, summaries joined to rows that
share a few very frequent keys, and connected components of a link table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.workspace import run_folder

#: A key that holds more than one in so many rows is joined by broadcast, so at most this many keys are.
HOT_KEYS = 1000

#: Cells of one bitmap, as Spark's bitmap functions build them.
BITMAP_CELLS = 32768
#: Filters grow with the table up to so many bitmaps, 32 MB; beyond that they let more rows through to the exact join.
MOST_BITMAPS = 8192


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{root}/documents.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back, so that
    later steps neither compute it again nor depend on a single executor."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_group_summary(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per ``key`` and
    that key's number of rows in ``size``.

    Keys that hold more than a thousandth of all rows number fewer than
    :data:`HOT_KEYS`; they are joined by broadcast where their rows lie.  The
    rest is shuffled, and no task receives a large group.  Both inputs are read
    twice, so pass written tables.
    """
    total = groups.agg(F.coalesce(F.sum(size), F.lit(0)).alias("n")).first()["n"]
    is_hot = F.col(size) * HOT_KEYS > total
    hot = F.broadcast(groups.where(is_hot))
    return rows.join(hot, key).unionByName(
        rows.join(hot.select(key), key, "left_anti").join(groups.where(~is_hot), key)
    )




def number_of_bitmaps(cells: int) -> int:
    """Bitmaps for a filter of about so many cells."""
    return min(MOST_BITMAPS, 1 + cells // BITMAP_CELLS)


def is_set(bitmap: Column, cell: Column) -> Column:
    """Whether a cell of a bitmap is set."""
    byte = F.conv(F.hex(F.substring(bitmap, (cell / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (cell % 8).cast("int")) == 1


def rows_with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` is in ``ids`` (a written table).  A Bloom filter
    leaves out most others where they lie, so wide rows aren't shuffled in vain."""
    bitmaps = number_of_bitmaps(ids.count() * 16)
    bitmap, cell = F.pmod(F.xxhash64("id"), F.lit(bitmaps)).alias("bitmap"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(BITMAP_CELLS))
    filters = ids.select(bitmap, cell.alias("cell")).groupBy("bitmap").agg(F.bitmap_construct_agg("cell").alias("cells"))
    passed = rows.withColumn("bitmap", bitmap).join(F.broadcast(filters), "bitmap").where(is_set(F.col("cells"), cell))
    return passed.select(rows.columns).join(ids, "id", "left_semi")


def connected_components(links: DataFrame, name: str) -> DataFrame:
    """(id, component) for every id in ``links`` (columns ``a`` and ``b``);
    the component is the smallest id that can be reached.

    Alternates two steps that rewire links towards the smallest neighbour until
    nothing changes, which takes a number of rounds that grows with the
    logarithm of the number of ids.  Each round is a written table.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
        # Larger neighbours of every id move to the smallest id around it.
        around = join_group_summary(both, least, "a", "n")
        outward = around.where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        # Smaller neighbours of every id, and the id itself, move to the smallest of them.
        root = outward.groupBy("a").agg(F.min("b").alias("m"))
        inward = outward.join(root, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = written(inward.where("a <> b").distinct(), name)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return links.groupBy("a").agg(F.min("b").alias("component")).select(F.col("a").alias("id"), "component").union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
