"""Table writes of micro-batches that may be repeated.

Spark replays a micro-batch when a query stops before it has recorded the
batch as done.  Every write here leaves the same table however often a batch
runs: it replaces whole partitions, and what they hold follows from the batch
and from data that the batch doesn't change.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_table(spark: SparkSession, path: str, schema: str, partition_by: tuple[str, ...] = ()) -> None:
    """An empty table at ``path``; one that is there already stays as it is."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partition_by).parquet(path)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table made by :func:`create_table`, with or without rows."""
    return spark.read.schema(schema).parquet(path)


def replace_partitions(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``rows``; the partitions they belong to are replaced, all others stay.
    Rows of one partition are brought together first, so that it gets few files; a very large one is split."""
    (
        rows.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_batch(rows: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows into partitions of its own."""
    replace_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), path, [*partition_by, "batch_id"])


class KeyedTable:
    """A table with one row per ``udid``, in folders by a hash of the id.

    A merge rewrites the folders that it touches.  It first writes their new
    rows to ``staged`` and notes the batch in ``staged_batch``; if the query
    stops while folders are replaced, the replayed batch finishes from there.

    The number of folders is chosen when the table is made, and kept with it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path = spark, path
        self.schema = f"{schema}, bucket int"

    def create(self, buckets: int) -> None:
        create_table(self.spark, f"{self.path}/rows", self.schema, ("bucket",))
        create_table(self.spark, f"{self.path}/staged_batch", "batch_id long")
        self.spark.createDataFrame([(buckets,)], "buckets int").write.mode("ignore").parquet(f"{self.path}/folders")

    @cached_property
    def buckets(self) -> int:
        return self.spark.read.parquet(f"{self.path}/folders").first()["buckets"]

    def read(self) -> DataFrame:
        return read_table(self.spark, f"{self.path}/rows", self.schema)

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Insert ``rows``, or put them in place of those with the same id."""
        new = rows.withColumn("bucket", F.pmod(F.xxhash64("udid"), F.lit(self.buckets)).cast("int")).persist()
        try:
            # At most as many values as there are folders.  This reads all of ``rows``, as a
            # stateful query must do in every batch, replayed ones included.
            touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
            if not touched:
                return
            noted = read_table(self.spark, f"{self.path}/staged_batch", "batch_id long")
            if noted.where(F.col("batch_id") == batch_id).isEmpty():
                others = self.read().where(F.col("bucket").isin(touched)).join(new.select("udid"), "udid", "left_anti")
                others.unionByName(new).write.mode("overwrite").parquet(f"{self.path}/staged")
                note = self.spark.createDataFrame([(batch_id,)], "batch_id long")
                note.write.mode("overwrite").parquet(f"{self.path}/staged_batch")
        finally:
            new.unpersist()
        merged = read_table(self.spark, f"{self.path}/staged", self.schema)
        replace_partitions(merged, f"{self.path}/rows", ["bucket"])
