"""Spark session settings for running the jobs at scale.

The jobs themselves only declare DataFrame plans; how well those plans run on
a large cluster depends on a handful of session settings:

* adaptive execution re-plans at every shuffle boundary from the real sizes
  it measured: it coalesces small shuffle partitions, switches a sort-merge
  join to a broadcast join when one side turned out small, and splits skewed
  join partitions (one emulator device can hold a tenth of all sessions);
* ``maxPartitionBytes`` and the advisory partition size keep scan splits and
  post-shuffle partitions near 128 MiB, small enough to fit executor memory
  and large enough to keep task overhead low;
* the planner broadcasts a join side only when its measured or estimated
  size is under ``autoBroadcastJoinThreshold``; above it the join shuffles;
* timestamps are wall-clock values without a zone, so the session zone is
  pinned to UTC and results never depend on where the job runs;
* streaming state (the live per-device rollup keeps one entry per device)
  lives in RocksDB on executor disk rather than in the JVM heap.  A
  checkpoint keeps the provider it was started with, so set this before a
  live table's first run.

The shared checkpoint folder (``spark.checkpoint.dir``) is read from the
session; :func:`build_session` sets one only when asked to, as in local runs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "playlytics",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """A session with :data:`SCALE_SETTINGS` plus ``settings``.

    ``master`` is left to ``spark-submit`` when None.  ``shuffle_partitions``
    is the starting number of shuffle partitions before adaptive coalescing;
    size it to the largest shuffle (input bytes / 128 MiB).  ``checkpoint_dir``
    is applied only when the cluster configuration names none.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_SETTINGS, **(settings or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir and not configured:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
