"""Where jobs write their tables.

Jobs that must persist results (typed tables, exports, models, streaming
state) write under the shared folder the cluster names in
``spark.checkpoint.dir``, each run in a fresh sub-folder, so that results
survive the loss of an executor and lineage is cut by a written table.  When
no checkpoint folder is configured, a local session gets a private folder
under the system temporary directory; a cluster session must configure one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally when absent."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="playlytics-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/playlytics/{job}/{uuid.uuid4().hex}"
