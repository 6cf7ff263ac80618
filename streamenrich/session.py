"""Session settings the jobs rely on, and where jobs keep their work files.

Work files (typed tables, quarantine tables, reply folders, streaming
checkpoints and state tables) live under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared storage on a cluster, so a
job that loses an executor re-reads its inputs from there instead of
recomputing a long lineage.
"""

from __future__ import annotations

import functools
import os
import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every job of the library needs:
#  - repeated JSON fields resolve to their last occurrence, as the message
#    decoders of both services do;
#  - times are reported in UTC (days and hours of arrival are UTC);
#  - adaptive execution re-plans joins and coalesces partitions at runtime.
REQUIRED_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the decoders and reports depend on."""
    for key, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    The cluster's ``spark.checkpoint.dir`` is used when set. Where it is unset
    a private temporary folder is made once per process, for a local session
    only: on a cluster no machine's own folder is visible to the executors.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that the whole cluster shares")
        root = _local_root()
    context.setCheckpointDir(root)
    return root


@functools.cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="streamenrich-")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of one job under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a work table of its own and read back.

    What follows re-reads finished rows when an executor is lost, does not
    compute them twice, and is planned with the table's size known.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffle_partitions(spark: SparkSession, partitions: int | None):
    """Start streaming queries with ``partitions`` shuffle (and state) partitions.

    A streaming query records its partition count in its checkpoint when it
    first starts and keeps it across restarts; the session setting is
    restored as soon as the query has started. ``None`` means the cluster's
    default parallelism, which sizes state partitions to the cores rather
    than to a batch-oriented default.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, previous)
