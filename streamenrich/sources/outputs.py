"""Writing outputs without ever removing what is already there.

Batch jobs write into fresh folders, so a plain write (which fails if the
folder exists) is enough. Streaming micro-batches and table versions must be
idempotent under retries: :func:`publish_once` writes into an attempt folder
beside the target (its name starts with ``_``, so readers ignore it) and
renames it into place, which is atomic on HDFS-like and local file systems.
If the target is complete, an earlier attempt made it and nothing is written; a
half-moved one, which a file system without atomic renames can leave, is an
error. Only the job's own attempt folder is ever removed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return fs.exists(p)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``."""
    fs, p = _path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]


def newest(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """The folder ``version=N`` in ``path`` of the highest number, below ``before`` if given; None when there is none."""
    names = folders(spark, path) if exists(spark, path) else []
    numbers = {int(name.split("=", 1)[1]): name for name in names if name.startswith("version=")}
    best = max((n for n in numbers if before is None or n < before), default=None)
    return None if best is None else os.path.join(path, numbers[best])


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder of the job's own to ``target``; one that doesn't exist is passed over."""
    fs, source_path = _path(spark, source)
    if not fs.exists(source_path):
        return
    _, target_path = _path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def publish_once(spark: SparkSession, write: Callable[[str], None], path: str) -> bool:
    """Make ``path`` hold the output of ``write(folder)`` exactly once; return whether this call wrote it."""
    fs, target = _path(spark, path)
    if fs.exists(target):
        if not fs.exists(target.suffix("/_SUCCESS")):
            raise OSError(f"{path} is incomplete; move it away and run again")
        return False
    parent, name = os.path.split(path.rstrip("/"))
    attempt = os.path.join(parent, f"_attempt-{name}-{uuid.uuid4().hex[:12]}")
    write(attempt)
    fs.mkdirs(target.getParent())
    _, attempt_path = _path(spark, attempt)
    if fs.rename(attempt_path, target):
        return True
    # Another attempt completed the target first; remove this attempt's own folder.
    fs.delete(attempt_path, True)
    return False
