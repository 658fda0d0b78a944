"""Working folders for staged writes, logs and copies.

Everything a job writes goes below the shared folder the session names in
``spark.checkpoint.dir`` (or below a root the caller passes), never below a
machine-local temporary folder: on a cluster every executor must see it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "staged tables, logs and checkpoints are written below it"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the session's shared folder if the
    Spark context has no checkpoint folder yet (the setting may have been
    given to the session after the context started)."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark))


def fresh_folder(spark: SparkSession, label: str, root: str | None = None) -> str:
    """A new, unique folder path below ``root`` (default: the shared root)."""
    base = (root or shared_root(spark)).rstrip("/")
    return f"{base}/hirelake-{label}-{uuid.uuid4().hex[:12]}"


def fresh_name(label: str) -> str:
    """A new, unique catalog identifier."""
    return f"{label}_{uuid.uuid4().hex[:10]}"
