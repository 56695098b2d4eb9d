"""Shared storage locations and lineage cuts.

Jobs that need to materialise intermediate results (checkpoints, staging
tables, scratch warehouses) write under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  Only a local-mode
session with no such setting gets a fresh local folder, so tests run out of
the box; a cluster session without it is an error rather than a silent write
to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Parquet settings for tables of repeated text, and for long tables of numbers.  The latter
# are stored as differences: looking up each cell in a dictionary takes a third of the time of
# a write there, and hardly saves space.
TEXT_FILES = {"compression": "zstd"}
NUMBER_FILES = {"compression": "zstd", "parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for materialised data, from the session's
    ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="paddock-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes ``DataFrame.checkpoint`` usable: the context's checkpoint folder
    is taken from the session setting when it is not set yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the shared checkpoint folder and cuts its
    lineage, so a lost executor never forces a recomputation (which would be
    wrong for frames built on sampled range bounds)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stage_frame(df: DataFrame, files: dict[str, str] = NUMBER_FILES) -> DataFrame:
    """Like :func:`checkpoint_frame`, but as Parquet, which takes a fraction of the
    space: for frames with about as many rows as a large table."""
    path = scratch_dir(df.sparkSession, "staged")
    df.write.options(**files).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/paddock/{label}-{uuid.uuid4().hex[:12]}"
