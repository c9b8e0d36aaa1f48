"""Locating the input tables and the job's shared working folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from staylens import __version__, schemas


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def declared_schema(name: str):
    """The declared raw schema of a rental table."""
    return schemas.RAW[name]


def source_key(base_dir: str) -> str:
    """A short stable name for an input folder, keeping the staged copies and
    stream state of different inputs apart."""
    return hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12]


def shared_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder inside the cluster's shared checkpoint directory.

    Staged copies, stream checkpoints and saved models live under the folder
    the cluster names in ``spark.checkpoint.dir`` so that every executor sees
    them and they survive the loss of an executor.  With ``fresh=True`` a new,
    unique sub-folder is returned.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    # Keyed by library version: stream state and staged tables written by
    # one version are never resumed by another whose jobs may differ.
    path = os.path.join(root, "staylens", __version__, *parts)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
    return path
