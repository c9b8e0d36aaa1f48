"""A table kept as numbered, immutable versions with a commit log.

Each merge writes a complete new version into its own folder and then
records it in an append-only log.  Readers take the newest logged version,
so a job stopped half-way never exposes a partial table, and writing the
same version again replaces it with identical content.  That makes
batch-by-batch upserts idempotent and restartable, on any shared file
system, without a table format that supports MERGE.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("batch", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log_path = os.path.join(root, "_commits")

    def _version_path(self, version: int) -> str:
        return os.path.join(self.root, f"version={version}")

    def log(self) -> list:
        """Committed versions, oldest first (a few rows per batch applied)."""
        try:
            rows = self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path).collect()
        except AnalysisException:
            return []
        return sorted(rows, key=lambda r: r["version"])

    def applied_batches(self) -> set[str]:
        return {r["batch"] for r in self.log() if r["batch"] is not None}

    def latest_version(self, before: int | None = None) -> int | None:
        versions = [r["version"] for r in self.log() if before is None or r["version"] < before]
        return max(versions) if versions else None

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(self._version_path(v))

    def commit(self, version: int, df: DataFrame, batch: str | None = None) -> None:
        """Write ``df`` as ``version`` and log it.  The new version is read
        back for its row count, so the log never claims rows that were not
        written."""
        path = self._version_path(version)
        df.write.mode("overwrite").option("compression", "snappy").parquet(path)
        rows = self.spark.read.parquet(path).count()
        entry = self.spark.createDataFrame([(version, batch, rows)], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)

    def merge(
        self,
        version: int,
        batch_df: DataFrame,
        combine: Callable[[DataFrame | None, DataFrame], DataFrame],
        batch: str | None = None,
    ) -> None:
        """Combine the newest version older than ``version`` with a batch and
        commit the result as ``version``."""
        base = self.read(self.latest_version(before=version))
        self.commit(version, combine(base, batch_df), batch)


def empty_like(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))
