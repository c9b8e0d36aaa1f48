"""Exactly-once sinks for keyed stream results."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from staylens.sources.versioned import VersionedTable


def replace_by_key(keys: Sequence[str]) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """Merge rule: rows of the batch replace stored rows with the same key."""

    def combine(base: DataFrame | None, batch: DataFrame) -> DataFrame:
        if base is None:
            return batch
        kept = base.join(batch.select(*keys), list(keys), "left_anti")
        return kept.unionByName(batch)

    return combine


def versioned_sink(
    table: VersionedTable, combine: Callable[[DataFrame | None, DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging each micro-batch into ``table``
    as version ``batch_id``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, batch, combine, batch=str(batch_id))

    return write
