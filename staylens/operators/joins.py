"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numeric keys that are sent to every executor at most: some 16 MB.
SENT_KEYS = 1_000_000


def missing_keys(rows: DataFrame, key: str, known: DataFrame, known_key: str) -> DataFrame:
    """The distinct numeric ``key`` values of ``rows`` that ``known`` lacks.

    Copies of a key are merged before any shuffle, so a key with a large share
    of the rows costs no more than others.  The keys are checkpointed for use in
    several jobs, and marked for broadcasting while they are at most
    ``SENT_KEYS``; beyond that Spark shuffles the join and splits hot keys.
    """
    keys = rows.select(key).where(F.col(key).isNotNull()).distinct()
    others = known.select(F.col(known_key).alias(key)).distinct()
    missing = keys.join(others, key, "left_anti").checkpoint()
    return F.broadcast(missing) if missing.count() <= SENT_KEYS else missing


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL (a NULL city is a city).

    The right side's key columns are renamed first, so the two sides may
    come from the same lineage without ambiguous references.
    """
    renamed = right.select(
        *[right[c].alias(f"_r_{c}") if c in keys else right[c] for c in right.columns]
    )
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in keys])
