"""As-of joins: each row meets the latest of another table's rows before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, states: DataFrame, key: str, at: str, since: str, found: str = "found") -> DataFrame:
    """``rows`` with the state of their ``key`` that was valid at time ``at``.

    ``found`` is a struct of the ``states`` columns but ``key``: those of the
    row with the greatest ``since`` up to ``at``, or of the first one if all
    came later.  Rows whose key has no state drop out.  States of a key that
    share ``since`` must be identical.

    The history of a key, one entry per change of state, becomes one row, so
    the join is many to one: rows of a key that has very many may lie in any
    number of tasks, and no task sorts or buffers them.
    """
    others = [c for c in states.columns if c not in (key, since)]
    history = states.groupBy(key).agg(F.array_sort(F.collect_set(F.struct(since, *others))).alias("_history"))
    earlier = F.filter("_history", lambda s: s[since] <= F.col(at))
    state = F.coalesce(F.try_element_at(earlier, F.lit(-1)), F.get("_history", F.lit(0)))
    return rows.join(history, key).withColumn(found, state).drop("_history")
