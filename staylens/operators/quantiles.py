"""Exact and approximate quantiles of integer columns, globally or per group.

Exact quantiles use the lower (discrete) definition: the quantile ``p`` of n
values is the smallest value v such that at least p * n values are <= v.

The exact operator never sorts the rows and never puts a whole group in one
task.  It counts each distinct value (a map-side combined aggregation), then
finds cumulative counts in two levels: values are bucketed by their high 16
bits, a window over the bucket totals gives each bucket's offset (at most
65,536 buckets per group), and a window inside each bucket (at most 65,536
distinct values) finishes the running count.  Both windows are bounded
whatever the data size or skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LOW_BITS = 16


def _names(probs: Sequence[float], names: Sequence[str] | None) -> list[str]:
    if names is not None:
        if len(names) != len(probs):
            raise ValueError("names and probs differ in length")
        return list(names)
    return [f"q{round(p * 100):02d}" for p in probs]


def value_counts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL integer values per group with their multiplicity."""
    return (
        df.select(*by, F.col(value).cast("int").alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*by, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )


def cumulative_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``_cum`` (count of values <= ``_v``) and ``_n`` (group size).

    ``counts`` has columns ``*by, _v, _c`` with one row per distinct value.
    """
    by = list(by)
    counts = counts.withColumn("_hi", F.shiftright("_v", _LOW_BITS))
    buckets = counts.groupBy(*by, "_hi").agg(F.sum("_c").alias("_hc"))
    earlier = Window.partitionBy(*by).orderBy("_hi").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        *[F.col(c).alias(f"_b_{c}") for c in by],
        F.col("_hi").alias("_b_hi"),
        F.coalesce(F.sum("_hc").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_hc").over(Window.partitionBy(*by)).alias("_n"),
    )
    cond = [counts[c].eqNullSafe(buckets[f"_b_{c}"]) for c in by] + [
        counts["_hi"] == buckets["_b_hi"]
    ]
    joined = counts.join(buckets, cond).drop(*[f"_b_{c}" for c in by], "_b_hi")
    within = Window.partitionBy(*by, "_hi").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return joined.withColumn("_cum", F.col("_before") + F.sum("_c").over(within))


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    count_name: str | None = None,
) -> DataFrame:
    """Exact lower quantiles of an integer column.

    Without ``by`` the result is exactly one row, with NULLs when there is no
    value.  With ``by`` there is one row per group that has a non-NULL value;
    NULL group keys form a group of their own.  ``count_name`` adds the
    number of non-NULL values.
    """
    names = _names(probs, names)
    cum = cumulative_counts(value_counts(df, value, by), by)
    aggs: list[Column] = [
        F.min(F.when(F.col("_cum") >= F.col("_n") * F.lit(p), F.col("_v"))).alias(n)
        for p, n in zip(probs, names)
    ]
    if count_name:
        aggs.append(F.coalesce(F.max("_n"), F.lit(0)).cast("bigint").alias(count_name))
    if by:
        return cum.groupBy(*by).agg(*aggs)
    return cum.agg(*aggs)


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    relative_error: float = 0.01,
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    count_name: str | None = None,
) -> DataFrame:
    """Approximate quantiles in one pass with a mergeable sketch.

    Each result is a value of the input whose rank is within
    ``relative_error * n`` of ``p * n``.  The sketch has a fixed size per
    group, so memory does not grow with the data.  A ``relative_error`` of 0
    gives the exact lower quantiles instead.
    """
    names = _names(probs, names)
    if relative_error <= 0:
        return exact_quantiles(df, value, probs, by, names, count_name)
    accuracy = int(math.ceil(1.0 / relative_error))
    col = F.col(value)
    sketch = F.percentile_approx(col, F.array(*[F.lit(float(p)) for p in probs]), accuracy)
    aggs = [sketch.alias("_q")]
    if count_name:
        aggs.append(F.count(col).alias(count_name))
    # groupBy() without keys is a global aggregate: exactly one row.
    out = df.where(col.isNotNull()).groupBy(*by).agg(*aggs)
    cols = [*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]]
    if count_name:
        cols.append(count_name)
    return out.select(*cols)


def weighted_band(
    counts: DataFrame, value: str, low: float = 0.25, high: float = 0.75
) -> DataFrame:
    """Quantiles of ``value`` where each row weighs its own ``value``.

    Used on small tables (one row per month of year): ``band_low`` and
    ``band_high`` are the smallest values whose cumulative weight, rows taken
    in ascending ``value``, reaches ``low`` and ``high`` of the total.  The
    window has no partition key, so ``counts`` must be bounded; callers pass
    an aggregate with at most twelve rows.
    """
    ordered = Window.orderBy(value).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.select(
        F.col(value).alias("_w"),
        F.sum(value).over(ordered).alias("_cum"),
        F.sum(value).over(Window.partitionBy()).alias("_total"),
    )
    return cum.agg(
        F.min(F.when(F.col("_cum") >= F.col("_total") * F.lit(low), F.col("_w"))).alias("band_low"),
        F.min(F.when(F.col("_cum") >= F.col("_total") * F.lit(high), F.col("_w"))).alias(
            "band_high"
        ),
    )


def read_summaries(spark: SparkSession, path: str) -> DataFrame | None:
    """The summaries of :func:`store_summaries`, or None before the first one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def store_summaries(rows: DataFrame, by: str, value: str, path: str, size: int) -> None:
    """Store a quantile sketch and the number of ``rows`` for each ``by``.

    Each value of ``by`` has a folder of its own, so a run replaces the
    summaries of what it was given and leaves the others as they are."""
    summaries = rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_bigint(F.col(value).cast("bigint"), size).alias("summary")
    )
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def running_quantiles(
    summaries: DataFrame, by: str, probabilities: Sequence[float], names: Sequence[str], rows: str, rows_to_date: str
) -> DataFrame:
    """Quantiles of each stored summary and of all up to it, in order of ``by``.

    Summaries are few and small, a row per period, so one task merges them."""
    earlier = Window.orderBy(by).rowsBetween(Window.unboundedPreceding, 0)
    merged = summaries.select(
        by,
        "rows",
        "summary",
        F.sum("rows").over(earlier).alias("_rows"),
        F.kll_merge_agg_bigint("summary").over(earlier).alias("_summary"),
    )
    quartile = lambda summary, p: F.kll_sketch_get_quantile_bigint(summary, F.lit(p)).cast("int")
    return merged.select(
        by,
        F.col("rows").alias(rows),
        *[quartile("summary", p).alias(n) for p, n in zip(probabilities, names)],
        F.col("_rows").alias(rows_to_date),
        *[quartile("_summary", p).alias(f"{n}_to_date") for p, n in zip(probabilities, names)],
    )
