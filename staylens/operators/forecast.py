"""Seasonal forecasts of monthly counts, one small model per group.

A group's counts follow an exponential trend with a factor per month of the
year.  The trend is a least-squares line through the logarithms of its recent
months, and the factor the mean deviation from it, drawn towards 1 where few
years speak for it.  Both are built-in aggregates over the group's months, of
which there are at most as many as the calendar has, so groups are fitted side
by side and the input is only read once, to count it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Steepest monthly growth, as a logarithm, that short histories may claim.
_STEEPEST = 0.1


def monthly_forecast(
    counts: DataFrame, by: str, month: str, value: str, horizon: int = 12, history: int = 36, pull: float = 2.0
) -> DataFrame:
    """Forecasts of ``value`` for the last and for the coming ``horizon`` months.

    ``counts`` has one row per group and month with any; ``month`` is the first
    day.  The last months of the whole table are forecast from the months
    before them only, so they show how good the method is.  Output: ``by``,
    ``month``, ``forecast`` and ``actual``, 0 for a month without a row and
    NULL for months to come.  A group without earlier months gets 0.
    """
    number = F.year(month) * 12 + F.month(month) - 1
    series = counts.groupBy(by).agg(
        F.map_from_entries(F.collect_list(F.struct(number, F.col(value)))).alias("_values"), F.min(number).alias("_first")
    )
    last = counts.agg(F.max(number)).scalar()
    rows = (
        series.withColumn("_last", last)
        .withColumn("_known", F.explode(F.array(F.col("_last") - horizon, F.col("_last"))))
        .withColumn(
            "_t",
            F.explode(
                F.sequence(
                    F.least(F.greatest(F.col("_first"), F.col("_known") - history + 1), F.col("_known") + 1),
                    F.col("_known") + horizon,
                )
            ),
        )
        .withColumn("_value", F.coalesce(F.try_element_at("_values", "_t"), F.lit(0)))
        .withColumn("_log", F.when(F.col("_t") <= F.col("_known"), F.log(F.col("_value") + 0.5)))
    )
    model, season = Window.partitionBy(by, "_known"), Window.partitionBy(by, "_known", F.col("_t") % 12)
    months = F.col("_t") - F.col("_known")
    slope = F.coalesce(F.regr_slope("_log", months).over(model), F.lit(0.0))
    slope = F.greatest(F.least(slope, F.lit(_STEEPEST)), F.lit(-_STEEPEST))
    rows = rows.withColumn("_slope", slope)
    rows = rows.withColumn("_level", F.avg(F.col("_log") - F.col("_slope") * months).over(model))
    trend = F.col("_level") + F.col("_slope") * months
    rows = rows.withColumn("_trend", trend)
    deviation = F.sum(F.col("_log") - F.col("_trend")).over(season) / (F.count("_log").over(season) + pull)
    forecast = F.greatest(F.exp(F.col("_trend") + F.coalesce(deviation, F.lit(0.0))) - 0.5, F.lit(0.0))
    return (
        rows.withColumn("forecast", F.coalesce(forecast, F.lit(0.0)))
        .where(F.col("_t") > F.col("_known"))
        .select(
            by,
            F.make_date(F.floor(F.col("_t") / 12).cast("int"), (F.col("_t") % 12 + 1).cast("int"), F.lit(1)).alias(month),
            "forecast",
            F.when(F.col("_t") <= F.col("_last"), F.col("_value")).alias("actual"),
        )
    )
