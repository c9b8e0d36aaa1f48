"""Expected prices: a regression of the logarithm of prices on mixed columns.

Categories become indicator columns, missing numbers the column's median.  The
model is linear, so Spark fits it in one pass over the rows from sums that
don't grow with them.  Prices beyond the outermost half percent count as that
far out only: a few absurd ones would otherwise bend all estimates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expected_values(
    rows: DataFrame, value: str, training: F.Column, categories: Sequence[str], numbers: Sequence[str], expected: str
) -> DataFrame:
    """``rows`` with an estimate of ``value``, above 0, learned from those where
    ``training`` holds and ``value`` is above 0; NULL if there are none."""
    learned = rows.where(training & (F.col(value) > 0)).withColumn("_y", F.log(value))
    low, high = learned.agg(F.percentile_approx("_y", [0.005, 0.995], 10_000)).first()[0] or (None, None)
    if low is None:
        return rows.withColumn(expected, F.lit(None).cast("double"))
    learned = learned.withColumn("_y", F.greatest(F.least("_y", F.lit(high)), F.lit(low)))

    # A column without any number in training has no median; it can't tell anything.
    filled = learned.agg(*[F.count(c).alias(c) for c in numbers]).first()
    numbers = [c for c in numbers if filled[c]]
    prepared = lambda df: df.select("*", *[F.concat(F.lit("is "), F.coalesce(c, F.lit("missing"))).alias(f"_c_{c}") for c in categories]).select(
        "*", *[F.col(c).cast("double").alias(f"_n_{c}") for c in numbers]
    )
    indexed, coded = [f"_i_{c}" for c in categories], [f"_o_{c}" for c in categories]
    whole = [f"_m_{c}" for c in numbers]
    stages = [
        StringIndexer(inputCols=[f"_c_{c}" for c in categories], outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=coded),
        Imputer(inputCols=[f"_n_{c}" for c in numbers], outputCols=whole, strategy="median"),
        VectorAssembler(inputCols=coded + whole, outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="_y", predictionCol="_log", regParam=0.001),
    ]
    if not numbers:
        del stages[2]
    model = Pipeline(stages=stages).fit(prepared(learned))
    scored = model.transform(prepared(rows))
    return scored.select(*rows.columns, F.greatest(F.round(F.exp("_log"), 2), F.lit(0.01)).alias(expected))
