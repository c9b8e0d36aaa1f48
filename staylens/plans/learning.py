"""Learned review sentiment, trained on the human rater labels."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import model, snapshots
from staylens.plans import inputs
from staylens.sources.tables import shared_dir, source_key

HOLD_OUT_EVERY = 5


def _held_out(id_col: F.Column) -> F.Column:
    """Reviews held out of training: ids divisible by five."""
    return id_col % HOLD_OUT_EVERY == 0


def labelled_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated reviews with their majority human label."""
    reviews = snapshots.dedupe_reviews(inputs.reviews(spark, base_dir)).select("id", "listing_id", "date", "comments")
    targets = model.majority_labels(inputs.review_labels(spark, base_dir))
    return reviews.join(targets, reviews["id"] == targets["review_id"]).drop("review_id")


def model_path(spark: SparkSession, base_dir: str) -> str:
    return shared_dir(spark, "models", "review_sentiment", source_key(base_dir))


def accuracy_path(saved_model: str) -> str:
    """Where the accuracy of a saved model is kept."""
    return f"{saved_model}_accuracy"


def fit_review_sentiment(spark: SparkSession, base_dir: str, save_to: str | None = None) -> PipelineModel:
    """Train on labelled reviews that are not held out, and save the model and,
    beside it, how often it is right about the others."""
    # The labelled reviews are a small share of all reviews; checkpointing
    # them lets every pipeline stage read them without recomputing the join.
    rows = labelled_training_rows(spark, base_dir).checkpoint()
    fitted = model.train(rows.where(~_held_out(F.col("id"))))
    path = save_to or model_path(spark, base_dir)
    fitted.write().overwrite().save(path)
    texts = rows.where(F.col("comments").isNotNull())
    scored = model.predict(fitted, texts.where(_held_out(F.col("id"))))
    report = scored.agg(
        F.lit(texts.where(~_held_out(F.col("id"))).count()).cast("bigint").alias("training_reviews"),
        F.count(F.lit(1)).alias("held_out_reviews"),
        F.avg((F.col("predicted") == F.col("target")).cast("double")).alias("accuracy"),
    )
    report.coalesce(1).write.mode("overwrite").parquet(accuracy_path(path))
    return fitted


def review_sentiment_model(spark: SparkSession, base_dir: str, save_to: str | None = None) -> DataFrame:
    """Train the model and label every deduplicated review with it.

    ``predicted`` is positive, neutral or negative (``unknown`` for NULL
    text) and ``confidence`` the model's probability of that class.  The
    model is saved under the shared folder (or ``save_to``) so later batches
    can be scored with :func:`score_reviews` without retraining.
    """
    fitted = fit_review_sentiment(spark, base_dir, save_to)
    reviews = inputs.reviews(spark, base_dir).select("id", "listing_id", "comments")
    predictions = model.predict(fitted, reviews).select("id", "listing_id", "predicted", "confidence")
    # Copies of a review get the same prediction; keep one per id.  Scoring
    # before deduplicating keeps the review text out of the shuffle.
    return snapshots.dedupe_rows(predictions, ["id"]).drop("copies")


def score_reviews(spark: SparkSession, reviews: DataFrame, saved_model: str) -> DataFrame:
    """Label a batch of reviews with a saved model."""
    return model.predict(PipelineModel.load(saved_model), reviews)


def sentiment_model_accuracy(spark: SparkSession, base_dir: str, saved_model: str | None = None) -> DataFrame:
    """How often the saved sentiment model is right about held-out reviews.

    One row: ``training_reviews``, ``held_out_reviews`` (with text) and
    ``accuracy``, the share of held-out reviews whose predicted label equals
    the majority human label.  The figures are those of the last training; a
    model is trained only if there is none yet.
    """
    path = saved_model or model_path(spark, base_dir)
    try:
        return spark.read.parquet(accuracy_path(path))
    except AnalysisException:
        fit_review_sentiment(spark, base_dir, path)
        return spark.read.parquet(accuracy_path(path))


def score_new_reviews(
    spark: SparkSession, base_dir: str, since: dt.date = dt.date(2024, 1, 1), save_to: str | None = None
) -> DataFrame:
    """Label the reviews from ``since`` on with a model that was trained on all
    labelled reviews before it and saved.

    Scoring loads the saved model and reads no labels.  Copies of a review give
    one row.
    """
    path = save_to or shared_dir(spark, "models", f"review_sentiment_before_{since}", source_key(base_dir))
    earlier = labelled_training_rows(spark, base_dir).where(F.col("date") < since).checkpoint()
    model.train(earlier).write().overwrite().save(path)
    new = inputs.reviews(spark, base_dir).where(F.col("date") >= since).select("id", "listing_id", "comments")
    scored = score_reviews(spark, new, path).select("id", "listing_id", "predicted", "confidence")
    return snapshots.dedupe_rows(scored, ["id"]).drop("copies")
