"""A learned review sentiment model: Spark ML text classification.

Words are taken as in the lexicon scorer (runs of Unicode letters, lower
case), together with word pairs so that negations such as "not good" are
features of their own.  Both are counted over vocabularies learned by a
distributed term count and capped in size, weighted by inverse document
frequency and fed to a multinomial logistic regression.  Training,
feature extraction and scoring are distributed Spark ML stages; the
fitted model is bounded by the vocabulary cap whatever the data size.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    IndexToString,
    NGram,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSES = ("positive", "neutral", "negative")


def majority_labels(labels: DataFrame) -> DataFrame:
    """One target per review: the label most raters gave; on a tie the label
    of the smallest rater id among the tied labels wins."""
    per_label = labels.groupBy("review_id", "label").agg(
        F.count(F.lit(1)).alias("_raters"), F.min("rater_id").alias("_first_rater")
    )
    pick = F.max_by(F.col("label"), F.struct(F.col("_raters"), -F.col("_first_rater")))
    return per_label.groupBy("review_id").agg(pick.alias("target"))


def sentiment_pipeline(
    text: str = "comments",
    vocabulary: int = 1 << 16,
    min_docs: int = 2,
    reg: float = 0.01,
    max_iter: int = 100,
) -> Pipeline:
    """Words and word pairs counted over a vocabulary of at most
    ``vocabulary`` entries each (terms in at least ``min_docs`` reviews),
    IDF-weighted, then a multinomial logistic regression."""
    tokens = RegexTokenizer(inputCol=text, outputCol="_words", pattern=r"\p{L}+", gaps=False, toLowercase=True)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    tf_words = CountVectorizer(inputCol="_words", outputCol="_tf_words", vocabSize=vocabulary, minDF=min_docs)
    tf_pairs = CountVectorizer(inputCol="_pairs", outputCol="_tf_pairs", vocabSize=vocabulary, minDF=min_docs)
    idf_words = IDF(inputCol="_tf_words", outputCol="_idf_words")
    idf_pairs = IDF(inputCol="_tf_pairs", outputCol="_idf_pairs")
    assemble = VectorAssembler(inputCols=["_idf_words", "_idf_pairs"], outputCol="_features")
    index = StringIndexer(inputCol="target", outputCol="_label", stringOrderType="alphabetAsc")
    classify = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        family="multinomial",
        regParam=reg,
        maxIter=max_iter,
        standardization=False,
    )
    return Pipeline(stages=[tokens, pairs, tf_words, tf_pairs, idf_words, idf_pairs, assemble, index, classify])


def train(training: DataFrame, text: str = "comments", **params) -> PipelineModel:
    """Fit on rows with ``text`` and ``target``; NULL texts are skipped."""
    return sentiment_pipeline(text, **params).fit(training.where(F.col(text).isNotNull()))


def predict(model: PipelineModel, rows: DataFrame, text: str = "comments") -> DataFrame:
    """Add ``predicted`` and ``confidence`` (the winning class probability);
    NULL text is ``unknown`` with confidence 1."""
    labels = model.stages[-2].labels
    to_label = IndexToString(inputCol="prediction", outputCol="_predicted", labels=labels)
    scored = to_label.transform(model.transform(rows.where(F.col(text).isNotNull())))
    scored = scored.select(
        *rows.columns,
        F.col("_predicted").alias("predicted"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
    unknown = rows.where(F.col(text).isNull()).select(
        *rows.columns, F.lit("unknown").alias("predicted"), F.lit(1.0).alias("confidence")
    )
    return scored.unionByName(unknown)
