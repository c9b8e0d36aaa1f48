"""A training corpus from raw documents, stage by stage.

Every stage takes ``(spark, docs, sf_dir)``, works on all that its predecessor
kept, and is written before the next one starts.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import decontaminate, jaccard_join, packing, quality_votes, surrogates
from staylens.llm.frames import sent_if_small, stored
from staylens.llm.jobs import surrogate_key
from staylens.llm.token_ids import tokenizer_path
from staylens.sources.tables import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` after a change of the texts."""
    kind = dict(docs.dtypes).get("n_chars")
    return docs.withColumn("n_chars", F.length("text").cast(kind)) if kind else docs


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the quality rules reject together."""
    return quality_votes.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates: those with a
    similarity of 0.8 or more of their five-word shingles.  Documents without
    words or without an id stay."""
    classes = jaccard_join.near_classes(docs, percent=80, size=5)
    later = classes.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(sent_if_small(stored(later)), "doc_id", "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Benchmark passages cut from the texts."""
    return _recounted(decontaminate.remove_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data and secrets replaced by surrogates."""
    return _recounted(surrogates.replace_distinct(docs, surrogate_key(spark)))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document piece in sequences of 4,096 tokens."""
    return packing.pack(packing.token_pieces(docs, tokenizer_path()))


STAGES = [
    ("quality rules", good_texts),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
