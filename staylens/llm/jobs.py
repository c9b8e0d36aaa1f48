"""The corpus operators applied to whole tables, as ``job(spark, base_dir)``."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    attention_lm,
    byte_bpe,
    decontaminate,
    jaccard_join,
    packing,
    phrases,
    quality_votes,
    repeated_passages,
    surrogates,
    token_files,
    web_archive,
)
from staylens.llm.token_ids import tokenizer_path
from staylens.sources.tables import read_table, shared_dir

#: Session setting with the secret key of the surrogates.
SURROGATE_KEY = "spark.staylens.surrogateKey"


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats ten-word passages of the benchmark, and from which items."""
    found = decontaminate.benchmark_overlap(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout measures of each document and whether the voting rules, taken together, keep it."""
    scored = quality_votes.quality(read_table(spark, base_dir, "documents"))
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return scored.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("p_good") >= quality_votes.KEEP_FROM)).alias("kept"),
        "votes",
        "p_good",
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all web pages, each distinct payload once, and list the records as read back."""
    path = shared_dir(spark, "web-archive", fresh=True)
    pages = read_table(spark, base_dir, "pages")
    web_archive.write_archive(pages, path)
    referred = F.regexp_extract(web_archive.header_field("warc_header", "WARC-Refers-To"), "^<urn:page:(.*)>$", 1)
    return web_archive.list_records(spark, path).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        web_archive.header_field("warc_header", "WARC-Type").alias("record_type"),
        referred.cast(pages.schema["page_id"].dataType).alias("refers_to"),
    )


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without the passages of 50 or more words that an earlier document has."""
    cleaned = repeated_passages.remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_file_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as compressed token files and list them as read back."""
    path = shared_dir(spark, "token-files", fresh=True)
    token_files.write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer_path())
    documents = token_files.read_token_files(spark, path)
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded_and_decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of each document's byte-level ids and of the text decoded from them."""
    path = tokenizer_path("byte_bpe_50k.json")
    encoded = byte_bpe.encode_texts(read_table(spark, base_dir, "documents"), path)
    hashed = encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "ids")
    decoded = byte_bpe.decode_texts(hashed, path)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return phrases.collocations(read_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 4,096 tokens."""
    return packing.pack(packing.token_pieces(read_table(spark, base_dir, "documents"), tokenizer_path()))


def near_copy_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of documents linked by a similarity of 0.9 of their three-word shingles."""
    return jaccard_join.near_classes(read_table(spark, base_dir, "documents"), percent=90, size=3)


def surrogate_key(spark: SparkSession) -> bytes:
    """The session's key.  A session without one gets a random key, so its
    surrogates can't be reversed, but another session makes different ones."""
    if not spark.conf.get(SURROGATE_KEY, None):
        spark.conf.set(SURROGATE_KEY, secrets.token_hex(32))
    return spark.conf.get(SURROGATE_KEY).encode()


def documents_with_surrogates(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced, so that no two
    entities of the corpus become one."""
    return surrogates.replace_distinct(read_table(spark, base_dir, "documents"), surrogate_key(spark))


def attention_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How probable each document is under the attention model and under a
    plain word model, both learned from six sevenths of the documents.  Those
    without an id are learned from."""
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = attention_lm.scores(read_table(spark, base_dir, "documents"), held_out(), tokenizer_path())
    return scored.withColumn("held_out", held_out())
