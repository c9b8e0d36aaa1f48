"""Content-addressed web archive.

An archive is two Parquet tables in one folder.  ``payloads`` holds every
distinct payload once, under its SHA-256 digest.  ``records`` holds, for each
captured page, the exact bytes of its WARC/1.1 record header and HTTP header,
and the digest of its payload.  Joining the two gives the original records
back byte for byte.

Of the records that share a payload the one with the largest page id is the
``response``; the others are ``revisit`` records that refer to it.  A copied
payload may belong to a third of all pages: the copies are found by a partial
aggregation on the digest, so they never meet in one task, and only the
response's row carries the payload into the archive.

Defined results: a null payload is empty; equal payloads include empty ones;
rows that share the largest page id are all responses with the payload stored
once; pages without an id are responses if no page with the payload has one;
null addresses give an empty target header, and line breaks in one are escaped.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: RFC 4648 base32 letters, in the order of their values.
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BASE32_BY_CONV = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1: five hexadecimal digits make four letters."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), _BASE32_BY_CONV, _BASE32)


#: Closes every record of a WARC file.
RECORD_END = b"\r\n\r\n"

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(*lines: Column) -> Column:
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def _one_line(address: Column) -> Column:
    """Line breaks as a URL writes them, so that none can start a header line."""
    return F.replace(F.replace(address, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def _record_id(page: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))


def write_archive(
    pages: DataFrame,
    path: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per row of ``pages`` to the archive folder ``path``."""
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("page_id"), F.col(url).cast("string").alias("url"), body.alias("payload"))
    digests = rows.select(
        "page_id",
        "url",
        F.sha2("payload", 256).alias("digest"),
        F.octet_length("payload").alias("size"),
        base32_sha1(F.col("payload")).alias("sha1"),
    )
    first = digests.groupBy("digest").agg(F.max("page_id").alias("response_id"))
    linked = digests.join(first, "digest")
    is_response = F.col("page_id").eqNullSafe(F.col("response_id"))
    http = _header(
        F.lit("HTTP/1.1 200 OK"),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.col("size")),
    )
    warc = _header(
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(is_response, "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id("page_id")),
        F.concat(F.lit("WARC-Target-URI: "), _one_line(F.coalesce("url", F.lit("")))),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(~is_response, F.lit(f"WARC-Profile: {_SAME_PAYLOAD}")),
        F.when(~is_response, F.concat(F.lit("WARC-Refers-To: "), _record_id("response_id"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("http") + F.when(is_response, F.col("size")).otherwise(0)),
    )
    records = linked.withColumn("http", http).select(
        "page_id", warc.cast("binary").alias("warc_header"), F.col("http").cast("binary").alias("http_header"), "digest"
    )
    records.write.mode("errorifexists").parquet(os.path.join(path, "records"))
    payloads_once(rows, first).write.mode("errorifexists").parquet(os.path.join(path, "payloads"))


def payloads_once(rows: DataFrame, first: DataFrame) -> DataFrame:
    """``digest, payload`` of the responses that ``first`` names.

    Keyed by digest and record, so that the copies of one payload spread out.
    Record ids are never null, so the join and the grouping after it share one
    key, and payloads are shuffled once.
    """
    bodies = rows.select(F.sha2("payload", 256).alias("digest"), _record_id("page_id").alias("record"), "payload")
    responses = first.select("digest", _record_id("response_id").alias("record"))
    once = bodies.join(responses, ["digest", "record"], "left_semi").groupBy("digest", "record")
    return once.agg(F.first("payload").alias("payload")).select("digest", "payload")


def _sound_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Each stored payload, checked against its digest; a damaged one stops the job."""
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")
    payloads = spark.read.parquet(os.path.join(path, "payloads"))
    return payloads.select("digest", F.coalesce(sound, damaged).alias("payload"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The original records: ``page_id, warc_header, http_header, payload``.

    ``concat(warc_header, http_header, payload)`` and ``RECORD_END`` are the
    record of a response; that of a revisit has no payload.
    """
    records = spark.read.parquet(os.path.join(path, "records"))
    return records.join(_sound_payloads(spark, path), "digest").select("page_id", "warc_header", "http_header", "payload")


def list_records(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, warc_header, payload_bytes, payload_digest`` of every record.

    Payloads are read and measured once each, where they lie; only their size
    and digest travel to the records.
    """
    measured = _sound_payloads(spark, path).select(
        "digest",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
    )
    records = spark.read.parquet(os.path.join(path, "records")).select("page_id", "warc_header", "digest")
    return records.join(measured, "digest").drop("digest")


def header_field(header: str, name: str) -> Column:
    """The value of one line of a record header, or null without that line."""
    value = F.regexp_extract(F.col(header).cast("string"), rf"(?m)^{name}: ([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))
