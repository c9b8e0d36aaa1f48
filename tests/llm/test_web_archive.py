"""Archive round trip on made-up pages."""

import base64
import hashlib

from staylens.llm.web_archive import (
    base32_sha1,
    header_field,
    list_records,
    payloads_once,
    read_archive,
    write_archive,
)
from pyspark.sql import functions as F

PAGES = [
    (1, "http://a.example/", "<p>same é</p>", "x"),
    (2, None, "<p>same é</p>", "x"),
    (3, "http://b.example/", "<p>own\r\n\r\n</p>", None),
    (4, "http://c.example/", None, "x"),
    (5, "http://d.example/", "", "x"),
    (6, "http://e.example/", "<b/>", "x"),
    (6, "http://e.example/", "<b/>", "x"),
    (None, "http://f.example/", "<i/>", "x"),
]


def test_records_come_back(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string, digest string")
    write_archive(pages, str(tmp_path / "archive"))
    assert spark.read.parquet(str(tmp_path / "archive" / "payloads")).count() == 5
    records = read_archive(spark, str(tmp_path / "archive")).withColumn("sha1", base32_sha1(F.col("payload")))
    rows = records.withColumns(
        {"kind": header_field("warc_header", "WARC-Type"), "refers": header_field("warc_header", "WARC-Refers-To")}
    ).collect()
    html = {p[0]: (p[2] or "").encode() for p in PAGES}
    assert len(rows) == len(PAGES)
    for row in rows:
        assert bytes(row["payload"]) == html[row["page_id"]]
        assert row["sha1"] == base64.b32encode(hashlib.sha1(html[row["page_id"]]).digest()).decode()
        assert f"sha1:{row['sha1']}\r\n" in bytes(row["warc_header"]).decode()
        block = len(row["http_header"]) + (len(row["payload"]) if row["kind"] == "response" else 0)
        assert bytes(row["warc_header"]).endswith(f"Content-Length: {block}\r\n\r\n".encode())
    kinds = {r["page_id"]: (r["kind"], r["refers"]) for r in rows}
    assert kinds == {
        1: ("revisit", "<urn:page:2>"),
        2: ("response", None),
        3: ("response", None),
        4: ("revisit", "<urn:page:5>"),
        5: ("response", None),
        6: ("response", None),
        None: ("response", None),
    }


def test_listed_records_have_size_and_digest_of_their_payload(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string, digest string")
    write_archive(pages, str(tmp_path / "archive"))
    html = {p[0]: (p[2] or "").encode() for p in PAGES}
    rows = list_records(spark, str(tmp_path / "archive")).collect()
    assert sorted(str(r["page_id"]) for r in rows) == sorted(str(p[0]) for p in PAGES)
    for row in rows:
        own = html[row["page_id"]]
        assert row["payload_bytes"] == len(own)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(own).digest()).decode()
        revisit = b"WARC-Type: revisit\r\n" in bytes(row["warc_header"])
        assert revisit == (b"revisit/identical-payload-digest\r\n" in bytes(row["warc_header"]))


def test_address_cannot_add_header_lines(spark, tmp_path):
    # The address is made up for the test.
    rows = [(1, "http://a.example/\r\nWARC-Refers-To: <urn:page:9>\nX: y", "<p/>")]
    write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path / "archive"))
    found = read_archive(spark, str(tmp_path / "archive"))
    fields = found.select(header_field("warc_header", "WARC-Refers-To"), header_field("warc_header", "X"))
    assert tuple(fields.first()) == (None, None)


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    write_archive(pages, str(tmp_path / "archive"))
    assert read_archive(spark, str(tmp_path / "archive")).count() == 0


def test_payloads_are_shuffled_once(spark):
    rows = spark.createDataFrame([(i, b"%d" % (i // 2)) for i in range(40)], "page_id bigint, payload binary")
    first = rows.groupBy(F.sha2("payload", 256).alias("digest")).agg(F.max("page_id").alias("response_id"))
    once = payloads_once(rows, first)
    plan = once._jdf.queryExecution().executedPlan().toString()
    # One for the payloads, two for the digests: grouped, then dealt by record.
    assert plan.count("Exchange hashpartitioning") == 3
    assert sorted(int(r["payload"]) for r in once.collect()) == list(range(20))
