"""Round trips through the sources, on rows built here."""

import datetime as dt
import os
import tempfile

import pytest


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


# Made-up reviews: quoted fields with tabs, doubled quotes and line breaks.
TSV_TEXT = (
    "listing_id\tid\tdate\treviewer_id\treviewer_name\tcomments\n"
    '1\t10\t2020-01-02\t7\tAna\t"Great stay.\nWould come ""again""."\n'
    "2\t11\t2020-01-03\t8\tBen\tPlain text\n"
    '3\t12\t\t9\t\t"tab\there\r\nand CRLF"\n'
    "4\t13\t2020-01-05\t10\tÉmile\t\n"
)


def test_validation_splits_staged_and_quarantine(spark, data_dir):
    from staylens.plans import cleaning as jobs

    base = os.path.join(data_dir, "odd")
    target = fresh()
    report = jobs.validate_calendar(spark, base, target_dir=target)
    valid = report.where("valid").count()
    invalid = report.where("NOT valid").count()
    staged = spark.read.parquet(os.path.join(target, "calendar"))
    quarantine = spark.read.parquet(os.path.join(target, "calendar_quarantine"))
    assert staged.count() == valid and quarantine.count() == invalid
    assert dict(staged.dtypes)["available"] == "boolean"
    assert quarantine.where("reason IS NULL").count() == 0
    report = jobs.validate_listings(spark, base, target_dir=target)
    assert spark.read.parquet(os.path.join(target, "listings")).count() == report.where("valid").count()
    assert spark.read.parquet(os.path.join(target, "listings_quarantine")).count() == report.where("NOT valid").count()
