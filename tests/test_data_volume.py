"""Steps over large tables move and hold no more rows than they need."""

import contextlib
import io
import os
import tempfile

from pyspark.sql import functions as F

from staylens.operators import runs
from staylens.plans import inputs, reviews
from staylens.plans.refresh import HostRevenue


def plan_of(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_earlier_nights_outside_a_batch_stay_unread(spark, monkeypatch):
    """Made-up scrapes: the second one is about later nights only."""
    rows = [(1, "2024-05-01", "f", "2024-04-01"), (1, "2024-06-01", "f", "2024-05-02")]
    calendar = spark.createDataFrame(rows, "listing_id bigint, date string, available string, scraped_at string")
    calendar = calendar.select("listing_id", F.to_date("date").alias("date"), "available", F.lit("$9").alias("price"), F.to_timestamp("scraped_at").alias("scraped_at"))
    prices = spark.createDataFrame([(1, 7, 100)], "listing_id bigint, host_id bigint, price int")
    table = HostRevenue(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    table.apply(calendar.where("date < '2024-06-01'"), prices, "a")
    # Reading the first night would fail.
    known, broken = table._known, F.expr("if(date < '2024-06-01', raise_error('read'), state)")
    monkeypatch.setattr(table, "_known", lambda version: known(version).withColumn("state", broken))
    table.apply(calendar.where("date = '2024-06-01'"), prices, "b")
    assert table.read().collect() == [(7, 2, 200)]


def test_texts_are_labelled_once_for_their_words(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    words = reviews._rated_words(inputs.reviews(spark, base), inputs.polarity_words(spark, base))
    assert not [x for x in plan_of(words).splitlines() if "Filter" in x and "regexp_extract_all" in x]


def test_nights_are_added_up_after_the_shuffle(spark, data_dir):
    plan = plan_of(runs.night_states(inputs.clean_calendar(spark, os.path.join(data_dir, "sf0.001"))))
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
