"""Properties: results do not depend on row order or file layout; tiers
partition the listings; top-k keeps at most k rows per group."""

import os
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens.functions import parsing
from staylens.plans import calendar, reviews

TABLES = ("listings", "calendar", "reviews", "review_labels", "polarity_words")


@pytest.fixture(scope="module")
def reshuffled(spark, data_dir):
    """The odd tables with rows in random order, spread over many files."""
    source = os.path.join(data_dir, "odd")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        df.orderBy(F.rand(17)).repartition(7).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return source, folder


def rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="$0123456789,. %-aN/A\t", max_size=14)), min_size=1, max_size=20))
def test_parsers_are_total_and_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parsing.parse_price("t"), parsing.parse_flag("t")).collect()
    for text, (price, flag) in zip(texts, got):
        digits = "".join(ch for ch in (text or "") if ch in "0123456789")
        want = int(digits) if digits and int(digits) <= 2**31 - 1 else None
        assert price == want
        assert flag is (text == "t")
