"""Fixed expected rows for cases that the generated tables hardly hold."""

import datetime as dt
import os
import shutil

import pytest
from staylens.functions import parsing
from staylens.operators import cleaning
from staylens.operators.components import connected_components
from staylens.plans import calendar


def test_superhost_flag_is_exactly_t(spark):
    flags = ["t", "t,", "f", None, ",t"]
    rows = spark.createDataFrame([("a,b", x, "$1", "9%") for x in flags], "space string, host_is_superhost string, price string, host_response_rate string")
    found = cleaning.clean_listings(rows).collect()
    assert [r["host_is_superhost"] for r in found] == [True, False, False, False, False]
    assert found[0]["space"] == "ab"


def test_money_may_stand_in_any_white_space(spark):
    rows = spark.createDataFrame([("\t$5.00 ",), (" $1,250.5\n",), ("$ 7",), ("5 0",), ("",)], "p string")
    assert [None if r[0] is None else float(r[0]) for r in rows.select(parsing.parse_money("p")).collect()] == [5.0, 1250.5, 7.0, None, None]


def test_long_chain_is_one_component(spark):
    links = [(i + d, i) for i in range(1000) for d in (0, 1)]
    found = connected_components(spark.createDataFrame(links, "node int, group int")).collect()
    assert len(found) == 1001 and {r["component"] for r in found} == {0}


def test_rollup_without_booked_nights_has_its_total(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    shutil.copy(os.path.join(source, "listings.parquet"), tmp_path / "listings.parquet")
    nights = spark.read.parquet(os.path.join(source, "calendar.parquet"))
    nights.limit(0).write.parquet(str(tmp_path / "calendar.parquet"))
    rows = calendar.revenue_rollup_city_month(spark, str(tmp_path)).collect()
    assert [(r["level"], r["city"], r["month_start"], r["booked_nights"], r["revenue"]) for r in rows] == [("total", None, None, 0, None)]
