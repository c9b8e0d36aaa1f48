"""Results kept between batches equal those computed from everything at once."""

import math
import os
import tempfile

import numpy as np
import pytest
from compare import duck_rows, rows_of

from staylens.operators import quantiles
from staylens.plans import calendar, inputs, refresh
from staylens.plans.refresh import HostRevenue
from pyspark.sql import functions as F


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_host_revenue_in_any_order_of_batches(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    want = duck_rows(base, refresh.HOST_REVENUE_REFRESH_SQL)
    prices = inputs.current_listings(spark, base, "host_id", "price").select(
        F.col("id").alias("listing_id"), "host_id", "price"
    )
    rows = inputs.calendar(spark, base)
    part = F.pmod(F.xxhash64("date", "scraped_at"), F.lit(4))
    table = HostRevenue(spark, fresh())
    # The third batch stops half-way, then the job goes on; the first one comes again.
    for i in (2, 0, 3, 1, 2):
        if i == 3:
            with pytest.raises(Exception):
                table.apply(rows.where(part == i), prices.drop("price"), "stopped")
        table.apply(rows.where(part == i), prices, str(i))
    assert rows_of(table.read().collect()) == want


def test_freed_nights_take_their_revenue_away(spark):
    """Made-up scrapes of two nights."""
    row = lambda day, free, at: (1, f"2024-05-0{day}", free, "$9", f"2024-01-0{at} 00:00:00")
    calendar_of = lambda rows: spark.createDataFrame(rows, "listing_id bigint, date string, available string, price string, scraped_at string").withColumns(
        {"date": F.to_date("date"), "scraped_at": F.to_timestamp("scraped_at")}
    )
    table = HostRevenue(spark, fresh())
    prices = spark.createDataFrame([(1, 7, 100)], "listing_id bigint, host_id bigint, price int")
    assert table.read() is None
    table.apply(calendar_of([row(1, "f", 2), row(2, "f", 2)]), prices, "a")
    assert table.read().collect() == [(7, 2, 200)]
    table.apply(calendar_of([row(1, "t", 3), row(2, "t", 1)]), prices, "b")
    assert table.read().collect() == [(7, 1, 100)]
    table.apply(calendar_of([row(2, "t", 4)]), prices, "c")
    assert table.read().collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_quartiles_from_stored_months(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    priced = inputs.clean_calendar(spark, base).where("price is not null")
    months = {}
    for month, price in priced.select(F.trunc("scraped_at", "month"), "price").collect():
        months.setdefault(month, []).append(price)
    target = fresh()
    for _ in range(2):
        # The second run only renews the last month.
        found = calendar.price_quartiles_by_scrape_month(spark, base, target_dir=target)
        rows = sorted(map(tuple, found.collect()))
        assert [r[0] for r in rows] == sorted(months)
        to_date = []
        for month, n, *rest in rows:
            to_date += months[month]
            for prices, count, cuts in ((months[month], n, rest[:3]), (to_date, rest[3], rest[4:])):
                assert count == len(prices) and cuts == sorted(cuts)
                ordered = np.sort(prices)
                for p, cut in zip((0.25, 0.5, 0.75), cuts):
                    low, high = np.searchsorted(ordered, cut, "left") + 1, np.searchsorted(ordered, cut, "right")
                    assert low <= high and max(low - p * count, p * count - high, 0) <= 0.01 * count + 1


def test_a_new_month_leaves_the_stored_ones_alone(spark):
    target = fresh()
    for month, prices in (("2024-01", range(100)), ("2024-02", range(100, 300)), ("2024-02", range(200, 400))):
        rows = spark.createDataFrame([(month, p) for p in prices], "m string, price int")
        quantiles.store_summaries(rows, "m", "price", target, 2000)
    stored = quantiles.read_summaries(spark, target)
    found = quantiles.running_quantiles(stored, "m", (0.5,), ("q",), "n", "n_to_date").orderBy("m").collect()
    assert [(r["n"], r["n_to_date"]) for r in found] == [(100, 100), (200, 300)]
    assert math.isclose(found[0]["q"], 50, abs_tol=2) and math.isclose(found[1]["q_to_date"], 250, abs_tol=3)
