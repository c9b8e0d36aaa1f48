"""Neighbours, expected prices and demand against brute force and plain guesses."""

import math
import os
import statistics

import numpy as np
import pytest

from staylens.operators.forecast import monthly_forecast
from staylens.operators.nearest import nearest_in_group
from staylens.operators.price_model import expected_values
from staylens.plans import market
from pyspark.sql import functions as F


def all_pairs(rows, k):
    """Every row's k nearest others of its group, by comparing all of them."""
    found = set()
    groups = {}
    for r in rows:
        if None not in r[1:4]:
            groups.setdefault(r[1], []).append(r)
    for members in groups.values():
        ids = np.array([r[0] for r in members])
        la, lo = np.radians([[r[2], r[3]] for r in members]).T
        for i in range(len(ids)):
            part = np.sin((la - la[i]) / 2) ** 2 + np.cos(la[i]) * np.cos(la) * np.sin((lo - lo[i]) / 2) ** 2
            distance = np.round(2 * 6371 * np.arcsin(np.minimum(1, np.sqrt(part))), 9)
            order = [j for j in np.lexsort([ids, distance]) if j != i][:k]
            found |= {(int(ids[i]), n, int(ids[j]), round(float(distance[j]), 6)) for n, j in enumerate(order, 1)}
    return found


def test_neighbours_of_crowded_and_lonely_places(spark):
    """Made-up places: a tower with many units, a dense quarter, a village,
    other continents, both sides of the date line, and the poles."""
    rng = np.random.default_rng(3)
    places = [(10.0, 20.0)] * 300
    places += [(50 + a, 8 + b) for a, b in rng.uniform(0, 0.01, (500, 2))]
    places += [(50.3 + a, 8.5 + b) for a, b in rng.uniform(0, 0.2, (30, 2))]
    places += [(-33.0, 151.0), (89.999, 10.0), (89.999, -170.0), (-90.0, 0.0), (1.0, 179.9999), (1.0, -179.9999), (None, 3.0)]
    rows = [(i * 7 % 1009, ["a", "b", None][(i % 40 == 0) + (i % 97 == 5)], *map(lambda x: None if x is None else float(x), p), i) for i, p in enumerate(places)]
    rows += [(2000 + i, "small", 1.0 + i, 2.0, i) for i in range(3)] + [(3000, "alone", 5.0, 5.0, 0)]
    docs = spark.createDataFrame(rows, "id int, grp string, lat double, lon double, price int")
    for k in (1, 5):
        near = nearest_in_group(docs, "id", "lat", "lon", ["grp"], k, keep=["price"])
        found = {(r["id"], r["rank"], r["neighbour"]["id"], round(r["distance_km"], 6)) for r in near.collect()}
        assert found == all_pairs(rows, k)
    assert nearest_in_group(docs.limit(0), "id", "lat", "lon", ["grp"], 5).count() == 0


def test_expected_prices_beat_the_median(spark, data_dir):
    rows = market.expected_listing_price(spark, os.path.join(data_dir, "sf0.1")).collect()
    assert len(rows) == len({r["listing_id"] for r in rows}) and all(r["expected_price"] > 0 for r in rows)
    priced = [r for r in rows if r["price"]]
    guess = statistics.median(r["price"] for r in priced if r["listing_id"] % 5)
    held_out = [r for r in priced if r["listing_id"] % 5 == 0]
    error = sum(abs(math.log(r["expected_price"] / r["price"])) for r in held_out)
    assert error <= 0.88 * sum(abs(math.log(guess / r["price"])) for r in held_out)


def test_expected_prices_of_odd_rows(spark):
    rows = [(i, 100 * (1 + i % 3), ["x", "", None][i % 3], None if i % 4 else i % 3, None) for i in range(60)]
    rows += [(100, None, "new place", None, 1), (101, 0, "x", 2, None)]
    df = spark.createDataFrame(rows, "id int, price int, place string, rooms int, never int")
    ask = lambda learned: expected_values(df, "price", learned, ["place"], ["rooms", "never"], "expected").collect()
    made = {r["id"]: r["expected"] for r in ask(F.col("id") < 50)}
    assert len(made) == len(rows) and min(made.values()) > 0
    assert abs(made[51] - 100) < 15 and abs(made[52] - 200) < 30 and abs(made[53] - 300) < 45
    assert made == {r["id"]: r["expected"] for r in ask(F.col("id") < 50)}
    assert all(r["expected"] is None for r in ask(F.lit(False)))


def test_demand_forecast_beats_last_year(spark, data_dir):
    rows = market.city_demand_forecast(spark, os.path.join(data_dir, "sf0.1")).collect()
    cities = {r["city"] for r in rows}
    assert len(rows) == 24 * len(cities) == len({(r["city"], r["month_start"]) for r in rows})
    assert all(r["forecast"] >= 0 for r in rows)
    past = [r for r in rows if r["actual"] is not None]
    assert len(past) == 12 * len(cities)
    years = {(r["city"], r["month_start"]): r["actual"] for r in past}
    reviews = market.inputs.reviews(spark, os.path.join(data_dir, "sf0.1")).dropDuplicates(["id"])
    snapshot = market.inputs.listing_snapshot(spark, os.path.join(data_dir, "sf0.1"), "city")
    counted = reviews.join(snapshot, reviews.listing_id == snapshot.id).groupBy("city", F.trunc("date", "month").alias("m")).count()
    counts = {(r["city"], r["m"]): r["count"] for r in counted.collect()}
    assert all(counts.get(key, 0) == value for key, value in years.items())
    before = lambda r: counts.get((r["city"], r["month_start"].replace(year=r["month_start"].year - 1)), 0)
    assert sum(abs(r["forecast"] - r["actual"]) for r in past) <= 0.75 * sum(abs(before(r) - r["actual"]) for r in past)


def test_forecast_follows_trend_and_season(spark):
    """Made-up counts: steady growth with a high season, a group that has just
    started, one that ended, and one without a name."""
    value = lambda t: round(1000 * 1.02**t * (1.5 if t % 12 in (6, 7) else 1))
    rows = [("grows", f"{2018 + t // 12}-{t % 12 + 1:02}-01", value(t)) for t in range(72)]
    rows += [("new", "2023-11-01", 5), ("ended", "2018-03-01", 4), (None, "2022-05-01", 7)]
    counts = spark.createDataFrame(rows, "city string, m string, n int").withColumn("m", F.to_date("m"))
    found = monthly_forecast(counts, "city", "m", "n").collect()
    assert len(found) == 4 * 24
    for r in found:
        t = (r["m"].year - 2018) * 12 + r["m"].month - 1
        assert (r["actual"] is None) == (t >= 72) and r["forecast"] >= 0
        if r["city"] == "grows":
            assert r["forecast"] == pytest.approx(value(t), rel=0.2)
            assert r["actual"] in (None, value(t))
    assert all(r["forecast"] == 0 for r in found if r["city"] == "new" and r["actual"] is not None)
    assert monthly_forecast(counts.limit(0), "city", "m", "n").count() == 0
