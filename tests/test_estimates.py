"""Jobs without an exact SQL statement, checked against brute force or
against their stated error bounds on the real tables."""

import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from staylens.operators import model
from staylens.plans import calendar, hosts, learning, reviews

SCALES = ["sf0.01", "odd"]


def base(data_dir, scale):
    return os.path.join(data_dir, scale)


def read(data_dir, scale, name, columns=None):
    return pd.read_parquet(os.path.join(data_dir, scale, f"{name}.parquet"), columns=columns)


def current_prices(data_dir, scale):
    listings = read(data_dir, scale, "listings")
    latest = listings.sort_values("last_scraped").groupby("id").tail(1)
    latest = latest[latest["space"].notna()]
    digits = latest["price"].str.replace(r"[^0-9]", "", regex=True)
    price = pd.to_numeric(digits.where(digits != ""), errors="coerce")
    price = price.where(price <= 2**31 - 1)
    return latest.assign(price_int=price)


def rank_ok(values, q, p, error=0.01):
    ordered = sorted(values)
    n = len(ordered)
    positions = [i + 1 for i, v in enumerate(ordered) if v == q]
    return bool(positions) and any(abs(r - p * n) <= error * n + 1 for r in positions)


@pytest.mark.parametrize("scale", SCALES)
def test_busiest_listings_bounds(spark, data_dir, scale):
    got = {r["listing_id"]: r["rows_estimate"] for r in calendar.approx_busiest_listings(spark, base(data_dir, scale)).collect()}
    ids = read(data_dir, scale, "calendar", ["listing_id"])["listing_id"]
    n = len(ids)
    exact = Counter(ids.tolist())
    assert len(got) <= 200
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.005 * n
        assert abs(est - exact[key]) <= 0.001 * n


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_reviewer_estimates(spark, data_dir, scale):
    rv = read(data_dir, scale, "reviews", ["listing_id", "reviewer_id", "date"])
    per_listing = rv.groupby("listing_id")["reviewer_id"].nunique()
    got = {r[0]: r[1] for r in reviews.approx_distinct_reviewers(spark, base(data_dir, scale)).collect()}
    errors = [abs(got[k] - v) / v for k, v in per_listing.items()]
    assert len(got) == len(per_listing)
    assert max(errors) <= 0.25 and sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
    month = pd.to_datetime(rv["date"]).dt.to_period("M").dt.start_time.dt.date
    per_month = rv.assign(m=month).groupby("m")["reviewer_id"].nunique()
    got = {r[0]: r[1] for r in reviews.approx_distinct_guests_by_month(spark, base(data_dir, scale)).collect()}
    errors = [abs(got[k] - v) / v for k, v in per_month.items()]
    assert max(errors) <= 0.25 and sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)


def components_of(edges_by_group):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for nodes in edges_by_group.values():
        for n in nodes:
            find(n)
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    return {n: (min(ms), len(ms)) for ms in members.values() for n in ms}


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_duplicate_clusters_match_union_find(spark, data_dir, scale):
    listings = read(data_dir, scale, "listings")
    snap = listings.sort_values("last_scraped").groupby("id").tail(1)
    groups = defaultdict(list)
    for r in snap.itertuples():
        if isinstance(r.name, str):
            groups[("n", r.host_id, r.name.strip().lower())].append(r.id)
        if pd.notna(r.latitude) and pd.notna(r.longitude):
            groups[("p", r.host_id, round(r.latitude + 0.0, 3), round(r.longitude + 0.0, 3))].append(r.id)
    want = {n: c for n, c in components_of(groups).items() if c[1] >= 2}
    got = {r[0]: (r[1], r[2]) for r in hosts.duplicate_listing_clusters(spark, base(data_dir, scale)).collect()}
    assert got == want
    owners = snap.set_index("id")["host_id"]
    for cluster in {c for c, _ in got.values()}:
        assert len({owners[n] for n, (c, _) in got.items() if c == cluster}) == 1


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_host_name_resolution_merges_only_shared_names_and_places(spark, data_dir, scale):
    got = {r[0]: (r[1], r[2]) for r in hosts.host_name_resolution(spark, base(data_dir, scale)).collect()}
    listings = read(data_dir, scale, "listings")
    snap = listings.sort_values("last_scraped").groupby("id").tail(1)
    assert set(got) == set(snap["host_id"])
    groups = defaultdict(list)
    for r in snap.itertuples():
        if isinstance(r.host_name, str) and pd.notna(r.latitude) and pd.notna(r.longitude):
            name = " ".join(r.host_name.split()).lower()
            groups[(name, round(r.latitude, 3), round(r.longitude, 3))].append(r.host_id)
    want = components_of(groups)
    for host, (person, size) in got.items():
        assert (person, size) == want.get(host, (host, 1))


@pytest.mark.parametrize("scale", SCALES)
def test_late_arrivals_match_a_sequential_scan(spark, data_dir, scale):
    got = reviews.late_review_arrivals(spark, base(data_dir, scale)).toPandas()
    rv = read(data_dir, scale, "reviews", ["id", "date"]).drop_duplicates("id")
    rows = read(data_dir, scale, "review_receipts").merge(rv, left_on="review_id", right_on="id")
    newest = pd.to_datetime(rows.groupby("received_at")["date"].max()).cummax().shift(1)
    days = (rows["received_at"].map(newest) - pd.to_datetime(rows["date"])).dt.days
    assert sorted(got["id"]) == sorted(rows["id"][days >= 30])
    assert sorted(got["days_late"]) == sorted(days[days >= 30].astype(int))


def test_sentiment_model_beats_majority_guess(spark, data_dir):
    report = learning.sentiment_model_accuracy(spark, base(data_dir, "sf0.1")).first()
    assert report["training_reviews"] >= 2000
    assert report["accuracy"] >= 0.65


def test_saved_accuracy_belongs_to_the_saved_model(spark, data_dir, tmp_path):
    path = str(tmp_path / "model")
    learning.fit_review_sentiment(spark, base(data_dir, "sf0.01"), path)
    first = learning.sentiment_model_accuracy(spark, base(data_dir, "sf0.1"), path).first()
    # Read, not trained again: it tells about the small tables.
    assert first["training_reviews"] < 2000 and 0 < first["accuracy"] <= 1


def test_new_reviews_are_scored_by_a_saved_model(spark, data_dir, tmp_path):
    b, path = base(data_dir, "sf0.1"), str(tmp_path / "model")
    rows = {r["id"]: r for r in learning.score_new_reviews(spark, b, save_to=path).collect()}
    reviews = read(data_dir, "sf0.1", "reviews", ["id", "date", "comments"]).drop_duplicates("id")
    new = reviews[pd.to_datetime(reviews["date"]) >= "2024-01-01"]
    assert set(rows) == set(new["id"])
    assert {i for i, r in rows.items() if r["predicted"] == "unknown"} == set(new["id"][new["comments"].isna()])
    targets = dict(map(tuple, model.majority_labels(learning.inputs.review_labels(spark, b)).collect()))
    labelled = [i for i in new["id"][new["comments"].notna()] if i in targets]
    assert sum(rows[i]["predicted"] == targets[i] for i in labelled) >= 0.65 * len(labelled)
    part = learning.inputs.reviews(spark, b).where("date >= '2024-06-01' and comments is not null").limit(500)
    for r in learning.score_reviews(spark, part.select("id", "comments"), path).collect():
        assert r["predicted"] == rows[r["id"]]["predicted"]


def test_sentiment_model_labels_every_review(spark, data_dir):
    b = base(data_dir, "sf0.01")
    first = learning.review_sentiment_model(spark, b)
    rows = first.collect()
    ids = read(data_dir, "sf0.01", "reviews", ["id", "comments"]).drop_duplicates("id")
    assert len(rows) == len(ids)
    null_ids = set(ids[ids["comments"].isna()]["id"])
    for r in rows:
        assert 0.0 <= r["confidence"] <= 1.0
        assert (r["predicted"] == "unknown") == (r["id"] in null_ids)
    again = {r["id"]: r["predicted"] for r in learning.review_sentiment_model(spark, b).collect()}
    assert again == {r["id"]: r["predicted"] for r in rows}
