"""Operators checked against brute-force versions on rows built here."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Row

from staylens.functions import parsing
from staylens.operators import components, quantiles


def lower_quantile(values, p):
    ordered = sorted(values)
    n = len(ordered)
    for i, v in enumerate(ordered, start=1):
        if i >= p * n:
            return v
    return None


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g in ["a", "b", None, "hot"]:
        size = 3000 if g == "hot" else rng.randint(1, 40)
        for _ in range(size):
            # Values span several 16-bit buckets, include negatives and NULLs.
            v = rng.choice([None, rng.randint(-200000, 300000), rng.randint(0, 50), 2**31 - 1])
            rows.append((g, v))
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r["g"]: r for r in quantiles.exact_quantiles(df, "v", (0.25, 0.5, 0.75), by=["g"], count_name="n").collect()}
    for g in ["a", "b", None, "hot"]:
        vals = [v for k, v in rows if k == g and v is not None]
        if not vals:
            assert g not in got
            continue
        assert got[g]["n"] == len(vals)
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            assert got[g][name] == lower_quantile(vals, p), (g, p)


def test_exact_quantiles_global_and_empty(spark):
    df = spark.createDataFrame([(v,) for v in [5, 1, 4, 2, 3]], "v int")
    row = quantiles.exact_quantiles(df, "v", (0.25, 0.5, 0.75)).collect()
    assert [tuple(r) for r in row] == [(2, 3, 4)]
    empty = spark.createDataFrame([(None,)], "v int")
    assert [tuple(r) for r in quantiles.exact_quantiles(empty, "v").collect()] == [(None, None, None)]


def test_approx_quantiles_within_rank_error(spark):
    rng = random.Random(3)
    vals = [rng.randint(0, 10000) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    row = quantiles.approx_quantiles(df, "v", (0.25, 0.5, 0.75), 0.01).first()
    ordered = sorted(vals)
    n = len(vals)
    for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
        q = row[name]
        assert q in set(vals)
        lo = ordered.index(q) + 1
        hi = n - ordered[::-1].index(q)
        assert min(abs(r - p * n) for r in (lo, hi)) <= 0.01 * n + 1 or lo <= p * n <= hi


def union_find(members):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = defaultdict(list)
    for node, group in members:
        find(node)
        by_group[group].append(node)
    for nodes in by_group.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {n: find(n) for n in parent}
    smallest = defaultdict(lambda: None)
    for n, c in comp.items():
        smallest[c] = n if smallest[c] is None else min(smallest[c], n)
    return {n: smallest[c] for n, c in comp.items()}


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    # A long chain (many rounds), a big hub group and random small groups.
    members = [(i, f"chain{i}") for i in range(30)] + [(i + 1, f"chain{i}") for i in range(30)]
    members += [(100 + i, "hub") for i in range(200)]
    members += [(rng.randint(300, 400), f"g{rng.randint(0, 40)}") for _ in range(150)]
    members += [(999, "alone")]
    df = spark.createDataFrame(members, "node long, group string")
    got = {r["node"]: (r["component"], r["component_size"]) for r in components.connected_components(df).collect()}
    want = union_find(members)
    sizes = Counter(want.values())
    assert {n: c for n, (c, _) in got.items()} == want
    assert all(size == sizes[want[n]] for n, (_, size) in got.items())


@pytest.mark.parametrize(
    "text, price, percent, money",
    [
        ("$1,250.00", 125000, None, 1250.00),
        ("$25,000,000.00", None, None, 25000000.00),
        ("$0.00", 0, None, 0.0),
        ("", None, None, None),
        (None, None, None, None),
        ("95%", 95, 95, None),
        (" 87% ", 87, 87, None),
        ("99.5%", 995, 99, None),
        ("N/A", None, None, None),
        ("$12.5", 125, None, 12.5),
        ("$1.234", 1234, None, None),
    ],
)
def test_parsing(spark, text, price, percent, money):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(
        parsing.parse_price("t").alias("p"),
        parsing.parse_percent("t").alias("r"),
        parsing.parse_money("t").alias("m"),
        parsing.parse_flag("t").alias("f"),
    ).first()
    assert row["p"] == price
    if percent is not None or text in (None, "N/A", ""):
        assert row["r"] == percent
    assert (None if row["m"] is None else float(row["m"])) == money
    assert row["f"] is False


def test_flag_is_exact(spark):
    df = spark.createDataFrame([("t",), ("T",), ("true",), ("",), (None,), ("f",)], "a string")
    assert [r[0] for r in df.select(parsing.parse_flag("a")).collect()] == [True, False, False, False, False, False]


def test_dedupe_rows_counts_copies(spark):
    from staylens.operators.snapshots import dedupe_rows

    df = spark.createDataFrame([Row(id=1, t="a"), Row(id=1, t="a"), Row(id=2, t=None)])
    got = sorted(map(tuple, dedupe_rows(df, ["id"]).collect()))
    assert got == [(1, "a", 2), (2, None, 1)]
