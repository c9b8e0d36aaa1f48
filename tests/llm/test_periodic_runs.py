"""Runs against trying every period; all texts are made up for the test."""

import random

import numpy as np

from staylens.llm.periodic_runs import WaveletTree, collapse_runs, find_runs


def tried(words):
    """Every maximal stretch by its definition."""
    n, found = len(words), {}
    for period in range(1, n // 3 + 1):
        i = 0
        while i + period < n:
            end = i
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - i >= max(24, 3 * period) and end > i:
                found.setdefault((i, end + period), period)
            i = max(end, i) + 1
    return sorted((start, period, end - start) for (start, end), period in found.items())


def made_up_texts(count=250):
    rng = random.Random(8)
    texts = [[], [b"x"], [b"x"] * 23, [b"x"] * 24, [b"x"] * 700, [b"a", b"b"] * 12]
    for _ in range(count):
        letters = [bytes([c]) for c in b"abcdefghijklmnop"[: rng.choice([2, 3, 16])]]
        words = []
        for _ in range(rng.randrange(1, 5)):
            root = rng.choices(letters, k=rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 40]))
            if rng.random() < 0.3:
                root = root + root + rng.choices(letters, k=1)
            long = (root * 8)[: int(len(root) * rng.uniform(1, 7))]
            words += long + rng.choices(letters, k=rng.randrange(5))
        texts.append(words)
    return texts


def test_equals_trying_every_period():
    texts = made_up_texts()
    for part in (texts, texts[:7], texts[40:41]):
        for words, runs in zip(part, find_runs(part), strict=True):
            assert [(s, p, n) for s, n, p in runs.tolist()] == tried(words)


def test_wavelet_tree():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 100, 200)
    tree = WaveletTree(values)
    first = rng.integers(0, 199, 500)
    end = first + 1 + rng.integers(0, 200 - first)
    limit = rng.integers(0, 300, 500)
    below = [int((values[a:b] < x).sum()) for a, b, x in zip(first, end, limit)]
    assert tree.below(first, end, limit).tolist() == below
    rank = rng.integers(0, end - first)
    assert tree.ranked(first, end, rank).tolist() == [int(np.sort(values[a:b])[k]) for a, b, k in zip(first, end, rank)]


def test_rows(spark):
    line = "one two three four five six seven eight nine "
    texts = [None, "", "a  b\n c", "x " * 50_000, f"so {line * 4}ends", f"so {line * 4}ends", line * 2]
    docs = spark.createDataFrame([(i % 6, t, "r") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    rows = [(r["text"], [tuple(x) for x in r["runs"]]) for r in collapse_runs(docs).collect()]
    assert rows[:4] == [("", []), ("", []), ("a b c", []), ("x", [(0, 50_000, 1)])]
    assert rows[4] == rows[5] == (f"so {line}ends", [(1, 36, 9)])
    assert rows[6] == ((line * 2).strip(), [])
    assert collapse_runs(docs.limit(0)).count() == 0
