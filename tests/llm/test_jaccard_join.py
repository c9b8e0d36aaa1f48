"""The similarity join against comparing all pairs."""

import random

import numpy as np
import pytest

from staylens.llm import jaccard_join


def brute_force(docs, percent, size):
    sets = {}
    for key, text in docs:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    component = {k: k for k in sets}

    def find(k):
        while component[k] != k:
            k = component[k]
        return k

    keys = sorted(sets)
    for a in keys:
        for b in keys:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                component[high] = low
    return {k: (len(sets[k]), find(k)) for k in keys}


def made_up_documents(seed):
    """Groups of near copies with more and more changed words, shared
    passages, short texts and exact copies."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(3))
    passage = [word() for _ in range(25)]
    texts = [None, "", "  ", "one", "ONE", "one two", "one two three", "one two three", "x " * 50]
    for _ in range(6):
        base = [word() for _ in range(rng.choice([9, 30, 60, 150]))] + passage * rng.randrange(2)
        for _ in range(25):
            own = list(base)
            for _ in range(rng.randrange(0, 4)):
                own[rng.randrange(len(own))] = rng.choice([word(), base[0], ""])
            texts.append(" ".join(own))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("percent, size, block", [(90, 3, 1024), (80, 5, 1024), (90, 3, 7)])
def test_same_classes_as_all_pairs(spark, monkeypatch, percent, size, block):
    monkeypatch.setattr(jaccard_join, "_BLOCK", block)
    docs = made_up_documents(percent + block)
    frame = spark.createDataFrame([(k, t, k) for k, t in docs + docs[:3]], "doc_id bigint, text string, n int").repartition(3)
    rows = jaccard_join.near_classes(frame, percent, size).collect()
    assert len(rows) == len(docs) + 3
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute_force(docs, percent, size)


def test_empty_table(spark):
    assert jaccard_join.near_classes(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_counting_vectors_never_exceed_the_difference():
    rng = np.random.default_rng(5)
    for n, m in ((0, 3), (40, 60), (2_040, 2_060), (9_000, 30_000)):
        both = rng.integers(0, 1 << 63, n // 2).astype(np.uint64)
        x, y = (np.unique(np.append(both, rng.integers(0, 1 << 63, k - n // 2).astype(np.uint64))) for k in (n, m))
        bound = jaccard_join.least_difference(jaccard_join.wide_counts(x), jaccard_join.wide_counts(y))
        assert bound <= len(np.setxor1d(x, y))
    x, y = (rng.integers(0, 1 << 63, 20_000).astype(np.uint64) for _ in "xy")
    bound = jaccard_join.least_difference(jaccard_join.wide_counts(x), jaccard_join.wide_counts(y))
    assert bound > jaccard_join.difference(20_000, 20_000, 80)


def test_a_common_passage_of_long_texts_brings_no_pairs(spark):
    # Texts of made-up numbers: too long for a short vector to tell them apart.
    rng = np.random.default_rng(3)
    own = [np.unique(rng.integers(0, 1 << 63, 6_000).astype(np.uint64)) for _ in range(40)]
    vectors = [(i, len(x), jaccard_join.wide_counts(x).tobytes()) for i, x in enumerate(own)]
    vectors = spark.createDataFrame(vectors, "id bigint, n bigint, bits binary")
    members = spark.createDataFrame([(7, i, i) for i in range(40)], "key bigint, id bigint, class bigint")
    assert jaccard_join._pairs_between_classes(members, vectors, 80).count() == 0


def test_texts_of_a_key_are_parted_by_size(spark):
    sizes = {1: 90, 2: 100, 3: 111, 4: 124, 5: 200, 6: 200, 7: 1000}
    rows = [(i, n, 5) for i, n in sizes.items()] + [(8, 100, 6), (9, 120, 6)]
    index = spark.createDataFrame(rows, "id bigint, n bigint, key bigint")
    groups = {}
    for row in jaccard_join.parted_by_size(index, 90).collect():
        groups.setdefault(row["key"], []).append(row["id"])
    # 90 of 100 and 100 of 111 may be linked, 111 of 124 may not.
    assert sorted(map(sorted, groups.values())) == [[1, 2, 3], [5, 6]]
