"""Passage removal against a brute-force comparison of all windows."""

import random

from staylens.llm.repeated_passages import remove_repeated_passages


def brute_force(docs, window):
    first = {}
    for key, text in sorted((d for d in docs if d[0] is not None), key=lambda d: d[0]):
        words = (text or "").split()
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i : i + window]), key)
    result = []
    for key, text in docs:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - window + 1):
            if key is not None and first[tuple(words[i : i + window])] < key:
                gone.update(range(i, i + window))
        result.append((key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(result, key=str)


def made_up_documents():
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefgh") + rng.choice("xyz")
    passages = [[word() for _ in range(n)] for n in (12, 13, 20, 60)]
    docs = [(0, None), (1, ""), (2, "one"), (None, " ".join(passages[3]))]
    for key in range(3, 60):
        words = []
        for _ in range(rng.randrange(1, 5)):
            words += [word() for _ in range(rng.randrange(0, 30))]
            passage = rng.choice(passages)
            cut = rng.randrange(0, 6)
            words += passage[cut : len(passage) - rng.randrange(0, 3)]
        docs.append((key, " ".join(words)))
    docs += [(70, docs[10][1]), (71, docs[10][1]), (72, "a a " * 40), (73, "a a " * 30), docs[20]]
    return docs


def test_same_as_comparing_all_windows(spark):
    docs = made_up_documents()
    frame = spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id bigint, text string, start int").repartition(4)
    for window, seed in ((12, 6), (12, 9), (12, 12)):
        found = remove_repeated_passages(frame, window, seed).collect()
        assert sorted((tuple(r) for r in found), key=str) == brute_force(docs, window)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id bigint, text string")
    assert remove_repeated_passages(frame).collect() == []
