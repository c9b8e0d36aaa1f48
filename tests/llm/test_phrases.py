"""Collocations against plain counting; all texts are made up for the test."""

import random
import re
from collections import Counter

import numpy as np

from staylens.llm import phrases
from staylens.llm.phrases import PhraseTrie, collocations


def expected(rows, least, top, inside):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            found = counts.setdefault(lang or "und", Counter())
            found.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        lines = []
        for p, a in candidates.items():
            if any(len(q) == 3 and len(p) == 2 and p in (q[:2], q[1:]) and 100 * b >= inside * a for q, b in candidates.items()):
                continue
            cuts = [(10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            lines.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(lines)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


def made_up_rows(n=400):
    rng = random.Random(4)
    words = ["new", "New", "york", "city", "the", "of", "é", "\x00", "ça", "a b", "x" * 50]
    rows = []
    for i in range(n):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n"]) for _ in range(rng.randrange(60)))
        rows.append((rng.choice(["en", "de", None, "und"]), text + "New York City " * rng.randrange(3)))
    return [*rows, ("en", None), ("en", ""), (None, "y" * 100_000), rows[0], rows[0]]


def test_equals_plain_counting(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, rank int, w1 string").repartition(5)
    for top, inside in ((2000, 50), (7, 90)):
        found = collocations(docs, top=top, inside_percent=inside)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == expected(rows, 10, top, inside)


def test_trie_gives_back_every_count():
    rng = np.random.default_rng(2)
    trie, total, plain = PhraseTrie(burst=50), Counter(), Counter()
    for _ in range(30):
        words = rng.zipf(1.5, (3, 300)) % 1000 + 2
        keys = words[0] << 42 | words[1] << 21 | words[2]
        plain.update(keys.tolist())
        trie.add(keys)
        assert trie.size == sum(map(len, trie.containers)) and trie.starts == sorted(set(trie.starts))
        for run, counts in trie.spill(1000):
            assert (np.diff(run) > 0).all()
            total.update(dict(zip(run.tolist(), counts.tolist())))
        assert trie.size <= 1000
    for run, counts in trie.spill(0):
        total.update(dict(zip(run.tolist(), counts.tolist())))
    assert total == plain and trie.size == 0


def test_small_blocks_and_memory_give_the_same_counts(monkeypatch):
    texts = [t.encode() for _, t in made_up_rows(100) if t]
    found = []
    for held, block in ((0, 7), (10**6, 10**6)):
        monkeypatch.setattr(phrases, "_BLOCK", block)
        counter, counts = phrases._Counter((1, 2, 3), np.full(phrases._FILTER_BITS // 8, 255, np.uint8)), Counter()

        def spilled(keep=0):
            for part in counter.spill(keep):
                counts.update({tuple(r.values())[:4]: r["count"] for r in part.to_pylist()})

        for tokens, own in phrases._blocks(texts):
            counter.add("en", tokens, own)
            spilled(held)
            if held == 0:
                counter.forget()
        spilled()
        found.append(counts)
    assert found[0] == found[1]


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_first_pass_adds_up_pairs_without_their_words(spark):
    texts = spark.createDataFrame([("en", "so it goes. so it"), ("en", "it goes"), ("fr", "so it")], "lang string, text string")
    runs = phrases.pair_counts(texts)
    assert dict(runs.dtypes) == {"pair": "bigint", "count": "bigint"}
    assert sorted(r[0] for r in runs.groupBy("pair").sum("count").select("sum(count)").collect()) == [1, 2, 2]


def test_filters_find_frequent_phrases_and_few_others(spark):
    texts = spark.createDataFrame([("en", "so it goes on. so it"), ("en", "so it goes"), ("fr", "so it")], "lang string, text string").repartition(3)
    pairs = phrases._filter(phrases.pair_counts(texts), 2)
    triples = phrases._filter(phrases.pair_counts(texts, spark.sparkContext.broadcast(pairs)), 2)
    set_bits = lambda bits: int(np.bitwise_count(np.frombuffer(bits, np.uint8)).sum())
    assert (set_bits(pairs), set_bits(triples)) == (2, 1)
    send = spark.sparkContext.broadcast
    runs = phrases.phrase_runs(texts, send(pairs), send(triples)).where("w3 is not null")
    assert {tuple(r)[:4] for r in runs.collect()} == {("en", "so", "it", "goes")}
