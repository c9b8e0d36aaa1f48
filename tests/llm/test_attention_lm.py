"""The attention model: its gradient, its probabilities, and held-out texts it learns to predict."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from staylens.llm import attention_lm as lm
from staylens.llm.token_ids import tokenizer_path


def small_model(seed=0):
    rng = np.random.default_rng(seed)
    texts = [np.append(rng.integers(2, 400, n), 1).astype(np.uint16) for n in (0, 5, 16, 31, 700)]
    ids = np.concatenate(texts)
    pairs, number = np.unique(ids[:-1].astype(np.int64) << 16 | ids[1:], return_counts=True)
    vocabulary = lm.Vocabulary(np.bincount(ids, minlength=500).astype(float), pairs[::2], number[::2])
    weights = {k: v + rng.normal(0, 0.2, v.shape).astype(np.float32) for k, v in lm.start_weights().items()}
    return vocabulary, weights, texts


def test_gradient():
    vocabulary, weights, texts = small_model()
    weights = {k: v.astype(np.float64) for k, v in weights.items()}
    ids, before = lm._before(texts)
    at, inside, _ = lm.windows(texts)
    read, target, scored = vocabulary.symbol[before[at]], vocabulary.target[ids[at[:, 16:]]], inside[:, 16:]
    prior = vocabulary.prior[before[at[:, 16:]].ravel()]

    def loss():
        scores, _ = lm.forward(weights, prior, read, inside)
        own = np.log(scores[np.arange(len(scores)), target.ravel()] / scores.sum(1))
        return -(own * scored.ravel()).sum() / scored.sum()

    found = lm.gradient(weights, prior, read, inside, target, scored)
    rng = np.random.default_rng(1)
    for name, array in weights.items():
        for _ in range(5):
            place = tuple(rng.integers(0, s) for s in array.shape)
            before_, step = array[place], 1e-4
            array[place] = before_ + step
            high = loss()
            array[place] = before_ - step
            assert math.isclose((high - loss()) / (2 * step), found[name][place], rel_tol=0.02, abs_tol=1e-5), name
            array[place] = before_


def test_next_ids_sum_to_one():
    vocabulary, weights, texts = small_model()
    for stem in (texts[1][:-1], texts[4][:40]):
        every = [np.append(stem, i).astype(np.uint16) for i in range(500)]
        longer = 10 ** lm.log_probabilities(vocabulary, weights, every)
        assert math.isclose(longer.sum(), 10 ** lm.log_probabilities(vocabulary, weights, [stem])[0], rel_tol=1e-3)


def test_rounds_together_learn_from_every_id(monkeypatch):
    vocabulary, weights, texts = small_model()
    learned = []

    def gradient(w, prior, read, seen, target, scored):
        learned.extend(target[scored])
        return {k: np.zeros_like(x) for k, x in w.items()}

    monkeypatch.setattr(lm, "gradient", gradient)
    for turn in range(2):
        lm.train(vocabulary, weights, [texts, texts[3:]], turn, 2)
    assert Counter(learned) == Counter(vocabulary.target[np.concatenate([*texts, *texts[3:]])])


def made_up_documents():
    rng = random.Random(4)
    sentence = lambda: " ".join([rng.choice(["the cat", "A dog"]), rng.choice(["sees", "hears"]), rng.choice(["it", "them"])])
    return [(i, ". ".join(sentence() for _ in range(rng.randrange(1, 30)))) for i in range(200)] + [(200, None), (201, "")]


def test_scores(spark):
    docs = made_up_documents()
    frame = spark.createDataFrame([(k, t, 1.0) for k, t in docs], "doc_id int, text string, score double").repartition(3)
    rows = {r["doc_id"]: r for r in lm.scores(frame, F.col("doc_id") % 7 == 2, tokenizer_path()).collect()}
    assert len(rows) == len(docs)
    tokens = {k: [*(t or "").lower().split(), None] for k, t in docs}
    counts = Counter(w for k, own in tokens.items() if k % 7 != 2 for w in own)
    total = sum(counts.values())
    for k, own in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        row = rows[k]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)
    held = [rows[k] for k in tokens if k % 7 == 2]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_scores_do_not_depend_on_how_many_pairs_are_sent(spark, monkeypatch):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(300)]
    docs = [(i, " ".join(rng.choices(words, k=60))) for i in range(60)]
    frame = spark.createDataFrame(docs, "doc_id int, text string").coalesce(1)

    def found():
        parts = lm.model_scores(frame, F.col("doc_id") % 7 == 2, tokenizer_path())
        return {r[0]: r[1] for r in parts.groupBy("doc_id").agg(F.sum("score")).collect()}

    everything = found()
    for most in (200, 0):
        monkeypatch.setattr(lm, "PAIRS", most)
        fewer = found()
        assert all(math.isclose(everything[k], fewer[k], rel_tol=1e-4) for k in everything)


def test_rows_with_equal_or_missing_ids_stay_apart(spark):
    rows = [(1, "one two three"), (1, "one two three"), (1, "four"), (None, "one"), (None, None), (3, "two one")]
    frame = spark.createDataFrame(rows, "doc_id int, text string").repartition(2)
    found = lm.scores(frame, F.col("doc_id") == 3, tokenizer_path()).collect()
    assert Counter((r["doc_id"], r["n_tokens"]) for r in found) == Counter((k, len((t or "").split()) + 1) for k, t in rows)
    same = [r["score"] for r in found if r["n_tokens"] == 4]
    assert math.isclose(same[0], same[1], rel_tol=1e-6)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id int, text string")
    assert lm.scores(frame, F.lit(False), tokenizer_path()).count() == 0


def test_the_targets_group_is_enough_for_its_probability():
    vocabulary, weights, texts = small_model()
    ids, before = lm._before(texts)
    at, inside, _ = lm.windows(texts)
    read, target = vocabulary.symbol[before[at]], vocabulary.target[ids[at[:, 16:]]].ravel()
    prior = vocabulary.prior[before[at[:, 16:]].ravel()]
    every, hidden = lm.forward(weights, prior, read, inside)
    groups, members, order, _ = lm._choices(weights, prior, hidden, target)
    right, place = target[order], np.arange(len(order))
    found = groups[place, right // 16] * members[place, right % 16]
    assert groups.shape[1] + members.shape[1] == 32
    assert np.allclose(found, every[order, right], rtol=1e-4)
    assert np.allclose(every.sum(1), 1, rtol=1e-4)
