"""Packing: every piece placed once, without gaps, and as tight as plain best-fit."""

import random
from collections import Counter

from staylens.llm.packing import pack, plan, token_pieces
from staylens.llm.token_ids import tokenizer_path


def best_fit(lengths, size):
    """Plain best-fit, longest piece first."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else size) - length)
    return len(rooms)


def assert_gapless(places, size):
    """``places``: (sequence, offset, length)."""
    filled = Counter()
    for sequence, offset, length in sorted(places):
        assert offset == filled[sequence]
        filled[sequence] += length
    assert max(filled.values()) <= size
    return len(filled)


def test_plan_is_as_tight_as_best_fit():
    rng = random.Random(2)
    for _ in range(40):
        lengths = [rng.choice([rng.randrange(1, 101), 37, 50, 100]) for _ in range(rng.randrange(1, 400))]
        slots = plan(Counter(lengths), 100)
        places = []
        for (length, rank, first, offset), after in zip(slots, [*slots[1:], None]):
            stop = after[1] if after and after[0] == length else Counter(lengths)[length]
            places += [(first + i, offset, length) for i in range(stop - rank)]
        assert len(places) == len(lengths)
        assert assert_gapless(places, 100) <= best_fit(lengths, 100) + 1


def test_documents_fill_sequences(spark):
    texts = [None, "", "a b c", "word " * 200, "a b c", "some longer text, " * 9]
    docs = spark.createDataFrame([(k % 50, texts[k % 6], k) for k in range(70)], "doc_id int, text string, offset int")
    rows = pack(token_pieces(docs, tokenizer_path(), 64, keep_ids=True), 64).collect()
    assert sum(r["start"] == 0 for r in rows) == 70
    assert all(r["start"] == 64 * r["piece"] and len(r["ids"]) == 4 * r["length"] for r in rows)
    sequences = assert_gapless([(r["sequence_id"], r["offset"], r["length"]) for r in rows], 64)
    assert sequences <= best_fit([r["length"] for r in rows], 64) + 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert pack(token_pieces(docs, tokenizer_path())).count() == 0
