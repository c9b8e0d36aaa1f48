"""Text measures against plain counting, and the estimated votes."""

import random
from collections import Counter

from staylens.llm.quality_votes import KEEP_FROM, estimate, keep_good, quality, text_signals

TEXTS = [
    None,
    "",
    " \n\t ",
    "a b c d e f a b c d e",
    "x x x x x x x",
    "line é\nline é\n\nother | #1\n \nline é",
    "LOUD!! WORDS!!",
    "word " * 3000,
    "a b c d e f a b c d e",
]


def counted(text):
    words = (text or "").split()
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if x.strip()]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), len("".join(words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, votes string")
    rows = text_signals(docs).collect()
    assert {r[0]: tuple(r)[1:6] for r in rows} == {i: counted(t) for i, t in enumerate(TEXTS)}


def test_quality_gives_every_row_a_probability(spark):
    docs = spark.createDataFrame([(i % 7, t) for i, t in enumerate(TEXTS)], "doc_id int, text string")
    rows = quality(docs).collect()
    assert len(rows) == len(TEXTS)
    assert all(0 <= r["p_good"] <= 1 for r in rows)
    assert quality(docs.limit(0)).count() == 0


def test_no_rule_rejects_alone_and_agreeing_rules_do():
    # The first rule is often wrong, the third and the eighth find the same damage.
    counts = {"ggggggggg": 9000, "bgggggggg": 900, "ggbggggbg": 600, "ggggbbbgb": 300, "gggbggggg": 20, "bgbggggbg": 60}
    for size in (1, 1000):
        found = estimate({p: n * size for p, n in counts.items()})
        assert min(found["ggggggggg"], found["bgggggggg"], found["gggbggggg"]) > 0.9
        assert max(found["ggbggggbg"], found["ggggbbbgb"], found["bgbggggbg"]) < 0.01


def test_one_odd_trait_is_outvoted_and_damage_is_not(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    prose = [" ".join(word() for _ in range(80)) for _ in range(200)]
    table = prose[0] + " |||| |||| |||| ||||"
    texts = [*prose, table, *[t.replace(" ", "### ") for t in prose[:30]], *[f"{word()} " * 300 for _ in range(20)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r["doc_id"] for r in keep_good(docs).collect()} == set(range(201))


def test_good_rows_keep_their_columns(spark):
    texts = TEXTS + [" ".join(f"word{chr(97 + (i * j) % 26)}{chr(97 + j % 25)}" for j in range(60)) for i in range(30)]
    texts += ["word### " * 60] * 3
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, n_words string")
    kept = keep_good(docs)
    assert kept.schema == docs.schema
    good = {r["doc_id"] for r in quality(docs).where(f"p_good >= {KEEP_FROM}").collect()}
    assert {r["doc_id"] for r in kept.collect()} == good
    assert 20 in good and len(texts) - 1 not in good
