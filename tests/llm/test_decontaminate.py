"""Benchmark passages: positions, items and removal on small made-up texts."""

from staylens.llm import decontaminate
from staylens.llm.decontaminate import benchmark_overlap, remove_benchmark_passages

ITEMS = [
    ("q2", "One two, THREE four five six"),
    ("q10", "four five six seven eight"),
    ("short", "naïve élan"),
    ("blank", " ,;"),
    ("null", None),
    (None, "alpha beta gamma delta"),
    ("q2", "One two, THREE four five six"),
]
DOCS = [
    (1, "start one; two three FOUR five six seven eight nine", 7),
    (2, "a naïve-élan b", None),
    (3, "one two three x four five six", 1),
    (4, None, 1),
    (5, "", 1),
    (6, "say alpha beta gamma delta.", 1),
    (7, "one two three four one two three four", 1),
    (7, "one two three four one two three four", 1),
]


def frames(spark):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string, items int")
    return docs, spark.createDataFrame(ITEMS, "item_id string, text string")


def expected():
    return [
        (1, 10, [1, 2, 3, 4, 5, 6, 7, 8], ["q10", "q2"]),
        (2, 4, [1, 2], ["short"]),
        (3, 7, [], []),
        (4, 0, [], []),
        (5, 0, [], []),
        (6, 5, [1, 2, 3, 4], []),
        (7, 8, [0, 1, 2, 3, 4, 5, 6, 7], ["q2"]),
        (7, 8, [0, 1, 2, 3, 4, 5, 6, 7], ["q2"]),
    ]


def test_overlap(spark):
    found = benchmark_overlap(*frames(spark), n=4).collect()
    assert sorted(tuple(r) for r in found) == expected()


def test_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 40)
    found = benchmark_overlap(*frames(spark), n=4).collect()
    assert sorted(tuple(r) for r in found) == expected()


def test_removal_keeps_other_columns_and_texts(spark):
    docs, items = frames(spark)
    cleaned = remove_benchmark_passages(docs, items, n=4)
    assert cleaned.schema == docs.schema
    texts = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert texts == {
        1: "start  nine",
        2: "a  b",
        3: "one two three x four five six",
        4: None,
        5: "",
        6: "say .",
        7: "",
    }


def test_empty_tables(spark):
    docs, items = frames(spark)
    assert benchmark_overlap(docs.limit(0), items).count() == 0
    assert benchmark_overlap(docs, items.limit(0)).where("size(hit_words) > 0").count() == 0
