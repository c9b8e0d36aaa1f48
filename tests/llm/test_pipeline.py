"""The corpus pipeline on odd rows made up for the test."""

import random

import corpus_pipeline

def made_up_documents():
    rng = random.Random(9)
    word = lambda: "".join(rng.choice(["ba", "ne", "ti", "or", "um"]) for _ in range(rng.randrange(1, 5)))
    plain = [" ".join(word() for _ in range(70)) + "." for _ in range(12)]
    odd = [None, "", "too short", "### $$$ " * 40, plain[3], plain[3] + " End", "x" * 5000]
    texts = [*plain, *odd, plain[5] + " what is the highest mountain in the northern part of that old country then"]
    texts += ["Please write to sam.poe4@mail1.example.com about it, " + plain[6][::-1]]
    return [(i, t, None if i % 4 else "en", "s", len(t or ""), i) for i, t in enumerate([*texts, None])]


def test_stages(spark, tmp_path):
    schema = "doc_id bigint, text string, lang string, source string, n_chars int, id bigint"
    docs = spark.createDataFrame([*made_up_documents(), (None, None, None, None, None, None)], schema)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items = [("q", "What is the highest mountain in the northern part of that old country?"), (None, None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "id"], name
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(range(12)) <= set(texts) and not {13, 14, 15, 16, 17} & set(texts)
    assert not any("highest mountain" in (t or "") or "sam.poe4" in (t or "") for t in texts.values())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == set(texts)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
