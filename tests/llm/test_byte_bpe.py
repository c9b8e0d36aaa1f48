"""Byte-level BPE against the tokenizers library."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from staylens.llm import byte_bpe
from staylens.llm.byte_bpe import ByteBpe, decode_texts, encode_texts
from staylens.llm.token_ids import tokenizer_path

PATH = tokenizer_path("byte_bpe_50k.json")

TEXTS = [
    None,
    "",
    "   \n\n \t x",
    "Hello world, it's 2024! He'll   say  so\x1c\x85.",
    "aaaaaaaaaaaaa aaaa" * 40,
    "naïve Straße Привет 你好 🎉🎉 é",
    "<|endoftext|> in a text<|endoftext|><|end",
    "newer letters \U00016ea0\U00016ea1 and ꟏՘x",
    "x" * 50_000 + "-_=" * 5000,
    "same words same words",
    "same words same words",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def bpe():
    with open(PATH, encoding="utf-8") as file:
        return ByteBpe(file.read())


def test_random_texts(library, bpe):
    rng = random.Random(5)
    tokens = [t.decode(errors="ignore") for t in bpe.tokens]
    alphabets = ["ab", "the in ", "abcdefghijklmnopqrstuvwxyz ", "AaBb01 .,'\n\t", "éüñß漢字🎉 ", "=-_#"]
    texts = ["".join(rng.choices(rng.choice(alphabets), k=rng.randrange(60))) for _ in range(4000)]
    texts += ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(4000)]
    for text, made in zip(texts, bpe.encode(texts), strict=True):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(made, "<u4").tolist() == ids, text
        assert bpe.decode(made) == library.decode(ids, skip_special_tokens=False) == text


def test_most_words_need_no_merging(bpe):
    words = {"information", " housekeeping", " unbelievable", " Spark", " aaaaaaa", " qxzvkj"}
    calls = []
    merged = bpe.merges.merged
    bpe.merges.merged = lambda found, *ids: calls.extend(found) or merged(found, *ids)
    bpe.known.clear()
    bpe._learn(words)
    del bpe.merges.merged
    assert len(calls) < len(words) / 2


def test_broken_ids_decode_like_the_library(library, bpe):
    rng = random.Random(6)
    for _ in range(300):
        ids = rng.choices(range(50257), k=5) + rng.choices(range(256), k=5)
        assert bpe.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_decoding_builds_no_merges(bpe, monkeypatch):
    monkeypatch.setattr(byte_bpe, "Merges", None)
    with open(PATH, encoding="utf-8") as file:
        decoder = byte_bpe.worker_decoder(file.read())
    assert decoder.tokens == bpe.tokens
    assert decoder.decode(bpe.encode(["two words"])[0]) == "two words"


def test_rows(spark, library):
    docs = spark.createDataFrame([(i % 10, t, 7) for i, t in enumerate(TEXTS)], "doc_id int, text string, ids int")
    encoded = encode_texts(docs, PATH)
    assert encoded.columns == ["doc_id", "n_tokens", "ids"]
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in encoded.collect()] == expected
    assert [r["n_tokens"] for r in encoded.collect()] == [len(i) for i in expected]
    assert [r["text"] for r in decode_texts(encoded, PATH).collect()] == [t or "" for t in TEXTS]
    assert decode_texts(encoded.limit(0), PATH).count() == 0
    empty = spark.createDataFrame([(1, None)], "doc_id int, ids binary")
    assert decode_texts(empty, PATH).collect() == [(1, None)]
