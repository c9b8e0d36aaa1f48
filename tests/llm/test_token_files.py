"""Token ids against the tokenizers library, and exact round trips."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from staylens.llm import token_files
from staylens.llm.token_ids import END_ID, Encoder, tokenizer_path

TEXTS = [
    None,
    "",
    "  \t\n",
    "Hello, WORLD!! it's we'll 12345 naïve ÉLAN é ﬁ",
    "no break space İstanbul ΣΑΣ",
    "<|endoftext|> and <|ENDOFTEXT|> <|x",
    "\x01 a\x01b \x02\x00 | ||",
    "end, end. End.. .end é. e., 5, don't. x', Word, WORD.",
    "日本語のテキスト 🙂🙂 ‍",
    "long " * 4000,
]


def expected(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [END_ID] for t in texts]


def test_ids_equal_those_of_whole_texts():
    encoder = Encoder(open(tokenizer_path(), encoding="utf-8").read())
    known = {}
    for _ in range(2):
        found = encoder.encode([t if t is None else t.encode() for t in TEXTS], known)
        assert [np.frombuffer(x, "<u4").tolist() for x in found] == expected(TEXTS)


@pytest.mark.parametrize("kind", ["random", "repeats", "one", "empty", "copies"])
def test_compressed_block_gives_its_ids_back(kind):
    rng = np.random.default_rng(3)
    ids = {
        "random": rng.integers(0, 49000, 5000),
        "repeats": np.tile(rng.integers(0, 900, 40), 500),
        "one": np.array([7]),
        "empty": np.array([], int),
        "copies": np.full(3001, 5),
    }[kind].astype("<u4")
    made = token_files.compress(ids)
    block = {k: v.tobytes() for k, v in made.items()}
    assert (token_files.expand(block) == ids).all()
    if kind in ("repeats", "copies"):
        assert len(made["symbols"]) < len(ids) / 8
    for _ in range(20 if len(ids) > 1 else 0):
        start, stop = sorted(rng.integers(0, len(ids), 2))
        assert (token_files.expand(block, start, stop) == ids[start:stop]).all()


def test_files_hold_documents_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 300)
    rng = random.Random(1)
    docs = [(k, TEXTS[k % len(TEXTS)], k) for k in range(60)] + [(3, TEXTS[3], 0)]
    rng.shuffle(docs)
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, start int").repartition(5)
    token_files.write_token_files(frame, str(tmp_path / "ids"), tokenizer_path())
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted(d[0] for d in docs)
    ids, start = expected(TEXTS), 0
    for row in rows:
        own = np.frombuffer(row["ids"], "<u4").tolist()
        assert own == ids[row["doc_id"] % len(TEXTS)]
        assert (row["start"], row["n_tokens"]) == (start, len(own))
        start += len(own)


def test_empty_table(spark, tmp_path):
    frame = spark.createDataFrame([], "doc_id bigint, text string")
    token_files.write_token_files(frame, str(tmp_path / "ids"), tokenizer_path())
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0
