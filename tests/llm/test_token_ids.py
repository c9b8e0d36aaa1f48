"""Remembered and merged words against the tokenizers library."""

import random

import numpy as np
from tokenizers import Tokenizer

from staylens.llm.token_ids import END_ID, Encoder, tokenizer_path


def test_equals_the_library():
    path = tokenizer_path()
    with open(path, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    known = {}
    library = Tokenizer.from_file(path)
    rng = random.Random(7)
    alphabets = ["ab", "the in ", "abcdefghijklmnopqrstuvwxyz ", "AaBb01 .,'\n\t", "éÉüßÑñ×÷ÿŸ ae\u0301", "ΣσςİIı ", "漢🎉 x"]
    texts = ["".join(rng.choices(rng.choice(alphabets), k=rng.randrange(80))) for _ in range(5000)]
    texts += ["x" * 5000, "straße" * 30, "<|endoftext|> A", "\x01 a \x01"]
    for first in range(0, len(texts), 999):
        part = texts[first : first + 999]
        for text, ids in zip(part, encoder.encode([t.encode() for t in part], known), strict=True):
            expected = library.encode(text, add_special_tokens=False).ids + [END_ID]
            assert np.frombuffer(ids, "<u4").tolist() == expected, text


def test_marks_after_letters_need_no_library_call(monkeypatch):
    with open(tokenizer_path(), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    words = ["end$$$", "fin.%%%", "été,", "straße!!", "don't.", "a'", "x)", "end<", "né\"'"]
    expected = [encoder.tokenizer.encode(w, add_special_tokens=False).ids + [END_ID] for w in words]
    asked = []
    ids = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda text: asked.append(text) or ids(text))
    found = encoder.encode([w.encode() for w in words], {})
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == expected
    assert not any("end" in text or "été" in text for text in asked)
