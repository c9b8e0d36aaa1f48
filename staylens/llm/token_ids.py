"""Token ids of whole texts, at the price of their distinct words.

The tokenizers in question never join characters across white space, so the
ids of a text are the ids of its white-space separated pieces in a row.  A
task remembers the ids of the pieces it has met, and asks the tokenizers library
only for new ones.  New words of plain letters,
which are nearly all of them, are merged side by side in numpy instead.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np

from staylens.llm.merges import Merges, byte_characters

#: Appended to every document.
END_ID = 1

#: Pieces remembered by one task.
_REMEMBERED = 300_000

#: New pieces given to the tokenizers library at a time; bounds what it holds.
_LEARNED = 20_000


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

#: Lower-case letters up to U+00FF in UTF-8: one word, whatever is around it.
_LETTERS = re.compile(rb"(?:[a-z]++|\xc3[\x9f-\xb6\xb8-\xbf])++").fullmatch

#: ASCII punctuation, which is a word of its own after letters.
_MARKS = bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))


class Encoder:
    """Encodes UTF-8 texts with one tokenizer file, without special tokens."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        # A control character is a piece and a token of its own, so new pieces
        # can be encoded in one call and told apart afterwards.
        self.mark = self._ids("\x01")
        self.joined = len(self.mark) == 1
        self.lowers = '"Lowercase"' in definition
        model = json.loads(definition)["model"]
        self.merges = None
        if self.lowers and model["type"] == "BPE" and model.get("end_of_word_suffix"):
            end, vocab = model["end_of_word_suffix"], model["vocab"]
            self.merges = Merges(vocab, model["merges"])
            characters = [c for c, _ in sorted(byte_characters().items(), key=lambda x: x[1])]
            self.inner, self.last = (np.array([vocab[c + e] for c in characters]) for e in ("", end))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, pieces: set[bytes], known: dict[bytes, bytes]) -> None:
        # Marks after letters are encoded apart from them.
        ended = []
        for piece in pieces:
            if piece[-1] in _MARKS:
                word = piece.rstrip(_MARKS)
                if _LETTERS(word):
                    ended.append((piece, word, piece[len(word) :]))
        parts = pieces.difference([e[0] for e in ended]).union([e[1] for e in ended], [e[2] for e in ended])
        self._encode_new(list(parts.difference(known)), known)
        for piece, word, marks in ended:
            known[piece] = known[word] + known[marks]

    def _encode_new(self, pieces: list[bytes], known: dict[bytes, bytes]) -> None:
        if self.merges:
            words, rest = [], []
            for piece in pieces:
                (words if _LETTERS(piece) else rest).append(piece)
            known.update(zip(words, self.merges.merged(words, self.inner, self.last)))
            pieces = rest
        plain = [p for p in pieces if b"\x01" not in p] if self.joined else []
        for first in range(0, len(plain), _LEARNED):
            part = plain[first : first + _LEARNED]
            ids = self._ids(" \x01 ".join([p.decode() for p in part]))
            ends = np.append(np.flatnonzero(ids == self.mark[0]), len(ids)).tolist()
            data, start = ids.tobytes(), 0
            for piece, end in zip(part, ends, strict=True):
                known[piece] = data[4 * start : 4 * end]
                start = end + 1
        for piece in pieces:
            if piece not in known:
                known[piece] = self._ids(piece.decode()).tobytes()

    def encode(self, texts: list[bytes | None], known: dict[bytes, bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers,
        ``END_ID`` last; a null text is empty.  ``known`` is the task's memory."""
        end = np.array([END_ID], "<u4").tobytes()
        # Special tokens are matched in the raw text, before lower-casing.
        special = [t is not None and b"<|" in t for t in texts]
        split = [[] if t is None or s else (t.lower() if self.lowers else t).split() for t, s in zip(texts, special)]
        words = list(chain.from_iterable(split))
        if len(known) > _REMEMBERED:
            # Common words are in use in any batch, so they stay.
            common = {w: known[w] for w in set(words).intersection(known)}
            known.clear()
            known.update(common)
        found = list(map(known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            self._learn({words[i] for i in missing}, known)
            for i in missing:
                found[i] = known[words[i]]
        ends = list(accumulate(map(len, split), initial=0))
        return [
            (self._ids(t.decode()).tobytes() if s else b"".join(found[first:last])) + end
            for t, s, first, last in zip(texts, special, ends, ends[1:])
        ]


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """The encoder of this Python worker, kept between its tasks."""
    return Encoder(definition)
