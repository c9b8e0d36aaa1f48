"""Byte-level BPE: texts to token ids and back, equal to the tokenizers library.

Encoding speculates and verifies.  A text is split into words by the
tokenizer's pattern.  Each new word is first cut greedily into the longest
tokens of the vocabulary.  Such a cut is what BPE itself would make exactly if
every two neighbouring tokens are compatible, that is, if no merge joins bytes
across the border between them.  That is checked for all pairs of all new
words together in numpy, and only the words where a pair fails are merged step by
step, all of them side by side.  A Python worker remembers the words it has met.

A merge across a border needs a token that ends the left part at some moment
of its own making, and one that starts the right part at the same moment.
Going back from the finished tokens, the later made of the two is taken apart
until only bytes are left, so a pair takes as many looks as its tokens have
levels.

Defined results: a null text is empty and has no ids; rows are independent, so
repeated rows get equal results; texts of any length stay whole; special
tokens in a text get their own ids, as the library does it.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staylens.llm.frames import keyed_text, map_texts
from staylens.llm.merges import NEVER, Merges, byte_characters

#: Splits a text into words before merging; part of the byte-level format.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Words remembered by one worker.
_REMEMBERED = 300_000

_NEVER = np.iinfo(np.int64).max

_NONE = (_NEVER, -1)


class Decoder:
    """The bytes behind each id of one parsed tokenizer file: all that decoding
    needs, at a fraction of the memory of the merges."""

    def __init__(self, parts: dict):
        split, model = parts["pre_tokenizer"] or {}, parts["model"]
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        if model["type"] != "BPE" or not plain or parts["normalizer"] or model.get("ignore_merges"):
            raise ValueError("not a plain byte-level BPE tokenizer")
        byte = byte_characters()
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.tokens = [b""] * (max(*model["vocab"].values(), *special.values()) + 2)
        for token, i in model["vocab"].items():
            if token not in special:
                self.tokens[i] = bytes(map(byte.__getitem__, token))
        for token, i in special.items():
            self.tokens[i] = token.encode()

    def decode(self, ids: bytes) -> str:
        """The text of such ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


class ByteBpe(Decoder):
    """One tokenizer file, given as its text."""

    def __init__(self, definition: str):
        import ahocorasick
        import regex
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        super().__init__(parts)
        model, byte = parts["model"], byte_characters()
        self.merges = Merges(model["vocab"], model["merges"])
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special = {t: np.array([i], "<u4").tobytes() for t, i in special.items()}
        self.byte_ids = np.array([model["vocab"][c] for c, _ in sorted(byte.items(), key=lambda x: x[1])])
        # A token that BPE never makes of its own text must not be proposed.
        merged = self.merges.made >= 0
        own = self.merges.crossing(self.merges.left[merged], self.merges.right[merged]) == self.merges.made[merged]
        never = set(np.flatnonzero(merged)[~own].tolist()) | set(special.values())
        self.longest = ahocorasick.Automaton()
        for i, token in enumerate(self.tokens):
            if token and i not in never:
                self.longest.add_word(token.decode("latin-1"), i)
        self.longest.make_automaton()
        self.words = regex.compile(PATTERN).findall
        self.apart = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if special else None
        self.library = Tokenizer.from_str(definition).pre_tokenizer
        self.known: dict[str, bytes] = {}
        self.unsure: set[str] = set()

    def _split(self, texts: list[str]) -> list[list[str]]:
        """The words of each text, all of them known afterwards."""
        split = list(map(self.words, texts))
        used = set().union(*split)
        if len(self.known) > _REMEMBERED:
            # Common words are in use in any batch, so they stay.
            self.known = {w: self.known[w] for w in used.intersection(self.known)}
            self.unsure.intersection_update(self.known)
        self._learn(used.difference(self.known))
        if self.unsure:
            for i, text in enumerate(texts):
                if not self.unsure.isdisjoint(split[i]):
                    # Characters newer than the library's tables fall into other classes there.
                    split[i] = [text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text)]
                    self._learn(set(split[i]).difference(self.known))
        return split

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words."""
        words = list(words)
        raw = [w.encode() for w in words]
        for char in {c for c in set("".join(words)) if c > "˿" and unicodedata.category(c) == "Cn"}:
            self.unsure.update(w for w in words if char in w)
        # No token has the character between the words, so none crosses it.
        matches = list(self.longest.iter_long("Ā".join([w.decode("latin-1") for w in raw])))
        if not matches:
            return
        ends, ids = np.array(matches, np.int64).T
        word_ends = np.cumsum([len(w) + 1 for w in raw])
        owner = np.searchsorted(word_ends, ends, "right")
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        failing = inside[self.merges.crossing(ids[inside], ids[inside + 1]) != NEVER]
        data = ids.astype("<u4").tobytes()
        first = (4 * np.searchsorted(owner, np.arange(len(raw) + 1))).tolist()
        self.known.update(zip(words, [data[a:b] for a, b in zip(first, first[1:])]))
        wrong = np.unique(owner[failing]).tolist()
        merged = self.merges.merged([raw[i] for i in wrong], self.byte_ids, self.byte_ids)
        self.known.update(zip([words[i] for i in wrong], merged))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        parts = [self.apart.split(t) if self.apart and self.apart.search(t) else [t] for t in texts]
        split = iter(self._split([p for text in parts for p in text if p not in self.special]))
        get = self.known.__getitem__
        return [
            b"".join([self.special[p] if p in self.special else b"".join(map(get, next(split))) for p in text])
            for text in parts
        ]


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> ByteBpe:
    """The tokenizer of this Python worker, kept between its tasks."""
    return ByteBpe(definition)


@lru_cache(maxsize=1)
def worker_decoder(definition: str) -> Decoder:
    """The same for a worker that only decodes."""
    return Decoder(json.loads(definition))


def encode_texts(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_tokens, ids`` of every row; ``ids`` are little-endian unsigned
    32-bit integers."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(batch, texts):
        ids = worker_tokenizer(definition).encode([(t or b"").decode() for t in texts])
        counts = pa.array([len(i) // 4 for i in ids], pa.int64())
        return pa.RecordBatch.from_arrays([batch.column(key), counts, pa.array(ids, pa.binary())], [key, "n_tokens", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return map_texts(keyed_text(docs, key, text), f"`{key}` {kind}, n_tokens bigint, ids binary", encode)


def decode_texts(encoded: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with its ``ids`` replaced by the ``text`` they stand for;
    null ids give a null text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def decode(batch, values):
        decode_one = worker_decoder(definition).decode
        texts = pa.array([None if v is None else decode_one(v) for v in values], pa.string())
        at = batch.schema.get_field_index(ids)
        return pa.RecordBatch.from_arrays([texts if i == at else c for i, c in enumerate(batch.columns)], names)

    names = [text if c == ids else c for c in encoded.columns]
    fields = [f"`{n}` {'string' if c == ids else t}" for n, (c, t) in zip(names, encoded.dtypes)]
    return map_texts(encoded, ", ".join(fields), decode, ids)
