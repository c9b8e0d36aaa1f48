"""Benchmark decontamination.

The word n-grams of the benchmark items form a hash set that every task
holds; the tasks slide the same window over whole training texts, look the
windows up, and compare the words of each hit before it counts.

Words are runs of ASCII letters, digits and non-ASCII characters after
lower-casing A-Z.  An item gives one n-gram per ``n`` consecutive words; an
item with fewer words, but at least one, is a single shorter n-gram.

The benchmark is sent to the executors in blocks of at most
``BLOCK_BYTES`` of text, each measured before it is collected, so neither
the driver nor a task ever holds more than one block of a large benchmark.

Defined results: a null or empty text has no words and no hits; a null item
text matches nothing; repeated item rows count once per item id; an item
without an id still marks words but is not listed; rows with the same
document id are treated independently.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import keyed_text, map_texts, stored

#: Most benchmark text collected and broadcast at a time.
BLOCK_BYTES = 32_000_000

_LOWER = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_LOWER).split() if text else []


class NgramSet:
    """Word n-grams of some items, ready to be looked up in token windows."""

    @classmethod
    def restored(cls, state: dict) -> NgramSet:
        """The set whose ``vars()`` were broadcast as plain values."""
        own = cls.__new__(cls)
        vars(own).update(state)
        return own

    def __init__(self, items: list[tuple[str | None, bytes | None]], n: int):
        self.vocabulary: dict[bytes, int] = {}
        self.grams: dict[int, dict[tuple[int, ...], set[str | None]]] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            size = min(n, len(ids))
            for i in range(len(ids) - size + 1 if size else 0):
                self.grams.setdefault(size, {}).setdefault(tuple(ids[i : i + size]), set()).add(item)
        self.filters = {}
        for size, grams in self.grams.items():
            table = np.zeros(1 << 22, bool)
            table[self._slots(np.array(list(grams), np.uint64).ravel(), size)[::size]] = True
            self.filters[size] = table

    @staticmethod
    def _slots(ids: np.ndarray, size: int) -> np.ndarray:
        """A hash slot for the window starting at each position."""
        count = len(ids) - size + 1
        total = np.zeros(max(count, 0), np.uint64)
        for j in range(size if count > 0 else 0):
            total = (total + ids[j : j + count]) * _MIX
        return (total >> np.uint64(42)).astype(np.int64)

    def scan(self, texts: list[bytes | None]) -> tuple[list[int], dict[int, tuple[np.ndarray, set]]]:
        """Word counts, and for texts with a hit the hit words and items."""
        get = self.vocabulary.get
        ids: list[int] = []
        counts = []
        for text in texts:
            own = words_of(text)
            counts.append(len(own))
            ids.extend([get(w, 0) for w in own])
            ids.append(0)  # no window crosses two texts: 0 is in no n-gram
        flat = np.array(ids, np.uint64)
        starts = np.concatenate([[0], np.cumsum(np.array(counts, np.int64) + 1)])
        found: dict[int, tuple[np.ndarray, set]] = {}
        for size, grams in self.grams.items():
            slots = self._slots(flat, size)
            for at in np.flatnonzero(self.filters[size][slots]):
                items = grams.get(tuple(ids[at : at + size]))
                if items is None:
                    continue
                doc = int(np.searchsorted(starts, at, "right")) - 1
                if doc not in found:
                    found[doc] = (np.zeros(counts[doc], bool), set())
                found[doc][0][at - starts[doc] : at - starts[doc] + size] = True
                found[doc][1].update(items)
        return counts, found


def _block_count(items: DataFrame, key: str, text: str) -> int:
    size = keyed_text(items, key, text).agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    return 1 if size <= BLOCK_BYTES else 1 + 2 * size // BLOCK_BYTES


def _block(items: DataFrame, key: str, text: str, part: int, parts: int) -> list[tuple[str | None, bytes]]:
    """The items of one block; only these rows come to the driver."""
    rows = keyed_text(items, key, text).where(F.length("text") > 0)
    rows = rows.where(F.pmod(F.xxhash64(key, "text"), F.lit(parts)) == part)
    return [(i, t.encode()) for i, t in rows.select(F.col(key).cast("string"), "text").collect()]


def _scan(docs: DataFrame, text: str, items: DataFrame, n: int, item_key: str, item_text: str, finish, schema) -> DataFrame:
    """Look the texts up in each block of items in turn; ``finish`` turns the
    last block's batches, texts, word counts, hit words and items into the result."""
    hits = next(x for x in ("hit_words", "hit_words_", "hit_words__") if x not in docs.columns)
    names = next(x for x in ("hit_items", "hit_items_", "hit_items__") if x not in docs.columns)
    rows = docs.withColumns({hits: F.array().cast("array<int>"), names: F.array().cast("array<string>")})
    parts = _block_count(items, item_key, item_text)
    for part in range(parts):
        grams = docs.sparkSession.sparkContext.broadcast(
            vars(NgramSet(_block(items, item_key, item_text, part, parts), n))
        )

        def scan(batch, texts, grams=grams, last=part == parts - 1):
            counts, found = NgramSet.restored(grams.value).scan(texts)
            words, own = batch.column(hits).to_pylist(), batch.column(names).to_pylist()
            for i, (mask, more) in found.items():
                mask[words[i]] = True
                words[i] = np.flatnonzero(mask).tolist()
                own[i] = sorted({*own[i], *more} - {None})
            if last:
                return finish(batch, texts, counts, words, own)
            at = batch.schema.get_field_index(hits)
            batch = batch.set_column(at, hits, pa.array(words, pa.list_(pa.int32())))
            return batch.set_column(at + 1, names, pa.array(own, pa.list_(pa.string())))

        rows = map_texts(rows, schema if part == parts - 1 else rows.schema, scan, text)
        if part < parts - 1:
            rows = stored(rows)
    return rows


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    n: int = 10,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Per document row: ``key, n_words, hit_words`` (positions of words inside
    a benchmark n-gram) and ``items`` (ids of the items they come from, sorted)."""

    def finish(batch, texts, counts, words, own):
        columns = [batch.column(key), pa.array(counts, pa.int64())]
        columns += [pa.array(words, pa.list_(pa.int32())), pa.array(own, pa.list_(pa.string()))]
        return pa.RecordBatch.from_arrays(columns, [key, "n_words", "hit_words", "items"])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, n_words bigint, hit_words array<int>, items array<string>"
    return _scan(keyed_text(docs, key, text), "text", items, n, item_key, item_text, finish, schema)


def remove_benchmark_passages(
    docs: DataFrame, items: DataFrame, n: int = 10, text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``docs`` with every benchmark passage cut from its texts.  All columns
    and rows stay and texts without a hit are unchanged; a text that was
    nothing but benchmark passages keeps only its outer punctuation."""
    columns = docs.columns

    def finish(batch, texts, counts, words, own):
        for i, hit in enumerate(words):
            if hit:
                mask = np.zeros(counts[i], bool)
                mask[hit] = True
                texts[i] = without_words(texts[i], mask)
        at = batch.schema.get_field_index(text)
        batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, pa.binary()).cast(batch.schema.field(at).type))
        return batch.select(columns)

    return _scan(docs, text, items, n, item_key, item_text, finish, docs.schema)


def without_words(text: bytes, mask: np.ndarray) -> bytes:
    """``text`` without the marked words and what lies between two of them."""
    kept, end, cutting = [], 0, False
    for hit, word in zip(mask, _WORD.finditer(text)):
        if hit and not cutting:
            kept.append(text[end : word.start()])
        if not hit and cutting:
            end = gap
        if hit:
            gap = word.end()
        cutting = bool(hit)
    kept.append(text[gap if cutting else end :])
    return b"".join(kept)
