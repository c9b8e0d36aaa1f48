"""Collocations: phrases whose words stand together far more often than apart.

Phrases are counted in three passes.  The first adds up pairs by their hash
only, which can count too many but never too few, and so finds all pairs that
may be frequent.  The second does the same for triples of which both pairs may
be frequent, since no other triple can be.  The third counts words and these
pairs and triples.  Inside its tasks the
counts are kept in a shallow trie over word ids whose leaves are hash
containers (a HAT-trie).  A container that grows too large bursts into one for
each part of its phrases, and when the trie has outgrown its memory, whole
subtrees leave it as sorted runs, those of rarely repeated phrases first.
Spark brings the runs together, by pair or phrase prefix, and adds them up.

Texts are in lower case for A to Z, cut into pieces at ``.,;:!?`` and line
breaks, and into words at spaces and tabs.  Phrases never cross pieces or
languages.

Defined results: a null text is empty; a null language is ``und``; every row
counts, so repeated rows count again; other columns are not read.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from staylens.llm.frames import chunks, map_texts, stored
from staylens.llm.hashes import word_hashes

#: Bits of a word id in a phrase key: three ids fit 63 bits.
_BITS = 21

#: Phrases in a container before it bursts, and in the whole trie.
_BURST, _HELD = 50_000, 1_500_000

#: Words counted together; ids for so many new ones are always left.
_BLOCK = 1_000_000

#: Bytes of different words that a task remembers.
_WORD_BYTES = 64_000_000

#: Bits of a filter of frequent phrases.  Its size is fixed: with more phrases it
#: lets more rare ones pass, but never stops a frequent one.
_FILTER_BITS = 1 << 27

#: Counters behind each bit, parts in which a filter is made, and hashes that a
#: task packs together.
_COUNTERS, _PARTS, _PACKED = 32, 1024, 2_000_000

_PIECES = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\n" * 10 + b" ")
_RUN = "lang string, w1 string, w2 string, w3 string, count bigint"


class PhraseTrie:
    """Phrase counts by key.  The trie is kept flat: ``starts`` has the phrase
    prefix at which each container begins."""

    def __init__(self, burst: int = _BURST):
        self.burst, self.size = burst, 0
        self.starts: list[int] = [0]
        self.containers: list[dict[int, int]] = [{}]

    def add(self, keys: np.ndarray) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        cuts = [*np.searchsorted(keys, self.starts).tolist(), len(keys)]
        keys, counts = keys.tolist(), counts.tolist()
        full = []
        for start, held, first, end in zip(self.starts, self.containers, cuts, cuts[1:]):
            before, get = len(held), held.get
            for i in range(first, end):
                held[keys[i]] = get(keys[i], 0) + counts[i]
            self.size += len(held) - before
            if len(held) > self.burst:
                full.append(start)
        for start in full:
            self._burst(start)

    def _burst(self, start: int) -> None:
        """Split a container at the shortest phrase prefix that parts it about in the middle."""
        at = bisect_right(self.starts, start) - 1
        held = self.containers[at]
        if len(held) <= self.burst:
            return
        keys = np.sort(np.fromiter(held, np.int64, len(held)))
        middle = int(keys[len(keys) // 2])
        for shift in (2 * _BITS, _BITS, 0):
            prefix = middle >> shift << shift
            if keys[len(keys) // 8] < prefix or shift == 0:
                break
        self.containers[at : at + 1] = [
            {k: c for k, c in held.items() if k < prefix},
            {k: c for k, c in held.items() if k >= prefix},
        ]
        self.starts.insert(at + 1, prefix)
        self._burst(start)
        self._burst(prefix)

    def spill(self, keep: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take subtrees out, those with the fewest repeats first, until at most
        ``keep`` phrases are left; each is a sorted run of keys and counts."""
        repeats = [sum(c.values()) / max(len(c), 1) for c in self.containers]
        gone = set()
        for i in np.argsort(repeats, kind="stable").tolist():
            if self.size <= keep:
                break
            held = self.containers[i]
            keys = np.fromiter(held.keys(), np.int64, len(held))
            order = np.argsort(keys)
            yield keys[order], np.fromiter(held.values(), np.int64, len(held))[order]
            self.size -= len(held)
            gone.add(i)
        left = [(s, c) for i, (s, c) in enumerate(zip(self.starts, self.containers)) if i not in gone]
        # The first container also takes what lies before it.
        self.starts = [0, *[s for s, _ in left[1:]]]
        self.containers = [c for _, c in left] or [{}]


def _blocks(texts: list[bytes]) -> Iterator[tuple[list[bytes], int]]:
    """The words of ``texts`` with a line break between pieces, in blocks, and
    how many of a block's places are its own: the last two belong to the next."""
    joined = b"\n".join(texts).lower().translate(_PIECES).replace(b"\n", b" \n ")
    tokens = list(filter(None, joined.split(b" ")))
    for first in range(0, len(tokens), _BLOCK):
        yield tokens[first : first + _BLOCK + 2], _BLOCK


class _Counter:
    """The tries of one task, one per language, and the words they know."""

    def __init__(self, sizes: tuple[int, ...], frequent: np.ndarray, triples: np.ndarray | None = None):
        self.sizes, self.frequent, self.triples = sizes, frequent, triples
        self.tries: dict[str, PhraseTrie] = {}
        self.forget()

    def forget(self) -> None:
        # Id 0 fills the places of missing words, id 1 stands between pieces.
        self.ids, self.words, self.word_bytes = {b"\n": 1}, ["", "\n"], 0
        self.hashes = np.zeros(0, np.uint64)

    def add(self, lang: str, tokens: list[bytes], own: int) -> None:
        """Count the phrases that start at the first ``own`` tokens."""
        for word in set(tokens).difference(self.ids):
            self.ids[word] = len(self.words)
            self.words.append(word.decode())
            self.word_bytes += len(word)
        ids = np.fromiter(map(self.ids.__getitem__, tokens), np.int64, len(tokens))
        word = ids > 1
        found = []
        if 1 in self.sizes:
            found.append(ids[:own][word[:own]] << 2 * _BITS)
        if 2 in self.sizes:
            pair = word[:-1] & word[1:]
            pair[pair] = _passes(self.frequent, self._hashed(lang, ids[:-1][pair], ids[1:][pair]))
            at = np.flatnonzero(pair)
            at = at[at < own]
            found.append(ids[at] << 2 * _BITS | ids[at + 1] << _BITS)
        if 3 in self.sizes:
            at = np.flatnonzero(pair[:-1] & pair[1:])
            at = at[at < own]
            if self.triples is not None:
                at = at[_passes(self.triples, self._hashed(lang, ids[at], ids[at + 1], ids[at + 2]))]
            found.append(ids[at] << 2 * _BITS | ids[at + 1] << _BITS | ids[at + 2])
        self.tries.setdefault(lang, PhraseTrie()).add(np.concatenate(found))

    def _hashed(self, lang: str, *phrases: np.ndarray) -> np.ndarray:
        new = self.words[len(self.hashes) :]
        made = np.fromiter((xxh3_64_intdigest(w) for w in new), np.uint64, len(new))
        self.hashes = np.concatenate([self.hashes, made])
        return _phrase_hashes(lang, *[self.hashes[ids] for ids in phrases])

    def full(self) -> bool:
        """Whether the next block might need more ids than a key can hold."""
        return len(self.words) + _BLOCK + 2 > 1 << _BITS or self.word_bytes > _WORD_BYTES

    def spill(self, keep: int = 0) -> Iterator[pa.RecordBatch]:
        if sum(t.size for t in self.tries.values()) <= keep:
            return
        words = pa.array([None, *self.words[1:]], pa.large_string())
        for lang, trie in self.tries.items():
            for keys, counts in trie.spill(keep // 2 // len(self.tries)):
                for first in range(0, len(keys), 20_000):
                    part = keys[first : first + 20_000]
                    ids = [part >> 2 * _BITS, part >> _BITS & (1 << _BITS) - 1, part & (1 << _BITS) - 1]
                    columns = [words.take(pa.array(i)).cast(pa.string()) for i in ids]
                    columns = [pa.array([lang] * len(part), pa.string()), *columns, pa.array(counts[first : first + 20_000])]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "w1", "w2", "w3", "count"])


def _phrase_hashes(lang: str, *words: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of their first, second and further words."""
    found = np.uint64(xxh3_64_intdigest(lang))
    for word in words:
        found = found << np.uint64(1) ^ word
    return found


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter ``bits`` lets phrases pass."""
    place = hashes % np.uint64(_FILTER_BITS * _COUNTERS) // np.uint64(_COUNTERS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _by_lang(batch: pa.RecordBatch, texts: list[bytes | None]) -> dict[str, list[bytes]]:
    found: dict[str, list[bytes]] = {}
    for lang, text in zip(batch.column("lang").to_pylist(), texts):
        if text:
            found.setdefault(lang, []).append(text)
    return found


def pair_counts(texts: DataFrame, frequent=None) -> DataFrame:
    """``pair`` (a hash) and ``count`` for the pairs in each chunk of ``texts``,
    or with ``frequent``, a broadcast filter of pairs, for the triples of which
    both pairs pass it."""
    known: dict[bytes, int] = {}
    between = np.uint64(xxh3_64_intdigest(b"\n"))
    more = 1 if frequent is None else 2

    def count(batch, values):
        found = [np.empty(0, np.uint64)]
        for lang, own in _by_lang(batch, values).items():
            for tokens, size in _blocks(own):
                words = word_hashes(tokens[: size + more], known)
                inside = words != between
                whole = inside[:-1] & inside[1:]
                hashes = _phrase_hashes(lang, words[:-1], words[1:])
                if frequent is not None:
                    whole &= _passes(np.frombuffer(frequent.value, np.uint8), hashes)
                    whole = whole[:-1] & whole[1:]
                    hashes = _phrase_hashes(lang, words[:-2], words[1:-1], words[2:])
                found.append(hashes[whole])
        pairs, counts = np.unique(np.concatenate(found), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], ["pair", "count"])

    return map_texts(texts, "pair bigint, count bigint", count)


def phrase_runs(texts: DataFrame, frequent, triples) -> DataFrame:
    """Counts of phrases in ``texts`` (``lang``, ``text``), a row per phrase and
    run: all words, and the pairs and triples that pass ``frequent`` and
    ``triples``, broadcast filters."""

    def run(batches):
        counter = _Counter((1, 2, 3), *[np.frombuffer(f.value, np.uint8) for f in (frequent, triples)])
        for batch, values in chunks(batches):
            for lang, found in _by_lang(batch, values).items():
                for tokens, own in _blocks(found):
                    counter.add(lang, tokens, own)
                    if counter.full():
                        yield from counter.spill()
                        counter.forget()
            yield from counter.spill(_HELD)
        yield from counter.spill()

    return texts.mapInArrow(run, _RUN)


def _added_up(runs: DataFrame) -> DataFrame:
    """One row per phrase.  Runs meet by their first two words; the third ones
    of a very common pair are spread over 64 parts."""
    parted = runs.withColumn("part", F.crc32(F.coalesce("w3", F.lit("")).cast("binary")) % 64)
    met = parted.repartition("lang", "w1", "w2", "part")
    return met.groupBy("lang", "w1", "w2", "part", "w3").agg(F.sum("count").alias("a")).drop("part")


def _filter(counts: DataFrame, least: int) -> bytes:
    """``_FILTER_BITS`` bits, set where a phrase with a count of ``least`` has its place.

    Hashes travel by part of the filter, three bytes each, and are added up in
    counters, whose number is fixed however many phrases there are."""
    width = _FILTER_BITS * _COUNTERS // _PARTS

    def packed(hashes, repeats):
        places = np.concatenate(hashes).view(np.uint64) % np.uint64(_FILTER_BITS * _COUNTERS)
        places = np.sort(np.repeat(places, np.concatenate(repeats)))
        ends = np.searchsorted(places, np.arange(_PARTS + 1, dtype=np.uint64) * np.uint64(width))
        low = (places % np.uint64(width)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()
        parts = [i for i in range(_PARTS) if ends[i] < ends[i + 1]]
        values = [low[3 * ends[i] : 3 * ends[i + 1]] for i in parts]
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(values, pa.binary())], ["part", "places"])

    def pack(batches):
        hashes, repeats, held = [], [], 0
        for batch in batches:
            hashes.append(batch.column("pair").to_numpy())
            # More than ``least`` repeats make no difference.
            repeats.append(np.minimum(batch.column("count").to_numpy(), least))
            held += int(repeats[-1].sum())
            if held >= _PACKED:
                yield packed(hashes, repeats)
                hashes, repeats, held = [], [], 0
        if held:
            yield packed(hashes, repeats)

    def bits(part, counters):
        often = (counters >= least).reshape(-1, _COUNTERS).any(1)
        value = np.packbits(often, bitorder="little").tobytes()
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([value], pa.binary())], ["part", "bits"])

    def add_up(batches):
        now, counters = None, np.zeros(width, np.uint32)
        for batch in batches:
            for part, places in zip(batch.column("part").to_pylist(), batch.column("places")):
                if part != now:
                    if now is not None:
                        yield bits(now, counters)
                    now, counters[:] = part, 0
                own = np.frombuffer(places.as_buffer(), np.uint8).reshape(-1, 3).astype(np.uint32)
                np.add.at(counters, own[:, 0] | own[:, 1] << 8 | own[:, 2] << 16, np.uint32(1))
        if now is not None:
            yield bits(now, counters)

    parts = counts.mapInArrow(pack, "part int, places binary").repartition("part").sortWithinPartitions("part")
    found = np.zeros((_PARTS, _FILTER_BITS // 8 // _PARTS), np.uint8)
    for part, value in parts.mapInArrow(add_up, "part int, bits binary").collect():
        found[part] = np.frombuffer(value, np.uint8)
    return found.tobytes()


def _score(l: str, r: str) -> Column:
    """``floor(1000000 * a * a / (l * r))`` in exact arithmetic."""
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    top, bottom = wide("a") * wide("a") * F.lit(1_000_000), wide(l) * wide(r)
    return F.call_function("div", top, bottom.cast("decimal(38,0)"))


def collocations(
    docs: DataFrame, least: int = 10, top: int = 2000, inside_percent: int = 50, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """The ``top`` phrases of two or three words of each language.

    ``lang, rank, phrase, a, l, r, n, score``: ``a`` is how often the phrase
    occurs (``least`` times or more), ``l`` and ``r`` how often its two parts
    do, ``n`` counts the words of the language, and ``score`` is
    ``floor(1000000 * a * a / (l * r))``.  A triple is cut where its score is
    lowest, after the first word if both are equal.  A pair is left out if a
    triple around it makes up ``inside_percent`` of its occurrences or more.
    """
    texts = docs.select(
        F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text")
    )
    send = docs.sparkSession.sparkContext.broadcast
    frequent = send(_filter(pair_counts(texts), least))
    triples = send(_filter(pair_counts(texts, frequent), least))
    # Rare words count for the totals only.
    found = stored(_added_up(phrase_runs(texts, frequent, triples)).where((F.col("a") >= least) | F.col("w2").isNull()))
    totals = found.where("w2 is null").groupBy("lang").agg(F.sum("a").alias("n"))
    often = found.where(F.col("a") >= least)
    words = often.where("w2 is null").select("lang", "w1", "a")
    pairs = often.where("w2 is not null and w3 is null").select("lang", "w1", "w2", "a")
    triples = often.where("w3 is not null").select("lang", "w1", "w2", "w3", "a")

    word = lambda column, name: words.select("lang", F.col("w1").alias(column), F.col("a").alias(name))
    pair = lambda a, b, name: pairs.select("lang", F.col("w1").alias(a), F.col("w2").alias(b), F.col("a").alias(name))

    around = triples.select("lang", "a", F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("p"))
    around = around.groupBy("lang", "p.w1", "p.w2").agg(F.max("a").alias("longest"))
    alone = (
        pairs.join(around, ["lang", "w1", "w2"], "left")
        .where(F.col("longest").isNull() | (100 * F.col("longest") < inside_percent * F.col("a")))
        .join(word("w1", "l"), ["lang", "w1"])
        .join(word("w2", "r"), ["lang", "w2"])
        .select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", "l", "r", _score("l", "r").alias("score"))
    )
    cut = (
        triples.join(word("w1", "l1"), ["lang", "w1"])
        .join(pair("w2", "w3", "r1"), ["lang", "w2", "w3"])
        .join(pair("w1", "w2", "l2"), ["lang", "w1", "w2"])
        .join(word("w3", "r2"), ["lang", "w3"])
        .withColumns({"s1": _score("l1", "r1"), "s2": _score("l2", "r2")})
    )
    first = F.col("s1") <= F.col("s2")
    either = lambda a, b: F.when(first, F.col(a)).otherwise(F.col(b))
    cut = cut.select(
        "lang",
        F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"),
        "a",
        either("l1", "l2").alias("l"),
        either("r1", "r2").alias("r"),
        either("s1", "s2").alias("score"),
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = alone.unionByName(cut).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
