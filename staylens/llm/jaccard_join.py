"""Exact similarity join of texts on the Jaccard similarity of their shingles.

Two texts are linked when their sets of word shingles have a Jaccard
similarity of at least ``percent`` / 100.  The join returns the classes that
these links form, without listing the pairs of a class, and loses no link.

* Equal sets are one class from the start; only one text of each goes on.
* Shingles have a global order, rare ones before frequent ones.  Two linked
  sets of n shingles differ in few, so their first common shingle lies in a
  short prefix of both.  If it is rare, it is their common key.
* If it is frequent, they have no rare shingle in common, and a frequent one
  alone would bring unrelated texts together.  So the prefix is extended until
  the few differences can't separate all neighbours in it: two shingles that
  follow each other in one set then do so in the other as well.  These
  combinations of two are the keys of frequent shingles.
* Linked sets have similar sizes.  The texts of a key are parted wherever the
  next larger one is too large for a link, and texts left alone go no further.
* A first round compares the texts of a key with just one of them.  Keys whose
  texts have all become one class are finished, and so are those of two texts.
  For the others a second round compares all texts of different classes, block
  by block.
* Texts are compared by bit vectors first, which give a lower bound of their
  difference and grow with the text, so that they tell long texts apart as
  well.  Only pairs within the bound are compared by their full sets.

Words are runs of characters other than ASCII white space, A-Z lower-cased.  A
text with fewer words than a shingle is one shingle.  Defined results: null and
empty texts have no shingle and are linked with nothing; rows with the same id
must be copies, and each of them is answered; rows without an id are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.frames import keyed_text, map_texts, sent_if_small, stored
from staylens.llm.hashes import MIX, MIX2, paired, run_hashes, word_hashes
from staylens.operators.components import link_components

#: A shingle is frequent from this share of all shingles on, so at most so many are.
FREQUENT = 1_000_000

#: Bytes of the shortest bit vector, and texts of a key compared in one task.
_BYTES, _BLOCK = 128, 1024

#: Pairs that a task collects before it compares their whole bit vectors, and
#: bytes of these vectors compared at a time; both bound its memory.
_PAIRS, _HELD = 500_000, 8_000_000


def shingles(text: bytes | None, size: int, known: dict[bytes, int]) -> np.ndarray:
    """The distinct shingle hashes of a text, in order."""
    words = text.lower().split() if text else []
    return np.unique(run_hashes(word_hashes(words, known), min(size, len(words)), MIX)) if words else np.empty(0, np.uint64)


def difference(n, m, percent: int):
    """The most shingles that are in only one of two linked sets of n and m."""
    return (n + m) * (100 - percent) // (100 + percent)


def prefix_keys(rare: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set: rare shingles of its prefix, and neighbouring frequent
    ones of the extended prefix."""
    n = len(rare) + len(frequent)
    single = rare[: n * (100 - percent) // 100 + 1]
    left = 2 * difference(n, 100 * n // percent, percent) + 2 - len(rare)
    if left < 2:
        return single
    return np.concatenate([single, paired(frequent[: left - 1][: len(frequent) - 1], frequent[1:left], MIX2)])


def _frequent(rows: DataFrame, size: int) -> np.ndarray:
    """Shingles with a share of 1 / ``FREQUENT`` of all, and 16 places, at least.
    The tasks drop those that are in fewer than four places of a chunk."""
    known: dict[bytes, int] = {}

    def count(batch, texts):
        split = [word_hashes(t.lower().split(), known) for t in set(texts) if t]
        values = [run_hashes(w, size, MIX) for w in split if len(w) >= size]
        if not values:
            return None
        values, counts = np.unique(np.concatenate(values), return_counts=True)
        total = int(counts.sum())
        often = counts >= 4
        columns = [np.append(values[often].view(np.int64), 0), np.append(counts[often], 0), np.append(np.zeros(often.sum(), np.int64), total)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "places", "total"])

    counted = stored(map_texts(rows, "shingle bigint, places bigint, total bigint", count))
    total = counted.agg(F.sum("total")).first()[0] or 0
    often = counted.groupBy("shingle").agg(F.sum("places").alias("places")).where(F.col("places") >= max(16, total // FREQUENT))
    return np.sort(np.array([r[0] for r in often.select("shingle").collect()], np.int64).view(np.uint64))


def wide_counts(own: np.ndarray) -> np.ndarray:
    """How many shingles fall on each place, modulo two: a bit vector with at
    least as many places as shingles."""
    places = max(8 * _BYTES, 1 << max(len(own) - 1, 0).bit_length())
    counts = np.bincount((own % np.uint64(places)).astype(np.int64), minlength=places)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little")


def _folded(vectors: list[bytes], size: int) -> np.ndarray:
    """Bit vectors as rows of ``size`` bytes: places that are equal modulo the
    shorter length add up."""
    rows = np.empty((len(vectors), size // 8), np.uint64)
    lengths = np.array([len(v) for v in vectors])
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        own = np.frombuffer(b"".join([vectors[i] for i in at.tolist()]), np.uint64)
        rows[at] = np.bitwise_xor.reduce(own.reshape(len(at), length // size, size // 8), axis=1)
    return rows


def least_differences(x: list[bytes], y: list[bytes]) -> np.ndarray:
    """Lower bounds of the differences of pairs of sets, from their ``wide_counts``."""
    sizes = np.array([min(len(a), len(b)) for a, b in zip(x, y)])
    found = np.zeros(len(sizes), np.int64)
    for size in np.unique(sizes).tolist():
        same = np.flatnonzero(sizes == size)
        step = max(_HELD // size, 1)
        for at in (same[first : first + step] for first in range(0, len(same), step)):
            a, b = (_folded([side[i] for i in at.tolist()], size) for side in (x, y))
            found[at] = np.bitwise_count(a ^ b).sum(1, dtype=np.int64)
    return found


def least_difference(x: np.ndarray, y: np.ndarray) -> int:
    """The same for one pair."""
    return int(least_differences([x.tobytes()], [y.tobytes()])[0])


def _verified(pairs: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` that are linked by their full sets, which are made
    only for the texts of these pairs."""
    pairs = stored(pairs)
    known: dict[bytes, int] = {}

    def full(batch, texts):
        own = [shingles(t, size, known) for t in texts]
        columns = [pa.array([len(x) for x in own], pa.int64()), pa.array([x.tobytes() for x in own], pa.binary())]
        return pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n", "own"])

    def linked(n, m, x, y):
        common = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
        return 100 * common >= percent * (n + m - common)

    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    kind = rows.schema["id"].dataType.simpleString()
    texts = rows.join(sent_if_small(stored(wanted)), "id", "left_semi")
    sets = stored(map_texts(texts, f"id {kind}, n bigint, own binary", full))
    return stored(_tested(pairs, sets, linked))


def _tested(pairs: DataFrame, sets: DataFrame, test) -> DataFrame:
    """The pairs ``a, b`` for which ``test(n_a, n_b, own_a, own_b)`` holds."""
    for x in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("own").alias(f"own_{x}")), x)

    def check(batches):
        for batch in batches:
            columns = [batch.column(c) for c in ("n_a", "n_b", "own_a", "own_b")]
            keep = [test(n.as_py(), m.as_py(), x.as_buffer(), y.as_buffer()) for n, m, x, y in zip(*columns)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(check, pairs.select("a", "b").schema)


def near_classes(
    docs: DataFrame, percent: int = 90, size: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key, n_shingles, component_id`` (the smallest id of the class) per row."""
    if not 75 <= percent <= 100:
        raise ValueError("percent must be between 75 and 100")
    kind = docs.schema[key].dataType.simpleString()
    rows = keyed_text(docs, key, text).where(F.col(key).isNotNull()).withColumnRenamed(key, "id")
    often = docs.sparkSession.sparkContext.broadcast(_frequent(rows, size))
    known: dict[bytes, int] = {}

    def sketch(batch, texts):
        numbers, marks, keys, bits = [], ([], []), [], []
        for value in texts:
            own = shingles(value, size, known)
            numbers.append(len(own))
            # Two independent sums identify a set.
            for mark, mix in zip(marks, (MIX, MIX2)):
                mark.append(np.bitwise_xor.reduce(paired(own, own, mix)) if len(own) else np.uint64(0))
            table = often.value
            at = np.searchsorted(table, own)
            is_often = table[np.minimum(at, len(table) - 1)] == own if len(table) else np.zeros(len(own), bool)
            keys.append(prefix_keys(own[~is_often], own[is_often], percent).view(np.int64))
            bits.append(wide_counts(own).tobytes())
        ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
        columns = [batch.column("id"), pa.array(numbers, pa.int64())]
        columns += [pa.array(np.array(m, np.uint64).view(np.int64)) for m in marks]
        columns += [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))]
        columns += [pa.array(bits, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["id", "n", "mark1", "mark2", "keys", "bits"])

    schema = f"id {kind}, n bigint, mark1 bigint, mark2 bigint, keys array<bigint>, bits binary"
    sketched = stored(map_texts(rows, schema, sketch))
    alike = ["n", "mark1", "mark2"]
    distinct = stored(sketched.where("n > 0").groupBy(*alike).agg(F.min("id").alias("id")))

    index = sketched.join(distinct.select("id"), "id", "left_semi").select("id", "n", F.explode("keys").alias("key"))
    members = stored(parted_by_size(index, percent))
    vectors = stored(sketched.join(members.select("id").distinct(), "id", "left_semi").select("id", "n", "bits"))

    lows = members.groupBy("key").agg(F.min_by(F.struct("id", "n"), "id").alias("low"))
    stars = members.join(lows, "key").where("id != low.id")
    # Sets of too different sizes need no look at their vectors.
    stars = stars.where((100 + percent) * F.abs(F.col("n") - F.col("low.n")) <= (100 - percent) * (F.col("n") + F.col("low.n")))
    stars = stars.select(F.col("low.id").alias("a"), F.col("id").alias("b")).distinct()
    links = _verified(_within_bound(stars, vectors, percent), rows, size, percent)
    labels = link_components(links)
    placed = members.join(labels.select(F.col("node").alias("id"), "component"), "id", "left")
    placed = stored(placed.select("key", "id", F.coalesce("component", "id").alias("class")))
    rest = _pairs_between_classes(placed, vectors, percent)
    links = links.unionByName(_verified(rest, rows, size, percent))

    labels = link_components(links)
    classes = distinct.join(labels.select(F.col("node").alias("id"), "component"), "id", "left")
    classes = classes.select(*alike, F.coalesce("component", "id").alias("component_id"))
    answered = sketched.select("id", *alike).join(classes, alike, "left")
    return answered.select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def parted_by_size(index: DataFrame, percent: int) -> DataFrame:
    """The rows ``id, n, key`` of ``index`` with a key of its own for each group
    of texts between whose sizes ``n`` no gap rules out a link; texts that are
    alone in their group are left out."""
    by_size = Window.partitionBy("key").orderBy("n")
    gap = lambda small, large: F.coalesce(100 * small < percent * large, F.lit(True))
    rows = index.withColumns(
        {"first": gap(F.lag("n").over(by_size), F.col("n")), "last": gap(F.col("n"), F.lead("n").over(by_size))}
    )
    group = F.last(F.when(F.col("first"), F.col("n")), ignorenulls=True).over(by_size)
    return rows.withColumn("group", group).where("not (first and last)").select("id", "n", F.xxhash64("key", "group").alias("key"))


def _within_bound(pairs: DataFrame, vectors: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose bit vectors allow a link."""
    for x in "ab":
        pairs = pairs.join(vectors.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}")), x)

    def check(batches):
        for batch in batches:
            n, m = (batch.column(f"n_{c}").to_numpy() for c in "ab")
            # Sets of too different sizes need no look at their vectors.
            near = np.abs(n - m) <= difference(n, m, percent)
            part = batch.filter(pa.array(near))
            least = least_differences(*(part.column(f"bits_{c}").to_pylist() for c in "ab"))
            yield part.select(["a", "b"]).filter(pa.array(least <= difference(n[near], m[near], percent)))

    return pairs.mapInArrow(check, pairs.select("a", "b").schema)


def _pairs_between_classes(members: DataFrame, vectors: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts that share a key, are in different classes so far and
    have bit vectors that allow a link.

    The texts of a key are dealt into blocks of about ``_BLOCK`` rows, and a
    task compares two blocks at a time, so no key has to fit into one task.
    Near copies share many keys.  Of keys with the same texts only one is used,
    and keys with the same first text lie together, so that most pairs leave
    their task once and not once for every key.
    """
    same_texts = [F.expr(f"bit_xor(xxhash64(id, {i}))").alias(f"texts{i}") for i in (1, 2)]
    open_ = members.groupBy("key").agg(
        F.min("class").alias("low"), F.max("class").alias("high"), F.count("id").alias("size"), F.min("id").alias("text"), *same_texts
    )
    # The first round has compared the only pair of two texts.
    open_ = open_.where("low < high and size > 2").groupBy("size", "texts1", "texts2").agg(F.min("key").alias("key"), F.min("text").alias("text"))
    open_ = open_.select("key", F.xxhash64("text").alias("text"), F.expr(f"int(ceil(size / {_BLOCK}))").alias("blocks"))
    rows = members.join(open_, "key").join(vectors, "id").withColumn("own", F.expr("int(pmod(xxhash64(id), blocks))"))
    rows = rows.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    rows = rows.select("text", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "class", "n", "bits")
    sorted_ = rows.repartition("text", "i", "j").sortWithinPartitions("text", "i", "j", "key")
    kind = members.schema["id"].dataType.simpleString()

    def compare(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            group = np.stack([table.column(c).to_numpy() for c in ("key", "i", "j")], 1)
            starts = np.flatnonzero(np.append(True, (group[1:] != group[:-1]).any(1)))
            # The last group may go on in the next batch.
            yield from _compared(table.slice(0, starts[-1]), starts, percent)
            rest = table.slice(starts[-1])
        if rest is not None:
            yield from _compared(rest, np.array([0, rest.num_rows]), percent)

    return sorted_.mapInArrow(compare, f"a {kind}, b {kind}").distinct()


def _compared(table: pa.Table, starts: np.ndarray, percent: int):
    if not table.num_rows:
        return
    ids = table.column("id").combine_chunks()
    n, own, i, j = (table.column(c).to_numpy() for c in ("n", "own", "i", "j"))
    classes = table.column("class").combine_chunks().dictionary_encode().indices.to_numpy()
    bits = table.column("bits").to_pylist()
    short = _folded(bits, _BYTES)
    code = ids.dictionary_encode().indices.to_numpy()
    left, right, waiting = [], [], 0

    def within_bound():
        """The pairs found so far, once each, whose whole vectors allow a link."""
        x, y = np.concatenate(left), np.concatenate(right)
        low, high = np.minimum(code[x], code[y]), np.maximum(code[x], code[y])
        once = np.unique(low.astype(np.int64) << 32 | high, return_index=True)[1]
        x, y = x[once], y[once]
        least = least_differences([bits[i] for i in x.tolist()], [bits[i] for i in y.tolist()])
        keep = least <= difference(n[x], n[y], percent)
        return pa.RecordBatch.from_arrays([ids.take(pa.array(side[keep])) for side in (x, y)], ["a", "b"])

    for start, stop in zip(starts[:-1], starts[1:]):
        for x in range(start, stop - 1):
            y = np.arange(x + 1, stop)
            y = y[(classes[y] != classes[x]) & ((own[y] != own[x]) | (i[x] == j[x]))]
            bound = difference(n[x], n[y], percent)
            near = np.abs(n[y] - n[x]) <= bound
            y, bound = y[near], bound[near]
            y = y[np.bitwise_count(short[y] ^ short[x]).sum(1, dtype=np.int64) <= bound]
            if len(y):
                left.append(np.full(len(y), x))
                right.append(y)
                waiting += len(y)
        if waiting > _PAIRS:
            yield within_bound()
            left, right, waiting = [], [], 0
    if left:
        yield within_bound()
