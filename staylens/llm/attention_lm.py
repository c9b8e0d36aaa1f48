"""Scoring texts with a small causal self-attention model, trained in numpy.

The model reads subword ids.  The next id is predicted in steps: its class, then
the id within the class.  Frequent ids are classes of their own, all others share
one.  Both start from the corpus-wide counts of neighbouring ids, and one
attention layer over the last 16 to 31 ids corrects the class.  A class is found
by its group of 16 and then within that, so an id costs 32 exponentials, not 256.

Everything is learned from all training texts, where they lie.  Neighbouring
ids are counted by Spark, which also sums all pairs by first id and class.  The
most frequent pairs, ``PAIRS`` at most, are sent to the tasks; texts meet the
counts of all others in a join, so no pair is lost.  For the attention layer each task trains on its own texts and Spark
averages the weights over the tasks.  The rounds share the blocks out among them,
so every block is learned from once, and the result keeps its size.

A text is scored in overlapping windows of 32 symbols: the first half is only
context, the second half is scored, so each id counts once.

``word_scores`` gives the score of a plain word model for comparison.  Words
with a share of 1 / ``FREQUENT`` of all, of which there can't be more than
that, are scored from a broadcast table; all others meet their counts in a join.

Defined results: a null text is empty and consists of its end; every row gets a
result of its own, also where ids are repeated or missing.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import chain
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import keyed_text, map_texts, stored
from staylens.llm.hashes import word_hashes
from staylens.llm.token_ids import END_ID, worker_encoder

FREQUENT = 100_000
PAIRS = 4_000_000

#: Symbols that are read and classes that are predicted, both by falling
#: frequency, with the last one for the rest; width of the model; and scored ids
#: per window (after as many of context).
_SYMBOLS, _CLASSES, _WIDTH, _BLOCK = 1024, 256, 16, 16

#: Classes per group, groups, and the steps per unit of stored log probabilities.
_MEMBERS, _GROUPS, _STEPS = 16, _CLASSES // 16, 1024
_SHAPES = {
    "embed": (_SYMBOLS, _WIDTH),
    "place": (2 * _BLOCK, _WIDTH),
    "query": (_WIDTH, _WIDTH),
    "key": (_WIDTH, _WIDTH),
    "value": (_WIDTH, _WIDTH),
    "group": (_WIDTH, _GROUPS),
    "out": (_GROUPS, _WIDTH, _MEMBERS),
}


def _ranks(counts: np.ndarray) -> np.ndarray:
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    return rank


def _classes(counts: np.ndarray) -> np.ndarray:
    """Frequent classes are dealt out over the groups, which so weigh about the same."""
    rank = np.minimum(_ranks(counts), _CLASSES - 1)
    return (rank % _GROUPS * _MEMBERS + rank // _GROUPS).astype(np.int16)


def class_sums(target: np.ndarray, pairs: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of first id and class of the second, with the occurrences and the
    number of the pairs in each."""
    cells, place = np.unique((pairs >> 16) * _CLASSES + target[pairs & 0xFFFF], return_inverse=True)
    return cells, np.bincount(place, number, len(cells)), np.bincount(place, minlength=len(cells))


def word_ends(definition: str) -> np.ndarray:
    """1 for the ids of a tokenizer that end a word or text, 0 for the others."""
    model, ends = json.loads(definition)["model"], np.zeros(1 << 16, np.int64)
    suffix = model.get("end_of_word_suffix")
    if suffix:
        ends[[i for token, i in model["vocab"].items() if token.endswith(suffix)]] = 1
    ends[END_ID] = 1
    return ends


def expected(counts: np.ndarray) -> np.ndarray:
    """Probability of each id after one of a kind, from the ``counts`` per kind
    and id; no id is impossible."""
    every = (counts.sum(0) + 1) / (counts + 1 / len(counts)).sum()
    kinds = (counts > 0).sum(1, keepdims=True) + 1
    return (counts + kinds * every) / (counts.sum(1, keepdims=True) + kinds)


class Vocabulary:
    """Symbols and classes of ids, and the pair model, from the counts of the
    training texts: ``counts`` per kind of the id before (``kind`` has that of
    every id) and id, and ``number`` per pair in ``pairs`` (sorted, the first id
    in the upper 16 bits).  Where those are not all pairs, ``sums`` has what
    ``class_sums`` gives for all.  ``room`` says how much is left for new
    followers, per kind."""

    def __init__(self, counts, pairs, number, sums: tuple | None = None, kind=None, room=(1.0, 1.0)):
        counts = np.atleast_2d(counts)
        every, size = counts.sum(0), counts.shape[1]
        self.kind = np.zeros(size, np.int64) if kind is None else kind
        self.symbol = np.minimum(_ranks(every), _SYMBOLS - 1).astype(np.int16)
        self.target = _classes(every)
        second = pairs & 0xFFFF
        cells, total, kinds = sums or class_sums(self.target, pairs, number)
        # An id with many different followers leaves more room for new ones.
        unseen = (np.bincount(cells // _CLASSES, kinds, size) + 1.0) * np.array(room)[self.kind]
        single = expected(counts)
        share = np.stack([np.bincount(self.target, x, _CLASSES) for x in single])
        after = np.bincount(cells, total, size * _CLASSES).astype(float, copy=False).reshape(-1, _CLASSES)
        #: Log probability of each group and each class after an id; 16 bits are
        #: enough, since the model makes the probabilities sum to one again.
        self.prior = np.empty((size, _GROUPS + _CLASSES), np.int16)
        # In parts, since all ids and classes in full precision take much memory.
        for part in (slice(i, i + 4096) for i in range(0, size, 4096)):
            after[part] += unseen[part, None] * share[self.kind[part]]
            groups = after[part].reshape(-1, _GROUPS, _MEMBERS).sum(2)
            prior = np.log(np.hstack([groups, after[part]]) / groups.sum(1, keepdims=True))
            self.prior[part] = np.round(np.maximum(prior, -30) * _STEPS)
        # Pairs that end in the last class, for the id within it.
        rest = self.target[second] == _CLASSES - 1
        self.pairs, self.number = pairs[rest].astype(np.uint32), number[rest].astype(np.float32)
        self.single = single.astype(np.float32)
        self.unseen = unseen.astype(np.float32)
        self.rest = after[:, -1].astype(np.float32)


#: What ``room`` is chosen from.
_ROOMS = 2.0 ** np.arange(-2, 11)


def room_gains(counts: np.ndarray, kind: np.ndarray, kinds: np.ndarray, total: np.ndarray, pairs: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Log probability of some pairs per kind of the first id and ``_ROOMS``,
    each occurrence predicted from all others."""
    first, second = pairs >> 16, pairs & 0xFFFF
    unseen, single = kinds[first] + 1.0, expected(counts)[kind[first], second]
    own = [np.log((number - 1 + m * unseen * single) / (total[first] - 1 + m * unseen)) * number for m in _ROOMS]
    return np.stack([np.bincount(kind[first], x, len(counts)) for x in own], 1)


def within(vocabulary: Vocabulary, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Log probability of each id given its class and the id before it."""
    result = np.zeros(len(ids), np.float32)
    at = np.flatnonzero(vocabulary.target[ids] == _CLASSES - 1)
    before, ids = before[at], ids[at]
    number = vocabulary.unseen[before] * vocabulary.single[vocabulary.kind[before], ids]
    if len(vocabulary.pairs):
        pair = before.astype(np.uint32) << np.uint32(16) | ids
        place = np.minimum(np.searchsorted(vocabulary.pairs, pair), len(vocabulary.pairs) - 1)
        number += vocabulary.number[place] * (vocabulary.pairs[place] == pair)
    result[at] = np.log(number / vocabulary.rest[before])
    return result


def rare_pairs(vocabulary: Vocabulary, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a text whose counts the vocabulary lacks though ``within`` needs
    them, how often each occurs, and what ``within`` took for its count."""
    ids, before = _before([text])
    pair = before.astype(np.uint32) << np.uint32(16) | ids
    pair, times = np.unique(pair[vocabulary.target[ids] == _CLASSES - 1], return_counts=True)
    if len(vocabulary.pairs):
        place = np.minimum(np.searchsorted(vocabulary.pairs, pair), len(vocabulary.pairs) - 1)
        rare = vocabulary.pairs[place] != pair
        pair, times = pair[rare], times[rare]
    first, second = pair >> 16, pair & 0xFFFF
    return pair.astype(np.int64), times, (vocabulary.unseen[first] * vocabulary.single[vocabulary.kind[first], second]).astype(float)


def start_weights() -> dict[str, np.ndarray]:
    """The same start in all tasks.  With ``group`` and ``out`` at zero the model is the pair model."""
    rng = np.random.default_rng(0)
    return {k: (rng.normal(0, 0.3, s) * (k not in ("group", "out"))).astype(np.float32) for k, s in _SHAPES.items()}


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the symbols read in each window, of the one after the last,
    and each window's text.  Position 0 and gaps stand for nothing to read."""
    blocks = np.array([-(-len(t) // _BLOCK) for t in texts])
    owner = np.repeat(np.arange(len(texts)), blocks)
    block = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    length = np.array([len(t) for t in texts])
    first = np.cumsum(length) - length
    at = block[:, None] * _BLOCK + np.arange(-_BLOCK, _BLOCK)
    inside = (at >= 0) & (at < length[owner][:, None])
    return np.where(inside, at + first[owner][:, None], -1), inside, owner


def attend(w: dict[str, np.ndarray], read: np.ndarray, seen: np.ndarray) -> tuple:
    """What the layer makes of the second half of each window, a row per position,
    and what the gradient needs.  ``read``: the symbol before each position."""
    x = w["embed"].take(read, 0) + w["place"]
    own = x[:, _BLOCK:]
    q, k, v = own @ w["query"], x @ w["key"], x @ w["value"]
    attention = q @ k.transpose(0, 2, 1)
    attention *= np.float32(_WIDTH**-0.5)
    later = np.arange(2 * _BLOCK)[None, :] > np.arange(_BLOCK, 2 * _BLOCK)[:, None]
    np.exp(np.clip(attention, -30, 30, out=attention), out=attention)
    attention *= ~later & seen[:, None, :]
    attention /= attention.sum(2, keepdims=True) + np.float32(1e-9)
    return (attention @ v + own).reshape(-1, _WIDTH), (x, own, q, k, v, attention)


def _chances(scores: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Probabilities that sum to one, from corrections of stored log probabilities."""
    scores = np.clip(scores, -30, 30, out=scores)
    scores += prior * np.float32(1 / _STEPS)
    np.exp(scores, out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def _choices(w: dict[str, np.ndarray], prior: np.ndarray, hidden: np.ndarray, target: np.ndarray) -> tuple:
    """Probabilities of all groups and of the classes in the target's group, for
    the positions in ``order`` of their targets' groups, and where each group lies."""
    group = target // _MEMBERS
    order = np.argsort(group, kind="stable")
    ends = np.cumsum(np.bincount(group, minlength=_GROUPS)).tolist()
    parts = [slice(*x) for x in zip([0, *ends], ends)]
    hidden, members = hidden.take(order, 0), np.empty((len(hidden), _MEMBERS), hidden.dtype)
    for out, part in zip(w["out"], parts):
        np.matmul(hidden[part], out, out=members[part])
    own = prior[:, _GROUPS:].reshape(-1, _GROUPS, _MEMBERS)[order, group[order]]
    return _chances(hidden @ w["group"], prior[order, :_GROUPS]), _chances(members, own), order, parts


def forward(w: dict[str, np.ndarray], prior: np.ndarray, read: np.ndarray, seen: np.ndarray) -> tuple:
    """Probability of every class for the second half of each window, and what
    the layer made of it.  ``prior``: the pair model's at the scored positions."""
    hidden, _ = attend(w, read, seen)
    groups = _chances(hidden @ w["group"], prior[:, :_GROUPS])
    own = np.split(prior[:, _GROUPS:], _GROUPS, 1)
    return np.hstack([groups[:, g, None] * _chances(hidden @ w["out"][g], own[g]) for g in range(_GROUPS)]), hidden


def gradient(w, prior, read, seen, target, scored) -> dict[str, np.ndarray]:
    """Gradient of the mean loss over the scored positions."""
    hidden, (x, own, q, k, v, a) = attend(w, read, seen)
    groups, members, order, parts = _choices(w, prior, hidden, target.ravel())
    hidden, target, place = hidden.take(order, 0), target.ravel()[order], np.arange(len(order))
    share = (scored.ravel()[order] / max(1, scored.sum()))[:, None].astype(np.float32)
    for chances, right in ((groups, target // _MEMBERS), (members, target % _MEMBERS)):
        chances[place, right] -= 1
        chances *= share
    change, out = groups @ w["group"].T, np.empty_like(w["out"])
    for g, part in enumerate(parts):
        change[part] += members[part] @ w["out"][g].T
        np.matmul(hidden[part].T, members[part], out=out[g])
    dh = np.empty_like(own)
    dh.reshape(-1, _WIDTH)[order] = change
    flat = lambda t: t.reshape(-1, _WIDTH)
    dv = a.transpose(0, 2, 1) @ dh
    da = dh @ v.transpose(0, 2, 1)
    ds = a * (da - (da * a).sum(2, keepdims=True)) * np.float32(_WIDTH**-0.5)
    dq, dk = ds @ k, ds.transpose(0, 2, 1) @ q
    dx = dk @ w["key"].T + dv @ w["value"].T
    dx[:, _BLOCK:] += dh + dq @ w["query"].T
    symbols = read.ravel().astype(np.intp)
    embed = np.stack([np.bincount(symbols, x, _SYMBOLS) for x in flat(dx).T], 1).astype(w["embed"].dtype)
    return {
        "embed": embed,
        "place": dx.sum(0),
        "query": flat(own).T @ flat(dq),
        "key": flat(x).T @ flat(dk),
        "value": flat(x).T @ flat(dv),
        "group": hidden.T @ groups,
        "out": out,
    }


def _before(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of some texts in a row, and the id before each; a text starts
    after the end of another."""
    ids = np.concatenate(texts)
    before = np.empty_like(ids)
    before[1:] = ids[:-1]
    before[np.cumsum([0, *map(len, texts[:-1])])] = END_ID
    return ids, before


def _texts(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """The ids of a batch, about a million at a time."""
    texts, size = [], 0
    for value in batch.column("ids"):
        texts.append(np.frombuffer(value.as_buffer(), np.uint16))
        size += len(texts[-1])
        if size >= 1_000_000:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def _learned(rows: DataFrame, kind: np.ndarray) -> tuple[Vocabulary, DataFrame | None]:
    """The vocabulary and pair model of all texts of ids, whose ``kind`` says what ends a word, and ``pair, number`` of
    the pairs that are too many to be in it."""

    def count(batches):
        for batch in batches:
            for texts in _texts(batch):
                ids, before = _before(texts)
                pairs, number = np.unique(before.astype(np.uint32) << np.uint32(16) | ids, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(number)], ["pair", "number"])

    counted = rows.select("ids").mapInArrow(count, "pair bigint, number bigint")
    counted = stored(counted.groupBy("pair").agg(F.sum("number").alias("number")))

    def follow(batches):
        for batch in batches:
            pair = batch.column("pair").to_numpy()
            cells, place = np.unique(kind[pair >> 16] << 16 | pair & 0xFFFF, return_inverse=True)
            number = np.bincount(place, batch.column("number").to_numpy(), len(cells)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(number)], ["cell", "number"])

    single = counted.mapInArrow(follow, "cell bigint, number bigint").groupBy("cell").agg(F.sum("number").alias("number")).toArrow()
    counts = np.zeros(2 << 16)
    counts[single["cell"].to_numpy()] = single["number"].to_numpy()
    counts = counts.reshape(2, -1)
    target = _classes(counts.sum(0))

    def add(batches):
        for batch in batches:
            sums = class_sums(target, batch.column("pair").to_numpy(), batch.column("number").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in sums], ["cell", "total", "kinds"])

    cells = counted.mapInArrow(add, "cell bigint, total bigint, kinds bigint")
    cells = cells.groupBy("cell").agg(F.sum("total").alias("total"), F.sum("kinds").alias("kinds")).toArrow()
    sums = tuple(cells[c].to_numpy() for c in ("cell", "total", "kinds"))
    total, kinds = (np.bincount(sums[0] // _CLASSES, x, 1 << 16) for x in sums[1:])

    def try_rooms(batches):
        for batch in batches:
            gains = room_gains(counts, kind, kinds, total, batch.column("pair").to_numpy(), batch.column("number").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(gains.size)), pa.array(gains.ravel())], ["place", "gain"])

    tried = counted.mapInArrow(try_rooms, "place bigint, gain double").groupBy("place").agg(F.sum("gain")).orderBy("place").collect()
    best = np.array([r[1] for r in tried]).reshape(2, -1).argmax(1) if tried else [0, 0]
    # The least power of two from which on there are no more than PAIRS pairs.
    sizes = dict(counted.groupBy(F.length(F.bin("number"))).count().collect())
    least, room = max(sizes, default=0) + 1, PAIRS
    while least > 1 and sizes.get(least - 1, 0) <= room:
        least -= 1
        room -= sizes.get(least, 0)
    often = counted.where(F.col("number") >= 1 << (least - 1)).toArrow().sort_by("pair")
    vocabulary = Vocabulary(counts, often["pair"].to_numpy(), often["number"].to_numpy(), sums, kind, _ROOMS[best])
    return vocabulary, counted.where(F.col("number") < 1 << (least - 1)) if least > 1 else None


def _joined(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[k].ravel() for k in _SHAPES])


def _shaped(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The weights that lie one after the other in ``flat``, not copied."""
    ends = np.cumsum([np.prod(s) for s in _SHAPES.values()])
    return {k: x.reshape(s) for (k, s), x in zip(_SHAPES.items(), np.split(flat, ends[:-1]))}


def train(own, weights: dict[str, np.ndarray], parts: Iterable[list[np.ndarray]], turn: int, rounds: int) -> tuple[dict[str, np.ndarray], int]:
    """Weights after the blocks of round ``turn`` out of ``rounds``, and the steps taken."""
    flat = _joined(weights)
    w, mean, square = _shaped(flat), np.zeros_like(flat), np.zeros_like(flat)
    steps = 0
    for texts in parts:
        ids, before = _before(texts)
        at, inside, _ = windows(texts)
        chosen = np.arange(turn, len(at), rounds)
        for part in np.array_split(chosen, -(-len(chosen) // 64)) if len(chosen) else []:
            read, seen = before[at[part]], inside[part]
            target, scored = own.target[ids[at[part, _BLOCK:]]], seen[:, _BLOCK:]
            steps += 1
            prior = own.prior.take(read[:, _BLOCK:].ravel(), 0)
            g = _joined(gradient(w, prior, own.symbol[read], seen, target, scored))
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            flat -= 0.005 / (1 - 0.9**steps) * mean / (np.sqrt(square / (1 - 0.99**steps)) + 1e-8)
    return w, steps


def _trained(rows: DataFrame, vocabulary, weights: dict[str, np.ndarray], turn: int, rounds: int) -> dict[str, np.ndarray]:
    """One round: every task trains on its share of blocks; the mean of all weights."""

    def run(batches):
        texts = chain.from_iterable(map(_texts, batches))
        w, steps = train(SimpleNamespace(**vocabulary.value), weights, texts, turn, rounds)
        flat = _joined(w).astype(np.float64)
        columns = [np.arange(len(flat)), flat * steps, np.full(len(flat), steps)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "total", "steps"])

    parts = rows.select("ids").mapInArrow(run, "place bigint, total double, steps bigint")
    found = parts.groupBy("place").agg(F.sum("total") / F.nullif(F.sum("steps"), F.lit(0))).orderBy("place").collect()
    if not found or found[0][1] is None:
        return weights
    return _shaped(np.array([r[1] for r in found], np.float32))


def log_probabilities(vocabulary: Vocabulary, weights: dict[str, np.ndarray], texts: list[np.ndarray]) -> np.ndarray:
    """The log10 probability of each text of ids, its end included."""
    ids, before = _before(texts)
    at, inside, owner = windows(texts)
    result = np.bincount(np.repeat(np.arange(len(texts)), [len(t) for t in texts]), within(vocabulary, before, ids), len(texts))
    target = vocabulary.target[ids]
    for i in range(0, len(at), 256):
        part = slice(i, i + 256)
        read = before[at[part]]
        hidden, _ = attend(weights, vocabulary.symbol[read], inside[part])
        right = target[at[part, _BLOCK:]].ravel()
        groups, members, order, _ = _choices(weights, vocabulary.prior.take(read[:, _BLOCK:].ravel(), 0), hidden, right)
        right, place, own = right[order], np.arange(len(order)), np.empty(len(order))
        own[order] = np.log(groups[place, right // _MEMBERS] * members[place, right % _MEMBERS])
        own = own.reshape(-1, _BLOCK)
        result += np.bincount(owner[part], (own * inside[part, _BLOCK:]).sum(1), len(texts))
    return result / np.log(10)


def model_scores(docs: DataFrame, held_out: Column, tokenizer: str, rounds: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Parts of ``key, score``, to be summed by key; texts that are not ``held_out`` train the model."""
    context = docs.sparkSession.sparkContext
    definition = context.broadcast(open(tokenizer, encoding="utf-8").read())

    known: dict[bytes, bytes] = {}

    def encode(batch, texts):
        ids = [np.frombuffer(x, "<u4").astype(np.uint16).tobytes() for x in worker_encoder(definition.value).encode(texts, known)]
        return pa.RecordBatch.from_arrays([batch.column(key), batch.column("held_out"), pa.array(ids, pa.binary())], [key, "held_out", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(key, F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).cast("string").alias("text"))
    encoded = stored(map_texts(rows, f"`{key}` {kind}, held_out boolean, ids binary", encode))
    training = encoded.where("not held_out")

    learned, others = _learned(training, word_ends(definition.value))
    vocabulary, weights = context.broadcast(vars(learned)), start_weights()
    for turn in range(rounds):
        weights = _trained(training, vocabulary, weights, turn, rounds)

    def score(batches):
        own = SimpleNamespace(**vocabulary.value)
        for batch in batches:
            if batch.num_rows:
                scores = np.concatenate([log_probabilities(own, weights, texts) for texts in _texts(batch)])
                yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(scores)], [key, "score"])

    scored = encoded.select(key, "ids").mapInArrow(score, f"`{key}` {kind}, score double")
    if others is None:
        return scored

    def look_up(batches):
        own = SimpleNamespace(**vocabulary.value)
        for batch in batches:
            for i, value in enumerate(batch.column("ids")):
                pair, times, taken = rare_pairs(own, np.frombuffer(value.as_buffer(), np.uint16))
                if len(pair):
                    owner = batch.column(key).take(pa.array(np.full(len(pair), i)))
                    columns = [owner, *map(pa.array, (pair, times, taken))]
                    yield pa.RecordBatch.from_arrays(columns, [key, "pair", "times", "taken"])

    rare = encoded.select(key, "ids").mapInArrow(look_up, f"`{key}` {kind}, pair bigint, times bigint, taken double")
    gain = F.expr("times * log10(1 + number / taken)").alias("score")
    return scored.unionByName(rare.join(others, "pair").select(key, gain))


def word_scores(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Parts of ``key, n_tokens, n_known, base_score``, to be summed by key,
    with the number of training tokens in ``train_tokens``."""
    rows = docs.select(key, F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).cast("string").alias("text"))
    known: dict[bytes, int] = {}
    hashed = lambda t: word_hashes(t.lower().split() if t else [], known)

    def count(batch, texts):
        words, number = np.unique(np.concatenate([hashed(t) for t in texts]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(number)], ["word", "number"])

    training = rows.where("not held_out")
    counts = stored(map_texts(training, "word bigint, number bigint", count).groupBy("word").agg(F.sum("number").alias("number")))
    ends = training.count()
    words, distinct = counts.agg(F.coalesce(F.sum("number"), F.lit(0)), F.count("word")).first()
    total, kinds = words + ends, distinct + (ends > 0)
    often = counts.where(F.col("number") * FREQUENT >= total).orderBy("word").collect() if words else []
    table = docs.sparkSession.sparkContext.broadcast(np.array([tuple(r) for r in often], np.int64).reshape(-1, 2))
    below = float(np.log10(total + kinds + 1))

    def measure(batch, texts):
        frequent, number = table.value.T
        owners, found, times, scores, sure, sizes = [], [], [], [], [], []
        for i, value in enumerate(texts):
            own, tf = np.unique(hashed(value).view(np.int64), return_counts=True)
            at = np.minimum(np.searchsorted(frequent, own), max(len(frequent) - 1, 0))
            here = frequent[at] == own if len(frequent) else np.zeros(len(own), bool)
            # The first row of a text holds its end and its frequent words.
            size = int(tf.sum()) + 1
            score = np.log10(ends + 1) + (tf[here] * np.log10(number[at[here]] + 1)).sum() - size * below
            rare = ~here
            owners.append(np.full(1 + rare.sum(), i))
            found.append(np.append(own[:1] if len(own) else [i], own[rare]))
            times.append(np.append(0, tf[rare]))
            scores.append(np.append(score, np.zeros(rare.sum())))
            sure.append(np.append(tf[here].sum() + (ends > 0), np.zeros(rare.sum(), np.int64)))
            sizes.append(np.append(size, np.zeros(rare.sum(), np.int64)))
        columns = [batch.column(key).take(pa.array(np.concatenate(owners)))]
        columns += [pa.array(np.concatenate(c).astype(t)) for c, t in ((found, np.int64), (times, np.int64), (scores, float), (sure, np.int64), (sizes, np.int64))]
        return pa.RecordBatch.from_arrays(columns, [key, "word", "times", "own_score", "own_known", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, word bigint, times bigint, own_score double, own_known bigint, n_tokens bigint"
    return map_texts(rows, schema, measure).join(counts, "word", "left").select(
        key,
        "n_tokens",
        F.expr("own_known + if(number is null, 0, times)").alias("n_known"),
        F.expr("own_score + times * log10(coalesce(number, 0) + 1)").alias("base_score"),
        F.lit(total).cast("bigint").alias("train_tokens"),
    )


def scores(docs: DataFrame, held_out: Column, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_tokens, n_known, train_tokens, base_score, score`` per row."""
    # Numbered and written once, so that rows with equal ids stay apart and
    # keep their numbers when a lost executor's work is repeated.
    number = F.monotonically_increasing_id().alias("row")
    columns = [number, F.col(key).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out")]
    rows = stored(docs.select(*columns, F.col(text).cast("string").alias("text")))
    words = word_scores(rows, F.col("held_out"), "row")
    model = model_scores(rows, F.col("held_out"), tokenizer, key="row")
    parts = words.unionByName(model, allowMissingColumns=True).unionByName(rows.select("row", "id"), allowMissingColumns=True)
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    own = [F.first("id", ignorenulls=True).alias(key), F.max("train_tokens").alias("train_tokens")]
    found = parts.groupBy("row").agg(*own, *sums)
    return found.select(key, "n_tokens", "n_known", "train_tokens", "base_score", "score")
