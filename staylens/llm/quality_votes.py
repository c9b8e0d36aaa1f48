"""Quality filtering by weak supervision.

Heuristic rules look at a text and vote: good, bad, or abstain.  No rule can
reject a text against the others alone, so frequent kinds of damage are looked
at by two.  Expectation-maximisation over all vote patterns of the corpus
estimates how often each rule votes right on good and on bad texts, and every
text gets the posterior probability of being good.

A pattern is one vote per rule, so there are at most ``3 ** rules`` of them
however large the corpus is: Spark counts the patterns, the estimation runs
on those counts, and the posteriors come back as a small broadcast table.

Words are runs of characters other than ASCII white space.  Defined results:
a null, empty or very short text gets a bad length vote and abstentions, since
shares of a few words say nothing, so it is not kept;
rows are independent, so repeated rows get equal results.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from staylens.llm.frames import keyed_text, map_texts

SIGNALS = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "n_lines": "bigint",
    "n_upper": "bigint",
    "n_marks": "bigint",
    "n_symbol_words": "bigint",
    "n_distinct": "bigint",
}

#: Least posterior probability of a text worth keeping.
KEEP_FROM = 0.5

_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123))
_MIX = np.uint64(0x9E3779B97F4A7C15)

#: Words that a text needs before shares of its words mean anything.
LEAST_WORDS = 20

#: name: (column expression over SIGNALS, bad from, good up to); between the
#: two bounds, and where the expression is null, the rule abstains; so do all
#: but the first below ``LEAST_WORDS`` words.
RULES = {
    "length": ("-n_words", -9, -50),
    "word_length": ("abs(word_chars / n_words - 5.5)", 4.5, 2.5),
    "symbols": ("n_symbols / n_words", 0.1, 0.02),
    "repeated_lines": ("n_dup_lines / n_lines", 0.3, 0.1),
    "repeated_words": ("n_repeat_words / n_words", 0.2, 0.05),
    "upper_case": ("n_upper / word_chars", 0.3, 0.12),
    "exclamations": ("n_marks / n_words", 0.15, 0.03),
    "symbol_words": ("n_symbol_words / n_words", 0.3, 0.1),
    "variety": ("-n_distinct * power(n_words, -0.5)", -2, -4),
}


def text_signals(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the ``SIGNALS`` of every text: words, code points in words,
    symbols ``#*$%&|<>``, lines equal to an earlier one, words inside 5-word
    windows that occur again in the text, lines, capitals, exclamation marks,
    words with a symbol and different words."""

    def measure(batch, texts):
        return pa.RecordBatch.from_arrays([batch.column(key), *_measured(texts)], [key, *SIGNALS])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, " + ", ".join(f"{k} {v}" for k, v in SIGNALS.items())
    return map_texts(keyed_text(docs, key, text), schema, measure)


def _measured(texts: list[bytes | None]) -> list[pa.Array]:
    rows, hashes = [], []
    for value in texts:
        value = value or b""
        words = value.split()
        hashes.append(np.fromiter(map(hash, words), np.int64, len(words)))
        lines = [x for x in value.split(b"\n") if x.strip()]
        joined = b"".join(words)
        symbols = len(value) - len(value.translate(None, _SYMBOLS))
        rows.append(
            (
                len(words),
                len(joined.decode()),
                symbols,
                len(lines) - len(set(lines)),
                0,
                len(lines),
                len(joined) - len(joined.translate(None, _UPPER)),
                value.count(b"!"),
                sum(w != w.translate(None, _SYMBOLS) for w in words) if symbols else 0,
                len(set(words)),
            )
        )
    table = np.array(rows, np.int64)
    table[:, 4] = _repeated(hashes)
    return [pa.array(c) for c in table.T]


def _repeated(texts: list[np.ndarray], size: int = 5) -> np.ndarray:
    """For each text, the words inside a window of ``size`` words that occurs
    at least twice in it."""
    lengths = np.array([len(x) for x in texts])
    flat = np.concatenate(texts).view(np.uint64)
    owner = np.repeat(np.arange(len(texts)), lengths)
    if len(flat) < size:
        return np.zeros(len(texts), np.int64)
    count = len(flat) - size + 1
    window = owner[:count].astype(np.uint64) * _MIX
    for j in range(size):
        window = (window + flat[j : j + count]) * _MIX
        window ^= window >> np.uint64(29)
    starts = np.flatnonzero(owner[:count] == owner[size - 1 :])
    order = starts[np.argsort(window[starts], kind="stable")]
    same = window[order[1:]] == window[order[:-1]]
    again = np.concatenate([order[1:][same], order[:-1][same]])
    marked = np.zeros(len(flat), bool)
    for j in range(size):
        marked[again + j] = True
    return np.bincount(owner[marked], minlength=len(texts))


def votes(signals: DataFrame) -> DataFrame:
    """``signals`` with a column ``votes``: one of ``g`` (good), ``b`` (bad)
    and ``-`` (abstains) for each rule, in the order of ``RULES``."""

    def vote(name: str, expression: str, bad: float, good: float):
        value = F.expr(re.sub(r"/ (\w+)", r"/ nullif(\1, 0)", expression))
        if name != "length":
            value = F.when(F.col("n_words") >= LEAST_WORDS, value)
        return F.when(value >= bad, "b").when(value <= good, "g").otherwise("-")

    return signals.withColumn("votes", F.concat(*[vote(name, *rule) for name, rule in RULES.items()]))


def estimate(
    counts: dict[str, int], prior: float = 0.85, start_texts: float = 10, rounds: int = 200
) -> dict[str, float]:
    """Posterior probability of good for each vote pattern.

    Two-class expectation-maximisation over the pattern counts.  Each rule
    looks for one kind of damage, so the start has it notice one bad text in
    four and call three good texts in a thousand bad.  The start also enters
    every estimate with the weight of ``start_texts`` texts, which keeps rates
    off zero and leaves them to the corpus.

    A rule that never errs in the corpus would decide alone.  So a text gets
    the highest of the posteriors that leave out one rule each: where some rule
    finds it good, only bad votes of two rules or more reject it.  A text that
    gets bad votes and no good one counts as bad from the start, which also
    tells the estimation which class is which.
    """
    if not counts:
        return {}
    patterns = sorted(counts)
    number = np.array([counts[p] for p in patterns], float)
    seen = np.array([[[v == "g", v == "b"] for v in p] for p in patterns], float)  # pattern, rule, vote
    start = np.array([[0.997, 0.003], [0.75, 0.25]])[:, None, :]  # class good, bad; vote good, bad
    rates = np.repeat(start, seen.shape[1], 1)
    refused = ~seen[:, :, 0].any(1) & seen[:, :, 1].any(1)
    good = prior
    for _ in range(rounds):
        each = np.einsum("prv,crv->prc", seen, np.log(rates))
        score = each.sum(1) + np.log([good, 1 - good])
        posterior = np.exp(score - score.max(1, keepdims=True))
        posterior /= posterior.sum(1, keepdims=True)
        posterior[refused] = [0, 1]
        mass = np.einsum("p,pc,prv->crv", number, posterior, seen) + start_texts * start
        rates = mass / mass.sum(2, keepdims=True)
        before, good = good, float((number @ posterior[:, 0] + start_texts * prior) / (number.sum() + start_texts))
        if abs(good - before) < 1e-9:
            break
    without = score[:, None, :] - each  # pattern, rule left out, class
    bad = np.exp(np.clip(without[..., 1] - without[..., 0], -700, 700)).min(1)
    return dict(zip(patterns, np.where(refused, 0, 1 / (1 + bad)).tolist()))


def _posteriors(voted: DataFrame) -> DataFrame:
    """``votes, p_good``: a row per vote pattern, at most ``3 ** rules``."""
    counts = {r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()}
    return voted.sparkSession.createDataFrame(list(estimate(counts).items()), "votes string, p_good double")


def quality(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the signals, ``votes`` and ``p_good`` of every document row."""
    voted = votes(text_signals(docs, key, text))
    return voted.join(F.broadcast(_posteriors(voted)), "votes", "left").select(key, *SIGNALS, "votes", "p_good")


def keep_good(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is probably good, with their columns."""
    posteriors = _posteriors(votes(text_signals(docs, key, text)))
    good = [r["votes"] for r in posteriors.where(F.col("p_good") >= KEEP_FROM).collect()]
    columns = docs.columns
    names = {s: next(n for n in (s + "_" * i for i in range(99)) if n not in columns) for s in SIGNALS}

    def measure(batch, texts):
        return pa.RecordBatch.from_arrays([*batch.columns, *_measured(texts)], [*columns, *names.values()])

    schema = StructType([*docs.schema.fields, *[StructField(n, LongType()) for n in names.values()]])
    measured = map_texts(docs, schema, measure, text)
    signals = measured.select(F.struct("*").alias("row"), *[F.col(n).alias(s) for s, n in names.items()])
    return votes(signals).where(F.col("votes").isin(good)).select(*[F.col("row")[c].alias(c) for c in columns])
