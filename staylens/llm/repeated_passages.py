"""Removal of long passages that an earlier document already has.

A passage is any run of ``window`` words; it is a repeat in every document
but the one with the smallest id that contains it.  Comparing all windows of
a corpus would shuffle one row per word, so repeats are found by seed and
extend:

* Seeds.  Every window of ``window`` words holds ``window - seed + 1`` runs of
  ``seed`` words; the one with the smallest hash is the window's anchor.  Equal
  windows have equal anchors, and neighbouring windows mostly share one, so a
  document gives one anchor per dozen words.  Documents are joined on anchors;
  anchors found in a single document end here.
* Extension.  An anchor stands for the run of neighbouring windows that share
  it.  First whole runs are compared: where an earlier document has the same
  run, all its windows are repeats.  What is left are the borders of repeats,
  where one document goes on differently from another.  There the match is
  extended window by window, once per distinct run.  The covered words of
  neighbouring windows join into maximal repeats.

Runs and windows are compared by 128 bits of hash, and all groupings take
minima, which Spark combines before the shuffle.  So a passage found in a
third of all documents is no hot spot, and no two documents are ever paired.

Words are runs of characters other than ASCII white space.  Defined results:
null and empty texts, and texts shorter than a window, lose nothing; a repeat
inside one document stays; rows with the same id must be copies, and each
of them is answered; rows without an id lose nothing and take nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import keyed_text, map_texts, stored
from staylens.llm.hashes import MIX, MIX2, paired, run_hashes, word_hashes


def runs(words: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """The runs of neighbouring windows with one anchor: the anchor's hash, a
    hash of all words of the run, its first window and number of windows."""
    seeds = run_hashes(words, seed, MIX)
    view = np.lib.stride_tricks.sliding_window_view(seeds, window - seed + 1)
    # Leftmost smallest seed of each window, a block of windows at a time.
    at = np.concatenate([view[i : i + 65536].argmin(1) for i in range(0, len(view), 65536)]) + np.arange(len(view))
    start = np.flatnonzero(np.diff(at, prepend=-1))
    count = np.diff(start, append=len(at))
    # A run is shorter than two windows, so its first and last cover it.
    whole = run_hashes(words, window, MIX2)
    content = paired(whole[start], whole[start + count - 1] + count.astype(np.uint64), MIX2)
    return seeds[at[start]].view(np.int64), content.view(np.int64), start.astype(np.int32), count.astype(np.int32)


def repeated_windows(
    docs: DataFrame, window: int = 50, seed: int = 25, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key, start, count``: runs of ``count`` windows, the first at word
    ``start``, that also occur in a document with a smaller id."""
    if not window // 2 <= seed <= window:
        raise ValueError("seed must be between half a window and a window")
    kind = docs.schema[key].dataType.simpleString()
    rows = keyed_text(docs, key, text).where(F.col(key).isNotNull())
    known: dict[bytes, int] = {}

    def table(batch, owners, columns, names):
        if not owners:
            return None
        ids = batch.column(key).take(pa.array(np.concatenate(owners)))
        return pa.RecordBatch.from_arrays([ids, *[pa.array(np.concatenate(c)) for c in columns]], [key, *names])

    def seeds(batch, texts):
        owners, columns = [], ([], [], [], [])
        for i, value in enumerate(texts):
            words = value.split() if value else []
            if len(words) < window:
                continue
            for column, x in zip(columns, runs(word_hashes(words, known), window, seed)):
                column.append(x)
            owners.append(np.full(len(columns[0][-1]), i))
        return table(batch, owners, columns, ["anchor", "run", "start", "count"])

    schema = f"`{key}` {kind}, anchor bigint, run bigint, start int, count int"
    found = stored(map_texts(rows, schema, seeds))
    contents = stored(found.groupBy("anchor", "run").agg(F.min(key).alias("low"), F.max(key).alias("high")))
    whole = (
        found.join(contents.where("low < high").select("anchor", "run", "low"), ["anchor", "run"])
        .where(F.col(key) > F.col("low"))
        .select(key, "start", "count")
    )
    forks = contents.groupBy("anchor").agg(F.count("run").alias("runs")).where("runs > 1").select("anchor")
    borders = contents.join(forks, "anchor", "left_semi").groupBy(F.col("low").alias(key)).agg(F.collect_set("run").alias("runs"))

    def extend(batch, texts):
        owners, columns = [], ([], [], [])
        for i, (value, wanted) in enumerate(zip(texts, batch.column("runs"))):
            words = word_hashes(value.split(), known)
            anchor, run, start, count = runs(words, window, seed)
            own = np.isin(run, wanted.values.to_numpy())
            at = np.concatenate([np.arange(s, s + c, dtype=np.int32) for s, c in zip(start[own], count[own])])
            columns[0].append(np.repeat(anchor[own], count[own]))
            columns[1].append(run_hashes(words, window, MIX2)[at].view(np.int64))
            columns[2].append(at)
            owners.append(np.full(len(at), i))
        return table(batch, owners, columns, ["anchor", "hash", "start"])

    windows = stored(map_texts(rows.join(borders, key), f"`{key}` {kind}, anchor bigint, hash bigint, start int", extend))
    first = windows.groupBy("anchor", "hash").agg(F.min(key).alias("low"), F.max(key).alias("high")).where("low < high")
    single = (
        windows.join(first.select("anchor", "hash", "low"), ["anchor", "hash"])
        .where(F.col(key) > F.col("low"))
        .select(key, "start", F.lit(1).alias("count"))
    )
    return whole.unionByName(single)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, seed: int = 25, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key, n_words, n_removed, text`` for every row of ``docs``: the kept
    words, joined by single spaces."""
    kind = docs.schema[key].dataType.simpleString()
    spans = F.collect_list(F.struct("start", "count")).alias("repeats")
    found = repeated_windows(docs, window, seed, key, text).groupBy(key).agg(spans)

    def cut(batch, texts):
        counts, removed, kept = [], [], []
        for value, repeats in zip(texts, batch.column("repeats")):
            words = value.split() if value else []
            gone = np.zeros(len(words) + 1, np.int64)
            if repeats.is_valid:
                start, count = (x.to_numpy() for x in repeats.values.flatten())
                np.add.at(gone, start, 1)
                np.add.at(gone, start + count + window - 1, -1)
            mask = np.cumsum(gone[:-1]) > 0
            counts.append(len(words))
            removed.append(int(mask.sum()))
            kept.append(b" ".join([w for w, m in zip(words, mask) if not m] if mask.any() else words))
        columns = [batch.column(key), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
        columns.append(pa.array(kept, pa.binary()).cast(pa.string()))
        return pa.RecordBatch.from_arrays(columns, [key, "n_words", "n_removed", "text"])

    joined = keyed_text(docs, key, text).join(found, key, "left")
    return map_texts(joined, f"`{key}` {kind}, n_words bigint, n_removed bigint, text string", cut)
