"""Token files compressed by grammar.

Documents are written in the order of their ids, as blocks of about
``BLOCK_IDS`` token ids.  A block is compressed on its own by Re-Pair: the most
frequent pairs of neighbouring symbols become new symbols, again and again.
It stores the rules, the number of ids each symbol expands to, the rewritten
sequence and the length of each document.  A reader finds any range of ids by
the running sum of those numbers and expands only the symbols it needs.

The file format is a Parquet folder with one row per block: ``shard, block``
(their order is the order of the ids), ``doc_ids``, ``lengths``, ``terminals``
(the ids behind the first symbols), ``rules`` (two symbols each), ``expanded``
(ids per symbol) and ``symbols``; the last four are little-endian unsigned
32-bit integers, ``symbols`` 16-bit where all of them fit.

Texts are dealt out by ranges of ids, so blocks are built in parallel and a
lost task repeats only its own range.  A document is never split, so a very
long one makes a larger block.  Defined results: a null text is empty and has
only the end id; rows with equal ids lie side by side, ordered by text; rows
without an id come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.frames import chunks, keyed_text
from staylens.llm.token_ids import worker_encoder

BLOCK_IDS = 2_000_000

#: Symbols looked at for pairs in a round, and pairs replaced in it.
_FREQUENT, _PAIRS, _ROUNDS = 1024, 512, 6


def compress(ids: np.ndarray) -> dict[str, np.ndarray]:
    """Re-Pair over one block.  A round counts all pairs of the most frequent
    symbols, replaces the best, and stops when no pair saves more than its rule."""
    seen = np.flatnonzero(np.bincount(ids))
    place = np.zeros(int(seen[-1]) + 1 if len(seen) else 1, np.int32)
    place[seen] = np.arange(len(seen))
    symbols = place[ids]
    rules = np.empty((0, 2), np.int32)
    expanded = np.ones(len(seen), np.int64)
    for _ in range(_ROUNDS):
        if len(symbols) < 2:
            break
        count = np.bincount(symbols, minlength=len(expanded))
        frequent = np.argsort(-count, kind="stable")[:_FREQUENT]
        width = len(frequent) + 1
        rank = np.full(len(count), width - 1, np.int32)
        rank[frequent] = np.arange(width - 1)
        ranks = rank[symbols]
        pairs = ranks[:-1] * width + ranks[1:]
        found = np.bincount(pairs, minlength=width * width)
        found.reshape(width, width)[-1, :] = 0
        found.reshape(width, width)[:, -1] = 0
        best = np.flatnonzero(found > 8)
        best = best[np.argsort(-found[best], kind="stable")[:_PAIRS]]
        if not len(best):
            break
        new = np.full(width * width, -1, np.int32)
        new[best] = len(expanded) + np.arange(len(best))
        replaced = new[pairs]
        at = np.flatnonzero(replaced >= 0)
        # Of pairs that overlap in a row, every second one is replaced.
        row = np.cumsum(np.diff(at, prepend=-2) > 1) - 1
        first = np.flatnonzero(np.diff(row, prepend=-1))
        at = at[(np.arange(len(at)) - first[row]) % 2 == 0]
        symbols[at] = replaced[at]
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols = symbols[left]
        made = np.stack([frequent[best // width], frequent[best % width]], 1).astype(np.int32)
        rules = np.concatenate([rules, made])
        expanded = np.concatenate([expanded, expanded[made].sum(1)])
    small = len(expanded) <= 1 << 16
    return {
        "terminals": seen.astype("<u4"),
        "rules": rules.astype("<u4"),
        "expanded": expanded.astype("<u4"),
        "symbols": symbols.astype("<u2" if small else "<u4"),
    }


def expand(block: dict[str, bytes], start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids ``start`` to ``stop`` of a block, from the symbols that cover them."""
    terminals, expanded = (np.frombuffer(block[k], "<u4") for k in ("terminals", "expanded"))
    rules = np.frombuffer(block["rules"], "<u4").reshape(-1, 2).astype(np.int64)
    symbols = np.frombuffer(block["symbols"], "<u2" if len(expanded) <= 1 << 16 else "<u4").astype(np.int64)
    ends = np.cumsum(expanded[symbols], dtype=np.int64)
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[low - 1]) if low else 0
    symbols = symbols[low:high]
    # The ids of every symbol, one after the other; rules are made of earlier symbols.
    made = [t.tobytes() for t in terminals]
    for first, second in rules.tolist():
        made.append(made[first] + made[second])
    every = np.frombuffer(b"".join(made), "<u4")
    size = expanded.astype(np.int64)
    shift = (np.cumsum(size) - size)[symbols] - (ends[low:high] - size[symbols])
    ids = every[np.repeat(shift, size[symbols]) + np.arange(skipped, skipped + int(size[symbols].sum()))]
    return ids[start - skipped : stop - skipped]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text with the tokenizer file ``tokenizer`` and write the
    ids, each document closed by the end id, to the folder ``path``."""
    definition = docs.sparkSession.sparkContext.broadcast(open(tokenizer, encoding="utf-8").read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, block = worker_encoder(definition.value), TaskContext.get().partitionId(), 0
        known: dict[bytes, bytes] = {}
        ids: list[bytes] = []
        keys: list[pa.Array] = []

        def close():
            made = compress(np.frombuffer(b"".join(ids), "<u4"))
            own = pa.chunked_array(keys).combine_chunks()
            columns = [
                pa.array([shard], pa.int32()),
                pa.array([block], pa.int32()),
                pa.ListArray.from_arrays([0, len(own)], own),
                pa.array([[len(x) // 4 for x in ids]], pa.list_(pa.int32())),
                *[pa.array([x.tobytes()], pa.binary()) for x in made.values()],
            ]
            return pa.RecordBatch.from_arrays(columns, ["shard", "block", "doc_ids", "lengths", *made])

        size = 0
        for batch, texts in chunks(batches):
            new = encoder.encode(texts, known)
            ids += new
            keys.append(batch.column(key))
            size += sum(map(len, new)) // 4
            if size >= BLOCK_IDS:
                yield close()
                ids, keys, size, block = [], [], 0, block + 1
        if ids:
            yield close()

    kind = docs.schema[key].dataType.simpleString()
    ordered = keyed_text(docs, key, text).repartitionByRange(key).sortWithinPartitions(key, "text")
    ordered.mapInArrow(
        encode,
        f"shard int, block int, doc_ids array<{kind}>, lengths array<int>, "
        "terminals binary, rules binary, expanded binary, symbols binary",
    ).write.mode("errorifexists").parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Per document ``key, start, n_tokens, ids``: the number of ids before it
    in the whole corpus, its own number, and the ids as stored integers."""
    blocks = spark.read.parquet(path)
    # Ids before each block: a sum over shards, then over the blocks of one shard.
    sizes = blocks.select("shard", "block", F.expr("aggregate(lengths, 0L, (a, x) -> a + x)").alias("size"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("size"))
    shards = shards.select("shard", F.coalesce(F.sum("size").over(before(Window.orderBy("shard"))), F.lit(0)).alias("first"))
    own = F.coalesce(F.sum("size").over(before(Window.partitionBy("shard").orderBy("block"))), F.lit(0))
    starts = sizes.select("shard", "block", own.alias("own")).join(shards, "shard")
    starts = starts.select("shard", "block", (F.col("first") + F.col("own")).alias("block_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: batch.column(k)[i] for k in batch.schema.names}
                ids = expand({k: row[k].as_buffer() for k in ("terminals", "rules", "expanded", "symbols")})
                lengths = row["lengths"].values.to_numpy()
                ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
                data = pa.py_buffer(ids.astype("<u4").tobytes())
                values = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer((4 * ends).astype(np.int32)), data])
                start = pa.array(ends[:-1] + row["block_start"].as_py())
                out = pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, start, pa.array(lengths.astype(np.int64)), values], [key, "start", "n_tokens", "ids"]
                )
                for at in range(0, out.num_rows, 2000):
                    yield out.slice(at, 2000)

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    joined = blocks.join(starts, ["shard", "block"])
    return joined.mapInArrow(decode, f"`{key}` {kind}, start bigint, n_tokens bigint, ids binary")

