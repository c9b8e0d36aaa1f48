"""Best-fit packing of documents into training sequences, planned on lengths.

How documents fill sequences depends only on their lengths, and no piece is
longer than a sequence.  So the plan is made on the histogram of lengths: for
each length, longest first, all its pieces go to the open sequences with the
least room that still takes them.  Sequences with equal room are handled as
one group, which keeps the plan's size bounded by the sequence length however
many documents there are.  The plan says, for every length, which ranks among
the pieces of that length take which slots; a piece finds its place by its
rank.

Ranks are taken within a length and a hash of the piece, then shifted by the
counts of the hashes before, so a length shared by a third of all documents
is numbered by many tasks.

Only documents longer than a sequence are cut, into full sequences and a rest.
Defined results: a null or empty text is one piece with only the end id; rows
with equal ids are packed separately.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.frames import keyed_text, map_texts, stored
from staylens.llm.token_ids import worker_encoder

PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(
    docs: DataFrame, tokenizer: str, size: int = 4096, key: str = "doc_id", text: str = "text", keep_ids: bool = False
) -> DataFrame:
    """``key, piece, start, length, ids_crc32`` and, on demand, ``ids`` of every
    piece of at most ``size`` ids."""
    definition = docs.sparkSession.sparkContext.broadcast(open(tokenizer, encoding="utf-8").read())
    known: dict[bytes, bytes] = {}

    def cut(batch, texts):
        owners, rows, kept = [], [], []
        for i, ids in enumerate(worker_encoder(definition.value).encode(texts, known)):
            for piece, at in enumerate(range(0, len(ids), 4 * size)):
                own = ids[at : at + 4 * size]
                owners.append(i)
                rows.append((piece, at // 4, len(own) // 4, zlib.crc32(own)))
                if keep_ids:
                    kept.append(own)
        piece, start, length, crc = np.array(rows, np.int64).T
        columns = [batch.column(key).take(pa.array(owners)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))]
        names = [key, "piece", "start", "length", "ids_crc32"]
        if keep_ids:
            columns, names = [*columns, pa.array(kept, pa.binary())], [*names, "ids"]
        return pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema[key].dataType.simpleString()
    return map_texts(keyed_text(docs, key, text), f"`{key}` {kind}, {PIECES}{', ids binary' * keep_ids}", cut)


def plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int]]:
    """Slots for ``counts`` pieces of each length, as ``(length, first_rank,
    first_sequence, offset)``: from ``first_rank`` on, pieces of that length
    go to consecutive sequences at ``offset``, until the next slot of the length."""
    slots = []
    room: dict[int, list[tuple[int, int]]] = {}  # room left: ranges of sequences (first, number)
    opened = 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        fitting = sorted(r for r in room if r >= length)
        while left:
            if fitting:
                space = fitting[0]
                first, number = room[space].pop()
                if not room[space]:
                    del room[space], fitting[0]
            else:
                # New sequences take as many pieces of this length as fit.
                space, first = size, opened
                number = -(-left // (size // length))
                opened += number
            taken = min(left, number)
            slots.append((length, rank, first, size - space))
            if taken < number:
                room.setdefault(space, []).append((first + taken, number - taken))
            rest = space - length
            if rest:
                room.setdefault(rest, []).append((first, taken))
                if rest >= length and rest not in fitting:
                    fitting = sorted([*fitting, rest])
            left -= taken
            rank += taken
    return slots


def pack(pieces: DataFrame, size: int = 4096, key: str = "doc_id") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``."""
    spark = pieces.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = stored(pieces.withColumn("salt", F.pmod(F.xxhash64(key, "piece", "ids_crc32"), F.lit(salts)).cast("int")))
    groups = stored(salted.groupBy("length", "salt").agg(F.count("piece").alias("number")))
    # At most one row per possible length.
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("number").alias("n")).collect()}
    slots = np.array(plan(counts, size), np.int64).reshape(-1, 4)
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    shifts = groups.select("length", "salt", F.coalesce(F.sum("number").over(before), F.lit(0)).alias("shift"))
    own = F.row_number().over(Window.partitionBy("length", "salt").orderBy(key, "piece", "ids_crc32")) - 1
    ranked = salted.withColumn("own_rank", own).join(shifts, ["length", "salt"])
    ranked = ranked.withColumn("rank", F.col("own_rank") + F.col("shift"))
    table = spark.sparkContext.broadcast(slots)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        own = table.value
        # Slots are ordered by falling length, then rank; one number orders both.
        order = (size - own[:, 0]) * (1 << 48) + own[:, 1]
        at = np.searchsorted(order, (size - length.to_numpy()) * (1 << 48) + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": own[at, 2] + rank.to_numpy() - own[at, 1], "offset": own[at, 3]})

    placed = ranked.withColumn("place", place("length", "rank"))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")
