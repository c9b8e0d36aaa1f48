"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.sources.tables import shared_dir

#: Documents handled together inside a task; bounds its Python memory.
CHUNK_BYTES = 1_000_000

#: Ids that are sent to every executor at most.
SENT_ROWS = 1_000_000


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the cluster's shared folder and read it
    back.  Later steps start from the files, so losing an executor never
    repeats the work before them."""
    path = shared_dir(df.sparkSession, "llm", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(ids: DataFrame) -> DataFrame:
    """Stored ``ids`` for a join with large rows: sent to every executor while
    they are at most ``SENT_ROWS``, so that the large rows stay in place."""
    return F.broadcast(ids) if ids.count() <= SENT_ROWS else ids


def keyed_text(df: DataFrame, key: str, text: str) -> DataFrame:
    """Only the key and the text (as ``text``), whatever other columns the
    table has; nothing can clash with what an operator adds."""
    return df.select(F.col(key).alias(key), F.col(text).cast("string").alias("text"))


def utf8(column: pa.Array) -> list[bytes | None]:
    """A string column as UTF-8 bytes, without decoding."""
    return column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary()).to_pylist()


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Arrow batches cut so that each holds about ``CHUNK_BYTES`` of text (a
    longer single text stays whole), with the texts as bytes."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        first = size = 0
        lengths = pc.binary_length(column).to_pylist()
        for i, n in enumerate(lengths):
            if size and size + (n or 0) > CHUNK_BYTES:
                yield batch.slice(first, i - first), utf8(column.slice(first, i - first))
                first, size = i, 0
            size += n or 0
        if first < len(lengths):
            yield batch.slice(first), utf8(column.slice(first))


def map_texts(
    df: DataFrame,
    schema: str | StructType,
    function: Callable[[pa.RecordBatch, list[bytes | None]], pa.RecordBatch | None],
    text: str = "text",
) -> DataFrame:
    """``function`` over the chunks of ``df``, inside the tasks that hold them."""

    def run(batches):
        for part, texts in chunks(batches, text):
            out = function(part, texts)
            if out is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema)
