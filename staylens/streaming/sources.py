"""Streams of table rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens import schemas
from staylens.sources.tables import table_path


def table_stream(
    spark: SparkSession,
    source_dir: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of table ``name`` as a stream with its declared schema (no inference).

    The table is ``<source_dir>/<name>.parquet``, a file or a folder of part
    files.  With ``file_glob`` it is all files in ``source_dir`` that match.
    """
    reader = spark.readStream.schema(schemas.RAW[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        return reader.option("pathGlobFilter", file_glob).parquet(source_dir)
    # As a pattern the path may name a single file, which a stream otherwise refuses.
    return reader.parquet(f"{table_path(source_dir, name)[:-1]}[t]")
