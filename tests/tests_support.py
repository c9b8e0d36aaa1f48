"""Helpers for tests that deliver a table as several files."""

import glob
import os


def split_into_files(spark, source_path, folder, name, parts=4):
    """Write the rows of ``source_path`` as ``parts`` Parquet files named
    ``<name>-<i>.parquet`` in ``folder``, in their original order; returns
    the file paths."""
    df = spark.read.parquet(source_path)
    scratch = os.path.join(folder, f"_{name}")
    df.coalesce(1).write.parquet(scratch)
    rows = spark.read.parquet(scratch)
    n = rows.count()
    paths = []
    from pyspark.sql import functions as F

    numbered = rows.withColumn("_i", F.monotonically_increasing_id())
    for i in range(parts):
        part = numbered.where((F.col("_i") * parts / max(n, 1)).cast("int") == i).drop("_i")
        out = os.path.join(folder, f"_{name}_{i}")
        part.coalesce(1).write.parquet(out)
        src = glob.glob(os.path.join(out, "part-*.parquet"))[0]
        dest = os.path.join(folder, f"{name}-{i}.parquet")
        os.link(src, dest)
        paths.append(dest)
    return paths
