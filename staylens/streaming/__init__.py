"""Structured Streaming jobs over arriving exports.

Every job keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off.  Sinks are exactly-once: the calendar is
appended through Spark's Parquet file sink, and keyed results are merged
into a versioned table whose version is the micro-batch id, so a replayed
batch rewrites the same version with the same rows.
"""
