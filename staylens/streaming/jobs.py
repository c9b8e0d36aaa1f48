"""Streaming jobs.  Each ``stream_*`` function runs its query until the
currently available input is processed (``availableNow``) and returns the
result table; pass ``trigger`` to keep it running instead."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from staylens.operators import cleaning, runs, sentiment
from staylens.plans import inputs
from staylens.plans.staging import latest_wins
from staylens.sources.tables import shared_dir, source_key
from staylens.sources.versioned import VersionedTable
from staylens.streaming.sinks import replace_by_key, versioned_sink
from staylens.streaming.sources import table_stream


# Reference SQL of the streams' final results, for DuckDB over the raw tables:
# once the whole table has passed, each stream equals a batch result.
STREAM_CALENDAR_INGEST_SQL = "WITH " + inputs.CLEAN_CALENDAR_SQL + " SELECT * FROM cal"

STREAM_LISTING_UPSERT_SQL = (
    "WITH " + inputs.LATEST_LISTINGS_SQL + " SELECT id, last_scraped, name, host_id, price FROM latest"
)

STREAM_REVIEW_SENTIMENT_COUNTS_SQL = (
    "WITH "
    + inputs.LABELLED_REVIEWS_SQL
    + """ SELECT listing_id, count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'unknown') AS unknown
FROM dedup_labelled GROUP BY listing_id"""
)

STREAM_WEEKLY_REVIEW_COUNTS_SQL = """
SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, count(DISTINCT id) AS reviews
FROM reviews GROUP BY 1
"""

STREAM_MONTHLY_BOOKING_COUNTS_SQL = (
    "WITH "
    + inputs.CLEAN_CALENDAR_SQL
    + """ SELECT CAST(month(date) AS INTEGER) AS month, count(*) AS nights,
       count(*) FILTER (WHERE NOT available) AS booked_nights
FROM cal WHERE date IS NOT NULL GROUP BY 1"""
)


STREAM_CANCELLED_BOOKINGS_SQL = (
    "WITH "
    + inputs.CLEAN_CALENDAR_SQL
    + """, seen AS (
  SELECT listing_id, date, scraped_at, bool_or(available) AS free FROM cal WHERE date IS NOT NULL GROUP BY ALL
), following AS (
  SELECT *, lead(free) OVER w AS next_free, lead(scraped_at) OVER w AS next_at
  FROM seen WINDOW w AS (PARTITION BY listing_id, date ORDER BY scraped_at)
)
SELECT listing_id, date, scraped_at AS booked_at, next_at AS freed_at FROM following WHERE NOT free AND next_free"""
)


def _root(spark: SparkSession, job: str, base_dir: str, target_dir: str | None) -> str:
    return target_dir or shared_dir(spark, "streams", job, source_key(base_dir))


def run(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None):
    """Start a query with its checkpoint; without ``trigger``, process what
    is available now and wait for it to finish."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(**trigger).start()


def ingest_calendar(stream: DataFrame, data_dir: str, checkpoint: str, trigger: dict | None = None):
    """Clean arriving calendar rows and append them to a Parquet folder.

    The file sink records committed files in its own log, so after a
    restart every input row is in the folder exactly once.
    """
    cleaned = cleaning.clean_calendar(stream)
    writer = cleaned.writeStream.format("parquet").option("path", data_dir).outputMode("append")
    return run(writer, checkpoint, trigger)


def stream_calendar_ingest(
    spark: SparkSession,
    base_dir: str,
    target_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """The staged calendar after cleaning every arrived calendar row."""
    root = _root(spark, "calendar_ingest", base_dir, target_dir)
    data = os.path.join(root, "data")
    stream = table_stream(spark, base_dir, "calendar", file_glob, max_files_per_trigger)
    ingest_calendar(stream, data, os.path.join(root, "_checkpoint"))
    return spark.read.parquet(data)


LISTING_COLUMNS = ("id", "last_scraped", "name", "host_id", "price")


def stream_listing_upsert(
    spark: SparkSession,
    base_dir: str,
    target_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Staged listings after merging every arrived scrape, latest per id."""
    root = _root(spark, "listing_upsert", base_dir, target_dir)
    table = VersionedTable(spark, os.path.join(root, "table"))
    stream = table_stream(spark, base_dir, "listings", file_glob, max_files_per_trigger)
    writer = stream.select(*LISTING_COLUMNS).writeStream.foreachBatch(versioned_sink(table, latest_wins))
    run(writer, os.path.join(root, "_checkpoint"))
    return table.read()


def stream_review_sentiment_counts(
    spark: SparkSession,
    base_dir: str,
    target_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Sentiment label counts per listing over the review stream.

    A review id already seen in any earlier batch is dropped (the seen ids
    live in the checkpointed state), each new review is labelled with the
    lexicon and counted; changed counts replace the stored ones.
    """
    root = _root(spark, "review_sentiment_counts", base_dir, target_dir)
    table = VersionedTable(spark, os.path.join(root, "table"))
    stream = table_stream(spark, base_dir, "reviews", file_glob, max_files_per_trigger)
    labelled = sentiment.label_sentiment(stream.dropDuplicates(["id"]), inputs.polarity_words(spark, base_dir))
    counts = sentiment.label_counts(labelled)
    writer = counts.writeStream.outputMode("update").foreachBatch(
        versioned_sink(table, replace_by_key(["listing_id"]))
    )
    run(writer, os.path.join(root, "_checkpoint"))
    return table.read()


def stream_cancelled_bookings(
    spark: SparkSession,
    base_dir: str,
    target_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Nights that one scrape shows as booked and the next one as free.

    The stream stores what each scrape saw of each night, every micro-batch in
    a folder of its own that a repeated batch replaces.  Nothing stored is ever
    rewritten, and cancellations are read off all that was seen, so rows may
    come late, twice and in any order, and a restart neither loses nor repeats
    one.
    """
    root = _root(spark, "cancelled_bookings", base_dir, target_dir)
    data = os.path.join(root, "seen")
    stream = table_stream(spark, base_dir, "calendar", file_glob, max_files_per_trigger)
    cleaned = cleaning.clean_calendar(stream.select("listing_id", "date", "available", "scraped_at"))
    seen = cleaned.where(F.col("date").isNotNull()).select("listing_id", "date", "scraped_at", "available")
    writer = seen.writeStream.foreachBatch(
        lambda batch, batch_id: batch.write.mode("overwrite").parquet(f"{data}/batch={batch_id}")
    )
    run(writer, os.path.join(root, "_checkpoint"))
    return runs.cancelled_nights(runs.night_states(spark.read.parquet(data)))


def stream_weekly_review_counts(
    spark: SparkSession,
    base_dir: str,
    target_dir: str | None = None,
    lateness: str = "450 days",
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Distinct reviews per Monday-to-Sunday week of review date.

    The watermark on review date admits rows up to ``lateness`` late; the
    deduplication state for a review id and the count of a week are kept
    until the watermark passes them.
    """
    root = _root(spark, "weekly_review_counts", base_dir, target_dir)
    table = VersionedTable(spark, os.path.join(root, "table"))
    stream = table_stream(spark, base_dir, "reviews", file_glob, max_files_per_trigger)
    timed = stream.withColumn("_at", F.expr("timestamp_seconds(unix_date(date) * 86400L)")).withWatermark("_at", lateness)
    # Days count in UTC whatever the session's time zone, as windows do; they
    # start on Mondays: 1970-01-05, four days after the epoch.
    weeks = (
        timed.dropDuplicates(["id", "_at"])
        .groupBy(F.window("_at", "7 days", startTime="4 days").alias("_week"))
        .agg(F.count(F.lit(1)).alias("reviews"))
        .select(F.expr("date_from_unix_date(int(unix_seconds(_week.start) div 86400))").alias("week_start"), "reviews")
    )
    writer = weeks.writeStream.outputMode("update").foreachBatch(
        versioned_sink(table, replace_by_key(["week_start"]))
    )
    run(writer, os.path.join(root, "_checkpoint"))
    return table.read()


def stream_monthly_booking_counts(
    spark: SparkSession,
    base_dir: str,
    target_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Running nights and booked nights per month of year over the calendar
    stream; the twelve counters live in the checkpointed state."""
    root = _root(spark, "monthly_booking_counts", base_dir, target_dir)
    table = VersionedTable(spark, os.path.join(root, "table"))
    stream = table_stream(spark, base_dir, "calendar", file_glob, max_files_per_trigger)
    cleaned = cleaning.clean_calendar(stream).where(F.col("date").isNotNull())
    months = cleaned.groupBy(F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("nights"), F.count_if(~F.col("available")).alias("booked_nights")
    )
    writer = months.writeStream.outputMode("update").foreachBatch(
        versioned_sink(table, replace_by_key(["month"]))
    )
    run(writer, os.path.join(root, "_checkpoint"))
    return table.read()
