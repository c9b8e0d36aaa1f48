"""Runs of consecutive booked nights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def booked_stays(nights: DataFrame) -> DataFrame:
    """Maximal runs of consecutive booked nights per listing.

    ``nights`` has one row per listing and night (deduplicated) with a
    boolean ``available``.  Among booked nights, consecutive dates share the
    value ``date - row_number``, so each run is one group.  The window is
    per listing over distinct nights, bounded by the calendar's span however
    often a listing was exported.
    """
    booked = nights.where(~F.col("available")).select("listing_id", "date")
    order = Window.partitionBy("listing_id").orderBy("date")
    islands = booked.withColumn("_run", F.date_sub(F.col("date"), F.row_number().over(order)))
    return (
        islands.groupBy("listing_id", "_run")
        .agg(F.min("date").alias("first_night"), F.max("date").alias("last_night"))
        .select(
            "listing_id",
            "first_night",
            "last_night",
            (F.datediff("last_night", "first_night") + 1).cast("int").alias("nights"),
        )
    )


def longest_booked_run(stays: DataFrame) -> DataFrame:
    """Each listing's longest stay, the first night of the earliest such stay,
    and its number of stays."""
    best = F.min_by(F.col("first_night"), F.struct(-F.col("nights"), F.col("first_night")))
    return stays.groupBy("listing_id").agg(
        F.max("nights").alias("longest_nights"),
        best.alias("first_night"),
        F.count(F.lit(1)).alias("stays"),
    )


def night_states(calendar: DataFrame) -> DataFrame:
    """What each scrape saw of each night: free if any of its rows says so.

    The rows of a night are brought together first.  Few of them repeat, so
    adding them up where they are read would hold a whole file in memory.
    """
    return calendar.repartition("listing_id", "date").groupBy("listing_id", "date", "scraped_at").agg(F.bool_or("available").alias("available"))


def cancelled_nights(states: DataFrame) -> DataFrame:
    """Nights that are free in the scrape right after one that shows them booked."""
    scrapes = Window.partitionBy("listing_id", "date").orderBy("scraped_at")
    following = states.withColumns(
        {"_free": F.lead("available").over(scrapes), "freed_at": F.lead("scraped_at").over(scrapes)}
    )
    return following.where(~F.col("available") & F.col("_free")).select(
        "listing_id", "date", F.col("scraped_at").alias("booked_at"), "freed_at"
    )
