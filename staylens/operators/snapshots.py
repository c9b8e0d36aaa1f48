"""Latest-row snapshots and removal of repeated deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.cleaning import clean_calendar, clean_listings


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the greatest ``order`` per ``key``, all columns unchanged.

    One aggregation with a map-side partial step: a key repeated many times
    is reduced on each mapper before the shuffle.  Rows tied on ``order``
    must be identical, so the pick is unique.
    """
    others = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
        .select(key, *[F.col("_row")[c].alias(c) for c in others])
        .select(*df.columns)
    )


def latest_listing_snapshot(listings: DataFrame) -> DataFrame:
    """Each listing's most recently scraped raw row."""
    return latest_per_key(listings, "id", "last_scraped")


def current_listings(listings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The latest scrape of each listing, cleaned; a listing whose latest
    row has no ``space`` text drops out.

    ``columns`` names the columns the caller needs besides ``id``.  They are
    selected before the snapshot is taken, so the scan reads only them (the
    snapshot packs its columns into one struct, which Spark cannot prune
    afterwards).
    """
    if columns is not None:
        needed = ["id", "last_scraped", "space"]
        listings = listings.select(*needed, *[c for c in columns if c not in needed])
    return clean_listings(latest_listing_snapshot(listings))


def value_changes(
    df: DataFrame, key: str, order: str, value: Column, old: str = "old", new: str = "new"
) -> DataFrame:
    """Changes of ``value`` between consecutive ``order`` values of each key.

    Rows sharing (key, order) must be identical; they collapse to one.  One
    output row per consecutive pair whose values differ, NULL counting as a
    value: ``key``, ``order`` (the later one), ``old`` and ``new``.  The
    window is per key over its distinct ``order`` values (a listing's
    scrapes), never over a whole table.
    """
    points = df.select(key, order, value.alias("_value")).dropDuplicates([key, order])
    w = Window.partitionBy(key).orderBy(order)
    return (
        points.withColumn(old, F.lag("_value").over(w))
        .withColumn("_n", F.row_number().over(w))
        .where((F.col("_n") > 1) & ~F.col(old).eqNullSafe(F.col("_value")))
        .select(key, order, old, F.col("_value").alias(new))
    )


def dedupe_rows(df: DataFrame, key: Sequence[str], copies: str = "copies") -> DataFrame:
    """One row per ``key`` for tables whose rows sharing a key are identical.

    Grouping by every column is then the same as grouping by the key, and it
    keeps the aggregation hash based with a partial step before the shuffle.
    ``copies`` counts the deliveries of each row.
    """
    cols = list(key) + [c for c in df.columns if c not in key]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies))


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id with the number of times it was delivered."""
    return dedupe_rows(reviews, ["id"]).select(
        "id", "listing_id", "date", "reviewer_id", "reviewer_name", "comments", "copies"
    )


def dedupe_calendar_nights(calendar: DataFrame, cleaned: bool = False) -> DataFrame:
    """One cleaned calendar row per listing and night, from the latest scrape.

    Among rows sharing the latest ``scraped_at`` a night is available if any
    of them says so, and its price is the largest one.  Booked nights carry
    no price, so the maximum of the struct (scraped_at, available, price)
    picks exactly that row.  ``copies`` counts the dated input rows of the
    night.  Keys are (listing, night): a listing exported many times is
    spread over its nights, and the partial aggregation collapses repeats
    before the shuffle.
    """
    cal = calendar if cleaned else clean_calendar(calendar)
    latest = F.max(F.struct("scraped_at", "available", "price"))
    return (
        cal.where(F.col("date").isNotNull())
        .groupBy("listing_id", "date")
        .agg(latest.alias("_l"), F.count(F.lit(1)).alias("copies"))
        .select(
            "listing_id",
            "date",
            F.col("_l.available").alias("available"),
            F.col("_l.price").alias("price"),
            F.col("_l.scraped_at").alias("scraped_at"),
            "copies",
        )
    )
