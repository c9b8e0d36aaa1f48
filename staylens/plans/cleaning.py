"""Cleaning and validation jobs over the raw exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import parsing
from staylens.operators import cleaning
from staylens.plans import inputs
from staylens.sources.parquet import write_parquet
from staylens.sources.tables import shared_dir, source_key

# Reference SQL of the cleaning jobs, for DuckDB over the raw tables.
CLEAN_LISTINGS_SQL = (
    "SELECT id, last_scraped, replace(name, ',', '') AS name, replace(space, ',', '') AS space, host_id, "
    "replace(host_name, ',', '') AS host_name, host_since, "
    "CAST(trunc(TRY_CAST(trim(replace(replace(host_response_rate, ',', ''), '%', '')) AS DECIMAL(38, 9))) "
    "AS INTEGER) AS host_response_rate, "
    "host_is_superhost IS NOT DISTINCT FROM 't' AS host_is_superhost, "
    "replace(neighbourhood, ',', '') AS neighbourhood, replace(city, ',', '') AS city, latitude, longitude, "
    "replace(property_type, ',', '') AS property_type, replace(room_type, ',', '') AS room_type, "
    "accommodates, bedrooms, bathrooms, beds, replace(amenities, ',', '') AS amenities, "
    "TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS INTEGER) AS price, "
    "replace(cleaning_fee, ',', '') AS cleaning_fee, minimum_nights, number_of_reviews, review_scores_rating "
    "FROM listings WHERE space IS NOT NULL"
)

CLEAN_CALENDAR_SQL = "WITH " + inputs.CLEAN_CALENDAR_SQL + " SELECT * FROM cal"

VALIDATE_LISTINGS_SQL = """
SELECT id, last_scraped, reason IS NULL AS valid, reason FROM (
  SELECT id, last_scraped,
    CASE WHEN space IS NULL THEN 'missing_space'
         WHEN TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS INTEGER) IS NULL THEN 'bad_price'
         WHEN TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS INTEGER) = 0 THEN 'zero_price'
         WHEN host_is_superhost IS NOT NULL AND host_is_superhost NOT IN ('t', 'f') THEN 'bad_superhost'
         WHEN host_response_rate IS NOT NULL AND upper(trim(host_response_rate)) <> 'N/A'
              AND TRY_CAST(trim(replace(replace(host_response_rate, ',', ''), '%', '')) AS DECIMAL(38, 9)) IS NULL
           THEN 'bad_response_rate'
    END AS reason
  FROM listings)
"""

VALIDATE_CALENDAR_SQL = """
SELECT listing_id, date, scraped_at, reason IS NULL AS valid, reason FROM (
  SELECT listing_id, date, scraped_at,
    CASE WHEN date IS NULL THEN 'missing_date'
         WHEN available IS NULL OR available NOT IN ('t', 'f') THEN 'bad_available'
         WHEN listing_id NOT IN (SELECT id FROM listings) THEN 'unknown_listing'
         WHEN available = 't' AND TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS INTEGER) IS NULL
           THEN 'bad_price'
    END AS reason
  FROM calendar)
"""

LISTING_PRICES_DECIMAL_SQL = """
SELECT id, last_scraped, price AS price_text,
  CASE WHEN regexp_matches(trim(replace(trim(regexp_replace(trim(price), '^\\$', '')), ',', '')),
                           '^[0-9]+(\\.[0-9]{1,2})?$')
       THEN TRY_CAST(trim(replace(trim(regexp_replace(trim(price), '^\\$', '')), ',', '')) AS DECIMAL(12, 2))
  END AS price_amount,
  TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS BIGINT) AS price_digits
FROM listings
"""


def clean_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw listings row cleaned for staging (rows without space dropped)."""
    return cleaning.clean_listings(inputs.listings(spark, base_dir))


def clean_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw calendar row with a boolean flag and an integer price."""
    return inputs.clean_calendar(spark, base_dir)


def split_valid(checked: DataFrame, clean, staged_path: str, quarantine_path: str) -> None:
    """Write accepted rows, cleaned by ``clean``, to ``staged_path`` and the
    rejected raw rows with their ``reason`` to ``quarantine_path``, both as
    Snappy Parquet replacing earlier content."""
    raw_columns = [c for c in checked.columns if c not in ("valid", "reason")]
    write_parquet(clean(checked.where(F.col("valid")).select(*raw_columns)), staged_path)
    write_parquet(checked.where(~F.col("valid")).select(*raw_columns, "reason"), quarantine_path)


def validate_listings(
    spark: SparkSession, base_dir: str, target_dir: str | None = None, store: bool = True
) -> DataFrame:
    """Each raw listings row marked valid or with the first rule it fails.

    With ``store`` the accepted rows are cleaned into the staged listings and
    the rejected raw rows, with their reason, go to a quarantine folder.
    """
    checked = cleaning.validate_listings(inputs.listings(spark, base_dir))
    if store:
        target = target_dir or shared_dir(spark, "validated", source_key(base_dir))
        split_valid(
            checked,
            cleaning.clean_listings,
            os.path.join(target, "listings"),
            os.path.join(target, "listings_quarantine"),
        )
    return checked.select("id", "last_scraped", "valid", "reason")


def validate_calendar(
    spark: SparkSession, base_dir: str, target_dir: str | None = None, store: bool = True
) -> DataFrame:
    """Each raw calendar row marked valid or with the first rule it fails.

    With ``store`` the accepted rows are cleaned into the staged calendar and
    the rejected raw rows, with their reason, go to a quarantine folder.
    """
    checked = cleaning.validate_calendar(inputs.calendar(spark, base_dir), inputs.listings(spark, base_dir))
    if store:
        target = target_dir or shared_dir(spark, "validated", source_key(base_dir))
        split_valid(
            checked,
            cleaning.clean_calendar,
            os.path.join(target, "calendar"),
            os.path.join(target, "calendar_quarantine"),
        )
    return checked.select("listing_id", "date", "scraped_at", "valid", "reason")


def listing_prices_decimal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing prices read as money with cents next to the digit-stripped form."""
    raw = inputs.listings(spark, base_dir)
    return raw.select(
        "id",
        "last_scraped",
        F.col("price").alias("price_text"),
        parsing.parse_money("price").alias("price_amount"),
        parsing.parse_price_long("price").alias("price_digits"),
    )
