"""Comparing listings with the market: neighbours, expected prices, demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import forecast, nearest, price_model, snapshots
from staylens.plans import inputs

# Reference SQL, for DuckDB over the raw tables: every pair of a group.
COMPARABLE_LISTINGS_SQL = """
WITH latest AS (
  SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) = 1
), cur AS (
  SELECT id, replace(city, ',', '') AS city, replace(room_type, ',', '') AS room_type, bedrooms,
         latitude AS la, longitude AS lo, TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS INTEGER) AS price
  FROM latest WHERE space IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
), pairs AS (
  SELECT a.id AS listing_id, b.id AS comparable_id, a.price AS p, b.price AS q,
         2 * 6371 * asin(least(1, sqrt(sin(radians(b.la - a.la) / 2) ** 2
           + cos(radians(a.la)) * cos(radians(b.la)) * sin(radians(b.lo - a.lo) / 2) ** 2))) AS distance_km
  FROM cur a JOIN cur b ON a.city = b.city AND a.room_type = b.room_type AND a.bedrooms = b.bedrooms AND a.id <> b.id
)
SELECT listing_id, comparable_id,
       CAST(row_number() OVER (PARTITION BY listing_id ORDER BY distance_km, comparable_id) AS INTEGER) AS rank,
       distance_km, CASE WHEN q <> 0 THEN p / q END AS price_ratio
FROM pairs QUALIFY rank <= 5
"""


def comparable_listings(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k nearest current listings of the same city, room type and number of
    bedrooms for every listing, with the ratio of the two prices."""
    same = ["city", "room_type", "bedrooms"]
    current = inputs.current_listings(spark, base_dir, *same, "latitude", "longitude", "price")
    near = nearest.nearest_in_group(current, "id", "latitude", "longitude", same, k, keep=["price"])
    own = current.select("id", F.col("price").cast("double").alias("_price"))
    return near.join(own, "id").select(
        F.col("id").alias("listing_id"),
        F.col("neighbour.id").alias("comparable_id"),
        "rank",
        "distance_km",
        F.try_divide(F.col("_price"), F.col("neighbour.price").cast("double")).alias("price_ratio"),
    )


#: What a guest sees of a listing besides its price.
PRICE_CATEGORIES = ("city", "neighbourhood", "room_type", "property_type")
PRICE_NUMBERS = ("accommodates", "bedrooms", "beds", "bathrooms", "minimum_nights", "review_scores_rating")


def expected_listing_price(spark: SparkSession, base_dir: str, hold_out_every: int = 5) -> DataFrame:
    """What each current listing would be expected to cost, given its rooms,
    type and place.  Ids divisible by ``hold_out_every`` are not learned from."""
    current = inputs.current_listings(spark, base_dir, *PRICE_CATEGORIES, *PRICE_NUMBERS, "price")
    estimated = price_model.expected_values(
        # Learning looks at the rows several times.
        current.checkpoint(),
        "price",
        F.col("id") % hold_out_every != 0,
        PRICE_CATEGORIES,
        PRICE_NUMBERS,
        "expected_price",
    )
    return estimated.select(F.col("id").alias("listing_id"), "price", "expected_price")


def city_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly reviews per city for the coming year, and for the past year as
    they would have been forecast before it."""
    cities = inputs.listing_snapshot(spark, base_dir, "city").select(F.col("id").alias("listing_id"), "city")
    reviews = snapshots.dedupe_rows(inputs.reviews(spark, base_dir).select("id", "listing_id", "date"), ["id"])
    per_listing = reviews.groupBy("listing_id", F.trunc("date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("reviews")
    )
    # One row per city and month: small enough to keep, and read twice.
    demand = per_listing.join(cities, "listing_id").groupBy("city", "month_start").agg(F.sum("reviews").alias("reviews"))
    return forecast.monthly_forecast(demand.checkpoint(), "city", "month_start", "reviews")
