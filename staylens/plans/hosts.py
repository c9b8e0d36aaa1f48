"""Host jobs: portfolios, rankings, data-quality audits and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import components, ranking, revenue, sentiment
from staylens.plans import inputs
from staylens.plans.calendar import listing_occupancy

# Reference SQL of the host jobs, for DuckDB over the raw tables.
_PER_LISTING_SQL = (
    "WITH "
    + inputs.CURRENT_LISTINGS_SQL
    + ", "
    + inputs.CLEAN_CALENDAR_SQL
    + """, per AS (
  SELECT listing_id, count(*) AS nights, count(*) FILTER (WHERE NOT available) AS booked
  FROM cal WHERE date IS NOT NULL GROUP BY listing_id
), listing_revenue AS (
  SELECT cur.*, coalesce(per.booked, 0) AS booked_nights,
         CASE WHEN coalesce(per.booked, 0) = 0 THEN 0 ELSE per.booked * CAST(cur.price AS BIGINT) END AS revenue
  FROM cur LEFT JOIN per ON per.listing_id = cur.id
)"""
)

HOST_PORTFOLIO_SUMMARY_SQL = (
    _PER_LISTING_SQL
    + """ SELECT host_id, count(*) AS listings, bool_or(host_is_superhost) AS superhost,
       max(host_response_rate) AS response_rate, CAST(sum(booked_nights) AS BIGINT) AS booked_nights,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM listing_revenue GROUP BY host_id"""
)

HOST_REVENUE_RANKING_SQL = (
    _PER_LISTING_SQL
    + """, per_host AS (
  SELECT city, host_id, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
  FROM listing_revenue GROUP BY city, host_id
)
SELECT * FROM (
  SELECT city, host_id, revenue,
         CAST(row_number() OVER (PARTITION BY city ORDER BY revenue DESC, host_id) AS INTEGER) AS rank
  FROM per_host) WHERE rank <= 5"""
)

HOST_NAME_COLLISIONS_SQL = """
SELECT host_name, count(DISTINCT host_id) AS host_ids, count(DISTINCT id) AS listings
FROM listings WHERE host_name IS NOT NULL GROUP BY host_name HAVING count(DISTINCT host_id) >= 2
"""

SUPERHOST_FLAG_AUDIT_SQL = """
SELECT * FROM (
  SELECT host_id,
         count(DISTINCT host_is_superhost) + max(CASE WHEN host_is_superhost IS NULL THEN 1 ELSE 0 END)
           AS superhost_values,
         count(DISTINCT host_response_rate) + max(CASE WHEN host_response_rate IS NULL THEN 1 ELSE 0 END)
           AS rate_values
  FROM listings GROUP BY host_id)
WHERE superhost_values > 1 OR rate_values > 1
"""


SUPERHOST_COMPARISON_SQL = (
    "WITH "
    + inputs.CURRENT_LISTINGS_SQL
    + ", "
    + inputs.DEDUPED_NIGHTS_SQL
    + ", "
    + inputs.LABELLED_REVIEWS_SQL
    + """, occ AS (
  SELECT listing_id, count(*) FILTER (WHERE NOT available) / count(*) AS occupancy FROM nights GROUP BY 1
), rating AS (
  SELECT listing_id,
         (count(*) FILTER (WHERE sentiment = 'positive') - count(*) FILTER (WHERE sentiment = 'negative'))
           / nullif(count(*) FILTER (WHERE sentiment <> 'unknown'), 0) AS rating
  FROM labelled GROUP BY 1
)
SELECT cur.host_is_superhost AS superhost, count(*) AS listings, avg(cur.price) AS mean_price,
       avg(occ.occupancy) AS mean_occupancy, avg(rating.rating) AS mean_rating
FROM cur LEFT JOIN occ ON occ.listing_id = cur.id LEFT JOIN rating ON rating.listing_id = cur.id
GROUP BY 1"""
)


def host_portfolio_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host id: current listings, superhost status, response rate, booked
    nights and revenue."""
    current = inputs.current_listings(
        spark, base_dir, "host_id", "host_is_superhost", "host_response_rate", "price"
    )
    per_listing = revenue.night_revenue_per_listing(current, inputs.clean_calendar(spark, base_dir))
    joined = current.select(
        F.col("id").alias("listing_id"), "host_id", "host_is_superhost", "host_response_rate"
    ).join(per_listing, "listing_id")
    return joined.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.bool_or("host_is_superhost").alias("superhost"),
        F.max("host_response_rate").alias("response_rate"),
        F.sum("booked_nights").cast("bigint").alias("booked_nights"),
        F.sum("revenue").cast("bigint").alias("revenue"),
    )


def host_revenue_ranking(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k hosts with the most booked-night revenue in each city."""
    current = inputs.current_listings(spark, base_dir, "host_id", "city", "price")
    per_listing = revenue.night_revenue_per_listing(current, inputs.clean_calendar(spark, base_dir))
    joined = current.select(F.col("id").alias("listing_id"), "host_id", "city").join(
        per_listing, "listing_id"
    )
    per_host = joined.groupBy("city", "host_id").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue")
    )
    order = [F.col("revenue").desc(), F.col("host_id").asc()]
    return ranking.top_k_per_group(per_host, ["city"], order, k).select(
        "city", "host_id", "revenue", F.col("rank").cast("int").alias("rank")
    )


def host_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display names used by several host ids."""
    rows = inputs.listings(spark, base_dir).where(F.col("host_name").isNotNull())
    return (
        rows.groupBy("host_name")
        .agg(F.count_distinct("host_id").alias("host_ids"), F.count_distinct("id").alias("listings"))
        .where(F.col("host_ids") >= 2)
    )


def _distinct_with_null(c: str) -> F.Column:
    return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))


def superhost_flag_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hosts whose superhost flag or response rate differs across their rows."""
    rows = inputs.listings(spark, base_dir)
    per_host = rows.groupBy("host_id").agg(
        _distinct_with_null("host_is_superhost").cast("bigint").alias("superhost_values"),
        _distinct_with_null("host_response_rate").cast("bigint").alias("rate_values"),
    )
    return per_host.where((F.col("superhost_values") > 1) | (F.col("rate_values") > 1))


def superhost_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Superhosts against other hosts: price, occupancy and review rating."""
    current = inputs.current_listings(spark, base_dir, "host_is_superhost", "price").select(
        F.col("id").alias("listing_id"), F.col("host_is_superhost").alias("superhost"), "price"
    )
    occupancy = listing_occupancy(spark, base_dir).select("listing_id", "occupancy")
    rating = sentiment.sentiment_rating(inputs.labelled_reviews(spark, base_dir)).select(
        "listing_id", "rating"
    )
    joined = current.join(occupancy, "listing_id", "left").join(rating, "listing_id", "left")
    return joined.groupBy("superhost").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("mean_price"),
        F.avg("occupancy").alias("mean_occupancy"),
        F.avg("rating").alias("mean_rating"),
    )


def _trimmed_lower(c: str) -> F.Column:
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def duplicate_listing_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings that are likely re-posts of one unit by the same host.

    Two listings of one host are linked when their trimmed, lower-cased names
    match or their coordinates match to three decimals; clusters are the
    connected components of these links.
    """
    snap = inputs.listing_snapshot(spark, base_dir, "host_id", "name", "latitude", "longitude")
    by_name = snap.where(F.col("name").isNotNull()).select(
        F.col("id").alias("node"),
        F.struct(F.lit("name").alias("kind"), "host_id", _trimmed_lower("name").alias("key")).alias("group"),
    )
    by_place = snap.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("id").alias("node"),
        F.struct(
            F.lit("place").alias("kind"),
            "host_id",
            F.format_string("%.3f,%.3f", F.round("latitude", 3), F.round("longitude", 3)).alias("key"),
        ).alias("group"),
    )
    comps = components.connected_components(by_name.unionByName(by_place))
    return comps.where(F.col("component_size") >= 2).select(
        F.col("node").alias("listing_id"),
        F.col("component").alias("cluster_id"),
        F.col("component_size").alias("cluster_size"),
    )


def normalized_host_name(c: str = "host_name") -> F.Column:
    """Host name compared across ids: trimmed, inner spaces collapsed, lower case."""
    return F.lower(F.regexp_replace(F.regexp_replace(F.col(c), r"\s+", " "), r"^ | $", ""))


def host_name_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host ids that are one person: they share a normalised display name and
    each has a listing at the same place (coordinates to three decimals).

    One row per host id of the current snapshot: ``person_id`` is the
    smallest host id of the merged person and ``person_hosts`` the number of
    host ids merged into it (1 when the host stands alone).
    """
    snap = inputs.listing_snapshot(spark, base_dir, "host_id", "host_name", "latitude", "longitude")
    located = snap.where(
        F.col("host_name").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    memberships = located.select(
        F.col("host_id").alias("node"),
        F.struct(
            normalized_host_name().alias("name"),
            F.round("latitude", 3).alias("lat"),
            F.round("longitude", 3).alias("lon"),
        ).alias("group"),
    )
    comps = components.connected_components(memberships)
    hosts = snap.select("host_id").distinct()
    return hosts.join(comps, hosts["host_id"] == comps["node"], "left").select(
        "host_id",
        F.coalesce(F.col("component"), F.col("host_id")).alias("person_id"),
        F.coalesce(F.col("component_size"), F.lit(1)).cast("bigint").alias("person_hosts"),
    )
