"""The input tables of the jobs and the derived inputs several jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import cleaning, sentiment, snapshots
from staylens.sources.tables import read_table


def listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listings")


def calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "calendar")


def reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reviews")


def review_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "review_labels")


def polarity_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "polarity_words")


def current_listings(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Latest scrape per listing, cleaned; with ``columns``, only those
    (and ``id``) are read."""
    return snapshots.current_listings(listings(spark, base_dir), columns or None)


def listing_snapshot(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Latest raw scrape per listing, reading only ``id`` and ``columns``."""
    rows = listings(spark, base_dir)
    if columns:
        rows = rows.select("id", "last_scraped", *[c for c in columns if c not in ("id", "last_scraped")])
    return snapshots.latest_listing_snapshot(rows)


def clean_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_calendar(calendar(spark, base_dir))


def labelled_reviews(spark: SparkSession, base_dir: str, deduplicated: bool = False) -> DataFrame:
    """Reviews with lexicon polarity and sentiment label.

    With ``deduplicated`` there is one row per review id, without the text:
    copies of a review are identical, so their labels are too, and scoring
    before deduplicating keeps the review text out of the shuffle.
    """
    labelled = sentiment.label_sentiment(reviews(spark, base_dir), polarity_words(spark, base_dir))
    if deduplicated:
        labelled = snapshots.dedupe_rows(labelled.drop("comments"), ["id"])
    return labelled


# DuckDB fragments shared by the reference SQL of the jobs.  They restate the
# inputs row by row: the latest scrape per listing, its cleaned form, and
# the cleaned calendar.
LATEST_LISTINGS_SQL = """latest AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) = 1
)"""

CURRENT_LISTINGS_SQL = (
    LATEST_LISTINGS_SQL
    + """, cur AS (
  SELECT id, replace(name, ',', '') AS name, host_id, replace(host_name, ',', '') AS host_name,
         replace(city, ',', '') AS city, replace(neighbourhood, ',', '') AS neighbourhood,
         replace(room_type, ',', '') AS room_type, bedrooms, bathrooms,
         host_is_superhost IS NOT DISTINCT FROM 't' AS host_is_superhost,
         TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS INTEGER) AS price,
         CAST(trunc(TRY_CAST(trim(replace(host_response_rate, '%', '')) AS DECIMAL(38, 9))) AS INTEGER)
           AS host_response_rate
  FROM latest WHERE space IS NOT NULL
)"""
)

CLEAN_CALENDAR_SQL = """cal AS (
  SELECT listing_id, date, available IS NOT DISTINCT FROM 't' AS available,
         CASE WHEN available IS NOT DISTINCT FROM 't'
              THEN TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS INTEGER) END AS price,
         adjusted_price, minimum_nights, maximum_nights, scraped_at
  FROM calendar
)"""

DEDUPED_NIGHTS_SQL = (
    CLEAN_CALENDAR_SQL
    + """, night_rows AS (
  SELECT *, max(scraped_at) OVER (PARTITION BY listing_id, date) AS newest,
         count(*) OVER (PARTITION BY listing_id, date) AS copies
  FROM cal WHERE date IS NOT NULL
), nights AS (
  SELECT listing_id, date, bool_or(available) AS available, max(price) AS price, scraped_at,
         any_value(copies) AS copies
  FROM night_rows WHERE scraped_at = newest GROUP BY listing_id, date, scraped_at
)"""
)

PRICE_TIERS_SQL = (
    CURRENT_LISTINGS_SQL
    + """, ranked_prices AS (
  SELECT price, count(*) OVER (ORDER BY price RANGE UNBOUNDED PRECEDING) AS le, count(*) OVER () AS n
  FROM cur WHERE price IS NOT NULL
), cuts AS (
  SELECT min(CASE WHEN le >= 0.25 * n THEN price END) AS q1,
         min(CASE WHEN le >= 0.5 * n THEN price END) AS q2 FROM ranked_prices
), tiered AS (
  SELECT cur.*, CASE WHEN price <= q1 THEN 'cheap' WHEN price <= q2 THEN 'mid-range' ELSE 'luxury' END
           AS price_category,
         CASE WHEN price <> 0 THEN (bedrooms + bathrooms) / price END AS value_for_money
  FROM cur, cuts
)"""
)

LABELLED_REVIEWS_SQL = """lex AS (SELECT word, polarity, role FROM polarity_words),
texts AS (SELECT DISTINCT id, comments FROM reviews WHERE comments IS NOT NULL),
toks AS (
  SELECT t.id AS rid, w.w, w.i
  FROM texts t,
       LATERAL (SELECT unnest(regexp_extract_all(lower(t.comments), '\\p{L}+')) AS w,
                       generate_subscripts(regexp_extract_all(lower(t.comments), '\\p{L}+'), 1) AS i) w
), scored AS (
  SELECT a.rid,
         sum(CASE WHEN p.word IS NULL THEN 0
                  WHEN n.word IS NOT NULL THEN -(p.polarity // 2) ELSE p.polarity END) AS s
  FROM toks a
  LEFT JOIN lex p ON p.word = a.w AND p.role = 'polar'
  LEFT JOIN toks b ON b.rid = a.rid AND b.i = a.i - 1
  LEFT JOIN lex n ON n.word = b.w AND n.role = 'negator'
  GROUP BY a.rid
), labelled AS (
  SELECT r.*,
         CASE WHEN r.comments IS NULL THEN NULL ELSE CAST(coalesce(s.s, 0) AS INTEGER) END AS polarity,
         CASE WHEN r.comments IS NULL THEN 'unknown'
              WHEN coalesce(s.s, 0) > 0 THEN 'positive'
              WHEN coalesce(s.s, 0) < 0 THEN 'negative' ELSE 'neutral' END AS sentiment
  FROM reviews r LEFT JOIN scored s ON s.rid = r.id
), dedup_labelled AS (SELECT DISTINCT * FROM labelled)"""
