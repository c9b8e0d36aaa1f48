"""Calendar jobs: deduplicated nights, occupancy, stays, prices and skew."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import asof, cleaning, quantiles, revenue, runs, sketches, snapshots
from staylens.plans import inputs
from staylens.plans.value import tiered_listings
from staylens.sources.tables import shared_dir, source_key

# Reference SQL of the calendar jobs, for DuckDB over the raw tables.
_NIGHTS = "WITH " + inputs.DEDUPED_NIGHTS_SQL

DEDUPE_CALENDAR_NIGHTS_SQL = _NIGHTS + " SELECT listing_id, date, available, price, scraped_at, copies FROM nights"

LISTING_OCCUPANCY_SQL = (
    _NIGHTS
    + """ SELECT listing_id, count(*) AS nights, count(*) FILTER (WHERE NOT available) AS booked_nights,
       count(*) FILTER (WHERE NOT available) / count(*) AS occupancy
FROM nights GROUP BY listing_id"""
)

BOOKED_STAYS_SQL = (
    _NIGHTS
    + """, booked AS (
  SELECT listing_id, date, date - CAST(row_number() OVER (PARTITION BY listing_id ORDER BY date) AS INTEGER) AS grp
  FROM nights WHERE NOT available
)
SELECT listing_id, min(date) AS first_night, max(date) AS last_night,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS nights
FROM booked GROUP BY listing_id, grp"""
)

LONGEST_BOOKED_RUN_SQL = (
    "WITH stays AS ("
    + BOOKED_STAYS_SQL
    + """)
SELECT listing_id, max(nights) AS longest_nights, arg_min(first_night, (-nights, first_night)) AS first_night,
       count(*) AS stays
FROM stays GROUP BY listing_id"""
)

WEEKEND_PREMIUM_SQL = (
    _NIGHTS
    + """, means AS (
  SELECT listing_id, avg(price) FILTER (WHERE dayofweek(date) IN (5, 6)) AS weekend_mean,
         avg(price) FILTER (WHERE dayofweek(date) NOT IN (5, 6)) AS weekday_mean
  FROM nights WHERE price IS NOT NULL GROUP BY listing_id
)
SELECT listing_id, weekend_mean, weekday_mean, weekend_mean / weekday_mean - 1 AS premium
FROM means WHERE weekend_mean IS NOT NULL AND weekday_mean IS NOT NULL"""
)

MONTHLY_REVENUE_BY_TIER_SQL = (
    "WITH "
    + inputs.PRICE_TIERS_SQL
    + ", "
    + inputs.DEDUPED_NIGHTS_SQL
    + """ SELECT CAST(date_trunc('month', n.date) AS DATE) AS month_start, t.price_category,
       count(*) AS booked_nights, CAST(sum(t.price) AS BIGINT) AS revenue
FROM nights n JOIN tiered t ON t.id = n.listing_id
WHERE NOT n.available GROUP BY 1, 2"""
)

REVENUE_ROLLUP_CITY_MONTH_SQL = (
    "WITH "
    + inputs.CURRENT_LISTINGS_SQL
    + ", "
    + inputs.DEDUPED_NIGHTS_SQL
    + """, booked AS (
  SELECT c.city, CAST(date_trunc('month', n.date) AS DATE) AS month_start, c.price
  FROM nights n JOIN cur c ON c.id = n.listing_id WHERE NOT n.available
)
SELECT 'city_month' AS level, city, month_start, count(*) AS booked_nights, CAST(sum(price) AS BIGINT) AS revenue
FROM booked GROUP BY city, month_start
UNION ALL
SELECT 'city', city, NULL, count(*), CAST(sum(price) AS BIGINT) FROM booked GROUP BY city
UNION ALL
SELECT 'total', NULL, NULL, count(*), CAST(sum(price) AS BIGINT) FROM booked"""
)

ORPHAN_CALENDAR_LISTINGS_SQL = """
SELECT listing_id, count(*) AS calendar_rows, min(date) AS first_night, max(date) AS last_night
FROM calendar WHERE listing_id NOT IN (SELECT id FROM listings) GROUP BY listing_id
"""

CALENDAR_LISTING_PRICE_GAP_SQL = (
    "WITH "
    + inputs.CURRENT_LISTINGS_SQL
    + ", "
    + inputs.CLEAN_CALENDAR_SQL
    + """, means AS (SELECT listing_id, avg(price) AS m FROM cal WHERE price IS NOT NULL GROUP BY listing_id)
SELECT cur.id AS listing_id, cur.price AS listing_price, means.m AS mean_night_price,
       CASE WHEN cur.price <> 0 THEN means.m / cur.price END AS ratio
FROM cur JOIN means ON means.listing_id = cur.id"""
)


def dedupe_calendar_nights(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per listing and night from the latest scrape, with copies."""
    return snapshots.dedupe_calendar_nights(inputs.calendar(spark, base_dir))


def _nights(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.dedupe_calendar_nights(inputs.calendar(spark, base_dir))


def listing_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of booked nights per listing over its deduplicated calendar."""
    return (
        _nights(spark, base_dir)
        .groupBy("listing_id")
        .agg(
            F.count(F.lit(1)).alias("nights"),
            F.count_if(~F.col("available")).alias("booked_nights"),
        )
        .withColumn("occupancy", F.col("booked_nights") / F.col("nights"))
    )


def booked_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive booked nights per listing."""
    return runs.booked_stays(_nights(spark, base_dir))


def longest_booked_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listing's longest run of booked nights."""
    return runs.longest_booked_run(runs.booked_stays(_nights(spark, base_dir)))


def weekend_premium(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean Friday/Saturday price over the mean price of other nights, minus 1."""
    priced = _nights(spark, base_dir).where(F.col("price").isNotNull())
    weekend = F.dayofweek("date").isin(6, 7)
    out = priced.groupBy("listing_id").agg(
        F.avg(F.when(weekend, F.col("price"))).alias("weekend_mean"),
        F.avg(F.when(~weekend, F.col("price"))).alias("weekday_mean"),
    )
    return out.where(F.col("weekend_mean").isNotNull() & F.col("weekday_mean").isNotNull()).withColumn(
        "premium", F.try_divide(F.col("weekend_mean"), F.col("weekday_mean")) - 1
    )


def _booked_nights_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booked deduplicated nights per listing and month (first day)."""
    return (
        _nights(spark, base_dir)
        .where(~F.col("available"))
        .groupBy("listing_id", F.trunc("date", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("booked_nights"))
    )


def monthly_revenue_by_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booked nights and revenue per calendar month and price tier.

    Nights are reduced to one row per listing and month before meeting the
    listings, so the join is bounded by listings times months.
    """
    tiers = tiered_listings(spark, base_dir).select("listing_id", "price_category", "price")
    per = _booked_nights_by_month(spark, base_dir).join(tiers, "listing_id")
    return per.groupBy("month_start", "price_category").agg(
        F.sum("booked_nights").cast("bigint").alias("booked_nights"),
        F.sum(revenue.booked_revenue(F.col("booked_nights"), F.col("price"))).cast("bigint").alias("revenue"),
    )


def revenue_rollup_city_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booked-night revenue by city and month with city subtotals and a total."""
    current = inputs.current_listings(spark, base_dir, "city", "price").select(
        F.col("id").alias("listing_id"), "city", "price"
    )
    per = _booked_nights_by_month(spark, base_dir).join(current, "listing_id")
    rolled = per.rollup("city", "month_start").agg(
        F.grouping_id().alias("_level"),
        F.sum("booked_nights").cast("bigint").alias("booked_nights"),
        F.sum(revenue.booked_revenue(F.col("booked_nights"), F.col("price"))).cast("bigint").alias("revenue"),
    )
    rolled = rolled.where(F.col("_level") < 2).checkpoint()
    level = F.when(F.col("_level") == 0, F.lit("city_month")).otherwise(F.lit("city"))
    levels = rolled.select(level.alias("level"), "city", "month_start", "booked_nights", "revenue")
    # The total is a row also without any booked night, where a rollup has none.
    total = rolled.where(F.col("_level") == 1).agg(
        F.coalesce(F.sum("booked_nights"), F.lit(0)).cast("bigint").alias("booked_nights"),
        F.sum("revenue").cast("bigint").alias("revenue"),
    )
    return levels.unionByName(total.withColumn("level", F.lit("total")), allowMissingColumns=True)


def orphan_calendar_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar listing ids missing from listings, with their row counts and
    date span.  The calendar is reduced per listing before the anti-join."""
    per = (
        inputs.calendar(spark, base_dir)
        .groupBy("listing_id")
        .agg(
            F.count(F.lit(1)).alias("calendar_rows"),
            F.min("date").alias("first_night"),
            F.max("date").alias("last_night"),
        )
    )
    known = inputs.listings(spark, base_dir).select(F.col("id").alias("listing_id")).distinct()
    return per.join(known, "listing_id", "left_anti")


def calendar_listing_price_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Advertised price against the mean priced night in the calendar."""
    cal = inputs.clean_calendar(spark, base_dir).where(F.col("price").isNotNull())
    means = cal.groupBy("listing_id").agg(F.avg("price").alias("mean_night_price"))
    current = inputs.current_listings(spark, base_dir, "price").select(
        F.col("id").alias("listing_id"), F.col("price").alias("listing_price")
    )
    return current.join(means, "listing_id").select(
        "listing_id",
        "listing_price",
        "mean_night_price",
        F.try_divide(F.col("mean_night_price"), F.col("listing_price").cast("double")).alias("ratio"),
    )


NIGHT_REVENUE_AT_SCRAPE_SQL = (
    _NIGHTS
    + """, prices AS (
  SELECT DISTINCT id, last_scraped, TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS INTEGER) AS price
  FROM listings WHERE space IS NOT NULL
)
SELECT n.listing_id, n.date, p.last_scraped AS price_scraped_at, p.price AS revenue
FROM nights n JOIN prices p ON p.id = n.listing_id WHERE NOT n.available
QUALIFY row_number() OVER (
  PARTITION BY n.listing_id, n.date
  ORDER BY p.last_scraped <= n.scraped_at DESC,
           CASE WHEN p.last_scraped <= n.scraped_at THEN -epoch_us(p.last_scraped) ELSE epoch_us(p.last_scraped) END
) = 1"""
)


def night_revenue_at_scrape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every booked night at the price its listing had when the night was
    scraped; nights scraped before any price get the listing's first one."""
    booked = _nights(spark, base_dir).where(~F.col("available")).select("listing_id", "date", "scraped_at")
    listings = inputs.listings(spark, base_dir).select("id", "last_scraped", "space", "price")
    prices = cleaning.clean_listings(listings).select(F.col("id").alias("listing_id"), "last_scraped", "price")
    found = asof.latest_before(booked, prices, "listing_id", "scraped_at", "last_scraped")
    return found.select(
        "listing_id", "date", F.col("found.last_scraped").alias("price_scraped_at"), F.col("found.price").alias("revenue")
    )


#: Size of a month's price summary; ranks are then off by less than 0.2 %.
SUMMARY_SIZE = 2000


def price_quartiles_by_scrape_month(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Quartiles of the nightly prices on offer, per month of scraping and of
    all months up to it.

    Each month is kept as one small stored summary, a quantile sketch, and the
    figures to date come from merged summaries.  A run only reads calendar rows
    from the last stored month on, whose scrapes may have gone on since.
    """
    target = target_dir or shared_dir(spark, "price_summaries", source_key(base_dir))
    rows = inputs.calendar(spark, base_dir).select("available", "price", "scraped_at")
    stored = quantiles.read_summaries(spark, target)
    last = stored.agg(F.max("month_start")).first()[0] if stored is not None else None
    if last is not None:
        rows = rows.where(F.col("scraped_at") >= dt.datetime(last.year, last.month, 1, tzinfo=dt.timezone.utc))
    # Months are counted in UTC whatever the session's time zone.
    day = F.expr("date_from_unix_date(int(floor(unix_seconds(scraped_at) / 86400)))")
    priced = cleaning.clean_calendar(rows).where(F.col("price").isNotNull())
    quantiles.store_summaries(priced.withColumn("month_start", F.trunc(day, "month")), "month_start", "price", target, SUMMARY_SIZE)
    summaries = quantiles.read_summaries(spark, target)
    if summaries is None:
        none = priced.where(F.lit(False)).select(F.trunc(day, "month").alias("month_start"))
        summaries = none.selectExpr("month_start", "0L as rows", "cast(null as binary) as summary")
    return quantiles.running_quantiles(summaries, "month_start", (0.25, 0.5, 0.75), ("q25", "q50", "q75"), "priced_nights", "priced_to_date")


def approx_busiest_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings carrying the most calendar rows, from a bounded-memory summary."""
    return sketches.heavy_hitters(inputs.calendar(spark, base_dir), "listing_id")
