"""Totals kept up to date as new calendar scrapes arrive."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import cleaning
from staylens.plans import inputs
from staylens.sources.tables import shared_dir, source_key
from staylens.sources.versioned import VersionedTable

HOST_REVENUE_REFRESH_SQL = (
    "WITH "
    + inputs.CURRENT_LISTINGS_SQL
    + ", "
    + inputs.DEDUPED_NIGHTS_SQL
    + """ SELECT cur.host_id, count(*) AS booked_nights, CAST(sum(cur.price) AS BIGINT) AS revenue
FROM nights n JOIN cur ON cur.id = n.listing_id WHERE NOT n.available GROUP BY cur.host_id"""
)


class HostRevenue:
    """Booked nights and revenue per host, changed by each batch of scrapes.

    ``root`` holds the totals, a small table with a version per batch, and
    what each batch said about its nights, which is written once and never
    again.  A batch is compared with what is known of its own nights, and only
    the nights it books or frees change the totals.  A batch counts once its
    version is in the log: a stopped one starts again from the totals before
    it, and one that comes again finds nothing to change.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.totals = VersionedTable(spark, os.path.join(root, "totals"))
        self.nights = os.path.join(root, "nights")

    def _known(self, version: int) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.nights).where(F.col("version") < version)
        except AnalysisException:
            return None

    def apply(self, calendar: DataFrame, prices: DataFrame, batch: str) -> None:
        """Apply calendar rows; ``prices`` has ``listing_id, host_id, price``."""
        version = (self.totals.latest_version() or 0) + 1
        path = os.path.join(self.nights, f"version={version}")
        rows = calendar.select("listing_id", "date", "available", "scraped_at").where("date is not null")
        # The later scrape is the greater number; an odd one saw the night free.
        state = F.expr("2 * unix_micros(scraped_at) + int(available)").alias("state")
        cleaning.clean_calendar(rows).select("listing_id", "date", state).write.mode("overwrite").parquet(path)
        now = self.spark.read.parquet(path)

        states = now.withColumnRenamed("state", "new")
        known = self._known(version)
        if known is not None:
            # Most of what was said earlier is about nights that are over.
            span = now.agg(F.min("date"), F.max("date")).first()
            known = known.where(F.col("date").between(*span)).select("listing_id", "date", F.col("state").alias("old"))
            states = states.unionByName(known, allowMissingColumns=True)
        else:
            states = states.withColumn("old", F.lit(None).cast("bigint"))
        # Nearly all nights of a file differ, so adding them up before the shuffle only takes memory.
        states = states.repartition("listing_id", "date").groupBy("listing_id", "date")
        booked = lambda state: F.coalesce(1 - state.bitwiseAND(1), F.lit(0))
        changed = (
            states.agg(F.max("new").alias("new"), F.max("old").alias("old"))
            .where("new is not null")
            .groupBy("listing_id")
            .agg(F.sum(booked(F.greatest("new", "old")) - booked(F.col("old"))).alias("nights"))
            .where(F.col("nights") != 0)
        )
        change = changed.join(prices, "listing_id").select(
            "host_id",
            F.col("nights").alias("booked_nights"),
            F.when(F.col("price").isNotNull(), F.col("nights")).otherwise(0).alias("priced_nights"),
            F.coalesce(F.col("nights") * F.col("price"), F.lit(0)).alias("revenue"),
        )
        self.totals.merge(version, change, _added, batch=batch)

    def read(self) -> DataFrame | None:
        """``host_id, booked_nights, revenue`` after the batches so far; the
        revenue is NULL where no booked night has a price."""
        totals = self.totals.read()
        if totals is None:
            return None
        revenue = F.when(F.col("priced_nights") > 0, F.col("revenue"))
        return totals.where("booked_nights > 0").select("host_id", "booked_nights", revenue.alias("revenue"))


def _added(totals: DataFrame | None, change: DataFrame) -> DataFrame:
    rows = change if totals is None else totals.unionByName(change)
    names = ("booked_nights", "priced_nights", "revenue")
    return rows.groupBy("host_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in names])


def host_revenue_refresh(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Booked nights and revenue per host after applying the calendar month of
    scraping by month, oldest first.

    Months are known by their rows, so one that is complete is skipped when the
    job starts again, and one that got more rows is applied again.
    """
    table = HostRevenue(spark, target_dir or shared_dir(spark, "host_revenue", source_key(base_dir)))
    prices = inputs.current_listings(spark, base_dir, "host_id", "price").select(
        F.col("id").alias("listing_id"), "host_id", "price"
    )
    prices = prices.checkpoint()
    calendar = inputs.calendar(spark, base_dir).withColumn("_month", F.date_format("scraped_at", "yyyy-MM"))
    content = F.sum(F.xxhash64("listing_id", "date", "available", "scraped_at").cast("decimal(38,0)"))
    contents = calendar.groupBy("_month").agg(F.count(F.lit(1)).alias("rows"), content.alias("content"))
    applied = table.totals.applied_batches()
    for month, rows, digest in sorted(map(tuple, contents.collect())):
        batch = f"{month}/{rows}/{digest}"
        if batch not in applied:
            table.apply(calendar.where(F.col("_month") == month), prices, batch)
    totals = table.read()
    if totals is None:
        return prices.where(F.lit(False)).selectExpr("host_id", "0L as booked_nights", "0L as revenue")
    return totals
