"""Cleaning and validation of the raw listings and calendar exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions import parsing
from staylens.operators.joins import missing_keys

# Listing columns left out of the staged table: long free text and constant
# location text that no analysis reads.
LISTING_DROPPED_COLUMNS = ("summary", "description", "host_about", "country", "market")


def strip_string_columns(df: DataFrame, chars: str = ",") -> DataFrame:
    """Remove ``chars`` from every string column in one projection."""
    return df.select(
        *[
            parsing.strip_chars(F.col(f.name), chars).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def clean_listings(raw: DataFrame, drop: tuple[str, ...] = LISTING_DROPPED_COLUMNS) -> DataFrame:
    """Clean listings as they are staged.

    Commas go from every string column, the unused text columns are dropped,
    rows without a ``space`` text are removed, ``host_is_superhost`` becomes a
    boolean (exactly ``'t'`` is true), ``price`` becomes an integer of its
    digits (cents kept) and ``host_response_rate`` an integer percent.  Other
    columns keep their values; repeated rows are kept.
    """
    kept = [c for c in raw.columns if c not in drop]
    # The flag is read from the raw text: only an exact 't' is true, not 't,'.
    flag = {c: parsing.parse_flag(c) for c in kept if c == "host_is_superhost"}
    df = strip_string_columns(raw.select(*kept).withColumns(flag))
    df = df.where(F.col("space").isNotNull())
    typed = {
        "price": parsing.parse_price("price"),
        "host_response_rate": parsing.parse_percent("host_response_rate"),
    }
    return df.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in df.columns])


def clean_calendar(raw: DataFrame) -> DataFrame:
    """Clean calendar rows: ``available`` to boolean, price to integer.

    A night is available exactly when the raw flag is ``'t'``; every other
    value, NULL included, counts as booked.  The price of a booked night is
    NULL.  Every row is kept.
    """
    available = parsing.parse_flag("available")
    typed = {
        "available": available,
        "price": parsing.mask_unless(parsing.parse_price("price"), available),
    }
    return raw.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in raw.columns])


def validate_listings(raw: DataFrame) -> DataFrame:
    """Raw listings with ``valid`` and the first failing rule in ``reason``.

    Rules, in order: ``missing_space``, ``bad_price`` (no digits or out of
    range), ``zero_price``, ``bad_superhost`` (neither ``t`` nor ``f``),
    ``bad_response_rate`` (not a percentage and not ``N/A``).
    """
    price = parsing.parse_price("price")
    superhost = F.col("host_is_superhost")
    rate = F.col("host_response_rate")
    rate_missing = F.upper(F.regexp_replace(rate, r"^\s+|\s+$", "")) == F.lit("N/A")
    reason = (
        F.when(F.col("space").isNull(), F.lit("missing_space"))
        .when(price.isNull(), F.lit("bad_price"))
        .when(price == 0, F.lit("zero_price"))
        .when(superhost.isNotNull() & ~superhost.isin("t", "f"), F.lit("bad_superhost"))
        .when(
            rate.isNotNull() & ~rate_missing & parsing.parse_percent(parsing.strip_chars(rate)).isNull(),
            F.lit("bad_response_rate"),
        )
    )
    return raw.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def validate_calendar(raw: DataFrame, listings: DataFrame) -> DataFrame:
    """Raw calendar rows with ``valid`` and the first failing rule in ``reason``.

    Rules, in order: ``missing_date``, ``bad_available`` (not exactly ``t`` or
    ``f``), ``unknown_listing`` (no listings row has the id) and ``bad_price``
    (an available night without a readable price).  Only the listing ids that
    are unknown, which are few in sound data, are joined to the rows.
    """
    unknown = missing_keys(raw, "listing_id", listings, "id").withColumnRenamed("listing_id", "_unknown_id")
    flagged = raw.join(unknown, raw["listing_id"] == unknown["_unknown_id"], "left")
    available = F.col("available")
    reason = (
        F.when(F.col("date").isNull(), F.lit("missing_date"))
        .when(available.isNull() | ~available.isin("t", "f"), F.lit("bad_available"))
        .when(F.col("listing_id").isNull() | F.col("_unknown_id").isNotNull(), F.lit("unknown_listing"))
        .when((available == "t") & parsing.parse_price("price").isNull(), F.lit("bad_price"))
    )
    return (
        flagged.withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .drop("_unknown_id")
    )
