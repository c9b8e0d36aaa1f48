"""Review jobs: sentiment, volumes, reviewers, agreement with human labels."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.text import normalize_text, words
from staylens.operators import ranking, sentiment, sketches, snapshots
from staylens.plans import inputs
from staylens.sources.tables import read_table

# Reference SQL of the lexicon sentiment, for DuckDB over the raw tables.
LABEL_REVIEW_SENTIMENT_SQL = (
    "WITH " + inputs.LABELLED_REVIEWS_SQL + " SELECT listing_id, id, polarity, sentiment FROM labelled"
)


_LABELLED = "WITH " + inputs.LABELLED_REVIEWS_SQL

SENTIMENT_RATING_SQL = (
    _LABELLED
    + """ SELECT listing_id, count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'unknown') AS unknown,
       (count(*) FILTER (WHERE sentiment = 'positive') - count(*) FILTER (WHERE sentiment = 'negative'))
         / nullif(count(*) FILTER (WHERE sentiment <> 'unknown'), 0) AS rating
FROM labelled GROUP BY listing_id"""
)

DEDUPE_REVIEWS_SQL = """
SELECT id, any_value(listing_id) AS listing_id, any_value(date) AS date, any_value(reviewer_id) AS reviewer_id,
       any_value(reviewer_name) AS reviewer_name, any_value(comments) AS comments, count(*) AS copies
FROM reviews GROUP BY id
"""

NORMALIZE_REVIEW_TEXT_SQL = """
SELECT id, listing_id,
       regexp_replace(regexp_replace(nfc_normalize(regexp_replace(comments, '(?i)<br\\s*/?>', ' ', 'g')),
                                     '[\\t\\n\\x0B\\f\\r \\p{Z}\\x{1C}-\\x{1F}\\x{85}]+', ' ', 'g'),
                      '^ +| +$', '', 'g') AS comments_clean
FROM reviews
"""

REVIEW_VOLUME_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, count(DISTINCT id) AS reviews,
       count(DISTINCT reviewer_id) AS reviewers, count(DISTINCT listing_id) AS listings
FROM reviews GROUP BY 1
"""

SENTIMENT_TREND_BY_MONTH_SQL = (
    _LABELLED
    + """ SELECT CAST(date_trunc('month', date) AS DATE) AS month_start,
       count(*) FILTER (WHERE sentiment <> 'unknown') AS labelled,
       count(*) FILTER (WHERE sentiment = 'positive') / nullif(count(*) FILTER (WHERE sentiment <> 'unknown'), 0)
         AS positive_share,
       count(*) FILTER (WHERE sentiment = 'negative') / nullif(count(*) FILTER (WHERE sentiment <> 'unknown'), 0)
         AS negative_share
FROM dedup_labelled GROUP BY 1"""
)

REVIEWER_ACTIVITY_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews)
SELECT reviewer_id, count(*) AS reviews, count(DISTINCT listing_id) AS listings,
       min(date) AS first_review, max(date) AS last_review
FROM r GROUP BY reviewer_id
"""

REPEAT_GUESTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews)
SELECT reviewer_id, listing_id, count(*) AS stays, min(date) AS first_review, max(date) AS last_review
FROM r GROUP BY reviewer_id, listing_id HAVING count(*) >= 2
"""

REVIEW_SENTIMENT_BY_REVIEWER_SQL = (
    _LABELLED
    + """ SELECT reviewer_id, count(*) AS reviews, avg(polarity) AS mean_polarity,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative_reviews
FROM dedup_labelled GROUP BY reviewer_id"""
)

LEXICON_LABEL_AGREEMENT_SQL = (
    _LABELLED
    + """ SELECT l.label AS human_label, d.sentiment AS lexicon_label, count(*) AS pairs
FROM review_labels l JOIN dedup_labelled d ON d.id = l.review_id GROUP BY 1, 2"""
)

RATER_AGREEMENT_SQL = """
WITH l AS (SELECT DISTINCT review_id, rater_id, label FROM review_labels),
pairs AS (
  SELECT a.rater_id, a.label = b.label AS same
  FROM l a JOIN l b ON a.review_id = b.review_id AND a.rater_id <> b.rater_id
)
SELECT rater_id, count(*) AS shared, count(*) FILTER (WHERE same) AS agreed,
       count(*) FILTER (WHERE same) / count(*) AS agreement
FROM pairs GROUP BY rater_id
"""

LISTINGS_WITHOUT_REVIEWS_SQL = (
    "WITH "
    + inputs.LATEST_LISTINGS_SQL
    + """ SELECT id AS listing_id, host_id, name FROM latest
WHERE id NOT IN (SELECT listing_id FROM reviews)"""
)

REVIEW_COUNT_RECONCILIATION_SQL = (
    "WITH "
    + inputs.LATEST_LISTINGS_SQL
    + """, found AS (SELECT listing_id, count(DISTINCT id) AS found FROM reviews GROUP BY 1)
SELECT l.id AS listing_id, l.number_of_reviews AS exported, coalesce(f.found, 0) AS found,
       l.number_of_reviews - coalesce(f.found, 0) AS difference
FROM latest l LEFT JOIN found f ON f.listing_id = l.id"""
)

TOP_REVIEWED_LISTINGS_PER_CITY_SQL = (
    "WITH "
    + inputs.LATEST_LISTINGS_SQL
    + """, found AS (SELECT listing_id, count(DISTINCT id) AS found FROM reviews GROUP BY 1),
counted AS (
  SELECT l.city, l.id AS listing_id, coalesce(f.found, 0) AS reviews
  FROM latest l LEFT JOIN found f ON f.listing_id = l.id
)
SELECT * FROM (
  SELECT city, listing_id, reviews,
         CAST(row_number() OVER (PARTITION BY city ORDER BY reviews DESC, listing_id) AS INTEGER) AS rank
  FROM counted) WHERE rank <= 10"""
)


def label_review_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every review row with its lexicon polarity and label."""
    return inputs.labelled_reviews(spark, base_dir).select("listing_id", "id", "polarity", "sentiment")


def sentiment_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label counts and a rating in [-1, 1] per reviewed listing."""
    return sentiment.sentiment_rating(inputs.labelled_reviews(spark, base_dir))


def dedupe_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per review id with the number of deliveries."""
    return snapshots.dedupe_reviews(inputs.reviews(spark, base_dir))


def normalize_review_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review text with tags and white-space runs collapsed and NFC applied."""
    return inputs.reviews(spark, base_dir).select(
        "id", "listing_id", normalize_text("comments").alias("comments_clean")
    )


def review_volume_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct reviews, reviewers and listings per month of review date."""
    return (
        inputs.reviews(spark, base_dir)
        .groupBy(F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count_distinct("id").alias("reviews"),
            F.count_distinct("reviewer_id").alias("reviewers"),
            F.count_distinct("listing_id").alias("listings"),
        )
    )


def sentiment_trend_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares of positive and negative reviews per month of review date."""
    labelled = inputs.labelled_reviews(spark, base_dir, deduplicated=True)
    known = F.count_if(F.col("sentiment") != "unknown")
    out = labelled.groupBy(F.trunc("date", "month").alias("month_start")).agg(
        known.alias("labelled"),
        F.count_if(F.col("sentiment") == "positive").alias("_pos"),
        F.count_if(F.col("sentiment") == "negative").alias("_neg"),
    )
    return out.select(
        "month_start",
        "labelled",
        F.try_divide(F.col("_pos").cast("double"), F.col("labelled").cast("double")).alias("positive_share"),
        F.try_divide(F.col("_neg").cast("double"), F.col("labelled").cast("double")).alias("negative_share"),
    )


def _review_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per review id with its reviewer, listing and date; the text
    is left out before deduplicating so it never enters the shuffle."""
    keys = inputs.reviews(spark, base_dir).select("id", "reviewer_id", "listing_id", "date")
    return snapshots.dedupe_rows(keys, ["id"])


def reviewer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews written, listings reviewed and active period per reviewer."""
    return (
        _review_keys(spark, base_dir)
        .groupBy("reviewer_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("listing_id").alias("listings"),
            F.min("date").alias("first_review"),
            F.max("date").alias("last_review"),
        )
    )


def repeat_guests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Guests who reviewed the same listing more than once."""
    return (
        _review_keys(spark, base_dir)
        .groupBy("reviewer_id", "listing_id")
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.min("date").alias("first_review"),
            F.max("date").alias("last_review"),
        )
        .where(F.col("stays") >= 2)
    )


def review_sentiment_by_reviewer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean polarity and negative reviews per reviewer."""
    labelled = inputs.labelled_reviews(spark, base_dir, deduplicated=True)
    return labelled.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("polarity").alias("mean_polarity"),
        F.count_if(F.col("sentiment") == "negative").alias("negative_reviews"),
    )


def lexicon_label_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts of human labels against lexicon labels.

    Only reviews that carry a human label are scored: the reviews are
    semi-joined to the labelled ids first.
    """
    labels = inputs.review_labels(spark, base_dir)
    labelled_ids = labels.select(F.col("review_id").alias("id")).distinct()
    rows = inputs.reviews(spark, base_dir).join(labelled_ids, "id", "left_semi")
    scored = sentiment.label_sentiment(rows, inputs.polarity_words(spark, base_dir)).select(
        F.col("id").alias("review_id"), F.col("sentiment").alias("lexicon_label")
    )
    # Copies of a review carry the same label; keep one per id.
    scored = snapshots.dedupe_rows(scored, ["review_id"]).drop("copies")
    return (
        labels.join(scored, "review_id")
        .groupBy(F.col("label").alias("human_label"), "lexicon_label")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


NEGATIVE_REVIEW_TERMS_SQL = (
    "WITH "
    + inputs.LABELLED_REVIEWS_SQL
    + """, rated AS (SELECT * FROM dedup_labelled WHERE sentiment IN ('positive', 'negative')),
totals AS (
  SELECT count(*) FILTER (WHERE sentiment = 'positive') AS pos, count(*) FILTER (WHERE sentiment = 'negative') AS neg
  FROM rated
), used AS (
  SELECT DISTINCT id, sentiment, unnest(regexp_extract_all(lower(comments), '\\p{L}+')) AS word FROM rated
), counted AS (
  SELECT word, count(*) FILTER (WHERE sentiment = 'positive') AS p, count(*) FILTER (WHERE sentiment = 'negative') AS n
  FROM used WHERE word NOT IN (SELECT word FROM polarity_words) GROUP BY word
)
SELECT word, p AS positive_reviews, n AS negative_reviews,
       ((n + 0.5) / (neg - n + 0.5)) / ((p + 0.5) / (pos - p + 0.5)) AS odds_ratio
FROM counted, totals"""
)


def _rated_words(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``sentiment, word`` for the different words of each positive or negative
    review, and the empty word, which stands for the review as a whole.

    Other reviews get one row without a word: a filter on the label would label
    each text again for every word that it looks at.
    """
    rated = sentiment.label_sentiment(texts, lexicon)
    found = F.when(F.col("sentiment").isin("positive", "negative"), F.array_union(words("comments"), F.array(F.lit(""))))
    return rated.select("sentiment", F.explode_outer(found).alias("word"))


def negative_review_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much more often negative reviews use a word than positive ones do.

    Every word that is not in the lexicon itself, with the reviews of both
    kinds that use it and the odds ratio of the two shares, where half a review
    is added to each count.  A review counts a word once.  Reviews are cut into
    their different words in place, and the counts are added up on each mapper
    before the shuffle, so common words cost no more there than rare ones.
    """
    # Copies of a review are alike in text too.
    texts = snapshots.dedupe_rows(inputs.reviews(spark, base_dir).select("id", "comments"), ["id"]).drop("copies")
    lexicon = inputs.polarity_words(spark, base_dir)
    counts = _rated_words(texts, lexicon).groupBy("word").agg(
        F.count_if(F.col("sentiment") == "positive").alias("positive_reviews"),
        F.count_if(F.col("sentiment") == "negative").alias("negative_reviews"),
    )
    # The vocabulary is small beside the reviews, and read for the totals too.
    counts = counts.checkpoint()
    whole = counts.where(F.col("word") == "")
    odds = lambda kind: (F.col(kind) + 0.5) / (F.coalesce(whole.select(kind).scalar(), F.lit(0)) - F.col(kind) + 0.5)
    terms = counts.where(F.col("word") != "").join(F.broadcast(lexicon.select("word")), "word", "left_anti")
    return terms.withColumn("odds_ratio", odds("negative_reviews") / odds("positive_reviews"))


def label_reviews_with_scorer(
    spark: SparkSession, base_dir: str, scorer: Callable[[str], float]
) -> DataFrame:
    """Every review row with the polarity that ``scorer`` gives its unchanged
    text and the label of its sign; a NULL text is ``unknown``.

    ``scorer`` is any function from text to a number.  It is sent to the
    executors and called there in Arrow batches."""
    labelled = sentiment.label_sentiment(inputs.reviews(spark, base_dir), scorer=scorer)
    return labelled.select("id", "listing_id", "polarity", "sentiment")


LABEL_REVIEWS_BY_WORD_SHARE_SQL = """
WITH polar AS (SELECT word, polarity FROM polarity_words WHERE role = 'polar'),
texts AS (SELECT DISTINCT id, comments FROM reviews WHERE comments IS NOT NULL),
used AS (SELECT id, unnest(regexp_extract_all(lower(comments), '\\p{L}+')) AS word FROM texts),
counted AS (
  SELECT id, count(*) FILTER (WHERE polarity > 0) AS a, count(*) FILTER (WHERE polarity < 0) AS b
  FROM used JOIN polar USING (word) GROUP BY id
), scored AS (
  SELECT r.id, r.listing_id, r.comments,
         CASE WHEN coalesce(a + b, 0) = 0 THEN 0.0 ELSE (a - b) / (a + b) END AS polarity
  FROM reviews r LEFT JOIN counted c ON c.id = r.id
)
SELECT id, listing_id, CASE WHEN comments IS NOT NULL THEN CAST(polarity AS DOUBLE) END AS polarity,
       CASE WHEN comments IS NULL THEN 'unknown' WHEN polarity > 0 THEN 'positive'
            WHEN polarity < 0 THEN 'negative' ELSE 'neutral' END AS sentiment
FROM scored
"""


def label_reviews_by_word_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews labelled by a plain Python function: how many more of a text's
    lexicon words are positive than negative, as a share of both."""
    # A lexicon is a dictionary of words, so it can go to every executor.
    lexicon = inputs.polarity_words(spark, base_dir).where("role = 'polar'").select("word", F.signum("polarity"))
    return label_reviews_with_scorer(spark, base_dir, sentiment.word_share_scorer(dict(map(tuple, lexicon.collect()))))


def rater_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rater, how often another rater of the same review gave the same label.

    No pairs are built: a rater on a review with k raters shares k - 1 pairs
    and agrees with (raters giving the same label) - 1 of them, so counts per
    review and per (review, label) suffice.
    """
    labels = inputs.review_labels(spark, base_dir).select("review_id", "rater_id", "label").distinct()
    per_review = Window.partitionBy("review_id")
    per_label = Window.partitionBy("review_id", "label")
    counted = labels.select(
        "rater_id",
        (F.count(F.lit(1)).over(per_review) - 1).alias("_others"),
        (F.count(F.lit(1)).over(per_label) - 1).alias("_same"),
    ).where(F.col("_others") > 0)
    return (
        counted.groupBy("rater_id")
        .agg(F.sum("_others").alias("shared"), F.sum("_same").alias("agreed"))
        .withColumn("agreement", F.col("agreed") / F.col("shared"))
    )


def listings_without_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current listings that no review refers to."""
    snap = inputs.listing_snapshot(spark, base_dir, "host_id", "name")
    reviewed = inputs.reviews(spark, base_dir).select(F.col("listing_id").alias("id")).distinct()
    return snap.join(reviewed, "id", "left_anti").select(F.col("id").alias("listing_id"), "host_id", "name")


def _distinct_reviews_per_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return (
        inputs.reviews(spark, base_dir)
        .groupBy("listing_id")
        .agg(F.count_distinct("id").alias("found"))
    )


def review_count_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported review counts against the distinct reviews present."""
    snap = inputs.listing_snapshot(spark, base_dir, "number_of_reviews").select(
        F.col("id").alias("listing_id"), F.col("number_of_reviews").alias("exported")
    )
    found = F.coalesce(F.col("found"), F.lit(0)).cast("bigint")
    return snap.join(_distinct_reviews_per_listing(spark, base_dir), "listing_id", "left").select(
        "listing_id",
        "exported",
        found.alias("found"),
        (F.col("exported").cast("bigint") - found).alias("difference"),
    )


def top_reviewed_listings_per_city(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k listings with the most distinct reviews in each city."""
    snap = inputs.listing_snapshot(spark, base_dir, "city").select(F.col("id").alias("listing_id"), "city")
    counts = snap.join(_distinct_reviews_per_listing(spark, base_dir), "listing_id", "left").select(
        "city", "listing_id", F.coalesce(F.col("found"), F.lit(0)).cast("bigint").alias("reviews")
    )
    order = [F.col("reviews").desc(), F.col("listing_id").asc()]
    return ranking.top_k_per_group(counts, ["city"], order, k).select(
        "city", "listing_id", "reviews", F.col("rank").cast("int").alias("rank")
    )


def approx_distinct_reviewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct reviewers per listing, with fixed memory per listing."""
    return sketches.approx_distinct(
        inputs.reviews(spark, base_dir), ["listing_id"], "reviewer_id", "reviewers_estimate"
    )


def approx_distinct_guests_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct reviewers per month of review date."""
    rows = inputs.reviews(spark, base_dir).withColumn("month_start", F.trunc("date", "month"))
    return sketches.approx_distinct(rows, ["month_start"], "reviewer_id", "reviewers_estimate")


def late_review_arrivals(spark: SparkSession, base_dir: str, late_days: int = 30) -> DataFrame:
    """Reviews received at least ``late_days`` after a newer review had
    already been received.

    ``review_receipts`` has the hour in which each delivered row came in.  The
    newest review date per hour is a small table, one row per hour of the
    years covered; its running maximum tells what had been seen before each
    hour.  Output: one row per late delivery with ``newest_seen`` and
    ``days_late``; it does not depend on how the tables are stored.
    """
    reviews = inputs.reviews(spark, base_dir).groupBy("id").agg(
        F.first("listing_id").alias("listing_id"), F.first("date").alias("date")
    )
    receipts = read_table(spark, base_dir, "review_receipts")
    received = receipts.join(reviews, receipts["review_id"] == reviews["id"]).drop("review_id")
    hours = received.groupBy("received_at").agg(F.max("date").alias("_newest"))
    earlier = Window.orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    seen = hours.select("received_at", F.max("_newest").over(earlier).alias("newest_seen"))
    return (
        received.join(seen, "received_at")
        .withColumn("days_late", F.datediff("newest_seen", "date"))
        .where(F.col("days_late") >= late_days)
        .select("id", "listing_id", "date", "received_at", "newest_seen", "days_late")
    )
