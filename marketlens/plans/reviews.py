"""Review reports: scores by delay, category and seller, answer times, reused
ids, word frequencies and one review per order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import nfc
from marketlens.plans.cleaning import clean_orders, clean_products
from marketlens.plans.customers import delivered_orders, seconds_between
from marketlens.sources.tables import load_tables

LOW_SCORES = (1, 2)
HIGH_SCORES = (4, 5)


def score_stats(score: Column | str = "review_score") -> list[Column]:
    s = F.col(score) if isinstance(score, str) else score
    return [
        F.count(F.lit(1)).alias("review_count"),
        F.avg(s).alias("avg_score"),
        F.avg(s.isin(*LOW_SCORES).cast("double")).alias("low_share"),
    ]


def reviews_of_clean_orders(tables: Mapping[str, DataFrame]) -> DataFrame:
    orders = clean_orders(tables["shop_orders"]).select("order_id")
    return tables["reviews"].join(orders, "order_id", "left_semi")


def review_score_by_delivery_delay(tables: Mapping[str, DataFrame], clamp_days: int = 20) -> DataFrame:
    """Mean score and low-score share by days delivered after the estimate."""
    orders = delivered_orders(clean_orders(tables["shop_orders"])).select(
        "order_id",
        F.datediff(
            F.col("order_delivered_customer_date").cast("date"),
            F.col("order_estimated_delivery_date").cast("date"),
        ).alias("_delay"),
    )
    delay = F.least(F.greatest(F.col("_delay"), F.lit(-clamp_days)), F.lit(clamp_days))
    return (
        tables["reviews"].join(orders, "order_id")
        .groupBy(delay.alias("delay_days"))
        .agg(*score_stats())
    )


def order_categories(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(order_id, product_category_name)``: each English category of an order once."""
    products = clean_products(tables["products"], tables["category_translation"]).select(
        "product_id", "product_category_name"
    )
    return (
        tables["order_items"].select("order_id", "product_id")
        .join(products, "product_id")
        .select("order_id", "product_category_name")
        .distinct()
    )


def review_score_by_category(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Score statistics per English category; a review counts once for each
    distinct category of its order."""
    return (
        reviews_of_clean_orders(tables)
        .join(order_categories(tables), "order_id")
        .groupBy("product_category_name")
        .agg(*score_stats())
    )


def seller_review_scores(tables: Mapping[str, DataFrame], min_reviews: int = 5) -> DataFrame:
    """Score statistics per seller with at least ``min_reviews`` reviews."""
    order_sellers = tables["order_items"].select("order_id", "seller_id").distinct()
    return (
        reviews_of_clean_orders(tables)
        .join(order_sellers, "order_id")
        .groupBy("seller_id")
        .agg(*score_stats())
        .filter(F.col("review_count") >= min_reviews)
    )


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Reviews, mean answer hours and answers later than 7 days, per creation month."""
    seconds = seconds_between("review_creation_date", "review_answer_timestamp")
    return reviews.groupBy(
        F.trunc(F.col("review_creation_date").cast("date"), "month").alias("creation_month")
    ).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg(seconds / 3600.0).alias("avg_answer_hours"),
        F.count_if(seconds > 7 * 86400).alias("over_7_days"),
    )


def reused_review_ids(reviews: DataFrame) -> DataFrame:
    """Review ids on two or more distinct orders, with those orders sorted."""
    return (
        reviews.select("review_id", "order_id")
        .distinct()
        .groupBy("review_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.array_sort(F.collect_list("order_id")).alias("order_ids"),
        )
        .filter(F.col("order_count") >= 2)
    )


def message_words(message: Column) -> Column:
    """Words of a message: maximal runs of Unicode letters, lower-cased, NFC."""
    return F.regexp_extract_all(F.lower(nfc(message)), F.lit(r"(\p{L}+)"), 1)


def word_runs(df: DataFrame, words: Column) -> DataFrame:
    """One ``r`` column per row: the distinct words of ``words`` with their
    counts, as an array of (word, n) structs.

    The array is sorted and cut where the word changes; each run's length
    is the word's count. Native array functions only, linear after the
    sort; each intermediate array is its own projected column so it is
    computed once per row.
    """
    s, n = F.col("_sorted"), F.size(F.col("_sorted"))
    sorted_words = df.select(F.sort_array(words).alias("_sorted"))
    with_starts = sorted_words.select(
        "_sorted",
        F.filter(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: (i <= n) & ((i == 1) | (F.try_element_at(s, i) != F.try_element_at(s, i - 1))),
        ).alias("_starts"),
    )
    starts = F.col("_starts")
    return with_starts.select(
        F.transform(
            starts,
            lambda start, k: F.struct(
                F.try_element_at(s, start).alias("word"),
                (F.coalesce(F.try_element_at(starts, k + 2), n + 1) - start).alias("n"),
            ),
        ).alias("r")
    )


def review_word_counts(reviews: DataFrame) -> DataFrame:
    """Occurrences of every word, and the number of messages holding it.

    Each message becomes its distinct words with their counts; one grouped
    sum with partial aggregation then gives both figures, so a very common
    word is counted in every task before the shuffle.
    """
    messages = reviews.filter(F.col("review_comment_message").isNotNull()).select(
        message_words(F.col("review_comment_message")).alias("_words")
    )
    # explode_outer: a plain explode makes Spark infer a non-empty filter
    # and push it, with the whole word pipeline inlined, below the
    # projections; messages without words give a null row, dropped here.
    runs = (
        word_runs(messages, F.col("_words"))
        .select(F.explode_outer("r").alias("r"))
        .filter(F.col("r").isNotNull())
    )
    return runs.groupBy(F.col("r.word").alias("word")).agg(
        F.sum("r.n").alias("occurrences"), F.count(F.lit(1)).alias("review_count")
    )


def complaint_words_by_category(tables: Mapping[str, DataFrame]) -> DataFrame:
    """How much more often a word occurs in a category's bad reviews than in
    its good ones.

    Bad reviews score 1 or 2, good ones 4 or 5. ``lift`` compares the shares of
    both that hold the word, with half a review added to each count so that a
    word missing from the good ones has a finite lift. Words found in no bad
    review are left out; repeated review rows count once.
    """
    told = reviews_of_clean_orders(tables).filter(
        F.col("review_comment_message").isNotNull() & F.col("review_score").isin(*LOW_SCORES, *HIGH_SCORES)
    )
    told = told.distinct().withColumn("_bad", F.col("review_score").isin(*LOW_SCORES))
    categories = order_categories(tables)

    def counted(rows: DataFrame, bad: str, good: str, *keys: str) -> DataFrame:
        by_category = rows.join(categories, "order_id").groupBy("product_category_name", *keys)
        return by_category.agg(F.count_if("_bad").alias(bad), F.count_if(~F.col("_bad")).alias(good))

    words = F.array_distinct(message_words(F.col("review_comment_message")))
    found = told.select("order_id", "_bad", F.explode_outer(words).alias("word"))
    found = counted(found, "bad_reviews", "good_reviews", "word").filter("word is not null and bad_reviews > 0")
    totals = counted(told.select("order_id", "_bad"), "_all_bad", "_all_good")
    lift = (F.col("bad_reviews") + 0.5) / (F.col("_all_bad") + 1) / ((F.col("good_reviews") + 0.5) / (F.col("_all_good") + 1))
    return found.join(totals, "product_category_name").select(
        "product_category_name", "word", "bad_reviews", "good_reviews", lift.alias("lift")
    )


def review_latest_per_order(reviews: DataFrame) -> DataFrame:
    """One review per order: latest answer, then latest creation, then the
    greatest review id, then the greatest score.

    A grouped ``max`` over a struct ordered by those keys picks the row, so
    each task keeps one candidate per order before the shuffle.
    """
    ranked = F.struct(
        "review_answer_timestamp",
        "review_creation_date",
        "review_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
    )
    return (
        reviews.groupBy("order_id")
        .agg(F.max(ranked).alias("r"))
        .select(
            "r.review_id",
            "order_id",
            "r.review_score",
            "r.review_comment_title",
            "r.review_comment_message",
            "r.review_creation_date",
            "r.review_answer_timestamp",
        )
    )


# Runs over a folder of raw tables ------------------------------------------


def run_review_score_by_delivery_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_score_by_delivery_delay(load_tables(spark, base_dir))


def run_review_score_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_score_by_category(load_tables(spark, base_dir))


def run_seller_review_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return seller_review_scores(load_tables(spark, base_dir))


def run_review_response_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_response_time(load_tables(spark, base_dir)["reviews"])


def run_reused_review_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return reused_review_ids(load_tables(spark, base_dir)["reviews"])


def run_review_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_word_counts(load_tables(spark, base_dir)["reviews"])


def run_complaint_words_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return complaint_words_by_category(load_tables(spark, base_dir))


def run_review_latest_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_latest_per_order(load_tables(spark, base_dir)["reviews"])


# DuckDB SQL stating what the review reports return (test oracles).

_REVIEW_CTES_SQL = """
WITH clean_orders AS (
  SELECT * FROM shop_orders
  WHERE order_status IS NOT NULL AND order_status <> 'unavailable'
    AND NOT (order_status = 'delivered' AND order_approved_at IS NULL
             AND order_delivered_carrier_date IS NULL AND order_delivered_customer_date IS NULL)
), r AS (SELECT * FROM reviews WHERE order_id IN (SELECT order_id FROM clean_orders))
"""

REVIEW_SCORE_BY_DELIVERY_DELAY_SQL = _REVIEW_CTES_SQL + """
, d AS (
  SELECT order_id, CAST(greatest(-20, least(20, CAST(order_delivered_customer_date AS DATE)
                                                 - CAST(order_estimated_delivery_date AS DATE))) AS INTEGER) AS delay_days
  FROM clean_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
)
SELECT delay_days, count(*) AS review_count, avg(review_score) AS avg_score,
       avg(CASE WHEN review_score IN (1, 2) THEN 1.0 ELSE 0.0 END) AS low_share
FROM reviews JOIN d ON reviews.order_id = d.order_id GROUP BY 1
"""

REVIEW_SCORE_BY_CATEGORY_SQL = _REVIEW_CTES_SQL + """
, oc AS (
  SELECT DISTINCT i.order_id, t.product_category_name_english AS c
  FROM order_items i JOIN products p ON i.product_id = p.product_id
  JOIN category_translation t ON p.product_category_name = t.product_category_name
  WHERE p.product_weight_g IS NOT NULL
)
SELECT oc.c AS product_category_name, count(*) AS review_count, avg(review_score) AS avg_score,
       avg(CASE WHEN review_score IN (1, 2) THEN 1.0 ELSE 0.0 END) AS low_share
FROM r JOIN oc ON r.order_id = oc.order_id GROUP BY 1
"""

SELLER_REVIEW_SCORES_SQL = _REVIEW_CTES_SQL + """
, os AS (SELECT DISTINCT order_id, seller_id FROM order_items)
SELECT os.seller_id, count(*) AS review_count, avg(review_score) AS avg_score,
       avg(CASE WHEN review_score IN (1, 2) THEN 1.0 ELSE 0.0 END) AS low_share
FROM r JOIN os ON r.order_id = os.order_id GROUP BY 1 HAVING count(*) >= 5
"""

REVIEW_RESPONSE_TIME_SQL = """
SELECT CAST(date_trunc('month', review_creation_date) AS DATE) AS creation_month, count(*) AS review_count,
       avg(epoch(review_answer_timestamp - review_creation_date) / 3600.0) AS avg_answer_hours,
       count(*) FILTER (WHERE epoch(review_answer_timestamp - review_creation_date) > 7 * 86400) AS over_7_days
FROM reviews GROUP BY 1
"""

REUSED_REVIEW_IDS_SQL = """
SELECT review_id, count(DISTINCT order_id) AS order_count, list_sort(list(DISTINCT order_id)) AS order_ids
FROM reviews GROUP BY review_id HAVING count(DISTINCT order_id) >= 2
"""

REVIEW_LATEST_PER_ORDER_SQL = """
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC,
           review_creation_date DESC, review_id DESC, review_score DESC,
           review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST) AS rn
  FROM reviews
) WHERE rn = 1
"""

REVIEW_WORD_COUNTS_SQL = r"""
WITH m AS (
  SELECT row_number() OVER () AS rid,
         regexp_extract_all(lower(nfc_normalize(review_comment_message)), '\p{L}+') AS words
  FROM reviews WHERE review_comment_message IS NOT NULL
), w AS (SELECT rid, unnest(words) AS word FROM m)
SELECT word, count(*) AS occurrences, count(DISTINCT rid) AS review_count FROM w GROUP BY word
"""

COMPLAINT_WORDS_BY_CATEGORY_SQL = _REVIEW_CTES_SQL + r"""
, oc AS (
  SELECT DISTINCT i.order_id, t.product_category_name_english AS c
  FROM order_items i JOIN products p ON i.product_id = p.product_id
  JOIN category_translation t ON p.product_category_name = t.product_category_name
  WHERE p.product_weight_g IS NOT NULL
), m AS (
  SELECT DISTINCT * FROM r WHERE review_comment_message IS NOT NULL AND review_score IN (1, 2, 4, 5)
), n AS (
  SELECT oc.c, review_score <= 2 AS bad,
         list_distinct(regexp_extract_all(lower(nfc_normalize(review_comment_message)), '\p{L}+')) AS words
  FROM m JOIN oc ON m.order_id = oc.order_id
), t AS (
  SELECT c, count(*) FILTER (bad) AS b, count(*) FILTER (NOT bad) AS g FROM n GROUP BY c
), w AS (
  SELECT c, word, count(*) FILTER (bad) AS b, count(*) FILTER (NOT bad) AS g
  FROM (SELECT c, bad, unnest(words) AS word FROM n) GROUP BY c, word
)
SELECT w.c AS product_category_name, word, w.b AS bad_reviews, w.g AS good_reviews,
       ((w.b + 0.5) / (t.b + 1)) / ((w.g + 0.5) / (t.g + 1)) AS lift
FROM w JOIN t ON w.c = t.c WHERE w.b > 0
"""
