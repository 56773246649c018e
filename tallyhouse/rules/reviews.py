"""Manual category reviews of transactions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallyhouse.operators.joins import BloomFilter


def filter_reviews_before(reviews: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the reviews made before ``cutoff_date``."""
    return reviews.filter(col("reviewed_at").cast("date") < lit(cutoff_date))


def get_latest_review_labels(reviews: DataFrame) -> DataFrame:
    """Return ``id``, ``review_id`` and ``label`` for each transaction with an active review.

    The latest review applies, with ties broken by the highest ``review_id``. A review with a null
    category retracts the earlier ones.
    """
    latest = reviews.groupBy(col("transaction_id").alias("id")).agg(
        F.max(struct("reviewed_at", "review_id", "category")).alias("review")
    )
    labels = latest.select(
        "id", "review.review_id", col("review.category").alias("label")
    )
    return labels.filter(col("label").isNotNull())


def review_outcomes(ledger: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the old and new category of each ledger row with an active review."""
    candidates = BloomFilter(
        reviews.select(col("transaction_id").alias("id")), ["id"]
    ).passed(ledger)
    return candidates.join(get_latest_review_labels(reviews), "id").select(
        "id",
        "household_id",
        "date",
        "amount",
        col("category").alias("old_category"),
        col("label").alias("new_category"),
        "review_id",
        (~col("label").eqNullSafe(col("category"))).alias("changed"),
    )
