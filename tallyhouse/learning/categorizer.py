"""Category prediction for transactions that match no rule, trained on categorised transactions."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    nullif,
    sqrt,
    upper,
    zeroifnull,
)

from tallyhouse.functions.predicates import is_uncategorized
from tallyhouse.functions.text import words_of
from tallyhouse.learning import voting
from tallyhouse.model import UNCATEGORIZED
from tallyhouse.operators.frames import with_columns_no_pushdown
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.substrings import text_key
from tallyhouse.rules.reviews import get_latest_review_labels, filter_reviews_before
from tallyhouse.sources.outputs import Outputs

log = logging.getLogger(__name__)

MODEL_TABLE = "categorizer/model"

# Training weight added for each manually reviewed row, on top of its base weight.
_REVIEW_WEIGHT = 3


def suggest_categories(
    ledger: DataFrame, reviews: DataFrame, cutoff: date, outputs: Outputs
) -> DataFrame:
    """Train with the reviews before ``cutoff``, predict, and evaluate on the held-out reviews.

    Saves ``categorizer/model``, ``categorizer/predictions`` and ``categorizer/accuracy``, and
    returns the predictions.
    """
    model = outputs.save(
        MODEL_TABLE, train(ledger, filter_reviews_before(reviews, cutoff))
    )
    predictions = outputs.save(
        "categorizer/predictions", predict(ledger.filter(is_uncategorized()), model)
    )
    accuracy = outputs.save(
        "categorizer/accuracy", evaluate_holdout_accuracy(predictions, reviews, cutoff)
    )
    log.info("categoriser on held-out reviews: %s", accuracy.first().asDict())
    return predictions


def train(ledger: DataFrame, reviews: DataFrame) -> DataFrame:
    """Fit a :mod:`voting` model on the ledger categories, as corrected by ``reviews``.

    Each description is weighted by the square root of its row count, so that one high-volume
    branch does not dominate the votes for its town name.
    """
    label = coalesce(
        *(nullif(name, lit(UNCATEGORIZED)) for name in ("label", "category"))
    )
    weight = ceil(sqrt(count("*"))) + count("review_id") * _REVIEW_WEIGHT
    examples = (
        ledger.join(get_latest_review_labels(reviews), "id", "left")
        .withColumn("label", label)
        .dropna(subset="label")
        .groupBy(upper("description").alias("text"), "transaction_type", "label")
        .agg(weight.alias("weight"))
    )
    return voting.fit(with_columns_no_pushdown(examples, features=_extract_features()))


def predict(transactions: DataFrame, model: DataFrame) -> DataFrame:
    """Return each transaction's ``predicted_category``, with its vote share as ``confidence``."""
    predictions = with_predictions(transactions, model)
    return predictions.select("id", "household_id", "predicted_category", "confidence")


def with_predictions(transactions: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_category`` and ``confidence`` to ``transactions``. No ``id`` is required."""
    join_keys = ["text_key", "transaction_type"]
    keyed = transactions.withColumn("text", upper("description"))
    keyed = keyed.withColumn("text_key", text_key(col("text")))
    inputs = with_columns_no_pushdown(
        keyed.select("text", *join_keys).distinct(), features=_extract_features()
    )
    renames = {"label": "predicted_category", "share": "confidence"}
    predictions = voting.predict_labels(inputs, model, join_keys).withColumnsRenamed(
        renames
    )
    return skew_safe_join(keyed, predictions, join_keys, "left").drop(
        "text", "text_key"
    )


def evaluate_holdout_accuracy(
    predictions: DataFrame, reviews: DataFrame, cutoff: date
) -> DataFrame:
    """Compute model and majority-class accuracy on rows first reviewed on or after ``cutoff``."""
    train_ids = (
        filter_reviews_before(reviews, cutoff)
        .select(col("transaction_id").alias("id"))
        .distinct()
    )
    correct_count = count_if(col("predicted_category") == col("label"))
    return (
        predictions.join(
            get_latest_review_labels(reviews).join(train_ids, "id", "anti"), "id"
        )
        .groupBy("label")
        .agg(count("*").alias("rows"), correct_count.alias("right"))
        .agg(
            zeroifnull(F.sum("rows")).alias("test_rows"),
            (F.sum("right") / F.sum("rows")).alias("accuracy"),
            (F.max("rows") / F.sum("rows")).alias("constant_guess_accuracy"),
        )
    )


def _extract_features() -> Column:
    """Build a feature array from the words in ``text``, the transaction type and a bias term."""
    words = coalesce(words_of("text", min_length=2), array())
    return concat(words, array(concat(lit("+"), "transaction_type"), lit("*")))
