"""Merchant reports. The merchant key is the full description, including town and store number."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tallyhouse.functions.money import count_and_total_aggs
from tallyhouse.functions.predicates import is_merchant_spend, is_uncategorized
from tallyhouse.model import HOUSEHOLD_KEY
from tallyhouse.operators.grouping import sort_within_groups, top_n

_MERCHANT_SORT_KEYS = ("total_amount", "merchant")


def top_merchants(
    ledger: DataFrame, n: int = 5, by: Sequence[str] = HOUSEHOLD_KEY
) -> DataFrame:
    """Return the top ``n`` merchants by spending in each category."""
    totals = _merchant_totals(ledger, by)
    ranked = top_n(totals, [*by, "category"], _MERCHANT_SORT_KEYS, n, "merchant_rank")
    return sort_within_groups(ranked, by, "category", "merchant_rank")


def category_merchants(
    ledger: DataFrame,
    category: str | None = None,
    n: int = 5,
    by: Sequence[str] = HOUSEHOLD_KEY,
) -> DataFrame:
    """Return the top ``n`` merchants in ``category`` (default: each household's first by name)."""
    if category is not None:
        ledger = ledger.filter(col("category") == category)
    sort_keys = ["category", *_MERCHANT_SORT_KEYS]
    ranked = top_n(_merchant_totals(ledger, by), by, sort_keys, n, "merchant_rank")
    is_first_category = col("category") == F.min("category").over(
        Window.partitionBy(*by)
    )
    return (
        ranked.withColumn("in_first", is_first_category)
        .filter("in_first")
        .drop("in_first")
    )


def top_uncategorized(
    ledger: DataFrame, n: int = 10, by: Sequence[str] = HOUSEHOLD_KEY
) -> DataFrame:
    """Return the ``n`` most frequent uncategorised descriptions as candidates for new rules."""
    totals = (
        ledger.filter(is_uncategorized() & col("description").isNotNull())
        .groupBy(*by, "description")
        .agg(*count_and_total_aggs())
    )
    ranked = top_n(
        totals, by, [desc("transaction_count"), "description"], n, "position"
    )
    return ranked.select(
        *by, "position", "description", "transaction_count", "total_amount"
    )


def _merchant_totals(ledger: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        ledger.filter(is_merchant_spend())
        .groupBy(*by, "category", col("description").alias("merchant"))
        .agg(*count_and_total_aggs())
    )
