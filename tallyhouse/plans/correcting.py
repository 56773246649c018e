"""Update the categories in a stored ledger from manual reviews or newer rules.

Only ``category`` is updated, and only changed rows are written. An update is committed only after
verifying that the row count and total of the affected households and months are unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from tallyhouse.operators.grouping import collect_distinct_months
from tallyhouse.operators.joins import (
    approx_semi_join_filter,
    skew_safe_join,
    bloom_filter_join,
)
from tallyhouse.plans.reconciling import ControlTotals, adds_up_to
from tallyhouse.rules.categorizing import resolve_category
from tallyhouse.rules.matching import with_winning_rule
from tallyhouse.rules.reviews import get_latest_review_labels, review_outcomes
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.updates import upsert


def apply_reviews(reviews: DataFrame, outputs: Outputs) -> DataFrame:
    """Set each reviewed transaction's category from its latest review and return the change log.

    Reviews with no matching transaction in the ledger are written to ``quarantine/reviews``.
    """
    ledger = outputs.ledger()
    filter_reviewed = approx_semi_join_filter(
        reviews.select(col("transaction_id").alias("id")), "id"
    )
    existing = materialize(filter_reviewed(ledger.read()))
    existing_ids = existing.select(col("id").alias("transaction_id"))
    unmatched_reviews = skew_safe_join(
        reviews, existing_ids, ["transaction_id"], "anti"
    ).distinct()
    outputs.table("quarantine/reviews").replace(unmatched_reviews)

    outcomes = _write_change_log(review_outcomes(existing, reviews), ledger, outputs)
    _upsert_categories(ledger, outcomes.filter("changed"))
    return outcomes


def recategorize(rules: DataFrame, reviews: DataFrame, outputs: Outputs) -> DataFrame:
    """Apply ``rules`` to every transaction without an active review and return the change log."""
    ledger = outputs.ledger()
    recategorized = with_winning_rule(ledger.read(), rules).select(
        "id",
        "household_id",
        "date",
        "amount",
        col("category").alias("old_category"),
        resolve_category(col("winner")).alias("new_category"),
        "winner.rule_no",
    )
    is_changed = ~col("new_category").eqNullSafe(col("old_category"))
    # Use a left join: Spark would push an anti join below rule matching and shuffle the whole ledger.
    with_labels = recategorized.filter(is_changed).join(
        get_latest_review_labels(reviews), "id", "left"
    )
    unreviewed = with_labels.filter(isnull("label")).select(*recategorized.columns)
    changes = _write_change_log(unreviewed, ledger, outputs)
    _upsert_categories(ledger, changes)
    return changes


def _write_change_log(
    changes: DataFrame, ledger: StoredTable, outputs: Outputs
) -> DataFrame:
    """Log changes under the next ledger version, so a rerun overwrites only its own log."""
    return outputs.save(f"category_changes/version-{ledger.version + 1}", changes)


def _upsert_categories(ledger: StoredTable, changes: DataFrame) -> None:
    months = collect_distinct_months(changes)
    filter_households = approx_semi_join_filter(changes, "household_id")
    existing = filter_households(ledger.read(months))
    corrections = changes.select("id", col("new_category").alias("category"))
    totals_check = adds_up_to(ControlTotals.of(existing), months, filter_households)
    corrected = bloom_filter_join(existing.drop("category"), corrections, ["id"])
    upsert(ledger, corrected, ["id"], check=totals_check)
