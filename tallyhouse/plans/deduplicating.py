"""Remove duplicate transactions that earlier loads wrote to the ledger.

Duplicates share a household, date, amount and description; the lowest id is the original. The
ledger is updated last and the earlier steps are idempotent, so an interrupted job is safe to rerun.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, zeroifnull

from tallyhouse.audits.ledger import stored_duplicates
from tallyhouse.functions.money import coalesce_total, total
from tallyhouse.model import LEDGER_SCHEMA, LONG, TRANSACTION_KEY, schema
from tallyhouse.operators.joins import skew_safe_join, bloom_filter_join
from tallyhouse.plans.reconciling import ControlTotals, adds_up_to
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.updates import insert_missing, upsert

log = logging.getLogger(__name__)


def reviews_table(outputs: Outputs) -> StoredTable:
    """Return the table of manual reviews stored alongside the ledger."""
    return outputs.table("category_reviews", SCHEMAS["category_reviews"])


def save_new_reviews(reviews: DataFrame, outputs: Outputs) -> None:
    """Insert the ``reviews`` that are not already in :func:`reviews_table`."""
    insert_missing(reviews_table(outputs), reviews, ["review_id"], owner="review_id")


def removed_duplicates_table(outputs: Outputs) -> StoredTable:
    """Return the archive table of all removed duplicates, each with its ``original_id``."""
    return outputs.table("removed_duplicates", schema(LEDGER_SCHEMA, original_id=LONG))


def remove_duplicates(outputs: Outputs) -> ControlTotals:
    """Deduplicate the ledger, reassign reviews to the originals and return the removed totals.

    The removal is committed only if remaining and removed rows add up to the previous count and sum.
    """
    ledger = outputs.ledger()
    archive = removed_duplicates_table(outputs)
    existing = ledger.read()
    originals = stored_duplicates(existing).select(
        *TRANSACTION_KEY, col("first_id").alias("original_id")
    )
    duplicates = bloom_filter_join(existing, materialize(originals), TRANSACTION_KEY)
    duplicates = materialize(duplicates.filter("id != original_id"))
    insert_missing(archive, duplicates, ["id"])
    _reassign_reviews(reviews_table(outputs), archive.read())

    old_totals = ControlTotals.of(existing)
    removed_totals = ControlTotals.of(duplicates)
    if removed_totals.rows:
        expected_totals = ControlTotals(
            old_totals.rows - removed_totals.rows,
            old_totals.amount - removed_totals.amount,
        )
        tombstones = duplicates.select("id", "month").to(existing.schema)
        upsert(ledger, tombstones, ["id"], check=adds_up_to(expected_totals))
    log.info("removed %s; the rows are kept in %s", removed_totals, archive.path)
    return removed_totals


def removal_summary(outputs: Outputs) -> DataFrame:
    """Return each ledger row with its review count and the count and sum of its removed duplicates."""
    duplicate_stats = (
        removed_duplicates_table(outputs)
        .read_or_empty()
        .groupBy(col("original_id").alias("id"))
    )
    duplicate_stats = duplicate_stats.agg(
        count("*").alias("copies"), total().alias("copied")
    )
    review_counts = (
        reviews_table(outputs)
        .read_or_empty()
        .groupBy(col("transaction_id").alias("id"))
    )
    review_counts = review_counts.agg(count_distinct("review_id").alias("reviews"))
    stats_by_id = materialize(
        duplicate_stats.join(review_counts, "id", "full").dropna(subset="id")
    )
    return bloom_filter_join(
        outputs.ledger().read(), stats_by_id, ["id"], "left"
    ).select(
        *LEDGER_SCHEMA.names,
        zeroifnull("copies").alias("removed_count"),
        coalesce_total("copied").alias("removed_amount"),
        zeroifnull("reviews").alias("review_count"),
    )


def _reassign_reviews(reviews: StoredTable, duplicates: DataFrame) -> None:
    if reviews.version:
        id_mapping = duplicates.select(col("id").alias("transaction_id"), "original_id")
        orphaned_reviews = skew_safe_join(
            reviews.read(), id_mapping, ["transaction_id"]
        ).distinct()
        upsert(
            reviews,
            orphaned_reviews.withColumn("transaction_id", col("original_id")),
            ["review_id"],
        )
