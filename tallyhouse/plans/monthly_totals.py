"""An incrementally maintained table of ledger totals per household, month and category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, zeroifnull

from tallyhouse.functions.money import coalesce_total, count_and_total_aggs, total
from tallyhouse.model import LONG, TEXT, TOTAL, schema
from tallyhouse.operators.grouping import aggregate_by_month
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.updates import BatchId, accumulate

_KEY = ("household_id", "month", "category")
_WITHIN_MONTH_KEY = ("household_id", "category")
_TOTALS_SCHEMA = schema(
    household_id=LONG,
    month=TEXT,
    category=TEXT,
    transaction_count=LONG,
    total_amount=TOTAL,
)


class MonthlyTotals:
    """Monthly counts and sums, including transfers, updated without rescanning the ledger.

    Batch numbers must increase within each batch type, and replaying a batch is a no-op. A batch
    writes one row for each group that it changes.
    """

    def __init__(self, outputs: Outputs):
        self._table = outputs.table(
            "monthly_totals", _TOTALS_SCHEMA, monthly_by="month"
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the current totals, unaffected by later batches."""
        return self._table.read()

    def recount(self, ledger: DataFrame) -> None:
        """Recompute the totals from the full ``ledger`` and overwrite the table."""
        self._table.replace(
            aggregate_by_month(ledger, _WITHIN_MONTH_KEY, *count_and_total_aggs())
        )

    def add_transactions(self, transactions: DataFrame, batch_number: int) -> None:
        """Update the totals with categorised ``transactions`` newly added to the ledger."""
        deltas = aggregate_by_month(
            transactions, _WITHIN_MONTH_KEY, *count_and_total_aggs()
        )
        self._apply(deltas, BatchId("transactions", batch_number))

    def move_categories(self, corrections: DataFrame, batch_number: int) -> None:
        """Move each correction's count and amount from ``old_category`` to ``new_category``."""
        category_by_sign = create_map(lit(-1), "old_category", lit(1), "new_category")
        deltas = aggregate_by_month(
            corrections.select(
                "*", explode(category_by_sign).alias("sign", "category")
            ),
            _WITHIN_MONTH_KEY,
            F.sum("sign").alias("transaction_count"),
            total(col("sign") * col("amount")).alias("total_amount"),
        )
        self._apply(deltas, BatchId("corrections", batch_number))

    def _apply(self, deltas: DataFrame, batch_id: BatchId) -> None:
        accumulate(self._table.require(), deltas, _KEY, batch_id)


def with_deltas(totals: DataFrame, previous_totals: DataFrame) -> DataFrame:
    """Add count and amount deltas against ``previous_totals``, using 0 for missing groups."""
    baseline = previous_totals.withColumnsRenamed(
        {"transaction_count": "count", "total_amount": "amount"}
    )
    return skew_safe_join(totals, baseline, _KEY, "left").select(
        *totals.columns,
        (col("transaction_count") - zeroifnull("count")).alias("count_change"),
        coalesce_total(col("total_amount") - coalesce_total("amount")).alias(
            "amount_change"
        ),
    )
