"""Reconcile a job's written output against its expected control totals."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.errors import ReconciliationError
from tallyhouse.functions.money import count_and_total_aggs
from tallyhouse.model import TOLERANCE
from tallyhouse.sources.stored import Check


@dataclass(frozen=True)
class ControlTotals:
    """The row count and signed total amount of a set of transactions."""

    rows: int
    amount: Decimal

    @classmethod
    def of(cls, transactions: DataFrame) -> "ControlTotals":
        """Compute the control totals of ``transactions``."""
        return cls(*transactions.agg(*count_and_total_aggs()).first())


def reconcile(expected: ControlTotals, actual: ControlTotals) -> None:
    """Raise unless the row counts are equal and the amounts agree within ``TOLERANCE``."""
    if (
        expected.rows != actual.rows
        or abs(expected.amount - actual.amount) >= TOLERANCE
    ):
        raise ReconciliationError(f"expected {expected}, but read back {actual}")


def adds_up_to(
    expected: ControlTotals,
    months: Collection[str] | None = None,
    filter_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> Check:
    """Build a pre-commit check that the ledger, optionally filtered, matches ``expected``."""

    def check(ledger: DataFrame) -> None:
        subset = (
            ledger if months is None else ledger.filter(col("month").isin(list(months)))
        )
        reconcile(
            expected, ControlTotals.of(filter_fn(subset) if filter_fn else subset)
        )

    return check
