"""Predicates for filtering ledger rows in reports.

Reports intentionally use different filters. An expense categorised as ``Income`` (a wage reversal)
reduces savings but is not spending, and ``Uncategorized`` is spending but identifies no merchant.
Labels are matched exactly, and a null category satisfies none of the category predicates.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from tallyhouse.model import INCOME, TRANSFER, UNCATEGORIZED


def transaction_direction(amount: Column) -> Column:
    """Return ``income`` for positive amounts and ``expense`` otherwise, including for zero."""
    return when(amount > 0, "income").otherwise("expense")


def is_income() -> Column:
    """Match income transactions, including refunds."""
    return col("transaction_type") == "income"


def is_expense() -> Column:
    """Match expense transactions."""
    return col("transaction_type") == "expense"


def is_transfer() -> Column:
    """Match transfers between a household's own accounts. Never null, so safe to negate."""
    return col("category").eqNullSafe(TRANSFER)


def is_cash_flow() -> Column:
    """Match transactions with a non-null category other than transfer."""
    return col("category") != TRANSFER


def is_spend() -> Column:
    """Match expenses outside the transfer and income categories."""
    return is_expense() & ~col("category").isin(TRANSFER, INCOME)


def is_merchant_spend() -> Column:
    """Match spending with a known category."""
    return is_expense() & ~col("category").isin(TRANSFER, INCOME, UNCATEGORIZED)


def is_uncategorized() -> Column:
    """Match transactions that no rule has categorised."""
    return col("category") == UNCATEGORIZED
