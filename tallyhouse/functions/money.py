"""Exact arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from tallyhouse.model import TOTAL


def coalesce_total(amount: Column | str) -> Column:
    """Cast ``amount`` to the ``TOTAL`` type, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL)


def total(amount: Column | str = "amount", where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 if there are none."""
    value = col(amount) if isinstance(amount, str) else amount
    return coalesce_total(F.sum(value if where is None else when(where, value)))


def count_and_total_aggs() -> tuple[Column, Column]:
    """Return the ``transaction_count`` and ``total_amount`` aggregates for transaction rows."""
    return count("*").alias("transaction_count"), total().alias("total_amount")


def count_and_total_rollup_aggs() -> tuple[Column, Column]:
    """Return aggregates that roll up the output of :func:`count_and_total_aggs`."""
    return (
        F.sum("transaction_count").alias("transaction_count"),
        total("total_amount").alias("total_amount"),
    )


def percent(part: Column, whole: Column) -> Column:
    """Return ``100 * part / whole`` rounded to one decimal place, or null if ``whole`` is 0.

    Ties round away from zero. Floating point is only used to truncate to tenths. An exact
    comparison decides whether to round up, because a float or decimal quotient can fall on the
    wrong side of the rounding boundary.
    """
    part, whole = part.cast(TOTAL), whole.cast(TOTAL)
    estimate = try_divide(part.cast("double") * 1000, whole.cast("double"))
    truncated = (F.abs(estimate) - F.abs(estimate) % 1).cast("decimal(32, 0)")
    round_up = F.abs(part) * 2000 >= F.abs(whole) * (truncated * 2 + 1)
    tenths = truncated + round_up.cast("int")
    return when(estimate < 0, -tenths).otherwise(tenths).cast("double") / 10
