"""Match offsetting transactions and compute cash flow without them.

The reports count a refund as income, and an unlabelled transfer as both income and spending. This
module matches such rows one-to-one: full refunds first, then transfers among the remaining rows.
Each row is reversed in the month it occurred.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from tallyhouse.errors import ReconciliationError
from tallyhouse.functions.money import percent, total
from tallyhouse.functions.months import month_label
from tallyhouse.functions.predicates import is_cash_flow, is_expense, is_income
from tallyhouse.linking.payments import REFUND_DAYS, is_refundable, transfer_pairs
from tallyhouse.model import HOUSEHOLD_KEY, MONEY
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.grouping import aggregate_by_month
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.numbering import number_rows_within_groups
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.scratch import materialize

_REFUND_MATCH_KEYS = ["household_id", "size", "description"]


def cancel_offsetting_payments(ledger: DataFrame, outputs: Outputs) -> DataFrame:
    """Write ``cancelled_pairs`` and ``corrected_cash_flow``, and return the pairs.

    ``out_id`` is a pair's negative row and ``in_id`` its positive one. ``expenses_removed`` and
    ``income_removed`` are their contributions to the reported figures. The ledger is not modified,
    and nothing is saved if a row appears in more than one pair.
    """
    matched = materialize(_match_offsetting_rows(ledger))
    pairs_table = outputs.table("cancelled_pairs")
    pairs_table.replace(_aggregate_pairs(matched), check=_check_disjoint)
    outputs.table("corrected_cash_flow").replace(
        _compute_corrected_cash_flow(matched, ledger)
    )
    return pairs_table.read()


def corrected_cash_flow(ledger: DataFrame) -> DataFrame:
    """Return monthly cash flow both as reported and excluding matched refunds and transfers."""
    return _compute_corrected_cash_flow(_match_offsetting_rows(ledger), ledger)


def refund_pairs(ledger: DataFrame, max_days: int = REFUND_DAYS) -> DataFrame:
    """Match each full refund (``in_id``) to the purchase it cancels (``out_id``).

    Matching is LIFO: in date and id order, each refund takes the latest unmatched purchase with the
    same description and amount, breaking ties by highest id. As in bracket matching, no loop is
    needed: with purchases as +1 and refunds as -1, a refund matches the previous row at the same
    stack depth. If that purchase is more than ``max_days`` old, so are all those below it.

    Both windows see at most two rows per partition per day, however often an item is bought.
    """
    candidates = _find_offsetting_candidates(
        ledger.filter(is_refundable()), _REFUND_MATCH_KEYS
    )
    candidates = candidates.select(
        *_REFUND_MATCH_KEYS, "date", (col("amount") > 0).alias("returns"), "id"
    )
    daily_keys = [*_REFUND_MATCH_KEYS, "date", "returns"]
    delta = when(col("returns"), -1).otherwise(1)
    candidates = number_rows_within_groups(candidates, daily_keys, ["id"], "place")

    running_total = F.sum("change").over(
        Window.partitionBy(*_REFUND_MATCH_KEYS).orderBy("date", "returns")
    )
    daily_totals = candidates.groupBy(*daily_keys).agg(F.sum(delta).alias("change"))
    daily_totals = daily_totals.select(
        *daily_keys, (running_total - col("change")).alias("open")
    )
    depth = col("open") + delta * col("place") + col("returns").cast("int")
    depth_window = Window.partitionBy(*_REFUND_MATCH_KEYS, "depth").orderBy(
        "date", "returns"
    )
    return (
        skew_safe_join(candidates, daily_totals, daily_keys)
        .withColumn("depth", depth)
        .withColumn("last", lag(struct("id", "date", "returns")).over(depth_window))
        .filter(col("returns") & ~col("last.returns"))
        .filter(datediff("date", "last.date") <= max_days)
        .select(col("last.id").alias("out_id"), col("id").alias("in_id"))
    )


def _find_offsetting_candidates(ledger: DataFrame, keys: list[str]) -> DataFrame:
    """Keep rows whose ``keys`` have both inflows and outflows, adding ``size`` (absolute amount)."""
    with_size = ledger.withColumn("size", F.abs("amount"))
    has_both_signs = (F.min("amount") < 0) & (F.max("amount") > 0)
    groups = (
        with_size.groupBy(*keys)
        .agg(has_both_signs.alias("both_ways"))
        .filter("both_ways")
    )
    return skew_safe_join(with_size, groups.select(*keys), keys, "semi")


def _match_offsetting_rows(ledger: DataFrame) -> DataFrame:
    """Return the matched ledger rows, each with its pair's ``kind`` and ``out_id``."""

    def explode_pairs(pairs: DataFrame, kind: str) -> DataFrame:
        ids = explode(array("out_id", "in_id"))
        return pairs.select(ids.alias("id"), "out_id", lit(kind).alias("kind"))

    join_keys = ["household_id", "size"]
    with_size = ledger.withColumn("size", F.abs("amount"))
    inflow_keys = with_size.filter(col("amount") > 0).select(*join_keys).distinct()
    candidates = materialize(skew_safe_join(with_size, inflow_keys, join_keys, "semi"))
    refunds = materialize(explode_pairs(refund_pairs(candidates), "refund"))
    transfers = explode_pairs(
        transfer_pairs(candidates.join(refunds, "id", "anti")), "transfer"
    )
    return candidates.join(refunds.union(transfers), "id")


def _aggregate_pairs(matched: DataFrame) -> DataFrame:
    is_outflow = col("amount") < 0
    is_inflow = col("amount") > 0

    def reported_total(condition: Column) -> Column:
        return total("size", condition & is_cash_flow()).cast(MONEY)

    return matched.groupBy("out_id").agg(
        F.max(when(is_inflow, col("id"))).alias("in_id"),
        F.max("household_id").alias("household_id"),
        F.max("kind").alias("kind"),
        F.max("amount").alias("amount"),
        month_label(F.max(when(is_outflow, col("date")))).alias("out_month"),
        month_label(F.max(when(is_inflow, col("date")))).alias("in_month"),
        reported_total(is_outflow & is_expense()).alias("expenses_removed"),
        reported_total(is_inflow & is_income()).alias("income_removed"),
    )


def _check_disjoint(pairs: DataFrame) -> None:
    id_counts = (
        pairs.select(explode(array("out_id", "in_id")).alias("id"))
        .groupBy("id")
        .count()
    )
    if duplicate := id_counts.filter("count > 1").first():
        raise ReconciliationError(
            f"transaction {duplicate.id} is in more than one pair"
        )


def _compute_corrected_cash_flow(matched: DataFrame, ledger: DataFrame) -> DataFrame:
    def savings_rate(income: str, expenses: str) -> Column:
        return when(col(income) > 0, percent(col(income) - col(expenses), col(income)))

    is_cash_income = is_income() & is_cash_flow()
    is_cash_expense = is_expense() & is_cash_flow()
    is_original = isnull("reversed")
    sign = when(is_original, 1).otherwise(-1)
    monthly_totals = aggregate_by_month(
        union_all([ledger, matched.withColumn("reversed", lit(True))]),
        HOUSEHOLD_KEY,
        total("amount", is_cash_income & is_original).alias("reported_income"),
        total(F.abs("amount"), is_cash_expense & is_original).alias(
            "reported_expenses"
        ),
        total(sign * col("amount"), is_cash_income).alias("income"),
        total(sign * F.abs("amount"), is_cash_expense).alias("expenses"),
    )
    return monthly_totals.withColumns(
        {
            "savings_rate_pct": savings_rate("income", "expenses"),
            "reported_savings_rate_pct": savings_rate(
                "reported_income", "reported_expenses"
            ),
        }
    )
