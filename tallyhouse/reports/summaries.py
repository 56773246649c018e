"""All-time summaries of a ledger by category and by bank."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    row_number,
    when,
)

from tallyhouse.functions.money import count_and_total_aggs, percent, total
from tallyhouse.functions.predicates import (
    is_cash_flow,
    is_expense,
    is_income,
    is_transfer,
    is_uncategorized,
)
from tallyhouse.model import HOUSEHOLD_KEY
from tallyhouse.operators.grouping import sort_within_groups


def category_stats(ledger: DataFrame, by: Sequence[str] = HOUSEHOLD_KEY) -> DataFrame:
    """Return the count, total, mean, min and max per category, excluding transfers.

    Refunds offset purchases. Min and max are chosen by absolute value and keep their sign; ties
    resolve to the negative amount.
    """
    amount = col("amount")
    signed_min = F.min(amount)
    signed_max = F.max(amount)
    smallest_debit = F.max(when(amount <= 0, amount))
    smallest_credit = F.min(when(amount > 0, amount))
    closest_to_zero = when(
        smallest_credit < -smallest_debit, smallest_credit
    ).otherwise(coalesce(smallest_debit, smallest_credit))
    stats = (
        ledger.filter(is_cash_flow())
        .groupBy(*by, "category")
        .agg(
            *count_and_total_aggs(),
            (F.sum(amount).cast("double") / count("*")).alias("avg_amount"),
            closest_to_zero.alias("min_amount"),
            when(signed_max > -signed_min, signed_max)
            .otherwise(signed_min)
            .alias("max_amount"),
        )
    )
    return sort_within_groups(stats, by, "total_amount", "category")


def category_breakdown(
    ledger: DataFrame, by: Sequence[str] = HOUSEHOLD_KEY
) -> DataFrame:
    """Return the count and net amount per category, including transfers, with a rank for each."""

    def rank_by(sort_key: Column) -> Column:
        return row_number().over(Window.partitionBy(*by).orderBy(sort_key, "category"))

    ranks = {
        "count_rank": rank_by(desc("transaction_count")),
        "amount_rank": rank_by(asc("total_amount")),
    }
    return (
        ledger.groupBy(*by, "category").agg(*count_and_total_aggs()).withColumns(ranks)
    )


def net_totals(ledger: DataFrame, by: Sequence[str] = HOUSEHOLD_KEY) -> DataFrame:
    """Return income, expense (negative) and net totals excluding transfers, plus net transfers."""
    is_non_transfer = ~is_transfer()
    return ledger.groupBy(*by).agg(
        total(where=is_non_transfer & is_income()).alias("real_income"),
        total(where=is_non_transfer & is_expense()).alias("real_expense"),
        total(where=is_non_transfer).alias("real_net"),
        total(where=is_transfer()).alias("transfer_net"),
    )


def source_summary(ledger: DataFrame) -> DataFrame:
    """Roll up count and net amount by level: ``source`` within household, ``household``, ``all``."""
    level = when(grouping("household_id") == 1, "all").when(
        grouping("source") == 1, "household"
    )
    return (
        ledger.groupBy("household_id", "source")
        .agg(*count_and_total_aggs())
        .rollup("household_id", "source")
        .agg(
            level.otherwise("source").alias("level"),
            F.sum("transaction_count").alias("transaction_count"),
            total("total_amount").alias("net_total"),
        )
        .select("level", "household_id", "source", "transaction_count", "net_total")
    )


def category_coverage(
    ledger: DataFrame, by: Sequence[str] = HOUSEHOLD_KEY
) -> DataFrame:
    """Return categorisation coverage per bank, plus an all-banks subtotal with a null ``source``."""
    counts = (
        ledger.groupBy(*by, "source")
        .agg(count("*").alias("rows"), count_if(is_uncategorized()).alias("open"))
        .groupingSets([[*by, "source"], [*by]], *by, "source")
        .agg(F.sum("rows").alias("rows"), F.sum("open").alias("open"))
    )
    total_count = col("rows")
    uncategorized_count = col("open")
    return counts.select(
        *by,
        "source",
        total_count.alias("total_count"),
        (total_count - uncategorized_count).alias("categorized_count"),
        uncategorized_count.alias("uncategorized_count"),
        percent(total_count - uncategorized_count, total_count).alias(
            "categorized_pct"
        ),
        percent(uncategorized_count, total_count).alias("uncategorized_pct"),
    )


def profile(transactions: DataFrame, by: Sequence[str] = HOUSEHOLD_KEY) -> DataFrame:
    """Return the date range, counts and signed totals of ``transactions``, including transfers."""
    return transactions.groupBy(*by).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("row_count"),
        count_if(is_income()).alias("income_count"),
        count_if(is_expense()).alias("expense_count"),
        total(where=is_income()).alias("total_income"),
        total(where=is_expense()).alias("total_expense"),
        total().alias("net_total"),
    )
