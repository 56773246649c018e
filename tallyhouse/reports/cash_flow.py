"""Cash flow reports: income, expenses and savings.

Expenses are reported as positive amounts. Transfers and rows with a null category are excluded
from the sums, but a month with only such rows still appears, with zeros.
"""

from collections.abc import Collection, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.money import coalesce_total, percent, total
from tallyhouse.functions.predicates import (
    is_cash_flow,
    is_expense,
    is_income,
    is_spend,
)
from tallyhouse.functions.statistics import lower_median
from tallyhouse.model import HOUSEHOLD_KEY, INCOME
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.grouping import (
    sort_within_groups,
    aggregate_by_month,
    repartition_by_group,
)


def monthly_cash_flow(
    ledger: DataFrame, by: Sequence[str] = HOUSEHOLD_KEY
) -> DataFrame:
    """Compute the transaction count, income, expenses, savings and savings rate per month.

    The rate is null in months without income. Also supports streaming DataFrames.
    """
    monthly_totals = aggregate_by_month(
        ledger,
        by,
        count("*").alias("transaction_count"),
        total("amount", is_income() & is_cash_flow()).alias("income"),
        total(F.abs("amount"), is_expense() & is_cash_flow()).alias("expenses"),
    )
    income = col("income")
    return monthly_totals.withColumn(
        "savings", coalesce_total(income - col("expenses"))
    ).withColumn("savings_rate_pct", when(income > 0, percent(col("savings"), income)))


def monthly_trends(ledger: DataFrame, by: Sequence[str] = HOUSEHOLD_KEY) -> DataFrame:
    """Compute monthly totals and the change in expenses since the previous month with data."""
    lagged_expenses = lag("expenses").over(Window.partitionBy(*by).orderBy("month"))
    previous = col("prev_month_expenses")
    change_pct = when(previous > 0, percent(col("expenses") - previous, previous))
    trends = (
        monthly_cash_flow(ledger, by)
        .withColumn("prev_month_expenses", lagged_expenses)
        .select(
            *by,
            "month",
            col("expenses").alias("total_expenses"),
            col("income").alias("total_income"),
            previous,
            change_pct.alias("expense_change_pct"),
            col("savings").alias("net_savings"),
        )
    )
    return sort_within_groups(trends, by, desc("month"))


def monthly_savings(ledger: DataFrame, by: Sequence[str] = HOUSEHOLD_KEY) -> DataFrame:
    """Return the savings and savings rate of each month with income. Both can be negative."""
    income_months = (
        monthly_cash_flow(ledger, by)
        .filter(col("income") > 0)
        .drop("transaction_count")
    )
    return sort_within_groups(income_months, by, desc("month"))


def savings_series(
    ledger: DataFrame,
    excluded_months: Collection[str] = (),
    by: Sequence[str] = HOUSEHOLD_KEY,
) -> DataFrame:
    """Return the monthly savings rate, excluding incomplete months that would distort a chart."""
    is_included = (col("income") > 0) & ~col("month").isin(list(excluded_months))
    series = monthly_cash_flow(ledger, by).filter(is_included)
    return series.select(*by, "month", "savings", "savings_rate_pct")


def overview(ledger: DataFrame, by: Sequence[str] = HOUSEHOLD_KEY) -> DataFrame:
    """Compute average monthly expenses, income, net savings and savings rate.

    The rate is the unweighted mean of the reported rates of all months with income; it is not
    total savings divided by total income.
    """

    def monthly_mean(column: str) -> Column:
        return try_divide(F.sum(column).cast("double"), count("*"))

    rate_sum = F.sum(col("savings_rate_pct").cast("decimal(28,1)")).cast("double")
    return (
        monthly_cash_flow(ledger, by)
        .groupBy(*by)
        .agg(
            count("*").alias("month_count"),
            monthly_mean("expenses").alias("avg_expenses"),
            monthly_mean("income").alias("avg_income"),
            monthly_mean("savings").alias("avg_net_savings"),
            try_divide(rate_sum, count("savings_rate_pct")).alias(
                "avg_savings_rate_pct"
            ),
        )
    )


def running_balance(
    ledger: DataFrame, accounts: DataFrame, by: Sequence[str] = HOUSEHOLD_KEY
) -> DataFrame:
    """Compute the closing balance per bank for each day with transactions.

    Opening balances are unioned in as rows with a null date, which sort first, to avoid a join.
    """
    opening_balances = accounts.select(
        *by, "source", col("opening_balance").alias("amount")
    )
    daily_totals = (
        union_all([ledger.select(*by, "source", "date", "amount"), opening_balances])
        .groupBy(*by, "source", "date")
        .agg(total().alias("net_amount"))
    )
    running_window = Window.partitionBy(*by, "source").orderBy(asc_nulls_first("date"))
    balances = daily_totals.withColumn(
        "closing_balance", coalesce_total(F.sum("net_amount").over(running_window))
    )
    return balances.filter(col("date").isNotNull())


def pay_cycle_spend(
    ledger: DataFrame,
    min_pay: Decimal = Decimal(500),
    by: Sequence[str] = HOUSEHOLD_KEY,
) -> DataFrame:
    """Sum spending per pay cycle. A cycle starts on a day with ``Income`` of at least ``min_pay``."""
    is_pay = is_income() & (col("category") == INCOME)
    daily_totals = (
        ledger.filter(is_pay | is_spend())
        .groupBy(*by, "date")
        .agg(
            total("amount", is_pay).alias("pay"),
            count_if(is_spend()).alias("spend_count"),
            total(F.abs("amount"), is_spend()).alias("spend"),
        )
    )
    pay_date = when(col("pay") >= min_pay, col("date"))
    cycles = (
        daily_totals.withColumn(
            "payday", F.max(pay_date).over(Window.partitionBy(*by).orderBy("date"))
        )
        .filter(col("payday").isNotNull())
        .groupBy(*by, "payday")
        .agg(
            total("pay", col("date") == col("payday")).alias("pay"),
            F.sum("spend_count").alias("spend_count"),
            total("spend").alias("spend"),
        )
    )
    return cycles.select(
        *by,
        "payday",
        lead("payday")
        .over(Window.partitionBy(*by).orderBy("payday"))
        .alias("next_payday"),
        "pay",
        "spend_count",
        "spend",
        coalesce_total(col("pay") - col("spend")).alias("left_over"),
    )


def unusual_months(
    ledger: DataFrame,
    factor: Decimal = Decimal("1.5"),
    min_months: int = 6,
    by: Sequence[str] = HOUSEHOLD_KEY,
) -> DataFrame:
    """Find outlier months with expenses above ``factor`` times the median.

    Each row includes the month's top category and largest expense.
    """
    is_outflow = is_expense() & is_cash_flow()
    expense_sort_key = struct((-F.abs("amount")).alias("order"), "id", "amount")
    category_totals = aggregate_by_month(
        ledger,
        [*by, "category"],
        total(F.abs("amount"), is_outflow).alias("spend"),
        F.min(when(is_outflow, expense_sort_key)).alias("largest"),
    )
    category_sort_key = struct((-col("spend")).alias("order"), "category", "spend")
    monthly_totals = (
        repartition_by_group(category_totals, by)
        .groupBy(*by, "month")
        .agg(
            total("spend").alias("total_expenses"),
            F.min(category_sort_key).alias("top"),
            F.min("largest").alias("largest"),
        )
        .withColumn(
            "history", collect_list("total_expenses").over(Window.partitionBy(*by))
        )
        .withColumn("median_expenses", lower_median("history"))
    )
    median = col("median_expenses")
    is_outlier = (median > 0) & (col("total_expenses") > median * lit(factor))
    return monthly_totals.filter((size("history") >= min_months) & is_outlier).select(
        *by,
        "month",
        "total_expenses",
        "median_expenses",
        col("top.category").alias("top_category"),
        col("top.spend").alias("top_category_total"),
        col("largest.id").alias("largest_id"),
        col("largest.amount").alias("largest_amount"),
    )
