"""Spending reports by category and time period.

Refunds count as income, so they do not reduce any of these totals.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    getbit,
    lag,
    last_day,
    lit,
    map_from_entries,
    rank,
    size,
    struct,
    trunc,
    unix_date,
    when,
)

from tallyhouse.functions.money import (
    coalesce_total,
    count_and_total_aggs,
    percent,
    count_and_total_rollup_aggs,
    total,
)
from tallyhouse.functions.months import first_day
from tallyhouse.functions.predicates import is_spend
from tallyhouse.model import HOUSEHOLD_KEY, UNCATEGORIZED
from tallyhouse.operators.frames import estimate_partition_count
from tallyhouse.operators.grouping import (
    sort_within_groups,
    filter_latest_months,
    aggregate_by_month,
    repartition_by_group,
)

# Categories plotted as separate series in the stacked chart.
CHART_CATEGORIES = (
    "Supermarkets",
    "Eating Out",
    "Fuel & Fares",
    "Web Orders",
    "Clothing",
    "Health & Care",
    "Leisure",
    "Tools & Garden",
    "Sport",
    "Gadgets",
    "Pets",
    "Holidays",
    "Home",
    "Power & Phone",
    "Cover",
    "Cash",
    "Bank Fees",
    UNCATEGORIZED,
)


def category_totals(ledger: DataFrame, by: Sequence[str] = HOUSEHOLD_KEY) -> DataFrame:
    """Return signed spending per month and category, the base aggregate for most reports here."""
    totals = aggregate_by_month(
        ledger.filter(is_spend()), [*by, "category"], total().alias("category_total")
    )
    return totals.select(*by, "month", "category", "category_total")


def monthly_category_spend(
    ledger: DataFrame, by: Sequence[str] = HOUSEHOLD_KEY
) -> DataFrame:
    """Return spending per month and category as a negative total and a share of monthly spending."""
    shares = _with_month_shares(
        repartition_by_group(category_totals(ledger, by), by), by
    )
    return sort_within_groups(shares, by, desc("month"), "category_total", "category")


def pooled_spend_shares(ledger: DataFrame) -> DataFrame:
    """Return monthly category shares across all households, with a household count for each."""
    pooled_totals = (
        category_totals(ledger, HOUSEHOLD_KEY)
        .groupBy("month", "category")
        .agg(
            count("*").alias("household_count"),
            total("category_total").alias("category_total"),
        )
    )
    return _with_month_shares(pooled_totals, ())


def month_breakdown(
    ledger: DataFrame, month: str | None = None, by: Sequence[str] = HOUSEHOLD_KEY
) -> DataFrame:
    """Return positive category totals and shares for ``month`` (default: each household's latest)."""
    if month is not None:
        month_start = first_day(lit(month))
        ledger = ledger.filter(col("date").between(month_start, last_day(month_start)))
        if "month" in ledger.columns:
            ledger = ledger.filter(col("month") == month)
    shares = _with_month_shares(
        filter_latest_months(category_totals(ledger, by), 1, by), by
    )
    return shares.withColumn("category_total", F.abs("category_total")).drop(
        "month_total"
    )


def get_top_categories(ledger: DataFrame, n: int = 20) -> list[str]:
    """Return the top ``n`` categories by spending.

    Any whose pivot column name would be empty, reserved or a duplicate are then dropped.
    """
    totals = ledger.filter(is_spend()).groupBy("category").agg(total().alias("spend"))
    category_by_column = dict.fromkeys(["", "other", "month", *HOUSEHOLD_KEY])
    for category, _ in totals.orderBy("spend", "category").take(n):
        category_by_column.setdefault(_to_column_name(category), category)
    return list(filter(None, category_by_column.values()))


def category_pivot(
    ledger: DataFrame,
    categories: Sequence[str] = CHART_CATEGORIES,
    by: Sequence[str] = HOUSEHOLD_KEY,
) -> DataFrame:
    """Pivot spending, as positive amounts, to a row per month and a column per listed category.

    The last column, ``other``, sums all remaining categories, so no spending is lost. Passing
    ``categories`` explicitly keeps the schema independent of the data.
    """
    col_names = [*map(_to_column_name, categories), "other"]
    if len(set(col_names) - {""}) < len(col_names):
        raise ValueError(
            f"the categories do not give distinct column names: {col_names}"
        )
    is_pivot_category = col("category").isin(list(categories))
    pivot_entry = when(is_pivot_category, struct("category", "category_total"))
    monthly_totals = (
        category_totals(ledger, by)
        .repartition(*by, "month")
        .groupBy(*by, "month")
        .agg(
            map_from_entries(collect_list(pivot_entry)).alias("named"),
            total("category_total", ~is_pivot_category).alias("rest"),
        )
    )
    sums = [*(col("named")[category] for category in categories), col("rest")]
    pivot_cols = [
        coalesce_total(F.abs(spend)).alias(name) for spend, name in zip(sums, col_names)
    ]
    return monthly_totals.select(*by, "month", *pivot_cols)


def category_rank_by_month(
    ledger: DataFrame, by: Sequence[str] = HOUSEHOLD_KEY
) -> DataFrame:
    """Rank categories by spending in each month and add the previous calendar month's rank."""
    rank_window = Window.partitionBy(*by, "month").orderBy("category_total")
    ranked = repartition_by_group(category_totals(ledger, by), by).withColumn(
        "spend_rank", rank().over(rank_window)
    )
    lag_window = Window.partitionBy(*by, "category").orderBy("month")
    is_consecutive = add_months(
        first_day(lag("month").over(lag_window)), 1
    ) == first_day("month")
    return ranked.withColumn(
        "previous_rank", when(is_consecutive, lag("spend_rank").over(lag_window))
    )


def daily_spend(ledger: DataFrame, by: Sequence[str] = HOUSEHOLD_KEY) -> DataFrame:
    """Return a positive ``day_spend`` total for each day with spending."""
    spend = ledger.filter(is_spend())
    return spend.groupBy(*by, "date").agg(total(F.abs("amount")).alias("day_spend"))


def rolling_spend(ledger: DataFrame, by: Sequence[str] = HOUSEHOLD_KEY) -> DataFrame:
    """Return rolling spending over 7 and 30 calendar days, and over the preceding 30-day period."""
    day_window = Window.partitionBy(*by).orderBy("day")

    def rolling_sum(start_days_ago: int, end_days_ago: int) -> Column:
        range_window = day_window.rangeBetween(-start_days_ago, -end_days_ago)
        return coalesce_total(F.sum("day_spend").over(range_window))

    sums = {
        "spend_7d": rolling_sum(6, 0),
        "spend_30d": rolling_sum(29, 0),
        "previous_30d": rolling_sum(59, 30),
    }
    daily_totals = daily_spend(ledger, by).withColumn("day", unix_date("date"))
    return daily_totals.withColumns(sums).drop("day")


def overspend_alerts(
    daily_totals: DataFrame, by: Sequence[str] = HOUSEHOLD_KEY
) -> DataFrame:
    """Return the first day that month-to-date spending exceeds the previous calendar month's total.

    ``daily_totals`` is the output of :func:`daily_spend`. There is no alert if the previous month
    had no spending.
    """
    month_window = Window.partitionBy(*by).orderBy("month_no")
    month_to_date_window = Window.partitionBy(*by, "month_no").orderBy("date")
    running_totals = (
        repartition_by_group(daily_totals, by)
        .withColumn("month_no", F.year("date") * 12 + F.month("date"))
        .withColumn("so_far", F.sum("day_spend").over(month_to_date_window))
        .withColumn(
            "previous", F.sum("day_spend").over(month_window.rangeBetween(-1, -1))
        )
    )
    exceeded = running_totals.filter(
        (col("previous") > 0) & (col("so_far") > col("previous"))
    )
    return aggregate_by_month(
        exceeded,
        by,
        coalesce_total(F.min("previous")).alias("previous_spend"),
        F.min("date").alias("crossed_on"),
        coalesce_total(F.min("so_far")).alias("spend_to_date"),
    )


def year_over_year_spend(
    ledger: DataFrame, year: int, by: Sequence[str] = HOUSEHOLD_KEY
) -> DataFrame:
    """Compare category spending in ``year`` and the previous year, over months present in both."""
    previous_col = f"spend_{year - 1}"
    current_col = f"spend_{year}"
    in_date_range = col("date").between(f"{year - 1}-01-01", f"{year}-12-31")
    totals = (
        ledger.filter(is_spend() & in_date_range)
        .groupBy(*by, F.month("date").alias("month_no"), "category")
        .agg(
            F.sum(when(F.year("date") < year, F.abs("amount"))).alias(previous_col),
            F.sum(when(F.year("date") == year, F.abs("amount"))).alias(current_col),
        )
    )
    month_window = Window.partitionBy(*by, "month_no")
    in_both_years = (count(previous_col).over(month_window) > 0) & (
        count(current_col).over(month_window) > 0
    )
    comparable = (
        repartition_by_group(totals, by)
        .withColumn("in_both", in_both_years)
        .filter("in_both")
    )
    months_compared = size(collect_set("month_no").over(Window.partitionBy(*by)))
    return (
        comparable.withColumn("months_compared", months_compared)
        .groupBy(*by, "category", "months_compared")
        .agg(
            total(previous_col).alias(previous_col),
            total(current_col).alias(current_col),
        )
        .withColumn(
            "change_pct",
            percent(col(current_col) - col(previous_col), col(previous_col)),
        )
    )


def spend_cube(ledger: DataFrame) -> DataFrame:
    """Aggregate spending across households for every grouping set of month, category and bank.

    Dimensions outside a row's grouping set are null. The expansion into eight grouping sets is
    applied to household totals, not to transactions. Unlike ``cube``, ``explode`` keeps a household
    in one partition, so it can be counted once per group without another shuffle.
    """
    keys = ["household_id", "category", "source"]
    dimensions = ["month", "category", "source"]
    num_partitions = estimate_partition_count(ledger)
    spend = ledger.filter(is_spend()).repartition(
        num_partitions, *keys, trunc("date", "month")
    )
    household_totals = aggregate_by_month(
        spend, keys, *count_and_total_aggs()
    ).repartition(num_partitions, "household_id")
    masked_dimensions = {
        dimension: when(getbit("subset", lit(bit)) == 1, col(dimension))
        for bit, dimension in enumerate(dimensions)
    }
    count_agg, amount_agg = count_and_total_rollup_aggs()
    return (
        household_totals.withColumn(
            "subset", explode(lit(list(range(2 ** len(dimensions)))))
        )
        .withColumns(masked_dimensions)
        .groupBy("household_id", "subset", *dimensions)
        .agg(count_agg, amount_agg)
        .groupBy("subset", *dimensions)
        .agg(count_agg, count("household_id").alias("household_count"), amount_agg)
        .drop("subset")
    )


def _to_column_name(category: str) -> str:
    return "_".join(re.findall(r"\w+", category.lower()))


def _with_month_shares(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    month_total = coalesce_total(
        F.sum("category_total").over(Window.partitionBy(*by, "month"))
    )
    return totals.withColumn("month_total", month_total).withColumn(
        "pct_of_monthly_spend", percent(col("category_total"), col("month_total"))
    )
