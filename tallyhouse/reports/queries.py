"""Report entry points that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import DEFAULT_WINDOW, INCOMPLETE_MONTHS
from tallyhouse.operators.cleaning import clean_transactions, read_parsed_lines
from tallyhouse.reports import (
    cash_flow,
    estimates,
    explorer,
    merchants,
    spending,
    summaries,
)
from tallyhouse.rules.categorizing import categorize
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.tables import read_ledger_by_month, read_table, read_tables


def statements_to_spend_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category shares of monthly spending from raw statement lines in one query plan."""
    transactions = clean_transactions(read_parsed_lines(spark, data_dir))
    rules = read_table(spark, data_dir, "category_rules")
    return spending.pooled_spend_shares(categorize(transactions, rules))


def monthly_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending per household, month and category, with its share of the monthly total."""
    return spending.monthly_category_spend(read_table(spark, data_dir, "ledger"))


def month_breakdown(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Return spending by category for ``month`` (default: each household's latest)."""
    return spending.month_breakdown(read_ledger_by_month(spark, data_dir), month)


def category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly spending by category for each household's stacked chart."""
    return spending.category_pivot(read_table(spark, data_dir, "ledger"))


def category_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each household's categories by spending in each month."""
    return spending.category_rank_by_month(read_table(spark, data_dir, "ledger"))


def rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's rolling 7-day and 30-day spending."""
    return spending.rolling_spend(read_table(spark, data_dir, "ledger"))


def year_over_year_spend(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_WINDOW.end.year
) -> DataFrame:
    """Compare spending in ``year`` (default: the date window's last) with the previous year."""
    return spending.year_over_year_spend(read_table(spark, data_dir, "ledger"), year)


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending by every combination of month, category and bank."""
    return spending.spend_cube(read_table(spark, data_dir, "ledger"))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's monthly totals and change in expenses."""
    return cash_flow.monthly_trends(read_table(spark, data_dir, "ledger"))


def pooled_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals and change in expenses across all households."""
    return cash_flow.monthly_trends(read_table(spark, data_dir, "ledger"), by=())


def monthly_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's savings and savings rate for months with income."""
    return cash_flow.monthly_savings(read_table(spark, data_dir, "ledger"))


def savings_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's savings rate for complete months."""
    return cash_flow.savings_series(
        read_table(spark, data_dir, "ledger"), INCOMPLETE_MONTHS
    )


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's monthly averages."""
    return cash_flow.overview(read_table(spark, data_dir, "ledger"))


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily closing balance per household and bank."""
    return cash_flow.running_balance(
        *read_tables(spark, data_dir, "ledger", "accounts")
    )


def pay_cycle_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's spending between paydays."""
    return cash_flow.pay_cycle_spend(read_table(spark, data_dir, "ledger"))


def unusual_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's months with unusually high spending and what drove it."""
    return cash_flow.unusual_months(read_table(spark, data_dir, "ledger"))


def top_merchants(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the top ``n`` merchants by spending per household and category."""
    return merchants.top_merchants(read_table(spark, data_dir, "ledger"), n)


def category_merchants(
    spark: SparkSession, data_dir: str, category: str | None = None, n: int = 5
) -> DataFrame:
    """Return the top ``n`` merchants in ``category`` (default: each household's first by name)."""
    return merchants.category_merchants(
        read_table(spark, data_dir, "ledger"), category, n
    )


def top_uncategorized(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return each household's ``n`` most frequent uncategorised descriptions."""
    return merchants.top_uncategorized(read_table(spark, data_dir, "ledger"), n)


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, total, mean, and min and max by magnitude per household and category."""
    return summaries.category_stats(read_table(spark, data_dir, "ledger"))


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each household's categories by transaction count and by amount."""
    return summaries.category_breakdown(read_table(spark, data_dir, "ledger"))


def net_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's income, expense and net totals, excluding transfers."""
    return summaries.net_totals(read_table(spark, data_dir, "ledger"))


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and net amount per bank, per household and overall."""
    return summaries.source_summary(read_table(spark, data_dir, "ledger"))


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorised share of each household's transactions, per bank and overall."""
    return summaries.category_coverage(read_table(spark, data_dir, "ledger"))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter values for each household's dashboard."""
    return explorer.filter_options(read_table(spark, data_dir, "ledger"))


def ledger_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's first ten transactions."""
    return explorer.preview(read_table(spark, data_dir, "ledger"))


def adhoc_sql(spark: SparkSession, data_dir: str, month: str = "2025-01") -> DataFrame:
    """Return one month's expenses by merchant using a parameterised SQL query."""
    ledger = read_ledger_by_month(spark, data_dir)
    return explorer.run_sql(ledger, explorer.MONTH_AUDIT_SQL, {"month": month})


def approx_merchant_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save monthly sketches and estimate distinct merchants and households per category and period."""
    sketches = estimates.monthly_reach_sketches(read_table(spark, data_dir, "ledger"))
    return estimates.merchant_reach(
        Outputs.at(spark, output).save("reach_sketches", sketches)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase amount quantiles per month and category."""
    return estimates.amount_quantiles(read_table(spark, data_dir, "ledger"))


def approx_frequent_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchants that account for a significant share of all purchases."""
    return estimates.frequent_merchants(read_table(spark, data_dir, "ledger"))
