"""The analysis report: each household's key metrics, as sections of a single table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lit, row_number

from tallyhouse.model import HOUSEHOLD_KEY
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.grouping import filter_latest_months
from tallyhouse.reports.cash_flow import monthly_savings, monthly_trends, overview
from tallyhouse.reports.merchants import top_merchants
from tallyhouse.reports.spending import monthly_category_spend
from tallyhouse.reports.summaries import category_stats

RECENT_SPEND_MONTHS = 3
RECENT_TREND_MONTHS = 6
MERCHANTS_PER_CATEGORY = 3

_COLUMNS = (
    "section",
    "position",
    "month",
    "category",
    "merchant",
    "transaction_count",
    "amount",
    "income",
    "savings",
    "avg_amount",
    "pct",
)

# Maps column names in the underlying reports to this report's schema, where they differ.
_COLUMN_ALIASES = {
    "category_total": "amount",
    "total_expenses": "amount",
    "expenses": "amount",
    "total_amount": "amount",
    "total_income": "income",
    "net_savings": "savings",
    "pct_of_monthly_spend": "pct",
    "expense_change_pct": "pct",
    "savings_rate_pct": "pct",
    "avg_savings_rate_pct": "pct",
}


def analysis_report(ledger: DataFrame, by: Sequence[str] = HOUSEHOLD_KEY) -> DataFrame:
    """Report recent spending, trends and savings, mean savings rate, top merchants and categories.

    ``position`` orders the rows within a ``section``, and columns that do not apply are null.
    Changes and the mean are computed over the full history before filtering to recent months.
    """
    month_desc = desc("month")
    sections = {
        "spend": (
            filter_latest_months(
                monthly_category_spend(ledger, by), RECENT_SPEND_MONTHS, by
            ),
            [month_desc, "amount", "category"],
        ),
        "trends": (
            filter_latest_months(monthly_trends(ledger, by), RECENT_TREND_MONTHS, by),
            [month_desc],
        ),
        "savings": (
            filter_latest_months(monthly_savings(ledger, by), RECENT_TREND_MONTHS, by),
            [month_desc],
        ),
        "mean_rate": (
            overview(ledger, by).dropna(subset="avg_savings_rate_pct"),
            ["pct"],
        ),
        "merchants": (
            top_merchants(ledger, MERCHANTS_PER_CATEGORY, by),
            ["category", "merchant_rank"],
        ),
        "categories": (category_stats(ledger, by), ["amount", "category"]),
    }
    ranked_sections = (
        df.withColumnsRenamed(_COLUMN_ALIASES)
        .withColumn("section", lit(section))
        .withColumn(
            "position", row_number().over(Window.partitionBy(*by).orderBy(*sort_keys))
        )
        for section, (df, sort_keys) in sections.items()
    )
    return union_all(ranked_sections).select(*by, *_COLUMNS)
