"""Ledger exploration: row previews, filter options and ad hoc SQL."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, when

from tallyhouse.functions.months import month_label
from tallyhouse.functions.predicates import is_merchant_spend, is_spend
from tallyhouse.model import HOUSEHOLD_KEY
from tallyhouse.operators.grouping import top_n

VIEW_NAME = "transactions"

# One month's expenses by merchant, for investigating an unexpected monthly total. The month filter
# prunes partitions of a partitioned ledger; the date range skips row groups of an unpartitioned one.
MONTH_AUDIT_SQL = """
    SELECT household_id, category, description,
           count(*) AS transaction_count,
           sum(amount) AS total_amount,
           min(date) AS first_date,
           max(date) AS last_date
    FROM transactions
    WHERE month = :month
      AND date BETWEEN to_date(:month || '-01') AND last_day(to_date(:month || '-01'))
      AND transaction_type = 'expense'
      AND category <> 'Transfer'
    GROUP BY household_id, category, description
"""


def run_sql(
    ledger: DataFrame, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run read-only Spark SQL with ``:name`` parameters, exposing ``ledger`` as ``transactions``.

    Queries, ``DESCRIBE``, ``SHOW`` and ``EXPLAIN`` are allowed. Anything else is parsed as a query,
    so statements such as ``INSERT``, ``DROP`` and ``SET`` raise a parse error.
    """
    spark = ledger.sparkSession
    parser = spark._jsparkSession.sessionState().sqlParser()
    if (
        not parser.parsePlan(statement)
        .nodeName()
        .startswith(("Describe", "Show", "Explain"))
    ):
        # parseQuery rejects a trailing semicolon. Any other semicolon is in a literal or a comment.
        parser.parseQuery(statement.replace(";", " "))
    ledger.createOrReplaceTempView(VIEW_NAME)
    return spark.sql(statement, args=dict(parameters or {}))


def preview(
    ledger: DataFrame, n: int = 10, by: Sequence[str] = HOUSEHOLD_KEY
) -> DataFrame:
    """Return the first ``n`` transactions by ``id`` in each group."""
    return top_n(ledger, by, ["id"], n, "place").drop("place")


def filter_options(ledger: DataFrame, by: Sequence[str] = HOUSEHOLD_KEY) -> DataFrame:
    """Return the distinct months (newest first), categories and banks for dashboard filters."""
    filter_cols = {
        "month": when(is_spend(), month_label("date")),
        "category": when(is_merchant_spend(), col("category")),
        "source": col("source"),
    }
    options = (
        ledger.withColumns(filter_cols)
        .unpivot(list(by), list(filter_cols), "kind", "value")
        .filter(col("value").isNotNull())
        .distinct()
    )
    month_desc = when(col("kind") == "month", col("value")).desc()
    option_window = Window.partitionBy(*by, "kind").orderBy(month_desc, "value")
    return options.withColumn("position", row_number().over(option_window))
