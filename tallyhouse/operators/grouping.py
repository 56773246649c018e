"""Grouping, ranking and ordering of report rows.

``by`` lists the columns that identify a reporting group, normally the household. With ``by=()``
the whole input is treated as a single group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, trunc

from tallyhouse.functions.money import count_and_total_aggs
from tallyhouse.functions.months import first_day, month_label
from tallyhouse.model import HOUSEHOLD_KEY


def aggregate_by_month(
    rows: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Aggregate by ``keys`` and ``month``. Month labels are formatted per group, not per row."""
    grouped = rows.groupBy(*keys, trunc("date", "month").alias("month")).agg(*aggs)
    return grouped.withColumn("month", month_label("month"))


def aggregate_by_description(ledger: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute count and total by description and ``keys``, to avoid reprocessing repeated text."""
    return ledger.groupBy("description", *keys).agg(*count_and_total_aggs())


def collect_distinct_months(rows: DataFrame, column: str = "date") -> list[str]:
    """Collect the sorted distinct months of a date column, or of ``month``.

    The result has at most one entry per calendar month, so it is safe to collect.
    """
    month_start = first_day(column) if column == "month" else trunc(column, "month")
    months = (
        rows.select(month_start.alias("start")).distinct().select(month_label("start"))
    )
    return sorted(row[0] for row in months.collect())


def top_n(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered in the column named by ``rank``.

    Spark applies the limit in every task before the shuffle, so a large group shuffles only ``n``
    rows per task. This applies for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(col(rank) <= n)


def filter_latest_months(
    report: DataFrame, n: int, by: Sequence[str] = HOUSEHOLD_KEY
) -> DataFrame:
    """Filter a monthly ``report`` to the latest ``n`` months present in each group."""
    recency = dense_rank().over(Window.partitionBy(*by).orderBy(desc("month")))
    return (
        report.withColumn("_recency", recency)
        .filter(col("_recency") <= n)
        .drop("_recency")
    )


def repartition_by_group(report: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition aggregated rows by group so that several window functions share one shuffle."""
    return report.repartition(*by) if by else report


def sort_within_groups(
    report: DataFrame, by: Sequence[str], *order: Column | str
) -> DataFrame:
    """Sort aggregated rows by ``order`` within contiguous groups, avoiding a global sort."""
    if not by:
        return report.orderBy(*order)
    return repartition_by_group(report, by).sortWithinPartitions(*by, *order)
