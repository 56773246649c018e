"""Month-by-category tables using each household's own categories, with no "other" bucket.

Categories vary between households, so the data is kept in long format (one row per cell) and is
only pivoted to wide format for a selected household.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    map_from_entries,
    row_number,
    struct,
    try_element_at,
)

from tallyhouse.functions.money import coalesce_total
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.reports.spending import category_totals


def chart_cells(ledger: DataFrame) -> DataFrame:
    """Return the absolute ``amount`` for every pair of a household's spending months and categories.

    Category names are preserved exactly. ``position`` numbers them per household in code point order.
    """
    totals = category_totals(ledger)
    months = totals.groupBy("household_id").agg(collect_set("month").alias("months"))
    totals_by_month = map_from_entries(collect_list(struct("month", "category_total")))
    position = row_number().over(Window.partitionBy("household_id").orderBy("category"))
    categories = totals.groupBy("household_id", "category").agg(
        totals_by_month.alias("by_month")
    )
    amount = coalesce_total(F.abs(try_element_at("by_month", col("month"))))
    return (
        skew_safe_join(
            categories.withColumn("position", position), months, ["household_id"]
        )
        .withColumn("month", explode("months"))
        .select("household_id", "month", "category", "position", amount.alias("amount"))
    )


def household_chart(cells: DataFrame, household_id: int) -> DataFrame:
    """Pivot one household's cells to a row per ``month`` (oldest first) and a column per category.

    Columns use the exact category names. Spark resolves names case-insensitively, so access columns
    that differ only in case by position.
    """
    household_cells = cells.filter(col("household_id") == household_id)
    categories = sorted(
        household_cells.select("position", "category").distinct().collect()
    )
    amounts_by_position = map_from_entries(collect_list(struct("position", "amount")))
    monthly = (
        household_cells.groupBy("month")
        .agg(amounts_by_position.alias("line"))
        .orderBy("month")
    )
    return monthly.select(
        "month", *(col("line")[pos].alias(name) for pos, name in categories)
    )
