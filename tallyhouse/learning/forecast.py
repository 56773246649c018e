"""One-month-ahead expense forecasts per household."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    months_between,
    percentile_approx,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.months import first_day, shift_month
from tallyhouse.reports.cash_flow import monthly_cash_flow

MIN_HISTORY_MONTHS = 6
# Half-life of the exponential decay used to weight past months.
HALF_LIFE_MONTHS = 6


def forecast_expenses(ledger: DataFrame, month: str) -> DataFrame:
    """Forecast expenses in ``month`` for households with enough history up to the previous month.

    The forecast is the recency-weighted interquartile mean of all earlier months. Trimming the
    tails excludes one-off purchases at the high end and incomplete months at the low end.
    ``actual_expenses`` is included for evaluation only, if the ledger covers ``month``.
    """
    month_col = col("month")
    expenses = col("expenses")
    age_months = months_between(first_day(lit(month)), first_day(month_col))
    weight = F.pow(0.5, age_months / HALF_LIFE_MONTHS).alias("weight")
    history_entry = when(month_col < month, struct("expenses", weight))
    households = (
        monthly_cash_flow(ledger)
        .groupBy("household_id")
        .agg(
            sort_array(collect_list(history_entry)).alias("past"),
            F.max(when(month_col == shift_month(month, -1), expenses)).alias(
                "last_expenses"
            ),
            F.max(when(month_col == month, expenses)).alias("actual_expenses"),
        )
        .filter((size("past") >= MIN_HISTORY_MONTHS) & isnotnull("last_expenses"))
    )
    return households.select(
        "household_id",
        size("past").alias("history_months"),
        "last_expenses",
        "actual_expenses",
        _interquartile_mean(col("past")).alias("forecast_expenses"),
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the median absolute error of the forecasts and of a naive last-month baseline."""

    def median_error(prediction_col: str) -> Column:
        error = F.abs(col(prediction_col) - col("actual_expenses")).cast("double")
        return percentile_approx(error, 0.5)

    return forecasts.agg(
        count("actual_expenses").alias("households"),
        median_error("forecast_expenses").alias("forecast_error"),
        median_error("last_expenses").alias("last_month_error"),
    )


def _interquartile_mean(months: Column) -> Column:
    """Compute the weighted interquartile mean of ``expenses``, which must be sorted ascending."""
    zero = lit(0.0)

    def accumulate(acc: Column, month: Column) -> Column:
        cumulative_share = acc["reached"] + month["weight"] / acc["whole"]
        overlap = least(cumulative_share, lit(0.75)) - greatest(
            acc["reached"], lit(0.25)
        )
        mean = acc["mean"] + 2 * greatest(overlap, zero) * month["expenses"]
        return acc.withField("reached", cumulative_share).withField("mean", mean)

    total_weight = aggregate(months["weight"], zero, lambda acc, weight: acc + weight)
    initial = struct(
        total_weight.alias("whole"), zero.alias("reached"), zero.alias("mean")
    )
    return aggregate(months, initial, accumulate)["mean"]
