"""Entry points that run the machine learning jobs on the tables in a data directory.

Models and reports are saved to the ``output`` directory, or to the shared workspace by default.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from tallyhouse.learning import (
    categorizer,
    forecast,
    layouts,
    merchant_names,
    outliers,
    screening,
    segments,
)
from tallyhouse.operators.cleaning import read_parsed_lines
from tallyhouse.rules.reviews import filter_reviews_before
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

# Default training cutoffs: only reviews and purchases before these dates are used for training.
REVIEW_CUTOFF = date(2025, 7, 1)
BASELINE_CUTOFF = date(2025, 1, 1)


def learned_categorizer(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = REVIEW_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Classify uncategorised transactions, holding out reviews on or after ``cutoff``."""
    ledger, reviews = read_tables(spark, data_dir, "ledger", "category_reviews")
    return categorizer.suggest_categories(
        ledger, reviews, cutoff, Outputs.at(spark, output)
    )


def household_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster households into five segments by spending pattern."""
    ledger = read_table(spark, data_dir, "ledger")
    return segments.segment_households(ledger, Outputs.at(spark, output))


def expense_forecast(
    spark: SparkSession,
    data_dir: str,
    month: str = "2025-07",
    output: str | None = None,
) -> DataFrame:
    """Forecast each household's expenses in ``month`` from the preceding months."""
    forecasts = forecast.forecast_expenses(read_table(spark, data_dir, "ledger"), month)
    saved = Outputs.at(spark, output).save("forecast", forecasts)
    log.info(
        "median errors for %s: %s",
        month,
        forecast.compute_forecast_errors(saved).first().asDict(),
    )
    return saved


def unusual_transactions(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = BASELINE_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Find unusually large purchases on or after ``cutoff``, using baselines from earlier data."""
    ledger = read_table(spark, data_dir, "ledger")
    is_history = col("date") < lit(cutoff)
    baselines = outliers.fit_baselines(ledger.filter(is_history))
    saved = Outputs.at(spark, output).save(outliers.BASELINES_TABLE, baselines)
    return outliers.find_outlier_purchases(ledger.filter(~is_history), saved)


def screen_new_statements(
    spark: SparkSession,
    data_dir: str,
    review_cutoff: date = REVIEW_CUTOFF,
    baseline_cutoff: date = BASELINE_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Train and save models on the ledger, then queue uncategorised and outlier feed rows."""
    outputs = Outputs.at(spark, output)
    ledger, reviews = read_tables(spark, data_dir, "ledger", "category_reviews")
    history = ledger.filter(col("date") < lit(baseline_cutoff))
    screening.save_models(
        ledger, filter_reviews_before(reviews, review_cutoff), history, outputs
    )
    parsed_lines = read_parsed_lines(spark, data_dir)
    rules = read_table(spark, data_dir, "category_rules")
    return screening.screen_statements(
        parsed_lines, rules, models=outputs, outputs=outputs
    )


def merchant_name_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct description into merchant, town and payment reference."""
    return merchant_names.split_descriptions(read_table(spark, data_dir, "ledger"))


def chain_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending by merchant across all branches."""
    return merchant_names.aggregate_chain_spend(read_table(spark, data_dir, "ledger"))


def infer_feed_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer layouts for uploads with no matching layout and report how many records they parse."""
    proposals = layouts.propose_layouts(
        *read_tables(spark, data_dir, "uploads", "feed_layouts")
    )
    evaluated = layouts.evaluate_layouts(proposals)
    return evaluated.withColumn("field_names", array_join("field_names", ","))


def recovered_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover transactions from otherwise unparseable uploads using inferred layouts."""
    proposals = layouts.propose_layouts(
        *read_tables(spark, data_dir, "uploads", "feed_layouts")
    )
    return layouts.recover_transactions(proposals)
