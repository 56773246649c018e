"""Outlier detection for purchases far above a household's typical amount in a category.

Purchase amounts are skewed, so they are compared on a log scale: outliers are defined by their
ratio to the typical amount rather than by an absolute difference.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    isnull,
    lit,
    ln,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.predicates import is_spend
from tallyhouse.operators.joins import skew_safe_join

BASELINES_TABLE = "baselines"
MIN_BASELINE_ROWS = 10

# A purchase is an outlier if it is more than this many standard deviations above its baseline.
MIN_SCORE = 3


def fit_baselines(ledger: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of log purchase amounts per household and category.

    Rows with a null ``household_id`` hold the category baseline across all households. Groups with
    too few purchases or zero variance are excluded.
    """
    has_variance = F.min(F.abs("amount")) < F.max(F.abs("amount"))
    return (
        ledger.filter(_is_purchase())
        .withColumn("size", _log_purchase_amount())
        .groupingSets(
            [["household_id", "category"], ["category"]], "household_id", "category"
        )
        .agg(
            avg("size").alias("mean"),
            stddev_samp("size").alias("deviation"),
            (has_variance & (count("*") >= MIN_BASELINE_ROWS)).alias("sound"),
        )
        .filter("sound")
        .drop("sound")
    )


def find_outlier_purchases(
    ledger: DataFrame, baselines: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the purchases more than ``min_score`` standard deviations above their baseline."""
    scored = with_outlier_scores(ledger.filter(_is_purchase()), baselines)
    return scored.filter(col("score") > min_score).select(
        "id",
        "household_id",
        "category",
        "amount",
        "baseline",
        "typical_amount",
        "score",
    )


def with_outlier_scores(transactions: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add ``baseline``, ``typical_amount`` and ``score`` (the z-score of the log amount).

    Uses the ``household`` baseline if it exists, falling back to the ``shared`` one. The score is
    null if neither exists or the row is not a purchase.
    """

    def baseline_struct(name: str) -> Column:
        return struct("mean", "deviation", lit(name).alias("name")).alias(name)

    is_shared = isnull("household_id")
    household_baselines = baselines.filter(~is_shared).select(
        "household_id", "category", baseline_struct("household")
    )
    shared_baselines = baselines.filter(is_shared).select(
        "category", baseline_struct("shared")
    )
    joined = skew_safe_join(
        transactions, household_baselines, ["household_id", "category"], "left"
    )
    joined = skew_safe_join(joined, shared_baselines, ["category"], "left")

    baseline = coalesce("household", "shared")
    return joined.select(
        *transactions.columns,
        baseline["name"].alias("baseline"),
        exp(baseline["mean"]).alias("typical_amount"),
        try_divide(
            _log_purchase_amount() - baseline["mean"], baseline["deviation"]
        ).alias("score"),
    )


def _is_purchase() -> Column:
    return is_spend() & (col("amount") != 0)


def _log_purchase_amount() -> Column:
    return when(_is_purchase(), ln(F.abs("amount")))
