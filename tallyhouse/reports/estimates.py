"""Approximate aggregates across all households, computed from fixed-size sketches.

Exact results would shuffle every distinct description or amount. Sketches are built per task and
then merged, so a skewed category with a third of all rows costs no more to merge than any other.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    substring_index,
    when,
    xxhash64,
)

from tallyhouse.functions.predicates import is_spend
from tallyhouse.operators.grouping import aggregate_by_month

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Pre-merge the scan tasks' sketches into this many groups to bound the final task's fan-in.
_MERGE_GROUPS = 256


def monthly_reach_sketches(ledger: DataFrame) -> DataFrame:
    """Count purchases and build HLL sketches of merchants and households per category and month."""
    merchant_hash = when(col("description").isNotNull(), xxhash64("description"))
    return aggregate_by_month(
        ledger.filter(is_spend()),
        ["category"],
        count("*").alias("transaction_count"),
        hll_sketch_agg(merchant_hash, _REGISTER_BITS).alias("merchants"),
        hll_sketch_agg("household_id", _REGISTER_BITS).alias("households"),
    )


def merchant_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct merchants and households per category for each month, year and ``all``.

    Needs only the result of :func:`monthly_reach_sketches`, not the ledger.
    """
    periods = array("month", substring_index("month", "-", 1), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            hll_sketch_estimate(hll_union_agg("merchants")).alias("merchant_estimate"),
            hll_sketch_estimate(hll_union_agg("households")).alias(
                "household_estimate"
            ),
        )
    )


def amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of purchase amounts per month and category."""
    percentiles = percentile_approx(
        F.abs("amount"), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    aggregated = aggregate_by_month(
        ledger.filter(is_spend()),
        ["category"],
        count("*").alias("transaction_count"),
        percentiles.alias("sizes"),
    )
    quantile_cols = [
        col("sizes")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return aggregated.select("month", "category", "transaction_count", *quantile_cols)


def frequent_merchants(ledger: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all merchants with at least ``min_share`` of purchases, and none with under half that.

    Uses a single pass with a frequent-items sketch, whose count error is less than a quarter of
    ``min_share``; the threshold is the midpoint of the two bounds.
    """
    share_threshold = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(16 / min_share)
    sketch = call_function(
        "approx_top_k_accumulate", col("description"), lit(max_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_tracked)
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return (
        ledger.filter(is_spend() & col("description").isNotNull())
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .agg(sketch.alias("sketch"), count("*").alias("count"))
        # Merging zero sketches fails, so group by a constant, which yields no group on empty input.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("count").alias("total_count"))
        .select(inline(top_items).alias("merchant", "count_estimate"), "total_count")
        .filter(col("count_estimate") >= col("total_count") * share_threshold)
    )
