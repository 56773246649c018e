"""Ledger audits: statement reconciliation, duplicate detection and sampling for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    trunc,
    when,
    xxhash64,
)

from tallyhouse.functions.money import coalesce_total, total
from tallyhouse.functions.months import month_label
from tallyhouse.model import HOUSEHOLD_KEY, TOLERANCE, TRANSACTION_KEY
from tallyhouse.operators.frames import estimate_partition_count, union_all
from tallyhouse.operators.grouping import aggregate_by_month, top_n
from tallyhouse.operators.joins import skew_safe_join


def reconcile_by_month(transactions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare statement and ledger counts and totals, with a ``status`` per household and month."""
    combined = union_all(
        df.select("household_id", "date", "amount", lit(from_ledger).alias("stored"))
        for df, from_ledger in ((transactions, False), (ledger, True))
    )
    is_stored = col("stored")
    monthly_totals = aggregate_by_month(
        combined,
        HOUSEHOLD_KEY,
        count_if(~is_stored).alias("feed_count"),
        count_if(is_stored).alias("stored_count"),
        total(where=~is_stored).alias("feed_total"),
        total(where=is_stored).alias("stored_total"),
    )
    status = (
        when(col("stored_count") == 0, "not_stored")
        .when(col("feed_count") == 0, "no_statement")
        .when(col("feed_count") != col("stored_count"), "count_mismatch")
        .when(
            F.abs(col("feed_total") - col("stored_total")) >= TOLERANCE,
            "amount_mismatch",
        )
        .otherwise("ok")
    )
    return monthly_totals.withColumn("status", status)


def stored_duplicates(ledger: DataFrame) -> DataFrame:
    """Find duplicate ledger transactions and the surplus amount that they add to totals."""
    return (
        ledger.repartition(estimate_partition_count(ledger), *TRANSACTION_KEY)
        .groupBy(*TRANSACTION_KEY)
        .agg(count("*").alias("copies"), F.min("id").alias("first_id"))
        .filter(col("copies") > 1)
        .withColumn(
            "surplus_amount", coalesce_total(col("amount") * (col("copies") - 1))
        )
    )


def audit_sample(ledger: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of up to ``size`` rows per month and category, with row weights.

    Rows are ranked by a hash of the id, so the sample is deterministic regardless of row order.
    """
    stratum_keys = ["month", "category"]
    transactions = ledger.withColumn("month", trunc("date", "month"))
    stratum_sizes = transactions.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    sample = top_n(
        transactions, stratum_keys, [xxhash64("id", lit(seed)), "id"], size, "draw"
    )
    return skew_safe_join(sample, stratum_sizes, stratum_keys).select(
        "id",
        "household_id",
        month_label("month").alias("month"),
        "category",
        "amount",
        "description",
        "stratum_size",
        (col("stratum_size") / least("stratum_size", lit(size))).alias("weight"),
    )
