"""Entry points that run the record linkage jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.linking import cancelling, households, spellings
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.tables import read_table, read_tables


def cancel_refunds_and_transfers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write offsetting pairs and the corrected cash flow to ``output``, and return the pairs."""
    ledger = read_table(spark, data_dir, "ledger")
    return cancelling.cancel_offsetting_payments(ledger, Outputs.at(spark, output))


def corrected_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly income and expenses per household, excluding matched transfers and refunds."""
    return cancelling.corrected_cash_flow(read_table(spark, data_dir, "ledger"))


def merchant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of the same merchant name."""
    return spellings.cluster_merchant_names(read_table(spark, data_dir, "ledger"))


def nearest_known_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a category for each misspelt merchant from the closest categorised name."""
    return spellings.find_nearest_known_merchants(read_table(spark, data_dir, "ledger"))


def linked_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find circles (connected components) of households that pay into each other's accounts."""
    return households.find_household_circles(
        *read_tables(spark, data_dir, "ledger", "accounts")
    )
