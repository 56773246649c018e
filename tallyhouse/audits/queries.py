"""Audit queries that run on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.audits import balances, files, ledger, lines
from tallyhouse.model import LINE_KEY
from tallyhouse.operators.cleaning import (
    clean_transactions,
    parse_lines,
    read_parsed_lines,
    get_rejected_lines,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.feeds import DEBIT_CREDIT_FEED, FEEDS
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.uploads import check_uploads


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines with all their raw fields and return the rejection reasons."""
    rejected = get_rejected_lines(read_parsed_lines(spark, data_dir)).dropDuplicates(
        list(LINE_KEY)
    )
    quarantined = Outputs.scratch(spark).save("quarantine/feeds", rejected)
    return quarantined.select(*LINE_KEY, "household_id", "reason", "raw_value")


def strict_feed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a strict (all-or-nothing) load would pass for each household and source."""
    statement_files = read_table(spark, data_dir, "statement_files")
    return lines.check_strict_load(read_parsed_lines(spark, data_dir), statement_files)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statement lines by cleaning outcome per household and source."""
    return lines.cleaning_funnel(read_parsed_lines(spark, data_dir))


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the dates, counts and totals of each cleaned feed and of all feeds combined."""
    return lines.feed_profile(read_parsed_lines(spark, data_dir))


def collapsed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical purchases within a file that deduplication collapses into one."""
    return lines.find_collapsed_purchases(read_parsed_lines(spark, data_dir))


def balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose reported balance indicates a missing or misparsed transaction."""
    return lines.find_balance_breaks(read_table(spark, data_dir, "debit_credit_feed"))


def reconcile_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's monthly transactions against the change in its reported balance."""
    account_lines = read_table(spark, data_dir, DEBIT_CREDIT_FEED.name)
    return balances.reconcile_balances(parse_lines(account_lines, DEBIT_CREDIT_FEED))


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines delivered from each statement file."""
    raw_lines = union_all(
        read_table(spark, data_dir, feed.name).withColumn("source", lit(feed.source))
        for feed in FEEDS
    )
    return files.file_row_counts(
        raw_lines, read_table(spark, data_dir, "statement_files")
    )


def export_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new and previously delivered transactions in each statement file."""
    return files.export_overlaps(read_parsed_lines(spark, data_dir))


def statement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in statement coverage per account and month."""
    return files.compute_statement_coverage(
        read_table(spark, data_dir, "statement_files")
    )


def upload_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file against its bank's layout."""
    return check_uploads(*read_tables(spark, data_dir, "uploads", "feed_layouts"))


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger against the available statements per household and month."""
    transactions = clean_transactions(read_parsed_lines(spark, data_dir))
    return ledger.reconcile_by_month(
        transactions, read_table(spark, data_dir, "ledger")
    )


def stored_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions written to the ledger by earlier loads."""
    return ledger.stored_duplicates(read_table(spark, data_dir, "ledger"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified sample of up to 20 transactions per month and category."""
    return ledger.audit_sample(read_table(spark, data_dir, "ledger"))
