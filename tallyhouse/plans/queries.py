"""Dry runs of the batch jobs against the tables in a data directory.

Each function runs its job and returns the stored result. It writes to a new directory in the
cluster's shared scratch space, or to ``output`` where supported. The data directory is never
modified, so the result previews what the job would do to it.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyhouse.model import LEDGER_SCHEMA, TRANSACTION_KEY
from tallyhouse.operators.cleaning import (
    clean_lines,
    clean_transactions,
    parse_lines,
    read_parsed_lines,
)
from tallyhouse.operators.joins import bloom_filter_join
from tallyhouse.plans import (
    building,
    correcting,
    deduplicating,
    loading,
    merging,
    publishing,
    sharing,
    storing,
)
from tallyhouse.plans.history import CategoryHistory
from tallyhouse.plans.monthly_totals import MonthlyTotals, with_deltas
from tallyhouse.plans.run_report import run_report_table
from tallyhouse.reports.spending import CHART_CATEGORIES
from tallyhouse.rules.categorizing import categorize
from tallyhouse.rules.reviews import review_outcomes
from tallyhouse.sources.feeds import DEBIT_CREDIT_FEED, FEEDS, SIGNED_FEED
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.rule_files import write_rules
from tallyhouse.sources.scratch import materialize_as_parquet
from tallyhouse.sources.tables import read_table, read_tables, table_path


def read_headerless_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records of the uploaded card statements."""
    uploads = read_table(spark, data_dir, "uploads")
    records = loading.read_exports(uploads, SIGNED_FEED, Outputs.scratch(spark))
    text_cols = [col(field).alias(f"{field}_text") for field in SIGNED_FEED.fields]
    return records.select("upload_id", "household_id", *text_cols)


def read_headered_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records of the uploaded account statements, aligned by column name."""
    uploads = read_table(spark, data_dir, "uploads")
    records = loading.read_exports(uploads, DEBIT_CREDIT_FEED, Outputs.scratch(spark))
    return records.select("upload_id", "household_id", *DEBIT_CREDIT_FEED.fields)


def load_any_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads of every bank with a feed layout and return the cleaned transactions."""
    outputs = Outputs.scratch(spark)
    loading.load_uploads(
        *read_tables(spark, data_dir, "uploads", "feed_layouts"), outputs
    )
    return outputs.clean(loading.UPLOADS).read()


def combine_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each feed's cleaned transactions, then combine the saved outputs."""
    outputs = Outputs.scratch(spark)
    for feed in FEEDS:
        parsed = parse_lines(read_table(spark, data_dir, feed.name), feed)
        outputs.clean(feed.name).replace(clean_transactions(parsed))
    loading.combine_feeds(outputs)
    return outputs.combined().read()


def categorize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the combined feeds and the rule file, then categorise the transactions by its rules."""
    outputs = Outputs.scratch(spark)
    outputs.combined().replace(clean_transactions(read_parsed_lines(spark, data_dir)))
    rule_file = write_rules(
        read_table(spark, data_dir, "category_rules"), outputs.path("rules")
    )
    loading.categorize_combined(outputs, rule_file)
    return outputs.categorized().read()


def store_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feeds' categorised transactions as a new ledger with sequential ids."""
    outputs = Outputs.scratch(spark)
    transactions = clean_transactions(read_parsed_lines(spark, data_dir))
    rules = read_table(spark, data_dir, "category_rules")
    storing.store_ledger(transactions, outputs, rules)
    return outputs.ledger().read().select(*LEDGER_SCHEMA.names)


def build_run_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a ledger from the feeds and return each step's input, dropped and output counts."""
    outputs = Outputs.at(spark, output)
    readers = {
        feed: partial(_read_distinct_lines, spark, data_dir, feed.name)
        for feed in FEEDS
    }
    read_rules = partial(read_table, spark, data_dir, "category_rules")
    building.build_from_lines(readers, read_rules, outputs)
    return run_report_table(outputs).read()


def export_ledger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as CSV, read the files back and return their digest."""
    path = Outputs.scratch(spark).path("export")
    export = storing.export_ledger(read_table(spark, data_dir, "ledger"), path)
    return storing.export_digest(export.read())


def merge_new_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feeds into the ledger and return its rows, marked ``kept`` or ``inserted``."""
    outputs = _create_outputs_with_ledger(spark, data_dir)
    rules = read_table(spark, data_dir, "category_rules")
    new_ids = merging.merge_statements(
        read_parsed_lines(spark, data_dir), rules, outputs
    )
    action = when(col("id") >= new_ids.start, "inserted").otherwise("kept")
    return outputs.ledger().read().select(*LEDGER_SCHEMA.names, action.alias("action"))


def restate_ledger_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the ledger periods covered by the feeds and return the changes per month."""
    outputs = _create_outputs_with_ledger(spark, data_dir)
    rules = read_table(spark, data_dir, "category_rules")
    return merging.restate_periods(read_parsed_lines(spark, data_dir), rules, outputs)


def apply_category_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual reviews and return each transaction's category and the review that set it."""
    outputs = _create_outputs_with_ledger(spark, data_dir)
    outcomes = correcting.apply_reviews(
        read_table(spark, data_dir, "category_reviews"), outputs
    )
    updated = outputs.ledger().read().select("id", "household_id", "category")
    joined = bloom_filter_join(
        updated, outcomes.select("id", "review_id", "changed"), ["id"], "left"
    )
    return joined.fillna({"changed": False})


def recategorize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current rules to unreviewed transactions and return the changes."""
    rules, reviews = read_tables(spark, data_dir, "category_rules", "category_reviews")
    return correcting.recategorize(
        rules, reviews, _create_outputs_with_ledger(spark, data_dir)
    ).drop("date")


def category_history(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 7, 1),
    output: str | None = None,
) -> DataFrame:
    """Build each transaction's category history, loading reviews before ``cutoff`` last."""
    ledger, reviews = read_tables(spark, data_dir, "ledger", "category_reviews")
    history = CategoryHistory(Outputs.at(spark, output))
    history.add_transactions(ledger)
    is_recent = col("reviewed_at") >= lit(cutoff)
    for batch_filter in (is_recent, ~is_recent):
        history.add_reviews(reviews.filter(batch_filter))
    return history.read()


def remove_stored_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated ledger, with what each retained row inherited from its duplicates."""
    outputs = _create_outputs_with_ledger(spark, data_dir)
    deduplicating.save_new_reviews(
        read_table(spark, data_dir, "category_reviews"), outputs
    )
    deduplicating.remove_duplicates(outputs)
    return deduplicating.removal_summary(outputs)


def refresh_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly totals after one batch of new transactions and one of corrections."""
    ledger, rules, reviews = read_tables(
        spark, data_dir, "ledger", "category_rules", "category_reviews"
    )
    totals = MonthlyTotals(Outputs.scratch(spark))
    totals.recount(ledger)
    initial_totals = totals.read()
    lines = clean_lines(read_parsed_lines(spark, data_dir))
    lines = materialize_as_parquet(lines.select(*TRANSACTION_KEY, "source"))
    new_rows = merging.find_new_transactions(
        lines, merging.affected_months_filter(lines)(ledger)
    )
    totals.add_transactions(categorize(new_rows, rules), batch_number=1)
    totals.move_categories(
        review_outcomes(ledger, reviews).filter("changed"), batch_number=1
    )
    return with_deltas(totals.read(), initial_totals)


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every household's analysis report and return the saved table."""
    ledger_path = table_path(spark, data_dir, "ledger")
    return publishing.publish_analysis(ledger_path, Outputs.scratch(spark))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard panels, read them back and return their digest."""
    outputs = Outputs.scratch(spark)
    ledger_path = table_path(spark, data_dir, "ledger")
    publishing.refresh_dashboard(ledger_path, outputs, categories=CHART_CATEGORIES)
    return publishing.dashboard_digest(publishing.read_dashboard(outputs))


def publish_own_category_charts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the dashboard with each household's custom category chart and return the cells."""
    outputs = Outputs.at(spark, output)
    ledger_path = table_path(spark, data_dir, "ledger")
    publishing.refresh_dashboard(ledger_path, outputs, own_charts=True)
    return publishing.read_custom_charts(outputs)


def pseudonymize_ledger(
    spark: SparkSession, data_dir: str, secret: str = "rehearsal"
) -> DataFrame:
    """Return the pseudonymised ledger. The default ``secret`` is public and gives no protection."""
    ledger_path = table_path(spark, data_dir, "ledger")
    accounts = read_table(spark, data_dir, "accounts")
    return sharing.share_ledger(ledger_path, accounts, secret, Outputs.scratch(spark))


def _read_distinct_lines(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return read_table(spark, data_dir, feed).distinct()


def _create_outputs_with_ledger(spark: SparkSession, data_dir: str) -> Outputs:
    outputs = Outputs.scratch(spark)
    storing.import_ledger(read_table(spark, data_dir, "ledger"), outputs)
    return outputs
