"""Entry points for the rule jobs, each reading its input tables from a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.rules import auditing, categorizing, tuning
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.rule_files import read_rules, write_rules
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def read_rule_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shared rules as a rule file, read it back, and validate every rule."""
    rules = read_table(spark, data_dir, "category_rules")
    rule_file = write_rules(rules, new_scratch_path(spark, "rules"))
    validated = auditing.validate_rules(read_rules(spark, rule_file))
    return validated.withColumnRenamed("rule_no", "priority")


def categorize_with_household_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize transactions, giving household rules priority over shared rules."""
    tables = read_tables(spark, data_dir, "ledger", "household_rules", "category_rules")
    categorized = categorizing.categorize_with_household_rules(*tables)
    return categorized.select(
        "id", "household_id", "category", "decided_by", "rule_id", "rule_no"
    )


def categorize_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize transactions using strict matching."""
    tables = read_tables(spark, data_dir, "ledger", "category_rules")
    categorized = categorizing.categorize_strict(*tables)
    return categorized.select("id", "category", "match_kind", "rule_no", "differs")


def rule_hit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each shared rule matches and wins."""
    return auditing.count_rule_hits(
        *read_tables(spark, data_dir, "ledger", "category_rules")
    )


def shadowed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared and household rules that are shadowed and can never win."""
    tables = read_tables(spark, data_dir, "category_rules", "household_rules")
    return auditing.shadowed_rules(*tables)


def rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of shared rules whose conflict is resolved only by rule order."""
    return auditing.rule_conflicts(
        *read_tables(spark, data_dir, "ledger", "category_rules")
    )


def midword_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptions whose winning shared rule matches only inside a longer word."""
    return auditing.midword_matches(
        *read_tables(spark, data_dir, "ledger", "category_rules")
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the category changes that applying the draft rules would cause."""
    tables = read_tables(spark, data_dir, "ledger", "category_rules", "draft_rules")
    return auditing.rule_change_impact(*tables)


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the shared rules against manual reviews."""
    tables = read_tables(
        spark, data_dir, "ledger", "category_rules", "category_reviews"
    )
    return auditing.rule_accuracy(*tables)


def suggest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new rules based on manual reviews."""
    tables = read_tables(
        spark, data_dir, "ledger", "category_rules", "category_reviews"
    )
    return tuning.suggest_rules(*tables)


def greedy_rule_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten words that cover the most uncategorized transactions."""
    return tuning.greedy_rule_cover(read_table(spark, data_dir, "ledger"))


def reorder_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Optimize the order of the shared rules and also write it as a rule file under ``output``."""
    tables = read_tables(
        spark, data_dir, "ledger", "category_rules", "category_reviews"
    )
    reordered = tuning.reorder_rules(*tables)
    path = Outputs.at(spark, output).path("reordered_rules")
    log.info(
        "the new rule file is in %s", write_rules(reordered, path, order="new_position")
    )
    return reordered
