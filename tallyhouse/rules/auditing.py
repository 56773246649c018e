"""Validate categorisation rules and audit their effect on a ledger.

Stored categories are ignored. Most audits first aggregate the ledger by description, so rules are
matched once per distinct description rather than once per transaction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count_distinct,
    explode,
    get,
    lit,
    posexplode,
    regexp_like,
    struct,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from tallyhouse.functions.money import (
    coalesce_total,
    count_and_total_aggs,
    count_and_total_rollup_aggs,
    total,
)
from tallyhouse.functions.text import is_blank, regex_literal
from tallyhouse.model import HOUSEHOLD_KEY
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.grouping import aggregate_by_description
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.rules.categorizing import categorize
from tallyhouse.rules.matching import (
    is_usable,
    get_usable_rules,
    with_matches,
    with_winning_rule,
)
from tallyhouse.rules.reviews import get_latest_review_labels


def validate_rules(rules: DataFrame) -> DataFrame:
    """Return every rule with its pattern upper-cased and a validation ``status``.

    The status is ``blank_pattern``, ``blank_category``, ``ok``, or, where an earlier rule has the
    same pattern, ``repeat`` if their categories match and ``conflict`` if not.
    """
    normalized = rules.withColumn("pattern", upper("pattern"))
    first_per_pattern = (
        normalized.filter(is_usable())
        .groupBy("pattern")
        .agg(F.min(struct("rule_no", "category")).alias("earliest"))
    )
    status = (
        when(is_blank("pattern"), "blank_pattern")
        .when(is_blank("category"), "blank_category")
        .when(col("earliest.rule_no") == col("rule_no"), "ok")
        .when(col("earliest.category") == col("category"), "repeat")
        .otherwise("conflict")
    )
    joined = skew_safe_join(normalized, first_per_pattern, ["pattern"], "left")
    return joined.select("rule_no", "pattern", "category", status.alias("status"))


def count_rule_hits(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the transactions each rule matches and wins, and sum the amounts of those it wins."""
    hits = with_matches(aggregate_by_description(ledger), rules).select(
        "transaction_count",
        "total_amount",
        posexplode("matches.rule_no").alias("at", "rule_no"),
    )
    is_winner = col("at") == 0
    hit_stats = hits.groupBy("rule_no").agg(
        F.sum("transaction_count").alias("matched"),
        F.sum(when(is_winner, col("transaction_count"))).alias("won"),
        total("total_amount", is_winner).alias("amount"),
    )
    status = (
        when(~is_usable(), "unusable")
        .when(col("matched").isNull(), "unused")
        .when(col("won").isNull(), "never_wins")
        .otherwise("active")
    )
    return rules.join(hit_stats, "rule_no", "left").select(
        "rule_no",
        "pattern",
        "category",
        zeroifnull("matched").alias("matched_count"),
        zeroifnull("won").alias("won_count"),
        coalesce_total("amount").alias("won_amount"),
        status.alias("status"),
    )


def shadowed_rules(shared_rules: DataFrame, household_rules: DataFrame) -> DataFrame:
    """Return unreachable rules, each with the earlier rule in the same rule set that shadows it.

    A rule is shadowed if and only if another rule wins when its pattern is matched as a description.
    """
    rules_by_scope = {
        "shared": (shared_rules, ()),
        "household": (
            household_rules.withColumnRenamed("rule_id", "rule_no"),
            HOUSEHOLD_KEY,
        ),
    }
    matched = union_all(
        with_winning_rule(
            get_usable_rules(rules), rules, text="pattern", by=by
        ).withColumn("scope", lit(scope))
        for scope, (rules, by) in rules_by_scope.items()
    )
    return matched.filter(col("winner.rule_no") < col("rule_no")).select(
        "scope",
        col("rule_no").alias("rule_key"),
        "household_id",
        "pattern",
        col("winner.rule_no").alias("shadowed_by"),
        (col("winner.category") == col("category")).alias("same_category"),
    )


def rule_conflicts(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Return winning and losing rule pairs that match the same transactions but differ in category."""
    conflicts = (
        with_matches(aggregate_by_description(ledger), rules)
        .withColumn("winner", get("matches", 0))
        .withColumn("loser", explode("matches"))
        .filter(col("loser.category") != col("winner.category"))
    )
    return conflicts.groupBy(
        col("winner.rule_no").alias("winner_rule_no"),
        col("loser.rule_no").alias("loser_rule_no"),
        col("winner.category").alias("winner_category"),
        col("loser.category").alias("loser_category"),
    ).agg(*count_and_total_rollup_aggs(), F.min("description").alias("example"))


def midword_matches(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Return descriptions whose winning rule matches only part of a word (``SPA`` in ``SPARES``)."""
    matched = with_winning_rule(aggregate_by_description(ledger), rules).select(
        "description", "winner.*", "transaction_count", "total_amount"
    )
    matched = skew_safe_join(matched, rules.select("rule_no", "pattern"), ["rule_no"])
    is_whole_word = regexp_like(
        upper("description"), _whole_word_regex(upper("pattern"))
    )
    return matched.filter(~is_whole_word).select(
        "description",
        "rule_no",
        "pattern",
        "category",
        "transaction_count",
        "total_amount",
    )


def _whole_word_regex(pattern: Column) -> Column:
    """Build a regex for the literal ``pattern``, with a word boundary at each end that is a letter."""
    left_boundary = when(pattern.rlike(r"\A\p{L}"), r"(?:\A|\P{L})").otherwise("")
    right_boundary = when(pattern.rlike(r"\p{L}\z"), r"(?!\p{L})").otherwise("")
    return concat(left_boundary, regex_literal(pattern), right_boundary)


def rule_change_impact(
    ledger: DataFrame, current_rules: DataFrame, draft_rules: DataFrame
) -> DataFrame:
    """Summarise the transactions, households and amounts that ``draft_rules`` would recategorise."""
    descriptions = aggregate_by_description(ledger, "household_id", "transaction_type")
    categorized = categorize(
        categorize(descriptions, current_rules, "current_category"),
        draft_rules,
        "draft_category",
    )
    count_agg, amount_agg = count_and_total_rollup_aggs()
    transitions = categorized.groupBy("current_category", "draft_category").agg(
        count_agg, count_distinct("household_id").alias("household_count"), amount_agg
    )
    return transitions.withColumn(
        "changed", col("current_category") != col("draft_category")
    )


def aggregate_labelled_descriptions(ledger: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count and sum reviewed transactions by description, transaction type and ``label``."""
    labelled = ledger.join(get_latest_review_labels(reviews), "id")
    return labelled.groupBy("description", "transaction_type", "label").agg(
        *count_and_total_aggs()
    )


def rule_accuracy(ledger: DataFrame, rules: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute per-category precision and recall of ``rules``, with manual reviews as ground truth."""
    predictions = categorize(
        aggregate_labelled_descriptions(ledger, reviews), rules, "prediction"
    ).withColumn("category", explode(array_distinct(array("label", "prediction"))))

    def count_where_equal(left: str, right: str) -> Column:
        return F.sum(
            when(col(left) == col(right), col("transaction_count")).otherwise(0)
        )

    counts = predictions.groupBy("category").agg(
        count_where_equal("label", "category").alias("labelled_count"),
        count_where_equal("prediction", "category").alias("predicted_count"),
        count_where_equal("label", "prediction").alias("correct_count"),
    )
    return counts.withColumns(
        {
            "precision_ratio": try_divide("correct_count", "predicted_count"),
            "recall_ratio": try_divide("correct_count", "labelled_count"),
        }
    )
