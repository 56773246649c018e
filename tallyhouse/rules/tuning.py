"""Rule tuning: suggest new patterns and optimize rule order.

The searches are greedy. Each iteration runs a distributed aggregation over a checkpointed
summary of the ledger and collects only that iteration's selection to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_position,
    arrays_overlap,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.functions.money import count_and_total_rollup_aggs
from tallyhouse.functions.predicates import is_uncategorized
from tallyhouse.functions.statistics import weighted_mode
from tallyhouse.functions.text import words_of
from tallyhouse.model import INT, LONG, TEXT, TOTAL, schema
from tallyhouse.operators.frames import nested_literal, create_small_dataframe
from tallyhouse.operators.grouping import aggregate_by_description
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.numbering import number_rows
from tallyhouse.rules.auditing import aggregate_labelled_descriptions
from tallyhouse.rules.categorizing import resolve_category
from tallyhouse.rules.matching import get_usable_rules, with_matches, with_winning_rule
from tallyhouse.rules.reviews import get_latest_review_labels
from tallyhouse.sources.scratch import materialize

# Maximum candidate promotions per reordering iteration; the rest are deferred to the next one.
_MOVES_PER_STEP = 200

_PICKS_SCHEMA = schema(
    step=INT,
    word=TEXT,
    transaction_count=LONG,
    total_amount=TOTAL,
    remaining_count=LONG,
)


def suggest_rules(
    ledger: DataFrame,
    rules: DataFrame,
    reviews: DataFrame,
    min_labelled: int = 3,
    min_agreement_pct: int = 80,
) -> DataFrame:
    """Suggest words from unmatched transactions that manual reviews associate with one category."""
    descriptions = aggregate_by_description(
        ledger.join(get_latest_review_labels(reviews), "id", "left"), "label"
    )
    label_counts = (
        with_winning_rule(descriptions, rules)
        .filter(isnull("winner"))
        .withColumn("pattern", explode(words_of("description")))
        .groupBy("pattern", "label")
        .agg(F.sum("transaction_count").alias("rows"))
    )
    labelled_rows = when(isnotnull("label"), col("rows"))
    word_stats = label_counts.groupBy("pattern").agg(
        weighted_mode("label", "rows").alias("category"),
        F.sum(labelled_rows).alias("labelled_count"),
        F.max(labelled_rows).alias("agreeing_count"),
        F.sum("rows").alias("unmatched_count"),
    )
    labelled_count = col("labelled_count")
    meets_agreement = col("agreeing_count") * 100 >= labelled_count * min_agreement_pct
    return word_stats.filter((labelled_count >= min_labelled) & meets_agreement)


def greedy_rule_cover(
    ledger: DataFrame, max_words: int = 10, min_uncategorized_pct: int = 80
) -> DataFrame:
    """Select the words that cover the most uncategorized rows, using greedy set cover.

    A word qualifies if at least ``min_uncategorized_pct`` percent of its rows are uncategorized.
    This excludes town names, which occur with merchants of every kind.
    """
    word_sets = materialize(_uncategorized_word_sets(ledger, min_uncategorized_pct))
    remaining_count = word_sets.agg(F.sum("transaction_count")).first()[0]
    selections = []
    for step in range(1, max_words + 1):
        selected_words = nested_literal(
            [word for _, word, *_ in selections], "array<string>"
        )
        best = (
            word_sets.filter(~arrays_overlap("words", selected_words))
            .withColumn("word", explode("words"))
            .groupBy("word")
            .agg(*count_and_total_rollup_aggs())
            .orderBy(desc("transaction_count"), "word")
            .first()
        )
        if best is None:
            break
        remaining_count -= best.transaction_count
        selections.append((step, *best, remaining_count))
    return create_small_dataframe(ledger.sparkSession, selections, _PICKS_SCHEMA)


def _uncategorized_word_sets(
    ledger: DataFrame, min_uncategorized_pct: int
) -> DataFrame:
    """Return the count and total of uncategorized rows, grouped by their qualifying ``words``."""
    descriptions = aggregate_by_description(
        ledger, is_uncategorized().eqNullSafe(True).alias("open")
    )
    occurrences = materialize(
        descriptions.withColumn("text_no", monotonically_increasing_id())
    ).withColumn("word", explode_outer(words_of("description")))
    uncategorized_count = F.sum(when(col("open"), col("transaction_count")))
    words = occurrences.groupBy("word").agg(
        (
            uncategorized_count * 100
            >= F.sum("transaction_count") * min_uncategorized_pct
        ).alias("qualifies")
    )
    return (
        skew_safe_join(occurrences.filter("open"), words, ["word"])
        .groupBy("text_no", "transaction_count", "total_amount")
        .agg(
            sort_array(collect_list(when(col("qualifies"), col("word")))).alias("words")
        )
        .groupBy("words")
        .agg(*count_and_total_rollup_aggs())
    )


def reorder_rules(ledger: DataFrame, rules: DataFrame, reviews: DataFrame) -> DataFrame:
    """Assign usable rules a ``new_position`` that agrees at least as well with manual reviews.

    An ordering's score is the number of reviewed transactions whose category matches their label.
    Rules are promoted to the front until no single promotion improves the score.
    """
    labelled_matches = materialize(
        with_matches(aggregate_labelled_descriptions(ledger, reviews), rules)
        .groupBy("matches", "transaction_type", "label")
        .agg(F.sum("transaction_count").alias("rows"))
    )
    promoted: list[int] = []
    while new_promotions := _find_best_promotions(labelled_matches, promoted):
        promoted = [
            rule_no for rule_no in promoted if rule_no not in new_promotions
        ] + new_promotions

    scores = (
        zeroifnull(F.sum(_correct_row_count(_winning_rule(order))))
        for order in ([], promoted)
    )
    score_before, score_after = labelled_matches.agg(*scores).first()
    order = [_precedence(col("rule_no"), promoted), "rule_no"]
    return number_rows(get_usable_rules(rules), order, "new_position").select(
        "rule_no",
        "pattern",
        "category",
        col("new_position").cast(INT),
        lit(score_before).cast(LONG).alias("score_before"),
        lit(score_after).cast(LONG).alias("score_after"),
    )


def _precedence(rule_no: Column, promoted: list[int]) -> Column:
    """Build a sort key that puts the most recently promoted rule first and unpromoted ones last."""
    return -array_position(nested_literal(promoted, "array<bigint>"), rule_no)


def _winning_rule(promoted: list[int]) -> Column:
    ranked = transform(
        "matches",
        lambda rule: struct(_precedence(rule["rule_no"], promoted), rule.alias("rule")),
    )
    return array_min(ranked)["rule"]


def _correct_row_count(winning_rule: Column) -> Column:
    return when(resolve_category(winning_rule) == col("label"), col("rows")).otherwise(
        0
    )


def _find_best_promotions(
    labelled_matches: DataFrame, promoted: list[int]
) -> list[int]:
    """Find rules whose promotion raises the score. Their matches are disjoint, so gains add up."""
    gains = (
        labelled_matches.filter(size("matches") > 1)
        .withColumn("now", _correct_row_count(_winning_rule(promoted)))
        .withColumn("rule", explode("matches"))
        .groupBy("rule.rule_no")
        .agg(F.sum(_correct_row_count(col("rule")) - col("now")).alias("gain"))
    )
    ranking = gains.filter(col("gain") > 0).orderBy(desc("gain"), "rule_no")
    candidates = [row.rule_no for row in ranking.take(_MOVES_PER_STEP)]
    if len(candidates) < 2:
        return candidates
    matching_candidates = array_intersect(
        nested_literal(candidates, "array<bigint>"), "matches.rule_no"
    )
    outranked = labelled_matches.select(
        explode(F.slice(matching_candidates, 2, len(candidates)))
    ).distinct()
    deferred = {row[0] for row in outranked.collect()}
    return [rule_no for rule_no in candidates if rule_no not in deferred]
