"""Match rules against transactions and select the winning (highest-priority) rule.

A rule has a number, a ``pattern`` and a ``category``. It is usable if neither field is blank, and
it matches if its pattern is a literal, case-insensitive substring of the description. There are no
wildcards or word boundaries, and spaces in a pattern are significant. The lowest rule number wins,
regardless of match length or position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    length,
    octet_length,
    sort_array,
    struct,
    upper,
    when,
)

from tallyhouse.functions.text import is_blank
from tallyhouse.model import INT, LONG, TEXT, schema
from tallyhouse.operators.frames import collect_if_small, with_columns_no_pushdown
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.substrings import (
    join_patterns,
    build_pattern_matcher,
    text_key,
)
from tallyhouse.sources.scratch import materialize

# Rule sets within both limits are collected and sent to the executors. Others fall back to a join.
MAX_SHIPPED_RULES = 20_000
MAX_SHIPPED_RULE_BYTES = 500

_WINNER_SCHEMA = schema(rule_no=LONG, category=TEXT)
_MATCH_SCHEMA = schema(_WINNER_SCHEMA, length=INT)


def is_usable() -> Column:
    """Check that a rule's pattern and category are not blank.

    A blank pattern would match nearly everything.
    """
    return ~is_blank("pattern") & ~is_blank("category")


def get_usable_rules(rules: DataFrame) -> DataFrame:
    """Filter to the usable ``rules`` and add the upper-cased pattern as ``needle``."""
    return rules.filter(is_usable()).withColumn("needle", upper("pattern"))


def with_winning_rule(
    rows: DataFrame,
    rules: DataFrame,
    name: str = "winner",
    *,
    text: str = "description",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a struct column ``name`` with the winning ``rule_no`` and ``category``, null if unmatched.

    If ``by`` is given, a row is only matched against rules with the same values in those columns.
    """
    usable_rules = get_usable_rules(rules)
    collected_rules = None if by else _collect_rules_if_small(usable_rules)
    if collected_rules is not None:
        matcher = build_pattern_matcher(
            collected_rules, _WINNER_SCHEMA, first_only=True
        )
        return with_columns_no_pushdown(
            rows.withColumn(name, matcher(upper(text))), **{name: col(name)}
        )
    first_per_pattern = usable_rules.groupBy(*by, "needle").agg(
        F.min(struct(*_WINNER_SCHEMA.names)).alias("rule")
    )
    return _join_rules(rows, first_per_pattern, F.min("rule").alias(name), text, by)


def with_matches(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``matches``, an array of all rules that match the description, in priority order.

    Each element has ``rule_no``, ``category`` and the ``length`` of the upper-cased pattern.
    """
    usable_rules = get_usable_rules(rules)
    collected_rules = _collect_rules_if_small(usable_rules)
    if collected_rules is not None:
        matcher = build_pattern_matcher(
            collected_rules, _MATCH_SCHEMA, first_only=False
        )
        matched = rows.withColumn("matches", matcher(upper("description")))
        return with_columns_no_pushdown(matched, matches=col("matches"))
    rule = struct(*_WINNER_SCHEMA.names, length("needle").alias("length")).alias("rule")
    sorted_matches = sort_array(collect_set("rule")).alias("matches")
    joined = _join_rules(
        rows, usable_rules.select("needle", rule), sorted_matches, "description", ()
    )
    return joined.withColumn("matches", coalesce("matches", array()))


def _collect_rules_if_small(usable_rules: DataFrame) -> list[Row] | None:
    """Collect the rules in priority order, or return ``None`` if they exceed either size limit."""
    within_limit = (
        octet_length("needle") + octet_length("category") <= MAX_SHIPPED_RULE_BYTES
    )
    rule = struct(*_WINNER_SCHEMA.names, length("needle").alias("length"), "needle")
    collected = collect_if_small(
        usable_rules.select(when(within_limit, rule).alias("rule")), MAX_SHIPPED_RULES
    )
    if collected is None or any(row.rule is None for row in collected):
        return None
    return sorted(row.rule for row in collected)


def _join_rules(
    rows: DataFrame, patterns: DataFrame, summary: Column, text: str, by: Sequence[str]
) -> DataFrame:
    """Match each distinct text once, aggregate with ``summary`` and left join back to ``rows``."""
    patterns = materialize(patterns)
    texts = rows.select(*by, text)
    if by:
        texts = skew_safe_join(texts, patterns.select(*by).distinct(), by, "semi")
    texts = texts.distinct().select(*by, upper(text).alias("text"))
    matches = join_patterns(materialize(texts) if by else texts, patterns, by)
    matches_by_text = matches.groupBy(*by, "text_key").agg(summary)
    keyed_rows = rows.withColumn("text_key", text_key(upper(text)))
    return skew_safe_join(keyed_rows, matches_by_text, [*by, "text_key"], "left").drop(
        "text_key"
    )
