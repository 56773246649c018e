"""Assign categories to transactions. No function in this module adds or drops rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, length, upper, when

from tallyhouse.functions.predicates import is_income
from tallyhouse.model import HOUSEHOLD_KEY, INCOME, UNCATEGORIZED
from tallyhouse.rules.matching import with_matches, with_winning_rule

# In strict matching, patterns shorter than this must match the entire description.
MIN_STRICT_LENGTH = 4


def resolve_category(*rules: Column) -> Column:
    """Return the category of the first non-null rule, falling back to the row's default."""
    default = when(is_income(), INCOME).otherwise(UNCATEGORIZED)
    return coalesce(*(rule["category"] for rule in rules), default)


def categorize(
    transactions: DataFrame, rules: DataFrame, output_col: str = "category"
) -> DataFrame:
    """Set ``output_col`` to the category of the first matching rule.

    Rules also apply to income, so a refund keeps its merchant's category. Unmatched rows default to
    ``Income`` for income and ``Uncategorized`` otherwise.
    """
    matched = with_winning_rule(transactions, rules)
    return matched.withColumn(output_col, resolve_category(col("winner"))).drop(
        "winner"
    )


def categorize_with_household_rules(
    transactions: DataFrame, household_rules: DataFrame, shared_rules: DataFrame
) -> DataFrame:
    """Set ``category`` using the household's own rules, falling back to the shared rules.

    Adds ``decided_by`` (``household``, ``shared`` or ``default``) and the winning rule's
    ``rule_id`` or ``rule_no``.
    """
    renamed_rules = household_rules.withColumnRenamed("rule_id", "rule_no")
    matched = with_winning_rule(transactions, renamed_rules, "own", by=HOUSEHOLD_KEY)
    matched = with_winning_rule(matched, shared_rules, "shared")
    household_match = col("own")
    shared_match = col("shared")
    decided_by = when(household_match.isNotNull(), "household").when(
        shared_match.isNotNull(), "shared"
    )
    output_cols = {
        "category": resolve_category(household_match, shared_match),
        "decided_by": decided_by.otherwise("default"),
        "rule_id": household_match["rule_no"],
        "rule_no": when(household_match.isNull(), shared_match["rule_no"]),
    }
    return matched.withColumns(output_cols).drop("own", "shared")


def categorize_strict(
    transactions: DataFrame, rules: DataFrame, min_length: int = MIN_STRICT_LENGTH
) -> DataFrame:
    """Set ``category`` with fewer false positives than :func:`categorize`.

    Exact matches take priority, and patterns shorter than ``min_length`` only count as exact
    matches. Adds ``match_kind`` (``exact``, ``substring`` or ``default``), ``rule_no``, and
    ``differs``, which flags rows where :func:`categorize` would assign a different category.
    """
    matched = with_matches(transactions, rules)
    description_length = length(upper("description"))
    candidates = {
        "exact": get(
            F.filter("matches", lambda rule: rule["length"] == description_length), 0
        ),
        "inside": get(
            F.filter("matches", lambda rule: rule["length"] >= min_length), 0
        ),
    }
    exact_match = col("exact")
    substring_match = col("inside")
    match_kind = when(exact_match.isNotNull(), "exact").when(
        substring_match.isNotNull(), "substring"
    )
    category = resolve_category(exact_match, substring_match)
    output_cols = {
        "category": category,
        "match_kind": match_kind.otherwise("default"),
        "rule_no": coalesce(exact_match["rule_no"], substring_match["rule_no"]),
        "differs": category != resolve_category(get("matches", 0)),
    }
    return (
        matched.withColumns(candidates)
        .withColumns(output_cols)
        .drop("matches", *candidates)
    )
