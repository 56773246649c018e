from collections import Counter

import pytest

from tallyhouse import specs
from tallyhouse.operators import substrings
from tallyhouse.rules import matching, queries
from tallyhouse.rules.auditing import midword_matches
from tallyhouse.rules.categorizing import categorize, categorize_strict
from tests import brute_force
from tests.comparing import assert_matches_sql, physical_plan
from tests.inputs import (
    make_ledger_row,
    make_ledger_df,
    make_rules_df,
    read_table_rows,
    values,
)


def make_purchases_df(spark, *descriptions):
    return make_ledger_df(
        spark, *(make_ledger_row("2025-01-01", -1, text) for text in descriptions)
    )


def test_rule_order_takes_precedence_over_match_length_and_position(spark):
    rules = make_rules_df(spark, ("pho", "Dining"), ("TO PHONE", "Phone"))
    assert values(
        categorize(make_purchases_df(spark, "TO PHONE 12"), rules), "category"
    ) == ["Dining"]


def test_patterns_match_literally_and_preserve_whitespace(spark):
    rules = make_rules_df(
        spark, *((pattern, "Hit") for pattern in ("A.C", "A%C", "A_C", "ABC ", " "))
    )
    actual = values(
        categorize(make_purchases_df(spark, "ABC", "X Y", "a.c"), rules), "category"
    )
    assert actual == ["Uncategorized", "Uncategorized", "Hit"]


def test_default_category_depends_on_amount_sign_and_refunds_match_rules(spark):
    rows = [
        make_ledger_row("2025-01-01", *row)
        for row in ((1, None), (-1, None), (0, None), (1, "SHOP"))
    ]
    result = categorize(
        make_ledger_df(spark, *rows),
        make_rules_df(spark, ("NULL", "No"), ("SHOP", "Shops")),
    )
    assert values(result, "category") == [
        "Income",
        "Uncategorized",
        "Uncategorized",
        "Shops",
    ]


def test_strict_matching_prefers_exact_matches_and_ignores_short_substrings(spark):
    rules = make_rules_df(spark, ("SPA", "Care"), ("PARE", "Tools"), ("SPARES", "Cars"))
    result = categorize_strict(
        make_purchases_df(spark, "SPA", "SPARES", "SPARES LTD", "SPAN"), rules
    )
    assert values(result, "category", "match_kind", "differs") == [
        ("Care", "exact", False),
        ("Cars", "exact", True),
        ("Tools", "substring", True),
        ("Uncategorized", "default", True),
    ]


def test_midword_matches_excludes_rows_with_a_whole_word_match(spark):
    ledger = make_purchases_df(
        spark, "STEAM", "STEAM TEA", "4TEA2", "XA A A", "XA A AX"
    )
    result = midword_matches(
        ledger, make_rules_df(spark, ("TEA", "Dining"), ("A A", "Odd"))
    )
    assert sorted(values(result, "description")) == ["STEAM", "XA A AX"]


@pytest.mark.parametrize("bound", ["MAX_SHIPPED_RULES", "MAX_SHIPPED_RULE_BYTES"])
def test_falls_back_to_join_when_rules_exceed_either_limit(spark, monkeypatch, bound):
    ledger = make_purchases_df(spark, "B")
    rules = make_rules_df(spark, ("A", "One"), ("B", "Two"))
    assert "ArrowEvalPython" in physical_plan(categorize(ledger, rules))
    monkeypatch.setattr(matching, bound, 1)
    joined = categorize(ledger, rules)
    assert "ArrowEvalPython" not in physical_plan(joined)
    assert values(joined, "category") == ["Two"]


@pytest.mark.parametrize(
    "name",
    [
        "categorize_with_household_rules",
        "shadowed_rules",
        "categorize_strict",
        "rule_hit_audit",
    ],
)
def test_join_fallback_matches_sql_spec(spark, any_dir, monkeypatch, name):
    monkeypatch.setattr(matching, "MAX_SHIPPED_RULES", -1)
    monkeypatch.setattr(substrings, "SHORT_LIST", 4)
    result = getattr(queries, name)(spark, any_dir)
    assert "ArrowEvalPython" not in physical_plan(result)
    assert_matches_sql(result, specs.load_sql_spec(name), any_dir)


def test_greedy_cover_matches_brute_force(spark, any_dir):
    rows = [
        {**row, "words": brute_force.extract_description_words(row)}
        for row in read_table_rows(any_dir, "ledger")
    ]
    remaining = [row for row in rows if row["category"] == "Uncategorized"]

    def count_words(ledger_rows):
        return Counter(word for row in ledger_rows for word in row["words"])

    total_counts = count_words(rows)
    uncategorized_counts = count_words(remaining)
    expected = []
    for step in range(1, 11):
        counts = count_words(remaining)
        eligible = [
            word
            for word in counts
            if 5 * uncategorized_counts[word] >= 4 * total_counts[word]
        ]
        if not eligible:
            break
        word = max(sorted(eligible), key=counts.get)
        amount = sum(row["amount"] for row in remaining if word in row["words"])
        remaining = [row for row in remaining if word not in row["words"]]
        expected.append((step, word, counts[word], amount, len(remaining)))
    assert values(queries.greedy_rule_cover(spark, any_dir)) == expected


def test_reordered_rules_are_locally_optimal(spark, any_dir):
    labels = brute_force.get_latest_labels(read_table_rows(any_dir, "category_reviews"))
    reviewed = [
        row for row in read_table_rows(any_dir, "ledger") if row["id"] in labels
    ]
    original = brute_force.get_valid_rules(read_table_rows(any_dir, "category_rules"))

    def score(rules):
        return sum(
            brute_force.categorize_row(rules, row) == labels[row["id"]]
            for row in reviewed
        )

    reordered = queries.reorder_rules(spark, any_dir).orderBy("new_position").collect()
    score_before = score(original)
    score_after = score(reordered)
    assert [rule.new_position for rule in reordered] == list(
        range(1, len(original) + 1)
    )
    assert sorted(rule.rule_no for rule in reordered) == [
        rule["rule_no"] for rule in original
    ]
    assert all(
        (rule.score_before, rule.score_after) == (score_before, score_after)
        for rule in reordered
    )
    assert score_after >= score_before
    assert all(score([rule, *reordered]) <= score_after for rule in reordered)
