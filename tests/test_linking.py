from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import array, col, explode, floor, format_string, lit

from tallyhouse.linking import households, queries
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.inputs import (
    make_ledger_row,
    make_df,
    make_ledger_df,
    read_table_rows,
    values,
)


def most_frequent(counts: Counter, names=None):
    return max(sorted(counts if names is None else names), key=counts.get)


def test_merchant_groups_match_brute_force(spark, any_dir):
    counts = Counter(
        filter(None, map(brute_force.name_of, read_table_rows(any_dir, "ledger")))
    )
    long_names = [name for name in counts if len(name) >= 8]
    edges = [
        pair[:2]
        for pair in brute_force.find_pairs_within_distance(long_names, long_names, 1)
    ]
    expected = [
        (name, counts[name], most_frequent(counts, component), len(component))
        for name, component in brute_force.find_connected_components(
            counts, edges
        ).items()
    ]
    assert_same_rows(queries.merchant_groups(spark, any_dir).collect(), expected)


def test_nearest_known_merchants_match_brute_force(spark, any_dir):
    rows = [
        (brute_force.name_of(row), row["category"])
        for row in read_table_rows(any_dir, "ledger")
    ]
    rows = [row for row in rows if len(row[0]) >= 8 and row[1] not in (None, "Income")]
    uncategorized_counts = Counter(
        name for name, category in rows if category == "Uncategorized"
    )
    known_merchants = brute_force.group_rows(
        [row for row in rows if row[1] != "Uncategorized"], lambda r: r[0]
    )
    pairs = brute_force.find_pairs_within_distance(
        uncategorized_counts, known_merchants, 2
    )
    expected = []
    for name, candidates in brute_force.group_rows(pairs, lambda pair: pair[0]).items():
        best_match = min(
            candidates,
            key=lambda pair: (pair[2], -len(known_merchants[pair[1]]), pair[1]),
        )
        category = most_frequent(
            Counter(category for _, category in known_merchants[best_match[1]])
        )
        expected.append((*best_match, category, uncategorized_counts[name]))
    assert_same_rows(queries.nearest_known_merchant(spark, any_dir).collect(), expected)


def find_household_components_by_brute_force(ledger, accounts):
    edges = {
        frozenset((row["household_id"], account["household_id"]))
        for row in ledger
        for number in brute_force.tokenize(
            row["description"], "0123456789".__contains__
        )
        for account in accounts
        if row["amount"] < 0
        and len(number) == 10
        and number == account["account_number"]
    }
    edges = [edge for edge in edges if len(edge) == 2]
    components = brute_force.find_connected_components(
        {row["household_id"] for row in ledger + accounts}, edges
    )
    return [
        (
            household_id,
            min(component),
            len(component),
            sum(household_id in edge for edge in edges),
        )
        for household_id, component in components.items()
    ]


def test_household_components_match_brute_force(spark, any_dir):
    expected = find_household_components_by_brute_force(
        *(read_table_rows(any_dir, n) for n in ("ledger", "accounts"))
    )
    assert_same_rows(queries.linked_households(spark, any_dir).collect(), expected)


@pytest.mark.parametrize(("max_partners", "counted"), [(1, 8), (3, 8), (1, 1)])
def test_components_are_exact_when_many_households_share_account_numbers(
    spark, monkeypatch, max_partners, counted
):
    monkeypatch.setattr(households, "MAX_COUNTED_NUMBERS", counted)
    rng = Random(max_partners)

    def random_account_number() -> str:
        return f"{rng.randrange(rng.choice([4, 60])):010d}"

    def random_household() -> dict:
        return {"household_id": rng.randrange(90)}

    ledger = [
        make_ledger_row(
            "2025-01-01", -1, f"TO {random_account_number()}", **random_household()
        )
        for _ in range(90)
    ]
    accounts = [
        {"account_number": random_account_number(), **random_household()}
        for _ in range(90)
    ]
    actual = households.find_household_circles(
        make_ledger_df(spark, *ledger),
        make_df(spark, "accounts", accounts),
        max_partners,
    )
    assert_same_rows(
        actual.collect(), find_household_components_by_brute_force(ledger, accounts)
    )


def test_placeholder_account_number_is_not_expanded_into_pairs(spark):
    """Materializing every edge between these households would produce ten billion rows."""
    all_households = spark.range(100_000).select(col("id").alias("household_id"))
    ledger = all_households.withColumns(
        {"amount": lit(-1), "description": lit("TO 0000000000")}
    )
    accounts = all_households.withColumn("account_number", lit("0000000000"))
    actual = (
        households.find_household_circles(ledger, accounts)
        .drop("household_id")
        .distinct()
    )
    assert values(actual) == [(0, 100_000, 99_999)]


def test_groups_sharing_a_placeholder_account_are_not_cross_joined(spark, monkeypatch):
    def record_pair_count(pairs, *args):
        pair_counts.append(pairs.count())
        return original_count_outside(pairs, *args)

    pair_counts = []
    original_count_outside = households._count_outside_sides
    monkeypatch.setattr(households, "_count_outside_sides", record_pair_count)
    group_account = format_string("%010d", floor(col("id") / 17) + 1)
    account_numbers = spark.range(17_000).select(
        "id", explode(array(lit("0" * 10), group_account))
    )
    ledger = account_numbers.toDF("household_id", "description").withColumn(
        "amount", lit(-1)
    )
    actual = households.find_household_circles(
        ledger, account_numbers.toDF("household_id", "account_number")
    )
    assert values(actual.drop("household_id").distinct()) == [(0, 17_000, 16_999)]
    assert sum(pair_counts) <= 17_000 * (2 + 2 * 17 + 1)
