"""Tests that sketches and samples stay within their documented error bounds."""

import math
from collections import Counter
from operator import itemgetter
from statistics import mean

import pytest

from tallyhouse.audits.ledger import audit_sample
from tallyhouse.reports import queries
from tallyhouse.sources.tables import read_table
from tests.brute_force import group_rows, is_spend
from tests.inputs import read_table_rows


@pytest.fixture(scope="module", params=["large_dir", "awkward_dir", "empty_dir"])
def data(request):
    data_dir = request.getfixturevalue(request.param)
    rows = [
        {**row, "month": str(row["date"])[:7]}
        for row in read_table_rows(data_dir, "ledger")
    ]
    return data_dir, rows, [row for row in rows if is_spend(row)]


def test_approx_merchant_reach_is_within_five_percent(spark, data):
    data_dir, _, spend_rows = data
    groups = {
        **group_rows(spend_rows, lambda row: (row["category"], row["month"])),
        **group_rows(spend_rows, lambda row: (row["category"], row["month"][:4])),
        **group_rows(spend_rows, lambda row: (row["category"], "all")),
    }
    actual = queries.approx_merchant_reach(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for category, period, count, *estimates in actual:
        rows = groups[category, period]
        assert count == len(rows)
        for column, estimate in zip(("description", "household_id"), estimates):
            exact_count = len({row[column] for row in rows} - {None})
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, data):
    data_dir, _, spend_rows = data
    groups = group_rows(spend_rows, lambda row: (row["month"], row["category"]))
    actual = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for month, category, count, *estimates in actual:
        amounts = sorted(abs(row["amount"]) for row in groups[month, category])
        assert count == len(amounts)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = (quantile - 0.002) * count - 1
            max_rank = (quantile + 0.002) * count + 1
            assert (
                estimate
                in amounts[max(math.ceil(min_rank) - 1, 0) : math.floor(max_rank)]
            )


def test_approx_frequent_merchants_includes_all_frequent_and_excludes_rare(spark, data):
    data_dir, _, spend_rows = data
    counts = Counter(
        row["description"] for row in spend_rows if row["description"] is not None
    )
    total = counts.total()
    actual = queries.approx_frequent_merchants(spark, data_dir).collect()
    assert {name for name in counts if counts[name] >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for merchant, estimate, total_count in actual:
        assert total_count == total
        assert abs(estimate - counts[merchant]) <= 0.001 * total <= counts[merchant]


def test_stratified_sample_is_uniform_weighted_and_deterministic(spark, data):
    data_dir, rows, _ = data
    ledger = read_table(spark, data_dir, "ledger")
    sample = audit_sample(ledger).collect()
    assert set(sample) == set(audit_sample(ledger.repartition(5, "amount")).collect())

    strata, sampled = (
        group_rows(records, itemgetter("month", "category"))
        for records in (rows, sample)
    )
    assert sampled.keys() == strata.keys()
    relative_ranks = []
    for stratum, stratum_rows in strata.items():
        ids, size = sorted(row["id"] for row in stratum_rows), len(stratum_rows)
        assert (
            len({row.id for row in sampled[stratum]})
            == len(sampled[stratum])
            == min(20, size)
        )
        assert {row[-2:] for row in sampled[stratum]} == {(size, size / min(20, size))}
        relative_ranks += [(ids.index(row.id) + 0.5) / size for row in sampled[stratum]]
    assert not relative_ranks or abs(mean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )
