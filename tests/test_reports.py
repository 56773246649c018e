"""Tests for the reports, using a small ledger with hand-computed expected results."""

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.operators.grouping import filter_latest_months
from tallyhouse.reports import (
    analysis,
    cash_flow,
    explorer,
    merchants,
    queries,
    spending,
    summaries,
)
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.inputs import make_ledger_row, make_ledger_df, values


@pytest.fixture(scope="module")
def ledger(spark):
    return make_ledger_df(
        spark,
        make_ledger_row("2025-01-05", 1000, "PAY", "Income"),
        make_ledger_row("2025-01-06", -300, "LANDLORD", "Housing"),
        make_ledger_row("2025-01-07", -50, "MART A"),
        make_ledger_row("2025-01-08", -50, "MART B"),
        make_ledger_row("2025-01-09", 50, "MART A"),
        make_ledger_row("2025-02-10", -200, "TO SAVINGS", "Transfer"),
        make_ledger_row("2025-03-03", -100, "MYSTERY", "Uncategorized"),
        make_ledger_row("2025-05-01", 500, "PAY", "Income"),
        make_ledger_row("2025-05-02", -25, "PAY CLAWBACK", "Income"),
        make_ledger_row("2025-05-03", -100, "MART C"),
        make_ledger_row("2025-06-01", 0, "CARD CHECK", "Uncategorized"),
    )


def test_monthly_category_spend(ledger):
    assert values(spending.monthly_category_spend(ledger, by=())) == [
        ("2025-06", "Uncategorized", 0, 0, None),
        ("2025-05", "Groceries", -100, -100, 100),
        ("2025-03", "Uncategorized", -100, -100, 100),
        ("2025-01", "Housing", -300, -400, 75),
        ("2025-01", "Groceries", -100, -400, 25),
    ]


def test_trends_skip_missing_months_and_keep_transfer_only_months(ledger):
    assert values(cash_flow.monthly_trends(ledger, by=())) == [
        ("2025-06", 0, 0, 125, -100, 0),
        ("2025-05", 125, 500, 100, 25, 375),
        ("2025-03", 100, 0, 0, None, -100),
        ("2025-02", 0, 0, 400, -100, 0),
        ("2025-01", 400, 1050, None, None, 650),
    ]


def test_latest_months_filter_preserves_previous_month_expenses(ledger):
    recent = filter_latest_months(cash_flow.monthly_trends(ledger), 2)
    assert values(recent, "month", "prev_month_expenses") == [
        ("2025-06", 125),
        ("2025-05", 100),
    ]


def test_savings(ledger):
    assert values(cash_flow.monthly_savings(ledger, by=())) == [
        ("2025-05", 500, 125, 375, 75),
        ("2025-01", 1050, 400, 650, 61.9),
    ]
    assert values(cash_flow.savings_series(ledger, ["2025-05"], by=())) == [
        ("2025-01", 650, 61.9)
    ]
    assert cash_flow.savings_series(ledger).count() == 2


def test_overview_averages_reported_monthly_savings_rates(ledger):
    assert values(cash_flow.overview(ledger, by=())) == [(5, 125, 310, 185, 68.45)]


def test_top_merchants_break_ties_by_name(ledger):
    assert values(merchants.top_merchants(ledger, n=2, by=())) == [
        ("Groceries", "MART C", 1, -100, 1),
        ("Groceries", "MART A", 1, -50, 2),
        ("Housing", "LANDLORD", 1, -300, 1),
    ]


def test_category_min_and_max_compare_absolute_values_and_keep_sign(ledger):
    assert values(summaries.category_stats(ledger, by=())) == [
        ("Housing", 1, -300, -300, -300, -300),
        ("Groceries", 4, -150, -37.5, -50, -100),
        ("Uncategorized", 2, -100, -50, 0, -100),
        ("Income", 3, 1475, 1475 / 3, -25, 1000),
    ]


def test_drill_down_by_month_or_category(ledger):
    january = spending.month_breakdown(ledger, "2025-01", by=()).drop("month")
    assert sorted(values(january)) == [("Groceries", 100, 25), ("Housing", 300, 75)]
    assert values(merchants.category_merchants(ledger, "Housing"), "merchant") == [
        "LANDLORD"
    ]


def test_category_pivot_preserves_total_spend(ledger):
    pivot = spending.category_pivot(ledger, ["Housing", "Fuel & Fares"], by=())
    assert pivot.columns == ["month", "housing", "fuel_fares", "other"]
    assert min(values(pivot)) == ("2025-01", 300, 0, 100)
    with pytest.raises(ValueError, match="distinct column names"):
        spending.category_pivot(ledger, ["Pets", "pets"])


@pytest.mark.parametrize(
    "report",
    [
        analysis.analysis_report,
        cash_flow.pay_cycle_spend,
        explorer.filter_options,
        merchants.top_uncategorized,
        spending.category_rank_by_month,
        spending.rolling_spend,
        summaries.category_breakdown,
        summaries.category_coverage,
        summaries.net_totals,
        summaries.profile,
    ],
)
def test_ungrouped_report_does_not_require_household_id(ledger, report):
    ungrouped = report(ledger.drop("household_id"), by=())
    assert_same_rows(ungrouped.collect(), report(ledger).drop("household_id").collect())


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (
            queries.monthly_category_spend,
            lambda row: (month_descending_key(row), row.category_total),
        ),
        (queries.monthly_trends, lambda row: month_descending_key(row)),
        (queries.monthly_savings, lambda row: month_descending_key(row)),
        (queries.top_merchants, lambda row: (row.category, row.merchant_rank)),
        (queries.category_stats, lambda row: row.total_amount),
    ],
)
def test_rows_are_sorted_within_each_household(spark, small_dir, query, order):
    rows_by_household = brute_force.group_rows(
        query(spark, small_dir).collect(), lambda row: row[0]
    )
    assert all(rows == sorted(rows, key=order) for rows in rows_by_household.values())


def month_descending_key(row) -> int:
    return -int(row.month.replace("-", ""))


def test_sql_binds_parameters_and_preserves_sort_order(ledger):
    statement = """
        WITH mine AS (SELECT * FROM transactions WHERE category = :name)
        SELECT id FROM mine ORDER BY id DESC;
    """
    assert values(explorer.run_sql(ledger, statement, {"name": "Groceries"})) == [
        10,
        5,
        4,
        3,
    ]
    assert values(explorer.run_sql(ledger, statement, {"name": "' OR ''='"})) == []


@pytest.mark.parametrize(
    "statement",
    [
        "DESCRIBE transactions",
        "EXPLAIN SELECT id FROM transactions",
        "SHOW COLUMNS IN transactions",
        "SELECT 'a; -- b' FROM transactions; -- note",
    ],
)
def test_read_only_sql_is_allowed(ledger, statement):
    assert explorer.run_sql(ledger, statement).collect()


@pytest.mark.parametrize(
    "statement",
    [
        "FROM transactions INSERT OVERWRITE DIRECTORY '{target}' USING csv SELECT id",
        "SELECT 1; DROP VIEW transactions",
        "EXECUTE IMMEDIATE 'DROP VIEW transactions'",
        "BEGIN DROP VIEW transactions; END",
        "SELECT nothing FROM transactions",
        "DROP VIEW transactions",
        "SET spark.sql.shuffle.partitions = 99",
        "INSERT OVERWRITE DIRECTORY '{target}' USING csv SELECT 1",
        "WITH one AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{target}' USING csv TABLE one",
    ],
)
def test_invalid_or_mutating_sql_is_rejected_without_side_effects(
    spark, ledger, tmp_path, statement
):
    with pytest.raises(AnalysisException):
        explorer.run_sql(ledger, statement.format(target=tmp_path / "out"))
    assert spark.table("transactions").count() == ledger.count()
    assert spark.conf.get("spark.sql.shuffle.partitions") != "99"
    assert not (tmp_path / "out").exists()
