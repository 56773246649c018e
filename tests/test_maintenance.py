"""Tests for updating, exporting and publishing a stored ledger."""

import csv
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tallyhouse.errors import MissingInputError
from tallyhouse.operators.cleaning import parse_lines
from tallyhouse.plans import correcting, merging, publishing, storing
from tallyhouse.plans.monthly_totals import MonthlyTotals
from tallyhouse.rules.reviews import review_outcomes
from tallyhouse.sources.feeds import SIGNED_FEED
from tallyhouse.sources.stored import CommitLog
from tallyhouse.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.inputs import (
    make_card_lines,
    make_ledger_row,
    make_df,
    make_ledger_df,
    count_parquet_rows,
    make_rules_df,
    values,
)


@pytest.fixture
def books(spark, outputs):
    ledger = make_ledger_df(
        spark,
        make_ledger_row("2025-01-10", -1, "VET", "Gifts", id=10),
        make_ledger_row("2025-02-10", -2, None, "Uncategorized", id=20),
        make_ledger_row("2025-02-20", -3, "VET", None, id=30),
    )
    storing.import_ledger(ledger, outputs)
    return outputs


@pytest.fixture
def rules(spark):
    return make_rules_df(spark, ("VET", "Pets"))


@pytest.fixture
def statement(spark):
    lines = make_card_lines(
        ("10/2/2025", "-2", " "), ("25/2/2025", "-4", "vet"), ("soon", "-5", "VET")
    )
    return parse_lines(make_df(spark, "signed_feed", lines), SIGNED_FEED)


def make_reviews_df(spark, *reviews):
    rows = [
        dict(
            review_id=n,
            transaction_id=id_,
            reviewed_at=datetime(2025, 3, day),
            category=label,
        )
        for n, (id_, day, label) in enumerate(reviews)
    ]
    return make_df(spark, "category_reviews", rows)


def read_ledger_rows(outputs):
    return sorted(values(outputs.ledger().read(), "id", "amount", "category"))


def test_merge_is_atomic_and_idempotent(books, statement, rules, monkeypatch):
    def raise_connection_error(_):
        raise ConnectionError

    rows_before = read_ledger_rows(books)
    files_before = books.ledger().read().inputFiles()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(merging, "adds_up_to", lambda *_: raise_connection_error)
        merging.merge_statements(statement, rules, books)
    assert read_ledger_rows(books) == rows_before

    assert list(merging.merge_statements(statement, rules, books)) == [31]
    assert list(merging.merge_statements(statement, rules, books)) == []
    assert read_ledger_rows(books) == [*rows_before, (31, -4, "Pets")]
    assert set(files_before) < set(books.ledger().read().inputFiles())
    assert values(books.table("quarantine/new_statements").read(), "raw_value") == [
        "soon"
    ]


def test_restatement_replaces_period_without_reusing_ids(
    spark, books, statement, rules
):
    merging.restate_periods(statement, rules, books)
    assert read_ledger_rows(books) == [
        (10, -1, "Gifts"),
        (31, -2, "Uncategorized"),
        (32, -4, "Pets"),
    ]
    merging.restate_periods(statement, make_rules_df(spark, ("VET", "Care")), books)
    assert read_ledger_rows(books) == [
        (10, -1, "Gifts"),
        (33, -2, "Uncategorized"),
        (34, -4, "Care"),
    ]


@pytest.mark.parametrize("commits_first", [False, True])
def test_restatement_retry_is_idempotent(
    books, statement, rules, monkeypatch, commits_first
):
    def fail_on_ledger_commit(log, record):
        is_ledger = log._folder.path.endswith("/ledger/commits")
        if commits_first or not is_ledger:
            original_commit(log, record)
        if is_ledger:
            raise ConnectionError

    original_commit = CommitLog.commit
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(CommitLog, "commit", fail_on_ledger_commit)
        merging.restate_periods(statement, rules, books)
    summary = merging.restate_periods(statement, rules, books)
    assert read_ledger_rows(books) == [
        (10, -1, "Gifts"),
        (31, -2, "Uncategorized"),
        (32, -4, "Pets"),
    ]
    assert values(summary) == [(1, "Bank_A", "2025-02", 0, 2, 2, -5, -6)]


def test_incremental_updates_write_only_changed_rows(spark, outputs, rules):
    ledger = make_ledger_df(
        spark, *(make_ledger_row("2025-01-01", -1, household_id=n) for n in range(50))
    )
    storing.import_ledger(ledger, outputs)
    correcting.apply_reviews(make_reviews_df(spark, (7, 1, "Pets")), outputs)
    assert count_parquet_rows(outputs.path("ledger")) == 50 + 1

    feed = make_df(spark, "signed_feed", make_card_lines(("1/1/2025", "-2", "VET")))
    merging.restate_periods(parse_lines(feed, SIGNED_FEED), rules, outputs)
    assert (
        outputs.ledger().read().count(),
        count_parquet_rows(outputs.path("ledger")),
    ) == (50, 51 + 2)

    MonthlyTotals(outputs).recount(ledger)
    MonthlyTotals(outputs).add_transactions(
        make_ledger_df(spark, make_ledger_row("2025-01-02", -4)), 1
    )
    assert count_parquet_rows(outputs.path("monthly_totals")) == 50 + 1


def test_month_partition_files_are_sorted_by_household(spark, outputs, small_dir):
    storing.import_ledger(read_table(spark, small_dir, "ledger"), outputs)
    files = Path(outputs.path("ledger")).rglob("*.parquet")
    household_ids_per_file = [
        pq.ParquetFile(file).read()["household_id"].to_pylist() for file in files
    ]
    assert household_ids_per_file and all(
        ids == sorted(ids) for ids in household_ids_per_file
    )


def test_merge_and_restatement_require_existing_ledger(outputs, statement, rules):
    for job in (merging.merge_statements, merging.restate_periods):
        with pytest.raises(MissingInputError):
            job(statement, rules, outputs)


def test_applies_latest_review_and_quarantines_unmatched_reviews(spark, books):
    reviews = make_reviews_df(
        spark,
        (10, 1, "Home"),
        (10, 2, None),
        (30, 2, "Home"),
        (30, 2, "Sport"),
        (99, 1, "Home"),
    )
    january_files = books.ledger().read(["2025-01"]).inputFiles()
    for changed in (True, False):
        assert values(correcting.apply_reviews(reviews, books), "id", "changed") == [
            (30, changed)
        ]
    assert read_ledger_rows(books) == [
        (10, -1, "Gifts"),
        (20, -2, "Uncategorized"),
        (30, -3, "Sport"),
    ]
    assert values(books.table("quarantine/reviews").read(), "transaction_id") == [99]
    assert books.ledger().read(["2025-01"]).inputFiles() == january_files


def test_recategorize_preserves_reviews_and_is_idempotent(spark, books, rules):
    reviews = make_reviews_df(spark, (10, 1, "Gifts"))
    changes = correcting.recategorize(rules, reviews, books)
    assert correcting.recategorize(rules, reviews, books).isEmpty()
    assert values(changes, "id", "old_category", "new_category", "rule_no") == [
        (30, None, "Pets", 1)
    ]
    assert read_ledger_rows(books) == [
        (10, -1, "Gifts"),
        (20, -2, "Uncategorized"),
        (30, -3, "Pets"),
    ]


def test_monthly_totals_ignore_replayed_batches_and_drop_empty_groups(spark, books):
    ledger = books.ledger().read()
    MonthlyTotals(books).recount(ledger)
    corrections = review_outcomes(ledger, make_reviews_df(spark, (30, 1, "Pets")))
    for _ in range(2):
        totals = MonthlyTotals(books)
        totals.add_transactions(
            make_ledger_df(spark, make_ledger_row("2025-02-01", -4, category="Pets")), 1
        )
        totals.move_categories(corrections, 1)
    assert sorted(values(totals.read().drop("household_id"))) == [
        ("2025-01", "Gifts", 1, -1),
        ("2025-02", "Pets", 2, -7),
        ("2025-02", "Uncategorized", 1, -2),
    ]


def test_export_is_chronological_and_round_trips(
    spark, awkward_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    ledger = read_table(spark, awkward_dir, "ledger")
    storing.export_ledger(ledger.limit(5), str(tmp_path))
    export = storing.export_ledger(ledger, str(tmp_path))
    assert_same_rows(export.read().collect(), ledger.collect())

    exported_keys = []
    for path in sorted(Path(export.folders()[0]).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            exported_keys += [
                (int(row["household_id"]), row["date"]) for row in csv.DictReader(file)
            ]
    assert exported_keys == sorted(
        (row.household_id, str(row.date)) for row in ledger.collect()
    )


def test_failed_refresh_preserves_published_panels(spark, books):
    publishing.refresh_dashboard(books.ledger().path, books)
    digest_before = publishing.dashboard_digest(
        publishing.read_dashboard(books)
    ).collect()
    failing_panel = spark.range(1).select(
        raise_error(lit("lost")).cast("int").alias("value")
    )
    with pytest.raises(PySparkException):
        publishing.publish_panels(
            {"overview_kpis": spark.range(1), "top_merchants": failing_panel}, books
        )
    panels_after = publishing.read_dashboard(books)
    assert len(panels_after) == 7
    assert_same_rows(publishing.dashboard_digest(panels_after).collect(), digest_before)


@pytest.mark.parametrize(
    "job", [publishing.refresh_dashboard, publishing.publish_analysis]
)
def test_publishing_requires_committed_ledger(spark, outputs, job):
    def raise_connection_error(_):
        raise ConnectionError

    with pytest.raises(MissingInputError):
        job(outputs.ledger().path, outputs)
    with pytest.raises(ConnectionError):
        outputs.ledger().replace(
            make_ledger_df(spark, make_ledger_row("2025-01-01", -1)),
            check=raise_connection_error,
        )
    with pytest.raises(MissingInputError):
        job(outputs.ledger().path, outputs)
