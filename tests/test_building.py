"""Tests for building a stored ledger from synthetic statement files with deliberate errors."""

import csv
import logging
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse import specs
from tallyhouse.errors import (
    InvalidDataError,
    MissingInputError,
    ReconciliationError,
    StepFailedError,
)
from tallyhouse.model import DateWindow
from tallyhouse.plans import building, loading, storing
from tallyhouse.plans.reconciling import ControlTotals, reconcile
from tallyhouse.plans.run_report import run_report_table
from tallyhouse.sources.feeds import DEBIT_CREDIT_FEED, SIGNED_FEED
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.stored import CommitLog, StoredTable
from tests.comparing import assert_matches_sql
from tests.inputs import (
    STATEMENT_FILES,
    make_ledger_row,
    make_ledger_df,
    read_table_rows,
    values,
    write_files,
)

LEDGER = [
    (1, 0, date(2025, 1, 2), Decimal(2000), "WAGES", "income", "Bank_B", "Income"),
    (
        2,
        0,
        date(2025, 1, 3),
        Decimal("-4.50"),
        "TEA ROOM",
        "expense",
        "Bank_A",
        "Eating Out",
    ),
    (
        3,
        0,
        date(2025, 2, 1),
        Decimal(-1200),
        "SOFA, RED",
        "expense",
        "Bank_A",
        "Uncategorized",
    ),
]


@pytest.fixture
def settings(tmp_path):
    input_dir = write_files(tmp_path / "in", STATEMENT_FILES)
    statements = {
        SIGNED_FEED: f"{input_dir}/cards",
        DEBIT_CREDIT_FEED: f"{input_dir}/accounts",
    }
    return building.BuildSettings(
        statements, f"{input_dir}/rules.csv", str(tmp_path), "outputs"
    )


def read_ledger_rows(outputs):
    return sorted(values(outputs.ledger().read().drop("month")))


def read_csv_lines(table):
    files = sorted(Path(table.folders()[0]).glob("*.csv"))
    return [line for file in files for line in file.read_text().splitlines()]


def load(settings, outputs, feed=SIGNED_FEED, **options):
    path = settings.statements[feed]
    return loading.load_statements(outputs.spark, feed, path, outputs.folder, **options)


def test_load_accounts_for_every_input_line(settings, outputs):
    for _ in range(2):
        report = load(settings, outputs)
    assert report == loading.LoadReport(
        5, rejected=1, duplicates=1, outside_window=1, kept=2
    )
    assert sorted(read_csv_lines(outputs.clean("signed_feed"))) == [
        "0,2025-01-03,-4.50,TEA ROOM,expense,Bank_A",
        '0,2025-02-01,-1200.00,"SOFA, RED",expense,Bank_A',
        "household_id,date,amount,description,transaction_type,source",
    ]
    (rejected,) = outputs.table("quarantine/signed_feed").read().collect()
    assert (rejected.reason, Path(rejected.file).name) == ("bad_date", "second.csv")
    assert rejected.raw == {"date": "PENDING", "amount": "-3", "description": "KIOSK"}


def test_strict_load_fails_before_writing_output(settings, outputs):
    with pytest.raises(InvalidDataError, match="PENDING"):
        load(settings, outputs, strict=True)
    assert not Path(outputs.folder).exists()
    assert load(settings, outputs, DEBIT_CREDIT_FEED, strict=True).rejected == 1


def test_combine_requires_one_feed_and_warns_on_missing_feed(settings, outputs, caplog):
    with pytest.raises(InvalidDataError):
        loading.combine_feeds(outputs)
    load(settings, outputs, DEBIT_CREDIT_FEED)
    caplog.clear()
    with caplog.at_level(logging.WARNING):
        assert loading.combine_feeds(outputs) == loading.CombineReport(2, 0)
    assert "signed_feed is missing" in caplog.text

    load(settings, outputs)
    assert loading.combine_feeds(outputs) == loading.CombineReport(3, 1)
    dates = [line.split(",")[1] for line in read_csv_lines(outputs.combined())]
    assert dates == ["date", "2025-01-02", "2025-01-03", "2025-02-01"]


def test_categorize_requires_combined_input_and_rule_file(settings, outputs):
    with pytest.raises(MissingInputError):
        loading.categorize_combined(outputs, settings.rule_file)
    load(settings, outputs)
    loading.combine_feeds(outputs)
    with pytest.raises(MissingInputError):
        loading.categorize_combined(outputs, f"{settings.rule_file}.old")
    report = loading.categorize_combined(outputs, settings.rule_file)
    assert report == loading.CategorizeReport(
        categorized=1, uncategorized=1, unusable_rules=1
    )


def test_invalid_input_or_lossy_write_preserves_existing_ledger(
    spark, outputs, monkeypatch
):
    storing.store_ledger(
        make_ledger_df(spark, make_ledger_row("2025-01-01", -1)), outputs
    )
    original_rows = read_ledger_rows(outputs)
    with pytest.raises(InvalidDataError, match="no transactions"):
        storing.store_ledger(make_ledger_df(spark), outputs)
    with pytest.raises(InvalidDataError, match="'source': 1"):
        storing.store_ledger(
            make_ledger_df(spark, make_ledger_row("2025-01-01", -2, source=None)),
            outputs,
        )

    original_write = StoredTable._write
    monkeypatch.setattr(
        StoredTable,
        "_write",
        lambda table, df, *args: original_write(table, df.limit(0), *args),
    )
    with pytest.raises(ReconciliationError):
        storing.store_ledger(
            make_ledger_df(spark, make_ledger_row("2025-01-01", -3)), outputs
        )
    assert read_ledger_rows(outputs) == original_rows


@pytest.mark.parametrize(
    "found", [ControlTotals(2, Decimal(5)), ControlTotals(1, Decimal("5.01"))]
)
def test_reconciliation_fails_on_one_row_or_one_cent_mismatch(found):
    with pytest.raises(ReconciliationError):
        reconcile(ControlTotals(1, Decimal(5)), found)


def test_build_is_idempotent_and_isolates_data_sets(spark, settings, outputs):
    for _ in range(2):
        report = building.build_ledger(spark, settings)
    early_settings = replace(
        settings, data_set="early", window=DateWindow(end=date(2023, 12, 31))
    )
    building.build_ledger(spark, early_settings)

    store_report = storing.StoreReport(
        3, Decimal("795.50"), date(2025, 1, 2), date(2025, 2, 1)
    )
    assert report == building.BuildReport(
        8,
        rejected=2,
        outside_window=1,
        duplicates=1,
        cross_feed_duplicates=1,
        stored=store_report,
    )
    assert read_ledger_rows(outputs) == LEDGER
    assert values(
        Outputs(spark, early_settings.folder).ledger().read(), "description"
    ) == ["OLD"]
    summary = building.build_summary(outputs.ledger().read()).orderBy("category")
    assert values(summary, "bank_a_count", "bank_b_count") == [(1, 0), (0, 1), (1, 0)]


def test_build_reports_every_completed_step(spark, settings, outputs, monkeypatch):
    jan_2 = date(2025, 1, 2)
    jan_3 = date(2025, 1, 3)
    feb_1 = date(2025, 2, 1)
    expected_steps = [
        (1, "load_signed_feed", 5, 1, 1, 1, 0, 2, 0, Decimal("-1204.50"), jan_3, feb_1),
        (
            2,
            "load_debit_credit_feed",
            3,
            1,
            0,
            0,
            0,
            2,
            0,
            Decimal("1995.50"),
            jan_2,
            jan_3,
        ),
        (3, "combine_feeds", 4, 0, 1, 0, 0, 3, 0, Decimal("795.50"), jan_2, feb_1),
        (
            4,
            "categorize_transactions",
            3,
            0,
            0,
            0,
            0,
            3,
            1,
            Decimal("795.50"),
            jan_2,
            feb_1,
        ),
        (5, "store_ledger", 3, 0, 0, 0, 0, 3, 1, Decimal("795.50"), jan_2, feb_1),
    ]
    building.build_ledger(spark, settings)
    assert sorted(values(run_report_table(outputs).read())) == expected_steps

    def fail_reconciliation(*_):
        raise ReconciliationError("does not add up")

    monkeypatch.setattr(storing, "reconcile", fail_reconciliation)
    missing_path = f"{settings.rule_file}.old"
    failure_cases = {
        0: replace(
            settings, statements={**settings.statements, SIGNED_FEED: missing_path}
        ),
        1: replace(
            settings,
            statements={**settings.statements, DEBIT_CREDIT_FEED: missing_path},
        ),
        3: replace(settings, rule_file=missing_path),
        4: settings,
    }
    for num_completed, failing_settings in failure_cases.items():
        with pytest.raises(StepFailedError, match=expected_steps[num_completed][1]):
            building.build_ledger(spark, failing_settings)
        assert (
            sorted(values(run_report_table(outputs).read()))
            == expected_steps[:num_completed]
        )


def test_build_stops_at_failed_step(spark, settings, outputs):
    with pytest.raises(StepFailedError) as exc_info:
        building.build_ledger(
            spark, replace(settings, rule_file=f"{settings.rule_file}.old")
        )
    assert exc_info.value.step == "categorize_transactions"
    assert not outputs.ledger().version


def test_date_window_without_rows_fails_at_combine_step(spark, settings, caplog):
    with pytest.raises(StepFailedError) as exc_info, caplog.at_level(logging.WARNING):
        building.build_ledger(
            spark, replace(settings, window=DateWindow(date(2030, 1, 1)))
        )
    assert exc_info.value.step == "combine_feeds"
    assert "6 lines are dated outside" in caplog.text


def test_build_parses_each_feed_once_and_matches_rules_after_sorting(
    spark, settings, job_plans
):
    building.build_ledger(spark, settings)
    assert sum(plan.count("$3-$2-$1") for plan in job_plans) == 2
    (rule_matching_plan,) = (plan for plan in job_plans if "ArrowEvalPython" in plan)
    assert "rangepartitioning" not in rule_matching_plan


def test_build_from_edge_case_csv_files_matches_sql_spec(
    spark, awkward_dir, tmp_path, outputs
):
    def write_csv(table, columns, header):
        with (tmp_path / f"{table}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            rows = sorted(
                read_table_rows(awkward_dir, table),
                key=lambda row: row.get("rule_no", 0),
            )
            csv.writer(file).writerows(
                [*header, *([row[c] for c in columns] for row in rows)]
            )
        return file.name

    statements = {
        feed: write_csv(
            feed.name,
            ["household_id", *feed.fields],
            [["household_id", *feed.titles]] if feed.titles else [],
        )
        for feed in (SIGNED_FEED, DEBIT_CREDIT_FEED)
    }
    rules_path = write_csv(
        "category_rules", ["pattern", "category"], [["pattern", "category"]]
    )
    settings = building.BuildSettings(statements, rules_path, str(tmp_path), "outputs")
    building.build_ledger(spark, replace(settings, consolidated=True))
    ledger = outputs.ledger().read().drop("month")
    assert_matches_sql(ledger, specs.load_sql_spec("store_ledger"), awkward_dir)


@pytest.mark.parametrize(
    "change",
    [
        {"statements": {}},
        {"rule_file": ""},
        {"output_folder": ""},
        {"data_set": "../up"},
    ],
)
def test_rejects_invalid_settings(settings, change):
    with pytest.raises(ValueError):
        replace(settings, **change)


def test_rejects_output_inside_input_directory(settings):
    with pytest.raises(ValueError, match="read as inputs"):
        replace(settings, output_folder=settings.statements[SIGNED_FEED])


def test_staged_build_reruns_only_incomplete_or_stale_stages(
    spark, settings, outputs, monkeypatch
):
    def run_build():
        build = building.StagedBuild(spark, settings)
        build.run()
        return values(build.summary().orderBy("stage_no"), "finished_in_attempt")

    def commit_unless_categorized(log, record):
        if "/categorized/" in log._folder.path:
            raise ConnectionError("stopped between writing and committing")
        original_commit(log, record)

    original_commit = CommitLog.commit
    with monkeypatch.context() as patch, pytest.raises(
        StepFailedError, match="categorize"
    ):
        patch.setattr(CommitLog, "commit", commit_unless_categorized)
        run_build()
    assert outputs.categorized().unused_folders()

    assert run_build() == [1, 1, 1, 2, 2]
    assert read_ledger_rows(outputs) == LEDGER
    assert run_build() == [1, 1, 1, 2, 2]

    Path(settings.rule_file).write_text("pattern,category\nsofa,Home\n")
    assert run_build() == [1, 1, 1, 4, 4]
    write_files(
        Path(settings.statements[SIGNED_FEED]), {"third.csv": "9/3/2025,-5,SOFA BED"}
    )
    assert run_build() == [5, 1, 5, 5, 5]
    assert [row[-1] for row in read_ledger_rows(outputs)] == [
        "Income",
        "Uncategorized",
        "Home",
        "Home",
    ]
