"""Tests for shuffle volume, output size and rows per task. All transactions are synthetic."""

import gzip
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, nullif

from tallyhouse.audits.ledger import stored_duplicates
from tallyhouse.operators import frames, joins
from tallyhouse.operators.cleaning import parse_lines
from tallyhouse.plans import building, correcting, deduplicating, merging, storing
from tallyhouse.reports.spending import spend_cube
from tallyhouse.rules.reviews import review_outcomes
from tallyhouse.sources.feeds import SIGNED_FEED
from tests.comparing import assert_same_rows, physical_plan
from tests.inputs import (
    DEFAULT_RECEIVED_AT,
    STATEMENT_FILES,
    make_card_lines,
    make_ledger_row,
    make_df,
    make_ledger_df,
    make_rules_df,
    values,
    write_files,
)

NUM_ROWS = 2000


def find_shuffle_partitionings(plan: str) -> list[str]:
    return re.findall(r"Exchange (\w+)partitioning", plan)


def test_staged_build_gzips_stages_and_combines_in_one_shuffle(
    spark, tmp_path, job_plans
):
    input_dir = write_files(tmp_path / "in", STATEMENT_FILES)
    Path(input_dir, "cards/third.csv.gz").write_bytes(
        gzip.compress(b"9/3/2025,-5,SOFA BED\n")
    )
    statements = {SIGNED_FEED: f"{input_dir}/cards"}
    settings = building.BuildSettings(
        statements, f"{input_dir}/rules.csv", str(tmp_path)
    )
    build = building.StagedBuild(spark, settings)
    build.run()
    assert values(build.summary(), "row_count") == [3, 3, 3, 3]
    assert {file.suffix for file in Path(settings.folder).rglob("part-*.csv*")} == {
        ".gz"
    }
    (combine_plan,) = (plan for plan in job_plans if "cross_feed_duplicates" in plan)
    assert find_shuffle_partitionings(combine_plan) == ["range"]


def count_shuffled_rows(spark) -> int:
    """Return the total shuffle records written since the ``counting`` fixture was set up."""
    context = spark.sparkContext
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    status_store = context._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(context.getLocalProperty("spark.jobGroup.id"))
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_stage_ids
    )


@pytest.fixture
def books(spark, outputs):
    entries = (
        make_ledger_row("2025-01-10", -1, "VET", "Pets", household_id=n)
        for n in range(NUM_ROWS)
    )
    ledger = make_ledger_df(
        spark, *entries, make_ledger_row("2025-01-10", -1, "VET", "Gifts")
    )
    storing.import_ledger(ledger, outputs)
    return outputs


@pytest.fixture
def counting(spark, books, configure):
    """Track shuffled rows in a job group, with auto-broadcast disabled to simulate large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", books.folder)
    yield
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture
def reviews(spark):
    review = {
        "review_id": 1,
        "transaction_id": 7,
        "reviewed_at": DEFAULT_RECEIVED_AT,
        "category": "Home",
    }
    return make_df(spark, "category_reviews", [review])


@pytest.mark.parametrize("words", [1, 2**20])
@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_bloom_filter_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, how, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(-200, 200).select(
        "id", nullif(col("id") % 150, lit(5)).alias("key")
    )
    lookup = df.filter("id % 15 = 5").select(
        col("key").cast("int"), col("id").alias("value")
    )
    expected = joins.skew_safe_join(df, lookup, ["key"], how).collect()
    assert_same_rows(
        joins.bloom_filter_join(df, lookup, ["key"], how).collect(), expected
    )


def test_recategorize_shuffles_only_changed_rows(spark, books, reviews, counting):
    changes = correcting.recategorize(
        make_rules_df(spark, ("VET", "Pets")), reviews, books
    )
    assert values(changes, "id") == [NUM_ROWS + 1]
    assert values(books.ledger().read(), "category") == ["Pets"] * (NUM_ROWS + 1)
    assert 0 < count_shuffled_rows(spark) < NUM_ROWS / 10


@pytest.fixture
def statement(spark):
    lines = make_card_lines(
        *(("10/1/2025", f"-{n}", "VET") for n in range(1, NUM_ROWS + 1))
    )
    return parse_lines(make_df(spark, "signed_feed", lines), SIGNED_FEED)


def test_merge_shuffles_each_line_once(spark, books, statement, counting, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", NUM_ROWS // 8)
    new_ids = merging.merge_statements(statement, make_rules_df(spark), books)
    assert NUM_ROWS <= count_shuffled_rows(spark) < 1.1 * NUM_ROWS
    inserted = books.ledger().read().filter(col("id") >= new_ids.start).orderBy("id")
    assert values(inserted, "id", "amount") == list(
        zip(new_ids, range(-NUM_ROWS, -1), strict=True)
    )


def test_large_review_batch_shuffles_only_reviewed_rows(
    spark, books, reviews, counting, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_LISTED_VALUES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert values(correcting.apply_reviews(reviews, books), "id", "changed") == [
        (7, True)
    ]
    assert values(books.ledger().read().filter("category = 'Home'"), "id") == [7]
    assert 0 < count_shuffled_rows(spark) < NUM_ROWS / 10


def test_restatement_shuffles_each_line_once_without_reshuffling_on_read(
    spark, books, statement, counting
):
    summary = merging.restate_periods(statement, make_rules_df(spark), books)
    assert values(summary, "removed_count", "added_count") == [(2, NUM_ROWS)]
    assert books.ledger().read().count() == 2 * NUM_ROWS - 1
    assert NUM_ROWS <= count_shuffled_rows(spark) < 1.1 * NUM_ROWS


@pytest.fixture
def dealt_first(books, monkeypatch):
    """Return a check that a report repartitions the ledger across enough tasks before aggregating."""
    monkeypatch.setattr(frames, "ROWS_PER_TASK", NUM_ROWS // 10)

    def repartitions_before_aggregating(report_fn) -> bool:
        downstream, _, upstream = physical_plan(
            report_fn(books.ledger().read())
        ).rpartition("Exchange")
        return (
            "Aggregate" in downstream
            and "Aggregate" not in upstream
            and ", 12), REPARTITION" in upstream
        )

    return repartitions_before_aggregating


def test_deduplication_shuffles_ledger_once(spark, books, counting):
    assert deduplicating.remove_duplicates(books).rows == 1
    assert sum(values(deduplicating.removal_summary(books), "removed_count")) == 1
    assert NUM_ROWS <= count_shuffled_rows(spark) < 1.1 * NUM_ROWS


def test_incremental_batches_do_not_shuffle_ledger(
    spark, books, statement, reviews, counting
):
    ledger = books.ledger().read()
    assert values(review_outcomes(ledger, reviews), "id", "new_category") == [
        (7, "Home")
    ]
    new_transactions = merging.find_new_transactions(
        statement, merging.affected_months_filter(statement)(ledger)
    )
    assert sorted(values(new_transactions, "amount")) == list(range(-NUM_ROWS, -1))
    assert NUM_ROWS <= count_shuffled_rows(spark) < 1.1 * NUM_ROWS


def test_stored_duplicates_repartitions_before_aggregating(dealt_first):
    assert dealt_first(stored_duplicates)


def test_spend_cube_repartitions_before_aggregating(dealt_first, books):
    assert dealt_first(spend_cube)
    assert (
        find_shuffle_partitionings(physical_plan(spend_cube(books.ledger().read())))
        == ["hash"] * 3
    )
