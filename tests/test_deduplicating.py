from datetime import datetime
from itertools import count

import pytest

from tallyhouse.plans import deduplicating, storing
from tallyhouse.plans.reconciling import ControlTotals
from tallyhouse.sources.stored import CommitLog
from tests.inputs import make_ledger_row, make_df, make_ledger_df, values


@pytest.mark.parametrize("failing_commit", range(3))
def test_remove_duplicates_recovers_from_commit_failure_and_is_idempotent(
    spark, outputs, monkeypatch, failing_commit
):
    ledger = make_ledger_df(
        spark,
        make_ledger_row("2025-01-05", -9, None),
        make_ledger_row("2025-01-05", -9, None, "Home", source="Bank_B"),
        make_ledger_row("2025-01-05", -9, ""),
        make_ledger_row("2025-01-05", -9, None),
        make_ledger_row("2025-01-05", -9, None, household_id=2),
    )
    reviews = [
        {
            "review_id": review_id,
            "transaction_id": transaction_id,
            "reviewed_at": datetime(2025, 3, 1),
        }
        for review_id, transaction_id in [(1, 1), (2, 2), (2, 2), (3, 4), (4, 99)]
    ]
    storing.import_ledger(ledger, outputs)
    deduplicating.save_new_reviews(make_df(spark, "category_reviews", reviews), outputs)

    original_commit = CommitLog.commit
    commit_counter = count()

    def commit_or_fail(log, record):
        if next(commit_counter) == failing_commit:
            raise OSError("stopped")
        original_commit(log, record)

    monkeypatch.setattr(CommitLog, "commit", commit_or_fail)
    with pytest.raises(OSError):
        deduplicating.remove_duplicates(outputs)
    assert deduplicating.remove_duplicates(outputs) == ControlTotals(2, -18)
    assert deduplicating.remove_duplicates(outputs) == ControlTotals(0, 0)

    summary = deduplicating.removal_summary(outputs).orderBy("id")
    assert values(
        summary, "id", "category", "removed_count", "removed_amount", "review_count"
    ) == [
        (1, "Groceries", 2, -18, 3),
        (3, "Groceries", 0, 0, 0),
        (5, "Groceries", 0, 0, 0),
    ]
    removed_df = deduplicating.removed_duplicates_table(outputs).read().orderBy("id")
    assert values(removed_df, "id", "source", "original_id") == [
        (2, "Bank_B", 1),
        (4, "Bank_A", 1),
    ]
    stored_reviews = deduplicating.reviews_table(outputs).read().orderBy("review_id")
    assert values(stored_reviews, "transaction_id") == [1, 1, 1, 99]
