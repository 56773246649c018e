from datetime import datetime, timedelta, timezone

from tallyhouse.plans.history import CategoryHistory
from tests.inputs import (
    make_ledger_row,
    make_df,
    make_ledger_df,
    count_parquet_rows,
    values,
)

MARCH, APRIL, MAY, JUNE = (datetime(2025, month, 1) for month in range(3, 7))


def make_reviews_df(spark, *reviews):
    columns = ("review_id", "transaction_id", "reviewed_at", "category")
    return make_df(
        spark, "category_reviews", [dict(zip(columns, review)) for review in reviews]
    )


def get_validity_periods(history, transaction_id):
    periods = history.read().filter(f"id = {transaction_id}").orderBy("version")
    return values(periods, "version", "category", "valid_from", "valid_to", "review_id")


def test_late_arriving_review_updates_adjacent_validity_periods(spark, outputs):
    history = CategoryHistory(outputs)
    history.add_transactions(
        make_ledger_df(spark, *[make_ledger_row("2025-01-05", -9)] * 50)
    )
    history.add_reviews(
        make_reviews_df(spark, (1, 1, APRIL, "Groceries"), (2, 1, JUNE, "Home"))
    )
    assert get_validity_periods(history, 1) == [
        (1, "Groceries", None, JUNE, None),
        (2, "Home", JUNE, None, 2),
    ]

    history.add_reviews(
        make_reviews_df(spark, (3, 1, MARCH, "Pets"), (4, 1, MAY, "Home"))
    )
    assert get_validity_periods(history, 1) == [
        (1, "Groceries", None, MARCH, None),
        (2, "Pets", MARCH, APRIL, 3),
        (3, "Groceries", APRIL, MAY, 1),
        (4, "Home", MAY, None, 4),
    ]

    rows_written = count_parquet_rows(outputs.path("category_history/periods"))
    for _ in range(2):
        history.add_reviews(
            make_reviews_df(spark, (5, 1, MARCH, None), (5, 1, MARCH, None))
        )
    assert get_validity_periods(history, 1) == [
        (1, "Groceries", None, MAY, None),
        (2, "Home", MAY, None, 4),
    ]
    assert (
        count_parquet_rows(outputs.path("category_history/periods")) == rows_written + 4
    )


def test_ledger_as_of_applies_reviews_that_arrived_before_their_transaction(
    spark, outputs
):
    rows = [
        make_ledger_row("2025-01-05", -9, category=None),
        make_ledger_row("2025-02-05", -3),
    ]
    history = CategoryHistory(outputs)
    history.add_reviews(
        make_reviews_df(spark, (1, 1, APRIL, "Pets"), (2, 1, MAY, None))
    )
    for _ in range(2):
        history.add_transactions(make_ledger_df(spark, rows[0]))
    current_ledger = make_ledger_df(spark, {**rows[0], "category": "Home"}, rows[1])

    def get_categories_as_of(timestamp):
        return values(
            history.ledger_as_of(current_ledger, timestamp).orderBy("id"), "category"
        )

    assert get_categories_as_of(APRIL) == ["Pets", "Groceries"]
    for timestamp in (MARCH, MAY, APRIL.replace(tzinfo=timezone(timedelta(hours=1)))):
        assert get_categories_as_of(timestamp) == [None, "Groceries"]
