from datetime import date, timedelta
from random import Random

import pytest

from tallyhouse.errors import ReconciliationError
from tallyhouse.linking import cancelling
from tests.inputs import make_ledger_row, make_ledger_df, values


def match_refunds_sequentially(rows):
    """Match each refund, in date order, to the latest unmatched purchase of the same item."""
    unmatched_purchases = [row for row in rows if row["amount"] < 0]
    pairs = []
    for refund in sorted(
        (r for r in rows if r["amount"] > 0), key=lambda r: (r["date"], r["id"])
    ):
        candidates = [
            row
            for row in unmatched_purchases
            if (row["description"], -row["amount"])
            == (refund["description"], refund["amount"])
            and 0 <= (refund["date"] - row["date"]).days <= 90
        ]
        if candidates:
            latest_purchase = max(candidates, key=lambda row: (row["date"], row["id"]))
            unmatched_purchases.remove(latest_purchase)
            pairs.append((latest_purchase["id"], refund["id"]))
    return sorted(pairs)


@pytest.mark.parametrize(("rows", "days"), [(600, 3), (600, 400), (150, 2000)])
def test_refund_pairs_match_sequential_reference(spark, rows, days):
    rng = Random(days)
    ledger_rows = [
        make_ledger_row(
            str(date(2024, 1, 1) + timedelta(rng.randrange(days))),
            rng.choice([-9, 9, -5, -5, 5, -2, 2, 2, 0]),
            rng.choice("AB"),
            id=transaction_id,
        )
        for transaction_id in rng.sample(range(-rows, rows), rows)
    ]
    actual = cancelling.refund_pairs(make_ledger_df(spark, *ledger_rows))
    assert sorted(values(actual)) == match_refunds_sequentially(ledger_rows)


def test_one_refund_cancels_only_one_of_two_expenses(spark):
    ledger = make_ledger_df(
        spark,
        make_ledger_row("2025-01-01", -50, "SHOES"),
        make_ledger_row("2025-01-09", -50, "DINNER", source="Bank_B"),
        make_ledger_row("2025-01-10", 50, "SHOES"),
    )
    corrected_df = cancelling.corrected_cash_flow(ledger)
    assert values(corrected_df) == [(1, "2025-01", 50, 100, 0, 50, None, -100)]


def test_each_row_is_cancelled_in_its_own_month(spark, outputs):
    ledger = make_ledger_df(
        spark,
        make_ledger_row("2025-01-20", -50, "SHOES"),
        make_ledger_row("2025-01-21", -50, "SHOES"),
        make_ledger_row("2025-02-03", 50, "SHOES"),
        make_ledger_row("2025-02-04", 50, "SHOES", None),
        make_ledger_row("2025-02-10", -80, "TO CARD", "Transfer", source="Bank_B"),
        make_ledger_row("2025-02-11", 80, "THANK YOU", "Income"),
        make_ledger_row("2025-02-15", 200, "WAGES", "Income"),
        make_ledger_row("2025-02-16", -66),
    )
    assert sorted(values(cancelling.cancel_offsetting_payments(ledger, outputs))) == [
        (1, 4, 1, "refund", 50, "2025-01", "2025-02", 50, 0),
        (2, 3, 1, "refund", 50, "2025-01", "2025-02", 50, 50),
        (5, 6, 1, "transfer", 80, "2025-02", "2025-02", 0, 80),
    ]
    assert sorted(values(outputs.table("corrected_cash_flow").read())) == [
        (1, "2025-01", 0, 100, 0, 0, None, None),
        (1, "2025-02", 330, 66, 200, 66, 67, 80),
    ]


def test_overlapping_pairs_are_not_saved(spark, outputs, monkeypatch):
    ledger = make_ledger_df(
        spark, *(make_ledger_row("2025-01-01", amount) for amount in (-5, -5, 5))
    )
    overlapping_pairs = spark.createDataFrame(
        [(1, 3), (2, 3)], "out_id long, in_id long"
    )
    monkeypatch.setattr(cancelling, "refund_pairs", lambda _: overlapping_pairs)
    with pytest.raises(ReconciliationError, match="transaction 3"):
        cancelling.cancel_offsetting_payments(ledger, outputs)
    assert not outputs.table("cancelled_pairs").version
