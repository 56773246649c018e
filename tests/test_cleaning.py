from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.model import DateWindow
from tallyhouse.operators.cleaning import (
    clean_lines,
    clean_transactions,
    deduplicate,
    parse_feeds,
)
from tallyhouse.sources.feeds import DEBIT_CREDIT_FEED, SIGNED_FEED
from tests.inputs import make_account_lines, make_card_lines, make_df, values

DAY = "1/2/2025"


def parse_feed_lines(spark, cards=(), accounts=()):
    return parse_feeds(
        {
            SIGNED_FEED: make_df(spark, "signed_feed", make_card_lines(*cards)),
            DEBIT_CREDIT_FEED: make_df(
                spark, "debit_credit_feed", make_account_lines(*accounts)
            ),
        }
    )


def test_parses_card_line_into_transaction(spark):
    cleaned_df = clean_transactions(
        parse_feed_lines(spark, [(DAY, "-1,234.50", "\t corner  shop\xa0")])
    )
    expected = (
        1,
        date(2025, 2, 1),
        Decimal("-1234.50"),
        "CORNER  SHOP",
        "expense",
        "Bank_A",
    )
    assert values(cleaned_df) == [expected]


def test_credit_takes_precedence_over_debit_and_signs_are_preserved(spark):
    debit_credit_cases = {
        "A": ("-5", ""),
        "B": ("", "7"),
        "C": ("-5", "0"),
        "D": (None, " "),
        "E": ("5", None),
    }
    cleaned_df = clean_transactions(
        parse_feed_lines(
            spark, accounts=[(DAY, k, *v) for k, v in debit_credit_cases.items()]
        )
    )
    assert values(cleaned_df.orderBy("description"), "amount", "transaction_type") == [
        (-5, "expense"),
        (7, "income"),
        (0, "expense"),
        (0, "expense"),
        (5, "income"),
    ]


def test_unparseable_lines_report_first_error(spark):
    lines = parse_feed_lines(
        spark,
        [(" ", "x", "A"), (None, "1", "A"), ("31/02/2025", "x", "A"), (DAY, "", "A")],
        [(DAY, "A", "(1.50)", "7"), (DAY, "A", "-1", " x ")],
    )
    assert values(lines, "reason", "raw_value", "invalid") == [
        ("missing_date", " ", True),
        ("missing_date", None, False),
        ("bad_date", "31/02/2025", True),
        ("missing_amount", "", False),
        ("bad_debit", "(1.50)", True),
        ("bad_credit", " x ", True),
    ]


def test_date_window_bounds_are_inclusive(spark):
    days = ["31/12/2023", "1/1/2024", "31/12/2025", "1/1/2026"]
    lines = parse_feed_lines(spark, [(day, "1", day) for day in days])
    assert values(clean_lines(lines), "description") == days[1:3]
    assert values(clean_lines(lines, DateWindow()), "description") == days


def test_date_window_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        DateWindow(date(2025, 1, 2), date(2025, 1, 1))


def test_deduplication_normalizes_case_whitespace_and_blank_descriptions(spark):
    lines = [(DAY, "-1", "shop"), ("01/02/2025", "-1.00", " SHOP "), (DAY, "-1", None)]
    cleaned_df = clean_transactions(parse_feed_lines(spark, [*lines, (DAY, "-1", " ")]))
    assert values(cleaned_df.orderBy("description"), "description") == [None, "SHOP"]


def test_deduplication_follows_source_precedence_and_keeps_both_transfer_legs(spark):
    lines = parse_feed_lines(
        spark,
        [(DAY, "-9", "SHOP"), (DAY, "100", "MOVE")],
        [(DAY, "SHOP", "-9", None), (DAY, "MOVE", "-100", None)],
    )
    for precedence in (["Bank_A", "Bank_B"], ["Bank_B", "Bank_A"]):
        actual = values(
            deduplicate(lines, precedence).orderBy("amount"), "source", "copies"
        )
        assert actual == [("Bank_B", 1), (precedence[0], 2), ("Bank_A", 1)]
