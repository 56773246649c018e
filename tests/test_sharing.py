"""Tests for sharing a pseudonymized ledger. All secrets and account numbers are synthetic."""

import hashlib
import hmac
import re

import pytest

from tallyhouse.errors import InvalidDataError
from tallyhouse.plans import queries, sharing
from tests.inputs import (
    make_ledger_row,
    make_df,
    make_ledger_df,
    read_table_rows,
    values,
)

ACCOUNT = {
    "account_id": 1,
    "household_id": 9,
    "account_number": "0042",
    "bsb_number": "12-3",
}


def alias(column, value, secret):
    key = hashlib.sha256(secret.encode()).digest()
    return hmac.new(key, f"{column}={value}".encode(), "sha256").hexdigest()[:32]


def test_pseudonymized_ledger_matches_brute_force(spark, any_dir):
    accounts = read_table_rows(any_dir, "accounts")
    known_numbers = {
        account[name]
        for account in accounts
        for name in ("account_number", "bsb_number")
    }

    def pseudonymize_row(row):
        known_flags = []

        def mask(match):
            if match[0] not in known_numbers and len(match[0].replace("-", "")) < 6:
                return match[0]
            known_flags.append(match[0] in known_numbers)
            return re.sub("[0-9]", "X", match[0])

        masked_text = row["description"] and re.sub(
            "[0-9]+(-[0-9]+)*", mask, row["description"]
        )
        household, source = (
            alias(key, row[key], "pepper") for key in ("household_id", "source")
        )
        fields = [row["date"], row["amount"], masked_text, row["transaction_type"]]
        return (
            row["id"],
            household,
            *fields,
            source,
            row["category"],
            len(known_flags),
            sum(known_flags),
        )

    result = queries.pseudonymize_ledger(spark, any_dir, "pepper")
    assert sorted(values(result)) == sorted(
        map(pseudonymize_row, read_table_rows(any_dir, "ledger"))
    )


def test_known_or_long_numbers_are_fully_masked(spark):
    cases = {
        "TO0042X 0042 42 00420": ("TOXXXXX XXXX 42 00420", 2, 2),
        "12-3 12--3 12-3-4 -123-456-": ("XX-X 12--3 12-3-4 -XXX-XXX-", 2, 1),
        "１２３４５６ 12345": ("１２３４５６ 12345", 0, 0),
        "1-" * 50_000: ("X-" * 50_000, 1, 0),
        "": ("", 0, 0),
        None: (None, 0, 0),
    }
    ledger = make_ledger_df(
        spark, *(make_ledger_row("2025-01-01", -1, text) for text in cases)
    )
    result = sharing.pseudonymize(
        ledger, make_df(spark, "accounts", [ACCOUNT] * 2), "pepper"
    )
    actual = values(result.orderBy("id"), "description", "masked_count", "known_count")
    assert actual == list(cases.values())


def test_ledger_with_unmasked_account_number_is_not_published(
    spark, outputs, monkeypatch
):
    outputs.ledger().replace(
        make_ledger_df(spark, make_ledger_row("2025-01-01", -1, "TO 0042"))
    )
    inputs = outputs.ledger().path, make_df(spark, "accounts", [ACCOUNT])
    sharing.share_ledger(*inputs, "pepper", outputs)
    with pytest.raises(ValueError):
        sharing.share_ledger(*inputs, "", outputs)
    monkeypatch.setattr(sharing, "pseudonymize", lambda ledger, *_: ledger)
    with pytest.raises(InvalidDataError):
        sharing.share_ledger(*inputs, "pepper", outputs)

    shared_table = outputs.table(sharing.SHARED_LEDGER)
    assert values(shared_table.read(), "description") == ["TO XXXX"]
    assert not {"id", "household_id", "source"} & set(shared_table.read().columns)
    assert not shared_table.unused_folders()
