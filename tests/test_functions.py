from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col, lit, transform, when

from tallyhouse.functions import csv_text
from tallyhouse.functions.money import percent
from tallyhouse.functions.months import shift_month
from tallyhouse.functions.parsing import (
    normalize_date_order,
    parse_amount,
    parse_date,
    normalize_decimal_mark,
)
from tallyhouse.functions.text import WHITE_SPACE, letters_of, stripped, words_of
from tests import brute_force
from tests.inputs import values


def assert_function_outputs(spark, column_fn, cases: dict):
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(values(input_df.select("text", column_fn(col("text"))))) == cases


def test_whitespace_matches_python_isspace():
    assert set(WHITE_SPACE) == {
        chr(code) for code in range(0x110000) if chr(code).isspace()
    }


def test_stripping_preserves_inner_spaces_and_converts_blanks_to_null(spark):
    cases = {
        f"{WHITE_SPACE}a  b{WHITE_SPACE}": "a  b",
        "é": "é",
        "àa\x85": "àa",
        "a\n": "a",
    }
    assert_function_outputs(
        spark, stripped, cases | dict.fromkeys(["", *WHITE_SPACE, None])
    )


def test_extracts_letters_and_words(spark):
    assert_function_outputs(spark, letters_of, {"Straße #12, é": "STRASSEÉ", "12": ""})
    assert_function_outputs(
        spark, words_of, {"yoga hut/YOGA crêpe4you": ["YOGA", "CRÊPE"], None: None}
    )


def test_parse_date_accepts_only_valid_day_first_dates(spark):
    valid = {"1/2/2025": date(2025, 2, 1), "29/02/2024": date(2024, 2, 29)}
    invalid = [
        "29/02/2025",
        "1/13/2025",
        "0/1/2025",
        "1/2/25",
        "2025-02-01",
        "1/2/2025\n",
    ]
    assert_function_outputs(spark, parse_date, valid | dict.fromkeys(invalid))


@pytest.mark.parametrize(
    ("order", "text"),
    [("DMY", "03.02.2025"), ("MDY", "2/3/2025"), ("YMD", "2025-02-3")],
)
def test_normalizes_date_order(spark, order, text):
    cases = {text: date(2025, 2, 3), "03 02 2025": None}
    assert_function_outputs(
        spark, lambda raw: parse_date(normalize_date_order(raw, lit(order))), cases
    )


def test_parse_amount_requires_plain_numbers_and_rounds_half_away_from_zero(spark):
    valid = {"-1,234.5": "-1234.50", "+7": "7", "0.005": "0.01", "-0.005": "-0.01"}
    valid["0.004" + "9" * 50] = "0"
    invalid = ["(1.50)", "4e2", "NaN", ".5", "5.", "1.2.3", "$8", "-", "1" * 13, ","]
    cases = {text: Decimal(amount) for text, amount in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_function_outputs(spark, parse_amount, cases)


def test_normalizes_decimal_commas(spark):
    cases = {"-1.234,5": Decimal("-1234.50"), "1,2,3": None}
    assert_function_outputs(
        spark, lambda raw: parse_amount(normalize_decimal_mark(raw, lit(","))), cases
    )


def test_percent_rounds_correctly_at_and_near_ties(spark):
    rng, cent_pairs = Random(1), [(5, 0), (0, -5), (-1, 10**6)]
    for _ in range(300):
        scale = rng.randrange(1, 10 ** rng.randint(1, 19)) * rng.choice([1, -1])
        midpoint = scale * (2 * rng.randrange(-3000, 3000) + 1)
        cent_pairs += [(midpoint + offset, scale * 2000) for offset in (-1, 0, 1)]

    def compute_exact_percent(part, whole):
        tenths = Fraction(1000 * part, whole)
        return int(abs(tenths) + Fraction(1, 2)) * (1 if tenths > 0 else -1) / 10

    amounts = spark.createDataFrame(
        [(Decimal(part) / 100, Decimal(whole) / 100) for part, whole in cent_pairs],
        "part decimal(28, 2), whole decimal(28, 2)",
    )
    actual = values(amounts.select(percent(col("part"), col("whole"))))
    assert repr(actual) == repr(
        [compute_exact_percent(*pair) if pair[1] else None for pair in cent_pairs]
    )


def test_percent_does_not_overflow_on_large_values(spark):
    numerators = [Decimal("-99999999999999.98"), Decimal("9" * 26)]
    amounts = spark.createDataFrame(list(zip(numerators)), "part decimal(28, 2)")
    actual = values(amounts.select(percent(col("part"), lit(Decimal("0.01")))))
    assert actual == pytest.approx(
        [float(value) * 10_000 for value in numerators], rel=1e-15
    )


def test_shift_month_crosses_year_boundaries():
    assert [shift_month("2025-01", offset) for offset in (-1, 0, 12)] == [
        "2024-12",
        "2025-01",
        "2026-01",
    ]


@pytest.mark.parametrize("separator", [",", "|", "\t", "^", "\\", "]", "%", "d"])
def test_csv_splitting_matches_reference_parser(spark, separator):
    rng = Random(separator)
    fragments = [
        "a",
        " ",
        separator,
        separator,
        '"',
        '""',
        f'"x{separator}\n"',
        "\n",
        "\r\n",
        "\r",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(1500)]
    texts.append('"' + 'long ""quote"" ' * 20_000 + '"')

    text_col = col("text")
    separator_col = lit(separator)
    records = transform(
        csv_text.split_records(text_col),
        lambda record: transform(
            csv_text.split_raw_fields(record, separator_col), csv_text.unquoted
        ),
    )
    parsed_df = spark.createDataFrame(zip(texts), "text string").select(
        text_col, when(csv_text.is_well_quoted(text_col, separator_col), records)
    )
    for raw_text, parsed_records in values(parsed_df):
        actual = parsed_records and [
            [field or "" for field in record] for record in parsed_records
        ]
        assert actual == brute_force.parse_csv_records(raw_text, separator), repr(
            raw_text
        )
