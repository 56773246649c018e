import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from random import Random
from statistics import mean, median

import pytest
from pyspark.sql.functions import col, expr, lower, when

from tallyhouse import specs
from tallyhouse.functions.months import shift_month
from tallyhouse.learning import (
    categorizer,
    forecast,
    layouts,
    merchant_names,
    queries,
    segments,
    voting,
)
from tallyhouse.operators.cleaning import is_valid_line
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.uploads import parse_uploads, with_layouts
from tests import brute_force
from tests.comparing import assert_same_rows, run_in_duckdb
from tests.inputs import (
    make_ledger_row,
    make_df,
    make_ledger_df,
    read_table_rows,
    values,
)

CUTOFF = date(2025, 7, 1)


def test_categorizer_is_accurate_on_held_out_reviews(spark, medium_dir, outputs):
    ledger, reviews = read_tables(spark, medium_dir, "ledger", "category_reviews")
    predictions = categorizer.suggest_categories(
        ledger, reviews, CUTOFF, outputs
    ).collect()

    all_reviews = read_table_rows(medium_dir, "category_reviews")
    train_ids = {
        r["transaction_id"] for r in all_reviews if r["reviewed_at"].date() < CUTOFF
    }
    test_labels = {
        id_: label
        for id_, label in brute_force.get_latest_labels(all_reviews).items()
        if id_ not in train_ids
    }
    hits = [
        row.predicted_category == test_labels[row.id]
        for row in predictions
        if row.id in test_labels
    ]
    report = outputs.table("categorizer/accuracy").read().first()
    assert (report.test_rows, report.accuracy) == (len(hits), pytest.approx(mean(hits)))
    assert len(hits) >= 200
    assert report.accuracy >= max(0.8, report.constant_guess_accuracy + 0.2)

    repartitioned = ledger.withColumn("description", lower("description")).repartition(
        5
    )
    train_reviews = reviews.filter(col("reviewed_at") < datetime(2025, 7, 1))
    rerun_predictions = categorizer.suggest_categories(
        repartitioned, train_reviews, CUTOFF, outputs
    ).collect()
    assert sorted(rerun_predictions) == sorted(predictions)


def test_every_uncategorized_row_gets_a_known_label(spark, any_dir):
    ledger = read_table_rows(any_dir, "ledger")
    reviews = read_table_rows(any_dir, "category_reviews")
    known_labels = {row["category"] for row in ledger + reviews} - {
        None,
        "Uncategorized",
    }
    predictions = queries.learned_categorizer(spark, any_dir).collect()
    uncategorized_ids = [
        row["id"] for row in ledger if row["category"] == "Uncategorized"
    ]
    assert sorted(row.id for row in predictions) == sorted(uncategorized_ids)
    assert all(
        row.predicted_category in known_labels and 0 < row.confidence <= 1
        for row in predictions
    )


def test_prediction_is_null_without_training_labels(spark, outputs):
    ledger = make_ledger_df(
        spark, make_ledger_row("2025-01-01", -1, category="Uncategorized")
    )
    reviews = make_df(spark, "category_reviews", [])
    predictions = categorizer.suggest_categories(ledger, reviews, CUTOFF, outputs)
    assert values(predictions) == [(1, 1, None, None)]


def test_predict_labels_counts_low_weight_votes(spark):
    examples = [([f"f{n % 3}", "*"], f"L{n}", 4) for n in range(3600)]
    examples += [(["f0", "f1", "f2"], "everywhere", 3), (["rare", "*"], "L7", 1)]
    model = voting.fit(spark.createDataFrame(examples, ["features", "label", "weight"]))
    assert model.count() == 2 * 3600 + 4
    test_df = spark.createDataFrame(
        [(1, ["f0", "f1", "f2"]), (2, ["rare", "*"])], ["n", "features"]
    )
    votes = brute_force.group_rows(
        voting.count_votes(test_df, model, ["n"]).collect(), lambda r: r.n
    )
    top_shares = {
        n: max(r.votes for r in rows) / sum(r.votes for r in rows)
        for n, rows in votes.items()
    }
    expected = [(1, "everywhere", top_shares[1]), (2, "L7", top_shares[2])]
    assert_same_rows(voting.predict_labels(test_df, model, ["n"]).collect(), expected)


def test_forecast_uses_history_older_than_one_year(spark):
    def make_history(household_id, old_expenses):
        months = [shift_month("2025-06", -lag) for lag in range(30)]
        amounts = [*range(100, 220, 10), *[old_expenses] * 18]
        return [
            make_ledger_row(f"{m}-01", -a, household_id=household_id)
            for m, a in zip(months, amounts)
        ]

    ledger = make_ledger_df(spark, *make_history(1, 1), *make_history(2, 999))
    forecasts = forecast.forecast_expenses(ledger, "2025-07").orderBy("household_id")
    low, high = values(forecasts, "forecast_expenses")
    assert 100 < low < high < 220


def test_forecast_beats_naive_last_month_baseline(spark, large_dir):
    ledger = read_table(spark, large_dir, "ledger")
    forecasts = forecast.forecast_expenses(ledger, "2025-07")
    test_rows = forecasts.dropna().collect()
    forecast_error = median(
        abs(row.forecast_expenses - float(row.actual_expenses)) for row in test_rows
    )
    baseline_error = median(
        float(abs(row.last_expenses - row.actual_expenses)) for row in test_rows
    )
    assert len(test_rows) >= 500
    assert forecast_error <= 0.9 * baseline_error
    assert forecast.compute_forecast_errors(forecasts).first() == pytest.approx(
        (len(test_rows), forecast_error, baseline_error), rel=0.01
    )

    train_only_forecasts = forecast.forecast_expenses(
        ledger.filter(col("date") < CUTOFF), "2025-07"
    )
    assert_same_rows(
        *(
            df.drop("actual_expenses").collect()
            for df in (train_only_forecasts, forecasts)
        )
    )


def assert_valid_segments(assignments, ledger_rows):
    purchases = filter(brute_force.is_spend, ledger_rows)
    spend_by_household = brute_force.group_rows(
        purchases, lambda row: row["household_id"]
    )
    categories = sorted(
        {row["category"] for rows in spend_by_household.values() for row in rows}
    )
    profiles = {}
    for household_id, rows in spend_by_household.items():
        totals = [
            sum(abs(r["amount"]) for r in rows if r["category"] == c)
            for c in categories
        ]
        if sum(totals):
            profiles[household_id] = tuple(
                float(total / sum(totals)) for total in totals
            )

    assert sorted(row.household_id for row in assignments) == sorted(profiles)
    members = brute_force.group_rows(sorted(assignments), lambda row: row.segment)
    assert list(members) == list(range(1, min(5, len(set(profiles.values()))) + 1))
    assert len({(profiles[row[0]], row.segment) for row in assignments}) == len(
        set(profiles.values())
    )
    centroids = {
        segment: [
            mean(axis) for axis in zip(*(profiles[row.household_id] for row in rows))
        ]
        for segment, rows in members.items()
    }
    misassigned_count = 0
    for row in assignments:
        distances = {
            segment: math.dist(profiles[row[0]], centroids[segment])
            for segment in centroids
        }
        assert row.distance == pytest.approx(distances[row.segment], abs=1e-7)
        misassigned_count += min(distances.values()) < distances[row.segment] - 1e-9
    assert misassigned_count <= 0.02 * len(assignments)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_households_are_assigned_to_nearest_centroid(spark, request, outputs, folder):
    data_dir = request.getfixturevalue(folder)
    assignments = queries.household_segments(spark, data_dir).collect()
    assert_valid_segments(assignments, read_table_rows(data_dir, "ledger"))
    repartitioned = read_table(spark, data_dir, "ledger").repartition(5)
    assert sorted(
        segments.segment_households(repartitioned, outputs).collect()
    ) == sorted(assignments)


def test_segmentation_separates_households_differing_only_in_small_categories(
    spark, outputs
):
    rows = [
        make_ledger_row("2025-01-01", -1, category=f"Own {n}", household_id=n)
        for n in range(20)
    ]
    rows += [
        make_ledger_row(
            "2025-01-01",
            -100,
            category=f"Main {category_no}",
            household_id=household_id,
        )
        for household_id, category_no in product(range(21), range(500))
    ]
    assignments = segments.segment_households(make_ledger_df(spark, *rows), outputs)
    assert_valid_segments(assignments.collect(), rows)


def test_equal_spend_shares_get_same_segment_regardless_of_total(spark, outputs):
    rows = [
        make_ledger_row(
            "2025-01-01",
            -household_id * weight / 100,
            category=category,
            household_id=household_id,
        )
        for household_id in range(1, 31)
        for category, weight in (
            ("Home", 1),
            ("Pets", 2 if household_id < 29 else household_id),
        )
    ]
    assignments = segments.segment_households(make_ledger_df(spark, *rows), outputs)
    assert_valid_segments(assignments.collect(), rows)
    segment_sizes = outputs.table("segments").read()
    assert dict(values(segment_sizes, "segment", "household_count")) == {
        1: 28,
        2: 1,
        3: 1,
    }


@pytest.fixture(scope="module")
def branches(spark):
    merchant_categories = {
        "ACORN BAKERY": "Eating Out",
        "BIRCH BAKERY": "Eating Out",
        "CEDAR BAKERY": "Eating Out",
        "DAMSON & CO": "Clothing",
        "ELDER & CO": "Pets",
        "FIR & CO": "Sport",
        "24 HOUR GYM": "Sport",
    }
    towns = ["ASHBY", "UPPER NORTON", "ELM VALE", "OAK VALE", "YEW VALE"]
    rows = [
        make_ledger_row("2025-01-01", -2, f"{m} {town}", merchant_categories[m])
        for m, town in product(merchant_categories, towns)
    ]
    descriptions = [
        "Acorn Bakery #0012   Elm Vale 1234567",
        "FIR & CO ASHBY, 12.50 XTS",
        "FIR & CO UPPER NORTON MEMO A GIFT",
        "BIRCH BAKERY",
        "CEDAR BAKERY OAK V",
        "SENT TO ACCT 001-002 0000000009",
    ]
    return make_ledger_df(
        spark,
        *rows,
        *(make_ledger_row("2025-01-02", -1, d, "Uncategorized") for d in descriptions),
    )


def test_descriptions_split_into_merchant_town_and_reference(branches):
    parsed = {
        row[0]: row[1:4]
        for row in merchant_names.split_descriptions(branches).collect()
    }
    expected = {
        "DAMSON & CO ASHBY": ("DAMSON & CO", "ASHBY", None),
        "24 HOUR GYM UPPER NORTON": ("24 HOUR GYM", "UPPER NORTON", None),
        "Acorn Bakery #0012   Elm Vale 1234567": (
            "ACORN BAKERY",
            "ELM VALE",
            "#0012 1234567",
        ),
        "FIR & CO ASHBY, 12.50 XTS": ("FIR & CO", "ASHBY", "12.50 XTS"),
        "FIR & CO UPPER NORTON MEMO A GIFT": (
            "FIR & CO",
            "UPPER NORTON",
            "MEMO A GIFT",
        ),
        "BIRCH BAKERY": ("BIRCH BAKERY", None, None),
        "CEDAR BAKERY OAK V": ("CEDAR BAKERY", "OAK VALE", None),
        "SENT TO ACCT 001-002 0000000009": ("SENT TO ACCT", None, "001-002 0000000009"),
    }
    assert {description: parsed[description] for description in expected} == expected


def test_long_town_names_are_extracted_but_long_memos_are_not(spark):
    town = "ST MARY IN THE MARSH BY THE SEA"
    rng = Random(0)
    merchants = [
        " ".join(f"W{merchant_no}X{word_no}" for word_no in range(9))
        for merchant_no in range(4)
    ]
    memo_words = [f"NOTE{n}" for n in range(20)]
    descriptions = [f"{merchant} {town}" for merchant in merchants]
    descriptions += [
        f"GIFT{n} {' '.join(rng.sample(memo_words, 20))}" for n in range(400)
    ]
    rows = [
        make_ledger_row("2025-01-01", -1, text, f"Kind {n % 4}")
        for n, text in enumerate(descriptions)
    ]
    parsed = merchant_names.split_descriptions(make_ledger_df(spark, *rows)).dropna(
        subset="town"
    )
    assert sorted(values(parsed, "merchant", "town")) == [
        (merchant, town) for merchant in merchants
    ]


def test_frequent_memo_is_not_parsed_as_town(spark, branches):
    towns = ["ASHBY", "ELM VALE", "UPPER NORTON"]
    memo_rows = [
        make_ledger_row("2025-01-01", -1, f"FIR & CO {town} WITH BEST WISHES", category)
        for town, category in zip(towns, ["Gifts", "Pets", "Sport"])
    ]
    parsed = merchant_names.split_descriptions(
        branches.union(make_ledger_df(spark, *memo_rows))
    )
    actual = values(
        parsed.filter(col("description").endswith("WISHES")), "town", "reference"
    )
    assert sorted(actual) == [(town, "WITH BEST WISHES") for town in towns]


def test_chain_branches_aggregate_to_one_merchant(branches):
    chains = {
        row[0]: row[1:]
        for row in merchant_names.aggregate_chain_spend(branches).collect()
    }
    assert len(chains) == 8
    assert chains["FIR & CO"] == (5, 1, 7, -12)


def test_splitting_descriptions_preserves_row_counts_and_spend(spark, any_dir):
    ledger = read_table_rows(any_dir, "ledger")
    counts = Counter(
        row["description"] for row in ledger if row["description"] is not None
    )
    parsed = queries.merchant_name_extraction(spark, any_dir)
    assert sorted(values(parsed, "description", "transaction_count")) == sorted(
        counts.items()
    )
    total_spend = sum(row["amount"] for row in ledger if brute_force.is_spend(row))
    assert (
        sum(values(queries.chain_spend(spark, any_dir), "total_amount")) == total_spend
    )


def collect_transactions(uploads_with_layouts):
    valid_lines = parse_uploads(uploads_with_layouts).filter(is_valid_line())
    return set(
        values(valid_lines, "upload_id", "record_no", "date", "amount", "description")
    )


@pytest.mark.parametrize(
    "hidden", ["upload_id % 3 = 0", "source = 'Bank_C'", "source = 'Bank_E'"]
)
def test_inferred_layouts_parse_uploads_with_masked_source(spark, medium_dir, hidden):
    uploads, known_layouts = read_tables(spark, medium_dir, "uploads", "feed_layouts")
    expected = collect_transactions(with_layouts(uploads.filter(hidden), known_layouts))
    masked_uploads = uploads.withColumn("source", when(~expr(hidden), col("source")))
    recovered = collect_transactions(
        layouts.propose_layouts(masked_uploads, known_layouts)
    )
    assert len(expected & recovered) >= 0.97 * len(expected) > 0


def test_infers_layouts_for_renamed_column_and_unknown_bank(spark, medium_dir):
    renamed_column_csv = "Transaction Date,Payee,Debit,Credit\n1/5/2025,CORNER SHOP,-1.00,\n2/5/2025,MY PAY,,9"
    unknown_bank_csv = "Was\tWann\tWert\nCORNER SHOP\t2025.05.01\t-1.234,50\nTEA ROOM\t2025.05.02\t-3,00\n"
    unrecognized_uploads = [
        {
            "upload_id": -1,
            "household_id": 1,
            "source": "Bank_B",
            "csv_text": renamed_column_csv,
        },
        {
            "upload_id": -2,
            "household_id": 1,
            "source": "Bank_Q",
            "csv_text": unknown_bank_csv,
        },
    ]
    uploads, known_layouts = read_tables(spark, medium_dir, "uploads", "feed_layouts")
    proposals = layouts.propose_layouts(
        uploads.union(make_df(spark, "uploads", unrecognized_uploads)), known_layouts
    )
    actual = proposals.filter("upload_id < 0").orderBy("source")
    assert values(actual, *layouts.LAYOUT_COLUMNS) == [
        (
            None,
            ",",
            "DMY",
            ".",
            "Transaction Date",
            "Payee",
            None,
            "Debit",
            "Credit",
            False,
        ),
        (None, "\t", "YMD", ",", "Wann", "Was", "Wert", None, None, False),
    ]

    masked_proposals = proposals.filter("upload_id < 0").replace(
        "Bank_Q", None, "source"
    )
    recovered = layouts.recover_transactions(masked_proposals.union(masked_proposals))
    assert sorted(values(recovered.drop("household_id", "confidence"))) == [
        (
            date(2025, 5, 1),
            Decimal("-1234.50"),
            "CORNER SHOP",
            "expense",
            "Unknown",
            -2,
        ),
        (date(2025, 5, 1), -1, "CORNER SHOP", "expense", "Bank_B", -1),
        (date(2025, 5, 2), -3, "TEA ROOM", "expense", "Unknown", -2),
        (date(2025, 5, 2), 9, "MY PAY", "income", "Bank_B", -1),
    ]
    assert {*values(recovered, "confidence")} == {*values(actual, "confidence")}


def test_layout_inference_covers_every_unrecognized_upload(spark, any_dir):
    _, layout_checks = run_in_duckdb(
        specs.load_sql_spec("upload_layout_check"), any_dir
    )
    problems = ("unknown_source", "missing_field")
    expected = [(row[0], row[3]) for row in layout_checks if row[3] in problems]
    actual = queries.infer_feed_layout(spark, any_dir).collect()
    assert sorted((row.upload_id, row.problem) for row in actual) == sorted(expected)
    readable_upload_ids = {row.upload_id for row in actual if row.readable_count}
    recovered = queries.recovered_transactions(spark, any_dir).collect()
    assert len(recovered) <= sum(row.readable_count for row in actual)
    assert all(row.source and row.upload_id in readable_upload_ids for row in recovered)
