from collections import Counter, defaultdict
from statistics import mean

import pytest

from tallyhouse import specs
from tallyhouse.errors import MissingInputError
from tallyhouse.learning import categorizer, outliers, queries, screening
from tallyhouse.operators.cleaning import read_parsed_lines
from tests import brute_force
from tests.comparing import assert_matches_sql
from tests.inputs import make_rules_df, read_table_rows


def test_review_queue_contains_outliers_and_uncategorized_transactions(spark, any_dir):
    review_queue = queries.screen_new_statements(spark, any_dir)
    flagged = review_queue.drop("suggested_category", "confidence")
    assert_matches_sql(flagged, specs.load_sql_spec("flagged_transactions"), any_dir)
    for row in review_queue.collect():
        if row.category == "Uncategorized":
            assert (
                row.suggested_category not in (None, "Uncategorized")
                and 0 < row.confidence <= 1
            )
        else:
            assert row.suggested_category is row.confidence is None


def test_suggestions_beat_majority_baseline_on_held_out_reviews(spark, medium_dir):
    reviews = read_table_rows(medium_dir, "category_reviews")
    train_ids = {
        r["transaction_id"]
        for r in reviews
        if r["reviewed_at"].date() < queries.REVIEW_CUTOFF
    }
    labels = brute_force.get_latest_labels(reviews)
    labels_by_description = defaultdict(set)
    for row in read_table_rows(medium_dir, "ledger"):
        if (
            row["category"] == "Uncategorized"
            and row["id"] in labels
            and row["id"] not in train_ids
        ):
            labels_by_description[row["description"]].add(labels[row["id"]])
    ground_truth = {
        text: min(label_set)
        for text, label_set in labels_by_description.items()
        if text and len(label_set) == 1
    }

    review_queue = queries.screen_new_statements(spark, medium_dir).filter(
        "category = 'Uncategorized'"
    )
    test_rows = [
        row for row in review_queue.collect() if row.description in ground_truth
    ]
    baseline_accuracy = max(
        Counter(ground_truth[row.description] for row in test_rows).values()
    ) / len(test_rows)
    assert len(test_rows) >= 200
    assert (
        mean(
            row.suggested_category == ground_truth[row.description] for row in test_rows
        )
        > baseline_accuracy + 0.2
    )


@pytest.mark.parametrize("saved", [categorizer.MODEL_TABLE, outliers.BASELINES_TABLE])
def test_screening_requires_both_model_and_baselines(spark, small_dir, outputs, saved):
    outputs.table(saved).replace(spark.range(1))
    parsed = read_parsed_lines(spark, small_dir)
    with pytest.raises(MissingInputError):
        screening.screen_statements(parsed, make_rules_df(spark), outputs, outputs)
    assert not outputs.table("quarantine/screening").version
