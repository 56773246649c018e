import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.quality import (
    fit_quality_model,
    fit_isotonic_regression,
    filter_by_quality_score,
    with_quality_score,
)
from tallyhouse.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpus import (
    make_df,
    generate_text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_sample_text(seed):
    """Generate prose for even seeds and one of three kinds of low-quality text for odd seeds."""
    words = generate_text(seed, 30 + seed % 170).split()
    low_quality_texts = {
        1: "!! ".join(words).upper(),
        3: " | ".join(words),
        5: " ".join(words[:3] * 40),
    }
    return low_quality_texts.get(seed % 6, " ".join(words).capitalize() + ".")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_df(
        spark, [(n, generate_sample_text(n)) for n in range(300)] + [(None, None)]
    )
    labels = [(n, 1 - n % 2) for n in range(300)] + [
        (0, 1),
        (None, 1),
        (2, None),
        (999, 0),
    ]
    return fit_quality_model(
        with_conflicting_columns(docs_df), make_df(spark, labels, LABEL_SCHEMA)
    )


def test_distributed_fit_matches_ridge_solution(model):
    features = model.features(
        compute_text_statistics(pa.array([generate_sample_text(n) for n in range(300)]))
    )
    residuals = 0.5 - np.arange(300) % 2 - features @ model.weights
    assert np.allclose(residuals @ features, 0.01 * model.weights, atol=1e-8)


def test_filter_drops_only_low_quality_held_out_documents(spark, model):
    docs_df = with_conflicting_columns(
        make_df(spark, [(n, generate_sample_text(n)) for n in range(1000, 1120)] * 2)
    )
    retained_ids = [
        doc_id
        for doc_id, _ in check_and_drop_conflicting_columns(
            filter_by_quality_score(docs_df, model)
        )
    ]
    assert sorted(retained_ids) == sorted([*range(1000, 1120, 2)] * 2)


def test_scores_are_valid_probabilities_for_edge_case_texts(spark, model):
    texts = [None, "", " ", "\x00", "é" * 300_000, generate_text(1, 100_000)]
    scores = [
        row.score
        for row in with_quality_score(make_df(spark, enumerate(texts)), model).collect()
    ]
    assert (
        scores[0] == scores[1] and len(scores) == 6 and all(0 <= s <= 1 for s in scores)
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_insufficient_labels_produce_constant_score(spark, labels, score):
    docs_df = make_df(spark, [(1, "one"), (2, None), (3, "Three words here.")])
    model = fit_quality_model(
        docs_df, make_df(spark, labels, LABEL_SCHEMA), n_features=16
    )
    assert {row.score for row in with_quality_score(docs_df, model).collect()} == {
        score
    }


def test_text_statistics_are_independent_of_batching():
    texts = ["go go go go Stop!", "go go", None, "go"]
    batch_stats = compute_text_statistics(pa.array(texts))
    assert np.array_equal(
        batch_stats,
        [compute_text_statistics(pa.array([text], pa.string()))[0] for text in texts],
    )
    first_text_stats = dict(zip(STATISTICS, batch_stats[0]))
    stat_names = [
        "top_word",
        "stutter",
        "distinct_word",
        "repeated_trigram",
        "short_word",
    ]
    assert [first_text_stats[f"{name}_share"] for name in stat_names] == [
        0.8,
        0.6,
        0.4,
        0.2,
        0.8,
    ]


def test_isotonic_regression_pools_adjacent_violators():
    counts, positives = np.array([[2, 1, 0, 3, 1], [0, 1, 0, 1, 1]])
    scores, positive_rates = fit_isotonic_regression(np.arange(5.0), counts, positives)
    assert (scores.tolist(), positive_rates.tolist()) == ([0, 2.5, 4], [0, 0.5, 1])
