import pytest

from tallyhouse.llm import phrase_index
from tallyhouse.llm.decontamination import measure_contamination, drop_contaminated
from tallyhouse.llm.phrase_index import build_index, find_matches
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_df,
    generate_text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def find_matching_spans(doc_words, item_words, window, slack):
    """Return the spans of ``doc_words`` that match an n-gram of ``item_words``, merging overlaps."""
    ngram_size = min(window, len(item_words))
    spans = []
    ngrams = [
        item_words[n : n + ngram_size]
        for n in range(len(item_words) - ngram_size + 1)
        if item_words
    ]
    for start in range(len(doc_words)):
        doc_window = doc_words[start : start + ngram_size + (slack or 0)]
        if slack is None:
            ends = [start + ngram_size for ngram in ngrams if doc_window == ngram]
        else:
            proximity_matches = [
                ngram
                for ngram in ngrams
                if doc_window[0] in ngram and {*ngram} <= {*doc_window}
            ]
            ends = [
                start + max(map(doc_window.index, ngram)) + 1
                for ngram in proximity_matches
            ]
        if ends and spans and start < spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], *ends)
        elif ends:
            spans.append([start, max(ends)])
    return spans


@pytest.fixture(scope="module")
def docs():
    return [(n, generate_text(n, n % 50, vocabulary=7)) for n in range(120)] + [
        (None, "t " * 80)
    ]


@pytest.fixture(scope="module")
def saved_index(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "segments")
    build_index(make_df(spark, docs)).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize(
    "slack, block_bytes", [(None, 10**6), (None, 60), (0, 10**6), (2, 60)]
)
def test_saved_index_matches_brute_force_scan(
    spark, docs, saved_index, slack, block_bytes, monkeypatch
):
    monkeypatch.setattr(phrase_index, "_CANDIDATES_AT_ONCE", 500)
    items = [(n, generate_text(900 + n, n, vocabulary=8)) for n in range(12)] + [
        (12, "t t t t t t")
    ]
    matches_df = find_matches(
        saved_index, make_df(spark, items * 2, ITEM_SCHEMA), 4, slack, block_bytes
    )
    expected = [
        (doc_id, str(item_id), *span)
        for doc_id, text in docs
        for item_id, item_text in items
        for span in find_matching_spans(text.split(), item_text.split(), 4, slack)
    ]
    assert_same_rows(
        matches_df.select("document.doc_id", "item_id", "start", "end").collect(),
        expected,
    )


def test_drops_documents_with_at_least_five_percent_contamination(spark):
    item_text = generate_text(1, 13)
    rows = [
        (1, f"{generate_text(2, 247)} {item_text.upper()}"),
        (1, f"{generate_text(2, 248)} {item_text}"),
        (2, " ".join(item_text.split()[:12])),
        (3, item_text.split()[12]),
        (None, item_text.replace(" ", ",\n")),
        (4, None),
        (4, None),
    ]
    benchmark_df = make_df(
        spark, [(None, item_text), (1, None), (2, "...")], ITEM_SCHEMA
    )
    contamination_df = measure_contamination(
        build_index(make_df(spark, rows).coalesce(1)), benchmark_df
    )
    assert_same_rows(
        contamination_df.filter("n_hit > 0").drop("fingerprint").collect(),
        [(1, 260, 13, [], True), (1, 261, 13, [], False), (None, 13, 13, [], True)],
    )
    clean_df = drop_contaminated(
        with_conflicting_columns(make_df(spark, rows)), benchmark_df
    )
    assert_same_rows(check_and_drop_conflicting_columns(clean_df), rows[1:4] + rows[5:])
