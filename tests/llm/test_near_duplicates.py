import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import dealing, shingles
from tallyhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tallyhouse.llm.weighted_minhash import LshBanding
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_df,
    generate_text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def build_weighted_sets(rows):
    doc_words = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        for _, text in rows
    ]
    shingle_counts = [
        Counter(tuple(w[n : n + 5]) for n in range(max(len(w) - 4, 1)) if w)
        for w in doc_words
    ]
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)

    def compute_tf_idf(shingle, term_freq):
        idf = 1 + math.log((len(rows) + 1) / doc_freq[shingle], len(rows) + 1)
        return round(shingles.WEIGHT_STEPS * (1 + math.log(term_freq)) * idf)

    return [
        Counter({s: compute_tf_idf(s, n) for s, n in counts.items()})
        for counts in shingle_counts
    ]


def group_by_brute_force(rows, threshold=0.8):
    """Cluster near-duplicates by comparing all pairs and return the rows of each cluster."""
    weighted_sets, labels = build_weighted_sets(rows), list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        intersection = (weighted_sets[a] & weighted_sets[b]).total()
        similarity = intersection / max(
            weighted_sets[a].total() + weighted_sets[b].total() - intersection, 1
        )
        if similarity >= threshold or (rows[a][1] or "") == (rows[b][1] or ""):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    return [
        [row for row, row_label in zip(rows, labels) if row_label == label]
        for label in set(labels)
    ]


def get_min_doc_id(cluster):
    return min((doc_id for doc_id, _ in cluster if doc_id is not None), default=None)


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Many variants of one text, a chain of incremental edits, templates, short texts and edge cases."""
    original = generate_text(1, 100)
    edit_chain = [generate_text(2, 100)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, step))
    variants = [apply_random_edits(original, n % 4, n) for n in range(90)]
    texts = [" ".join(original.split()[:70]), *variants, *edit_chain]
    texts += [apply_random_edits(text, 1, 7) for text in variants[3::8]]
    texts += [f"{generate_text(3, 70)} {generate_text(10 + n, 20)}" for n in range(15)]
    texts += [
        "Two, words",
        "two words!",
        "two",
        "ÉTÉ chaud",
        "été chaud",
        None,
        "",
        "?",
        "!",
        "?",
    ]
    texts += ["la " * 50, "la " * 60, "la " * 5]
    docs = list(enumerate(texts))
    return [
        *docs,
        docs[5],
        (5, generate_text(4, 30)),
        (None, generate_text(4, 30)),
        (None, generate_text(5, 9)),
    ]


@pytest.mark.parametrize(
    "tile_bytes, fan_out", [(SimilarityConfig().tile_bytes, 256), (12_000, 2)]
)
def test_clusters_match_brute_force(spark, rows, tile_bytes, fan_out, monkeypatch):
    monkeypatch.setattr(dealing, "FAN_OUT", fan_out)
    monkeypatch.setattr(shingles, "SHINGLES_PER_COUNTER", 4000)
    clusters_df = cluster_near_duplicates(
        make_df(spark, rows), SimilarityConfig(tile_bytes=tile_bytes)
    )
    expected_clusters = group_by_brute_force(rows)
    assert 30 < max(map(len, expected_clusters)) < 100
    assert_same_rows(
        clusters_df.collect(),
        [(doc_id, get_min_doc_id(c)) for c in expected_clusters for doc_id, _ in c],
    )


@pytest.mark.parametrize("fan_out", [256, 2])
def test_document_frequencies_are_aggregated_across_blocks(
    spark, rows, fan_out, monkeypatch
):
    monkeypatch.setattr(dealing, "FAN_OUT", fan_out)
    monkeypatch.setattr(shingles, "SHINGLES_PER_COUNTER", 2000)
    blocks = shingles.build_word_blocks(make_df(spark, rows).repartition(5))
    weights_df = shingles.compute_weighted_shingles(blocks, 5, min_shared=0).select(
        "total", "shared"
    )
    weighted_sets = {
        text: weights
        for (_, text), weights in zip(rows, build_weighted_sets(rows))
        if weights
    }.values()
    doc_freq = Counter(shingle for weights in weighted_sets for shingle in weights)
    expected = [
        (weights.total(), sum(weights[s] for s in weights if doc_freq[s] > 1))
        for weights in weighted_sets
    ]
    assert_same_rows(weights_df.collect(), expected)


def test_keeps_one_row_per_cluster(spark, rows):
    deduped_rows = check_and_drop_conflicting_columns(
        drop_near_duplicates(with_conflicting_columns(make_df(spark, rows)))
    )
    clusters = group_by_brute_force(rows)
    assert len(deduped_rows) == len(clusters)
    for cluster in clusters:
        assert [
            doc_id for doc_id, text in deduped_rows if (doc_id, text) in cluster
        ] == [get_min_doc_id(cluster)]


@pytest.mark.parametrize("size", [3, 700])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    elements = rng.integers(0, 2**64, size, np.uint64)
    weights_a, weights_b = rng.integers(1000, 6000, (2, size), np.uint16)
    minhash = LshBanding(bands=1000, rows=4).samples
    collision_rate = np.mean(
        minhash(elements, weights_a) == minhash(elements[::-1], weights_b[::-1])
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert collision_rate == pytest.approx(similarity, abs=0.025)
