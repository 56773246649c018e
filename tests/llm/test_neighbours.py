import math

import numpy as np
import pytest
from pyspark.sql.functions import col, size, spark_partition_id

from tallyhouse.llm import neighbours
from tallyhouse.llm.frames import cross_join_query_blocks
from tallyhouse.llm.neighbours import (
    BITS,
    CodeTables,
    build_vector_index,
    fit_rotation,
    find_nearest_neighbours,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_df, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_probe_finds_all_codes_within_hamming_radius():
    rng = np.random.default_rng(0)
    bit_flips = rng.random((5000, BITS)) < rng.random((5000, 1))
    query_code = rng.integers(0, 2**64, 1, np.uint64)
    tables = CodeTables(
        np.packbits(bit_flips, axis=1).view(np.uint64).ravel() ^ query_code
    )
    candidates = set()
    for radius in range(BITS + 1):
        candidates.update(tables.probe(query_code, radius - 1, radius).tolist())
        assert candidates >= set(
            np.flatnonzero(bit_flips.sum(axis=1) <= radius).tolist()
        )
        assert radius > 8 or len(candidates) < 2000


def test_learned_rotation_is_orthogonal_and_reduces_quantization_error():
    rng = np.random.default_rng(1)
    sample = rng.normal(size=(8, 96)).repeat(40, axis=0) + rng.normal(0, 0.3, (320, 96))
    learned_rotation = fit_rotation(sample, 0)
    random_rotation = fit_rotation(sample[:0], 0)
    assert np.allclose(learned_rotation.T @ learned_rotation, np.eye(BITS))
    assert (
        np.abs(sample @ learned_rotation).sum()
        > 1.2 * np.abs(sample @ random_rotation).sum()
    )


@pytest.mark.parametrize(
    "shape", ["uniform", "clustered", "uneven_lengths", "off_centre"]
)
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(2)
    noise = rng.normal(size=(3000, 48))
    vectors = {
        "uniform": noise / np.linalg.norm(noise, axis=1, keepdims=True),
        "clustered": rng.normal(size=(30, 48)).repeat(100, axis=0) + 0.2 * noise,
        "uneven_lengths": noise * rng.lognormal(size=(3000, 1)),
        "off_centre": (noise + 2) / np.linalg.norm(noise + 2, axis=1, keepdims=True),
    }[shape]
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_vector_index(
        vectors_df, training_values=30_000, segment_values=100_000
    )
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    rows = find_nearest_neighbours(index, queries_df, 10, block_values=1600).collect()
    dot_products = vectors[::50] @ vectors.T
    dot_products[np.arange(60), np.arange(0, 3000, 50)] = -math.inf
    ground_truth = {
        (50 * q, n)
        for q, top_ids in enumerate(np.argsort(-dot_products)[:, :10])
        for n in top_ids
    }
    assert len(rows) == 600
    assert len(ground_truth & {(row.query_id, row.vec_id) for row in rows}) >= 0.9 * 600
    assert all(
        math.isclose(r.score, dot_products[r.query_id // 50, r.vec_id]) for r in rows
    )


def test_later_segments_prune_candidates_below_current_top_k(spark, monkeypatch):
    vectors = np.random.default_rng(4).normal(size=(6000, 32))
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_vector_index(vectors_df, segment_values=6000)
    candidate_counts = []
    original_top_n = neighbours.top_n

    def top_n_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_top_n(candidates_df, *args)

    monkeypatch.setattr(neighbours, "top_n", top_n_spy)
    rows = find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 300 = 0"), 10
    ).collect()
    dot_products = vectors[::300] @ vectors.T
    dot_products[np.arange(20), np.arange(0, 6000, 300)] = -math.inf
    ground_truth = {
        (300 * q, n)
        for q, top_ids in enumerate(np.argsort(-dot_products)[:, :10])
        for n in top_ids
    }
    assert (index.segment_count, len(candidate_counts), len(rows)) == (64, 3, 200)
    assert len(ground_truth & {(row.query_id, row.vec_id) for row in rows}) >= 0.9 * 200
    assert sum(candidate_counts) < 64 * 200 / 3


def test_returns_all_neighbours_when_segments_are_smaller_than_k(spark):
    vectors_df = make_df(spark, [(n, [n - 5.5, 1.0]) for n in range(12)], VECTOR_SCHEMA)
    index = build_vector_index(vectors_df, segment_values=128)
    neighbours_df = find_nearest_neighbours(
        index, vectors_df.filter("vec_id < 2"), 20, block_values=64
    )
    ranked_ids = [
        row.vec_id for row in neighbours_df.orderBy("query_id", "rank").collect()
    ]
    assert ranked_ids == [*range(1, 12), 0, *range(2, 12)]


def test_cross_join_creates_one_partition_per_segment_and_query_block(spark):
    pairs_df = cross_join_query_blocks(
        spark.range(5, 8), spark.range(200), 4, 3, col("id")
    )
    rows = pairs_df.select(spark_partition_id(), "id", size("queries")).collect()
    assert sorted(partition_id for partition_id, *_ in rows) == list(range(12))
    assert sum(num_queries for _, segment, num_queries in rows if segment == 6) == 200


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (2, [2.0]),
        (1, [-1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [*valid_rows, (None, [9.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_conflicting_columns(make_df(spark, rows, VECTOR_SCHEMA))
    neighbours_df = find_nearest_neighbours(
        build_vector_index(vectors_df), vectors_df.filter("vec_id % 2 = 0"), 20
    )
    expected_query_0 = [(0, 1, 2, 2.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0), (0, 4, 1, -1.0)]
    assert_same_rows(
        neighbours_df.collect(),
        [*expected_query_0, (2, 1, 3, 4.0), (2, 2, 0, 2.0), (2, 3, 1, -2.0)],
    )


def test_breaks_ties_between_identical_vectors_by_smallest_id(spark):
    vector = np.random.default_rng(3).normal(size=37).tolist()
    vectors_df = make_df(spark, [(n, vector) for n in range(900)], VECTOR_SCHEMA)
    index = build_vector_index(vectors_df, segment_values=20_000)
    neighbours_df = find_nearest_neighbours(
        index, vectors_df.filter("vec_id = 2"), 4
    ).orderBy("rank")
    assert [row.vec_id for row in neighbours_df.collect()] == [0, 1, 3, 4]
