"""Test every corpus query against the sample, edge-case and empty corpora."""

import hashlib
import math
import struct
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
import tiktoken

from tallyhouse import specs
from tallyhouse.llm import bpe, queries
from tests.comparing import assert_same_rows, physical_plan
from tests.llm.corpus import read_rows, run_in_duckdb
from tests.llm.test_line_dedup import deduplicate_sequentially
from tests.llm.test_near_duplicates import group_by_brute_force, get_min_doc_id


@pytest.fixture
def results(spark, small_dir, odd_corpus, empty_corpus):
    """Query runner that checks the plan and returns (directory, documents, result rows) per corpus."""

    def run_query(query, native=False):
        def run_on_corpus(data_dir):
            result_df = query(spark, data_dir)
            forbidden_operators = [
                "CartesianProduct",
                "NestedLoop",
                "BatchEvalPython",
                *["Arrow"] * native,
            ]
            assert not [
                name for name in forbidden_operators if name in physical_plan(result_df)
            ]
            return (
                data_dir,
                read_rows(data_dir, "documents", "doc_id", "text"),
                result_df.collect(),
            )

        with ThreadPoolExecutor() as pool:
            return list(pool.map(run_on_corpus, [small_dir, odd_corpus, empty_corpus]))

    return run_query


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def encode_utf8(text):
    return (text or "").encode()


def assign_fold(doc_id, num_folds):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.benchmark_overlap])
def test_query_matches_sql_spec(results, query):
    for data_dir, _, rows in results(query, native=query is queries.url_verdicts):
        assert_same_rows(
            rows, run_in_duckdb(specs.load_sql_spec(query.__name__), data_dir)
        )


def test_mixed_shards(results):
    for _, docs, rows in results(queries.mixed_shards, native=True):
        expected = [
            (doc_id, len(encode_utf8(text)) + 8, zlib.crc32(encode_utf8(text)), "rows")
            for doc_id, text in docs
        ]
        assert_same_rows([row[:4] for row in rows], expected)
        slots_by_shard = [
            sorted(row.slot for row in rows if row.shard == shard)
            for shard in range(24)
        ]
        assert sum(map(len, slots_by_shard)) == len(docs)
        assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
        assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_token_round_trip(results):
    ranks = {
        token: rank
        for rank, token in enumerate(bpe.Vocabulary.read().tokens.to_pylist())
    }
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    encode = tiktoken.Encoding("whole", **options).encode_ordinary

    def compute_count_and_digests(text):
        token_ids = encode(text or "")
        return (
            len(token_ids),
            sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            sha256(encode_utf8(text)),
        )

    for _, docs, rows in results(queries.token_round_trip):
        assert_same_rows(
            rows, [(doc_id, *compute_count_and_digests(text)) for doc_id, text in docs]
        )


def test_duplicate_groups(results):
    for _, docs, rows in results(queries.duplicate_groups):
        assert_same_rows(
            rows,
            [
                (doc_id, get_min_doc_id(g))
                for g in group_by_brute_force(docs)
                for doc_id, _ in g
            ],
        )


def test_language_model_scores(results):
    for _, docs, rows in results(queries.language_model_scores):
        tokenized_docs = [
            (
                doc_id,
                assign_fold(doc_id, 7) == 2,
                [*encode_utf8(text).lower().split(), None],
            )
            for doc_id, text in docs
        ]
        counts = Counter(
            token
            for _, held_out, tokens in tokenized_docs
            if not held_out
            for token in tokens
        )
        total, smoothed_total = counts.total(), counts.total() + len(counts) + 1
        expected = [
            (
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            )
            + (
                sum(
                    math.log10((counts[token] + 1) / smoothed_total) for token in tokens
                ),
            )
            for doc_id, held_out, tokens in tokenized_docs
        ]
        assert_same_rows([row[:6] for row in rows], expected)
        assert all(-math.inf < row.score < 0 for row in rows)


def test_quality_scores(results):
    for _, docs, rows in results(queries.quality_scores):
        assert_same_rows(
            [row[:2] for row in rows],
            [(doc_id, assign_fold(doc_id, 3) == 1) for doc_id, _ in docs],
        )
        assert all(
            0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
        )


def test_quality_prediction_accuracy_on_held_out_documents(spark, medium_dir):
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, medium_dir).filter("held_out").collect()
    is_correct = [
        row.predicted == labels[row.doc_id] for row in rows if row.doc_id in labels
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) > 0.95


def test_similar_vectors(results):
    (data_dir, _, sample_rows), (_, _, edge_case_rows), (_, _, empty_corpus_rows) = (
        results(queries.similar_vectors)
    )
    ids, vectors = map(
        np.array, zip(*read_rows(data_dir, "embeddings", "vec_id", "embedding"))
    )
    ground_truth = {
        (query_id, neighbour_id)
        for query_id, vector in zip(ids[ids % 20 == 0], vectors[ids % 20 == 0])
        for neighbour_id in ids[ids != query_id][
            np.argsort(-vectors[ids != query_id] @ vector)[:20]
        ]
    }
    assert len(sample_rows) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in sample_rows}
    ) >= 0.9 * len(ground_truth)
    assert_same_rows(edge_case_rows, [(120, 1, 140, 1.0), (140, 1, 120, 1.0)])
    assert empty_corpus_rows == []


def test_deduplicated_lines(results):
    for _, docs, rows in results(queries.deduplicated_lines):
        assert_same_rows(rows, deduplicate_sequentially(docs))
