"""Approximate nearest neighbour search by inner product, using multi-index hashing.

A vector's binary code is the signs of 64 learned, rotated projections (iterative quantisation: Gong
and Lazebnik, 2011). Codes are split into four substrings, each with its own hash table. Two codes
within Hamming distance r differ by at most r / 4 bits in some substring, so probing each table to
that radius finds every such code (Norouzi, Punjani and Fleet, 2012). Candidates are re-ranked using
the original float vectors.

The search radius is adaptive. Each query expands it until any vector that could still beat its k-th
best score would be inside it with the target probability. Tight clusters need only a few bits.

The index is a table of bounded-size segments. Vectors are hash-partitioned across segments, so
duplicate vectors do not create oversized buckets. Blocks of queries search every segment over
several passes: one segment first, then geometrically more. Each query carries its current k-th best
score as a threshold, so later segments are probed with a smaller radius and return only candidates
that meet it. The number of candidates shuffled per query is thus logarithmic in the index size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    forall,
    lit,
    size,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    as_lists,
    as_matrix,
    expand_ranges,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from tallyhouse.llm.frames import cross_join_query_blocks, bounded_sample, task_count
from tallyhouse.operators.grouping import top_n
from tallyhouse.sources.scratch import materialize

BITS, SUBSTRINGS, SUBSTRING_BITS = 64, 4, 16

_ROTATION_ITERATIONS = 20
# Each pass multiplies the total number of segments searched by this factor.
_PASS_GROWTH = 16
_QUERY_KEYS = ["query_id", "query"]
_SEARCH_RESULT_SCHEMA = "query_id long, query long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """Materialized, numbered ``segments`` and the ``rotation`` used to compute binary codes."""

    segments: DataFrame
    segment_count: int
    rotation: np.ndarray


def build_vector_index(
    vectors: DataFrame,
    training_values: int = 1 << 19,
    segment_values: int = 1 << 21,
    seed: int = 0,
) -> VectorIndex:
    """Index the valid rows of ``vectors``, which has ``vec_id`` and ``embedding`` columns.

    The rotation is fitted on a sample with at most ``training_values`` vector components in total,
    and each segment holds about ``segment_values`` components. A row is skipped if its id is null,
    or if its vector is null, all zero or has a null or non-finite component. Shorter vectors are
    padded with trailing zeros.
    """
    valid_df = _filter_valid_vectors(vectors)
    max_width = coalesce(F.max(size("embedding")), lit(1))
    count, width = valid_df.agg(F.count("*"), max_width).first()
    sample = bounded_sample(
        valid_df.select("embedding"), max(1, training_values // width), count
    )
    rotation = fit_rotation(
        as_matrix(sample["embedding"].combine_chunks(), width), seed
    )
    segment_count = max(1, math.ceil(count * max(width, BITS) / segment_values))
    embedding_type = valid_df.schema["embedding"].dataType.simpleString()
    segment_schema = f"ids array<bigint>, vectors array<{embedding_type}>, codes array<bigint>, tables array<int>"
    partitioned_df = valid_df.repartitionById(
        segment_count, F.hash("vec_id", "embedding")
    )
    packed_df = partitioned_df.mapInArrow(
        partial(_pack_segment, rotation=rotation), segment_schema
    )
    segments_df = packed_df.withColumn("number", spark_partition_id())
    return VectorIndex(materialize(segments_df), segment_count, rotation)


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.95,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has the same columns as the indexed table, and invalid rows are skipped by the same
    rules. The score is the inner product in double precision, and ties go to the smaller
    ``vec_id``. Rows with the query's own id are excluded; if fewer than ``k`` remain, all are
    returned. Each true neighbour is found with a probability of about ``target_recall`` or higher.
    Each task processes a block of queries with about ``block_values`` components in total.

    Queries are deduplicated, but one id with two different vectors gets two rankings. Duplicate
    rows in the index are separate candidates.
    """
    key_columns = {"query_id": col("vec_id"), "query": xxhash64("embedding")}
    valid_queries_df = materialize(
        _filter_valid_vectors(queries)
        .distinct()
        .withColumns(key_columns)
        .drop("vec_id")
    )
    total_values = valid_queries_df.count() * max(len(index.rotation), BITS)
    block_count = task_count(queries.sparkSession, total_values, block_values)
    search = partial(
        _search_segments,
        rotation=index.rotation,
        k=k,
        reach=_cosine_thresholds_by_radius(target_recall),
    )

    def search_segment_range(start: int, stop: int, queries_df: DataFrame) -> DataFrame:
        segments_df = index.segments.filter(col("number").between(start, stop - 1))
        pairs_df = cross_join_query_blocks(
            segments_df, queries_df, block_count, stop - start, col("number")
        )
        return pairs_df.mapInArrow(search, _SEARCH_RESULT_SCHEMA)

    def select_top_k(candidates_df: DataFrame) -> DataFrame:
        return top_n(candidates_df, _QUERY_KEYS, [desc("score"), "vec_id"], k, "rank")

    top_k_df = select_top_k(
        search_segment_range(0, 1, valid_queries_df.withColumn("floor", lit(-math.inf)))
    )
    searched_count = 1
    while searched_count < index.segment_count:
        top_k_df, stop = materialize(top_k_df), min(
            searched_count * _PASS_GROWTH, index.segment_count
        )
        min_scores_df = top_k_df.filter(col("rank") == k).select(
            *_QUERY_KEYS, col("score").alias("floor")
        )
        candidates_df = search_segment_range(
            searched_count,
            stop,
            valid_queries_df.join(min_scores_df, _QUERY_KEYS, "left"),
        )
        top_k_df = select_top_k(top_k_df.drop("rank").union(candidates_df))
        searched_count = stop
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def fit_rotation(sample: np.ndarray, seed: int) -> np.ndarray:
    """Iteratively fit orthogonal projections that minimise the binary quantisation error."""
    scaled = sample / np.abs(sample).max(axis=1, keepdims=True)
    unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    rotation = _orthogonalize(
        np.random.default_rng(seed).standard_normal((sample.shape[1], BITS))
    )
    for _ in range(_ROTATION_ITERATIONS):
        # Adding the previous rotation determines the directions the sample leaves unconstrained.
        rotation = _orthogonalize(
            unit_vectors.T @ np.sign(unit_vectors @ rotation) + rotation
        )
    return rotation


def compute_binary_codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Return the binary code of each row of ``vectors`` as an unsigned 64-bit integer."""
    return np.packbits(vectors @ rotation > 0, axis=1).view(np.uint64).ravel()


class CodeTables:
    """Multi-index hash tables holding the row indices of ``codes``, sorted by each substring."""

    def __init__(self, codes: np.ndarray, rows: np.ndarray | None = None):
        table_offsets = np.arange(SUBSTRINGS) << SUBSTRING_BITS
        buckets = (
            codes.view(np.uint16).reshape(-1, SUBSTRINGS) + table_offsets
        ).ravel()
        self.codes = codes
        self.rows = np.argsort(buckets) // SUBSTRINGS if rows is None else rows
        self._sizes = np.bincount(buckets, minlength=SUBSTRINGS << SUBSTRING_BITS)
        self._starts = lengths_to_offsets(self._sizes)
        # Flipping f bits in table t first becomes necessary at radius 4 * f + t.
        table_ids, flip_masks = np.divmod(
            np.arange(len(self._sizes)), 1 << SUBSTRING_BITS
        )
        min_radii = SUBSTRINGS * np.bitwise_count(flip_masks) + table_ids
        self._probes = np.argsort(min_radii, kind="stable")
        self._probe_bounds = lengths_to_offsets(np.bincount(min_radii))

    def probe(self, code: np.ndarray, probed_radius: int, radius: int) -> np.ndarray:
        """Return the row indices found by expanding the search from ``probed_radius`` to ``radius``.

        The result may contain duplicates. Together with earlier probes, it covers every row within
        ``radius``. ``code`` is a single-element array. Pass -1 as ``probed_radius`` on the first call.
        """
        start, stop = self._probe_bounds[[probed_radius + 1, radius + 1]]
        probes = self._probes[start:stop]
        buckets = probes ^ code.view(np.uint16)[probes >> SUBSTRING_BITS]
        buckets = buckets[self._sizes[buckets] > 0]
        return self.rows[expand_ranges(self._starts[buckets], self._sizes[buckets])]


class _Segment:
    def __init__(self, row: pa.StructScalar, width: int):
        self._ids = row["ids"].values.to_numpy()
        self._vectors = as_matrix(row["vectors"].values, width)
        self._longest = np.linalg.norm(self._vectors, axis=1).max()
        codes = row["codes"].values.to_numpy().view(np.uint64)
        self._tables = CodeTables(codes, row["tables"].values.to_numpy())

    def nearest(
        self,
        query_id: int,
        query: np.ndarray,
        code: np.ndarray,
        min_score: float,
        k: int,
        reach: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates scoring at least ``min_score``.

        ``reach`` holds the cosine similarity threshold for each Hamming radius.
        """

        def get_required_radius(score: float) -> int:
            return np.sum(reach * score_upper_bound > score) if score > 0 else BITS

        score_upper_bound = np.linalg.norm(query) * self._longest
        distances = np.full(len(self._ids), BITS + 1, np.int8)
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        probed_radius = -1
        while probed_radius < (required_radius := get_required_radius(min_score)):
            radius = min(probed_radius + 2 * SUBSTRINGS, required_radius)
            candidate_rows = self._tables.probe(code, probed_radius, radius)
            distances[candidate_rows] = np.bitwise_count(
                self._tables.codes[candidate_rows] ^ code
            )
            new_rows = np.flatnonzero(
                (distances > probed_radius) & (distances <= radius)
            )
            new_rows = new_rows[self._ids[new_rows] != query_id]
            probed_radius = radius
            ids = np.append(ids, self._ids[new_rows])
            # Unlike a matrix product, einsum scores equal vectors equally regardless of row position.
            scores = np.append(
                scores, np.einsum("ij,j->i", self._vectors.take(new_rows, 0), query)
            )
            if len(scores) >= k:
                min_score = max(min_score, np.partition(scores, -k)[-k])
            ids = ids[scores >= min_score]
            scores = scores[scores >= min_score]
        top_indices = np.lexsort([ids, -scores])[:k]
        return ids[top_indices], scores[top_indices]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(col("vec_id").cast("long"), "embedding")


def _orthogonalize(matrix: np.ndarray) -> np.ndarray:
    left, _, right = np.linalg.svd(matrix, full_matrices=False)
    return left @ right


def _cosine_thresholds_by_radius(target_recall: float) -> np.ndarray:
    """Return the lowest cosine that meets ``target_recall`` at each radius below the code length.

    Each bit of two codes differs with probability equal to the angle between their vectors over pi.
    """
    flip_probability = np.linspace(0, 1, 2001)[:, None]
    distances = np.arange(BITS)
    binomial_coeffs = np.array([math.comb(BITS, n) for n in distances], dtype=float)
    recall = np.cumsum(
        binomial_coeffs
        * flip_probability**distances
        * (1 - flip_probability) ** (BITS - distances),
        axis=1,
    )
    return np.cos(
        np.pi * np.where(recall >= target_recall, flip_probability, 0).max(axis=0)
    )


def _pack_segment(
    batches: Iterator[pa.RecordBatch], rotation: np.ndarray
) -> Iterator[pa.RecordBatch]:
    if input_batches := list(batches):
        ids, vectors = pa.concat_batches(input_batches).columns
        tables = CodeTables(
            compute_binary_codes(as_matrix(vectors, len(rotation)), rotation)
        )
        columns = {
            "ids": ids,
            "vectors": vectors,
            "codes": tables.codes.view(np.int64),
            "tables": tables.rows.astype(np.int32),
        }
        yield pa.record_batch(
            {name: as_lists(c, [len(c)]) for name, c in columns.items()}
        )


def _search_segments(
    batches: Iterator[pa.RecordBatch], rotation: np.ndarray, k: int, reach: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            segment = _Segment(row, len(rotation))
            embeddings, query_ids, query_hashes, min_scores = (
                row["queries"].values.field(name)
                for name in ("embedding", *_QUERY_KEYS, "floor")
            )
            queries = as_matrix(
                pc.list_slice(embeddings, 0, len(rotation)), len(rotation)
            )
            codes = compute_binary_codes(queries, rotation)[:, None]
            query_args = zip(
                query_ids.to_numpy(),
                queries,
                codes,
                min_scores.fill_null(-math.inf).to_numpy(),
            )
            ids, scores = zip(
                *(segment.nearest(*query, k, reach) for query in query_args)
            )
            query_indices = lengths_to_parent_indices(list(map(len, ids)))
            yield pa.record_batch(
                {
                    "query_id": query_ids.take(query_indices),
                    "query": query_hashes.take(query_indices),
                    "vec_id": np.concatenate(ids),
                    "score": np.concatenate(scores),
                }
            )
