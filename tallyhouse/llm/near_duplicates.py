"""Cluster exact and near-duplicate documents.

Two texts are connected by an edge if their weighted MinHash signatures share a band and the exact
weighted Jaccard similarity of their TF-IDF shingles meets the threshold. Clusters are the connected
components of this graph.

Candidate pairs are never materialized. Identical texts are deduplicated, and the remaining LSH
buckets are merged into candidate pools keyed by their most central member. Each task processes one
pool, compares only members that are not yet connected, and returns just the edges that connect
them. A pool too large for one task is split into tiles, with the centre replicated to each. This
connects a large cluster of near duplicates in one pass. A second pass compares members outside the
pool's largest cluster against all of its tiles, so no connection is missed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import as_lists, expand_ranges, lengths_to_offsets
from tallyhouse.llm.frames import (
    DOCUMENT_KEY_TYPE,
    checkpoint_and_release,
    document_key,
    unwrap_rows,
    wrap_rows,
)
from tallyhouse.llm.shingles import compute_weighted_shingles, build_word_blocks
from tallyhouse.llm.weighted_minhash import LshBanding
from tallyhouse.llm.words import translate_bytes
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.grouping import top_n
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.sources.scratch import materialize

# Per-member overhead added to the shingle size, to limit the row count of a tile of tiny texts.
_MEMBER_BYTES = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. ``tile_bytes`` controls task size and never affects results."""

    threshold: float = 0.8
    shingle_words: int = 5
    banding: LshBanding = LshBanding()
    tile_bytes: int = 4 << 20


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, with the smallest id in its cluster as ``cluster_id``.

    Case and ASCII punctuation are ignored. Identical texts always share a cluster, and a text
    without words clusters only with identical texts; null is treated as empty. Duplicate rows are
    preserved, and ``cluster_id`` is null only if no member has an id.
    """
    blocks = build_word_blocks(docs)
    rows = blocks.select(inline("documents"))
    first_ids = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    clusters = first_ids.join(
        _map_duplicates_to_canonical(blocks, config), "fingerprint", "left"
    ).select("fingerprint", coalesce("leader_id", "first_id").alias("cluster_id"))
    return skew_safe_join(rows, clusters, ["fingerprint"]).select(
        "doc_id", "cluster_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id in each cluster, as defined by :func:`cluster_near_duplicates`."""
    duplicates = _map_duplicates_to_canonical(build_word_blocks(docs), config)
    rows = wrap_rows(docs, document=document_key()).select("row", "document.*")
    distinct_texts = top_n(rows, ["fingerprint"], ["unnamed", "doc_id"], 1, "copy")
    return unwrap_rows(distinct_texts.join(duplicates, "fingerprint", "left_anti"))


def _map_duplicates_to_canonical(
    blocks: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each non-canonical text's ``fingerprint`` to its cluster's canonical id, ``leader_id``."""
    signatures = _compute_signatures(blocks, config)
    members = materialize(_build_candidate_pools(signatures, config.tile_bytes))
    clusters = connected_components(
        _find_similarity_edges(
            _plan_centre_tasks(members), signatures, config.threshold
        )
    )
    multi_tile_members = members.filter("tiles > 1")
    if not multi_tile_members.isEmpty():
        cross_tile_tasks = _plan_cross_tile_tasks(
            multi_tile_members, clusters, config.tile_bytes
        )
        cross_tile_edges = materialize(
            _find_similarity_edges(cross_tile_tasks, signatures, config.threshold)
        )
        if not cross_tile_edges.isEmpty():
            clusters = connected_components(clusters.union(cross_tile_edges))
    return clusters.filter("node != component").select(
        "node.fingerprint", col("component.doc_id").alias("leader_id")
    )


def _compute_signatures(blocks: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute LSH band ``keys`` for each distinct text that could have a near duplicate.

    Each text is represented by its first document.
    """
    weighted_shingles = compute_weighted_shingles(
        blocks, config.shingle_words, config.threshold
    )
    banding = config.banding

    @arrow_udf("array<bigint>")
    def compute_band_keys(shingles: pa.Array, weights: pa.Array) -> pa.Array:
        keys = [
            banding.keys(
                np.frombuffer(s.as_py(), np.uint64), np.frombuffer(w.as_py(), np.uint16)
            )
            for s, w in zip(shingles, weights)
        ]
        return as_lists(
            np.concatenate(keys).view(np.int64), [banding.bands] * len(keys)
        )

    return checkpoint_and_release(
        weighted_shingles.withColumn("keys", compute_band_keys("shingles", "weights"))
    )


def _build_candidate_pools(signatures: DataFrame, tile_bytes: int) -> DataFrame:
    """Return one row per ``document`` and pool, with the pool's ``centre`` and number of ``tiles``.

    A bucket's centre is the member with the lowest fraction of unique content. Buckets with the
    same centre form one pool, so a cluster is fetched roughly once instead of once per band.
    """
    entries = signatures.select(
        "document",
        (1 - col("shared") / col("total")).alias("own_share"),
        (octet_length("shingles") + _MEMBER_BYTES).alias("size"),
        explode("keys").alias("key"),
    )
    buckets = entries.groupBy("key").agg(
        F.min(struct("own_share", "document"))["document"].alias("centre"),
        (count("*") > 1).alias("is_shared"),
    )
    joined = skew_safe_join(entries, buckets.filter("is_shared"), ["key"])
    members = joined.select("centre", "document", "size").distinct()
    pools = members.groupBy("centre").agg(
        ceil(F.sum("size") / tile_bytes).alias("tiles")
    )
    return skew_safe_join(members, pools, ["centre"])


def _plan_centre_tasks(members: DataFrame) -> DataFrame:
    """Plan the first pass: assign each member to one tile and replicate the centre to all tiles."""
    tiles = when(col("document") == col("centre"), _all_tile_ids(col("tiles")))
    task = explode(tiles.otherwise(array(_assign_tile(col("tiles"))))).alias("task")
    return members.select("centre", "document", col("document").alias("group"), task)


def _plan_cross_tile_tasks(
    members: DataFrame, clusters: DataFrame, tile_bytes: int
) -> DataFrame:
    """Plan the second pass: pair each outer tile with every tile in its pool.

    Inner tiles hold the pool's largest cluster according to ``clusters``; outer tiles hold the rest.
    """
    joined = skew_safe_join(
        members, clusters.toDF("document", "group"), ["document"], "left"
    )
    clustered = materialize(joined.withColumn("group", coalesce("group", "document")))
    cluster_sizes = clustered.groupBy("centre", "group").agg(
        F.sum("size").alias("size")
    )
    pools = cluster_sizes.groupBy("centre").agg(
        F.max(struct("size", "group"))["group"].alias("crowd"),
        ceil(F.max("size") / tile_bytes).alias("inner"),
        ceil((F.sum("size") - F.max("size")) / tile_bytes).alias("outer"),
    )
    inner = col("inner")
    outer = col("outer")
    in_largest_cluster = col("group") == col("crowd")
    assignments = skew_safe_join(clustered, pools.filter(outer > 0), ["centre"]).select(
        "*",
        when(in_largest_cluster, outer + _assign_tile(inner))
        .otherwise(_assign_tile(outer))
        .alias("tile"),
        explode(
            _all_tile_ids(when(in_largest_cluster, outer).otherwise(outer + inner))
        ).alias("other"),
    )
    task = sort_array(array("tile", "other"))
    return assignments.select("centre", "document", "group", task.alias("task"))


def _assign_tile(num_tiles: Column) -> Column:
    return pmod(xxhash64("document"), num_tiles)


def _all_tile_ids(num_tiles: Column) -> Column:
    return sequence(lit(0), num_tiles - 1)


def _find_similarity_edges(
    tasks: DataFrame, signatures: DataFrame, threshold: float
) -> DataFrame:
    """Return edges between the clusters that each task finds to be connected."""

    def find_pool_edges(members: pa.Table) -> pa.Table:
        return _CandidatePool(members).links(threshold)

    joined = skew_safe_join(tasks, signatures, ["document"])
    return joined.groupBy("centre", "task").applyInArrow(
        find_pool_edges, f"a {DOCUMENT_KEY_TYPE}, b {DOCUMENT_KEY_TYPE}"
    )


class _CandidatePool:
    """The candidate documents of one task, with their shingles dictionary-encoded from 0."""

    def __init__(self, members: pa.Table):
        columns = {
            name: members[name].combine_chunks() for name in members.column_names
        }
        shingles, byte_offsets = translate_bytes(columns["shingles"])
        self._shingles = (
            pa.array(shingles.view(np.uint64)).dictionary_encode().indices.to_numpy()
        )
        self._starts = byte_offsets[:-1] // 8
        self._lengths = np.diff(byte_offsets) // 8
        self._weights = translate_bytes(columns["weights"])[0].view(np.uint16)
        self._keys = columns["keys"].flatten().to_numpy().reshape(len(members), -1)
        self._total = columns["total"].to_numpy()
        self._shared = columns["shared"].to_numpy()
        self._groups = columns["group"]

    def links(self, threshold: float) -> pa.Table:
        """Return an edge from each cluster key to the smallest key in its component, omitting self-loops."""
        ranks = pc.rank(
            self._groups.field("fingerprint"), tiebreaker="dense"
        ).to_numpy()
        labels = ranks.copy()
        centrality_order = np.argsort(-self._shared / self._total)
        for num_visited, member in enumerate(centrality_order[:-1], 1):
            candidates = centrality_order[num_visited:]
            candidates = candidates[labels[candidates] != labels[member]]
            if len(candidates):
                matches = self._similar(member, candidates, threshold)
                labels[np.isin(labels, labels[matches])] = labels[member]
        sort_keys = [(field.name, "ascending") for field in self._groups.type]
        order = pc.sort_indices(self._groups, sort_keys).to_numpy()
        _, first_indices, inverse_indices = np.unique(
            labels[order], return_index=True, return_inverse=True
        )
        canonical_indices = order[first_indices][inverse_indices]
        is_merged = ranks[order] != ranks[canonical_indices]
        endpoints = [
            self._groups.take(indices[is_merged])
            for indices in (order, canonical_indices)
        ]
        return pa.table(endpoints, names=["a", "b"])

    def _similar(
        self, member: int, candidates: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return the ``candidates`` that share a band with ``member`` and meet the similarity ``threshold``."""

        def meets_threshold(overlap: np.ndarray) -> np.ndarray:
            return (
                overlap / (self._total[member] + self._total[candidates] - overlap)
                >= threshold
            )

        candidates = candidates[
            meets_threshold(np.minimum(self._shared[member], self._shared[candidates]))
        ]
        candidates = candidates[
            (self._keys[candidates] == self._keys[member]).any(axis=1)
        ]
        if not len(candidates):
            return candidates
        member_slice = slice(
            self._starts[member], self._starts[member] + self._lengths[member]
        )
        member_weights = np.zeros(len(self._shingles), np.uint16)
        member_weights[self._shingles[member_slice]] = self._weights[member_slice]
        shingle_indices = expand_ranges(
            self._starts[candidates], self._lengths[candidates]
        )
        min_weights = np.minimum(
            member_weights[self._shingles[shingle_indices]],
            self._weights[shingle_indices],
        )
        starts = lengths_to_offsets(self._lengths[candidates])[:-1]
        return candidates[
            meets_threshold(np.add.reduceat(min_weights, starts, dtype=np.int64))
        ]
