"""TF-IDF weighted word shingles, with document frequencies computed over the whole corpus.

A corpus has about as many shingles as words, too many to shuffle as rows. Instead, each block of
documents sends its distinct shingle hashes, sorted and packed, to reducers partitioned by hash
range. The reducers return only the frequencies, in request order, so no shingle carries a document
id, and even a shingle found in every document is shuffled only once per block.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    count,
    make_valid_utf8,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.llm.arrays import (
    as_lists,
    argsort_hashes,
    hash_rows,
    expand_ranges,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack,
    run_bounds,
    unpack,
)
from tallyhouse.llm.dealing import ShuffleStage, plan_shuffle_stages
from tallyhouse.llm.frames import (
    DOCUMENT_KEY_TYPE,
    checkpoint_and_release,
    document_key,
    task_count,
)
from tallyhouse.llm.words import (
    PUNCTUATION_TABLE,
    byte_strings,
    split_words,
    iter_text_blocks,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.scratch import materialize

SHINGLES_PER_COUNTER = 2_000_000
# Fixed-point scale for weights, so that their sums are exact in any order.
WEIGHT_STEPS = 1024

_BLOCK_SCHEMA = f"documents array<{DOCUMENT_KEY_TYPE}>, n_words long, terms binary, ids binary, lengths binary"
_REQUEST_SCHEMA = "asker long, counter long, gaps binary, spread binary"
_RESPONSE_SCHEMA = "asker long, counter long, frequencies binary"
_WEIGHTED_SHINGLES_SCHEMA = (
    f"document {DOCUMENT_KEY_TYPE}, shingles binary, weights binary, total long,"
    " lowest_frequency long, above_lowest long"
)


def build_word_blocks(docs: DataFrame) -> DataFrame:
    """Split ``docs`` into lower-cased words and materialize them as packed blocks with unique ids."""
    texts = docs.select(
        document_key().alias("document"), make_valid_utf8("text").alias("text")
    )
    blocks = texts.mapInArrow(_pack_words, _BLOCK_SCHEMA)
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def compute_weighted_shingles(
    blocks: DataFrame, width: int, min_shared: float
) -> DataFrame:
    """Return the first ``document``, ``shingles``, ``weights`` and ``total`` per distinct text.

    Shingles are 64-bit and weights 16-bit. A shingle is ``width`` consecutive words; a shorter,
    non-empty text is a single shingle. Its weight is (1 + ln tf) * (1 + log((N + 1) / df)), with
    the second logarithm in base N + 1. This bounds the IDF factor between 1 and 2, so a large
    cluster of near duplicates cannot down-weight its common text until only the differences count.

    ``shared`` is the weight of the shingles that also occur in another text. Texts where it is
    below ``min_shared`` of the total are dropped, as no other text can reach that similarity.
    """
    spark = blocks.sparkSession
    n_docs, n_words = blocks.agg(F.sum(size("documents")), F.sum("n_words")).first()
    first_stage, *later_stages = plan_shuffle_stages(
        task_count(spark, n_words or 0, SHINGLES_PER_COUNTER)
    )
    requests = blocks.mapInArrow(
        partial(_request_block_frequencies, width=width, deal=first_stage),
        _REQUEST_SCHEMA,
    )
    responses = sort_array(collect_list(struct("counter", "frequencies"))).alias(
        "answers"
    )
    per_block = _resolve_frequency_requests(
        requests, first_stage.tasks, later_stages
    ).groupBy(col("asker").alias("block"))
    blocks_with_frequencies = blocks.join(
        per_block.agg(responses).hint("shuffle_hash"), "block"
    )
    compute_weights = partial(
        _compute_shingle_weights, width=width, documents=n_docs, min_shared=min_shared
    )
    # A text's rarest shingles are unique to it if they occur only in its exact duplicates.
    has_unique_shingles = F.min("lowest_frequency") == count("*")
    return (
        blocks_with_frequencies.mapInArrow(compute_weights, _WEIGHTED_SHINGLES_SCHEMA)
        .groupBy("document.fingerprint")
        .agg(
            F.min("document").alias("document"),
            *(any_value(name).alias(name) for name in ("shingles", "weights", "total")),
            when(has_unique_shingles, F.min("above_lowest"))
            .otherwise(F.min("total"))
            .alias("shared"),
        )
        .filter(col("shared") / col("total") >= min_shared)
        .drop("fingerprint")
    )


class _Shingles(NamedTuple):
    """An inverted index of a block's distinct shingles, sorted by hash.

    ``spread`` is each shingle's document frequency within the block. ``owners`` and ``repeats``
    hold the postings, grouped by shingle: document indices and term frequencies.
    """

    hashes: np.ndarray
    spread: np.ndarray
    owners: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, block: pa.StructScalar, width: int) -> "_Shingles":
        terms, ids, lengths = (
            unpack(block[name].as_py()) for name in ("terms", "ids", "lengths")
        )
        offsets = lengths_to_offsets(np.maximum(lengths, width))
        padded = np.zeros(offsets[-1] + width, np.uint64)
        padded[expand_ranges(offsets[:-1], lengths)] = terms.view(np.uint64)[ids]
        counts = np.where(lengths > 0, np.diff(offsets) - width + 1, 0)
        window_hashes = hash_rows(
            padded[shift : shift + offsets[-1]] for shift in range(width)
        )
        hashes = window_hashes[expand_ranges(offsets[:-1], counts)]
        order = argsort_hashes(hashes)
        hashes = hashes[order]
        doc_indices = lengths_to_parent_indices(counts)[order]
        posting_bounds = run_bounds(hashes, doc_indices)
        hashes = hashes[posting_bounds[:-1]]
        doc_indices = doc_indices[posting_bounds[:-1]]
        hash_bounds = run_bounds(hashes)
        return cls(
            hashes[hash_bounds[:-1]],
            np.diff(hash_bounds),
            doc_indices,
            np.diff(posting_bounds),
        )


def _pack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = split_words(pc.utf8_lower(block["text"]), PUNCTUATION_TABLE)
        terms, ids = words.hashed_terms()
        yield pa.record_batch(
            {
                "documents": as_lists(block["document"], [len(block)]),
                "n_words": [len(ids)],
                "terms": [pack(terms)],
                "ids": [pack(ids)],
                "lengths": [pack(words.lengths)],
            }
        )


def _resolve_frequency_requests(
    requests: DataFrame, n_reducers: int, later_stages: list[ShuffleStage]
) -> DataFrame:
    """Return the shingle ``frequencies`` for each request, keyed by ``asker`` and ``counter``.

    While ``later_stages`` remain, a reducer sees only some of the requests for its shingles.
    It forwards its partial counts to the next stage and responds with the totals it gets back.
    """

    def partition_by_reducer(df: DataFrame) -> DataFrame:
        return df.repartitionById(n_reducers, col("counter").cast("int"))

    if later_stages:
        requests = checkpoint_and_release(requests)
        forwarded = partition_by_reducer(requests).mapInArrow(
            partial(_forward_requests, deal=later_stages[0]), _REQUEST_SCHEMA
        )
        responses = _resolve_frequency_requests(
            forwarded, n_reducers, later_stages[1:]
        ).toDF("counter", "teller", "frequencies")
        requests = union_all([requests, responses])
    return checkpoint_and_release(
        partition_by_reducer(requests).mapInArrow(
            _lookup_shingle_frequencies, _RESPONSE_SCHEMA
        )
    )


def _build_frequency_requests(
    asker: int, hashes: np.ndarray, spread: np.ndarray, deal: ShuffleStage
) -> Iterator[pa.RecordBatch]:
    requests = [
        {
            "asker": asker,
            "counter": reducer_id,
            "gaps": pack(np.diff(hashes[hash_range], prepend=np.uint64(0))),
            "spread": pack(spread[hash_range]),
        }
        for reducer_id, hash_range in deal.parcels(hashes)
    ]
    if requests:
        yield pa.RecordBatch.from_pylist(requests)


def _request_block_frequencies(
    batches: Iterator[pa.RecordBatch], width: int, deal: ShuffleStage
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_struct_array():
            hashes, block_freqs, _, _ = _Shingles.of(block, width)
            yield from _build_frequency_requests(
                block["block"].as_py(), hashes, block_freqs, deal
            )


class _FrequencyCounts:
    """Merged requests: sorted distinct ``hashes`` and their summed frequencies in ``spread``."""

    def __init__(self, requests: list[dict]):
        request_hashes = [
            np.cumsum(unpack(request["gaps"]).view(np.uint64)) for request in requests
        ]
        partial_counts = np.concatenate(
            [unpack(request["spread"]) for request in requests]
        )
        hashes = np.concatenate(request_hashes)
        self._ends = np.cumsum(list(map(len, request_hashes)))
        self._order = argsort_hashes(hashes)
        self._bounds = run_bounds(hashes[self._order])
        self.hashes = hashes[self._order[self._bounds[:-1]]]
        self.spread = np.add.reduceat(partial_counts[self._order], self._bounds[:-1])

    def as_asked(self, frequencies: np.ndarray) -> list[np.ndarray]:
        """Scatter per-hash ``frequencies`` into one array per request, in its original order."""
        scattered = np.empty_like(self._order)
        scattered[self._order] = frequencies.repeat(np.diff(self._bounds))
        return np.split(scattered, self._ends[:-1])


def _forward_requests(
    batches: Iterator[pa.RecordBatch], deal: ShuffleStage
) -> Iterator[pa.RecordBatch]:
    if requests := [row for batch in batches for row in batch.to_pylist()]:
        counts = _FrequencyCounts(requests)
        yield from _build_frequency_requests(
            requests[0]["counter"], counts.hashes, counts.spread, deal
        )


def _lookup_shingle_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = [row for batch in batches for row in batch.to_pylist()]
    requests = [row for row in rows if row["gaps"]]
    totals = sorted(
        (row["teller"], row["frequencies"]) for row in rows if not row["gaps"]
    )
    if requests:
        counts = _FrequencyCounts(requests)
        frequencies = (
            np.concatenate([unpack(part) for _, part in totals])
            if totals
            else counts.spread
        )
        responses = {
            name: [row[name] for row in requests] for name in ("asker", "counter")
        }
        responses["frequencies"] = list(map(pack, counts.as_asked(frequencies)))
        yield pa.record_batch(responses)


def _compute_shingle_weights(
    batches: Iterator[pa.RecordBatch], width: int, documents: int, min_shared: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_struct_array():
            hashes, block_freqs, doc_indices, term_freqs = _Shingles.of(block, width)
            responses = block["answers"].values.field("frequencies").to_pylist()
            doc_freqs = np.concatenate(list(map(unpack, responses))).repeat(block_freqs)
            idf = 2 - np.log(doc_freqs) / np.log(documents + 1)
            weights = np.rint(WEIGHT_STEPS * (1 + np.log(term_freqs)) * idf)
            total_weight = np.bincount(doc_indices, weights).astype(np.int64)
            min_freq = np.full(len(total_weight), documents)
            np.minimum.at(min_freq, doc_indices, doc_freqs)
            weight_above_min = np.bincount(
                doc_indices, weights * (doc_freqs > min_freq[doc_indices])
            ).astype(np.int64)
            is_candidate = (total_weight > 0) & (
                (min_freq > 1)
                | (weight_above_min / np.maximum(total_weight, 1) >= min_shared)
            )
            posting_indices = np.flatnonzero(is_candidate[doc_indices])
            posting_indices = posting_indices[
                np.argsort(doc_indices[posting_indices], kind="stable")
            ]
            offsets = lengths_to_offsets(np.bincount(doc_indices)[is_candidate])
            yield pa.record_batch(
                {
                    "document": block["documents"].values.take(
                        np.flatnonzero(is_candidate)
                    ),
                    "shingles": _to_binary_array(
                        hashes.repeat(block_freqs)[posting_indices], offsets
                    ),
                    "weights": _to_binary_array(
                        weights[posting_indices].astype(np.uint16), offsets
                    ),
                    "total": total_weight[is_candidate],
                    "lowest_frequency": min_freq[is_candidate],
                    "above_lowest": weight_above_min[is_candidate],
                }
            )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return byte_strings(values.view(np.uint8), offsets * values.itemsize).cast(
        pa.binary()
    )
