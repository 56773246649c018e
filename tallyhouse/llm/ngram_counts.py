"""Count the n-grams of a corpus for Kneser-Ney smoothing, one order at a time.

Each text block pre-aggregates its highest-order n-grams and partitions them by hash, so a frequent
n-gram is shuffled once per block and shards stay balanced. Each shard's task aggregates its input,
writes it, and shuffles the derived counts for the next lower order: each distinct n-gram adds one
left neighbour to its suffix and one continuation to its context.

N-grams are shuffled as packed columns of word ids. Frequent words have the smallest ids, which
compress best, and the first column is sorted and delta-encoded.
"""

import os
from collections.abc import Iterator
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, shiftright, shiftrightunsigned
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import (
    argsort_hashes,
    hash_rows,
    expand_ranges,
    lengths_to_offsets,
    pack,
    run_bounds,
    run_sums,
    unpack,
)
from tallyhouse.llm.dealing import ShuffleStage, plan_shuffle_stages
from tallyhouse.llm.frames import checkpoint_and_release, task_count
from tallyhouse.llm.hash_arrays import MemoryMappedTable, write_shard
from tallyhouse.llm.words import (
    WHITESPACE_TABLE,
    hash_bytes,
    split_words,
    iter_text_blocks,
)
from tallyhouse.operators.numbering import number_rows

ENTRIES_PER_SHARD = 1_000_000

# Id 0 is reserved for unknown words, since a table lookup returns 0 for a missing key.
_START, _FIRST_WORD = 1, 2
# Count columns below the highest order: the number of left neighbours, then, for the n-gram as a
# context, the sum of its continuations' counts and how many of those are 1, 2 and greater than 2.
_LOWER_ORDER_COUNTS = 5
# Statistics per order: the number of n-grams with each count from 1 to 4, the number of distinct
# n-grams, and the sum of their counts.
_TALLIES_PER_ORDER = 6
_SHUFFLE_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "words": pa.list_(pa.binary()),
        "counts": pa.map_(pa.int32(), pa.binary()),
        "tallies": pa.list_(pa.int64()),
    }
)


class Tokens(NamedTuple):
    """A batch of tokenized texts, with the token count of each text in ``lengths``.

    ``sequence`` has start-of-text padding before each text and the actual tokens at the positions in
    ``places``. Its values are indices into the ``ids`` and training ``counts`` of distinct tokens.
    """

    sequence: np.ndarray
    places: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


def read_tokens(texts: pa.Array, vocabulary: MemoryMappedTable, order: int) -> Tokens:
    """Tokenize ``texts`` and pad them for n-grams of the given ``order``."""
    hashes, term_indices, lengths = _extract_terms(texts)
    ids, counts = vocabulary.look_up(hashes).T
    offsets = lengths_to_offsets(lengths + order - 1)
    positions = expand_ranges(offsets[:-1] + order - 1, lengths)
    sequence = np.full(offsets[-1], len(ids))
    sequence[positions] = term_indices
    return Tokens(sequence, positions, np.append(ids, _START), counts, lengths)


def count_vocabulary(
    texts: DataFrame, folder: str, entries_per_shard: int
) -> tuple[int, int, int]:
    """Write each token's id and count. Return the token count, vocabulary size and shard count."""
    partial_counts_df = texts.mapInArrow(_count_terms, "hash long, count long")
    totals_df = checkpoint_and_release(
        partial_counts_df.groupBy("hash").agg(F.sum("count").alias("count"))
    )
    ranked_df = number_rows(totals_df, [desc("count"), "hash"], start=_FIRST_WORD)
    token_count, vocabulary_size = ranked_df.agg(F.sum("count"), F.count("*")).first()
    shards = task_count(texts.sparkSession, vocabulary_size, entries_per_shard)
    shard_id = shiftright(shiftrightunsigned("hash", 32) * shards, 32).cast("int")
    write_partition = partial(
        _write_vocabulary_shard, folder=_table_folder(folder, "words"), shards=shards
    )
    ranked_df.repartitionById(shards, shard_id).mapInArrow(
        write_partition, "rows long"
    ).count()
    return token_count or 0, vocabulary_size, shards


def count_ngrams(
    texts: DataFrame,
    vocabulary: MemoryMappedTable,
    folder: str,
    order: int,
    shards: int,
) -> list[list[int]]:
    """Write n-gram counts up to ``order``. Return the statistics for each order, lowest first."""
    first_stage, *relay_stages = plan_shuffle_stages(shards)
    count_partition = partial(
        _count_block_ngrams, vocabulary=vocabulary, order=order, deal=first_stage
    )
    counts_df = texts.mapInArrow(count_partition, from_arrow_schema(_SHUFFLE_SCHEMA))
    if relay_stages:
        # A retried task may form different blocks and so route an n-gram through a different relay.
        counts_df = checkpoint_and_release(counts_df)
    for n in range(order, 0, -1):
        steps = [
            partial(_merge_and_forward_counts, deal=stage) for stage in relay_stages
        ]
        steps.append(
            partial(
                _reduce_shard,
                folder=_table_folder(folder, f"{n}-grams"),
                deal=first_stage,
            )
        )
        for step in steps:
            partitioned_df = counts_df.repartitionById(shards, "shard")
            counts_df = partitioned_df.mapInArrow(
                partial(step, n=n, order=order), counts_df.schema
            )
    stats = counts_df.agg(
        *(F.sum(col("tallies")[i]) for i in range(order * _TALLIES_PER_ORDER))
    ).first()
    return np.reshape(stats, (order, _TALLIES_PER_ORDER)).tolist()


def open_vocabulary_table(
    spark: SparkSession, folder: str, shards: int
) -> MemoryMappedTable:
    """Open the table of token ids and counts, keyed by the hash of each token's bytes."""
    return MemoryMappedTable(spark, _table_folder(folder, "words"), shards, 2)


def open_ngram_table(
    spark: SparkSession, folder: str, n: int, order: int, shards: int
) -> MemoryMappedTable:
    """Open the table of counts for n-grams of ``n`` words, keyed by the hash of their word ids."""
    return MemoryMappedTable(
        spark, _table_folder(folder, f"{n}-grams"), shards, _width(n, order)
    )


class _Ngrams(NamedTuple):
    """Word id columns, and count columns keyed by index. Omitted count columns are all zero."""

    words: list[np.ndarray]
    counts: dict[int, np.ndarray]

    def added_up(self) -> tuple["_Ngrams", np.ndarray]:
        """Sum counts by n-gram. Return the distinct n-grams and their hashes, sorted by hash."""
        hashes = hash_rows(self.words)
        sort_indices = argsort_hashes(hashes)
        hashes = hashes.take(sort_indices)
        bounds = run_bounds(hashes)
        first_indices = sort_indices.take(bounds[:-1])
        sums = {
            n: run_sums(column.take(sort_indices), bounds)
            for n, column in self.counts.items()
        }
        return (
            _Ngrams([column.take(first_indices) for column in self.words], sums),
            hashes[bounds[:-1]],
        )

    def dealt(self, deal: ShuffleStage) -> pa.RecordBatch:
        """Aggregate the n-grams and pack them into one shuffle record per non-empty target shard."""
        (words, counts), hashes = self.added_up()
        records = []
        for shard_id, shard_rows in deal.parcels(hashes):
            sort_indices = np.argsort(words[0][shard_rows])
            first_column, *other_columns = (
                column[shard_rows][sort_indices] for column in words
            )
            first_column[1:] -= first_column[:-1]
            records.append(
                {
                    "shard": shard_id,
                    "words": list(map(pack, [first_column, *other_columns])),
                    "counts": {
                        n: pack(column[shard_rows][sort_indices])
                        for n, column in counts.items()
                    },
                }
            )
        return pa.RecordBatch.from_pylist(records, _SHUFFLE_SCHEMA)

    def one_order_lower(self) -> Iterator["_Ngrams"]:
        """Yield the suffix counts, then the context counts, derived from these distinct n-grams."""
        count = self.counts[0]
        yield _Ngrams(self.words[1:], {0: count > 0})
        yield _Ngrams(
            self.words[:-1], {1: count, 2: count == 1, 3: count == 2, 4: count > 2}
        )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and token counts per text."""
    words = split_words(texts, WHITESPACE_TABLE)
    hashes, ids = words.hashed_terms()
    term_indices = np.insert(ids, np.cumsum(words.lengths), len(hashes))
    # Words are never empty, so the empty string can serve as the end-of-text token.
    return np.append(hashes, hash_bytes([b""])), term_indices, words.lengths + 1


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        hashes, term_indices, _ = _extract_terms(block["text"])
        yield pa.record_batch(
            {"hash": hashes.view(np.int64), "count": np.bincount(term_indices)}
        )


def _write_vocabulary_shard(
    batches: Iterator[pa.RecordBatch], folder: str, shards: int
) -> Iterator[pa.RecordBatch]:
    chunks = [
        np.column_stack(batch.select(["hash", "id", "count"]).columns)
        for batch in batches
    ]
    rows = np.concatenate([np.empty((0, 3), np.int64), *chunks])
    hashes = rows[:, 0].astype(np.uint64)
    shard_id = TaskContext.get().partitionId()
    write_shard(folder, shard_id, shards, hashes, rows[:, 1:], key_type=np.uint64)
    yield pa.record_batch({"rows": [len(rows)]})


def _count_block_ngrams(
    batches: Iterator[pa.RecordBatch],
    vocabulary: MemoryMappedTable,
    order: int,
    deal: ShuffleStage,
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        tokens = read_tokens(block["text"], vocabulary, order)
        ids = _downcast(tokens.ids)[tokens.sequence]
        words = [ids[tokens.places - lag] for lag in reversed(range(order))]
        yield _Ngrams(words, {0: np.ones(len(tokens.places), dtype=bool)}).dealt(deal)


def _merge_and_forward_counts(
    batches: Iterator[pa.RecordBatch], n: int, order: int, deal: ShuffleStage
) -> Iterator[pa.RecordBatch]:
    partial_counts, stats = _read_shuffle_input(batches, n, order)
    yield _tallies_to_batch(stats)
    yield partial_counts.dealt(deal)


def _reduce_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    n: int,
    order: int,
    deal: ShuffleStage,
) -> Iterator[pa.RecordBatch]:
    """Aggregate and write one shard of order ``n``. Yield its statistics and lower-order counts."""
    shard_id = TaskContext.get().partitionId()
    partial_counts, stats = _read_shuffle_input(batches, n, order)
    ngrams, hashes = partial_counts.added_up()
    write_shard(
        folder, shard_id, deal.tasks, hashes, np.column_stack([*ngrams.counts.values()])
    )
    count = ngrams.counts[0]
    stats[n - 1] = [
        *((count == k).sum() for k in (1, 2, 3, 4)),
        (count > 0).sum(),
        count.sum(),
    ]
    yield _tallies_to_batch(stats)
    if n > 1:
        for lower_ngrams in ngrams.one_order_lower():
            yield lower_ngrams.dealt(deal)


def _read_shuffle_input(
    batches: Iterator[pa.RecordBatch], n: int, order: int
) -> tuple[_Ngrams, np.ndarray]:
    rows = [row for batch in batches for row in batch.to_pylist()]
    stats = sum(
        (row["tallies"] or 0 for row in rows),
        np.zeros(order * _TALLIES_PER_ORDER, np.int64),
    )
    width = _width(n, order)
    chunks = [[np.empty(0, np.uint8)] * (n + width)]
    for record in filter(itemgetter("words"), rows):
        deltas, *other_columns = map(unpack, record["words"])
        counts = [np.zeros(len(deltas), np.uint8)] * width
        for column_index, packed in record["counts"]:
            counts[column_index] = _downcast(unpack(packed))
        chunks.append([*map(_downcast, [np.cumsum(deltas), *other_columns]), *counts])
    columns = list(map(np.concatenate, zip(*chunks)))
    return _Ngrams(columns[:n], dict(enumerate(columns[n:]))), stats.reshape(
        order, _TALLIES_PER_ORDER
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def _tallies_to_batch(stats: np.ndarray) -> pa.RecordBatch:
    record = {"shard": TaskContext.get().partitionId(), "tallies": stats.ravel()}
    return pa.RecordBatch.from_pylist([record], _SHUFFLE_SCHEMA)


def _width(n: int, order: int) -> int:
    return 1 if n == order else _LOWER_ORDER_COUNTS


def _table_folder(folder: str, table_name: str) -> str:
    """Return a path whose name includes the model, as executors may identify tables by name alone."""
    return f"{folder}/{os.path.basename(folder)}.{table_name}"
