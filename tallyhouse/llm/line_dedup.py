"""Deduplicate runs of lines across a corpus, such as menus, footers, licences and quoted paragraphs.

A sliding window over each text's lines produces overlapping chunks. A chunk's length depends only
on its own lines, so a passage yields the same chunks regardless of position. Chunks are first
counted by hash alone. Those whose hash occurs more than once are then compared byte for byte, and
all but the first occurrence of each are removed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tallyhouse.llm.arrays import (
    hash_rows,
    expand_ranges,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from tallyhouse.llm.frames import (
    DOCUMENT_KEY_TYPE,
    checkpoint_and_release,
    document_key,
    unwrap_rows,
    wrap_rows,
)
from tallyhouse.llm.words import byte_lengths, hash_bytes, iter_text_blocks
from tallyhouse.operators.frames import with_columns_no_pushdown
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class ChunkingConfig:
    """Thresholds for splitting texts into chunks that are eligible for deduplication.

    A passage is eligible if it is a single line of at least ``paragraph_bytes``, or has at least
    ``window`` lines and ``min_bytes``, so a heading, a closing bracket or a few blank lines are not
    removed on their own. Line feeds are not counted, unless they alone reach ``min_bytes``.

    The chunks are the shortest eligible passages starting at each line and ending at each line.
    Any longer passage is covered by the chunks inside it, so its duplicates are removed in full.
    """

    paragraph_bytes: int = 256
    window: int = 2
    min_bytes: int = 32

    def chunks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the eligible chunks of each ``document`` as ``start`` line, ``lines`` and ``hash``."""
        for block in iter_text_blocks(batches):
            line_lists = pc.split_pattern(
                block["text"].cast(pa.binary()).fill_null(b""), b"\n"
            )
            lines = line_lists.flatten()
            line_counts = line_lists.value_lengths().to_numpy()
            line_numbers = expand_ranges(np.zeros_like(line_counts), line_counts)
            hashes = hash_bytes(lines.to_numpy(zero_copy_only=False))
            sizes = byte_lengths(lines)
            doc_indices = lengths_to_parent_indices(line_counts)
            starts, lengths = self._spans(sizes, doc_indices)
            columns = {
                "document": block["document"].take(doc_indices[starts]),
                "start": line_numbers[starts],
                "lines": lengths,
                "hash": _hash_spans(hashes, starts, lengths).view(np.int64),
            }
            yield pa.record_batch(columns)

    def _spans(
        self, sizes: np.ndarray, owners: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's start line and length. ``owners`` holds each line's document index."""
        line_indices = np.arange(len(sizes))
        forward_lengths = self._lengths(sizes)
        backward_lengths = self._lengths(sizes[::-1])[::-1]
        backward_starts = line_indices + 1 - backward_lengths
        in_bounds = line_indices + forward_lengths <= len(sizes)
        is_new = (backward_starts >= 0) & (
            forward_lengths.take(backward_starts, mode="clip") != backward_lengths
        )
        starts = np.concatenate([line_indices[in_bounds], backward_starts[is_new]])
        lengths = np.concatenate([forward_lengths[in_bounds], backward_lengths[is_new]])
        in_same_doc = owners[starts] == owners[starts + lengths - 1]
        return starts[in_same_doc], lengths[in_same_doc]

    def _lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return the line count of the shortest eligible passage starting at each line."""
        offsets = lengths_to_offsets(sizes)
        lines_to_min_bytes = np.searchsorted(
            offsets, offsets[:-1] + self.min_bytes
        ) - np.arange(len(sizes))
        window_lengths = np.maximum(
            self.window, np.minimum(lines_to_min_bytes, self.min_bytes + 1)
        )
        return np.where(sizes >= self.paragraph_bytes, 1, window_lengths)


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    count_as: str | None = "n_removed_lines",
) -> DataFrame:
    """Remove duplicate chunks from ``docs`` and add the removed line count as column ``count_as``.

    Each chunk is kept at its first position in the document with the smallest id, nulls last. All
    rows are returned: null text stays null, and fully duplicated text becomes empty. Rows with the
    same id and text count as one document and get the same result. Lines are split on line feeds.

    Chunks overlap, and a line is removed if any chunk containing it occurred earlier. A long run of
    identical lines therefore collapses to one, and the first occurrence of a line is always kept.
    """
    rows = wrap_rows(docs, document=document_key())
    texts = rows.select("document", col("row.text").alias("text"))
    schema = f"document {DOCUMENT_KEY_TYPE}, start long, lines long, hash long"
    chunks = materialize(texts.mapInArrow(chunking.chunks, schema))
    duplicate_hashes = chunks.groupBy("hash").count().filter("count > 1").select("hash")
    candidates = skew_safe_join(chunks, duplicate_hashes, ["hash"], "left_semi").select(
        "document", struct("start", "lines").alias("chunk")
    )
    duplicates = candidates.join(
        _find_first_occurrences(rows, candidates), ["document", "chunk"], "left_anti"
    )
    # The texts are shuffled twice. Checkpointing frees the first shuffle's files before the second runs.
    joined = skew_safe_join(
        rows,
        checkpoint_and_release(_group_chunks_by_document(duplicates)),
        ["document"],
        "left",
    )
    has_duplicates = col("chunks").isNotNull()
    deduped_text = arrow_udf(_remove_chunks, "binary")(
        when(has_duplicates, col("row.text").cast("binary")), "chunks"
    )
    count_columns = (
        {count_as: coalesce(_count_covered_lines("chunks"), lit(0))} if count_as else {}
    )
    deduped = with_columns_no_pushdown(
        joined.withColumn("text", deduped_text), text=col("text").cast("string")
    )
    return unwrap_rows(deduped, text=coalesce("text", "row.text"), **count_columns)


def _hash_spans(
    line_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Combine ``line_hashes`` into one hash for each span given by ``starts`` and ``lengths``."""
    span_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > offset)
        span_hashes[active] = hash_rows(
            [span_hashes[active], line_hashes[starts[active] + offset]]
        )
    return span_hashes


def _group_chunks_by_document(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("document").agg(
        sort_array(collect_set("chunk")).alias("chunks")
    )


def _count_covered_lines(chunks: str) -> Column:
    """Count the lines covered by the sorted ``chunks``, counting overlaps once."""

    def merge_chunk(acc: Column, chunk: Column) -> Column:
        stop = greatest(acc["stop"], chunk["start"] + chunk["lines"])
        total = acc["total"] + stop - greatest(acc["stop"], chunk["start"])
        return struct(total.alias("total"), stop.alias("stop"))

    zero = lit(0).cast("long")
    return aggregate(
        chunks, struct(zero.alias("total"), zero.alias("stop")), merge_chunk
    )["total"]


def _find_first_occurrences(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the first ``document`` and ``chunk`` in each group of byte-identical ``candidates``."""
    texts = skew_safe_join(rows, _group_chunks_by_document(candidates), ["document"])
    contents = arrow_udf(_extract_chunk_bytes, "array<binary>")(
        col("row.text").cast("binary"), "chunks"
    )
    extracted = texts.select(
        "document", col("chunks").alias("chunk"), contents.alias("content")
    )
    return (
        extracted.select("document", inline(arrays_zip("chunk", "content")))
        .groupBy("content")
        .agg(F.min(struct("document", "chunk")).alias("first"))
        .select("first.*")
    )


def _extract_chunk_bytes(texts: pa.Array, chunks: pa.Array) -> pa.Array:
    """Extract the bytes of the given chunks from each text."""
    contents = [
        [b"\n".join(lines[span]) for span in spans]
        for lines, spans in _locate_chunks(texts, chunks)
    ]
    return pa.array(contents, pa.list_(pa.binary()))


def _remove_chunks(texts: pa.Array, chunks: pa.Array) -> pa.Array:
    """Remove the given chunks from each text, preserving nulls."""
    deduped_texts = []
    for lines, spans in _locate_chunks(texts, chunks):
        keep_mask = np.ones(len(lines), dtype=bool)
        for span in spans:
            keep_mask[span] = False
        deduped_texts.append(b"\n".join(compress(lines, keep_mask)))
    return pc.if_else(texts.is_valid(), pa.array(deduped_texts, pa.binary()), None)


def _locate_chunks(
    texts: pa.Array, chunks: pa.Array
) -> Iterator[tuple[list[bytes], list[slice]]]:
    for text, text_chunks in zip(texts, chunks.to_pylist()):
        spans = [
            slice(chunk["start"], chunk["start"] + chunk["lines"])
            for chunk in text_chunks or ()
        ]
        yield (text.as_py() or b"").split(b"\n"), spans
