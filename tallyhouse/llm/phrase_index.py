"""A positional inverted index over a corpus, with phrase and proximity search.

The index is a table of segments. Each covers a few megabytes of documents and holds their term
dictionary and a positional posting list per term. Posting lists are bounded by the segment size,
even for frequent terms, and building the index needs no shuffle. The index is an ordinary
DataFrame: write it as Parquet to check later benchmarks without rescanning the corpus.

A search takes the positions of a phrase's rarest term, minus that term's offset in the phrase, as
candidate starts. It then intersects them with the remaining terms' posting lists, rarest first.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, octet_length

from tallyhouse.llm.arrays import (
    as_lists,
    expand_ranges,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack,
    batch_slices,
    unpack,
)
from tallyhouse.llm.frames import (
    DOCUMENT_KEY_TYPE,
    cross_join_query_blocks,
    document_key,
)
from tallyhouse.llm.words import (
    PUNCTUATION_TABLE,
    byte_strings,
    split_words,
    iter_text_blocks,
    translate_bytes,
)
from tallyhouse.sources.scratch import materialize

WINDOW_WORDS = 13
QUERY_BLOCK_BYTES = 2 << 20

_SEGMENT_SCHEMA = (
    f"documents array<{DOCUMENT_KEY_TYPE}>, n_words array<bigint>,"
    " terms binary, term_lengths binary, postings binary"
)
_CANDIDATES_AT_ONCE = 1 << 20


def build_index(docs: DataFrame) -> DataFrame:
    """Index every word of ``docs`` and materialize the segments in the shared folder.

    Words are split on ASCII punctuation, spaces and control characters, with A-Z lower-cased. Every
    row is indexed, including duplicates. A null text has no words.
    """
    texts_df = docs.select(document_key().alias("document"), "text")
    return materialize(texts_df.mapInArrow(_build_segments, _SEGMENT_SCHEMA))


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``document`` and ``n_words`` of each indexed row."""
    documents_df = index.select(col("documents").alias("document"), "n_words")
    return documents_df.select(inline(arrays_zip("document", "n_words")))


def find_matches(
    index: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    slack: int | None = None,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return matches for windows of ``items``: ``document``, ``item_id``, ``start`` and ``end``.

    ``items`` has an ``item_id``, returned as a string, and a ``text``. A window is ``window``
    consecutive words of an item; a shorter, non-empty item is a single window. By default, a window
    must match as an exact phrase. With ``slack``, it matches where all its distinct words appear,
    in any order, within its length plus ``slack`` words.

    Positions are zero-based word offsets in the document, end exclusive. Overlapping matches of the
    same item are merged. Items are deduplicated; duplicate documents produce duplicate matches.
    """
    queries_df = (
        items.select(col("item_id").cast("string"), "text")
        .filter("text != ''")
        .distinct()
    )
    total_bytes = queries_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    pairs_df = cross_join_query_blocks(
        index, queries_df, math.ceil(total_bytes / block_bytes)
    )
    schema = f"document {DOCUMENT_KEY_TYPE}, item_id string, start long, end long"
    return pairs_df.mapInArrow(
        partial(_search_segments, window=window, slack=slack), schema
    )


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = split_words(block["text"], PUNCTUATION_TABLE)
        terms, ids = words.terms()
        postings = np.sort(ids.astype(np.int64) * len(ids) + np.arange(len(ids)))
        term_bytes, term_offsets = translate_bytes(terms)
        yield pa.record_batch(
            {
                "documents": as_lists(block["document"], [len(block)]),
                "n_words": as_lists(words.lengths, [len(block)]),
                "terms": [pa.compress(term_bytes, "zstd", asbytes=True)],
                "term_lengths": [pack(np.diff(term_offsets))],
                "postings": [pack(np.diff(postings, prepend=0))],
            }
        )


class _Matches(NamedTuple):
    """Word spans in a segment. ``owners`` holds the index of each matched item or window."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class _Segment:
    """A decoded segment of ``size`` words. Each posting is ``term_id * size + position``."""

    def __init__(self, row: pa.StructScalar):
        term_offsets = lengths_to_offsets(unpack(row["term_lengths"].as_py()))
        term_bytes = pa.decompress(row["terms"].as_py(), term_offsets[-1], "zstd")
        self.terms = byte_strings(np.frombuffer(term_bytes, np.uint8), term_offsets)
        self.bounds = lengths_to_offsets(row["n_words"].values.to_numpy())
        self.size = self.bounds[-1]
        term_bases = np.arange(len(self.terms) + 1) * self.size
        self.postings = np.append(
            np.cumsum(unpack(row["postings"].as_py())), term_bases[-1]
        )
        self.list_starts = np.searchsorted(self.postings, term_bases)
        self.frequencies = np.diff(self.list_starts)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def search(self, texts: pa.Array, window: int, slack: int | None) -> _Matches:
        """Find the matches for all windows of ``texts`` and merge each text's overlapping spans."""
        words = split_words(texts, PUNCTUATION_TABLE)
        query_terms, ids = words.terms()
        term_ids = pc.index_in(query_terms, self.terms).fill_null(-1).to_numpy()[ids]
        widths = np.minimum(words.lengths, window)
        counts = np.where(widths > 0, words.lengths - widths + 1, 0)
        item_indices, window_starts = lengths_to_parent_indices(counts), expand_ranges(
            lengths_to_offsets(words.lengths)[:-1], counts
        )
        unknown_cumsum = lengths_to_offsets(term_ids < 0)
        all_terms_known = (
            unknown_cumsum[window_starts + widths[item_indices]]
            == unknown_cumsum[window_starts]
        )
        item_indices, window_starts = (
            item_indices[all_terms_known],
            window_starts[all_terms_known],
        )
        matches = _Matches(*np.empty((3, 0), np.int64))
        # Candidates per window are bounded by its rarest term's frequency times the number of
        # possible starts per occurrence.
        positions_by_step = (
            window_starts + np.minimum(step, widths[item_indices] - 1)
            for step in range(window)
        )
        min_frequencies = reduce(
            np.minimum,
            (self.frequencies[term_ids[positions]] for positions in positions_by_step),
        )
        cost = window + min_frequencies * (1 if slack is None else window + slack)
        for chunk in batch_slices(cost, _CANDIDATES_AT_ONCE):
            new_matches = self._intersect(
                term_ids, window_starts[chunk], widths[item_indices[chunk]], slack
            )
            matches = self._merged(
                matches,
                new_matches._replace(owners=item_indices[chunk][new_matches.owners]),
            )
        return matches

    def _intersect(
        self,
        words: np.ndarray,
        window_starts: np.ndarray,
        widths: np.ndarray,
        slack: int | None,
    ) -> _Matches:
        """Intersect posting lists to find the matches for the given windows of ``words``."""
        # Pad short windows by repeating their last word, which adds no constraint.
        offsets = np.minimum(np.arange(widths.max()), widths[:, None] - 1)
        rarest_first = np.argsort(
            self.frequencies[words[window_starts[:, None] + offsets]], axis=1
        )
        offsets = np.take_along_axis(offsets, rarest_first, axis=1)
        term_ids = words[window_starts[:, None] + offsets].astype(np.int64)
        counts = self.frequencies[term_ids[:, 0]]
        windows = lengths_to_parent_indices(counts)
        anchors = (
            self.postings[expand_ranges(self.list_starts[term_ids[:, 0]], counts)]
            % self.size
        )
        if slack is None:
            min_offsets = max_offsets = offsets
        else:
            min_offsets = np.zeros_like(offsets)
            max_offsets = min_offsets + widths[:, None] + slack - 1
        num_starts = (max_offsets - min_offsets)[windows, 0] + 1
        starts = expand_ranges(anchors - max_offsets[windows, 0], num_starts)
        windows, doc_indices = np.repeat(
            [windows, self.document_at(anchors)], num_starts, axis=1
        )
        doc_ends = self.bounds[doc_indices + 1]
        active = np.flatnonzero(starts >= self.bounds[doc_indices])
        first_pos = doc_ends.copy()
        last_pos = starts.copy()
        for step in range(term_ids.shape[1]):
            active_windows = windows[active]
            active_starts = starts[active]
            term_bases = term_ids[active_windows, step] * self.size
            search_keys = term_bases + np.minimum(
                active_starts + min_offsets[active_windows, step], self.size
            )
            positions = (
                self.postings[np.searchsorted(self.postings, search_keys)] - term_bases
            )
            first_pos[active] = np.minimum(first_pos[active], positions)
            last_pos[active] = np.maximum(last_pos[active], positions)
            active = active[
                (positions <= active_starts + max_offsets[active_windows, step])
                & (positions < doc_ends[active])
            ]
        active = active[first_pos[active] == starts[active]]
        return _Matches(windows[active], starts[active], last_pos[active] + 1)

    def _merged(self, *match_sets: _Matches) -> _Matches:
        """Concatenate ``match_sets`` and merge the overlapping spans of each item."""
        item_indices, starts, ends = map(np.concatenate, zip(*match_sets))
        sort_indices = np.lexsort([starts, item_indices])
        item_indices = item_indices[sort_indices]
        starts = starts[sort_indices]
        ends = ends[sort_indices]
        prev_max_ends = np.maximum.accumulate(
            np.append(0, item_indices * self.size + ends)
        )[:-1]
        group_starts = np.flatnonzero(
            item_indices * self.size + starts >= prev_max_ends
        )
        return _Matches(
            item_indices[group_starts],
            starts[group_starts],
            np.maximum.reduceat(ends, group_starts),
        )


def _search_segments(
    batches: Iterator[pa.RecordBatch], window: int, slack: int | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            segment = _Segment(row)
            items = row["queries"].values
            matches = segment.search(items.field("text"), window, slack)
            doc_indices = segment.document_at(matches.starts)
            yield pa.record_batch(
                {
                    "document": row["documents"].values.take(doc_indices),
                    "item_id": items.field("item_id").take(matches.owners),
                    "start": matches.starts - segment.bounds[doc_indices],
                    "end": matches.ends - segment.bounds[doc_indices],
                }
            )
