"""Vectorized word tokenization on UTF-8 bytes."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import hash_rows, lengths_to_offsets, batch_slices

# Bytes of text processed at a time, to bound task memory. A longer text is still processed whole.
BLOCK_BYTES = 4 << 20


def _build_translation_table(separators: bytes) -> bytes:
    return re.sub(separators, b" ", bytes(range(256)).lower())


# Byte translation tables that lowercase A-Z and map word separators to spaces.
WHITESPACE_TABLE = _build_translation_table(rb"[\x20\x09-\x0D]")
PUNCTUATION_TABLE = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


class Words(NamedTuple):
    """A batch of tokenized texts.

    ``edges`` holds alternating word start and end offsets into ``data``. ``lengths`` holds the
    word count of each text.
    """

    data: bytes
    edges: np.ndarray
    lengths: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the size of each word in bytes."""
        return self.edges[1::2] - self.edges[::2]

    def terms(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        # Mark the gaps between words as null to avoid copying the data.
        validity = b"\x55" * (len(self.edges) // 8 + 1)
        buffers = map(
            pa.py_buffer, [validity, np.append(self.edges, len(self.data)), self.data]
        )
        words = pa.Array.from_buffers(pa.large_binary(), len(self.edges), list(buffers))
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.drop_null().to_numpy()

    def hashed_terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`terms` but twice as fast, using 64-bit hashes that are stable across tasks.

        A word of up to 16 bytes is hashed by its size and its first and last eight bytes.
        """
        starts = self.edges[::2]
        ends = self.edges[1::2]
        sizes = self.sizes()
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        unused_bits = (8 * np.maximum(8 - sizes, 0)).view(np.uint64)
        parts = [
            windows[pos] << unused_bits
            for pos in (starts, np.maximum(ends - 8, starts))
        ]
        hashes = hash_rows([sizes, *parts])
        long_indices = np.flatnonzero(sizes > 16)
        slices = map(slice, starts[long_indices].tolist(), ends[long_indices].tolist())
        hashes[long_indices] = hash_bytes(map(self.data.__getitem__, slices))
        term_ids, unique_hashes = pd.factorize(hashes)
        return unique_hashes, term_ids


def hash_bytes(values: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), dtype=np.uint64)


def split_words(texts: pa.Array, table: bytes) -> Words:
    """Tokenize ``texts`` using one of the translation tables above. Null texts yield no words."""
    text_bytes = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    data = b" ".join([b"", *text_bytes, b" " * 8]).translate(table)
    edges = np.flatnonzero(np.diff(np.frombuffer(data, np.uint8) != ord(" "))) + 1
    lengths = np.diff(
        np.searchsorted(edges[::2], lengths_to_offsets(byte_lengths(texts) + 1))
    )
    return Words(data, edges, lengths)


def translate_bytes(
    texts: pa.Array, table: bytes | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts``, mapped through ``table``, and text offsets."""
    non_null = texts.cast(pa.large_binary()).drop_null().to_numpy(zero_copy_only=False)
    data = np.frombuffer(b"".join(non_null).translate(table), np.uint8)
    return data, lengths_to_offsets(byte_lengths(texts))


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the byte buffer ``data`` and 64-bit ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into blocks based on the byte size of its ``text`` column."""
    for batch in batches:
        for block_slice in batch_slices(byte_lengths(batch["text"]), BLOCK_BYTES):
            yield batch[block_slice]
