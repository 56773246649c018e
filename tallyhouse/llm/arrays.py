"""Shared NumPy and Arrow utilities for hashing, grouping and integer compression."""

import io
import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_HEADER_FORMAT = "<II"
# The head byte's 256 values are divided among the nine possible tail sizes (0 to 8 bytes).
_HEADS_PER_SIZE = 256 // 9
_TAIL_LIMITS = np.array([_HEADS_PER_SIZE << 8 * size for size in range(8)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit ``values`` in place."""
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_rows(
    columns: Iterable[np.ndarray], hashes: np.ndarray | int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each row of integer ``columns``, seeded with ``hashes``."""
    for column in columns:
        hashes = mix64((hashes ^ column.astype(np.uint64, copy=False)) + GOLDEN_GAMMA)
    return hashes


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the stable ``argsort`` of uniformly distributed ``hashes`` in under half NumPy's time.

    Sorting values is much faster than sorting indices, so each index is packed into the low bits
    of its hash. The final exact sort then runs on nearly sorted input.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    unused_bits = 64 - int(hashes.max(initial=1)).bit_length()
    sort_keys = ((hashes << unused_bits) & ~index_mask) | np.arange(
        len(hashes), dtype=np.uint64
    )
    order = (np.sort(sort_keys) & index_mask).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def hash_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to one of ``num_buckets`` equal-width ranges, preserving order."""
    return (((hashes >> 32) * np.uint64(num_buckets)) >> 32).view(np.int64)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of equal ``values``."""
    for start, stop in pairwise(run_bounds(values).tolist()):
        yield int(values[start]), slice(start, stop)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` between consecutive ``bounds``."""
    return np.diff(lengths_to_offsets(values).take(bounds))


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes``, excluding the last item, sum to under ``limit``."""
    return (
        batch_slice
        for _, batch_slice in iter_runs(lengths_to_offsets(sizes)[:-1] // limit)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return np.cumsum(offsets, out=offsets)


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the ``lengths`` of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers to near their entropy, provided small values dominate.

    Each value is split into a head byte, which encodes its approximate magnitude and compresses
    well, and a tail of low-order bytes, which is effectively random and is stored uncompressed.
    """
    values = values.astype("<u8")
    limits = _TAIL_LIMITS[_TAIL_LIMITS <= values.max(initial=0)]
    tail_sizes = sum(
        (values >= limit for limit in limits), np.zeros(len(values), np.uint8)
    )
    heads = tail_sizes * _HEADS_PER_SIZE + (values >> (8 * tail_sizes)).astype(np.uint8)
    tails = (
        values.view(np.uint8)[n::8].compress(tail_sizes > n) for n in range(len(limits))
    )
    frame = pa.compress(heads, "zstd", asbytes=True)
    return b"".join(
        [struct.pack(_HEADER_FORMAT, len(values), len(frame)), frame, *tails]
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack` into 64-bit integers."""
    stream = io.BytesIO(packed)
    count, frame_size = struct.unpack(
        _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
    )
    heads = np.frombuffer(
        pa.decompress(stream.read(frame_size), count, "zstd"), np.uint8
    )
    tail_sizes = heads // _HEADS_PER_SIZE
    values = (heads - tail_sizes * _HEADS_PER_SIZE).astype("<u8") << (8 * tail_sizes)
    for n in range(tail_sizes.max(initial=0)):
        indices = np.flatnonzero(tail_sizes > n)
        values.view(np.uint8)[n::8][indices] = np.frombuffer(
            stream.read(len(indices)), np.uint8
        )
    return values.view(np.int64)


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def as_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert ``lists`` to a float64 matrix with one row per list, zero-padded to ``width``."""
    matrix = np.zeros((len(lists), width))
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten()
    )
    return matrix
