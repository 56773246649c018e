"""Count tables keyed by 64-bit hash, stored as sorted, memory-mapped arrays.

A table is sharded by hash range, with one uncompressed Arrow file per shard. All tasks on a machine
share the mapped pages without copying them. Two techniques keep shards small:

* Each shard is split into slots of a few hashes. The slot implies the high bits of its hashes, so
  only the low bits are stored, and a lookup touches only a few pages.
* Most hashes have the same row of counts as many others. The most frequent rows are
  dictionary-encoded with one-byte codes.
"""

import os
import uuid
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tallyhouse.llm.arrays import (
    as_lists,
    argsort_hashes,
    hash_bucket,
    hash_rows,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_bounds,
    iter_runs,
)

_HASHES_PER_SLOT = 8
_RARE_CODE = 255


class _Shard(NamedTuple):
    """Sorted ``keys`` per slot. Each key's code is a row index into ``common_counts``, or ``_RARE_CODE``."""

    slot_starts: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    common_counts: np.ndarray
    rare_places: np.ndarray
    rare_counts: np.ndarray

    def places_of(self, hashes: np.ndarray, shards: int) -> np.ndarray:
        """Return each hash's index, or -1 if absent, using a vectorized binary search within slots."""
        slots = _compute_slots(hashes, shards, len(self.slot_starts) - 1)
        search_keys = hashes.astype(self.keys.dtype)
        indices = self.slot_starts[slots].astype(np.int64)
        ends = self.slot_starts[slots + 1].astype(np.int64)
        for bit in reversed(range(int((ends - indices).max()).bit_length())):
            probes = indices + (1 << bit)
            can_advance = (probes < ends) & (
                self.keys.take(probes, mode="clip") <= search_keys
            )
            indices += can_advance * (1 << bit)
        is_present = (indices < ends) & (
            self.keys.take(indices, mode="clip") == search_keys
        )
        return np.where(is_present, indices, -1)

    def counts_at(self, indices: np.ndarray, width: int) -> np.ndarray:
        """Decode the rows of counts at ``indices``."""
        codes = self.codes[indices]
        counts = self.common_counts.reshape(-1, width).take(codes, axis=0)
        rare = np.flatnonzero(codes == _RARE_CODE)
        rare_row_indices = np.searchsorted(
            self.rare_places, indices[rare].astype(np.uint32)
        )
        counts[rare] = self.rare_counts.reshape(-1, width)[rare_row_indices]
        return counts


def write_shard(
    folder: str,
    shard: int,
    shards: int,
    hashes: np.ndarray,
    counts: np.ndarray,
    key_type: type = np.uint32,
) -> None:
    """Write the distinct ``hashes`` of one shard, each with its row of ``counts``.

    Hashes within a slot are distinguished by the low bits that fit in ``key_type``. The write is
    atomic, so task retries are safe.
    """
    slot_count = len(hashes) // _HASHES_PER_SLOT + 1
    slots = _compute_slots(hashes, shards, slot_count)
    keys = hashes.astype(key_type)
    order = argsort_hashes(
        hashes if key_type is np.uint64 else (slots << 32).view(np.uint64) | keys
    )
    counts = counts.take(order, axis=0).astype(
        np.min_scalar_type(counts.max(initial=0))
    )
    row_ids = pa.array(hash_rows(counts.T)).dictionary_encode().indices.to_numpy()
    ranks = np.argsort(np.argsort(-np.bincount(row_ids), kind="stable"))
    codes = np.minimum(ranks, _RARE_CODE).astype(np.uint8)[row_ids]
    common = np.zeros((_RARE_CODE + 1, counts.shape[1]), np.int64)
    rare = np.flatnonzero(codes == _RARE_CODE)
    common[codes] = counts
    starts = lengths_to_offsets(np.bincount(slots, minlength=slot_count)).astype(
        np.uint32
    )
    arrays = _Shard(
        starts,
        keys[order],
        codes,
        common.ravel(),
        rare.astype(np.uint32),
        counts[rare].ravel(),
    )._asdict()
    batch = pa.record_batch(
        {name: as_lists(array, [len(array)]) for name, array in arrays.items()}
    )
    local_path = _mounted_path(folder)
    filesystem, path = (
        (fs.LocalFileSystem(), local_path)
        if local_path
        else fs.FileSystem.from_uri(folder)
    )
    filesystem.create_dir(path)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)
    filesystem.move(temp_path, f"{path}/{_shard_file_name(shard)}")


class MemoryMappedTable:
    """An on-disk table with ``width`` counts per hash. Shards are memory-mapped lazily.

    Files on a mounted file system are mapped in place. Otherwise, Spark first distributes them to
    the executors under their folder name.
    """

    def __init__(self, spark: SparkSession, folder: str, shards: int, width: int):
        self._folder = folder
        self._shards = shards
        self._width = width
        self._mapped: dict[int, _Shard] = {}
        if not _mounted_path(folder):
            spark.sparkContext.addFile(folder, recursive=True)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row of counts for each hash, or zeros if it is not in the table."""
        order = argsort_hashes(hashes)
        bounds = run_bounds(hashes[order])
        unique_hashes = hashes[order[bounds[:-1]]]
        counts = np.zeros((len(unique_hashes), self._width), np.int64)
        for shard, run in iter_runs(hash_bucket(unique_hashes, self._shards)):
            if len((mapped_shard := self._shard(shard)).keys):
                indices = mapped_shard.places_of(unique_hashes[run], self._shards)
                counts[run] = mapped_shard.counts_at(indices.clip(0), self._width)
                counts[run][indices < 0] = 0
        inverse_indices = np.empty_like(order)
        inverse_indices[order] = lengths_to_parent_indices(np.diff(bounds))
        return counts.take(inverse_indices, axis=0)

    def _shard(self, shard: int) -> _Shard:
        if shard not in self._mapped:
            folder = _mounted_path(self._folder) or SparkFiles.get(
                os.path.basename(self._folder)
            )
            with pa.memory_map(f"{folder}/{_shard_file_name(shard)}") as file:
                batch = pa.ipc.open_file(file).get_batch(0)
            self._mapped[shard] = _Shard(
                *(column.values.to_numpy() for column in batch.columns)
            )
        return self._mapped[shard]


def _compute_slots(hashes: np.ndarray, shards: int, slot_count: int) -> np.ndarray:
    """Map each hash to one of ``slot_count`` equal subranges of its shard's hash range."""
    return hash_bucket(((hashes >> 32) * np.uint64(shards)) << 32, slot_count)


def _mounted_path(folder: str) -> str | None:
    uri = urlparse(folder)
    return {"": folder, "file": uri.path}.get(uri.scheme)


def _shard_file_name(shard: int) -> str:
    return f"shard-{shard:06}.arrow"
