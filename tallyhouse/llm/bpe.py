"""Byte-level byte-pair encoding (BPE) and decoding using a rank file.

A regex pre-tokenizes each text into pieces, and BPE merges are applied to each piece independently.
Pre-tokenization dominates the runtime, so long texts are split into overlapping chunks that are
processed in parallel. A chunk may start mid-piece, but once it shares a boundary with the previous
chunk, the two agree from there on. Stitching chunks at these boundaries gives exactly the same
pieces as a single pass. Texts that fit in one chunk need no stitching and are not shuffled.
"""

import base64
import hashlib
import os
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    zip_with,
)

from tallyhouse.llm.arrays import (
    as_lists,
    lengths_to_offsets,
    pack,
    batch_slices,
    unpack,
)
from tallyhouse.llm.frames import (
    fingerprint,
    apply_text_kernel,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from tallyhouse.llm.words import BLOCK_BYTES, byte_lengths
from tallyhouse.operators.joins import skew_safe_join

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
CHUNK_CHARS, OVERLAP = 16_384, 128

_PIECE_REGEX = regex.compile(SPLIT_PATTERN)
# The pattern's maximum lookahead. Boundaries closer than this to a chunk's end may be wrong.
_LOOKAHEAD = 3
_REMEMBERED_PIECES = 200_000
_REMEMBERED_CHARS = 64


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary holding the bytes of each token, ordered by rank.

    The ``regex`` package may support a newer Unicode version, with letters and digits that tiktoken
    treats as symbols. ``too_new`` lists these code points so pre-tokenization can match tiktoken's.
    """

    tokens: pa.BinaryArray
    too_new: np.ndarray

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``.tiktoken`` rank file, by default ``DEFAULT_RANK_FILE`` in ``TOKENIZER_DIR``."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        entries = (line.split() for line in file.read_bytes().splitlines() if line)
        by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
        return cls(
            pa.array(map(by_rank.__getitem__, range(len(by_rank)))),
            _find_code_points_unknown_to_tiktoken(),
        )

    def pieces(self, text: str) -> list[str]:
        """Pre-tokenize ``text`` with the split pattern."""
        masked = self.masked(text)
        matches = _PIECE_REGEX.findall(masked)
        return (
            matches
            if masked is text
            else _split_at_bounds(
                text, lengths_to_offsets(list(map(len, matches))).tolist()
            )
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list or any id is null."""
        token_bytes = as_lists(self.tokens.take(ids.flatten()), _lengths(ids))
        return pc.if_else(ids.is_valid(), pc.binary_join(token_bytes, b""), None)

    def masked(self, text: str) -> str:
        """Return ``text`` with each code point in ``too_new`` replaced by ``?``."""
        if text.isascii():
            return text
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        if code_points.max() < self.too_new.min(initial=sys.maxunicode + 1):
            return text
        replaced = np.where(np.isin(code_points, self.too_new), ord("?"), code_points)
        return replaced.astype("<u4").tobytes().decode("utf-32-le")


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap: int = OVERLAP,
) -> DataFrame:
    """Add a ``token_ids`` column encoding each row's full ``text``, without special tokens.

    All rows are preserved, including duplicates. Null and empty texts produce no tokens, and
    invalid UTF-8 is replaced with U+FFFD. ``chunk_chars`` and ``overlap`` affect only how the work
    is distributed, never the ids.
    """
    encoded = _encode_rows(
        df, vocabulary, chunk_chars, overlap, lambda ids: ids, "array<int>"
    )
    return unwrap_rows(encoded, token_ids=col("result"))


def decode_tokens(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode ``token_ids`` to bytes. A partial sequence may not decode to valid UTF-8.

    Returns null if the array or any id is null. An out-of-vocabulary id raises an error.
    """

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for block_slice in batch_slices(_lengths(ids), BLOCK_BYTES // 4):
                yield vocabulary.decode(ids[block_slice])

    return decode_batches(token_ids)


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, keep_ids: bool = True
) -> DataFrame:
    """Round-trip each text; return ``doc_id``, ``n_tokens``, digests and optionally ``token_ids``.

    ``ids_sha256`` is the digest of the ids as little-endian 32-bit integers. ``decoded_sha256`` is
    the digest of the decoded bytes, and so equals the digest of the text.
    """

    def build_audit_records(ids: pa.ListArray) -> pa.Array:
        columns = {
            "n_tokens": _lengths(ids).astype(np.int64),
            "ids_sha256": [
                _sha256(sequence.values.to_numpy().astype("<u4")) for sequence in ids
            ],
            "decoded_sha256": [
                _sha256(text.as_buffer()) for text in vocabulary.decode(ids)
            ],
        }
        return pa.record_batch(
            columns | ({"token_ids": ids} if keep_ids else {})
        ).to_struct_array()

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", token_ids array<int>" if keep_ids else ""
    texts = docs.select("doc_id", "text")
    encoded = _encode_rows(
        texts, vocabulary, CHUNK_CHARS, OVERLAP, build_audit_records, schema
    )
    return encoded.select("row.doc_id", "result.*")


def _encode_rows(
    df: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int,
    overlap: int,
    postprocess: Callable[[pa.ListArray], pa.Array],
    return_type: str,
) -> DataFrame:
    """Encode each ``row`` and ``postprocess`` its token ids into ``result`` in the same task."""

    @arrow_udf(return_type)
    def encode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cache = _PieceEncodingCache(vocabulary)
        for full_texts, chunks in batches:
            for block_slice in batch_slices(byte_lengths(full_texts), BLOCK_BYTES):
                block = zip(
                    full_texts[block_slice].to_pylist(), chunks[block_slice].to_pylist()
                )
                ids = [cache.ids(_stitch_chunks(*doc, vocabulary)) for doc in block]
                yield postprocess(as_lists(np.concatenate(ids), list(map(len, ids))))

    texts = wrap_rows(df, text=make_valid_utf8(text_or_empty()))
    is_long = octet_length("text") > chunk_chars
    long_texts = texts.filter(is_long).withColumn("fingerprint", fingerprint())
    chunked = _pretokenize_chunks(long_texts, vocabulary, chunk_chars, overlap)
    with_chunks = skew_safe_join(long_texts, chunked, ["fingerprint"]).unionByName(
        texts.filter(~is_long), allowMissingColumns=True
    )
    return with_chunks.select("row", encode_batches("text", "chunks").alias("result"))


class _PieceEncodingCache(dict):
    """Cache of packed token ids per piece, since a few pieces account for most text."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._merges = _build_encoding(r"(?s).+", vocabulary.tokens.to_pylist())

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self._merges.encode_ordinary(piece)).tobytes()
        if len(self) >= _REMEMBERED_PIECES:
            self.clear()
        if len(piece) <= _REMEMBERED_CHARS:
            self[piece] = ids
        return ids

    def ids(self, segments: Iterable[list[str]]) -> np.ndarray:
        encoded = (b"".join(map(self.__getitem__, pieces)) for pieces in segments)
        return np.frombuffer(b"".join(encoded), np.int32)


def _pretokenize_chunks(
    texts: DataFrame, vocabulary: Vocabulary, chunk_chars: int, overlap: int
) -> DataFrame:
    """Pre-tokenize each distinct text into ordered ``chunks`` of ``start`` and piece ``lengths``."""
    parts = regexp_extract_all("text", lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    overlapping = zip_with(
        "parts",
        F.slice("parts", 2, size("parts")),
        lambda part, next_part: concat_ws("", part, substring(next_part, 1, overlap)),
    )
    chunks = (
        texts.select("fingerprint", parts.alias("parts"))
        .select("fingerprint", posexplode(overlapping).alias("number", "chunk"))
        .distinct()
    )

    def pack_piece_lengths(block: pa.Array) -> pa.Array:
        pretokenized = map(vocabulary.pieces, block.to_pylist())
        return pa.array(
            [pack(np.fromiter(map(len, pieces), np.int64)) for pieces in pretokenized]
        )

    chunk = struct(
        (col("number").cast("long") * chunk_chars).alias("start"),
        apply_text_kernel(pack_piece_lengths, "binary", col("chunk")).alias("lengths"),
    )
    by_fingerprint = chunks.select("fingerprint", chunk.alias("cut")).groupBy(
        "fingerprint"
    )
    return by_fingerprint.agg(sort_array(collect_list("cut")).alias("chunks"))


def _stitch_chunks(
    text: str, chunks: list[dict] | None, vocabulary: Vocabulary
) -> Iterator[list[str]]:
    """Yield the pieces of ``text``, one list per chunk, stitched at shared boundaries.

    If a piece extends past the overlap, adjacent chunks share no boundary. The gap is then
    pre-tokenized sequentially, up to the first boundary shared with a later chunk.
    """
    if chunks is None:
        yield vocabulary.pieces(text)
        return
    masked, offset = vocabulary.masked(text), 0
    for chunk in chunks:
        chunk_bounds = chunk["start"] + lengths_to_offsets(unpack(chunk["lengths"]))
        bounds = [offset]
        if chunk_bounds[-1] < len(text):
            chunk_bounds = chunk_bounds[chunk_bounds <= chunk_bounds[-1] - _LOOKAHEAD]
        while (
            bounds[-1] < chunk_bounds.max(initial=0) and bounds[-1] not in chunk_bounds
        ):
            bounds.append(_PIECE_REGEX.match(masked, bounds[-1]).end())
        bounds += chunk_bounds[chunk_bounds > bounds[-1]].tolist()
        yield _split_at_bounds(text, bounds)
        offset = bounds[-1]


def _split_at_bounds(text: str, bounds: list[int]) -> list[str]:
    return [text[start:end] for start, end in pairwise(bounds)]


def _lengths(ids: pa.ListArray) -> np.ndarray:
    return ids.value_lengths().fill_null(0).to_numpy()


def _sha256(data: np.ndarray | pa.Buffer) -> str:
    return hashlib.sha256(data).hexdigest()


def _build_encoding(pattern: str, tokens: list[bytes]) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _find_code_points_unknown_to_tiktoken() -> np.ndarray:
    """Return the code points that ``regex`` classifies as alphanumeric but tiktoken does not."""
    alphanumeric = r"[\p{L}\p{N}]+"
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    regex_chars = "".join(regex.findall(alphanumeric, all_chars))
    encoding = _build_encoding(alphanumeric, [bytes([byte]) for byte in range(256)])
    tiktoken_chars = encoding.decode(encoding.encode_ordinary(regex_chars))
    return np.array(sorted(map(ord, set(regex_chars) - set(tiktoken_chars))), np.uint32)
