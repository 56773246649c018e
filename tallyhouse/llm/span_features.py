"""Candidate segment generation and segment-level feature extraction.

A token is a run of letters and digits, or any other single non-whitespace character. A candidate is
up to :data:`MAX_TOKENS` tokens from one line that include an anchor: a token containing a digit, a
long upper-case code, an ``@`` or ``dot``, or a token shortly after a cue word. Text without an
anchor produces no candidates.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.arrays import hash_rows

MAX_TOKENS = 16

# Words that typically precede a name or a secret, so that purely alphabetic ones can be detected.
CUE_WORDS = (
    "mr",
    "mrs",
    "ms",
    "dr",
    "prof",
    "dear",
    "name",
    "password",
    "secret",
    "token",
    "key",
)
_CODE_LENGTH = 16
# Prefilter that matches every line containing an anchor, with possible false positives.
CANDIDATE_LINE_PATTERN = rf"[0-9@]|[A-Z]{{{_CODE_LENGTH}}}|(?:^|[^A-Za-z])(?i:dot|{'|'.join(CUE_WORDS)})(?:[^A-Za-z]|$)"

_TOKEN_PATTERN = re.compile(r"[^\W_]+|\S")
_CONTEXT_TOKENS = 3
_MARGIN = MAX_TOKENS + _CONTEXT_TOKENS
_PADDING_ROW = ("", -1, -1, -1)
_TOKENS_AT_ONCE, _ENDS_AT_ONCE = 65_536, 2048
# Token types whose presence anywhere in a segment is a feature. All others share one extra type.
_TOKEN_TYPES = (
    "at",
    "dot",
    "a",
    "Aa",
    "A",
    "9",
    "mixed",
    "@",
    ".",
    "-",
    ":",
    "(",
    ")",
    ",",
    "+",
    "/",
)
_LUHN_DOUBLED = str.maketrans("0123456789", "0246813579")


class Segments(NamedTuple):
    """Candidate segments: first and last token indices, and one row of hashed ``features`` each."""

    firsts: np.ndarray
    lasts: np.ndarray
    features: np.ndarray


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of ten for a valid payment card number."""
    return sum(map(int, digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLED)))


def iter_token_rows(lines: Sequence[str]) -> Iterator[tuple[str, int, int, int]]:
    """Yield (token, line index, start, end) rows, with padding between and around the lines."""
    yield from [_PADDING_ROW] * _MARGIN
    for line_index, line in enumerate(lines):
        yield from (
            (match[0], line_index, *match.span())
            for match in _TOKEN_PATTERN.finditer(line)
        )
        yield from [_PADDING_ROW] * _CONTEXT_TOKENS


def iter_token_blocks(lines: Sequence[str]) -> Iterator[tuple[int, "Tokens"]]:
    """Yield bounded, overlapping token blocks with offsets. Each candidate belongs to one block."""
    rows, offset = iter_token_rows(lines), 0
    overlap = list(islice(rows, _MARGIN + _CONTEXT_TOKENS))
    while new_rows := list(islice(rows, _TOKENS_AT_ONCE)):
        yield offset, Tokens(overlap + new_rows)
        offset = offset + len(new_rows)
        overlap = (overlap + new_rows)[len(new_rows) :]


class Tokens:
    """Consecutive rows from :func:`iter_token_rows`. Rows at either edge serve only as context."""

    def __init__(self, rows: Iterable[tuple[str, int, int, int]]):
        texts, *positions = zip(*rows)
        self.lines, self.starts, self.ends = np.array(positions)
        encoded = pa.array(texts).dictionary_encode()
        attrs = np.array(list(map(_traits, encoded.dictionary.to_pylist())))
        self._traits = _TokenAttributes(*attrs.T[:, encoded.indices.to_numpy()])
        self._spaced = self.starts != np.roll(self.ends, 1)

    def candidates(self) -> Iterator[Segments]:
        """Yield all candidate segments in batches of bounded size."""
        attrs = self._traits
        preceding_cues = np.convolve(attrs.is_cue, [0] + [1] * _CONTEXT_TOKENS)[
            : len(self.lines)
        ]
        anchor_counts = np.cumsum(
            ((attrs.is_anchor + preceding_cues) > 0) & (self.lines >= 0)
        )
        lasts = np.arange(_MARGIN, len(anchor_counts) - _CONTEXT_TOKENS)
        lasts = lasts[
            (anchor_counts[lasts] > anchor_counts[lasts - MAX_TOKENS])
            & (attrs.may_end[lasts] > 0)
        ]
        for start in range(0, len(lasts), _ENDS_AT_ONCE):
            # One row per last token; column k is the first token of the segment of length k + 1.
            windows = lasts[start : start + _ENDS_AT_ONCE, None] - np.arange(MAX_TOKENS)
            has_anchor = anchor_counts[windows[:, :1]] > anchor_counts[windows - 1]
            same_line = self.lines[windows] == self.lines[windows[:, :1]]
            yield self._described(
                windows, has_anchor & same_line & (attrs.may_start[windows] > 0)
            )

    def _described(self, reach: np.ndarray, valid: np.ndarray) -> Segments:
        attrs, space_before = self._traits, self._spaced
        firsts = reach[valid]
        lasts = np.broadcast_to(reach[:, :1], reach.shape)[valid]

        def hash_sequence(values: np.ndarray) -> np.ndarray:
            lags = np.arange(MAX_TOKENS)
            token_hashes = hash_rows(
                [values[reach], 2 * lags + (space_before[reach + 1] & (lags > 0))]
            )
            return np.cumsum(token_hashes, axis=1)[valid]

        digit_counts = np.cumsum(attrs.digits[reach], axis=1)
        parity = (digit_counts - attrs.digits[reach]) % 2
        luhn = np.cumsum(
            np.where(parity, attrs.luhn_shifted[reach], attrs.luhn[reach]), axis=1
        )
        type_mask = np.bitwise_or.accumulate(attrs.sort[reach], axis=1)[valid]
        space_counts = (
            np.cumsum(space_before[reach], axis=1)[valid] - space_before[firsts]
        )
        segment_shape = hash_sequence(attrs.shape)
        word = attrs.word
        shape = attrs.shape
        features = [
            [lasts - firsts],
            [segment_shape],
            [hash_sequence(attrs.sized_shape)],
            [type_mask, space_counts > 0],
            [type_mask, digit_counts[valid], luhn[valid] % 10 == 0],
            [space_counts],
            [word[firsts]],
            [word[lasts]],
            [shape[firsts], shape[lasts]],
            [shape[firsts - 1], space_before[firsts]],
            [shape[lasts + 1], space_before[lasts + 1], space_before[lasts + 2]],
            [segment_shape, word[lasts]],
            [segment_shape, shape[lasts + 1]],
            [segment_shape, word[firsts - 1]],
            *([word[firsts - lag], type_mask] for lag in range(2, _CONTEXT_TOKENS + 1)),
        ]
        hashed = [
            hash_rows([np.array([n]), *columns]) for n, columns in enumerate(features)
        ]
        return Segments(firsts, lasts, np.column_stack(hashed))


class _TokenAttributes(NamedTuple):
    """Attributes used for feature extraction: scalars for one token, or arrays for all tokens."""

    word: int
    shape: int
    sized_shape: int
    sort: int
    digits: int
    luhn: int
    luhn_shifted: int
    is_anchor: int
    is_cue: int
    may_start: int
    may_end: int


def _traits(token: str) -> _TokenAttributes:
    lower = token.lower()
    digits = re.sub("[^0-9]", "", token)
    if token.isalpha():
        shape = "A" if token.isupper() else "Aa" if token[0].isupper() else "a"
    else:
        shape = "9" if token.isdigit() else "mixed" if token.isalnum() else token
    # Normalise the token: truncate long codes to their prefix and replace every digit with 0.
    is_code = len(token) >= _CODE_LENGTH and token.isascii() and shape in ("A", "mixed")
    word = re.sub("[0-9]", "0", lower[:4] + "*" if is_code else lower)
    length = len(token) if digits or is_code else 0
    token_type = lower if lower in ("at", "dot") else shape
    return _TokenAttributes(
        *(
            xxhash.xxh32_intdigest(text.encode())
            for text in (word, shape, f"{shape}{length}")
        ),
        sort=1
        << (
            _TOKEN_TYPES.index(token_type)
            if token_type in _TOKEN_TYPES
            else len(_TOKEN_TYPES)
        ),
        digits=len(digits),
        luhn=luhn_sum(digits),
        luhn_shifted=luhn_sum(digits + "0"),
        is_anchor=bool(digits) or is_code or lower in ("@", "dot"),
        is_cue=lower in CUE_WORDS,
        may_start=token.isalnum() or token in ("+", "("),
        may_end=token.isalnum(),
    )
