"""Language-independent text statistics that distinguish prose from boilerplate, spam and noise."""

import re

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import hash_rows, lengths_to_parent_indices, run_bounds
from tallyhouse.llm.words import WHITESPACE_TABLE, split_words, translate_bytes

_BYTE_CLASSES = {
    "letter": rb"[a-z\x80-\xFF]",
    "capital": rb"[A-Z]",
    "digit": rb"[0-9]",
    "line_break": rb"\n",
    "space": rb"[ \t\r]",
    "stop": rb"[.,;:]",
    "exclamation": rb"[!?]",
    "quote": rb"""['"()-]""",
    "symbol": rb"[!-~]",
    "control": rb"(?s).",
}
_CLASS_OF_BYTE = bytes(
    next(
        i
        for i, pattern in enumerate(_BYTE_CLASSES.values())
        if re.match(pattern, bytes([byte]))
    )
    for byte in range(256)
)
STATISTICS = (
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "log_words",
    "log_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of :data:`STATISTICS` per full text. Null and empty texts yield zeros."""
    return np.column_stack([_byte_shares(texts), *_word_statistics(texts)])


def _byte_shares(texts: pa.Array) -> np.ndarray:
    """Return each byte class's share, square-root scaled so that rare classes still contribute."""
    classes, offsets = translate_bytes(texts, _CLASS_OF_BYTE)
    sizes = np.diff(offsets)
    num_classes = len(_BYTE_CLASSES)
    bins = np.repeat(np.arange(len(texts)) * num_classes, sizes)
    bins += classes
    counts = np.bincount(bins, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return np.sqrt(counts / np.maximum(sizes, 1)[:, None])


def _word_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts, WHITESPACE_TABLE)
    _, term_ids = words.hashed_terms()
    lengths = words.lengths
    doc_ids = lengths_to_parent_indices(words.lengths)
    sizes = words.sizes()

    def mean_per_word(
        doc_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_indices, weights, len(texts)) / np.maximum(lengths, 1)

    term_keys = np.sort((doc_ids << 32) | term_ids)
    bounds = run_bounds(term_keys)
    distinct_term_doc_ids = term_keys[bounds[:-1]] >> 32
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, distinct_term_doc_ids, np.diff(bounds))
    is_adjacent_repeat = (term_ids[1:] == term_ids[:-1]) & (doc_ids[1:] == doc_ids[:-1])
    trigrams = (hash_rows([term_ids[:-2], term_ids[1:-1], term_ids[2:]]) >> 20).view(
        np.int64
    )
    trigram_keys = np.sort(
        ((doc_ids[2:] << 44) | trigrams)[doc_ids[2:] == doc_ids[:-2]]
    )
    repeated_trigram_doc_ids = (
        trigram_keys[1:][trigram_keys[1:] == trigram_keys[:-1]] >> 44
    )
    return [
        np.log1p(lengths),
        np.log1p(mean_per_word(doc_ids, sizes)),
        mean_per_word(doc_ids[sizes <= 3]),
        mean_per_word(distinct_term_doc_ids),
        max_term_counts / np.maximum(lengths, 1),
        mean_per_word(doc_ids[1:][is_adjacent_repeat]),
        mean_per_word(repeated_trigram_doc_ids),
    ]
