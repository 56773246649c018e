"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A line is split into segments, each either a typed entity or a single outside (non-entity) token.
A segmentation's score is the sum of its entities' feature weights and the transition scores between
adjacent labels. Training maximises the conditional likelihood of the gold segmentations. Decoding
finds the highest-scoring segmentation, predicting boundaries and entity types jointly.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.span_features import (
    MAX_TOKENS,
    Segments,
    Tokens,
    iter_token_blocks,
    iter_token_rows,
)

_OUTSIDE_LABEL = 0
_BATCH_SIZE = 32
_LEARNING_RATE = 0.5
# Bias added to every entity score, so that a segment with no known features is not an entity.
_PRIOR = -8.0


class Span(NamedTuple):
    """An entity span in code points, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SpanModel:
    """The parameters of a semi-Markov CRF.

    ``weights`` has a column per kind, a row per known feature and a final zero row for unknowns.
    ``transitions`` is indexed by previous and next label: outside first, then the ``kinds``.
    """

    kinds: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def find(self, lines: Sequence[str]) -> list[list[Span]]:
        """Return the entities in the highest-scoring segmentation of each line."""
        candidates = []
        positions = {}
        spans = [[] for _ in lines]
        for offset, tokens in iter_token_blocks(lines):
            for first, last, label, score in chain(
                *map(self._options, tokens.candidates())
            ):
                candidates.append((offset + first, offset + last, label, score))
                position = tokens.lines[first], tokens.starts[first], tokens.ends[last]
                positions[offset + first, offset + last] = list(map(int, position))
        for first, last, label in viterbi_decode(candidates, self.transitions):
            line, start, end = positions[first, last]
            spans[line].append(Span(self.kinds[label - 1], start, end))
        return spans

    def rows_of(self, features: np.ndarray) -> np.ndarray:
        """Map each hashed feature to its row index in ``weights``."""
        rows = pc.index_in(features.ravel(), pa.array(self.features)).fill_null(
            len(self.features)
        )
        return rows.to_numpy().reshape(features.shape)

    def scores(self, weight_rows: np.ndarray) -> np.ndarray:
        """Score each segment for each kind, given its features' row indices in ``weights``."""
        return sum(
            (self.weights.take(column, axis=0) for column in weight_rows.T), _PRIOR
        )

    def _options(self, segments: Segments) -> list[tuple[int, int, int, float]]:
        """Return the labelled segments that could outscore the outside label in some context."""
        transitions = self.transitions
        max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        scores = self.scores(self.rows_of(segments.features))
        indices, kinds = np.nonzero(scores + max_gain[1:] > 0)
        columns = (
            segments.firsts[indices],
            segments.lasts[indices],
            kinds + 1,
            scores[indices, kinds],
        )
        return list(zip(*(column.tolist() for column in columns)))


def viterbi_decode(
    candidates: Sequence[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return the best path through ``candidates`` (first token, last token, label, score), in order.

    Outside-to-outside transitions cost nothing, so the Viterbi recursion visits only tokens where
    a candidate starts. A path is stored as its score and the index of its last candidate.
    """
    candidates = sorted(candidates)
    transition_scores = transitions.tolist()
    best_outside = (0.0, -1)
    pending = []
    backpointers = []
    paths_by_end: dict[int, list[tuple[float, int]]] = {}
    for index, (first, last, label, score) in enumerate(candidates):
        while pending and pending[0][0] < first:
            best_outside = max(best_outside, heapq.heappop(pending)[1])
        incoming = [
            (
                best_outside[0] + transition_scores[_OUTSIDE_LABEL][label],
                best_outside[1],
            )
        ]
        for total, previous in paths_by_end.get(first, ()):
            incoming.append(
                (total + transition_scores[candidates[previous][2]][label], previous)
            )
        total, previous = max(incoming)
        backpointers.append(previous)
        paths_by_end.setdefault(last + 1, []).append((total + score, index))
        heapq.heappush(
            pending,
            (
                last + 1,
                (total + score + transition_scores[label][_OUTSIDE_LABEL], index),
            ),
        )
    _, index = max([best_outside, *(path for _, path in pending)])
    best_path = []
    while index >= 0:
        best_path.append(candidates[index][:3])
        index = backpointers[index]
    return best_path[::-1]


def fit_span_model(
    examples: Sequence[tuple[str, Sequence[Span]]],
    kinds: Sequence[str],
    epochs: int = 3,
) -> SpanModel:
    """Train on short annotated lines, maximising the likelihood of the gold spans with AdaGrad.

    The model keeps the features of gold spans and those that recur among the other candidates.
    Gold spans that are not candidate segments are ignored.
    """
    batches = [
        _TrainingBatch(examples[start : start + _BATCH_SIZE], tuple(kinds))
        for start in range(0, len(examples), _BATCH_SIZE)
    ]
    all_features, batch_counts = np.unique(
        np.concatenate([batch.features for batch in batches]), return_counts=True
    )
    gold_features = [
        batch.features[batch.numbers[batch.marked[0]]].ravel() for batch in batches
    ]
    features = np.unique(
        np.concatenate([all_features[batch_counts >= 4], *gold_features])
    )
    weights = np.zeros((len(features) + 1, len(kinds)), np.float32)
    model = SpanModel(tuple(kinds), features, weights, np.zeros((len(kinds) + 1,) * 2))
    batch_weight_rows = [model.rows_of(batch.features) for batch in batches]
    weight_accum = np.full_like(weights, 0.1)
    transition_accum = np.full_like(model.transitions, 100)
    for batch, weight_rows in list(zip(batches, batch_weight_rows)) * epochs:
        active_rows, weight_grad, transition_grad = batch.gradient(
            model, weight_rows[batch.numbers]
        )
        weight_accum[active_rows] += weight_grad**2
        weights[active_rows] += (
            _LEARNING_RATE * weight_grad / np.sqrt(weight_accum[active_rows])
        )
        weights[-1] = 0
        transition_accum += transition_grad**2
        model.transitions[:] += (
            _LEARNING_RATE * transition_grad / np.sqrt(transition_accum)
        )
        model.transitions[_OUTSIDE_LABEL, _OUTSIDE_LABEL] = 0
    return model


class _TrainingBatch:
    """A mini-batch of examples, with candidate segments indexed by last token, length and line."""

    def __init__(
        self, examples: Sequence[tuple[str, Sequence[Span]]], kinds: tuple[str, ...]
    ):
        tokens = Tokens(iter_token_rows([line for line, _ in examples]))
        firsts, lasts, features = map(np.concatenate, zip(*tokens.candidates()))
        encoded = pa.array(features.ravel()).dictionary_encode()
        self.features = encoded.dictionary.to_numpy()
        self.numbers = encoded.indices.to_numpy().reshape(features.shape)
        lines = tokens.lines[lasts]
        starts = tokens.starts[firsts]
        ends = tokens.ends[lasts]
        line_starts = np.searchsorted(np.maximum.accumulate(tokens.lines), lines)
        self._cells = lasts - line_starts, lasts - firsts, lines
        self._marked_moves = np.zeros((len(kinds) + 1,) * 2)
        gold_segments = []
        for line, (_, spans) in enumerate(examples):
            labels, previous_end = [_OUTSIDE_LABEL], -1
            for kind, start, end in sorted(spans, key=lambda span: span.start):
                for segment in np.flatnonzero(
                    (lines == line) & (starts == start) & (ends == end)
                ):
                    gold_segments.append((segment, kinds.index(kind)))
                    labels += [_OUTSIDE_LABEL] * int(firsts[segment] > previous_end) + [
                        kinds.index(kind) + 1
                    ]
                    previous_end = lasts[segment] + 1
            np.add.at(self._marked_moves, (labels, [*labels[1:], _OUTSIDE_LABEL]), 1)
        self.marked = tuple(np.array(gold_segments, dtype=int).reshape(-1, 2).T)

    def gradient(
        self, model: SpanModel, weight_rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the active weight row indices, their gradient and the transition gradient."""
        n_labels = len(model.transitions)
        potentials = np.zeros(
            (self._cells[0].max() + 2, MAX_TOKENS, self._cells[2].max() + 1, n_labels)
        )
        potentials[(*self._cells, slice(1, None))] = np.exp(
            model.scores(weight_rows), dtype=float
        )
        potentials[:, 0, :, _OUTSIDE_LABEL] = 1
        marginals, expected_transitions = expected_counts(
            potentials, np.exp(model.transitions)
        )
        errors = -marginals[self._cells][:, 1:]
        errors[self.marked] += 1
        active_segments = np.flatnonzero(np.abs(errors).max(axis=1) > 1e-4)
        active_rows, inverse = np.unique(
            weight_rows[active_segments], return_inverse=True
        )
        weight_grad = np.zeros((len(active_rows), n_labels - 1))
        np.add.at(
            weight_grad,
            inverse.reshape(weight_rows[active_segments].shape),
            errors[active_segments, None],
        )
        return active_rows, weight_grad, self._marked_moves - expected_transitions


def expected_counts(
    potentials: np.ndarray, transition_potentials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute labelled segment marginals and expected transition counts by forward-backward.

    ``potentials`` holds the exponentiated segment scores, indexed by last token, length minus one,
    line and label. ``transition_potentials`` holds the exponentiated transition scores.
    """
    n_tokens, max_length, n_lines, n_labels = potentials.shape
    alpha = np.zeros((n_tokens + 1, n_lines, n_labels))
    alpha[0, :, _OUTSIDE_LABEL] = 1
    alpha_start = np.zeros_like(alpha)
    alpha_segment = np.zeros_like(potentials)
    for last in range(n_tokens):
        alpha_start[last] = alpha[last] @ transition_potentials
        window = alpha_start[last::-1][:max_length]
        alpha_segment[last, : len(window)] = window * potentials[last, : len(window)]
        alpha[last + 1] = alpha_segment[last].sum(axis=0)
    beta = np.zeros_like(alpha)
    beta_start = np.zeros_like(alpha)
    beta[n_tokens] = 1 / alpha[n_tokens].sum(axis=1, keepdims=True)
    for last in reversed(range(n_tokens)):
        window = beta_start[last::-1][:max_length]
        window += potentials[last, : len(window)] * beta[last + 1]
        beta[last] = beta_start[last] @ transition_potentials.T
    expected_transitions = (
        alpha.reshape(-1, n_labels).T
        @ beta_start.reshape(-1, n_labels)
        * transition_potentials
    )
    return alpha_segment * beta[1:, None], expected_transitions
