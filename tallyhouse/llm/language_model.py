"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

Perplexity under a model trained on high-quality text is a cheap measure of how unusual a document
is. Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling", 1998. The model is unpruned: it stores every n-gram in the training texts.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
Words are identified by 64-bit hashes. About one in 500 million n-gram lookups hits a hash collision.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.errors import StorageError
from tallyhouse.llm.arrays import hash_rows, lengths_to_offsets
from tallyhouse.llm.frames import apply_text_kernel, task_count, unwrap_rows, wrap_rows
from tallyhouse.llm.ngram_counts import (
    ENTRIES_PER_SHARD,
    Tokens,
    count_ngrams,
    count_vocabulary,
    open_ngram_table,
    read_tokens,
    open_vocabulary_table,
)
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.scratch import new_scratch_path

_METADATA_FILE = "model.json"
# Fallback for corpora too small or too uniform to estimate discounts from.
_DEFAULT_DISCOUNTS = [0.5, 1.0, 1.5]
_SCORE_FIELDS = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}


@dataclass(frozen=True)
class LanguageModel:
    """Storage location and metadata of a trained model.

    ``discounts`` holds, for each order starting at 1, the discounts for counts of 1, 2 and 3+.
    ``empty_context`` holds the sum of the unigram counts, then how many of them are 1, 2 and 3+.
    """

    folder: str
    order: int
    train_tokens: int
    vocabulary_size: int
    vocabulary_shards: int
    shards: int
    discounts: list[list[float]]
    empty_context: list[int]


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that :func:`train_language_model` saved to ``folder``."""
    metadata = json.loads(Folder(spark, folder).read_text(_METADATA_FILE))
    return LanguageModel(**{**metadata, "folder": folder.rstrip("/")})


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    entries_per_shard: int = ENTRIES_PER_SHARD,
) -> LanguageModel:
    """Train a model on ``docs`` and save it to a new ``folder``, by default in shared scratch storage.

    Duplicate rows are each counted, and null text is treated as empty. With no input rows, the
    model contains only the unknown token, which has probability 1.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder or new_scratch_path(spark, "language-model"))
    if order < 1:
        raise ValueError("the order must be at least 1")
    if target.exists():
        raise StorageError(f"{target.path} exists already")
    texts = docs.select("text")
    num_tokens, vocabulary_size, vocabulary_shards = count_vocabulary(
        texts, target.path, entries_per_shard
    )
    vocabulary = open_vocabulary_table(spark, target.path, vocabulary_shards)
    shards = task_count(spark, num_tokens, entries_per_shard)
    stats_by_order = count_ngrams(texts, vocabulary, target.path, order, shards)
    singletons, doubletons, _, _, num_distinct, total = stats_by_order[0]
    model = LanguageModel(
        target.path,
        order,
        num_tokens,
        vocabulary_size,
        vocabulary_shards,
        shards,
        discounts=[_estimate_discounts(*stats[:4]) for stats in stats_by_order],
        empty_context=[
            total,
            singletons,
            doubletons,
            num_distinct - singletons - doubletons,
        ],
    )
    target.create_text(_METADATA_FILE, json.dumps(asdict(model)))
    return model


def with_perplexity(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``score`` (the log10 probability of the full text) and ``perplexity`` to ``docs``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (the score under
    a unigram model with add-one smoothing). All rows are returned, including duplicates. Null or
    empty text has only the end-of-text token. Out-of-vocabulary words map to a single unknown
    token, so every score is finite.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SCORE_FIELDS.items()
    )
    scorer = _Scorer(docs.sparkSession, model)
    scored = wrap_rows(
        docs, scores=apply_text_kernel(scorer.scores, schema, col("text"))
    )
    columns = {name: col("scores")[name] for name in _SCORE_FIELDS}
    perplexity = F.pow(10.0, -columns["score"] / columns["n_tokens"])
    return unwrap_rows(scored, **columns, perplexity=perplexity)


def _estimate_discounts(*counts_of_counts: int) -> list[float]:
    """Estimate one order's three discounts from the number of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return _DEFAULT_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = [
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _DEFAULT_DISCOUNTS


class _Scorer:
    def __init__(self, spark: SparkSession, model: LanguageModel):
        self._model = model
        self._vocabulary = open_vocabulary_table(
            spark, model.folder, model.vocabulary_shards
        )
        self._ngrams = [
            open_ngram_table(spark, model.folder, n, model.order, model.shards)
            for n in range(1, model.order + 1)
        ]

    def scores(self, texts: pa.Array) -> pa.Array:
        model = self._model
        tokens = read_tokens(texts, self._vocabulary, model.order)
        add_one_probs = (tokens.counts + 1) / (
            model.train_tokens + model.vocabulary_size + 1
        )
        terms = tokens.sequence[tokens.places]
        is_known = np.sign(tokens.counts)
        smoothed_probs = self._probabilities(tokens)[tokens.places]
        per_token = [
            is_known[terms],
            np.log10(add_one_probs)[terms],
            np.log10(smoothed_probs),
        ]
        sums = [
            np.add.reduceat(values, lengths_to_offsets(tokens.lengths)[:-1])
            for values in per_token
        ]
        return pa.StructArray.from_arrays([tokens.lengths, *sums], list(_SCORE_FIELDS))

    def _probabilities(self, tokens: Tokens) -> np.ndarray:
        """Compute the probability of each token in the sequence, interpolating from unigrams up."""
        model = self._model
        hashes = hash_rows([tokens.ids])
        rows = self._ngrams[0].look_up(hashes)
        uniform_prob = 1 / (model.vocabulary_size + 1)
        contexts = np.array([model.empty_context])
        unigram_probs = _interpolate_probabilities(
            rows[:, 0], contexts, model.discounts[0], uniform_prob
        )
        per_term = tokens.ids, hashes, rows, unigram_probs
        ids, hashes, rows, probs = (
            values.take(tokens.sequence, 0) for values in per_term
        )
        for table, discounts in zip(self._ngrams[1:], model.discounts[1:]):
            contexts = rows[:-1, 1:]
            hashes = hash_rows([ids], np.roll(hashes, 1))
            rows = table.look_up(hashes)
            probs[1:] = _interpolate_probabilities(
                rows[1:, 0], contexts, discounts, probs[1:]
            )
        return probs


def _interpolate_probabilities(
    counts: np.ndarray,
    contexts: np.ndarray,
    discounts: list[float],
    lower_probs: np.ndarray | float,
) -> np.ndarray:
    """Interpolate discounted ``counts`` with lower-order probabilities, weighted by backoff mass."""
    totals, *counts_of_counts = contexts.T
    discounted = counts - np.array([0, *discounts]).take(counts, mode="clip")
    backoff_mass = sum(
        discount * count for discount, count in zip(discounts, counts_of_counts)
    )
    return np.where(
        totals > 0,
        (discounted + backoff_mass * lower_probs) / np.maximum(totals, 1),
        lower_probs,
    )
