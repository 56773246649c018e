import math
import random
from collections import Counter, defaultdict

import pytest

from tallyhouse.errors import StorageError
from tallyhouse.llm import dealing, hash_arrays
from tallyhouse.llm.language_model import (
    load_language_model,
    train_language_model,
    with_perplexity,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_df,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)


class ReferenceKneserNeyModel:
    """Pure-Python reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.unigrams = Counter(ngram[-1] for ngram in counts.elements())
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            count_of_counts, self.discounts[n] = Counter(counts.values()), [
                0,
                0.5,
                1,
                1.5,
            ]
            if all(count_of_counts[k] for k in (1, 2, 3, 4)):
                y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
                estimates = [
                    k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[n] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[n]
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        tokens = (
            ["start"] * (self.order - 1)
            + (text or "").encode().lower().split()
            + ["end"]
        )
        return list(zip(*(tokens[n:] for n in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.unigrams) + 1)
        counts = self.following[ngram[:-1]]
        backoff_prob = self.probability(ngram[1:])
        if not counts:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        backoff_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            counts[ngram[-1]]
            - discounts[min(counts[ngram[-1]], 3)]
            + backoff_mass * backoff_prob
        ) / counts.total()

    def scores(self, text):
        ngrams = self.ngrams(text)
        counts = [self.unigrams[ngram[-1]] for ngram in ngrams]
        smoothed_total = self.unigrams.total() + len(self.unigrams) + 1
        unigram_log_prob = sum(
            math.log10((count + 1) / smoothed_total) for count in counts
        )
        log_prob = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(map(bool, counts)),
            unigram_log_prob,
            log_prob,
            10 ** (-log_prob / len(ngrams)),
        )


def chatter(seed):
    """Generate text with a long-tailed vocabulary in which a word often determines the next."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(rng.randrange(80)):
        word_ids.append(
            word_ids[-1] * 3 % 17 if rng.random() < 0.5 else int(rng.paretovariate(0.5))
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


@pytest.mark.parametrize("order, per_shard", [(1, 10**6), (3, 2000), (4, 10**6)])
def test_scores_match_reference_model(spark, order, per_shard, monkeypatch):
    monkeypatch.setattr(dealing, "FAN_OUT", 3)
    train_texts = [
        None,
        "",
        "É é\x0bA\x00b\u00a0c",
        *map(chatter, range(250)),
        chatter(1),
    ]
    eval_texts = [*train_texts[:8], *map(chatter, range(900, 915)), "never seen", None]
    train_df = make_df(spark, enumerate(train_texts))
    model = train_language_model(train_df, order, entries_per_shard=per_shard)
    reference_model = ReferenceKneserNeyModel(train_texts, order)
    assert model.train_tokens == reference_model.unigrams.total()
    assert max(reference_model.unigrams.values()) > 255
    eval_df = with_conflicting_columns(
        make_df(spark, [(None, text) for text in eval_texts])
    )
    expected = [(None, text, *reference_model.scores(text)) for text in eval_texts]
    assert_same_rows(
        check_and_drop_conflicting_columns(with_perplexity(eval_df, model)), expected
    )


def test_reference_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel(list(map(chatter, range(100))), 3)
    for context in [
        ("start", "start"),
        (b"w1", b"w3"),
        (b"new", b"w1"),
        (b"new", b"new"),
    ]:
        words = [*model.unigrams, b"new"]
        assert sum(
            model.probability((*context, word)) for word in words
        ) == pytest.approx(1)


@pytest.mark.parametrize("mounted", [True, False])
def test_saved_model_assigns_higher_perplexity_to_reversed_text(
    spark, tmp_path, monkeypatch, mounted
):
    if not mounted:
        monkeypatch.setattr(hash_arrays, "_mounted_path", lambda folder: None)
    train_df = make_df(spark, enumerate(map(chatter, range(200))))
    model_dir = f"file://{tmp_path}/model"
    train_language_model(train_df, folder=model_dir)
    held_out_text = " ".join(map(chatter, range(900, 910)))
    eval_df = make_df(
        spark, enumerate([held_out_text, " ".join(reversed(held_out_text.split()))])
    )
    original_row, reversed_row = with_perplexity(
        eval_df, load_language_model(spark, model_dir)
    ).collect()
    assert original_row.perplexity < reversed_row.perplexity / 2
    with pytest.raises(StorageError):
        train_language_model(train_df, folder=model_dir)


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    scored_df = with_perplexity(
        make_df(spark, [(1, "a b")]), train_language_model(make_df(spark, []))
    )
    assert tuple(scored_df.first()) == (1, "a b", 3, 0, 0.0, 0.0, 1.0)
