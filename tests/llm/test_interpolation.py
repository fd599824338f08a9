"""Tests the distributed language model against a token-by-token reference implementation."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lendmark.llm import interpolation, queries
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    tokenize_lowercase,
    generate_text,
    read_sample_table,
)
from tests.support import assert_same_rows, collect_rows


def get_token_contexts(text):
    """Return the unigram, bigram and trigram (context, token) pairs for each token."""
    tokens = [" start", " start", *tokenize_lowercase(text), " end"]
    return [
        [
            (tuple(tokens[pos - context_len : pos]), tokens[pos])
            for context_len in range(3)
        ]
        for pos in range(2, len(tokens))
    ]


def count_ngrams(texts):
    ngram_counts = Counter(
        ngram for text in texts for event in get_token_contexts(text) for ngram in event
    )
    context_counts = Counter(
        context
        for text in texts
        for event in get_token_contexts(text)
        for context, _ in event
    )
    return ngram_counts, context_counts


def get_count_bucket(context, count):
    return count and (count.bit_length() // 2 + 1 if context else 1)


def chain(seed):
    """Generate synthetic text from a noisy second-order Markov chain."""
    rng = random.Random(seed)
    token_ids = [seed % 3, seed % 5]
    for _ in range(rng.randrange(80)):
        next_id = (token_ids[-1] * 7 + token_ids[-2]) % 23
        token_ids.append(next_id if rng.random() < 0.6 else int(rng.paretovariate(0.6)))
    return " ".join(f"W{token_id}" for token_id in token_ids)


def test_scores_and_weights_match_reference(spark, monkeypatch):
    texts = [
        *map(chain, range(200)),
        *EDGE_CASE_TEXTS * 2,
        " ".join(generate_text(1, 4000)),
    ]
    docs = [*enumerate(texts), (1, texts[1]), (None, texts[2])]
    fitted_weights = []
    original_fit = interpolation.fit_weights

    def spy_fit_weights(*args):
        fitted_weights.append(original_fit(*args))
        return fitted_weights[0]

    monkeypatch.setattr(interpolation, "fit_weights", spy_fit_weights)
    docs_df = make_df(
        spark, docs, DOCS_SCHEMA, clashing=["score", "held_out", "n_words", "block"]
    )
    actual = collect_rows(
        interpolation.score_documents(docs_df, col("doc_id") % 5 == 0, block_bytes=3000)
    )

    train_texts = [text for doc_id, text in docs if doc_id is None or doc_id % 5]
    ngram_counts, context_counts = count_ngrams(train_texts)
    n_tokens = context_counts[()]
    vocab_size = sum(not context for context, _ in ngram_counts)

    def interpolate_probability(event):
        probability = 1 / (vocab_size + 1)
        for weights, (context, token) in zip(fitted_weights[0], event):
            weight = weights[get_count_bucket(context, context_counts[context])]
            probability = (
                weight * ngram_counts[context, token] / max(context_counts[context], 1)
                + (1 - weight) * probability
            )
        return probability

    def build_expected_row(doc_id, text):
        events = get_token_contexts(text)
        score = sum(math.log10(interpolate_probability(event)) for event in events)
        add_one_probs = [
            (ngram_counts[event[0]] + 1) / (n_tokens + vocab_size + 1)
            for event in events
        ]
        return {
            "doc_id": doc_id,
            "held_out": doc_id is not None and doc_id % 5 == 0,
            "n_tokens": len(events),
            "n_known": sum(event[0] in ngram_counts for event in events),
            "train_tokens": n_tokens,
            "base_score": sum(map(math.log10, add_one_probs)),
            "score": score,
            "perplexity": 10 ** (-score / len(events)),
        }

    assert_same_rows(actual, [build_expected_row(*doc) for doc in docs])

    vocabulary = [token for context, token in ngram_counts if not context] + [
        "never seen"
    ]
    for history in [("w1", "w2"), (" start", " start"), ("never", "seen")]:
        next_events = [
            [(history[2 - context_len :], token) for context_len in range(3)]
            for token in vocabulary
        ]
        assert sum(map(interpolate_probability, next_events)) == pytest.approx(1)

    buckets, estimates = [], []
    for text in train_texts:
        doc_ngram_counts, doc_context_counts = count_ngrams([text])
        for event in get_token_contexts(text):
            leave_one_out = [
                (ngram, context_counts[ngram[0]] - doc_context_counts[ngram[0]])
                for ngram in event
            ]
            buckets.append(
                [get_count_bucket(ngram[0], count) for ngram, count in leave_one_out]
            )
            probs = [
                (ngram_counts[ngram] - doc_ngram_counts[ngram]) / max(count, 1)
                for ngram, count in leave_one_out
            ]
            estimates.append([1 / (vocab_size + 1), *probs])
    expected_weights = original_fit(
        np.array(buckets).T, np.array(estimates).T, np.ones(len(buckets))
    )
    assert np.abs(expected_weights - fitted_weights[0]).max() < 0.02


def test_expectation_maximization_recovers_known_mixture():
    # Mix a uniform distribution over ten words (30%) with a point mass on one of them (70%).
    estimates = np.array([[0.1, 0.1], [1.0, 0.0]])
    counts = np.array([73e4, 27e4])
    weights = interpolation.fit_weights(np.array([[1, 1]]), estimates, counts)
    assert weights[0, 1] == pytest.approx(0.7, abs=1e-3)


def test_model_outperforms_add_one_unigrams_on_held_out_documents(spark, sample_dir):
    actual = collect_rows(queries.language_model_scores(spark, sample_dir))
    assert len(actual) == len(read_sample_table(sample_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 7 == 2)
        for row in actual
    )
    assert (
        sum(row["score"] - row["base_score"] for row in actual if row["held_out"]) > 0
    )


@pytest.mark.parametrize("docs", [[], [(1, "some words"), (2, None)]])
def test_empty_training_set_yields_zero_scores(spark, docs):
    actual = collect_rows(
        interpolation.score_documents(make_df(spark, docs, DOCS_SCHEMA), lit(True))
    )
    assert [(row["train_tokens"], row["score"]) for row in actual] == [(0, 0.0)] * len(
        docs
    )
