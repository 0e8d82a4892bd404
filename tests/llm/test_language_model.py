"""Tests for the log-bilinear language model: normalisation, training and the head/tail vocabulary split."""

import random

import numpy as np
import pytest

from nearpass.llm.language_model import ModelShape, fit_language_model
from nearpass.llm.log_bilinear import LogBilinear, Trigrams, log_probabilities
from tests.llm.corpora import documents, random_text
from tests.tables import records, collect_sorted_tuples


def train_trigram_probabilities(tokens, symbols):
    model = LogBilinear.untrained(
        np.bincount(tokens, minlength=symbols) / len(tokens), 8, seed=0
    )
    model.learn(
        Trigrams(tokens[:-2], tokens[1:-1], tokens[2:]), np.random.default_rng(0)
    )
    all_trigrams = Trigrams(*np.indices((symbols,) * 3).reshape(3, -1))
    return np.exp(log_probabilities(model.scoring_tables(), all_trigrams)).reshape(
        (symbols,) * 3
    )


def test_noise_contrastive_estimation_recovers_known_distribution():
    # Each token repeats the one two positions back with probability 0.6 + 0.4 / 6, regardless of the previous token.
    rng, tokens = random.Random(0), [0, 1]
    for _ in range(400_000):
        tokens.append(tokens[-2] if rng.random() < 0.6 else rng.randrange(6))
    probabilities = train_trigram_probabilities(np.array(tokens), 6)
    np.testing.assert_allclose(probabilities.sum(axis=2), 1, rtol=1e-5)
    np.testing.assert_allclose(
        probabilities,
        np.broadcast_to(0.6 * np.eye(6)[:, None] + 0.4 / 6, (6,) * 3),
        atol=0.04,
    )


def test_word_order_affects_score_but_not_base_score(spark):
    cycle = [f"w{n}" for n in range(20)]
    train_df = documents(
        spark, ((n, " ".join((cycle * 30)[n % 20 :])) for n in range(300))
    )
    test_df = documents(spark, [(0, " ".join(cycle)), (1, " ".join(reversed(cycle)))])
    forward, backward = sorted(
        records(fit_language_model(train_df).score(test_df)),
        key=lambda row: row["doc_id"],
    )
    assert forward["base_score"] == pytest.approx(backward["base_score"])
    assert (
        forward["score"] > forward["base_score"] + 15
        and backward["score"] < backward["base_score"]
    )


def test_text_probabilities_sum_to_one(spark):
    # One word is common, two share the only class, and "new" represents out-of-vocabulary words. Long texts are rare.
    train_df = documents(spark, enumerate([""] * 300 + ["a"] * 8 + ["b", "b", "c"]))
    model = fit_language_model(
        train_df, ModelShape(common_words=1, word_classes=1, head_words=3)
    )
    texts = frontier = [""]
    for _ in range(4):
        frontier = [
            f"{text} {word}" for text in frontier for word in ("a", "b", "c", "new")
        ]
        texts = texts + frontier
    scores = collect_sorted_tuples(
        model.score(documents(spark, enumerate(texts))), "score"
    )
    assert sum(10**score for (score,) in scores) == pytest.approx(1, abs=1e-4)


def test_scores_do_not_depend_on_broadcast_vocabulary_size(spark, without_broadcasts):
    df = documents(
        spark,
        ((n, random_text(n, 60, 50 + 20 * n) + " " + "x" * 70) for n in range(40)),
    ).coalesce(1)
    full_head_scores, small_head_scores = (
        collect_sorted_tuples(
            fit_language_model(
                df.filter("doc_id < 30"), ModelShape(20, 4, head_words=head_size)
            ).score(df)
        )
        for head_size in (10_000, 30)
    )
    np.testing.assert_allclose(full_head_scores, small_head_scores, rtol=1e-9)
