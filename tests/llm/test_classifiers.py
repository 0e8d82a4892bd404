"""Tests for the quality and toxicity classifiers: component unit tests and accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from nearpass.llm.corpus import held_out, labelled_texts, read_corpus_table
from nearpass.llm.label_model import fit_label_model
from nearpass.llm.quality import FourierFeatures, fit_quality_model, fit_isotonic_curve
from nearpass.llm.queries import CLASSIFIER_SPLIT, quality_scores, toxicity_scores
from nearpass.llm.text_statistics import STATISTICS, text_statistics
from nearpass.llm.toxicity import fit_toxicity_model
from tests.llm.corpora import (
    SCHEMAS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.tables import make_df, collect_sorted_tuples


def compute_held_out_recalls(scores_df, labels_df, label_col):
    is_correct = (col("predicted") == col(label_col)).cast("int")
    recalls_df = (
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy(label_col)
        .agg(avg(is_correct).alias("recall"))
    )
    return [recall for _, recall in collect_sorted_tuples(recalls_df)]


def test_quality_recall_on_held_out_documents(spark, large_tables):
    labels_df = read_corpus_table(spark, large_tables, "labels")
    low_quality_recall, high_quality_recall = compute_held_out_recalls(
        quality_scores(spark, large_tables), labels_df, "quality"
    )
    assert low_quality_recall > 0.93 and high_quality_recall > 0.99


def test_toxicity_recall_on_held_out_documents(spark, large_tables):
    # Some low-quality documents are labelled toxic even though they no longer contain any abusive words.
    labels_df = read_corpus_table(spark, large_tables, "labels").filter(
        "quality = 1 OR toxic = 0"
    )
    clean_recall, toxic_recall = compute_held_out_recalls(
        toxicity_scores(spark, large_tables), labels_df, "toxic"
    )
    assert clean_recall > 0.99 and toxic_recall > 0.93


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_held_out_labels_and_other_columns_do_not_leak_into_scores(
    spark, usual_tables, tmp_path, query
):
    flipped = {
        name: col(name).bitwiseXOR(held_out(*CLASSIFIER_SPLIT).cast("int"))
        for name in ("quality", "toxic")
    }
    read_corpus_table(spark, usual_tables, "labels").withColumns(flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts_df = read_corpus_table(spark, usual_tables, "documents").select(
        "doc_id", "text"
    )
    texts_df.write.parquet(f"{tmp_path}/documents.parquet")
    np.testing.assert_allclose(
        collect_sorted_tuples(query(spark, str(tmp_path))),
        collect_sorted_tuples(query(spark, usual_tables)),
        atol=1e-6,
    )


def test_conflicting_labels_are_resolved_by_majority_vote(spark):
    labels_df = make_df(
        spark,
        "doc_id long, toxic int",
        [(1, 1), (1, 1), (1, 0), (2, 1), (2, 0), (3, None), (None, 1)],
    )
    texts_df = documents(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])
    assert collect_sorted_tuples(labelled_texts(texts_df, labels_df, "toxic")) == [
        ("a", 1),
        ("b", None),
        ("c", None),
        ("d", None),
    ]


def test_max_labels_downsamples_labels_but_keeps_all_texts(spark):
    df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'' AS text", "int(id % 2) AS toxic"
    )
    counts = dict(
        labelled_texts(df, df, "toxic", max_labels=2000)
        .groupBy("label")
        .count()
        .collect()
    )
    assert sum(counts.values()) == 20_000 and [counts[0], counts[1]] == pytest.approx(
        [1000, 1000], rel=0.1
    )


def test_text_statistics_match_known_values():
    empty_stats, stats = (
        dict(zip(STATISTICS, row**2))
        for row in text_statistics(pa.array(["", "Go go 7!\nÉ.\nÉ."]))
    )
    expected = {
        "capital": 3 / 14,
        "digit": 1 / 14,
        "symbol": 1 / 14,
        "stutters": 2 / 5,
        "repeated_lines": 1 / 3,
    }
    assert {name: stats[name] for name in expected} == pytest.approx(expected)
    assert set(empty_stats.values()) == {0}


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((20, 3))
    features = FourierFeatures(
        rng.standard_normal((3, 20_000)), rng.uniform(0, 2 * np.pi, 20_000)
    )(points)
    np.testing.assert_allclose(
        features @ features.T,
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2),
        atol=0.03,
    )


def test_isotonic_calibration_pools_adjacent_violators_by_weight():
    knots, levels = fit_isotonic_curve(
        np.arange(5.0), np.array([2, 1, 0, 3, 2]), np.array([0, 1, 0, 1, 2])
    )
    assert np.interp([-1, 0, 1, 2, 3, 4, 9], knots, levels).tolist() == [
        0,
        0,
        0.5,
        0.5,
        0.5,
        1,
        1,
    ]


def test_quality_model_without_labels_keeps_all_documents(spark):
    df = with_conflicting_columns(documents(spark, [(1, "Some prose."), (2, None)]))
    model = fit_quality_model(df, make_df(spark, SCHEMAS["labels"], []))
    assert collect_sorted_tuples(model.score(df), "score") == [(0.5,), (0.5,)]
    assert_conflicting_columns_preserved(model.score(df), replaced=["score"])
    assert model.keep_good(df).collect() == df.collect()


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(200_000) < 0.2
    votes = rng.random((len(is_toxic), 5)) < np.where(
        is_toxic[:, None], [0.8, 0.7, 0.6, 0.7, 0.4], [0.01] * 4 + [0.2]
    )
    votes = np.column_stack([votes, votes[:, 4]])
    vote_patterns, counts = np.unique(votes @ (1 << np.arange(6)), return_counts=True)
    model = fit_label_model(
        vote_patterns, np.full(len(vote_patterns), np.nan), counts, 6
    )
    assert model.toxic_share == pytest.approx(0.2, abs=0.02)
    np.testing.assert_allclose(
        model.accuracies, [is_toxic[fired].mean() for fired in votes.T], atol=0.05
    )
    assert model.correlations[4, 5] > 0.99 and abs(model.correlations[0, 4]) < 0.05
    correlated_posterior, independent_posterior = model.posterior(
        np.array([0b110000, 0b000011])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def test_toxicity_model_learns_terms_absent_from_lexicons_and_labelled_data(spark):
    # Synthetic toxic phrases: "zorb" is in no lexicon or labelled text, but co-occurs with words that are.
    toxic_phrases = [
        "idiot grak",
        "stupid grak",
        "moron scum",
        "idiot scum zorb",
        "stupid grak zorb",
    ]
    rows = [
        (n, f"{random_text(n, 40)} {toxic_phrases[n // 4 % 5] if n % 4 == 0 else ''}")
        for n in range(1200)
    ]
    labels = [(n, int(n % 4 == 0)) for n, text in rows[:400] if "zorb" not in text]
    model = fit_toxicity_model(
        documents(spark, rows), make_df(spark, "doc_id long, toxic int", labels)
    )
    test_texts = [
        "Grak, zorb!",
        f"{random_text(1, 100_000)} stupid idiot",
        "zorb",
        random_text(2, 100_000),
        None,
    ]
    scored_df = model.score(
        with_conflicting_columns(documents(spark, enumerate(test_texts)))
    )
    both_terms, toxic_suffix, new_term, clean, empty = (
        score for _, score in collect_sorted_tuples(scored_df, "doc_id", "score")
    )
    assert (
        min(both_terms, toxic_suffix) > 0.9
        and max(clean, empty) < 0.05
        and new_term > 10 * clean
    )
    assert "zorb" in model.classifier.terms.to_pylist()
    assert_conflicting_columns_preserved(scored_df, replaced=["score"])
