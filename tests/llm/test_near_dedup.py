"""Test sketches against exact Jaccard similarity and connected components against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from nearpass.llm import near_dedup
from nearpass.llm.near_dedup import drop_near_duplicates, near_duplicates
from nearpass.llm.sketches import SimilarityConfig, shingle_sets, similarity_sketches
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
    tokenize,
)
from tests.tables import collect_sorted_tuples


def shingles(text, width):
    words = tokenize(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_dedup(texts, rule):
    doc_shingles, component_ids = [
        shingles(text, rule.shingle_words) for text in texts
    ], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if doc_shingles[i] and 100 * len(
            doc_shingles[i] & doc_shingles[j]
        ) >= rule.percent * len(doc_shingles[i] | doc_shingles[j]):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (n, len(doc_shingles[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("width", [1, 4, 9])
def test_shingle_codes_are_exact(width):
    texts = [
        "",
        " ",
        "a",
        "A b",
        "a b\tc  d\ne",
        "a b " * 9,
        "É é",
        random_text(0, 3000),
        random_text(0, 2000),
        random_text(1, 500, 3),
    ]
    actual = shingle_sets(pa.array(texts), width)
    expected = [shingles(text, width) for text in texts]
    codes = [
        set(actual.codes[actual.owners == doc_index]) for doc_index in range(len(texts))
    ]
    assert actual.sizes.tolist() == list(map(len, expected))
    assert [len(a & b) for a, b in combinations(codes, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


@pytest.mark.parametrize("unit", [1, 10, 300])
def test_sketches_estimate_jaccard_similarity(unit):
    # Each pair has a Jaccard similarity of 8/10, which is exactly the threshold.
    config = SimilarityConfig(shingle_words=1)
    num_pairs = 200
    texts = [
        " ".join(f"{n // 2}-{k}" for k in range(n % 2 * unit, (9 + n % 2) * unit))
        for n in range(2 * num_pairs)
    ]
    sketches = similarity_sketches(shingle_sets(pa.array(texts), 1), config.coordinates)
    matches = sketches[::2] == sketches[1::2]
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert matches.mean(axis=1).std() < 1.1 * np.sqrt(0.8 * 0.2 / config.coordinates)
    assert matches.sum(axis=1).min() > config.least_agreement
    assert matches.reshape(num_pairs, config.bands, -1).all(axis=2).any(axis=1).all()
    assert (
        sketches[:-2] == sketches[2:]
    ).mean() < 0.001, "disjoint sets must not agree in unfilled bins"


def test_sketch_is_independent_of_batch():
    single, batched = (
        shingle_sets(pa.array(texts), 5)
        for texts in (["x y"], [random_text(0, 900), "", "x y"])
    )
    assert (
        similarity_sketches(single, 128)[0] == similarity_sketches(batched, 128)[2]
    ).all()


@pytest.mark.parametrize("block_texts", [3, 1024])
def test_components_match_brute_force(spark, block_texts):
    base = random_text(1, 120)
    passage = random_text(2, 30)
    chain_words = random_text(3, 400).split()
    texts = [apply_random_edits(base, seed % 5, seed) for seed in range(60)]
    texts += [f"{passage} {random_text(seed, seed % 9)}" for seed in range(100, 140)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        None,
        "",
        " ",
        "a b",
        "A  B",
        "a b c",
        *(random_text(seed, 50) for seed in range(200, 220)),
    ]
    random.Random(0).shuffle(texts)
    result_df = near_duplicates(
        documents(spark, enumerate(texts)), block_texts=block_texts
    )
    assert collect_sorted_tuples(result_df) == brute_force_near_dedup(
        texts, SimilarityConfig()
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(100)]
    texts = [" ".join(words), " ".join(words[:80]), " ".join(words[21:])]
    result_df = near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(shingle_words=1)
    )
    assert collect_sorted_tuples(result_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def test_large_cluster_and_common_passage_avoid_cross_block_comparisons(
    spark, monkeypatch
):
    tile_row_counts = []
    original_search = near_dedup._contenders

    def search_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_search(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "_contenders", search_spy)
    cluster_texts = [apply_random_edits(random_text(1, 200), 1, n) for n in range(1500)]
    common_passage_texts = [
        f"{random_text(2, 60)} {random_text(10 + n, 20)}" for n in range(1500)
    ]
    result_df = near_duplicates(
        documents(spark, enumerate(cluster_texts + common_passage_texts)),
        block_texts=50,
    )
    assert collect_sorted_tuples(result_df, "doc_id", "component_id") == [
        (n, 0 if n < 1500 else n) for n in range(3000)
    ]
    assert (
        tile_row_counts[0] <= 3000 * SimilarityConfig().bands
        and sum(tile_row_counts[1:]) == 0
    )


def test_dedup_keeps_one_row_per_group_and_all_empty_texts(spark, without_broadcasts):
    text = random_text(1, 200)
    rows = [
        (5, text),
        (5, text),
        (5, apply_random_edits(text, 1, 1)),
        (8, apply_random_edits(text, 1, 2)),
        (None, text),
        (1, ""),
        (1, ""),
    ]
    input_df = with_conflicting_columns(
        documents(spark, [*rows, (2, None), (None, "alone")])
    )
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns and collect_sorted_tuples(
        deduped_df, "doc_id"
    ) == [(None,), (1,), (1,), (2,), (5,)]
    assert_conflicting_columns_preserved(deduped_df)
