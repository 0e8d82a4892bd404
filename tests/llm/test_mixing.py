"""Tests for temperature-based source mixing, checked against its mathematical definition."""

import math
from collections import Counter
from itertools import groupby

import pytest

from nearpass.llm.mixing import MixingTarget, mix_sources, plan_mixture
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.tables import make_df, records, collect_sorted_tuples

SOURCE_SIZES = {"web": 1600, "books": 300, "code": 80, None: 20}
MAX_DOC_LENGTH = 9


@pytest.fixture(scope="module")
def skewed(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    rows = [
        (n, "word " * (n % (MAX_DOC_LENGTH + 1)) or None, source)
        for n, source in enumerate(sources)
    ]
    return make_df(
        spark, "doc_id long, text string, source string", [*rows, (-1, "", "wordless")]
    )


def test_exponent_meets_entropy_target(skewed):
    plan = plan_mixture(skewed, MixingTarget(entropy=0.8, max_epochs=100))
    sources = records(plan.sources)
    raw_weights = [source["tokens"] ** plan.exponent for source in sources]
    assert {source["source"]: source["tokens"] for source in sources} == {
        s: n * 4.5 for s, n in SOURCE_SIZES.items()
    }
    assert [source["weight"] for source in sources] == pytest.approx(
        [w / sum(raw_weights) for w in raw_weights]
    )
    assert -sum(
        source["weight"] * math.log(source["weight"], 4) for source in sources
    ) == pytest.approx(0.8)


def test_max_epochs_limits_upsampling(skewed):
    plan = plan_mixture(
        skewed, MixingTarget(entropy=1.0, max_epochs=3, budget_share=1.0)
    )
    assert 0 < plan.exponent < 1
    assert max(
        source["budget"] / source["tokens"] for source in records(plan.sources)
    ) == pytest.approx(3)


def test_mixture_above_entropy_target_is_unchanged(skewed):
    mixed_df = mix_sources(skewed, MixingTarget(entropy=0.1, budget_share=1.0))
    assert collect_sorted_tuples(mixed_df, "doc_id", "epoch") == [
        (n, 0) for n in range(sum(SOURCE_SIZES.values()))
    ]


def test_balanced_sources_keep_every_document_once_by_default(spark):
    rows = [(n, "word " * (1 + n % 7), "abc"[n % 3]) for n in range(300)]
    mixed_df = mix_sources(
        make_df(spark, "doc_id long, text string, source string", rows)
    )
    assert collect_sorted_tuples(mixed_df, "doc_id", "epoch") == [
        (n, 0) for n in range(300)
    ]


def test_token_budgets_are_filled_with_contiguous_permuted_blocks(
    skewed, without_broadcasts
):
    target = MixingTarget(
        entropy=0.9, max_epochs=20, budget_share=1.0, block_documents=16
    )
    mixed_df = mix_sources(with_conflicting_columns(skewed).repartition(3), target)
    assert_conflicting_columns_preserved(mixed_df, replaced=["weight"])
    rows = sorted(records(mixed_df), key=lambda row: row["position"])
    for source, size in SOURCE_SIZES.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert (
            0
            <= sum(row["n_tokens"] for row in source_rows)
            - round(source_rows[0]["weight"] * 9000)
            < MAX_DOC_LENGTH
        )
        doc_counts = Counter(row["doc_id"] for row in source_rows)
        assert (
            max(doc_counts.values())
            - (min(doc_counts.values()) if len(doc_counts) == size else 0)
            <= 1
        )
        epoch_blocks = [
            key
            for key, _ in groupby((row["epoch"], row["block"]) for row in source_rows)
        ]
        assert len(epoch_blocks) == len(set(epoch_blocks)) and epoch_blocks == sorted(
            epoch_blocks, key=lambda x: x[0]
        )
    block_orders = [
        [
            row["block"]
            for row in rows
            if (row["source"], row["epoch"]) == ("code", epoch)
        ]
        for epoch in range(3)
    ]
    assert (
        sorted(block_orders[0]) == sorted(block_orders[1])
        and len(set(map(tuple, block_orders))) > 1
    )
    assert collect_sorted_tuples(
        mixed_df, "doc_id", "position"
    ) == collect_sorted_tuples(mix_sources(skewed, target), "doc_id", "position")


def test_source_with_single_long_document_is_not_dropped(spark):
    df = make_df(
        spark,
        "doc_id long, text string, source string",
        [(1, "a " * 200_000, "x"), (None, "b " * 9000, "y")],
    )
    assert collect_sorted_tuples(
        mix_sources(df).filter("epoch = 0"), "doc_id", "n_tokens"
    ) == [(None, 9000), (1, 200_000)]


def test_physical_plan_has_no_hash_shuffle_or_python_udf(skewed):
    plan = mix_sources(skewed)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "Python" not in plan


def test_rejects_infeasible_target():
    with pytest.raises(ValueError):
        MixingTarget(budget_share=3.0, max_epochs=2.0)
