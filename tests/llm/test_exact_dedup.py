"""Tests for exact deduplication by block IDs, checked against direct text comparison."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from nearpass.llm import exact_dedup
from nearpass.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    text_identities,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.tables import collect_sorted_tuples


def test_identities_match_iff_texts_are_equal(spark):
    # A two-letter alphabet and tiny blocks produce many texts that differ only in one block, block order or length.
    rng = random.Random(0)
    texts = ["".join(rng.choices("aé", k=rng.randrange(12))) for _ in range(1500)] + [
        "aéaaéaéé"
    ] * 1500
    texts_by_identity = defaultdict(set)
    identities_df = text_identities(
        documents(spark, enumerate(texts)).repartition(5), block_bytes=3
    )
    for doc_id, *identity in collect_sorted_tuples(
        identities_df, "doc_id", "level", "name"
    ):
        texts_by_identity[tuple(identity)].add(texts[doc_id])
    assert sorted(map(sorted, texts_by_identity.values())) == sorted(
        [text] for text in set(texts)
    )
    assert any(
        value_id < 0 for _, value_id in texts_by_identity
    ), "the frequent text should have been named by lookup"


def test_identities_do_not_depend_on_partitioning(spark):
    df = documents(spark, [(n, "xy" * (n % 5)) for n in range(20)])
    assert collect_sorted_tuples(
        text_identities(df.coalesce(1), 4)
    ) == collect_sorted_tuples(text_identities(df.repartition(7), 4))


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a"),
        (7, "a"),
        (7, "a"),
        (None, "a"),
        (7, "A"),
        (2, None),
        (3, ""),
        (None, "b"),
        (None, "b"),
    ]
    assert collect_sorted_tuples(
        exact_duplicates(documents(spark, rows)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (None, 7, 4, False),
        (1, 7, 4, False),
        (2, 3, 2, False),
        (3, 3, 2, True),
        (7, 7, 1, True),
        (7, 7, 4, False),
        (7, 7, 4, True),
    ]


def test_drop_exact_duplicates_preserves_all_columns(spark, without_broadcasts):
    df = with_conflicting_columns(
        documents(
            spark, [(1, "a"), (2, "a"), (2, "a"), (3, "b"), (4, None), (None, "c")]
        )
    )
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.columns == df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (None, "c"),
        (2, "a"),
        (3, "b"),
        (4, None),
    ]
    assert_conflicting_columns_preserved(deduped_df)


def test_hot_value_does_not_skew_sort_partitions(spark):
    text = when(col("id") % 3 == 0, "the same").otherwise(col("id").cast("string"))
    blocks_df = exact_dedup._split_into_blocks(
        spark.range(6000).select(col("id").alias("doc_id"), text.alias("text")), 16
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        value_ids_df = exact_dedup._assign_value_ids(
            blocks_df, exact_dedup._find_hot_values(blocks_df)
        )
        partition_sizes = Counter(
            partition_id
            for partition_id, _ in value_ids_df.select(
                spark_partition_id(), "name"
            ).collect()
        ).values()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1000


def test_rejects_zero_block_size(spark):
    with pytest.raises(ValueError):
        exact_duplicates(documents(spark, []), block_bytes=0)
