"""Test that sliced window functions match Spark's built-in ones regardless of slice boundaries."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    first,
    lag,
    last,
    lit,
    median,
    row_number,
    spark_partition_id,
    uuid,
)

from nearpass.operators.ordered import top_n_per_group, order_within_groups
from nearpass.operators.rows import repeat_rows
from tests.compare import assert_same_rows
from tests.tables import at, make_df, collect_sorted_tuples

SLICE_COUNTS = [1, 7, 60]


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data with two hot keys (one null) and many small groups. ``time`` is unique; ``value`` has many ties."""
    rng = random.Random(1)
    data = [
        (
            rng.choice(["hot Ø", "hot Ø", None, f"small {rng.randrange(40)}"]),
            at(index * 0.000001),
            rng.choice(
                [
                    0.0,
                    -0.0,
                    2.5,
                    2.5,
                    2.5,
                    math.inf,
                    math.nan,
                    None,
                    rng.random(),
                    rng.random(),
                ]
            ),
            rng.randrange(100),
            index if rng.random() < 0.02 else None,
        )
        for index in rng.sample(range(900), 900)
    ]
    return make_df(
        spark, "key string, time timestamp, value double, amount long, rare long", data
    ).repartition(5)


@pytest.mark.parametrize("slices", SLICE_COUNTS)
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_number_and_running_sum(rows, keys, slices):
    window = Window.partitionBy(*keys).orderBy("value", "time")
    window_columns = {
        "n": row_number().over(window).cast("long"),
        "size": count("*").over(Window.partitionBy(*keys)),
    }
    expected = rows.withColumns(
        window_columns | {"total": F.sum("amount").over(window)}
    )
    ordered = (
        order_within_groups(rows, keys, ["value", "time"], slices)
        .row_number("n", "size")
        .running_sum(total=col("amount"))
    )
    assert_same_rows(ordered.rows.select(expected.columns), expected)


@pytest.mark.parametrize("slices", SLICE_COUNTS)
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_dense_rank_with_ties_across_slice_boundaries(rows, keys, slices):
    expected = rows.withColumn(
        "rank",
        dense_rank().over(Window.partitionBy(*keys).orderBy("value")).cast("long"),
    )
    expected = expected.withColumn("top", F.max("rank").over(Window.partitionBy(*keys)))
    assert_same_rows(
        order_within_groups(rows, keys, ["value"], slices)
        .dense_rank("rank", "top")
        .rows.select(expected.columns),
        expected,
    )


@pytest.mark.parametrize("slices", SLICE_COUNTS)
def test_look_back_and_look_ahead_fill_across_all_null_slices(rows, slices):
    window = Window.partitionBy("key").orderBy("time")
    expected = rows.withColumns(
        {
            "previous": lag("time").over(window),
            "as_of": last("rare", ignorenulls=True).over(window),
            "next_rare": first("rare", ignorenulls=True).over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    ordered = order_within_groups(rows, ["key"], ["time"], slices).look_back(
        previous=col("time")
    )
    ordered = ordered.look_back(inclusive=True, as_of=col("rare")).look_ahead(
        next_rare=col("rare")
    )
    assert_same_rows(ordered.rows.select(expected.columns), expected)


@pytest.mark.parametrize("slices", SLICE_COUNTS)
def test_median(rows, slices):
    expected = rows.withColumn(
        "middle", median("amount").over(Window.partitionBy("key"))
    )
    assert_same_rows(
        order_within_groups(rows, ["key"], ["amount"], slices)
        .median("middle")
        .rows.select(expected.columns),
        expected,
    )


def test_rows_with_identical_keys_are_distributed_across_partitions(spark):
    skewed_df = spark.range(400_000).select(
        lit("hot").alias("key"), lit(1.0).alias("value"), uuid().alias("load")
    )
    numbered_df = (
        order_within_groups(skewed_df, ["key"], ["value"]).row_number("n").rows
    )
    # Aggregate "load" to prevent column pruning, so the shuffle stays too large to be coalesced into one partition.
    aggregations = count("*").alias("rows"), F.sum("n").alias("n"), F.max("load")
    partition_stats = (
        numbered_df.groupBy(spark_partition_id()).agg(*aggregations).collect()
    )
    assert sum(stats.n for stats in partition_stats) == 400_000 * 400_001 // 2
    assert max(stats.rows for stats in partition_stats) < 400_000 / 3


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group(spark, limit):
    df = spark.range(3000).withColumn("key", col("id") % 2)
    expected = [(n, n % 2, n // 2 + 1) for n in range(2 * limit)]
    assert (
        collect_sorted_tuples(
            top_n_per_group(df, ["key"], ["id"], limit, "place"), "id", "key", "place"
        )
        == expected
    )


def test_repeat_rows_beyond_array_size_limit(spark):
    counts = [("a", 1), ("b", 65_536), ("c", 65_537), ("d", 200_000)]
    assert (
        collect_sorted_tuples(
            repeat_rows(make_df(spark, "key string, copies long", counts), "copies")
            .groupBy("key")
            .count()
        )
        == counts
    )
