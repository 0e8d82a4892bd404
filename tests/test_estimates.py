"""Test sketch estimates and samples against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from nearpass.plans.browse import estimates
from nearpass.plans.browse.cleaning import DISTANCE, SPEED, TIME, read_valid_events
from nearpass.plans.sql import VALID_EVENTS
from nearpass.schemas import EVENTS, with_run_date_field
from tests.compare import assert_same_rows, run_sql
from tests.tables import at, event, make_df, records, collect_sorted_tuples


@pytest.fixture(scope="module", params=["large_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def events(tables):
    return run_sql(f"FROM {VALID_EVENTS}", tables).to_pylist()


def group_by_type(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["combined_type"]].append(row)
    return groups


def test_approx_distinct_object_and_pair_counts(spark, tables, events):
    pairs_by_day = defaultdict(list)
    for row in events:
        if len(pair := frozenset({row["obj1"], row["obj2"]} - {None})) == 2:
            pairs_by_day[row[TIME].date()].append(pair)
    actual = collect_sorted_tuples(estimates.approx_distinct_objects(spark, tables))
    assert [row[:2] for row in actual] == [
        (day, len(pairs_by_day[day])) for day in sorted(pairs_by_day)
    ]
    for day, _, *estimated in actual:
        weekly_pairs = {
            pair
            for event_day in pairs_by_day
            if 0 <= (day - event_day).days < 7
            for pair in pairs_by_day[event_day]
        }
        exact = [
            len(group)
            for pairs in (set(pairs_by_day[day]), weekly_pairs)
            for group in (set().union(*pairs), pairs)
        ]
        assert estimated == pytest.approx(exact, rel=0.05)


def test_high_cardinality_sketches_are_accurate_and_ignore_order_and_duplicates(
    spark, tmp_path
):
    pairs_df = spark.range(200_000).select(
        col("id").alias("obj1"), (-1 - col("id")).alias("obj2"), lit(at(0)).alias(TIME)
    )
    duplicated_df = pairs_df.unionByName(
        pairs_df.toDF("obj2", "obj1", TIME)
    ).repartition(5)
    baseline, with_duplicates = (
        collect_sorted_tuples(
            estimates.estimate_weekly_distinct(
                estimates.write_daily_sketches(df, str(tmp_path))
            ),
            "objects",
            "pairs_7d",
        )
        for df in (pairs_df.coalesce(1), duplicated_df)
    )
    assert baseline == with_duplicates == [pytest.approx((400_000, 200_000), rel=0.03)]


def test_approx_percentiles_are_within_rank_tolerance(spark, tables, events):
    groups = group_by_type(events)
    actual = records(estimates.approx_event_quantiles(spark, tables))
    assert len(actual) == 14 * len(groups)
    for row in actual:
        values = sorted(
            event_row[DISTANCE if row["measure"] == "distance" else SPEED]
            for event_row in groups[row["combined_type"]]
        )
        min_rank = bisect_left(values, row["estimate"]) + 1
        max_rank = bisect_right(values, row["estimate"])
        tolerance = 0.005 * len(values) + 1
        assert row["event_count"] == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * row["pct"] / 100
            <= max_rank + tolerance
        )


def assert_frequency_estimates(actual, counts):
    total = counts.total()
    assert {key for key in counts if counts[key] > 0.002 * total} <= {
        satnum for satnum, _, _ in actual
    }
    for satnum, estimate, reported_total in actual:
        assert reported_total == total and counts[satnum] >= 0.001 * total >= abs(
            estimate - counts[satnum]
        )


def test_frequent_objects(spark, tables, events):
    counts = Counter(
        row[column]
        for row in events
        for column in ("obj1", "obj2")
        if row[column] is not None
    )
    assert_frequency_estimates(
        collect_sorted_tuples(estimates.approx_frequent_objects(spark, tables)), counts
    )


def test_frequent_objects_when_cardinality_exceeds_sketch_capacity(spark):
    pairs_df = spark.range(400_000).selectExpr(
        "id AS obj1", "IF(id % 3 = 0, id % 240, -id) AS obj2"
    )
    counts = Counter(
        satnum for n in range(400_000) for satnum in (n, n % 240 if n % 3 == 0 else -n)
    )
    actual = collect_sorted_tuples(estimates.estimate_frequent_objects(pairs_df))
    assert len(actual) == 80
    assert_frequency_estimates(actual, counts)


def test_stratified_sample_is_representative_and_deterministic(spark, tables, events):
    sample_df = estimates.sample_scatter_points(spark, tables)
    groups = group_by_type(events)
    sampled_groups = group_by_type(records(sample_df))
    assert {name: len(rows) for name, rows in sampled_groups.items()} == {
        name: min(len(rows), 200) for name, rows in groups.items()
    }
    for name, rows in sampled_groups.items():
        assert {row["weight"] for row in rows} == {len(groups[name]) / len(rows)}
        for measure in (DISTANCE, SPEED):
            sample, population = (
                np.sort([row[measure] for row in group])
                for group in (rows, groups[name])
            )
            assert not Counter(sample) - Counter(population)
            cdfs = [
                np.searchsorted(values, population, "right") / len(values)
                for values in (sample, population)
            ]
            assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.2
    assert_same_rows(
        estimates.stratified_sample(read_valid_events(spark, tables).repartition(3)),
        sample_df,
    )


def test_duplicate_rows_are_sampled_independently(spark):
    rows = [event(1, 2)] * 3000 + [event(1, 2, km=2 + n / 1e4) for n in range(6000)]
    assert (
        45
        < estimates.stratified_sample(make_df(spark, with_run_date_field(EVENTS), rows))
        .filter(col(DISTANCE) == 1)
        .count()
        < 90
    )
