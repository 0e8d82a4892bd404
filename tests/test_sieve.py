"""Tests for the sieve, a prefilter that reduces the distance join's shuffle without dropping any pairs."""

import math

import numpy as np
import pytest
from nearpass.operators.proximity import find_close_pairs
from nearpass.schemas import STATES
from tests.reads import with_read_counter
from tests.tables import make_df, state, collect_sorted_tuples


@pytest.mark.parametrize("min_speed", [None, 0.1])
def test_prefiltered_join_matches_unfiltered_join(spark, min_speed):
    """Cover pairs near both thresholds, at random positions and region boundaries, plus duplicate and extreme states."""
    rng, rows = np.random.default_rng(21), []
    positions = [*rng.uniform(-9000, 9000, (1500, 3)), *rng.normal(2560, 15, (300, 3))]
    for satnum, position in enumerate(
        [*positions, (1e300, 0, 0), (-1e300, 0, 0), (1e13, 0, 0)]
    ):
        offset_direction, delta_v_direction = (
            vector / np.linalg.norm(vector) for vector in rng.normal(size=(2, 3))
        )
        velocity = rng.normal(0, rng.choice([5, 5000], p=[0.9, 0.1]), 3)
        km = rng.choice([0, 0.2, 4.999999, 5.000001])
        km_s = rng.choice([0, 0.0999, 0.1001, 7])
        rows += [
            state(satnum, 0, position, velocity),
            state(
                5000 + satnum,
                0,
                position + km * offset_direction,
                velocity + km_s * delta_v_direction,
            ),
        ]
    rows += [
        *rows[::7],
        state(9001, 0, (math.nan, 0, 0)),
        state(9002, 600, positions[0]),
    ]
    states_df = make_df(spark, STATES, rows)
    columns = ("a.satnum AS one", "b.satnum AS other", "distance_km", "copies")
    prefiltered, unfiltered = (
        collect_sorted_tuples(
            find_close_pairs(
                states_df, 5.0, min_speed_km_s=min_speed, sieve_from_rows=min_rows
            ).selectExpr(*columns)
        )
        for min_rows in (0, None)
    )
    assert prefiltered == unfiltered and len(unfiltered) > 600


def test_incorrect_by_orbit_hint_does_not_drop_pairs(spark):
    """A third object passes every other docked pair, and all rows are shuffled across partitions."""
    rows, expected = [], []
    for satnum, position in enumerate(
        np.random.default_rng(22).uniform(-9000, 9000, (400, 3))
    ):
        rows += [
            state(satnum, 0, position, (7, 0, 0)),
            state(1000 + satnum, 0, position + satnum % 3, (7, 0, 0)),
        ]
        if satnum % 2:
            rows.append(
                state(2000 + satnum, 0, position + satnum % 5 / 2, (7, 0.1001, 0))
            )
            expected += [(satnum, 2000 + satnum), (1000 + satnum, 2000 + satnum)]
    states_df = make_df(spark, STATES, rows).repartition(3)
    pairs_df = find_close_pairs(
        states_df, 5.0, min_speed_km_s=0.1, sieve_from_rows=0, by_orbit=True
    )
    assert sorted(
        collect_sorted_tuples(
            pairs_df.selectExpr("a.satnum AS one", "b.satnum AS other")
        )
    ) == sorted(expected)


@pytest.mark.parametrize("sampled", [0, 4])
def test_sample_is_evaluated_once(spark, sampled):
    rows = [
        state(1, 0, (7000, 0, 0)),
        *[state(2, 0, (7000, 3, 0))] * 2,
        state(3, 0, (7000, 0, 0)) | {"satnum": None},
    ]
    rows_read = spark.sparkContext.accumulator(0)
    sample_df = with_read_counter(rows_read, make_df(spark, STATES, rows[:sampled]))
    pairs_df = find_close_pairs(
        make_df(spark, STATES, rows),
        5.0,
        sampler=lambda _: sample_df,
        sieve_from_rows=1,
    )
    assert (
        collect_sorted_tuples(pairs_df, "distance_km") == [(3.0,), (3.0,)]
        and rows_read.value == sampled
    )
