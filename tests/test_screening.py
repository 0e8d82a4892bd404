"""Boundary tests for hit clustering, state validation, resampling and safety box screening."""

import math

import pytest
from nearpass.plans.hits.encounters import label_clusters, summarise
from nearpass.plans.screening.pairs import find_box_intrusions
from nearpass.plans.states.tracks import resample
from nearpass.plans.states.validation import split_states
from nearpass.schemas import CATALOG, HIT_FEED, RAW_STATES, STATES
from nearpass.sources.tables import read_table
from tests.tables import (
    to_raw_states,
    at,
    make_df,
    make_hit,
    state,
    collect_sorted_tuples,
)


def make_close_approach_states(
    sat1,
    sat2,
    seconds,
    distance_km=1.0,
    speed=1.0,
    object_types=("SATELLITE", "SATELLITE"),
):
    """Return two states ``distance_km`` apart, offset by ``sat1`` to isolate them from other primary objects."""
    x = 7000 + 100 * sat1
    return [
        state(sat1, seconds, (x, 0, 0), (0, 0, 0), object_types[0]),
        state(sat2, seconds, (x, distance_km, 0), (0, 0, speed), object_types[1]),
    ]


def test_gaps_use_timestamps_truncated_to_seconds(spark):
    hits_df = make_df(
        spark,
        HIT_FEED,
        [make_hit(1, 2, seconds) for seconds in (0, 3600.9, 3600.9, 7201.0, 10801.9)],
    )
    labels = collect_sorted_tuples(
        label_clusters(hits_df), "cluster_id", "gap_minutes", "hit_rows"
    )
    assert labels == [(1, 0.0, 1), (1, 60.0, 2), (2, 60.0, 1), (2, 3601 / 60, 1)]
    assert collect_sorted_tuples(summarise(hits_df), "first_time", "instants") == [
        (at(0), 2),
        (at(7201), 2),
    ]


def test_encounter_reports_earliest_closest_approach_and_max_speed(spark):
    hits = [
        make_hit(1, 2, 3000, 0.5, 2.0),
        make_hit(1, 2, 5000, 0.5, 3.0),
        make_hit(1, 2, 0, 4.0, 9.0),
        make_hit(1, 2, 10, 0.1, math.nan),
    ]
    assert collect_sorted_tuples(summarise(make_df(spark, HIT_FEED, hits))) == [
        (1, 2, at(0), at(5000), 3, at(3000), 0.5, 9.0)
    ]


def test_state_validation_applies_first_matching_rule(spark, tmp_path):
    rows = to_raw_states(
        [
            state(1, 0, (x, 0, 0))
            for x in (6371, 6370.999, math.nan, math.inf, math.nan, 1)
        ]
    )
    rows[4]["state_time"], rows[5]["vz_km_s"] = "soon", None
    counts_df = split_states(
        make_df(spark, RAW_STATES, rows),
        str(tmp_path / "valid"),
        str(tmp_path / "quarantine"),
    )
    assert collect_sorted_tuples(counts_df) == [(1, 6, 1, 3, 1, 1)]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "valid")), "state_time", "x_km"
    ) == [(at(0), 6371)]
    assert ("bad_time", "soon") in collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "quarantine")), "verdict", "state_time"
    )


def test_resampling_fills_short_gaps_only(spark):
    track = [
        state(1, seconds, (7000 + seconds, 0, 0), (1, 0, 0))
        for seconds in (0, 600, 610, 890, 910, 1511, 1800)
    ]
    actual = collect_sorted_tuples(
        resample(make_df(spark, STATES, track)), "state_time", "x_km", "vx_km_s"
    )
    assert actual == [
        (at(seconds), pytest.approx(7000 + seconds), pytest.approx(1))
        for seconds in (0, 300, 600, 900)
    ]


def test_safety_box_uses_orbital_frame_and_skips_degenerate_orbits(spark):
    secondary_positions = [
        (7001.9, 24, 24),
        (7002.1, 0, 0),
        (7000, 0, 25),
        (7000, -24, 1),
    ]
    rows = [state(1, 0, (7000, 0, 0), (0, 0, 7)), state(2, 0, (7000, 0, 0), (3, 0, 0))]
    rows += [
        state(10 + i, 0, position) for i, position in enumerate(secondary_positions)
    ]
    intrusions_df = find_box_intrusions(
        make_df(spark, STATES, rows),
        make_df(spark, "satnum long", [(1,), (1,), (2,), (None,)]),
    )
    assert collect_sorted_tuples(
        intrusions_df, "primary_id", "other_id", "along_km", "cross_km"
    ) == [
        (1, 2, 0, 0),
        (1, 10, 24, -24),
        (1, 13, 1, 24),
    ]
