"""Boundary tests for time-series reports."""

from functools import partial

import pytest

from nearpass.plans.catalog.history import diff_daily_catalogs, build_scd2_history
from nearpass.plans.catalog.quality import (
    find_maneuvers,
    compute_prediction_errors,
    summarise_set_ages,
)
from nearpass.plans.forecasts.changes import diff_successive_runs
from nearpass.plans.forecasts.tracking import (
    group_encounters_across_runs,
    find_recurring_pairs,
)
from nearpass.plans.hits.context import compute_peak_loads, with_element_epochs
from nearpass.schemas import CATALOG, EVENTS, HIT_FEED, with_run_date_field
from tests.tables import (
    at,
    catalog_row,
    day,
    event,
    make_df,
    make_hit,
    collect_sorted_tuples,
)

SECONDS_PER_DAY = 86400


def make_catalog_archive_df(spark, rows):
    return make_df(spark, with_run_date_field(CATALOG), rows)


def test_scd2_creates_version_for_reverted_name_but_not_missing_day(spark):
    daily_names = [(0, "A"), (2, "A"), (3, "B"), (3, "C"), (4, "A")]
    history_df = build_scd2_history(
        make_catalog_archive_df(
            spark, [catalog_row(1, name, run_date=day(n)) for n, name in daily_names]
        )
    )
    assert collect_sorted_tuples(
        history_df, "version_no", "name", "valid_from", "valid_to", "days_listed"
    ) == [
        (1, "A", day(0), day(3), 2),
        (2, "B", day(3), day(4), 1),
        (3, "A", day(4), None, 1),
    ]


def test_daily_diff_spans_missing_day_and_ignores_renames_and_duplicates(spark):
    make_later_row = partial(catalog_row, run_date=day(2))
    rows = [
        *map(catalog_row, (1, 1, 2, 3)),
        make_later_row(1, "RENAMED"),
        make_later_row(2),
        make_later_row(2, node=1.0),
        make_later_row(4),
    ]
    changes_df = diff_daily_catalogs(make_catalog_archive_df(spark, rows)).drop(
        "run_date"
    )
    assert collect_sorted_tuples(changes_df) == [
        (2, day(0), "updated", 1, 2),
        (3, day(0), "removed", 1, 0),
        (4, day(0), "added", 0, 1),
    ]


def test_seven_day_old_element_set_is_within_horizon_and_not_stale(spark):
    epochs = ["26001.00000000", "26008.00000000", "26008.00000001"]
    errors_df = compute_prediction_errors(
        make_catalog_archive_df(
            spark, [catalog_row(1, epoch=epoch) for epoch in epochs]
        )
    )
    assert collect_sorted_tuples(errors_df, "age_days", "comparisons") == [
        (1, 1),
        (7, 1),
    ]

    epochs = ["25365.50000000", "26001.00000000", "26007.00000000", "26009.00000000"]
    ages_df = summarise_set_ages(
        make_catalog_archive_df(
            spark,
            [
                catalog_row(n, run_date=day(7), epoch=epoch)
                for n, epoch in enumerate(epochs)
            ],
        )
    )
    assert collect_sorted_tuples(ages_df) == [(day(7), "SATELLITE", 4, 4.0, 7.5, 1)]


def test_maneuver_detection_ignores_fast_steady_decay_but_flags_a_pause(spark):
    mean_motions = [15.0, 15.01, 15.02, 15.02, 15.03, 15.04]
    rows = [
        catalog_row(1, epoch=f"2600{n}.00000000", mean_motion=mean_motion)
        for n, mean_motion in enumerate(mean_motions, 1)
    ]
    actual = collect_sorted_tuples(
        find_maneuvers(make_catalog_archive_df(spark, rows * 2)),
        "epoch",
        "axis_change_km",
        "excess_km",
    )
    assert actual == [(at(3 * SECONDS_PER_DAY), 0.0, pytest.approx(3.08, abs=0.01))]


def test_asof_join_includes_epoch_equal_to_hit_time(spark):
    element_sets_df = make_catalog_archive_df(
        spark, [catalog_row(1), catalog_row(1, epoch="26002.00000000"), catalog_row(2)]
    )
    hits_df = make_df(
        spark,
        HIT_FEED,
        [
            make_hit(1, 2, SECONDS_PER_DAY),
            make_hit(1, 1, SECONDS_PER_DAY - 1e-6),
            make_hit(1, 3, 0),
            make_hit(1, 2, -1e-6),
        ],
    )
    assert collect_sorted_tuples(
        with_element_epochs(hits_df, element_sets_df).drop("sat1", "hit_time")
    ) == [
        (1, at(0), at(0), pytest.approx(24)),
        (2, None, None, None),
        (2, at(SECONDS_PER_DAY), at(0), 24.0),
        (3, at(0), None, None),
    ]


def test_peak_load_window_excludes_hits_exactly_24_hours_old(spark):
    hits = [
        make_hit(1, 2, 0),
        make_hit(1, 2, 0),
        make_hit(1, 2, SECONDS_PER_DAY),
        make_hit(3, 4, 0),
        make_hit(3, 3, SECONDS_PER_DAY - 1e-6),
        make_hit(4, 3, SECONDS_PER_DAY),
    ]
    assert collect_sorted_tuples(
        compute_peak_loads(make_df(spark, HIT_FEED, hits))
    ) == [
        (1, 2, 1, 1, at(0)),
        (2, 2, 1, 1, at(0)),
        (3, 3, 1, 2, at(SECONDS_PER_DAY - 1e-6)),
        (4, 2, 1, 1, at(0)),
    ]


def test_forecasts_match_within_one_hour_inclusive_and_prefer_earlier_on_tie(spark):
    noon = 2.5 * SECONDS_PER_DAY
    make_later_event = partial(event, run_date=day(2))
    rows = [
        event(1, 2, noon - 3600, 1.0),
        event(1, 2, noon + 3600, 2.0),
        make_later_event(2, 1, noon, 4.0),
    ]
    rows += [
        event(1, 3, noon + 3600.000001),
        make_later_event(1, 3, noon),
        event(1, 4, 2 * SECONDS_PER_DAY),
        event(1, 5, 2 * SECONDS_PER_DAY - 1e-6),
    ]
    actual = collect_sorted_tuples(
        diff_successive_runs(make_df(spark, with_run_date_field(EVENTS), rows)),
        "obj2",
        "status",
        "distance_change_km",
    )
    assert actual == [
        (2, "repeated", 3.0),
        (3, "dropped", None),
        (3, "new", None),
        (4, "dropped", None),
    ]


def test_event_from_another_run_merges_forecasts_into_one_encounter(spark):
    rows = [
        event(1, 2, seconds, km)
        for seconds, km in ((0, 3.0), (7200, 2.0), (10801, 1.0), (40000, 4.0))
    ]
    events_df = make_df(
        spark,
        with_run_date_field(EVENTS),
        [*rows, event(2, 1, 3600, 2.5, run_date=day(1))],
    )
    encounters = collect_sorted_tuples(
        group_encounters_across_runs(events_df),
        "last_time",
        "run_count",
        "first_distance_km",
        "last_distance_km",
    )
    assert encounters == [
        (at(7200), 2, 2.0, 2.5),
        (at(10801), 1, 1.0, 1.0),
        (at(40000), 1, 4.0, 4.0),
    ]
    assert collect_sorted_tuples(find_recurring_pairs(events_df)) == [
        (day(0), 1, 2, 4, at(0), at(40000), 120.0, 1.0)
    ]
