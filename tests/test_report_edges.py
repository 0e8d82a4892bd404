"""Boundary tests for reports, using small synthetic datasets and hand-calculated expected results."""

import math

import pytest
from pytest import approx

from nearpass.cli import reports
from tests.tables import (
    to_raw_states,
    at,
    catalog_row,
    day,
    event,
    state,
    collect_sorted_tuples,
    write_tables,
)

REPORTS = reports()
MU = 398600.4418
HOME = (7000, 0, 0)
FAST = (1, 0, 0)


@pytest.fixture
def run(spark, tmp_path):
    def run_report(name, *columns, states=(), events=(), **tables):
        input_dir = write_tables(
            tmp_path,
            state_vectors=to_raw_states(states),
            conjunction_archive=events,
            **tables,
        )
        return collect_sorted_tuples(REPORTS[name](spark, input_dir), *columns)

    return run_report


def make_orbit_row(satnum, semi_major_axis_km, **overrides):
    return catalog_row(
        satnum,
        mean_motion=math.sqrt(MU / semi_major_axis_km**3) * 86400 / (2 * math.pi),
        **overrides,
    )


def make_registry_row(satnum, name=None, kind=None, piece=None, decayed=None):
    return {
        "norad_cat_id": satnum,
        "object_name": name,
        "object_type": kind,
        "object_id": piece,
        "decay_date": decayed,
    }


def test_breakup_exposure_counts_same_launch_event_once(run):
    fragments = [
        (1, "DEB", "2001-001B"),
        (1, "DEB", "2009-009A"),
        (2, "DEB", "2001-001C"),
        (3, "DEB", "2002-002A"),
    ]
    fragments += [(4, "deb", "2003-003A"), (5, "DEB", None)]
    events = [
        event(1, 2, km=0.5, obj1_type="DEBRIS", obj2_type="DEBRIS"),
        event(1, 7, km=math.nan),
    ]
    events += [
        event(9, 1, obj1_type=" satellite"),
        event(2, 9),
        event(2, 8, obj2_type=None),
    ]
    registry = [
        make_registry_row(satnum, kind=object_type, piece=object_id)
        for satnum, object_type, object_id in fragments
    ]
    actual = run("breakup_exposure", events=events, object_registry=registry)
    assert actual == [("2001-001", 2, 4, 1, 0.5), ("2002-002", 1, 0, 0, None)]


def test_rollup_counts_distinct_objects_at_each_level(run):
    events = [
        event(1, 2, 86399, 1.0, 7.0, obj2_type=None),
        event(2, None, 86400, 4.0, 9.0, obj1_type=" debris"),
    ]
    assert run("event_rollup", events=events) == [
        (0, None, None, None, 2, 2, 1.0, 2.5, 9.0),
        (1, day(0), None, None, 2, 2, 1.0, 2.5, 9.0),
        (2, day(0), day(0), None, 1, 2, 1.0, 1.0, 7.0),
        (2, day(0), day(1), None, 1, 1, 4.0, 4.0, 9.0),
        (3, day(0), day(0), "SATELLITE & UNKNOWN", 1, 2, 1.0, 1.0, 7.0),
        (3, day(0), day(1), "DEBRIS & SATELLITE", 1, 1, 4.0, 4.0, 9.0),
    ]


def test_exposure_ignores_pair_order_and_uses_exclusive_one_km_threshold(run):
    events = [
        event(1, 2, km=1.0, obj1_country=" bb"),
        event(1, 2, km=0.99, obj2_country="BB"),
    ] * 2
    events += [event(1, 2, km=2.0, obj2_country=None), event(1, 2, speed=math.inf)]
    assert run("owner_exposure_matrix", events=events) == [
        (day(0), "", "AA", 1, 0, 2.0, 0.2),
        (day(0), "AA", "BB", 4, 2, 0.99, 0.8),
    ]


def test_scatter_bins_include_lower_bound_and_risk_is_per_run(run):
    events = [
        event(1, 2, km=0.5, speed=1.0, severity_rank=2),
        event(1, 2, km=0.75, speed=1.5, severity_rank=7),
    ]
    events += [
        event(1, 2, km=0.49, speed=0.99, severity_rank=None),
        event(1, 2, severity_rank=90, run_date=day(1)),
    ]
    actual = [row[1:] for row in run("scatter_density", events=events)]
    assert actual == [
        (0, 0, 1, 0.49, 0.99, None),
        (1, 1, 2, 0.625, 1.25, 6),
        (2, 7, 1, 1.0, 7.0, 1),
    ]


def test_only_exactly_equal_distances_share_a_rank(run):
    distances = [3.0, 1.0, 1.0, math.nextafter(1.0, 2), math.nan]
    events = [event(n, 9, km=km, run_date=day(n % 2)) for n, km in enumerate(distances)]
    actual = run("rank_all_events", "obj1", "overall_rank", "risk_score", events=events)
    assert actual == [(0, 3, 1), (1, 1, 3), (2, 1, 3), (3, 2, 2)]


def test_top_closest_events_breaks_ties_at_twenty_row_limit(run):
    events = [event(n, 99, km=n / 100) for n in range(1, 19)]
    events += [
        event(50, 99, 5),
        event(None, 99, 5),
        event(60, 99, 4),
        event(7, 99, km=4.0, run_date=day(1)),
    ]
    actual = run("top_closest_events", "run_date", "row_no", "obj1", events=events)
    assert actual[17:] == [
        (day(0), 18, 18),
        (day(0), 19, 60),
        (day(0), 20, None),
        (day(1), 1, 7),
    ]


def test_altitude_ranges_overlap_when_less_than_five_km_apart(run):
    catalog = [
        make_orbit_row(1, 7000),
        make_orbit_row(2, 7004.999, object_type="DEBRIS"),
        make_orbit_row(3, 7010.001, object_type="debris"),
    ]
    catalog += [
        make_orbit_row(4, 7100, eccentricity=0.013),
        make_orbit_row(5, 9000),
        make_orbit_row(5, 7000, epoch="25001.00000000"),
    ]
    actual = run(
        "altitude_overlap_counts",
        "satnum",
        "partners",
        "debris_partners",
        tle_catalog=catalog,
    )
    assert actual == [(1, 1, 1), (2, 2, 0), (3, 1, 0), (4, 2, 1), (5, 0, 0)]


def test_classification_uses_first_matching_substring_rule(run):
    names = [
        (1, "sat r/b deb", "DEB"),
        (2, "COMET ROCKET", " r/b"),
        (3, "mission", "PAY"),
        (3, "MISSION", "pay"),
    ]
    assert run(
        "classification_audit",
        object_registry=[
            make_registry_row(*row) for row in [*names, (3,), (None, "X")]
        ],
    ) == [
        ("DEBRIS", "DEB", 1, "sat r/b deb"),
        ("ROCKET_BODY", "R/B", 1, "COMET ROCKET"),
        ("SATELLITE", "PAY", 1, "MISSION"),
        ("UNKNOWN", "UNK", 1, None),
    ]


def test_reconciliation_reports_the_first_finding_only(run):
    catalog = [
        catalog_row(*row)
        for row in [(1, "A"), (1, "A"), (4, "D"), (5, "E"), (6, "X"), (6, " f ")]
    ]
    registry = [
        make_registry_row(2),
        make_registry_row(3, decayed=day(0)),
        make_registry_row(5),
        make_registry_row(6, "F"),
        make_registry_row(None),
    ]
    registry += [
        make_registry_row(4, "other"),
        make_registry_row(4, decayed=day(2)),
        make_registry_row(4, decayed=day(1)),
    ]
    assert run(
        "registry_reconciliation", tle_catalog=catalog, object_registry=registry
    ) == [
        (1, "unregistered", 2, 0, None),
        (2, "untracked", 0, 1, None),
        (4, "decayed_but_tracked", 1, 3, day(1)),
        (5, "name_differs", 1, 1, None),
    ]


def test_shells_are_limited_to_altitudes_from_zero_to_2000_km(run):
    # The last two orbits extend about 10 km above and below their mean altitudes.
    orbits = [
        (499.999, 0.0),
        (500.001, 0.0),
        (500, 0.001),
        (2000.001, 0.0),
        (0, 0.0015),
        (2000, 0.0012),
    ]
    archive = [
        make_orbit_row(n, 6371 + altitude, eccentricity=eccentricity)
        for n, (altitude, eccentricity) in enumerate(orbits)
    ]
    actual = run(
        "shell_occupancy",
        "shell_km",
        "objects",
        "resident_objects",
        catalog_archive=archive,
    )
    assert actual == [(0, 1, 0), (475, 2, 1), (500, 2, 1), (1975, 1, 0)]


def test_decay_trend_requires_three_epochs_and_ignores_duplicates(run):
    # The linear fit to 500, 499 and 495 km is 500.5 - 2.5 t, with residuals of -0.5, 1 and -0.5.
    element_sets = [
        (1, 1, 500),
        (1, 1, 500),
        (1, 2, 499),
        (1, 3, 495),
        (2, 1, 600),
        (2, 2, 600),
        (2, 2, 600),
    ]
    archive = [
        make_orbit_row(satnum, 6371 + altitude, epoch=f"2600{epoch}.00000000")
        for satnum, epoch, altitude in element_sets
    ]
    ((*metadata, slope, forecast, rmse),) = run(
        "learn_decay_trend", catalog_archive=archive
    )
    assert metadata == [1, 3, at(2 * 86400)] and [slope, forecast, rmse] == approx(
        [-2.5, 478, 0.5**0.5], abs=1e-4
    )


def test_object_is_screened_if_any_of_its_rows_qualifies(run):
    object_types = [
        (1, "DEBRIS"),
        (1, "SATELLITE"),
        (2, "debris"),
        (3, "DEBRIS"),
        (4, None),
        (4, None),
    ]
    states = [
        state(n, 0, HOME, object_type=object_type) for n, object_type in object_types
    ] + [state(5, 0, (6371, 0, 0), object_type="DEB")]
    states += [state(6, 0, (6370.9, 0, 0)), state(1, 600, HOME), state(1, 600, HOME)]
    assert run("candidate_pair_counts", states=states) == [(at(0), 5, 2, 7, 3)]


def test_comoving_speed_limit_is_inclusive_and_distance_limit_is_exclusive(run):
    relative_states = [(1.0, 0.1), (5.0, 0.0), (3.0, 0.0), (0.5, 0.1001)]
    states = [
        state(2, 600 * n, (7000, km, 0), (speed, 0, 0))
        for n, (km, speed) in enumerate(relative_states)
    ]
    states += [state(1, 600 * n, HOME) for n in range(4)] + [state(2, 0, (7000, 2, 0))]
    assert run("comoving_pairs", states=states) == [
        (1, 2, 2, at(0), at(1200), 1.0, 2.0, 3.0)
    ]


def test_formation_requires_six_shared_timestamps(run):
    steps_by_satnum = {
        1: range(6),
        2: range(12),
        3: range(0, 12, 2),
        4: [0, 0, 2, 4, 6, 8],
    }
    states = [
        state(n, 600 * step, (7000, 4 * n, 0))
        for n, steps in steps_by_satnum.items()
        for step in steps
    ]
    assert run("formation_groups", states=states) == [
        (1, 1, 3, 1),
        (2, 1, 3, 2),
        (3, 1, 3, 1),
    ]


def test_incremental_rescreen_adds_events_and_recomputes_ranks(run):
    times = [0, 3600.9, 7201]
    states = [state(1, seconds, HOME) for seconds in times] + [
        state(3, 0, (7000, -2, 0), (2, 0, 0))
    ]
    states += [
        state(2, seconds, (7000, km, 0), (speed, 0, 0))
        for seconds, km, speed in zip(times, (3, 3, 4), (1, 5, 1))
    ]
    assert run(
        "incremental_rescreen",
        states=states,
        tle_catalog=[catalog_row(1), catalog_row(2)],
    ) == [
        (1, 2, at(0), 3.0, 5.0, 2, 1),
        (1, 2, at(7201), 4.0, 1.0, 3, 1),
        (1, 3, at(0), 2.0, 2.0, 1, 2),
    ]


def test_closest_approach_can_precede_state_time(run):
    secondary_states = [
        ((7003, 2, 0), (2, 0, 0)),
        ((7000, 0, 4), (0, 0, -8)),
        ((7003, 4, 0), FAST),
        ((7001, 0, 0), (0.1, 0, 0)),
    ]
    states = [
        row
        for n, secondary in enumerate(secondary_states)
        for row in (state(1, n, HOME), state(2, n, *secondary))
    ]
    actual = run("refine_closest_approach", states=states)
    assert actual == [
        (1, 2, at(0), math.sqrt(13), -1.5, 2.0),
        (1, 2, at(1), 4.0, 0.5, 0.0),
    ]


def test_sweep_clusters_events_separately_per_threshold(run):
    # The middle hit, at exactly 2 km and 0.1 km/s, merges the other two into one event when it passes the thresholds.
    relative_states = [(0.5, 1.0), (2.0, 0.1), (0.5, 1.0)]
    states = [
        state(2, 3600 * n, (7000, km, 0), (speed, 0, 0))
        for n, (km, speed) in enumerate(relative_states)
    ] * 2
    actual = run(
        "threshold_sweep", states=states + [state(1, 3600 * n, HOME) for n in range(3)]
    )
    assert actual == [
        (
            km,
            speed,
            *(
                (0, 0, 0)
                if speed == 1000
                else (3, 1, 1) if km > 2 and speed == 50 else (2, 1, 2)
            ),
        )
        for km in (1, 2, 5, 10, 25)
        for speed in (50, 100, 1000)
    ]


def test_north_pole_falls_in_80_degree_latitude_band(run):
    states = [
        state(1, 3599, (0, 0, 6871)),
        state(2, 0, (1, 0, 6900), object_type="DEBRIS"),
        state(2, 1, (0, 0, 6900)),
    ]
    states += [
        state(3, 3600, (0, 0, -6870.9), object_type=None),
        state(4, 3600, (7000, 0, -1), object_type="debris"),
    ]
    actual = run("congestion_map", states=states)
    assert actual == [
        (at(0), 500, 80, 2, 1),
        (at(3600), 400, -90, 1, 0),
        (at(3600), 600, -10, 1, 0),
    ]


def test_coverage_gap_must_exceed_ten_minutes(run):
    states = [state(1, seconds, HOME) for seconds in (0, 600, 600, 1200.5)] + [
        state(2, 5, HOME),
        state(3, 5, (1, 0, 0)),
    ]
    actual = run("state_coverage", states=states)
    assert actual == [
        (1, 4, 3, at(0), at(1200.5), 1, 600.5),
        (2, 1, 1, at(5), at(5), 0, None),
    ]


def test_outliers_are_measured_from_interpolated_median(run):
    # At rest the energy is -56.94, so the median is 0.01 above that and the tolerance is 0.0569.
    kinetic_energies = [0.0, 0.0, 0.0, 0.02, 0.066, 0.068]
    states = [
        state(1, n, HOME, (math.sqrt(2 * energy), 0, 0))
        for n, energy in enumerate(kinetic_energies)
    ]
    actual = run(
        "state_outliers", states=[*states, states[0], state(2, 0, HOME, (9, 0, 0))]
    )
    assert actual == [(1, at(5), approx(0.068 - MU / 7000), approx(0.01 - MU / 7000))]
