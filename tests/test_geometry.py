"""Test the spatial joins against brute-force pairwise comparisons."""

import math
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, rand, when
from nearpass.operators.density import density_clusters
from nearpass.operators.lookups import BROADCAST_LIMIT_SETTING
from nearpass.operators.nearest import nearest_passes
from nearpass.operators.proximity import find_close_pairs
from nearpass.schemas import POSITION, STATES, VELOCITY
from tests.shuffles import measure_shuffle_bytes
from tests.tables import at, make_df, records, state, collect_sorted_tuples


def distance(a: dict, b: dict) -> float:
    dx, dy, dz = (a[name] - b[name] for name in POSITION)
    return math.sqrt(dx * dx + dy * dy + dz * dz)


@pytest.fixture(scope="module")
def cloud() -> list[dict]:
    """Return uniformly scattered states, a dense cluster, a lattice on cell boundaries, and duplicate rows."""
    rng = np.random.default_rng(3)
    points = [
        *rng.uniform(-40, 40, (300, 3)),
        *rng.normal(1, 2, (150, 3)),
        *rng.integers(-3, 4, (150, 3)) * 2.5,
    ]
    types = ["SATELLITE", "DEBRIS", "DEBRIS", None]
    rows = [
        state(index % 280, 600 * (index % 3), point, object_type=types[index % 4])
        for index, point in enumerate(points)
    ]
    return rows + rows[::9] + [rows[310]] * 40


@pytest.mark.parametrize(
    ("cell_km", "tile_rows"), [(None, 1024), (2.5, 1024), (5.0, 4), (1000.0, 16)]
)
def test_find_close_pairs_counts_each_pair_once(spark, cloud, cell_km, tile_rows):
    predicates = [col("object_type") == "SATELLITE", col("satnum") > 100]
    pairs_df = find_close_pairs(
        make_df(spark, STATES, cloud),
        5.0,
        either=predicates,
        cell_km=cell_km,
        tile_rows=tile_rows,
    )
    expected = Counter(
        (a["satnum"], b["satnum"], a["state_time"], distance(a, b))
        for a, b in permutations(cloud, 2)
        if a["satnum"] < b["satnum"]
        and a["state_time"] == b["state_time"]
        and distance(a, b) < 5
        if "SATELLITE" in (a["object_type"], b["object_type"]) and b["satnum"] > 100
    )
    counts_df = pairs_df.groupBy(
        "a.satnum", "b.satnum", "a.state_time", "distance_km"
    ).sum("copies")
    assert {
        row[:4]: row[4]
        for row in collect_sorted_tuples(
            counts_df.toDF("a", "b", "time", "km", "copies")
        )
    } == expected


def test_prunes_comparisons_within_dense_debris_cloud(spark):
    debris_df = spark.range(300_000).select(
        col("id").alias("satnum"),
        lit(at(0)).alias("state_time"),
        *((7000 + rand(n)).alias(c) for n, c in enumerate(POSITION)),
    )
    assert (
        find_close_pairs(debris_df, 5.0, either=[col("satnum") == 1234]).count()
        == 299_999
    )


def test_prunes_comparisons_within_comoving_cluster(spark):
    columns = {name: rand(seed) / 50 for seed, name in enumerate(POSITION + VELOCITY)}
    columns["vx_km_s"] += when(col("satnum") == 1234, 0).otherwise(7)
    cluster_df = spark.range(300_000).select(
        col("id").alias("satnum"), lit(at(0)).alias("state_time")
    )
    assert (
        find_close_pairs(
            cluster_df.withColumns(columns), 5.0, min_speed_km_s=0.1
        ).count()
        == 299_999
    )


def test_prunes_comparisons_between_distant_clusters_in_same_cell(spark):
    # The clusters are 20 km apart with a relative speed of 7 km/s. One object passes through the first cluster.
    columns, cluster_id = {
        name: rand(seed) / 50 for seed, name in enumerate(POSITION + VELOCITY)
    }, col("satnum") % 2
    columns |= {name: columns[name] + 10 for name in POSITION}
    columns["x_km"] += 20 * cluster_id
    columns["vx_km_s"] += when(col("satnum") == 1234, 3).otherwise(7 * cluster_id)
    clusters_df = spark.range(300_000).select(
        col("id").alias("satnum"), lit(at(0)).alias("state_time")
    )
    assert (
        find_close_pairs(
            clusters_df.withColumns(columns), 5.0, min_speed_km_s=0.1
        ).count()
        == 149_999
    )


def test_keeps_pairs_above_min_relative_speed_within_cluster(spark):
    rng = np.random.default_rng(9)
    velocities = np.vstack(
        [
            rng.normal(0, 0.03, (150, 3)),
            [(0.05, 0, 0), (-0.05, 0, 0), (-0.050001, 0, 0)],
        ]
    )
    rows = [
        state(satnum, 0, (7000, 0, 0), velocity)
        for satnum, velocity in enumerate(velocities)
    ]
    pairs_df = find_close_pairs(
        make_df(spark, STATES, rows), 5.0, min_speed_km_s=0.1, tile_rows=16
    )
    expected = np.argwhere(
        np.triu(np.linalg.norm(velocities[:, None] - velocities, axis=2) > 0.1)
    )
    assert collect_sorted_tuples(
        pairs_df.selectExpr("a.satnum AS one", "b.satnum AS other")
    ) == list(map(tuple, expected))


def test_handles_extreme_coordinates(spark):
    rows = [
        state(1, 0, (1e300, 0, 0)),
        state(2, 0, (1e300, 1, 0)),
        state(3, 0, (-1e300, 0, 0)),
        state(4, 0, (7000, 0, 0)),
    ]
    assert collect_sorted_tuples(
        find_close_pairs(make_df(spark, STATES, rows), 5.0), "distance_km"
    ) == [(1.0,)]
    nearest = collect_sorted_tuples(
        nearest_passes(make_df(spark, STATES, rows)),
        "satnum",
        "nearest_id",
        "distance_km",
    )
    assert nearest == [(1, 2, 1.0), (2, 1, 1.0), (3, 1, math.inf), (4, 1, math.inf)]


def test_tiled_nearest_passes_match_broadcast_result(spark, cloud, request):
    states_df = make_df(spark, STATES, [*cloud, state(999, 0, (90_000, 0, 0))])
    expected = collect_sorted_tuples(nearest_passes(states_df))
    request.getfixturevalue("without_broadcasts")
    assert collect_sorted_tuples(nearest_passes(states_df, tile_rows=4)) == expected


def make_nearby_object_pairs(num_pairs: int, instants: int) -> list[dict]:
    """Generate states for randomly placed object pairs, each separated at one of four distance scales."""
    rng, rows = np.random.default_rng(5), []
    for seconds in range(instants):
        for pair_id, position in enumerate(rng.uniform(-9000, 9000, (num_pairs, 3))):
            offset = 0.1 * 8 ** (pair_id % 4) * rng.uniform(0.9, 1.1, 3)
            rows += [
                state(2 * pair_id, seconds, position),
                state(2 * pair_id + 1, seconds, position + offset),
            ]
    return rows


def test_states_are_shuffled_once_across_distance_bound_scales(spark):
    rows = make_nearby_object_pairs(200, instants=200)
    # The bounds and their areas fit within this broadcast limit, but the probes exceed it at every cell width.
    spark.conf.set(BROADCAST_LIMIT_SETTING, "2000000")
    try:
        actual, shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: collect_sorted_tuples(nearest_passes(make_df(spark, STATES, rows))),
        )
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)
    assert len(actual) == 400 and all(
        nearest_id == satnum ^ 1 for satnum, nearest_id, *_ in actual if satnum % 8 < 4
    )
    assert 0 < shuffle_bytes < 170 * len(rows)


@pytest.mark.parametrize("tile_rows", [4096, 16])
def test_shared_grid_matches_broadcast_result_with_skew_and_edge_cases(
    spark, request, tile_rows
):
    cluster = np.random.default_rng(6).normal(512, 1, (150, 3))
    rows = make_nearby_object_pairs(100, instants=3) + [
        state(1000 + n, 0, position) for n, position in enumerate(cluster)
    ]
    rows += [state(2000 + n, 1, (512.5, 0, 0)) for n in range(40)] + [
        state(2100, 1, (511, 0, 0))
    ]
    rows += [
        state(3000, 0, (90_000, 0, 0)),
        state(3001, 77, (7000, 0, 0)),
        state(3001, 77, (7001, 0, 0)),
        *rows[::9],
    ]
    rows += [
        rows[3] | {"satnum": None},
        rows[4] | {"state_time": None},
        rows[5] | {"state_time": None},
    ]
    states_df = make_df(spark, STATES, rows)
    expected = collect_sorted_tuples(nearest_passes(states_df))
    request.getfixturevalue("without_broadcasts")
    assert (
        collect_sorted_tuples(nearest_passes(states_df, tile_rows)) == expected
        and (2100, 2000, at(1), 1.5) in expected
    )


def test_nearest_passes_at_all_scales(spark, cloud):
    colocated = [
        state(500 + n, seconds, (900, 0, 0))
        for n in range(30)
        for seconds in (600, 1200)
    ]
    isolated = [
        state(601, 0, (42164, 0, 0)),
        state(602, 600, (0, -4e5, 0)),
        state(603, 77, (0, 0, 0)),
        state(603, 77, (1, 0, 0)),
    ]
    rows, expected = cloud + colocated + isolated, {}
    for a, b in permutations(rows, 2):
        if a["satnum"] != b["satnum"] and a["state_time"] == b["state_time"]:
            expected[a["satnum"]] = min(
                expected.get(a["satnum"], (math.inf,)),
                (distance(a, b), a["state_time"], b["satnum"]),
            )
    actual = collect_sorted_tuples(
        nearest_passes(make_df(spark, STATES, rows)),
        "satnum",
        "distance_km",
        "state_time",
        "nearest_id",
    )
    assert {row[0]: row[1:] for row in actual} == expected


def compute_cubic_coefficients(rows: list[dict]) -> dict:
    """Return cubic Hermite path coefficients, constant term first, keyed by step start and then by object."""
    states_by_key = {(row["satnum"], row["state_time"]): row for row in rows}
    coeffs_by_step = {}
    for (satnum, start), start_state in states_by_key.items():
        if end_state := states_by_key.get((satnum, start + (at(600) - at(0)))):
            p0, p1 = (
                np.array([row[name] for name in POSITION])
                for row in (start_state, end_state)
            )
            v0, v1 = (
                600 * np.array([row[name] for name in VELOCITY])
                for row in (start_state, end_state)
            )
            coeffs = np.array(
                [p0, v0, 3 * (p1 - p0) - 2 * v0 - v1, 2 * (p0 - p1) + v0 + v1]
            )
            coeffs_by_step.setdefault(start.replace(tzinfo=None), {})[satnum] = coeffs
    return coeffs_by_step


def exact_min_distance(relative_coeffs: np.ndarray) -> float:
    """Return the exact minimum distance within a step, using the roots of the squared distance's derivative."""
    squared_distance = sum(np.convolve(axis, axis) for axis in relative_coeffs[::-1].T)
    candidate_times = np.clip(
        [0, 1, *np.roots(np.polyder(squared_distance)).real], 0, 1
    )
    return np.linalg.norm(
        np.vander(candidate_times, 4, increasing=True) @ relative_coeffs, axis=1
    ).min()


def exact_pairwise_min_distances(coeffs_by_step: dict) -> dict[tuple, float]:
    """Return the exact minimum distance per step for each pair of paths that may come within 5 km."""
    min_distances = {}
    for start, coeffs in coeffs_by_step.items():
        satnums = sorted(coeffs)
        # Prefilter on 101 evenly spaced samples. The sampled minimum is too high by at most half an interval's travel.
        positions = np.vander(np.linspace(0, 1, 101), 4, increasing=True) @ np.array(
            [coeffs[satnum] for satnum in satnums]
        )
        max_displacement = np.linalg.norm(np.diff(positions, axis=1), axis=2).max(
            axis=1
        )
        for index, sat1 in enumerate(satnums):
            sampled_min_km = np.sqrt(
                ((positions[index + 1 :] - positions[index]) ** 2)
                .sum(axis=2)
                .min(axis=1, initial=np.inf)
            )
            for sat2 in np.array(satnums[index + 1 :])[
                sampled_min_km
                < 6 + max_displacement[index] + max_displacement[index + 1 :]
            ]:
                relative_coeffs = coeffs[sat2] - coeffs[sat1]
                if np.linalg.norm(relative_coeffs[1]) / 600 > 0.1:
                    min_distances[sat1, sat2, start] = exact_min_distance(
                        relative_coeffs
                    )
    return min_distances


def assert_all_passes_found(
    rows: list[dict], *results: DataFrame, more_than: int
) -> None:
    coeffs_by_step = compute_cubic_coefficients(rows)
    min_distances = exact_pairwise_min_distances(coeffs_by_step)
    required_keys, allowed_keys = (
        {key for key, km in min_distances.items() if km < limit}
        for limit in (4.99, 5.01)
    )
    for actual in map(records, results):
        keys = [
            (row["sat1"], row["sat2"], row["step_start"].replace(tzinfo=None))
            for row in actual
        ]
        assert (
            len(keys) == len(set(keys)) > more_than
            and required_keys <= set(keys) <= allowed_keys
        )
        for (sat1, sat2, start), row in zip(keys, actual, strict=True):
            step_fraction = (
                row["closest_time"] - row["step_start"]
            ).total_seconds() / 600
            interpolated_km = np.linalg.norm(
                step_fraction ** np.arange(4)
                @ (coeffs_by_step[start][sat2] - coeffs_by_step[start][sat1])
            )
            assert 0 <= step_fraction <= 1
            assert [row["min_distance_km"], interpolated_km] == pytest.approx(
                [min_distances[sat1, sat2, start]] * 2, abs=0.003
            )


def reference_dbscan(points: np.ndarray, min_neighbours: int) -> list[tuple]:
    is_neighbour = ((points[:, None] - points[None]) ** 2).sum(axis=2) <= 1
    is_core = is_neighbour.sum(axis=1) >= min_neighbours
    num_points = len(points)
    labels = np.where(is_core, np.arange(num_points), num_points)
    while not np.array_equal(
        labels,
        next_labels := np.where(is_neighbour & is_core, labels, num_points).min(axis=1),
    ):
        labels = next_labels
    return [
        (index, is_core[index], None if labels[index] == num_points else labels[index])
        for index in range(num_points)
    ]


@pytest.mark.parametrize("shape", ["scatter", "lattice", "stripes"])
def test_density_clusters(spark, shape):
    rng = np.random.default_rng(11)
    x = rng.uniform(0, 2, 900)
    # The stripes are dense and spaced just below or just above the neighbourhood radius.
    y_offsets = np.array([0, 0.9995, 2.0001])[np.arange(900) % 3] * math.sqrt(2)
    points = {
        "scatter": np.vstack([rng.uniform(-12, 12, (700, 2)), np.full((200, 2), 3.0)]),
        "lattice": rng.integers(-12, 12, (500, 2)).astype(float),
        "stripes": np.column_stack([x, x + y_offsets]),
    }[shape]
    clusters_df = density_clusters(
        make_df(
            spark,
            "id long, x double, y double",
            [(n, *point) for n, point in enumerate(points)],
        ),
        4,
    )
    assert collect_sorted_tuples(
        clusters_df, "id", "is_core", "cluster"
    ) == reference_dbscan(points, 4)
