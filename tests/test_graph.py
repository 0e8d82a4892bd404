"""Test the graph algorithms against reference implementations."""

import random

import numpy as np
import pytest

from nearpass.operators import graph
from nearpass.operators.graph import connected_components, page_rank
from nearpass.plans.network.structure import cascade_reach, compute_debris_reachability
from nearpass.schemas import HIT_FEED
from nearpass.sources.tables import read_table
from tests.tables import at, make_df, make_hit, records, collect_sorted_tuples


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(n + 1, n) for n in range(1999)]
    star = [(9000, n) for n in range(5000, 5500)]
    edges_df = make_df(
        spark,
        "a long, b long",
        chain + star + [(-1, -2), (-2, -1), (7, 7), (8888, 8888), (3, None)],
    )
    components_df = connected_components(edges_df, "a", "b")
    totals_df = components_df.groupBy("component", "size").sum("degree")
    assert collect_sorted_tuples(totals_df.toDF("component", "size", "ends")) == [
        (-2, 2, 2),
        (0, 2000, 2 * 1999),
        (5000, 501, 1000),
    ]


def test_page_rank_matches_exact_solution_on_bipartite_graph_with_hub(spark):
    rng = random.Random(2)
    edges = [(n, n + 1, rng.randint(1, 9)) for n in range(30)] + [
        (31, n, 1) for n in range(32, 60)
    ]
    weights = np.zeros((60, 60))
    for src, dst, weight in edges:
        weights[src, dst] = weights[dst, src] = weight
    expected = np.linalg.solve(
        np.eye(60) - 0.85 * weights / weights.sum(axis=0), np.full(60, 0.15 / 60)
    )
    ranks_df = page_rank(make_df(spark, "a long, b long, weight long", edges), "a", "b")
    assert [
        score for _, score in collect_sorted_tuples(ranks_df, "node", "score")
    ] == pytest.approx(expected, rel=1e-9)


def replay_in_time_order(hits: list[dict]) -> list[tuple]:
    seeds = {
        row[side]
        for row in hits
        for side in ("sat1", "sat2")
        if row.get(f"{side}_object_type") == "DEBRIS"
    }
    contacts = [row for row in hits if -np.inf < row["distance_km"] < 1.5]
    reached = {}
    for time, predecessor, node in sorted(
        (row["hit_time"], row[a], row[b])
        for row in contacts
        for a, b in (("sat1", "sat2"), ("sat2", "sat1"))
    ):
        if node not in seeds and node not in reached:
            if predecessor in seeds:
                reached[node] = (time, predecessor, predecessor, 1)
            elif predecessor in reached and reached[predecessor][0] < time:
                reached[node] = (
                    time,
                    predecessor,
                    reached[predecessor][2],
                    reached[predecessor][3] + 1,
                )
    return sorted((node, *route) for node, route in reached.items())


@pytest.mark.parametrize("tables", ["large_tables", "awkward_tables"])
def test_cascade_reach(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert collect_sorted_tuples(
        cascade_reach(spark, tables_dir)
    ) == replay_in_time_order(records(read_table(spark, tables_dir, "approach_hits")))


def test_earlier_arrival_via_longer_path_updates_downstream_nodes(spark):
    debris = {"sat1_object_type": "DEBRIS"}
    hits = [make_hit(1, 10, 500) | debris, make_hit(10, 11, 600), make_hit(11, 12, 600)]
    hits += [
        make_hit(2, 20, 100) | debris,
        make_hit(20, 21, 200),
        make_hit(21, 22, 300),
        make_hit(10, 22, 400),
    ]
    actual = collect_sorted_tuples(
        compute_debris_reachability(make_df(spark, HIT_FEED, hits))
    )
    assert actual == replay_in_time_order(hits)
    assert actual[:2] == [(10, at(400), 22, 2, 4), (11, at(600), 10, 2, 5)]


def test_cascade_with_many_tied_timestamps(spark):
    rng = random.Random(4)
    hits = [
        make_hit(rng.randrange(80), rng.randrange(80), rng.randrange(12))
        for _ in range(300)
    ]
    hits = [
        row | {"sat2_object_type": "DEBRIS" if row["sat2"] < 2 else None}
        for row in hits
    ]
    assert collect_sorted_tuples(
        compute_debris_reachability(make_df(spark, HIT_FEED, hits))
    ) == replay_in_time_order(hits)


def test_pruning_late_edges_preserves_paths(spark, monkeypatch):
    edge_counts = []
    original_adjacency = graph.Adjacency
    monkeypatch.setattr(graph, "_MAX_LOGGED_HOPS", 1)
    monkeypatch.setattr(
        graph,
        "Adjacency",
        lambda edges: edge_counts.append(edges.count()) or original_adjacency(edges),
    )
    debris = {"sat1_object_type": "DEBRIS"}
    hits = [
        make_hit(1, 10, 500) | debris,
        *(make_hit(10, 11, seconds) for seconds in range(600, 700)),
    ]
    hits += [
        make_hit(2, 20, 100) | debris,
        make_hit(20, 21, 200),
        make_hit(21, 22, 300),
        make_hit(10, 22, 400),
    ]
    assert collect_sorted_tuples(
        compute_debris_reachability(make_df(spark, HIT_FEED, hits))
    ) == replay_in_time_order(hits)
    assert edge_counts[0] > 200 and edge_counts[-1] == 5
