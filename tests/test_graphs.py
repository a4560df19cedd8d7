"""Test the graph algorithms against a dense PageRank solver and known connected components."""

import random

import numpy as np
import pytest

from earshot.operators.graphs import component_roots, compute_pagerank
from earshot.plans.inputs import WITH_DATED_SESSIONS
from earshot.plans.rankings import song_flow_rank
from tests.support import make_df, collect_sorted_rows, run_sql


def solve_pagerank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2] if node is not None})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        if source not in (None, target):
            adjacency[nodes.index(target), nodes.index(source)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0), teleport
            ),
        )
    )


def test_pagerank_handles_hub_closed_cycle_dangling_and_isolated_nodes(spark):
    edges = [(spoke, 0, 1 + spoke % 3) for spoke in range(10, 40)]
    edges += [(0, 1, 3), (0, 3, 1), (0, 10, 9), (1, 2, 1), (2, 1, 1), (None, 4, 1)]
    scores = dict(
        collect_sorted_rows(
            compute_pagerank(
                make_df(spark, edges, "source int, target int, weight int")
            )
        )
    )
    assert scores == pytest.approx(solve_pagerank(edges), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


def test_song_flow_rank_uses_track_transitions_within_sessions(spark, awkward_dir):
    sql = f"""{WITH_DATED_SESSIONS}
        SELECT lag(track_id) OVER (PARTITION BY user_id, session_no ORDER BY place), track_id, 1
        FROM labelled"""
    expected = solve_pagerank(collect_sorted_rows(run_sql(sql, awkward_dir)))
    assert dict(
        collect_sorted_rows(song_flow_rank(spark, awkward_dir))
    ) == pytest.approx(expected, rel=0.01)


def test_component_root_is_smallest_node_in_long_chains_and_stars(spark):
    shuffled = random.Random(5).sample(range(1000, 1200), 200)
    edges = [
        *zip(range(200), range(1, 201)),
        *zip(shuffled, shuffled[1:]),
        (7, 7),
        (5000, 5000),
    ]
    edges += [(2050, leaf) for leaf in range(2000, 2050)] * 2
    components = [range(201), range(1000, 1200), range(2000, 2051)]
    expected = [
        (node, component[0]) for component in components for node in component[1:]
    ]
    assert (
        collect_sorted_rows(
            component_roots(make_df(spark, edges, "source int, target int"))
        )
        == expected
    )
