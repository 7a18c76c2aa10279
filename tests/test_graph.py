"""Tests for the property graph, and for graph algorithms against brute-force results."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import pytest

from tallyhouse.jobs import graph
from tallyhouse.operators import networks
from tallyhouse.operators.property_graph import build_member_pairs
from tallyhouse.operators.quality import ConstraintError
from tests.compare import assert_rows_equal

MEMBERSHIP_SCHEMA = "group bigint, member bigint"


@pytest.fixture
def memberships() -> list[tuple[int, int]]:
    """Return memberships for three large overlapping groups, many small ones and an isolated member."""
    rng = Random(5)
    group_sizes = [40, 25, 12, *(rng.randint(1, 4) for _ in range(40))]
    rows = [
        (group, m)
        for group, size in enumerate(group_sizes)
        for m in rng.sample(range(90), size)
    ]
    return [*rows, (99, 1000)]


@pytest.fixture
def box_scores(raw):
    game_details = [
        {
            "game_id": 1,
            "player_id": player_id,
            "team_id": 1,
            "team_abbreviation": team,
            "pts": 4.0,
        }
        for player_id, team in ((1, "A"), (2, "A"), (2, "A"), (3, None))
    ]
    return raw(game_details=game_details, games=[{"game_id": 2}], teams=[])


def compute_edge_weights(memberships) -> dict[int, Counter]:
    weights = defaultdict(Counter)
    for (src_group, src), (dst_group, dst) in permutations(memberships, 2):
        if src_group == dst_group:
            weights[src][dst] += 1
    return weights


def chain(members) -> list[tuple[int, int]]:
    return [
        (group, members[group + offset])
        for group in range(len(members) - 1)
        for offset in (0, 1)
    ]


def test_team_vertex_takes_all_properties_from_one_row(raw, warehouse):
    team_rows = [
        {"team_id": 1, "abbreviation": "AAA", "city": "Zed", "yearfounded": 1950},
        {"team_id": 1, "abbreviation": "BBB", "city": "Abe", "yearfounded": 1950},
        {"team_id": None, "abbreviation": "CCC"},
    ]
    properties = {"abbreviation": "BBB", "city": "Abe", "year_founded": "1950"}
    expected = [(1, "team", {**properties, "nickname": None, "arena": None})]
    assert_rows_equal(
        graph.load_team_vertices(raw(teams=team_rows), warehouse), expected
    )


def test_edge_loads_share_table_and_are_idempotent(box_scores, warehouse):
    for _ in range(2):
        graph.load_player_game_edges(box_scores, warehouse)
        graph.load_player_pair_edges(box_scores, warehouse)
    edges_df = warehouse.read(graph.EDGES)
    expected_counts = [("plays_in", 3), ("plays_against", 2), ("shares_team", 1)]
    assert_rows_equal(edges_df.groupBy("edge_type").count(), expected_counts)
    assert_rows_equal(
        edges_df.filter("edge_type = 'shares_team'").select("properties"),
        [('{"num_games":1,"left_points":4.0,"right_points":4.0}',)],
    )


def test_dangling_edge_raises_constraint_error(frame, box_scores, warehouse):
    dangling_edge = ("1", "player", "404", "game", "plays_in", "{}")
    warehouse.upsert(graph.EDGES, frame(graph.EDGES.schema, [dangling_edge]))
    with pytest.raises(ConstraintError, match="game 404"):
        graph.build_property_graph(box_scores, warehouse)


def test_tiled_pairs_are_complete(frame, as_if_large, memberships):
    pairs_df = build_member_pairs(
        frame(MEMBERSHIP_SCHEMA, memberships), "group", "member", tile_size=6
    )
    expected = [
        (g, a, b) for (g, a), (h, b) in permutations(memberships, 2) if g == h and a > b
    ]
    assert_rows_equal(
        pairs_df.selectExpr("group", "left.member AS a", "right.member AS b"), expected
    )


def test_neighbour_counts_are_exact_for_large_groups(frame, memberships):
    counts_df = networks.count_neighbours(
        frame(MEMBERSHIP_SCHEMA, memberships), crowd_size=10
    )
    assert_rows_equal(
        counts_df,
        [
            (member, len(edges))
            for member, edges in compute_edge_weights(memberships).items()
        ],
    )


def test_page_rank_matches_brute_force(frame, memberships):
    weights = compute_edge_weights(memberships)
    scores = dict.fromkeys(weights, 1.0)
    for _ in range(3):
        contributions = {
            member: score / weights[member].total() for member, score in scores.items()
        }
        scores = {
            member: 0.15
            + 0.85
            * sum(
                contributions[neighbour] * weight for neighbour, weight in edges.items()
            )
            for member, edges in weights.items()
        }
    assert_rows_equal(
        networks.compute_page_rank(frame(MEMBERSHIP_SCHEMA, memberships), iterations=3),
        scores.items(),
    )


def test_long_chain_is_one_connected_component(frame):
    members = Random(2).sample(range(10, 100_010), 100_000)
    memberships_df = frame(MEMBERSHIP_SCHEMA, [*chain(members), (-1, 5)])
    expected = [(5, 5, 1), *((member, 10, len(members)) for member in members)]
    assert_rows_equal(networks.find_connected_components(memberships_df), expected)


def test_nearest_source_breaks_ties_by_smallest_id(frame, monkeypatch):
    monkeypatch.setattr(networks, "LEVELS_PER_CHECKPOINT", 2)
    memberships_df = frame(
        MEMBERSHIP_SCHEMA, [*chain([9, 20, 21, 22, 3, 23, 24, 25]), (-1, 50), (-1, 51)]
    )
    expected_from_9 = [(9, 0, 9), (20, 1, 9)]
    expected_from_3 = [
        (21, 2, 3),
        (22, 1, 3),
        (3, 0, 3),
        (23, 1, 3),
        (24, 2, 3),
        (25, 3, 3),
    ]
    sources_df = frame("member bigint", [(9,), (3,)])
    assert_rows_equal(
        networks.find_nearest_sources(memberships_df, sources_df),
        expected_from_9 + expected_from_3,
    )
