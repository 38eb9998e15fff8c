"""Tests that check player graph algorithms against pure-Python reference implementations."""

from collections import Counter

import pytest

from nestlake.functions.scoring import BOWLER_WICKET_KINDS
from nestlake.models import (
    player_dismissal_rank,
    teammate_components,
    teammate_distances,
)
from tests.support.builders import delivery, document, innings, write_tables
from tests.support.compare import assert_rows

# Lineups per match: a long path with a branch, a separate component of opponents, and isolated players.
MATCHES = [
    *([[f"P{i}", f"P{i + 1}"]] for i in range(12)),
    [["P3", "P3", "é", None], ["Isle a", "Isle B"]],
    [["P3", "Fork"], ["Fork", "P5"], ["P3"]],
    [["Alone"], [], [None], None],
]
LINEUPS = [set(names or ()) - {None} for match in MATCHES for names in match]
PLAYERS = set().union(*LINEUPS)


@pytest.fixture
def lineup_dir(tmp_path) -> str:
    documents = (
        document(players=[{"names": names} for names in match]) for match in MATCHES
    )
    return write_tables(
        tmp_path,
        match_docs=[{"match_id": str(i), **doc} for i, doc in enumerate(documents)],
    )


def reach(source: str) -> dict[str, tuple[int, str | None]]:
    """Return the BFS distance and smallest predecessor by name for each player reachable from ``source``."""
    visited = {source: (0, None)}
    for distance in range(len(PLAYERS)):
        for player in sorted(
            name for name, (hops, _) in visited.items() if hops == distance
        ):
            for teammate in set().union(
                *(lineup for lineup in LINEUPS if player in lineup)
            ):
                visited.setdefault(teammate, (distance + 1, player))
    return visited


def test_teammate_connected_components(spark, lineup_dir):
    expected = [(player, min(reach(player)), len(reach(player))) for player in PLAYERS]
    assert_rows(teammate_components(spark, lineup_dir), expected)


def test_distances_from_player_with_most_appearances(spark, lineup_dir):
    expected = [(player, *reach("P3").get(player, (None, None))) for player in PLAYERS]
    assert_rows(teammate_distances(spark, lineup_dir), expected)


def test_dismissal_rank_matches_reference_pagerank(spark, tmp_path):
    wickets = [("A", "B", "bowled")] * 2 + [
        ("A", "C", "lbw"),
        ("B", "C", "caught"),
        ("C", "A", "stumped"),
    ]
    wickets += [
        ("C", "Never out", "bowled"),
        ("D", "A", "run out"),
        ("E", "E", "bowled"),
        (None, "F", "bowled"),
    ]
    edges = [
        (src, dst)
        for src, dst, kind in wickets
        if src and src != dst and kind in BOWLER_WICKET_KINDS
    ]
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    players = {*out_degree, *in_degree}
    scores = dict.fromkeys(players, 1 / len(players))
    for _ in range(20):
        dangling_share = sum(
            scores[player] for player in players if not out_degree[player]
        ) / len(players)
        inflow = {
            player: sum(
                scores[src] / out_degree[src] for src, dst in edges if dst == player
            )
            for player in players
        }
        scores = {
            player: 0.15 / len(players) + 0.85 * (inflow[player] + dangling_share)
            for player in players
        }

    match = document(innings([delivery(0, *wicket) for wicket in wickets]))
    ranks_df = player_dismissal_rank(
        spark, write_tables(tmp_path, match_docs=[{"match_id": "1", **match}])
    )
    assert_rows(
        ranks_df,
        [
            (player, in_degree[player], out_degree[player], scores[player])
            for player in players
        ],
    )
