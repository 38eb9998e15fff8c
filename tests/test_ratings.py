"""Tests that check ratings and expected runs against row-by-row reference implementations."""

import random
from collections import defaultdict
from functools import cache
from statistics import fmean

from nestlake.crosscheck import load_sql
from nestlake.models import expected_runs_table, player_adjusted_ratings
from nestlake.models.team_ratings import rate_teams
from tests.support.builders import make_docs_df, document
from tests.support.compare import assert_rows, connect


def fetch(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as conn:
        return conn.sql(sql).fetchall()


def test_elo_ratings(spark):
    rng = random.Random(4)
    teams_by_season = {2011: "ABC", 2012: "BCDE", 2015: "ABE", 2016: "CD"}
    matches = [
        (
            season,
            rng.sample(teams, 2),
            rng.choice([*teams, None]),
            rng.choice((None, "tie", "draw", "no result")),
        )
        for season, teams in teams_by_season.items()
        for _ in range(12)
    ]
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for season in teams_by_season:
        residuals = defaultdict(list)
        for match_season, teams, winner, result in matches:
            if match_season == season and (
                winner in teams or result in ("tie", "draw")
            ):
                for team, opponent in (teams, teams[::-1]):
                    score = float(winner == team) if winner in teams else 0.5
                    residuals[team].append(
                        score
                        - 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
                    )
        for team, values in residuals.items():
            ratings[team] += 100 * fmean(values)
            expected.append((team, season, len(values), ratings[team]))

    invalid_matches = [
        (2012, ["A", "A", None], "A", None),
        (2012, ["A", "B", "C"], "A", None),
        ("n/a", ["A", "B"], "A", None),
    ]
    documents = {
        str(match_id): document(
            dates=[f"{season}-05-01"],
            teams=teams,
            outcome={"winner": winner, "result": result},
        )
        for match_id, (season, teams, winner, result) in enumerate(
            matches + invalid_matches
        )
    }
    assert {row[1] for row in expected} == teams_by_season.keys()
    assert_rows(rate_teams(make_docs_df(spark, **documents, blank={})), expected)


def test_adjusted_ratings(spark, awkward_dir):
    balls = fetch(
        awkward_dir,
        f"""SELECT striker, bowler, runs_off_bat
        FROM ({load_sql("clean_balls")}) WHERE striker IS NOT NULL AND bowler IS NOT NULL""",
    )
    mean_runs = fmean(runs for _, _, runs in balls)
    matchups = defaultdict(list)
    for striker, bowler, runs in balls:
        matchups["batting", striker].append((("bowling", bowler), runs))
        matchups["bowling", bowler].append((("batting", striker), runs))
    factors = dict.fromkeys(matchups, 1.0)
    for player in sorted(matchups) * 10:
        opponents, runs = zip(*matchups[player])
        factors[player] = (sum(runs) + 100) / (
            mean_runs * sum(map(factors.get, opponents)) + 100
        )
    expected = [
        (*player, len(matchups[player]), factor) for player, factor in factors.items()
    ]
    assert_rows(player_adjusted_ratings(spark, awkward_dir), expected)


def test_expected_runs(spark, awkward_dir):
    overs = fetch(
        awkward_dir,
        f"""SELECT info.overs, over_pos, wickets, wickets_down, runs, over_pos = len(innings[1].overs)
        FROM ({load_sql("over_progression")}) JOIN match_docs USING (match_id)
        WHERE innings_no = 1 AND info.overs IS NOT NULL AND info.outcome.result IS DISTINCT FROM 'no result'""",
    )
    transitions = defaultdict(list)
    for max_overs, over_pos, wickets, wickets_down, runs, is_last in overs:
        transitions[max_overs, over_pos - 1, wickets_down - wickets].append(
            (runs, None if is_last else (max_overs, over_pos, wickets_down))
        )

    @cache
    def compute_expected_runs(state: tuple | None) -> float:
        return (
            fmean(
                runs + compute_expected_runs(next_state)
                for runs, next_state in transitions[state]
            )
            if state
            else 0.0
        )

    assert_rows(
        expected_runs_table(spark, awkward_dir),
        [
            (*state, len(transitions[state]), compute_expected_runs(state))
            for state in transitions
        ],
    )
