"""Test jobs on small synthetic inputs against hand-computed results, covering ties, nulls and edge cases."""

import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame

from nestlake.jobs import JOBS
from nestlake.warehouse.star import build_dimensions, build_facts, join_star
from tests.support.builders import (
    NOON,
    ball_row,
    delivery,
    make_docs_df,
    document,
    innings,
    make_list_html,
    message,
    page,
    write_tables,
)
from tests.support.compare import assert_rows

HEADER = ball_row(match_id="match_id", season="season", runs_off_bat="runs_off_bat")


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., DataFrame]:
    def run_job(
        name: str, docs: Mapping[str, dict] | None = None, **rows_by_table: Sequence
    ) -> DataFrame:
        match_docs = [
            {"match_id": match_id, **doc} for match_id, doc in (docs or {}).items()
        ]
        return JOBS[name](
            spark, write_tables(tmp_path, match_docs=match_docs, **rows_by_table)
        )

    return run_job


def may_date(day: int) -> date:
    return date(2015, 5, day)


def make_match_on_day(day: int | None, *match_innings: dict, **info: object) -> dict:
    """Build a match document for the given day in May 2015, or with an invalid date if ``day`` is None."""
    return document(
        *match_innings, dates=[may_date(day).isoformat() if day else "soon"], **info
    )


def registry(*people: tuple[str | None, str | None]) -> dict:
    return {
        "people": [{"name": name, "person_id": person_id} for name, person_id in people]
    }


def won_by(team: str | None) -> dict:
    return {"winner": team}


def make_batting_pages(*players: str) -> list[dict]:
    """Build two page snapshots of the same batting list."""
    html = make_list_html([(player, "2010-2015", *"1" * 9, "") for player in players])
    return [page(1, html), page(2, html, year=2017)]


def test_match_dimension(run):
    umpires = {"umpires": ["Zed", None, "Al", "Al", "Mo"]}
    docs = {
        "1": document(
            dates=["2016-01-01", "2015-02-30", "2015-12-31"],
            teams=["reds", "Reds"],
            officials=umpires,
        ),
        "2": document(
            dates=["1/5/2015"],
            teams=["Solo", "Solo"],
            event={"name": "Cup", "stage": "Final"},
        ),
        "3": {},
    }
    result_df = run("match_dimension", docs)
    assert_rows(
        result_df.select(result_df.columns[:10]),
        [
            (
                "1",
                date(2015, 12, 31),
                date(2016, 1, 1),
                2015,
                "Reds",
                "reds",
                "Al",
                "Mo",
                None,
                "League",
            ),
            ("2", None, None, None, "Solo", None, None, None, "Cup", "Final"),
            ("3", None, None, None, None, None, None, None, None, "League"),
        ],
    )


def test_match_lineups(run):
    players = '{"A": ["gone"], "St. B": ["x", null, "x"], "C": null, "A": ["y"]}'
    content = (
        '{"info": {"players": %s, "registry": {"people": {"x": "1", "Y": "2", "x": "3"}}}}'
        % players
    )
    files = [("v1.1/7.old.json", NOON, content), ("8.json", NOON, "{}")]
    assert_rows(
        run("match_lineups", match_files=files).drop("file_path"),
        [
            ("7.old", "A", 1, "y", None),
            ("7.old", "St. B", 1, "x", "3"),
            ("7.old", "St. B", 3, "x", "3"),
        ],
    )


def test_match_officials(run):
    people = registry(("Al", "9"), ("Al", None), ("Al", "10"))
    docs = {
        "1": make_match_on_day(
            1, officials={"umpires": [None, "Al", "Al"]}, registry=people
        ),
        "2": make_match_on_day(1, officials={"umpires": ["Al"]}),
        "3": make_match_on_day(
            2, officials={"umpires": ["Al"], "reserve_umpires": ["Al"]}
        ),
        "4": make_match_on_day(None, officials={"umpires": ["Al"]}),
    }
    assert_rows(
        run("match_officials", docs),
        [
            ("1", "umpire", "Al", 2, "10", may_date(1), 0),
            ("2", "umpire", "Al", 1, None, may_date(1), 0),
            ("3", "umpire", "Al", 1, None, may_date(2), 2),
            ("3", "reserve_umpire", "Al", 1, None, may_date(2), 0),
            ("4", "umpire", "Al", 1, None, None, None),
        ],
    )


def test_people_register(run):
    docs = {
        "1": make_match_on_day(
            1,
            registry=registry(
                ("Ann", "p"), ("Ann", "p"), (None, "x"), ("Nobody", None)
            ),
        ),
        "2": make_match_on_day(
            2, registry=registry(("Dot", "p"), ("Cy", "p"), ("cy", "r"))
        ),
        "3": make_match_on_day(None, registry=registry(("Abe", "p"), ("Ann", "q"))),
    }
    assert_rows(
        run("people_register", docs),
        [
            ("p", "Cy", ["Abe", "Ann", "Cy", "Dot"], 3, may_date(1), may_date(2), True),
            ("q", "Ann", ["Ann"], 1, None, None, True),
            ("r", "cy", ["cy"], 1, may_date(2), may_date(2), False),
        ],
    )


def test_player_replacements(run):
    replacement_delivery = delivery() | {
        "replacements": {
            "role": [{"in": "Eve", "out": "Bea", "reason": "injury"}, None]
        }
    }
    docs = {
        "1": document(
            innings(), innings([delivery()], [], [delivery(), replacement_delivery])
        )
    }
    assert_rows(
        run("player_replacements", docs),
        [
            ("1", 2, 3, 1, 2, 2, "Eve", "Bea", "injury"),
            ("1", 2, 3, 2, 2, 2, None, None, None),
        ],
    )


def test_player_team_spells(run):
    def make_match(day: int | None, team: str | None, team_type: str = "club") -> dict:
        return make_match_on_day(
            day,
            team_type=team_type,
            players=[{"team": team, "names": ["Ann", "Ann", None]}],
        )

    docs = {
        "1": make_match(1, "Reds"),
        "10": make_match(2, "Reds"),
        "9": make_match(2, "Blues"),
        "4": make_match(9, "Reds"),
    }
    excluded_docs = {
        "5": make_match(None, "Greys"),
        "6": make_match(3, "Land", "international"),
        "7": make_match(4, None),
    }
    assert_rows(
        run("player_team_spells", docs | excluded_docs),
        [
            ("Ann", 1, "Reds", may_date(1), may_date(2), 2, "Blues"),
            ("Ann", 2, "Blues", may_date(2), may_date(2), 1, "Reds"),
            ("Ann", 3, "Reds", may_date(9), may_date(9), 1, None),
        ],
    )


def test_season_refresh(run):
    def make_file(
        path: str, landed_at: datetime, year: int | None, runs: int, revision: int = 1
    ) -> tuple:
        doc = document(
            innings([delivery(runs)]), dates=[f"{year}-05-01"], revision=revision
        )
        return path, landed_at, json.dumps(doc)

    early = datetime(2016, 12, 31, 23, 59, 59)
    late = datetime(2017, 1, 1)
    files = [
        *(
            make_file("a/moves.json", early, 2010, 1),
            make_file("a/stays.json", early, 2010, 2),
        ),
        *(
            make_file("b/moves.json", late, 2011, 3, revision=2),
            make_file("a/undated.json", early, None, 4),
        ),
        *(
            make_file("a/stale.json", early, 2012, 5, revision=2),
            make_file("b/stale.json", late, 2012, 6),
        ),
        *(
            make_file("a/resent.json", early, 2013, 1),
            make_file("b/resent.json", late, 2013, 1),
        ),
        *(
            make_file("a/last.json", early, 2014, 1),
            make_file("b/last.json", late, 2011, 2),
        ),
    ]
    assert_rows(
        run("season_refresh", match_files=files),
        [
            (2010, 1, 1, 2, True),
            (2011, 2, 2, 5, True),
            (2012, 1, 1, 5, False),
            (2013, 1, 1, 1, True),
        ]
        + [(None, 1, 1, 4, False)],
    )


def test_csv_json_reconcile(run):
    five_run_doc = document(innings([delivery(4, wides=1), {}]))
    rows = [
        ball_row(match_id=match_id, runs_off_bat=" 4", extras="01")
        for match_id in ("same", "same", "off", None)
    ]
    rows += [
        ball_row(match_id="same", runs_off_bat="4.0"),
        ball_row(match_id="csv", extras="2"),
        HEADER,
    ]
    assert_rows(
        run(
            "csv_json_reconcile",
            {"same": five_run_doc, "off": five_run_doc, "blank": {}},
            ball_rows=rows,
        ),
        [
            ("same", "equal", 2, 2, 5, 5),
            ("off", "different", 2, 1, 5, 5),
            ("blank", "only_docs", 0, None, 0, None),
            ("csv", "only_csv", None, 1, None, 2),
        ],
    )


def test_feed_archive_reconcile(run):
    docs = {"1": document(innings([delivery(4)]), innings([delivery(1, out="bowled")]))}
    corrected_messages = [
        message(1),
        message(2, ball_no=1, revision=2, runs_batter=4),
        message(3, voided=True),
    ]
    messages = [*corrected_messages, message(4, innings_no=2), message(5, innings_no=3)]
    result_df = run("feed_archive_reconcile", docs, ball_feed=messages)
    assert_rows(
        result_df.select(
            "innings_no",
            "status",
            "feed_runs",
            "doc_runs",
            "feed_wickets",
            "doc_wickets",
        ),
        [
            (1, "equal", 4, 4, 0, 0),
            (2, "different", 1, 1, 0, 1),
            (3, "only_feed", 1, None, 0, None),
        ],
    )


def test_ball_rows_to_documents(run):
    rows = [
        ball_row(ball="3.10"),
        ball_row(ball="3.10"),
        ball_row(ball="10.1", innings="01", batting_team="Blues"),
    ]
    rows += [
        ball_row(ball="3.2", runs_off_bat=" 6"),
        ball_row(ball="3.2", runs_off_bat="NA", batting_team=None),
    ]
    rows += [ball_row(ball="?"), ball_row(innings=" 1"), ball_row(match_id=None)]
    over_3_deliveries = [
        (2, "Ann", "Bea", None),
        (2, "Ann", "Bea", 6),
        (10, "Ann", "Bea", 0),
    ]
    expected_overs = [(3, over_3_deliveries), (10, [(1, "Ann", "Bea", 0)])]
    assert_rows(
        run("ball_rows_to_documents", ball_rows=rows),
        [("1", 1, "Blues", expected_overs)],
    )


def test_batter_bowler_matchups(run):
    rows = [
        ball_row(runs_off_bat="4"),
        ball_row(runs_off_bat="4"),
        ball_row(match_id=None, wides="NA"),
        HEADER,
    ]
    rows += [
        ball_row(match_id="2", wicket_type=kind, player_dismissed="Ann")
        for kind in ("lbw", "run out")
    ]
    rows += [
        ball_row(wicket_type="bowled", player_dismissed="Cy"),
        ball_row(striker=None),
    ]
    rows += [
        ball_row(bowler="Dot", wides="1", wicket_type="stumped", player_dismissed="Ann")
    ]
    assert_rows(
        run("batter_bowler_matchups", ball_rows=rows),
        [("Ann", "Bea", 2, 5, 4, 1, 80.0), ("Ann", "Dot", 1, 0, 0, 1, None)],
    )


def test_batter_recent_form(run):
    match_dates = {
        "a": "2014-05-01",
        "b": "2014-05-02",
        "10": "2015-05-02",
        "9": "2015-05-02",
        "undated": "soon",
    }
    match_dates |= {"e": "2015-05-03", "f": "2015-05-04", "g": "2017-01-01"}
    runs = {"a": 1, "b": 2, "10": 4, "9": 8, "e": 16, "f": 32, "g": 0, "undated": 99}
    docs = {
        match_id: document(innings([delivery(runs[match_id])]), dates=[day])
        for match_id, day in match_dates.items()
    }
    assert_rows(
        run("batter_recent_form", docs).drop("batter", "match_date"),
        [
            ("a", 1, 0, None, 0),
            ("b", 2, 1, 1.0, 1),
            # The one-year lookback includes match b (365 days earlier), but not match a (366) or same-day matches.
            ("10", 4, 3, 1.5, 2),
            ("9", 8, 7, 7 / 3, 2),
            ("e", 16, 15, 3.75, 12),
            ("f", 32, 31, 6.2, 28),
            ("g", 0, 63, 12.4, 0),
        ],
    )


def test_career_batting_from_balls(run):
    hurt_then_out = innings([delivery(49, out="retired hurt"), delivery(1, out="lbw")])
    super_over = innings([delivery(6)], super_over=True)
    docs = {
        "1": make_match_on_day(
            1, innings([delivery(100, out="retired hurt")]), hurt_then_out, super_over
        ),
        "2": make_match_on_day(
            None, innings([delivery(0, out="run out")]), innings([delivery(99)])
        ),
    }
    assert_rows(
        run("career_batting_from_balls", docs),
        [
            ("unknown", "Ann", 2015, 2015, 2, 4, 2, 249, 100, 124.5, 1, 2, 1),
            ("unknown", "Cy", 2015, 2015, 2, 4, 4, 0, 0, None, 0, 0, 0),
        ],
    )


def test_career_bowling_from_balls(run):
    maiden_over = [*[delivery(out="bowled")] * 5, delivery(byes=4)]
    six_run_over = [
        *[delivery(1, out="caught")] * 5,
        delivery(wides=1),
        delivery(out="run out"),
    ]
    docs = {
        "1": make_match_on_day(
            1,
            innings(six_run_over),
            innings(maiden_over),
            innings([delivery(6)], super_over=True),
            match_type="T20",
        )
    }
    expected = ("T20", "Bea", 2015, 2015, 1, 2, 12, 1, 6, 10, 5, 0, 0.6, 3.0, 2)
    assert_rows(run("career_bowling_from_balls", docs), [expected])


def test_dismissal_pivot(run):
    rows = [
        ball_row(wicket_type=kind)
        for kind in ("caught", "caught", "caught and bowled", "Bowled", "retired hurt")
    ]
    rows += [
        ball_row(wicket_type="stumped", other_wicket_type="run out"),
        ball_row(season=None),
        HEADER,
    ]
    assert_rows(
        run("dismissal_pivot", ball_rows=rows),
        [("Reds", "2015", 2, 0, 0, 1, 1, 1, 5), ("Reds", None, 0, 0, 0, 0, 0, 0, 0)],
    )


def test_extras_rollup(run):
    rows = [
        ball_row(wides="2", byes="-1"),
        ball_row(wides="2", byes="-1"),
        ball_row(noballs=" 1", legbyes="4"),
        HEADER,
    ]
    rows += [ball_row(bowling_team=None, penalty="5"), ball_row(season=None, byes="3")]
    assert_rows(
        run("extras_rollup", ball_rows=rows),
        [
            ("team", "2015", "Blues", 2, 2, 1, 0, 4, 0, 7),
            ("team", "2015", None, 1, 0, 0, 0, 0, 5, 5),
            ("team", None, "Blues", 1, 0, 0, 3, 0, 0, 3),
            ("season", "2015", None, 3, 2, 1, 0, 4, 5, 12),
            ("season", None, None, 1, 0, 0, 3, 0, 0, 3),
            ("all", None, None, 4, 2, 1, 3, 4, 5, 15),
        ],
    )


def test_head_to_head(run):
    docs = {
        "10": make_match_on_day(2, outcome=won_by("Reds")),
        "9": make_match_on_day(
            2, teams=["Blues", None, "Reds", "Blues"], outcome=won_by("reds")
        ),
        "undated": make_match_on_day(None, outcome=won_by("Blues")),
        "three": make_match_on_day(3, teams=["Blues", "Greys", "Reds"]),
    }
    assert_rows(
        run("head_to_head", docs),
        [("Blues", "Reds", 3, 1, 1, 1, "9", may_date(2), "reds")],
    )


def test_league_standings(run):
    def make_match(
        teams: str, winner: str | None, stage: str | None = None, day: int | None = 1
    ) -> dict:
        return make_match_on_day(
            day,
            teams=list(teams),
            outcome=won_by(winner),
            event={"name": "Cup", "stage": stage},
        )

    docs = {
        "1": make_match("AB", "A"),
        "2": make_match("CD", None, "League"),
        "3": make_match("CD", "Z"),
    }
    excluded_docs = {
        "4": make_match("AB", "B", "Final"),
        "5": make_match("AB", "B", day=None),
        "6": make_match("ABC", "B"),
    }
    assert_rows(
        run("league_standings", docs | excluded_docs).drop("event_name", "season"),
        [
            ("A", 1, 1, 0, 0, 2, 1),
            ("C", 2, 0, 0, 2, 2, 2),
            ("D", 2, 0, 0, 2, 2, 2),
            ("B", 1, 0, 1, 0, 0, 4),
        ],
    )


def test_team_winning_streaks(run):
    winners = ["Reds", "Reds", None, "Reds", "Reds", "Greys", "Reds"]
    docs = {
        str(day): make_match_on_day(day, outcome=won_by(winner))
        for day, winner in enumerate(winners, start=1)
    }
    assert_rows(
        run(
            "team_winning_streaks",
            docs | {"undated": make_match_on_day(None, outcome=won_by("Blues"))},
        ),
        [
            ("Reds", 7, 5, 2, may_date(1), may_date(2), 1),
            ("Blues", 7, 0, 0, None, None, 0),
        ],
    )


def test_venue_toss_results(run):
    def make_match(
        venue: str | None,
        decision: str | None,
        winner: str | None,
        *match_innings: dict,
    ) -> dict:
        return document(
            *match_innings,
            venue=venue,
            toss={"winner": "Reds", "decision": decision},
            outcome=won_by(winner),
        )

    docs = {
        "1": make_match(
            "Oval", "bat", "Reds", innings([delivery(5)]), innings([delivery(6)])
        ),
        "2": make_match(" Oval , Town, Land", "bat", "Blues", innings([{}])),
        "3": make_match("Oval", "bat", None, innings([]), innings([delivery(6)])),
        "4": make_match("oval", "field", None),
        "5": make_match(None, "bat", "Reds"),
        "6": make_match("Oval", None, "Reds"),
    }
    expected = [
        ("Oval", "bat", 3, 2, 1, 0.5, 2.5),
        ("oval", "field", 1, 0, 0, None, None),
    ]
    assert_rows(run("venue_toss_results", docs), expected)


def test_runs_by_nationality(run):
    pages = make_batting_pages(
        "Ann (XY/ZW)", "Zoë (ZW)", "Cy (AB)", "cy (CD)", "Dot (a1)"
    )
    runs_by_striker = {
        "Ann": "1",
        " ANN": "2",
        "ZOË": "4",
        "Zoe": "8",
        "Cy": "16",
        "Dot": "NA",
        None: "32",
    }
    rows = [
        ball_row(striker=name, runs_off_bat=runs)
        for name, runs in runs_by_striker.items()
    ] * 2
    assert_rows(
        run("runs_by_nationality", stat_pages=pages, ball_rows=[*rows, HEADER]),
        [
            ("2015", "ZW", 2, 3, 7),
            ("2015", "ambiguous", 1, 1, 16),
            ("2015", "unknown", 2, 2, 8),
        ],
    )


def test_player_name_links(run):
    people = registry(
        *{
            "ANN ": "5",
            "Anna": "1",
            "Bee": "9",
            "Be": "10",
            "Bean": "10",
            "Yc": "2",
            "Cy": None,
        }.items()
    )
    assert_rows(
        run(
            "player_name_links",
            {"1": make_match_on_day(1, registry=people)},
            stat_pages=make_batting_pages("Ann (A)", "Bea (B)", "Cy (C)"),
        ),
        [
            ("Ann", "5", "ANN ", 0, 1),
            ("Bea", "10", "Be", 1, 2),
            ("Cy", None, None, None, 0),
        ],
    )


def test_gold_star_load(run):
    first_match = make_match_on_day(
        1,
        innings([delivery(4, out="lbw")]),
        registry=registry(("Ann", "2"), ("Ann", "1")),
        venue="Oval , Town",
    )
    updated_registry = registry(("Annie", "1"), ("Ann", "3"))
    second_match = make_match_on_day(
        2,
        innings([delivery(1, "Annie", "Ann")], team="Greys"),
        registry=updated_registry,
        venue=None,
    )
    assert_rows(
        run("gold_star_load", {"a": first_match, "b": second_match}),
        [
            (
                "a",
                1,
                1,
                2015,
                "Oval",
                "Reds",
                "Blues",
                "1",
                "Annie",
                None,
                None,
                4,
                4,
                1,
            ),
            ("b", 1, 1, 2015, None, "Greys", None, "1", "Annie", "3", "Ann", 1, 1, 0),
        ],
    )


@pytest.mark.parametrize(
    "spoil",
    [
        lambda teams_df: teams_df.union(teams_df),
        lambda teams_df: teams_df.filter("team IS NULL"),
    ],
)
def test_join_star_rejects_duplicate_or_missing_dimension_members(spark, spoil):
    docs_df = make_docs_df(spark, a=document(innings([delivery()])))
    dimensions = build_dimensions(docs_df)
    with pytest.raises(RuntimeError, match="exactly one member of teams"):
        join_star(
            build_facts(docs_df), dimensions | {"teams": spoil(dimensions["teams"])}
        )


def test_delivery_consolidation(run):
    overs = [
        (0, []),
        (0, [delivery(1)]),
        (0, [delivery(6), delivery(6)]),
        (None, [delivery(6)]),
        (1, []),
    ]
    docs = {
        "1": document(
            {
                "overs": [
                    {"over": over_no, "deliveries": balls} for over_no, balls in overs
                ]
            }
        )
    }
    rows = [
        ball_row(ball="0.2"),
        ball_row(ball="1.1"),
        ball_row(ball="1.1", wicket_type="lbw"),
    ]
    rows += [ball_row(ball="2.1", bowler=None)]
    messages = [
        message(1, over_no=1, ball_no=2),
        message(2, over_no=2),
        message(3, over_no=3, voided=True),
    ]
    assert_rows(
        run("delivery_consolidation", docs, ball_rows=rows, ball_feed=messages).drop(
            "match_id", "innings_no"
        ),
        [
            (0, 1, "archive", "Ann", "Bea", 1, 0, None, None),
            (1, 1, "csv", "Ann", "Bea", 0, 0, "lbw", None),
            (2, 2, "feed", None, None, 1, None, None, None),
        ],
    )
