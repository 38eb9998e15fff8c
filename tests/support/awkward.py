"""Generate a data directory with a high rate of edge cases and malformed data.

All data, including the corrupt files, is synthetic. Values are drawn from small pools,
so ties and duplicates are common, and any field, array or element may be null.
"""

import copy
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql.types import ArrayType, DataType, StructType

from nestlake.functions.scoring import BOWLER_WICKET_KINDS, EXTRA_KINDS
from nestlake.sources import schemas
from tests.support import builders

# The last two sort one way by code point and the other way in UTF-16.
NAMES = (
    "A Bo",
    "a bo",
    "A Bo ",
    "A Boo",
    "É Çé",
    "O'Dey",
    "J.R. Ewe",
    "K Lu",
    "Ｚ Wide",
    "\U0001d518 Far",
)
TEAMS = ("Reds", "Reds", "Blues", "St. Kilt XI", "reds", "Éire")
KINDS = (*BOWLER_WICKET_KINDS, "caught", "run out", "retired hurt", "retired out")
DAYS = (
    *(
        "2014-03-01",
        "2014-12-31",
        "2015-01-01",
        "2015-03-01",
        "2015-03-02",
        "2016-02-29",
        "2017-07-07",
    ),
    *("2015-02-29", "2015-3-1", "01/03/2015", " 2015-03-01", ""),
)
NUMBERS = (
    *"0000011111122334466",
    " 1",
    "01",
    "4.0",
    "1.5",
    "-1",
    "+2",
    "NA",
    "",
    "1e3",
    "1234567890",
    "450",
)

# Candidate values for document fields, keyed by field path suffix.
_VALUE_POOLS = {
    "meta.revision": (0, 1, 1, 2),
    "meta.created": DAYS,
    "meta.data_version": ("1.0", "1.1.0"),
    "info.dates": DAYS,
    "info.overs": (2, 20),
    "info.match_type": ("T20", "ODM"),
    "info.team_type": ("club", "club", "international"),
    "info.venue": ("The Green", "The Green, Hull", " The Green ,x", "the green", ""),
    "event.name": ("Cup", "Shield"),
    "event.stage": (None, None, "League", "Final"),
    "outcome.result": (None, None, None, "tie", "draw", "no result"),
    "toss.decision": ("bat", "field"),
    "people.person_id": ("p1", "p2", "p3", "p4", "12345678"),
    "innings.super_over": (None, None, None, False, True),
    "target.runs": (0, 20, 60),
    "powerplays.from": (0.1, 0.3, 1.0),
    "powerplays.to": (0.2, 1.6, 5.6),
    "wickets.kind": KINDS,
    **dict.fromkeys(
        ("info.teams", "innings.team", "players.team", "outcome.winner", "toss.winner"),
        TEAMS,
    ),
    **dict.fromkeys(
        (f"extras.{kind}" for kind in EXTRA_KINDS), (None, None, None, None, 0, 1, 4)
    ),
}

# Candidate lengths for document arrays, keyed by field name.
_ARRAY_LENGTHS = {
    "innings": (0, 1, 2, 2, 2, 3),
    "overs": (0, 1, 3, 7),
    "deliveries": (0, 1, 3, 6, 11),
    "wickets": (0, 0, 0, 1, 1, 2),
    "teams": (1, 2, 2, 2, 2, 3),
    "names": (0, 1, 2, 3),
    "people": (0, 3, 6),
    "umpires": (0, 1, 2, 3),
}


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    docs = _generate_documents(rng)
    return builders.write_tables(
        data_dir,
        match_docs=docs,
        match_files=_generate_files(rng, docs),
        ball_rows=_generate_ball_rows(rng),
        ball_feed=_messages(rng),
        stat_pages=_generate_pages(rng),
    )


def _generate_value(
    rng: random.Random, data_type: DataType, parent: str, name: str
) -> object:
    if rng.random() < 0.06:
        return None
    if isinstance(data_type, StructType):
        return {
            field.name: _generate_value(rng, field.dataType, name, field.name)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        length = rng.choice(_ARRAY_LENGTHS.get(name, (0, 1, 1, 1, 2)))
        return [
            _generate_value(rng, data_type.elementType, parent, name)
            for _ in range(length)
        ]
    default_pool = NAMES if data_type.typeName() == "string" else (0, 0, 1, 2, 4, 6)
    return rng.choice(_VALUE_POOLS.get(f"{parent}.{name}", default_pool))


def _generate_document(rng: random.Random, match_id: str) -> dict:
    sections = {
        field.name: _generate_value(rng, field.dataType, "", field.name)
        for field in schemas.MATCH_DOCS
    }
    return sections | {"match_id": match_id}


def _generate_documents(rng: random.Random) -> list[dict]:
    docs = [_generate_document(rng, str(number)) for number in range(1, 71)]
    maiden_innings = builders.innings(
        [builders.delivery()] * 6, [builders.delivery(out="bowled")] * 3
    )
    docs += [
        {"match_id": "plain", **builders.document(maiden_innings)},
        {"match_id": "blank"},
    ]
    return docs + [
        rng.choice(docs[:8]) | {"match_id": f"copy {number}"} for number in range(10)
    ]


def _generate_file_content(rng: random.Random, doc: dict) -> str:
    """Serialize an archived document as source-file JSON, converting three of its arrays to objects."""

    def index_by(entries: list | None, key: str) -> dict:
        return {
            str(entry[key]): entry
            for entry in entries or []
            if entry and entry[key] is not None
        }

    body = copy.deepcopy(
        {section: doc.get(section) for section in ("meta", "info", "innings")}
    )
    if info := body["info"]:
        info["players"] = {
            team: entry["names"]
            for team, entry in index_by(info["players"], "team").items()
        }
        people = index_by((info["registry"] or {}).get("people"), "name")
        info["registry"] = {
            "people": {name: entry["person_id"] for name, entry in people.items()}
        }
        info["hours lost"] = rng.choice((None, 2, 2.5, [], {}))
        info["notes"] = rng.choice(("wet", True, 3, [["a"], [None, "b"]]))
    for innings in filter(None, body["innings"] or []):
        miscounts = index_by(innings["miscounted_overs"], "over")
        innings["miscounted_overs"] = {
            over: {"balls": entry["balls"]} for over, entry in miscounts.items()
        }
    text = json.dumps(
        body, indent=rng.choice((None, 1)), ensure_ascii=rng.random() < 0.5
    )
    return text.replace("\n", rng.choice(("\n", "\r\n")))


def _generate_files(rng: random.Random, docs: list[dict]) -> list[dict]:
    contents = {}
    for folder in ("raw/2014", "raw/v1.1/late files", "a+b/50%/k=v", "[x]{y}"):
        for match_id in rng.sample(
            ("1", "2", "3", "4", "5", "900", "901", "9 (1).old", "é%20+"), 6
        ):
            is_archived = match_id.isdigit() and int(match_id) < 4
            doc = (
                docs[int(match_id) - 1]
                if is_archived and rng.random() < 0.5
                else _generate_document(rng, match_id)
            )
            contents[f"{folder}/{match_id}.json"] = _generate_file_content(rng, doc)
    for index, path in enumerate(rng.sample(sorted(contents), 6)):
        contents[f"again/{index}/{path.rpartition('/')[2]}"] = contents[path]
    valid_json = _generate_file_content(rng, docs[0])
    contents |= {
        "_drafts/7.json": valid_json,
        "raw/.8.json": valid_json,
        "bare": valid_json,
        "raw/cut.json": valid_json[:-9],
    }
    contents |= {
        "raw/none.json": None,
        "raw/blank.json": " \r\n",
        "raw/void.json": "{}",
        "raw/list.json": "[{}]",
    }
    contents |= {
        "raw/twice.json": "{} {}",
        "raw/null.json": "null",
        "README": "Match files.",
        "raw/x.json.gz": "{}",
    }
    times = [
        datetime(2016, 6, 1),
        datetime(2016, 12, 31, 23, 59, 59),
        datetime(2017, 1, 1),
        datetime(2017, 6, 1),
    ]
    return [
        {"file_path": path, "modified_at": rng.choice(times), "content": text}
        for path, text in contents.items()
    ]


def _generate_ball_rows(rng: random.Random) -> list[dict]:
    nulls = (None,) * 150
    pools = {
        "match_id": ("1", "1", "2", "10", "plain", " 1", "#7", "csv only"),
        "season": ("2015", "2015", "2016", "2015/16", "02015", "2015.0", "", "x"),
        "start_date": DAYS[:7] * 4 + DAYS,
        "venue": ("The Green", 'The "Old", Green', "two\nlines", "back\\slash", " "),
        "innings": ("1", "1", "1", "2", "2", "2", "01", " 2", "x"),
        "ball": (
            "0.1",
            "0.2",
            "3.1",
            "3.10",
            "03.1",
            "10.1",
            "1.1",
            "1.2",
            "2.5",
            " 0.1",
            "?",
            "4",
        ),
        **dict.fromkeys(("batting_team", "bowling_team"), TEAMS),
        **dict.fromkeys(("runs_off_bat", "extras"), NUMBERS),
        **dict.fromkeys(EXTRA_KINDS, nulls + NUMBERS),
        **dict.fromkeys(("wicket_type", "other_wicket_type"), nulls[:30] + KINDS),
    }
    columns = schemas.BALL_ROWS.names
    rows = [
        {
            name: rng.choice(pools.get(name, NAMES)) if rng.random() > 0.03 else None
            for name in columns
        }
        for _ in range(1200)
    ]
    return [
        *rows,
        *rng.choices(rows[:40], k=200),
        *[dict(zip(columns, columns)), {}] * 2,
    ]


def _messages(rng: random.Random) -> list[dict]:
    def random_timestamp() -> datetime:
        return builders.NOON + timedelta(
            minutes=5 * rng.randrange(60), microseconds=rng.choice((0, 0, 0, 1, -1))
        )

    def nullable_choice(*values: object) -> object:
        return rng.choice(values) if rng.random() > 0.08 else None

    messages = [
        {
            "event_id": event_id,
            "match_id": rng.choice(("1", "1", "2", "blank", "plain", "feed only")),
            "innings_no": rng.choice((1, 2)),
            "over_no": rng.randrange(3),
            "ball_no": rng.randrange(1, 5),
            "revision": rng.choice((1, 1, 1, 2, 3)),
            "voided": nullable_choice(False, False, False, True),
            "bowled_at": nullable_choice(random_timestamp()),
            "sent_at": builders.NOON + timedelta(days=20 * rng.randrange(5)),
            "batting_team": nullable_choice(*TEAMS),
            **{
                role: nullable_choice(*NAMES)
                for role in ("batter", "bowler", "player_out")
            },
            **{
                runs: nullable_choice(0, 1, 4)
                for runs in ("runs_batter", "runs_extras")
            },
            "extra_kind": nullable_choice(None, None, *EXTRA_KINDS),
            "wicket_kind": nullable_choice(None, "bowled", "retired hurt", "run out"),
        }
        for event_id in range(500)
    ]
    return messages + rng.choices(messages, k=60)


def _generate_pages(rng: random.Random) -> list[dict]:
    def generate_cell(heading: str) -> str:
        if heading == "Player":
            html_names = ("<a href='/p'>A  Bo</a>", "&#201; Ç&eacute;", "K&nbsp;L")
            name = rng.choice((*NAMES, *html_names, "E Çé", "Nobody", ""))
            return name + rng.choice(
                (
                    " (XY)",
                    " (XY)",
                    " (XY)",
                    " (ZW/XY)",
                    " (jr) (ZW)",
                    " (3)",
                    "",
                    " ()",
                    " (QQ",
                )
            )
        return rng.choice(
            ("0", "12", "104*", "-", "7.50", "2010-2014", "5/21", "", "1,200")
        )

    pages = []
    for page_id in range(14):
        link = (
            rng.choice((1, 3)),
            rng.choice((1, 2, 4)),
            rng.choice(("batting", "batting", "bowling")),
        )
        heading = rng.sample(
            builders.BATTING_HEADING + ("Wkts", "BBI", "Econ", "Balls"),
            rng.choice((12, 16, 16)),
        )
        rows = [[generate_cell(name) for name in heading] for _ in range(8)]
        html = builders.make_list_html([*rows, rows[0], ["nothing listed"]], heading)
        html = rng.choice(
            (
                html,
                html.replace("td>", "TD>"),
                f"<!-- <table><tr><td>x</td></tr></table> -->{html}",
            )
        )
        pages.append(builders.page(page_id, html, rng.choice((2015, 2016)), link))
    unrecognized_url_page = builders.page(22, pages[0]["html"]) | {
        "url": "https://stats.example/other?type=batting"
    }
    return [
        *pages,
        builders.page(20, None),
        builders.page(21, "<h1>Error</h1>"),
        unrecognized_url_page,
    ]
